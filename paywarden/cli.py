"""Command-line interface. Exposes each command in :mod:`paywarden.commands` as a subcommand."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from paywarden.commands import COMMANDS
from paywarden.session import create_session

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each parameter after ``spark``; those without a default are required."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if param_type is bool:
            parser.add_argument(option, action="store_true")
            continue
        if typing.get_origin(param_type) is typing.Literal:
            kwargs = {"choices": typing.get_args(param_type)}
        else:
            param_type = next(iter(typing.get_args(param_type)), param_type)
            kwargs = {"type": _CONVERTERS.get(param_type, param_type)}
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **kwargs)
        else:
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paywarden", description="Run a job of the payment lake."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paywarden").setLevel(logging.INFO)
    command(
        create_session(options.get("job_name", command.__name__), spark_conf), **options
    )
