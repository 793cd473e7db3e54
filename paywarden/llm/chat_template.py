"""The chat template: each turn is ``<s>role``, a newline, its text, and ``</s>``.

Control strings in the text are escaped by inserting a backslash after their first character, and
existing backslashes are doubled. This prevents text from injecting a turn in this or other common
templates, and the escaping is fully reversible.
"""

import re
from collections.abc import Iterator

BEGIN, END = "<s>", "</s>"
# This template's delimiters, plus those that models have learned from other public templates.
CONTROL_STRINGS = (BEGIN, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")

_ESCAPE_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def format_role_header(role: str) -> str:
    """Return the escaped role line that goes between ``BEGIN`` and the turn's text."""
    return escape(role).replace("\n", r"\n") + "\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted window."""
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(BEGIN).partition("\n")
        yield unescape(role), unescape(text)
