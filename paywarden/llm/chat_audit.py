"""Parse formatted windows to verify that each turn and training target appears exactly once."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from paywarden.llm.batches import map_rows
from paywarden.llm.chat import SECTION_TURNS
from paywarden.llm.chat_template import parse_turns, unescape

_INPUT_COLUMNS = (
    "conv_id",
    "conv_turns",
    "first_turn",
    "new_turns",
    "repeated_turns",
    "text",
    "loss_spans",
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def _compute_digests(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in islice(
            parse_turns(window["text"]), window["repeated_turns"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target_text = unescape(window["text"][span["first"] : span["end"]])
            loss_hash.update(target_text.encode())
            totals["loss_chars"] += len(target_text)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _digest_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    """Digest conversations whose windows are all contiguous, and pass other windows through."""
    for conv_id, conv_windows in groupby(windows, itemgetter("conv_id")):
        buffered = sorted(
            islice(conv_windows, SECTION_TURNS), key=itemgetter("first_turn")
        )
        is_complete = (
            sum(window["new_turns"] for window in buffered) == buffered[0]["conv_turns"]
        )
        yield from chain(
            [_compute_digests(conv_id, buffered)] if is_complete else buffered,
            conv_windows,
        )


def _digest_remaining_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_digest), conv_rows in groupby(
        rows, lambda row: (row["conv_id"], row["text"] is None)
    ):
        yield from conv_rows if is_digest else [_compute_digests(conv_id, conv_rows)]


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from formatted windows.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text covered by the loss mask. Windows are shuffled only
    for conversations that span multiple partitions. Partial digests cannot be merged, so each of
    those conversations is then streamed through a single task, one window at a time.
    """
    input_df = windows.select(*_INPUT_COLUMNS)
    partial_df = map_rows(
        input_df,
        _digest_complete_conversations,
        f"{input_df.schema.toDDL()}, {_DIGEST_SCHEMA}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_df, _digest_remaining_conversations, f"conv_id long, {_DIGEST_SCHEMA}"
    )
