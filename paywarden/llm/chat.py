"""Split conversations into training windows that fit a token budget.

Window boundaries are chosen from prefix sums of token counts and never split a turn. Each window
starts with the system turn and repeats a few preceding turns as context. The loss mask covers only
the text of new assistant turns, so each one is a training target exactly once.

To limit skew, very long conversations are first split into sections. Sections are distributed
across tasks along with copies of the context turns they need.
"""

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import map_rows
from paywarden.llm.chat_template import BEGIN, END, escape, format_role_header
from paywarden.operators.frames import join_group_summary, broadcast_if_small, union_all
from paywarden.operators.ordered import with_rank
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved, saved_with

SECTION_TURNS = 1024
WINDOW = (
    "conv_id long, conv_turns long, first_turn long, new_turns int, repeated_turns int, "
    "text string, loss_spans array<struct<first:long,end:long>>, token_ids array<int>, "
    "loss_mask array<boolean>, over_budget boolean"
)
_DEFAULT_TOKENIZER = "piece_bpe_32k.model"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


class TokenBudget(NamedTuple):
    """Per-window limits on total ``tokens`` and on the turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def windows(
        self, token_counts: Sequence[int], start: int, has_system: bool
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the repeated and new turn indices of each window, beginning at turn ``start``."""
        prefix_sums = [0, *accumulate(token_counts)]
        while start < len(token_counts):
            pinned = [0] if has_system and start else []
            capacity = self.tokens - sum(token_counts[turn] for turn in pinned)
            history_budget = min(self.history_tokens, capacity - token_counts[start])
            earliest = max(start - self.history_turns, len(pinned))
            history_start = bisect_left(
                prefix_sums, prefix_sums[start] - history_budget, earliest, start
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
                start + 1,
            )
            yield [*pinned, *range(history_start, start)], range(start, end)
            start = end


class _RenderedTurn(NamedTuple):
    """A turn's header, escaped body and end marker, as both text and token IDs."""

    role: str
    parts: tuple[str, str, str]
    tokens: tuple[list[int], list[int], list[int]]


def _render_turn(
    role: str, text: str, tokenizer: sentencepiece.SentencePieceProcessor
) -> _RenderedTurn:
    header = format_role_header(role)
    body = escape(text)
    header_ids = [tokenizer.bos_id(), *tokenizer.encode(header)]
    tokens = header_ids, tokenizer.encode(body), [tokenizer.eos_id()]
    return _RenderedTurn(role, (BEGIN + header, body, END), tokens)


def _build_window(
    repeated_turns: list[_RenderedTurn], new_turns: list[_RenderedTurn]
) -> dict:
    parts = []
    loss_spans = []
    token_ids = []
    loss_mask = []
    offset = 0
    for index, turn in enumerate(repeated_turns + new_turns):
        is_target = turn.role == "assistant" and index >= len(repeated_turns)
        for part, tokens, in_loss in zip(
            turn.parts, turn.tokens, (False, is_target, False)
        ):
            if in_loss:
                loss_spans.append((offset, offset + len(part)))
            parts.append(part)
            offset += len(part)
            token_ids += tokens
            loss_mask += [in_loss] * len(tokens)
    return {
        "new_turns": len(new_turns),
        "repeated_turns": len(repeated_turns),
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "token_ids": token_ids,
        "loss_mask": loss_mask,
    }


def _assign_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a ``section`` and copy it to later sections that may need it as context.

    Copies are flagged ``borrowed``. The ``turns`` column is the conversation's turn count if it
    has multiple sections, and 0 otherwise.
    """
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("turns"))
    long_convs = turn_counts.filter(F.col("turns") > section_turns)
    long_convs, num_long_convs = saved_with(long_convs, F.count("*"), "long-chats")
    zero = F.lit(0).cast("long")
    default_cols = {"section": zero, "borrowed": F.lit(False), "turns": zero}
    if not num_long_convs:
        return turns.withColumns(default_cols)
    long_convs = broadcast_if_small(long_convs, num_long_convs)
    long_conv_turns = join_group_summary(turns, long_convs, ["conv_id"], "inner")
    with_row_id = saved(
        long_conv_turns.withColumn("row", F.monotonically_increasing_id()),
        "long-chat-turns",
    )
    ranked = with_rank(with_row_id, ["conv_id"], [*_TURN_ORDER, "row"], "rank")
    turn_index = F.col("rank") - 1
    last_index = F.col("turns") - 1
    is_system = (turn_index == 0) & (F.col("role") == "system")
    needed_until = F.when(is_system, last_index).otherwise(
        F.least(turn_index + history_turns, last_index)
    )
    first_section, last_section = (
        F.floor(turn / section_turns) for turn in (turn_index, needed_until)
    )
    exploded = ranked.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    sectioned = exploded.withColumn(
        "borrowed", F.col("section") > first_section
    ).select(*turns.columns, *default_cols)
    return union_all(
        [
            join_group_summary(turns, long_convs, ["conv_id"], "left_anti").withColumns(
                default_cols
            ),
            sectioned,
        ]
    )


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_path: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows with the :data:`WINDOW` schema.

    Each window has ``repeated_turns`` context turns followed by ``new_turns`` new ones, which
    start at the 0-based index ``first_turn`` out of ``conv_turns``. ``loss_spans`` gives the
    training targets as code point ranges of ``text``, and ``loss_mask`` marks the same targets in
    ``token_ids``. Turns are never truncated: one that does not fit alongside the system turn gets
    its own window, flagged ``over_budget``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null conv_id form a single
    conversation. Only the first turn can be the system turn. Other columns are ignored.

    Args:
        tokenizer_path: path to a SentencePiece model on the driver. Defaults to
            ``piece_bpe_32k.model`` under ``$TOKENIZER_DIR``.
        section_turns: maximum number of new turns per section, which bounds how much of a
            conversation a task holds in memory. A window's new turns never span two sections.
    """
    if min(budget.tokens, section_turns) < 1 or min(budget) < 0:
        raise ValueError(
            "a window needs a token, a section a turn, and no limit may be negative"
        )
    model_path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    )
    spark = turns.sparkSession
    model_broadcast = spark.sparkContext.broadcast(model_path.read_bytes())

    def format_sections(rows: Iterator[dict]) -> Iterator[dict]:
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model_broadcast.value
        )
        for (conv_id, section_index), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            section_rows = list(section_rows)
            num_context_turns = sum(row["borrowed"] for row in section_rows)
            rendered = [
                _render_turn(row["role"], row["text"], tokenizer)
                for row in section_rows
            ]
            token_counts = [sum(map(len, turn.tokens)) for turn in rendered]
            for repeated, new in budget.windows(
                token_counts, num_context_turns, rendered[0].role == "system"
            ):
                window = _build_window(
                    [rendered[i] for i in repeated], [rendered[i] for i in new]
                )
                yield window | {
                    "conv_id": conv_id,
                    "conv_turns": section_rows[0]["turns"] or len(section_rows),
                    "first_turn": section_index * section_turns
                    + new.start
                    - num_context_turns,
                    "over_budget": len(window["token_ids"]) > budget.tokens,
                }

    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sections = (
        _assign_sections(turns, section_turns, budget.history_turns)
        .repartition(get_shuffle_partitions(spark), "conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *_TURN_ORDER)
    )
    return map_rows(sections, format_sections, WINDOW)
