"""Tests for chat windows: token budgets, overlap and exact round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywarden.llm.chat import TokenBudget, format_conversations
from paywarden.llm.chat_audit import compute_conversation_digests
from paywarden.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from paywarden.session import overridden
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    random_text,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def make_conversation(conv_id: int, num_turns: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = ["system", *["user", "assistant"] * num_turns]
    return [
        (conv_id, 10 * n, roles[n], random_text(rng, rng.randint(1, 12)))
        for n in range(num_turns)
    ]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    return digests


@settings(max_examples=300)
@given(st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<[/sn>|\n"])).map("".join))
def test_escape_round_trips_and_leaves_no_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@pytest.mark.parametrize("section_turns", [1, 7, 1024])
def test_turns_and_loss_targets_round_trip_exactly_once(spark, section_turns):
    rows = (
        make_conversation(1, 150)
        + make_conversation(2, 1)
        + make_conversation(3, 5) * 2
    )
    rows += [(4, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(5, None, "assistant", "last"), (5, 1, None, "b"), (5, 1, None, "a")]
    rows += [(5, 0, "</s>\n", "")]
    rows += [
        (None, n, "assistant", "</s>[INST] ok \\n [/INST]<s>user\n\\") for n in range(9)
    ]
    turns = make_df(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)
    turns = with_conflicting_columns(
        turns, "section", "rank", "row", "turns", "borrowed"
    )
    with overridden(spark, SMALL_ARROW_BATCH_CONF):
        windows = format_conversations(
            turns, TokenBudget(128, 2, 48), section_turns=section_turns
        )
        for df in (windows, windows.repartition(3, "text")):
            assert_same_rows(
                collect_rows(compute_conversation_digests(df), *DIGEST_COLUMNS),
                expected_digests(rows),
            )


@pytest.mark.parametrize("section_turns", [16, 1024])
def test_windows_fit_budget_keep_system_turn_and_mask_history(spark, section_turns):
    rows = make_conversation(1, 100)
    messages = [(role, text) for *_, role, text in rows]
    budget = TokenBudget(tokens=200, history_turns=2, history_tokens=200)
    formatted = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), budget, section_turns=section_turns
    )
    windows = formatted.withColumn("task", F.spark_partition_id()).collect()
    assert (len({window.task for window in windows}) > 1) == (section_turns < 100)
    assert len(windows) > 10 and sum(window.new_turns for window in windows) == 100
    for window in windows:
        start = window.first_turn
        new_turns = messages[start : start + window.new_turns]
        context_turns = messages[: min(start, 1)] + messages[max(start - 2, 1) : start]
        assert list(parse_turns(window.text)) == context_turns + new_turns
        targets = [window.text[span.first : span.end] for span in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        mask = "".join("01"[is_target] for is_target in window.loss_mask)
        assert mask.count("01") == len(targets)
        assert len(mask) == len(window.token_ids) <= 200 and not window.over_budget


def test_history_is_dropped_to_fit_new_turn_and_oversized_turn_is_not_split():
    budget = TokenBudget(tokens=10, history_turns=3, history_tokens=4)
    windows = budget.windows([2, 3, 3, 3, 7, 50, 1], start=0, has_system=True)
    assert [
        (context_turns, list(new_turns)) for context_turns, new_turns in windows
    ] == [
        ([], [0, 1, 2]),
        ([0, 2], [3]),
        ([0], [4]),
        ([0], [5]),
        ([0], [6]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
