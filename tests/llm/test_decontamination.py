"""Tests for the FM-index and benchmark contamination search against brute-force scans."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywarden.llm.batches import concat_ranges
from paywarden.llm.decontamination import find_contamination, remove_spans
from paywarden.llm.fm_index import FmIndex, build_suffix_array
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


@settings(max_examples=300)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 5, 70_000]), max_size=80), st.data())
def test_fm_index_locates_exact_occurrences(symbols, data):
    with_sentinel = [*symbols, 0]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    phrase = data.draw(
        st.lists(st.sampled_from([*symbols, -1]), min_size=1, max_size=4)
    )
    index = FmIndex(np.array(symbols, int))
    rows = concat_ranges(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    expected = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(rows)) == expected


def expected_contamination(texts: list, items: list, window: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_positions, matched_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                contaminated,
            )
        )
    return expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_matches_brute_force_scan_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbcdé") + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(3, 12))) for item_id in range(15)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "One"),
        (23, "echo echo"),
    ]
    texts = (
        [make_text(rng.randint(0, 90)) for _ in range(120)]
        + EDGE_CASE_TEXTS
        + ["echo", "echo"]
    )
    docs = with_conflicting_columns(
        documents(spark, texts), "n_hit", "spans", "item_id", "contaminated"
    )
    benchmark = with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA), "doc_id")
    result = find_contamination(docs, benchmark, window=5, **sizes)
    assert collect_rows(result, *RESULT_COLUMNS) == expected_contamination(
        texts, items, 5
    )


def test_flags_five_percent_overlap_without_shuffling_corpus(spark):
    docs = documents(spark, ["leak" + " x" * 19, "leak" + " x" * 20])
    result = find_contamination(
        docs.union(docs), make_df(spark, [(1, "Leak!")], ITEMS_SCHEMA)
    )
    assert (
        collect_rows(result, "doc_id", "contaminated")
        == [(0, True)] * 2 + [(1, False)] * 2
    )
    assert "Exchange" not in get_physical_plan(result)


def test_adjacent_matches_are_removed_as_one_span(spark):
    rows = [("a", "one two"), ("b", "three"), ("c", "two three")]
    items = make_df(spark, rows, "item_id string, text string")
    docs = documents(spark, ["É 🌿 ONE, two; three. Stays three", "nothing here", None])
    result = find_contamination(docs, items)
    cleaned_df = result.select(
        "doc_id", F.size("spans"), remove_spans(F.col("text"), F.col("spans"))
    )
    assert collect_rows(cleaned_df) == [
        (0, 2, "É 🌿 . Stays "),
        (1, 0, "nothing here"),
        (2, 0, None),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark = make_df(spark, [], ITEMS_SCHEMA)
    result = find_contamination(documents(spark, ["a b", None]), empty_benchmark)
    assert collect_rows(result, *RESULT_COLUMNS) == [
        (0, 2, 0, [], False),
        (1, 0, 0, [], False),
    ]
    assert find_contamination(
        documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
