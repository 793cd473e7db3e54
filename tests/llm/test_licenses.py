"""Tests for license scanning against a brute-force phrase search and on edited notices."""

import random

import pytest
from pyspark.sql import functions as F

from paywarden.llm.license_templates import BASE_PHRASES, NOTICES
from paywarden.llm.licenses import scan_licenses
from paywarden.session import overridden
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_text,
    with_conflicting_columns,
)


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = plain_words(text)
    phrases = [(label, plain_words(phrase_text)) for label, phrase_text in BASE_PHRASES]
    return [
        (start, label)
        for start, word in enumerate(words)
        for label, phrase in phrases
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def matches(scanned_df, *fields: str) -> list[tuple]:
    return collect_rows(
        scanned_df.select("doc_id", F.inline("matches")), "doc_id", *fields
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_finds_every_phrase_occurrence(spark, settings):
    rng = random.Random(0)
    fragments = (
        "GNU general,general public,public license,Apache,LICENSE,cc,by,mit,é".split(
            ","
        )
    )
    texts = ["-".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        "cc by " * 2000,
        "x " * 50_000 + "MIT license",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "matches", "spans", "document", "template"
    )
    with overridden(spark, settings):
        actual = matches(scan_licenses(docs, BASE_PHRASES), "first_word", "label")
    assert actual == [
        (n, *occurrence)
        for n, text in enumerate(texts)
        for occurrence in find_phrase_positions(text)
    ]


def test_finds_edited_notice_across_adjacent_alignment_diagonals(spark):
    words = dict(NOTICES)["bsd"].split()
    rng = random.Random(1)
    edited = " ".join([*words[:7], "compiled", *words[7:14], *words[15:]])
    texts = [
        f"É {edited} end",
        " ".join(words),
        " ".join(words[:12]),
        " ".join(sorted(words)),
    ]
    texts += map(
        " ".join,
        [words[10:] + words[:10], [*words[:10], random_text(rng, 30), *words[10:]]],
    )
    scanned_df = scan_licenses(documents(spark, texts))
    assert matches(scanned_df, "label", "first_byte", "end_byte", "similarity") == [
        (0, "bsd", 3, 3 + len(edited), pytest.approx(20 / 21)),
        (1, "bsd", 0, len(texts[1]), 1.0),
    ]
    unmerged_df = scan_licenses(
        documents(spark, texts[:1]), max_drift=0, min_similarity=0.9
    )
    merged_df = scan_licenses(documents(spark, texts[:1]), min_similarity=0.9)
    assert matches(unmerged_df) == [] and matches(merged_df, "label") == [(0, "bsd")]


def test_null_and_duplicate_ids_get_one_result_per_row(spark):
    rows = [(None, "CC BY-NC"), (1, "cc by"), (1, "cc by"), (1, "none"), (2, None)]
    scanned_df = scan_licenses(make_df(spark, rows, "doc_id long, text string"))
    assert collect_rows(scanned_df, "doc_id", "n_words", "matches.label") == [
        (1, 1, []),
        (1, 2, ["cc-by"]),
        (1, 2, ["cc-by"]),
        (2, 0, []),
        (None, 3, ["cc-by", "cc-by-nc"]),
    ]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [("none", "?")])
