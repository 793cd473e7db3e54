"""Tests for the five pipeline stages, individually and end to end, on injected and edge cases."""

import random

import pytest

import corpus_pipeline
from paywarden.llm.tables import read_table
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
CLEAN = range(120)
JUNK = 900
NO_LETTER = 901
COPY = 902
NEAR_COPY = 903
LEAKED = 904
BRUSHED = 905
BENCHMARK_ITEM = random_text(random.Random(1), 20)


def make_corpus_rows() -> list[tuple]:
    """Build clean text in two synthetic languages, uppercase junk, and a case for each stage."""
    rng = random.Random(0)
    alphabets = ["aeinorstl", "ukpbyäzwm"]
    texts = {n: random_text(rng, rng.randint(60, 500), alphabets[n % 2]) for n in CLEAN}
    texts |= {
        n: random_text(rng, 80).upper().replace(" ", "!! ")
        for n in (*range(200, 280, 2), JUNK)
    }
    texts |= {
        NO_LETTER: random_text(rng, 80, "0123456789"),
        COPY: texts[0],
        NEAR_COPY: f"{texts[2]} so",
    }
    texts |= {
        LEAKED: f"{random_text(rng, 80)} {BENCHMARK_ITEM}",
        BRUSHED: f"{random_text(rng, 450)} {BENCHMARK_ITEM}.",
    }
    return [
        (
            n,
            text,
            "bb" if n in CLEAN and n % 2 else "aa",
            "web" if n % 4 else "books",
            len(text),
        )
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = make_corpus_rows()
    labels = [(n, int(n in CLEAN)) for n, *_ in rows if n < JUNK]
    tables = {
        "documents": make_df(spark, rows, DOCUMENTS_SCHEMA),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(spark, snapshot):
    expected = {
        row[0]: row for row in make_corpus_rows() if row[0] in (*CLEAN, BRUSHED)
    }
    cleaned_text = expected[BRUSHED][1].replace(BENCHMARK_ITEM, "")
    expected[BRUSHED] = (BRUSHED, cleaned_text, "aa", "web", len(cleaned_text))
    result = corpus_pipeline.run(spark, snapshot)
    assert collect_rows(result.select(result.columns[:5]).distinct()) == list(
        expected.values()
    )
    assert (
        result.select("position").distinct().count() == result.count() > len(expected)
    )


@pytest.mark.parametrize(
    "name, removed",
    [
        ("quality", {JUNK}),
        ("language", {NO_LETTER, 1000, 1001, 1002}),
        ("near_duplicates", {COPY, NEAR_COPY}),
        ("decontamination", {LEAKED}),
        ("mixing", set()),
    ],
)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, snapshot, name, removed
):
    edge_case_rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*make_corpus_rows(), *edge_case_rows, (None,) * 5, make_corpus_rows()[5]]
    extra_cols = (
        "score",
        "lang_pred",
        "kept",
        "spans",
        "contaminated",
        "row",
        "quality",
        "count",
    )
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA), *extra_cols)
    result = STAGES[name](spark, docs, snapshot)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "mixing" or result.columns == docs.columns
    actual = collect_rows(result, "doc_id", *extra_cols)
    retained_ids = {row[0] for row in actual}
    assert retained_ids >= set(CLEAN) and not retained_ids & removed
    assert {row[1:] for row in actual} == {("clash",) * len(extra_cols)}


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, snapshot, name):
    assert STAGES[name](spark, make_df(spark, [], DOCUMENTS_SCHEMA), snapshot).isEmpty()


def test_missing_quality_or_language_labels_do_not_reject_documents(spark, snapshot):
    docs = (
        read_table(spark, snapshot, "documents")
        .filter(f"doc_id >= {JUNK}")
        .replace("aa", None)
    )
    assert STAGES["quality"](spark, docs, snapshot).count() == 6
    assert STAGES["language"](spark, docs, snapshot).count() == 5
