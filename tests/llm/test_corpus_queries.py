"""Tests for the predefined corpus queries on the sample snapshot."""

import zlib

import pytest
from pyspark.sql import functions as F

from paywarden.llm import queries
from paywarden.llm.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import plain_words
from tests.llm.test_licenses import find_phrase_positions
from tests.llm.test_lm_scoring import expected_scores
from tests.llm.test_mixing import assert_proportional_mix, collect_slot_sources


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


@pytest.mark.parametrize(
    "name",
    ["nearest_vectors", "benchmark_contamination", "near_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, sample_dir), sample_dir, statement)


@pytest.mark.parametrize(
    "query, table, truth, guess",
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.predicted_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path, texts, query, table, truth, guess
):
    result = query(spark, sample_dir)
    assert collect_rows(result, "doc_id", "held_out") == [
        (n, is_held_out(n, 4)) for n in texts
    ]
    eval_df = result.filter("held_out").join(
        read_table(spark, sample_dir, table), "doc_id"
    )
    assert (
        eval_df.agg(F.avg((F.col(truth) == F.col(guess)).cast("int"))).first()[0]
        >= 0.97
    )
    masked_label = F.when(
        ~F.col("doc_id").isin([n for n in texts if is_held_out(n, 4)]), F.col(truth)
    )
    for name in ("documents", "labels"):
        df = read_table(spark, sample_dir, name)
        df = df.withColumn(truth, masked_label) if name == table else df
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    masked_scores = dict(collect_rows(query(spark, str(tmp_path)), "doc_id", "score"))
    assert dict(collect_rows(result, "doc_id", "score")) == pytest.approx(
        masked_scores, abs=1e-6
    )


def test_likelihood_baseline_is_exact_and_model_outperforms_it(
    spark, sample_dir, texts
):
    train_texts = [text for doc_id, text in texts.items() if not is_held_out(doc_id, 7)]
    exact_scores = dict(
        zip(texts, expected_scores(train_texts, list(texts.values()), order=1))
    )
    total_tokens = sum(
        row[1] for doc_id, row in exact_scores.items() if not is_held_out(doc_id, 7)
    )
    expected = [
        (n, is_held_out(n, 7), row[1], row[2], total_tokens, row[3])
        for n, row in exact_scores.items()
    ]
    result = queries.text_likelihoods(spark, sample_dir)
    assert_same_rows(collect_rows(result.drop("score")), expected)
    assert (
        result.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )


def test_license_mentions_match_brute_force_search(spark, sample_dir, texts):
    actual = collect_rows(queries.license_mentions(spark, sample_dir))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *stats, labels, score in actual:
        positions = find_phrase_positions(texts[doc_id])
        starts = [start for start, _ in positions] or [None]
        base_labels = {label for _, label in positions}
        num_words = len(plain_words(texts[doc_id]))
        assert stats == [
            num_words,
            len(positions),
            starts[0],
            starts[-1],
            ",".join(sorted(base_labels)),
        ]
        assert base_labels <= set(labels.split(",")) and (score > 0) == bool(labels)


def test_equal_weight_mix_contains_each_document_once(spark, sample_dir, texts):
    mixed_df = queries.mixed_sources(spark, sample_dir)
    slot_sources = collect_slot_sources(mixed_df)
    assert_proportional_mix(slot_sources, dict.fromkeys(slot_sources, 1))
    assert collect_rows(mixed_df, "doc_id") == [(doc_id,) for doc_id in texts]
