"""Tests for Pfair source mixing: proportionality on every stream prefix and document selection."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywarden.llm import mixing
from paywarden.llm.mixing import (
    mix_sources,
    build_pfair_schedule,
    compute_temperature_weights,
)
from paywarden.session import overridden
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import with_conflicting_columns

SOURCE_SCHEMA = "doc_id long, source string"


def make_source_df(spark, sizes: dict):
    return make_df(spark, enumerate(Counter(sizes).elements()), SOURCE_SCHEMA)


def assert_proportional_mix(slot_sources: list, weights: dict) -> None:
    """Assert that each source is less than one block from its target share after every slot."""
    counts, total = Counter(), sum(weights.values())
    for num_slots, source in enumerate(slot_sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(num_slots * w, total)) < 1
            for s, w in weights.items()
        )


def collect_slot_sources(mixed_df) -> list:
    slots, sources = zip(*collect_rows(mixed_df.select("slot", "source").distinct()))
    assert slots == tuple(range(len(slots)))
    return list(sources)


@settings(max_examples=100)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_pfair_schedule_is_proportional_for_any_shares(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_schedule(shares))
        for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))] * 2,
        dict(enumerate(shares)),
    )


def test_mix_is_proportional_and_includes_every_document(spark):
    sizes = {"web": 300, "books": 41, None: 5}
    weights = {"web": 5, "books": 3, None: 2}
    docs_df = with_conflicting_columns(
        make_source_df(spark, sizes), "slot", "rank", "size", "row", "draw", "stream"
    )
    mixed_df = mix_sources(docs_df, weights | {"absent": 9}, block_size=4)
    assert_proportional_mix(collect_slot_sources(mixed_df), weights)
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(
        row.release <= row.slot < row.deadline and row.rank == "clash" for row in rows
    )
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        assert len({row.doc_id for row in source_rows[:size]}) == size
        for index, row in enumerate(source_rows):
            assert (row.doc_id, row.epoch) == (
                source_rows[index % size].doc_id,
                index // size,
            )
        assert source_rows[0].target_weight == weights[source] / 10
    assert sum(row.source == "web" for row in rows) == 300
    rerun_df = mix_sources(docs_df.repartition(3), weights, block_size=4)
    assert collect_rows(rerun_df) == collect_rows(mixed_df)
    assert collect_rows(
        mix_sources(docs_df, weights, block_size=4, seed=1)
    ) != collect_rows(mixed_df)


def test_fixed_slot_count_subsamples_large_sources_and_excludes_unweighted_ones(spark):
    docs_df = make_source_df(spark, {"a": 100, "b": 3, "unwanted": 9})
    mixed_df = mix_sources(docs_df, {"a": 1, "b": 1}, block_size=2, slots=10)
    assert collect_rows(mixed_df.groupBy("source").count()) == [("a", 10), ("b", 10)]


def test_duplicate_rows_and_null_ids_get_unique_positions(spark):
    docs_df = make_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "a")], SOURCE_SCHEMA
    )
    assert collect_rows(mix_sources(docs_df), "position") == [(0,), (1,), (2,), (3,)]
    assert mix_sources(docs_df.limit(0)).isEmpty()


def test_default_weights_upsample_small_sources_up_to_epoch_cap():
    assert compute_temperature_weights({"a": 400, "b": 100, "c": 1}) == {
        "a": 400,
        "b": 200,
        "c": 4,
    }


def test_single_large_source_does_not_cause_partition_skew(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            mix_sources(docs_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("position"))
            .collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 0.25 * 20_000


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(make_source_df(spark, {"a": 1, "b": 1, "c": 1}))
