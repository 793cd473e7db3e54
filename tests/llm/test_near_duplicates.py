"""Tests for LSH forest deduplication, checked against brute-force comparison of shingle sets."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paywarden.llm import crowds, lsh_forest
from paywarden.llm.crowds import build_remaining_comparisons
from paywarden.llm.lsh_forest import ForestParams, build_forest_leaves
from paywarden.llm.minhash import sketch
from paywarden.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from paywarden.session import overridden
from paywarden.sources.folders import Folder
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    random_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_clusters(texts: list) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    group_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(shingle_sets))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF | SMALL_ARROW_BATCH_CONF])
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(0)
    originals = [random_text(rng, 100) for _ in range(30)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in originals
        for _ in range(5)
    ]
    long_text_words = random_text(rng, 400).split()
    texts += [
        " ".join(long_text_words[start : start + 74]) for start in range(0, 300, 10)
    ]
    texts += ["a b c d e f g", "A b\nc d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["x y", "X  y", "x"] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "digest", "kept", "leaf", "high", "group"
    )
    with overridden(spark, settings):
        assert collect_rows(near_duplicate_groups(docs_df)) == brute_force_clusters(
            texts
        )


def test_copies_similar_only_to_original_are_grouped_with_small_leaf_size(spark):
    rng = random.Random(1)
    original = random_text(rng, 120)
    passage = random_text(rng, 70)
    texts = [apply_random_edits(rng, original, 3) for _ in range(300)] + [original]
    texts += [f"{passage} {random_text(rng, 20)}" for _ in range(150)]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        documents(spark, texts), forest=ForestParams(leaf_size=8)
    )
    assert collect_rows(result_df) == brute_force_clusters(texts)


def test_finds_borderline_pair_across_leaves_of_dense_region(spark):
    rng, texts = random.Random(3), []
    for passage in (random_text(rng, 104) for _ in range(3)):
        texts += [
            f"{passage} {random_text(rng, size)}" for size in [16, *[18] * 150, 17]
        ]
    expected = brute_force_clusters(texts)
    assert expected[151][2:] == (0, False)
    result_df = near_duplicate_groups(
        documents(spark, texts), forest=ForestParams(leaf_size=4)
    )
    assert collect_rows(result_df) == expected


def remaining_candidate_groups(
    spark, scratch_path, texts: list, group_ids: list
) -> list[set]:
    rows = [
        (0, n, group_id, len(texts[n].split()) - 4)
        for n, group_id in enumerate(group_ids)
    ]
    members_df = make_df(
        spark, rows, "crowd long, doc_id long, group long, n_shingles long"
    )
    forest = ForestParams(leaf_size=8)
    scratch_dir = Folder(spark, str(scratch_path))
    remaining_df = build_remaining_comparisons(
        members_df, documents(spark, texts), 5, 75, forest, scratch_dir
    )
    if remaining_df is None:
        return []
    return [
        set(ids)
        for _, ids in remaining_df.groupBy("leaf")
        .agg(F.collect_list("doc_id"))
        .collect()
    ]


def test_groups_that_share_only_a_passage_are_not_compared(spark, tmp_path):
    rng = random.Random(4)
    passage = random_text(rng, 104)
    suffixes = [random_text(rng, 20) for _ in range(40)]
    texts = [
        f"{passage} {suffix} {last_word}" for suffix in suffixes for last_word in "ab"
    ]
    assert (
        remaining_candidate_groups(
            spark, tmp_path, texts, [n - n % 2 for n in range(80)]
        )
        == []
    )


def test_common_passage_is_not_emitted_once_per_group(spark, tmp_path, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    byte_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def count_output(batches):
            for batch in func(batches):
                row_count.add(len(batch))
                byte_count.add(batch.nbytes)
                yield batch

        return original_map_in_arrow(df.coalesce(4), count_output, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    rng = random.Random(7)
    passage = random_text(rng, 104)
    texts = [f"{passage} {random_text(rng, 20)}" for _ in range(1000)]
    assert remaining_candidate_groups(spark, tmp_path, texts, list(range(1000))) == []
    assert 0 < row_count.value < len(texts)
    assert byte_count.value < 8 * 100 * len(texts)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF | SMALL_ARROW_BATCH_CONF])
def test_shared_shingles_are_counted_exactly_across_shards(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(crowds, "_SHINGLES_PER_SHARD", 500)
    rng = random.Random(8)
    originals = [random_text(rng, 60) for _ in range(3)]
    texts = [apply_random_edits(rng, originals[n // 30], 2) for n in range(90)] + [
        "short"
    ]
    group_ids = [*range(-10, 10), *[20] * 25, *[21] * 15, *[22] * 30, 23]
    shingle_sets = [
        set(zip(*(text.split()[n:] for n in range(5)))) or {text} for text in texts
    ]

    def count_shared(group_id: int) -> int:
        inside, outside = set(), set()
        for doc_group_id, shingles in zip(group_ids, shingle_sets):
            (inside if doc_group_id == group_id else outside).update(shingles)
        return len(inside & outside)

    rows = [
        (region_id, n, group_ids[n], len(shingles))
        for n, shingles in enumerate(shingle_sets)
        for region_id in (0, 1)
    ]
    members_df = make_df(
        spark, rows, "crowd long, doc_id long, group long, n_shingles long"
    )
    total_shingles = sum(row[-1] for row in rows)
    with overridden(spark, settings):
        result_df = crowds._count_shared_shingles(
            members_df, documents(spark, texts), 5, len(rows), total_shingles
        )
        assert collect_rows(result_df) == [
            (group_id, count_shared(group_id)) for group_id in sorted(set(group_ids))
        ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF | SMALL_ARROW_BATCH_CONF])
def test_small_leaves_cover_all_unresolved_pairs(spark, tmp_path, settings):
    rng = random.Random(5)
    original = random_text(rng, 200)
    group_ids = [*range(20), *[20] * 100]
    texts = [apply_random_edits(rng, original, 2) for _ in group_ids]
    with overridden(spark, settings):
        leaves = remaining_candidate_groups(spark, tmp_path, texts, group_ids)
    candidate_pairs = {
        pair for leaf in leaves for pair in combinations(sorted(leaf), 2)
    }
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(120), 2) if group_ids[a] != group_ids[b]
    }
    assert max(map(len, leaves)) < 32 and sum(119 in leaf for leaf in leaves) == 3


def test_only_dense_regions_are_split_into_smaller_leaves(spark):
    rng = random.Random(2)
    forest = ForestParams(leaf_size=16)
    original = random_text(rng, 300)
    other = random_text(rng, 100)
    texts = [
        other,
        apply_random_edits(rng, other, 2),
        *(apply_random_edits(rng, original, 1) for _ in range(400)),
    ]
    sketches_df = documents(spark, texts).withColumn(
        "s", sketch("text", 5, forest.digits())
    )
    leaves_df = build_forest_leaves(
        sketches_df.select("doc_id", "s.*"), len(texts), forest
    )
    regions_df = leaves_df.groupBy("region", "region_size").agg(
        F.sum(F.size("ids")).alias("members"), F.max(F.size("ids")).alias("largest")
    )
    region_stats = collect_rows(regions_df, "region_size", "members", "largest")
    assert region_stats[0] == (2, 2, 2) and region_stats[-1][0] > 300
    assert all(
        size == member_count and max_leaf_size <= 16
        for size, member_count, max_leaf_size in region_stats
    )
    assert all(
        max_leaf_size == size for size, _, max_leaf_size in region_stats if size <= 16
    )


def test_pair_split_by_partition_boundary_stays_in_same_region(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "_FEWEST_PER_TASK", 1)
    forest = ForestParams(trees=1, min_depth=1, max_depth=2)
    rows = [(n, 10, bytes([n // 2, 0, n, 0])) for n in range(24)]
    sketches_df = make_df(spark, rows, "doc_id long, n_shingles long, signature binary")
    leaves_df = build_forest_leaves(sketches_df, len(rows), forest)
    sorted_ids = F.sort_array(F.flatten(F.collect_list("ids")))
    actual = sorted(
        ids for _, ids in leaves_df.groupBy("region").agg(sorted_ids).collect()
    )
    assert actual == [[n, n + 1] for n in range(0, 24, 2)] and leaves_df.count() > len(
        actual
    )


def test_groups_are_independent_of_partition_boundaries(spark, monkeypatch):
    rng = random.Random(6)
    forest = ForestParams(trees=1, min_depth=1)
    originals = [random_text(rng, 1000) for _ in range(12)]
    texts = originals + [f"{text} more" for text in originals]
    monkeypatch.setattr(lsh_forest, "_FEWEST_PER_TASK", 1)
    result_df = near_duplicate_groups(documents(spark, texts), forest=forest)
    assert collect_rows(result_df) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "kept", "count"
    )
    expected = [(*row, "clash", "clash") for row in [rows[0], *rows[3:]]]
    assert collect_rows(drop_near_duplicates(docs_df)) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
