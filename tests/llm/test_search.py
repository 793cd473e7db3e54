"""Tests for top-k search with the threshold algorithm, checked against brute-force scoring."""

import math
import random

import numpy as np
import pytest

from paywarden.llm.search import SortedLists, quantise_vector, top_k
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = {n: sum(a * b for a, b in zip(query, v)) for n, v in vectors.items()}
        top_ids = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("dimensions, spread", [(1, 3), (3, 1), (24, 50), (2, 2**30)])
def test_sharded_search_matches_brute_force(spark, dimensions, spread):
    rng = random.Random(dimensions)
    values = range(-spread, spread + 1)
    vectors = {n: rng.choices(values, k=dimensions) for n in range(-9, 200)}
    vectors |= {300: [0] * dimensions, 310: [], 320: [1] * (dimensions + 1)}
    queries = {n: vector for n, vector in vectors.items() if n % 10 == 0} | {
        999: vectors[7]
    }
    input_dfs = (
        make_df(spark, rows.items(), VECTORS_SCHEMA) for rows in (queries, vectors)
    )
    result_df = top_k(*input_dfs, k=5, shard_size=70, block_size=10)
    assert (
        "Join" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("Exchange") == 3
    )
    assert collect_rows(result_df) == brute_force_top_k(queries, vectors, 5)


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(float)
    query = np.array([5.0, -3.0, 0.0])
    (top_indices,), _, (num_scored,) = SortedLists(vectors).best(query[None], 5)
    assert (
        top_indices.tolist() == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
    )
    assert num_scored < 2000


def test_batched_queries_stop_early_independently():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3)).astype(float)
    queries = np.array([[0.0, 0.0, -1.0], [5.0, -3.0, 0.0], [0.0, 0.0, 0.0]])
    top_indices, _, num_scored = SortedLists(vectors).best(queries, 5)
    assert (
        top_indices.tolist()
        == np.argsort(-queries @ vectors.T, kind="stable")[:, :5].tolist()
    )
    assert num_scored[0] < num_scored[1] < 4000 and num_scored[2] == len(vectors)


@pytest.mark.parametrize("size", [2**11, 2**12, 2**25, 2**27])
def test_scores_stay_exact_at_dtype_precision_limits(spark, size):
    vectors = {n: [size, n] for n in range(12)}
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    assert collect_rows(top_k(vectors_df, vectors_df, 3)) == brute_force_top_k(
        vectors, vectors, 3
    )


def test_null_and_non_finite_vectors_are_excluded(spark):
    embeddings = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 0.0],
    ]
    rows = [
        *enumerate(embeddings),
        (None, [9.0, 9.0]),
        (1, [1.0, 1.0]),
        (1, [2.0, 0.0]),
    ]
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.withColumn("vector", quantise_vector("embedding"))
    vectors_df = with_conflicting_columns(
        vectors_df, "id", "shard", "block", "score", "rank", "query_id"
    )
    assert collect_rows(top_k(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = make_df(
        spark,
        [(0, [2**62]), (1, [-(2**62)]), (2, [2**61]), (3, [2**62])],
        VECTORS_SCHEMA,
    )
    actual = collect_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3), "rank", "vec_id", "score"
    )
    assert actual == [(1, 2, 2**63 - 1), (2, 3, 2**63 - 1), (3, 1, 1 - 2**63)]


def test_empty_input_or_only_self_match_returns_no_results(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(0, [1])], VECTORS_SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries_df, vectors_df, 5).isEmpty()
