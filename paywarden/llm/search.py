"""Exact top-k search by integer inner product, using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Vectors are
partitioned into shards and queries into blocks, both of bounded size. Each (block, shard) pair is
searched within one task, and only its top k results per query are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from paywarden.operators.frames import first_per_key
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved_with

_QUERY_BATCH_SIZE = 256
_MAX_SCORE = 2**63 - 1


def quantise_vector(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class _TopKBuffer:
    """The current top-k ``rows`` and ``scores`` for each query. Empty slots have row index -1."""

    def __init__(self, queries: int, k: int) -> None:
        self.rows = np.full((queries, k), -1)
        self.scores = np.full((queries, k), -_MAX_SCORE - 1)

    def offer(
        self, queries: np.ndarray, rows: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge newly scored rows into the given queries' top k. The lower row index wins ties."""
        k = self.rows.shape[1]
        candidates = np.flatnonzero(
            products >= self.scores[queries, -1:].astype(products.dtype)
        )
        query_indices = queries[candidates // len(rows)]
        rows = rows[candidates % len(rows)]
        scores = products.ravel()[candidates].astype(np.int64)
        beats_kth = (scores > self.scores[query_indices, -1]) | (
            rows < self.rows[query_indices, -1]
        )
        query_indices = np.append(queries.repeat(k), query_indices[beats_kth])
        rows = np.append(self.rows[queries], rows[beats_kth])
        scores = np.append(self.scores[queries], scores[beats_kth])
        order = np.lexsort((rows, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], queries)[:, None] + np.arange(k)
        ]
        self.rows[queries], self.scores[queries] = (
            rows[top_indices],
            scores[top_indices],
        )


class SortedLists:
    """A shard's row indices sorted by each dimension: all ascending lists, then all descending."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.concatenate([ascending, ascending[:, ::-1]])
        self.dimensions = np.tile(np.arange(vectors.shape[1]), 2)

    def best(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k rows, their scores and the number of rows scored.

        A query scans the lists that match the signs of its components, doubling the depth at each
        step. Queries advance in lockstep, so one matrix product scores the new rows for all active
        queries. The weighted sum of the last components read is an upper bound on the score of any
        unseen row. A row that equals the bound could still win a tie, so a query stops only when
        its kth score is strictly greater.
        """
        weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        uses_list = weights != 0
        uses_list[~uses_list.any(axis=1), 0] = True
        buffer = _TopKBuffer(len(queries), k)
        scored_counts = np.zeros(len(queries), int)
        active = np.arange(len(queries))
        seen = np.zeros(len(self.vectors), bool)
        depth = 0
        while len(active) and not seen.all():
            list_mask = uses_list[active].any(axis=0)
            scanned_rows = self.lists[list_mask, depth : max(2 * depth, 1)]
            depth += scanned_rows.shape[1]
            previously_seen = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            buffer.offer(
                active,
                new_rows,
                _saturating_matmul(queries[active], self.vectors[new_rows].T),
            )
            scored_counts[active] += len(new_rows)
            last_values = self.vectors[scanned_rows[:, -1], self.dimensions[list_mask]]
            upper_bounds = _saturating_matmul(
                weights[np.ix_(active, list_mask)], last_values
            ).astype(np.int64)
            active = active[buffer.scores[active, -1] <= upper_bounds]
        return buffer.rows, buffer.scores, scored_counts


def _saturating_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product, saturating at 64 bits."""
    products = left @ right
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix in the cheapest dtype that holds every score and bound exactly."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    magnitudes = np.abs(matrix.astype(float))
    score_bound = (magnitudes @ magnitudes.max(axis=0)).max()
    return matrix.astype(
        np.float32 if score_bound < 2**24 else float if score_bound < 2**52 else object
    )


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        matrix = _to_padded_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *queries["vector"].chunks])
        )
        sorted_lists = SortedLists(matrix[: len(ids)])
        query_matrix = matrix[len(ids) :]
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            # Fetch k + 1 results in case a query matches its own row.
            rows, scores, _ = sorted_lists.best(
                query_matrix[batch], min(k + 1, len(ids))
            )
            batch_query_ids = np.broadcast_to(query_ids[batch, None], rows.shape)
            not_self_match = ids[rows] != batch_query_ids
            in_top_k = not_self_match & (not_self_match.cumsum(axis=1) <= k)
            results.append(np.stack([batch_query_ids, ids[rows], scores])[:, in_top_k])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _partition_vectors(
    df: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with ``partition_col``, and the partition count."""
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    ).filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    deduplicated = first_per_key(vectors, ["id"], [F.col("vector")])
    saved_df, row_count = saved_with(
        deduplicated, F.count("*"), f"vectors-by-{partition_col}"
    )
    num_partitions = row_count // partition_size + 1
    return (
        saved_df.withColumn(partition_col, F.pmod(F.hash("id"), F.lit(num_partitions))),
        num_partitions,
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and an integer ``vector`` (see :func:`quantise_vector`); other
    columns are ignored. A query never matches the row with its own id, and returns all other rows
    if there are fewer than ``k``. The smaller id wins ties.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    smallest vector. Shorter vectors are zero-padded, and scores saturate at 64 bits.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k and the sizes must be at least 1")
    query_blocks, num_blocks = _partition_vectors(queries, "block", block_size)
    vector_shards, num_shards = _partition_vectors(vectors, "shard", shard_size)
    num_tasks = min(
        num_blocks * num_shards, get_shuffle_partitions(vectors.sparkSession)
    )
    # Assign searches to tasks round-robin, since Spark would size tasks by bytes, not compute cost.
    task_id = (
        (F.col("block").cast("long") * num_shards + F.col("shard")) % num_tasks
    ).cast("int")

    def replicate_and_group(
        df: DataFrame, partition_col: str, num_partitions: int
    ) -> GroupedData:
        replicated = df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        repartitioned = replicated.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return repartitioned.groupBy("task", "block", "shard")

    query_blocks = replicate_and_group(query_blocks, "shard", num_shards)
    vector_shards = replicate_and_group(vector_shards, "block", num_blocks)
    candidates = query_blocks.cogroup(vector_shards).applyInArrow(
        partial(_search_shard, k=k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
