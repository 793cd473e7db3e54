"""Exact search for similar pairs that were separated when oversized LSH forest buckets were split.

An oversized bucket (the ``crowd`` column) mostly holds duplicates of one text, which are already
in the same group, or texts that share only one passage. Neither case needs pairwise comparison: a
shingle unique to one group cannot contribute to an overlap with another group, which gives an
upper bound on every remaining similarity. Documents that this bound cannot prune are
hash-partitioned into blocks, which are then compared pairwise.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    chunks,
    find_run_starts,
    count_unique,
)
from paywarden.llm.lsh_forest import ForestParams
from paywarden.llm.minhash import build_shingle_sets
from paywarden.llm.words import mix64
from paywarden.operators.frames import join_group_summary, broadcast_if_small
from paywarden.sources.folders import Folder
from paywarden.workspace import saved, saved_with

# Bytes of text that a task pre-aggregates at a time, and shingles counted per shard afterwards.
_REDUCED_BYTES = 4 * CHUNK_BYTES
_SHINGLES_PER_SHARD = 2**19
_SHARDED = "sign long, shard long, keys array<long>, groups array<long>"


def _get_group_bounds_per_key(
    keys: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys and the minimum and maximum group ID for each."""
    order = np.argsort(keys)
    keys, groups = keys[order], groups[order]
    run_starts = find_run_starts(keys)
    return (
        keys[run_starts],
        np.minimum.reduceat(groups, run_starts),
        np.maximum.reduceat(groups, run_starts),
    )


def _partition_keys(
    keys: np.ndarray, groups: np.ndarray, sign: int, shards: int
) -> pa.RecordBatch:
    """Partition the keys into one row per shard.

    At most two groups are emitted per key, which is enough to show that the key is shared.
    """
    keys, min_groups, max_groups = _get_group_bounds_per_key(
        keys.view(np.int64), groups
    )
    is_shared = min_groups != max_groups
    keys, groups = np.append(keys, keys[is_shared]), np.append(
        min_groups, max_groups[is_shared]
    )
    order = np.argsort(keys % shards, kind="stable")
    shard_ids, shard_sizes = count_unique(keys % shards)
    list_arrays = (
        to_list_array(lengths_to_offsets(shard_sizes), values[order])
        for values in (keys, groups)
    )
    columns = [np.full(len(shard_ids), sign), shard_ids, *list_arrays]
    return pa.record_batch(columns, names=["sign", "shard", "keys", "groups"])


def _emit_group_keys(
    batches: Iterator[pa.RecordBatch], *, width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit keys that add their ``sign`` to a group's count when they are exclusive to that group.

    Keys with sign -1 are the raw shingles, which subtracts the group's exclusive shingles. Keys
    with sign 1 are salted with the group ID, which counts all of its distinct shingles. These are
    skipped for singleton groups (``alone``), whose total is already known.
    """
    for batch in batches:
        for chunk in chunks(batch["text"], _REDUCED_BYTES):
            shingle_sets = build_shingle_sets(batch["text"][chunk], width)
            shingles = np.concatenate(shingle_sets)
            sizes = [len(s) for s in shingle_sets]
            groups = np.repeat(batch["group"][chunk].to_numpy(), sizes)
            yield _partition_keys(shingles, groups, -1, shards)
            non_singleton = ~np.repeat(
                batch["alone"][chunk].to_numpy(zero_copy_only=False), sizes
            )
            shingles = shingles[non_singleton]
            groups = groups[non_singleton]
            yield _partition_keys(
                shingles ^ mix64(groups.view(np.uint64)), groups, 1, shards
            )


def _count_exclusive_keys(shard: pa.Table) -> pa.Table:
    """Count the keys in the shard that are exclusive to each group, multiplied by ``sign``."""
    keys, groups = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("keys", "groups")
    )
    _, min_groups, max_groups = _get_group_bounds_per_key(keys, groups)
    groups, counts = count_unique(min_groups[min_groups == max_groups])
    return pa.table({"group": groups, "count": counts * shard["sign"][0].as_py()})


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, width: int, size: int, total_shingles: int
) -> DataFrame:
    """Count the shingles each group has ``shared`` with another group: total minus exclusive.

    ``size`` is the row count of ``members`` and ``total_shingles`` is their combined shingle
    count. Map-side aggregation means a passage common to a whole bucket is shuffled only twice per
    chunk of text, no matter how many groups the chunk contains.
    """
    group_stats = members.groupBy("group").agg(
        (F.min("doc_id") == F.max("doc_id")).alias("alone"),
        F.max("n_shingles").alias("count"),
    )
    docs = join_group_summary(
        members.select("doc_id", "group").distinct(),
        group_stats.drop("count"),
        ["group"],
    )
    group_texts = texts.join(broadcast_if_small(docs, size), "doc_id").select(
        "group", "alone", "text"
    )
    shards = total_shingles // _SHINGLES_PER_SHARD + 1
    group_keys = group_texts.mapInArrow(
        partial(_emit_group_keys, width=width, shards=shards), _SHARDED
    )
    counts = group_keys.groupBy("sign", "shard").applyInArrow(
        _count_exclusive_keys, "group long, count long"
    )
    counts = counts.union(group_stats.filter("alone").drop("alone"))
    return counts.groupBy("group").agg(F.sum("count").alias("shared"))


def _with_max_match_size(
    members: DataFrame, counts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the members that could match another group, with their ``size`` and ``reach``.

    ``reach`` is the size of the largest shingle set that could still meet the similarity
    threshold, assuming the overlap includes every shingle that the member's group shares.
    """
    size = F.col("n_shingles")
    with_max_overlap = join_group_summary(members, counts, ["group"]).withColumn(
        "most", F.least("shared", size)
    )
    max_match_size = F.expr(f"most * {100 + threshold_pct} div {threshold_pct}") - size
    return with_max_overlap.filter(100 * F.col("most") >= threshold_pct * size).select(
        "crowd", "doc_id", "group", size.alias("size"), max_match_size.alias("reach")
    )


def _filter_by_match_size(members: DataFrame) -> DataFrame:
    """Drop members whose size bounds rule out a match with every member of their bucket."""
    bound_aggs = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    with_bounds = join_group_summary(
        members, members.groupBy("crowd").agg(*bound_aggs), ["crowd"], "inner"
    )
    return with_bounds.filter("reach >= smallest AND size <= farthest").select(
        *members.columns
    )


def _assign_block_pairs(members: DataFrame, forest: ForestParams) -> DataFrame:
    """Replicate each document for every block pair it belongs to, with the pair ID as ``leaf``.

    A block is roughly the size of a leaf. The blocks of a bucket's largest group are numbered
    last and are not paired with each other.
    """
    capacity = forest.leaf_shingles
    weight = F.greatest(
        F.lit(max(capacity // forest.leaf_size, 1)),
        F.least("size", F.lit(capacity // 4)),
    )
    group_weights = members.groupBy("crowd", "group").agg(F.sum(weight).alias("load"))
    bucket_stats = group_weights.groupBy("crowd").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / capacity).alias("first_blocks"),
        F.ceil(F.max("load") / capacity).alias("last_blocks"),
    )
    other_blocks = F.col("first_blocks")
    largest_blocks = F.col("last_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("group") == F.col("largest")
    block = F.when(
        in_largest, other_blocks + F.pmod(doc_hash, largest_blocks)
    ).otherwise(F.pmod(doc_hash, other_blocks))
    partners = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    block_pairs = join_group_summary(
        members, bucket_stats.filter(other_blocks > 0), ["crowd"], "inner"
    ).select(
        "crowd", "doc_id", block.alias("block"), F.explode(partners).alias("partner")
    )
    pair_id = F.xxhash64(
        "crowd", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.filter("block != partner").select(
        pair_id.alias("leaf"), "doc_id"
    )


def build_remaining_comparisons(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold_pct: int,
    forest: ForestParams,
    scratch: Folder,
) -> DataFrame | None:
    """Return new leaves as (leaf, doc_id) rows, or None if there is nothing left to compare.

    ``members`` has the columns ``crowd`` (the bucket ID), ``doc_id``, ``n_shingles`` and ``group``
    (the document's current group). Any two documents in a bucket that meet the similarity
    threshold and are not yet in the same group are guaranteed to share a new leaf.
    """
    buckets = members.groupBy("crowd").agg(
        (F.min("group") != F.max("group")).alias("mixed")
    )
    unresolved = join_group_summary(
        members, buckets.filter("mixed").select("crowd"), ["crowd"], "inner"
    )
    metrics = F.struct(F.count("*"), F.sum("n_shingles"))
    unresolved, (row_count, total_shingles) = saved_with(
        unresolved, metrics, "mixed-crowds", scratch
    )
    if not row_count:
        return None
    matchable = _with_max_match_size(
        unresolved,
        _count_shared_shingles(unresolved, texts, width, row_count, total_shingles),
        threshold_pct,
    )
    candidates = _filter_by_match_size(saved(matchable, "contenders", scratch))
    leaves, row_count = saved_with(
        _assign_block_pairs(candidates, forest), F.count("*"), "blocks", scratch
    )
    return leaves if row_count else None
