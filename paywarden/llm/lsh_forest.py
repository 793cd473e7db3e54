"""An LSH forest implemented as a single distributed sort.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each
tree labels documents with their MinHash signature, starting at a different offset, and sorts by
that label, so labels with longer common prefixes sort closer together. A region is a run of labels
that share their first ``min_depth`` digits. A region too large for pairwise comparison is split
recursively where adjacent labels have the shortest common prefix. Dense regions therefore grow
deeper until their leaves fit the size limits, while sparse regions stay shallow.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.batches import to_list_array, lengths_to_offsets
from paywarden.llm.minhash import DIGIT_BYTES
from paywarden.session import get_shuffle_partitions

# Regions are also split at partition boundaries and when a task's buffer is full. Each happens at
# most about once per this many entries.
_FEWEST_PER_TASK = _MOST_HELD = 2**16


class ForestParams(NamedTuple):
    """LSH forest parameters.

    Two sets with similarity s share no region with probability ``(1 - s**min_depth) ** trees``:
    five in a million at 0.75. A leaf holds at most ``leaf_size`` documents. It is split further if
    their total shingle count exceeds ``leaf_shingles``, but that limit always allows four.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 11
    leaf_size: int = 256
    leaf_shingles: int = 2**20

    def digits(self) -> int:
        """Return the signature length in digits."""
        return max(self.trees * self.min_depth, self.max_depth)

    def _deepened(
        self, start: int, end: int, prefix_lengths: np.ndarray, cum_shingles: np.ndarray
    ) -> list[int]:
        """Find a region's split points: the shortest common prefixes, nearest the middle first."""
        splits, stack = [], [(start, end)]
        while stack:
            start, end = stack.pop()
            if (
                end - start > self.leaf_size
                or cum_shingles[end] - cum_shingles[start] > self.leaf_shingles
            ):
                inner_lengths = prefix_lengths[start + 1 : end]
                candidates = (
                    start + 1 + np.flatnonzero(inner_lengths == inner_lengths.min())
                )
                splits.append(candidates[np.abs(2 * candidates - start - end).argmin()])
                stack += [(start, splits[-1]), (splits[-1], end)]
        return splits

    def _leaves_of(
        self, entries: pa.RecordBatch, prefix_lengths: np.ndarray, at_boundary: bool
    ) -> pa.RecordBatch:
        """Build leaves, dropping singleton regions unless first and at a partition boundary."""
        region_bounds = np.append(
            np.flatnonzero(prefix_lengths < self.min_depth), len(prefix_lengths)
        )
        cum_shingles = lengths_to_offsets(
            entries["n_shingles"].to_numpy().clip(max=self.leaf_shingles // 4)
        )
        sizes = np.diff(region_bounds)
        oversized = (sizes > self.leaf_size) | (
            np.diff(cum_shingles[region_bounds]) > self.leaf_shingles
        )
        splits = [
            self._deepened(*region_bounds[r : r + 2], prefix_lengths, cum_shingles)
            for r in oversized.nonzero()[0]
        ]
        leaf_bounds = np.sort(np.concatenate([region_bounds, *splits]))
        sizes = sizes[np.searchsorted(region_bounds, leaf_bounds[:-1], "right") - 1]
        leaves = {
            "label": entries["label"].take(leaf_bounds[:-1]),
            "region_size": sizes,
            "ids": to_list_array(leaf_bounds, entries["doc_id"]),
        }
        return pa.record_batch(leaves).filter(
            (sizes > 1) | (at_boundary & (leaf_bounds[:-1] == 0))
        )

    def cut(
        self, batches: Iterator[pa.RecordBatch], *, tasks: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a sorted partition's leaves, buffering each batch's last region for the next."""
        partition_id = TaskContext.get().partitionId()
        buffer: list[pa.RecordBatch] = []
        at_boundary = partition_id > 0
        for batch in batches:
            entries = pa.concat_batches([*buffer, batch])
            prefix_lengths = _common_prefix_lengths(entries["label"])
            flush_end = np.flatnonzero(prefix_lengths < self.min_depth)[-1]
            if len(prefix_lengths) - flush_end > _MOST_HELD:
                flush_end = len(prefix_lengths) - 2
            yield self._leaves_of(
                entries[:flush_end], prefix_lengths[:flush_end], at_boundary
            )
            buffer = [entries[flush_end:]]
            at_boundary = at_boundary and not flush_end
        for remainder in buffer:
            yield self._leaves_of(
                remainder,
                _common_prefix_lengths(remainder["label"]),
                partition_id < tasks - 1,
            )


def _common_prefix_lengths(labels: pa.Array) -> np.ndarray:
    """Count the leading digits each label shares with the previous one; -1 across trees."""
    width = len(labels[0].as_py())
    fixed = labels.cast(pa.binary(width))
    data = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    is_equal = data[width:].reshape(-1, width) == data[:-width].reshape(-1, width)
    prefix_bytes = np.where(is_equal.all(axis=1), width, is_equal.argmin(axis=1))
    return (np.append(0, prefix_bytes) - 1) // DIGIT_BYTES


def build_forest_leaves(
    sketches: DataFrame, size: int, forest: ForestParams
) -> DataFrame:
    """Build the leaves of all regions where documents collide; ``size`` is the number of sketches.

    Each row has the leaf's document ``ids``, its ``region`` and that region's size within one
    partition. ``leaf`` is a hash of the ids, so identical leaves from different trees share a key.
    """
    cyclic_signature = F.concat("signature", "signature")
    stride = DIGIT_BYTES * forest.min_depth
    length = DIGIT_BYTES * forest.max_depth
    labels = (
        F.concat(
            F.lit(bytes([tree])),
            F.substring(cyclic_signature, 1 + tree * stride, length),
        )
        for tree in range(forest.trees)
    )
    entries = sketches.select(
        F.explode(F.array(*labels)).alias("label"), "doc_id", "n_shingles"
    )
    max_partitions = size * forest.trees // _FEWEST_PER_TASK + 1
    n_partitions = min(max_partitions, get_shuffle_partitions(sketches.sparkSession))
    sort_cols = "label", "doc_id"
    sorted_entries = entries.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    build_leaves = partial(forest.cut, tasks=n_partitions)
    leaves = sorted_entries.mapInArrow(
        build_leaves, "label binary, region_size long, ids array<long>"
    )
    return leaves.select(
        F.xxhash64(F.substring("label", 1, 1 + stride)).alias("region"),
        "region_size",
        F.xxhash64(F.sort_array("ids")).alias("leaf"),
        "ids",
    )
