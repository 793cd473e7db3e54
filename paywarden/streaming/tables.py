"""Exactly-once Parquet sinks for ``foreachBatch``.

Each batch writes to its own directories and then writes a commit marker. Readers see only
committed batches. A batch replayed after a failure overwrites its uncommitted directories, or is
not written again if it was already committed.

Ranges of committed batches are compacted into one directory each, so a reader opens a few dozen
directories for recent batches and one per 1,024 older batches. Reads never list the directories
that contain the batches.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paywarden.operators.frames import first_per_key, union_all
from paywarden.session import overridden
from paywarden.sources.folders import Folder

SNAPSHOT_EVERY = 64
# Snapshots do not reduce the rows read from an insert-only table, so take them less often.
GROWING_SNAPSHOT_EVERY = 8192
# Number of batches per compaction level; each must be a multiple of the previous one.
MERGED_RUNS = (32, 1024)

_MOST_FETCHED_MARKERS = 10_000
_ADAPTIVE = "spark.sql.adaptive.enabled"


def _marker_name(batch_range: range) -> str:
    return (
        f"{batch_range.start}-{batch_range.stop - 1}"
        if len(batch_range) > 1
        else str(batch_range.start)
    )


class BatchLog:
    """An append-only table of ``batch=N`` directories, optionally nested under a partition column.

    Every batch must be appended or skipped in order, starting from 0.
    """

    def __init__(
        self, folder: Folder, schema: str, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._markers = folder / "_batches"
        self._fetched: dict[range, dict[str, Any]] = {}

    def last_batch(self) -> int:
        """Find the last committed batch ID by binary search; return -1 if there is none."""

        def is_uncommitted(batch_id: int) -> bool:
            return not (self._markers / str(batch_id)).exists()

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_uncommitted)
            - 1
        )

    def figures(self, batch_id: int) -> dict[str, Any] | None:
        """Return the stats :meth:`append` recorded for a batch, or None if it is uncommitted."""
        return self._marker(range(batch_id, batch_id + 1))

    def append(
        self, batch_id: int, rows: DataFrame, **aggregates: Column
    ) -> dict[str, Any]:
        """Write a batch and return its row count (``rows``) and the given aggregates."""
        committed_stats = self.figures(batch_id)
        if committed_stats is not None:
            # A stateful query commits its state only when its output is fully consumed.
            rows.write.format("noop").mode("overwrite").save()
            return committed_stats
        self._merge_runs_before(batch_id)
        return self._store(range(batch_id, batch_id + 1), rows, **aggregates)

    def skip(self, batch_id: int) -> None:
        """Commit an empty batch without running a Spark job to write it."""
        if self.figures(batch_id) is None:
            self._merge_runs_before(batch_id)
            self._mark_empty(range(batch_id, batch_id + 1))

    def read(
        self, batch_ids: range | None = None, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        if batch_ids is None:
            batch_ids = range(self.last_batch() + 1)
        paths_by_root: dict[str, list[str]] = {}
        for batch_range, marker in self._runs_covering(batch_ids):
            root, name = self._place(batch_range)
            for value in marker.get("partitions", [None] if marker["rows"] else []):
                if partitions is None or value in partitions:
                    parent = (
                        root if value is None else root / f"{self.partition_by}={value}"
                    )
                    paths_by_root.setdefault(root.path, []).append((parent / name).path)
        reader = self.folder.spark.read.schema(f"{self.schema}, batch long")
        if not paths_by_root:
            # limit(0) lets the optimizer treat this as an empty relation and eliminate its joins.
            return reader.parquet().limit(0)
        dfs = (
            reader.option("basePath", root).parquet(*paths)
            for root, paths in paths_by_root.items()
        )
        return union_all(dfs).drop("run")

    def _marker(self, batch_range: range) -> dict[str, Any] | None:
        """Read a commit marker. Markers are immutable, so they are cached after the first read."""
        if batch_range not in self._fetched and (
            marker_json := self._markers.read_marker(_marker_name(batch_range))
        ):
            if len(self._fetched) >= _MOST_FETCHED_MARKERS:
                self._fetched.clear()
            self._fetched[batch_range] = json.loads(marker_json)
        return self._fetched.get(batch_range)

    def _mark_empty(self, batch_range: range) -> None:
        self._markers.write_marker(_marker_name(batch_range), json.dumps({"rows": 0}))

    def _place(self, batch_range: range) -> tuple[Folder, str]:
        """Return a batch range's root directory and its leaf directory name in each partition."""
        if len(batch_range) > 1:
            return (
                self.folder / f"_merged/runs_of_{len(batch_range)}",
                f"run={batch_range.start}",
            )
        return self.folder, f"batch={batch_range.start}"

    def _runs_covering(
        self, batch_ids: range
    ) -> Iterator[tuple[range, dict[str, Any]]]:
        """Yield the largest committed ranges that cover these batches, with their markers."""
        start = batch_ids.start
        while start < batch_ids.stop:
            aligned_lengths = (
                n
                for n in (1, *MERGED_RUNS)
                if start % n == 0 and start + n <= batch_ids.stop
            )
            for batch_range in [
                range(start, start + length) for length in aligned_lengths
            ][::-1]:
                if marker := self._marker(batch_range):
                    break
            else:
                raise FileNotFoundError(f"{self.folder.path} has no batch {start}")
            yield batch_range, marker
            start = batch_range.stop

    def _merge_runs_before(self, batch_id: int) -> None:
        for length in MERGED_RUNS:
            batch_range = range(batch_id - length, batch_id)
            if not batch_id or batch_id % length or self._marker(batch_range):
                continue
            if any(marker["rows"] for _, marker in self._runs_covering(batch_range)):
                self._store(batch_range, self.read(batch_range))
            else:
                self._mark_empty(batch_range)

    def _store(
        self, batch_range: range, rows: DataFrame, **aggregates: Column
    ) -> dict[str, Any]:
        aggregates["rows"] = F.count("*")
        if self.partition_by:
            aggregates["partitions"] = F.collect_set(self.partition_by)
            rows = rows.hint("rebalance", self.partition_by)
        observation = Observation()
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        # Streaming queries may disable AQE, which rebalancing and skew join handling depend on.
        aqe_disabled = rows.sparkSession.conf.get(_ADAPTIVE) == "false"
        with overridden(rows.sparkSession, {_ADAPTIVE: "true"} if aqe_disabled else {}):
            self._write(rows, *self._place(batch_range))
        self._markers.write_marker(
            _marker_name(batch_range), json.dumps(observation.get)
        )
        return observation.get

    def _write(self, rows: DataFrame, root: Folder, name: str) -> None:
        if self.partition_by:
            column, value = name.split("=")
            writer = rows.withColumn(column, F.lit(value)).write.mode("overwrite")
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(self.partition_by, column).parquet(root.path)
        else:
            rows.write.parquet((root / name).path, mode="overwrite")


class LiveTable:
    """A keyed merge-on-read table that writes only the rows changed by each batch.

    A full snapshot is written instead every ``snapshot_every`` batches, which bounds the number
    of deltas a reader must merge.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ) -> None:
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._log = BatchLog(folder, f"{schema}, removed boolean")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of the given batch (default: the last committed batch)."""
        batch_id = self._log.last_batch() if batch_id is None else batch_id
        snapshot_id = self._snapshot_for(batch_id)
        rows = self._log.read(range(snapshot_id, min(snapshot_id, batch_id) + 1))
        if batch_id > snapshot_id:
            rows = self._merged(
                rows, self._log.read(range(snapshot_id + 1, batch_id + 1))
            )
        return rows.drop("removed", "batch")

    def update(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply upserts and deletes. Must be called for every batch.

        An upsert takes precedence over a delete of the same key.
        """
        changes = upserts.withColumn("removed", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(
                *self.keys, F.lit(True).alias("removed")
            ).distinct()
            changes = union_all([changes, tombstones])
        if batch_id == 0:
            changes = changes.filter(~F.col("removed"))
        elif batch_id == self._snapshot_for(batch_id):
            versioned_changes = changes.withColumn("batch", F.lit(batch_id))
            changes = self._merged(self.read(batch_id - 1), versioned_changes).drop(
                "batch"
            )
        self._log.append(batch_id, changes)

    def _snapshot_for(self, batch_id: int) -> int:
        return batch_id - batch_id % self.snapshot_every if batch_id > 0 else 0

    def _merged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        latest_changes = first_per_key(
            changes, self.keys, [F.desc("batch"), F.asc("removed")]
        )
        unchanged = snapshot.join(changes, self.keys, "left_anti").select(
            *snapshot.columns
        )
        return union_all([unchanged, latest_changes.filter(~F.col("removed"))])
