"""A plain partitioned Parquet table with crash-safe upserts.

New files are staged under ``_journal``, which readers ignore, and then moved into place, so each
row is written only once. A partition with only inserts keeps its existing files. A partition that
loses a row is truncated first, with its retained rows also staged in the journal. The next writer
completes any interrupted commit. Assumes a single writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywarden import schemas
from paywarden.sources import lake
from paywarden.sources.folders import Folder

BROADCAST_BYTES = 64 * 2**20
# Upsert input column holding the partition path of the existing row being replaced, if any.
REPLACED_IN = "replaced_in"

_BYTES_PER_HASHED_ROW = 100
_ENTRY, _EMPTIED = "entry.json", "emptied"
# An upsert stages its new rows and its delete keys to separate directories in a single pass.
_KEY_ONLY = "key_only"
_ADDED = f"added/{_KEY_ONLY}=false"
_OUTGOING = f"added/{_KEY_ONLY}=true"
_CONCURRENT_FOLDERS = 16
_UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Write options for a dynamic partition overwrite with marker files that readers ignore.
_AS_MARKERS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.output.basename": "_emptied",
}


def partition_path(partition_by: Sequence[str] = schemas.ARRIVAL_DAY_COLUMNS) -> Column:
    """The folder of a row's partition, like ``year=2025/month=12/day=01``."""
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_by)
    )


def _run_in_parallel(action: Callable, *iterables: Collection) -> None:
    """Map ``action`` over the inputs in a thread pool, since storage operations are I/O-bound."""
    with ThreadPoolExecutor(_CONCURRENT_FOLDERS) as pool:
        list(pool.map(action, *iterables))


def _with_delete_keys(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``key``-only delete record for each row that replaces an existing one."""
    key_only_flags = F.when(F.isnull(REPLACED_IN), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    masked_cols = {
        name: F.when(~F.col(_KEY_ONLY), F.col(name))
        for name in rows.columns
        if name != key
    }
    return rows.withColumn(_KEY_ONLY, F.explode(key_only_flags)).withColumns(
        masked_cols
    )


class PartitionedTable:
    """A table partitioned by day or hash bucket, with few enough partitions to list by path.

    An unpartitioned table has the single partition "" and keeps its journal in a sibling
    directory. With ``as_lines``, data is stored as gzipped text lines, as in the raw area.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = schemas.ARRIVAL_DAY_COLUMNS,
        as_lines: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._as_lines = as_lines
        journal = Folder(
            spark, path.rstrip("/") + ("/_journal" if partition_by else "._journal")
        )
        self._pending = journal / "pending"
        self._applied = journal / "applied"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if self._as_lines:
            rows = lake.read_raw_lines(self.spark, self.folder.path)
        else:
            rows = self.spark.read.schema(self.schema).parquet(self.folder.path)
        if partitions is not None:
            rows = rows.filter(partition_path(self.partition_by).isin(*partitions))
        return rows.select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        return set(rows.agg(self._occupied()).first()[0])

    def open_for_writing(self) -> "PartitionedTable":
        """Create the table directory if needed and recover any interrupted commit."""
        self.folder.create()
        for name in self._pending.names():
            if (self._pending / name / _ENTRY).exists():
                self._publish(self._pending / name)
        return self

    def has_applied(self, change: str) -> bool:
        return (self._applied / change).exists()

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from this table."""
        if partitions:
            with self._pending.scratch("change") as staging:
                metrics = self._stage(rows.select(*self.schema.names), staging / "kept")
                self._commit(
                    staging,
                    uuid.uuid4().hex,
                    list(partitions),
                    {"kept": metrics["filled"]},
                )

    def upsert(self, rows: DataFrame, key: str, change: str) -> None:
        """Insert ``rows`` and delete existing rows that match on the string column ``key``.

        The ``REPLACED_IN`` column gives the partition of each existing row. If the delete keys are
        small enough to broadcast, the retained rows are rewritten without a shuffle. Callers that
        need idempotency should first check :meth:`has_applied` with the ``change`` ID.
        """
        is_update = F.isnotnull(REPLACED_IN)
        with self._pending.scratch("change") as staging:
            metrics = self._stage(
                self._clustered(_with_delete_keys(rows, key), _KEY_ONLY),
                staging / "added",
                _KEY_ONLY,
                filled=F.collect_set(
                    F.when(~F.col(_KEY_ONLY), partition_path(self.partition_by))
                ),
                vacated=F.collect_set(REPLACED_IN),
                key_bytes=F.sum(
                    F.when(is_update, F.octet_length(key) + _BYTES_PER_HASHED_ROW)
                ),
            )
            vacated = metrics["vacated"]
            filled = {_ADDED: metrics["filled"]}
            if vacated:
                delete_keys_df = self._staged(staging / _OUTGOING).select(key)
                if metrics["key_bytes"] <= BROADCAST_BYTES:
                    retained_df = self.read(vacated).join(
                        F.broadcast(delete_keys_df), key, "left_anti"
                    )
                else:
                    retained_df = self._clustered(
                        self.read(vacated).join(delete_keys_df, key, "left_anti")
                    )
                filled["kept"] = self._stage(retained_df, staging / "kept")["filled"]
            self._commit(staging, change, vacated, filled)

    def replace_with_nothing(self, partitions: Collection[str]) -> None:
        """Truncate any number of partitions in a single Spark job.

        Dynamic partition overwrite skips partitions with no output rows, so each one gets a blank
        marker file, which readers ignore as they do ``_SUCCESS``.
        """
        self._require_plain(partitions)
        if not partitions:
            return
        if self.partition_by:
            paths_df = self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(list(partitions))).alias("folder")
            )
            partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
            markers_df = paths_df.select(
                F.lit(""), *(partition_values[n].alias(n) for n in self.partition_by)
            )
            writer = markers_df.write.format("text").options(**_AS_MARKERS)
        else:
            # Write an empty Parquet file to preserve the schema, which is stored nowhere else.
            writer = self._writer(self.spark.read.schema(self.schema).parquet())
        writer = writer.partitionBy(*self.partition_by).options(**_UNMARKED)
        writer.save(self.folder.path, mode="overwrite")

    def _require_plain(self, partitions: Collection[str]) -> None:
        """Validate partition paths to prevent path traversal, as the values come from the data."""
        pattern = re.compile("/".join(rf"{name}=\w+" for name in self.partition_by))
        for partition in partitions:
            if not pattern.fullmatch(partition):
                raise ValueError(f"{partition!r} is not the name of a partition folder")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self._as_lines:
            return rows.write.format("text").option("compression", "gzip")
        return rows.write.format("parquet")

    def _occupied(self) -> Column:
        return F.collect_set(partition_path(self.partition_by))

    def _clustered(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return rows.select(*self.schema.names, *extra_cols).hint(
            "rebalance", *self.partition_by
        )

    def _stage(
        self,
        rows: DataFrame,
        folder: Folder,
        *outer_partition_cols: str,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Stage rows in the journal; return ``metrics`` plus the partitions written (``filled``).

        ``outer_partition_cols`` become directory levels above the table's own partitions.
        """
        metrics.setdefault("filled", self._occupied())
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self._writer(rows).partitionBy(*outer_partition_cols, *self.partition_by).save(
            folder.path
        )
        return observation.get

    def _staged(self, folder: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder.path)

    def _commit(
        self,
        staging: Folder,
        change: str,
        vacated: list[str],
        filled: dict[str, list[str]],
    ) -> None:
        """Write the journal entry, which is the commit point, then publish the change."""
        self._require_plain(sum(filled.values(), vacated))
        entry = {"change": change, "vacated": vacated, "filled": filled}
        staging.write_marker(_ENTRY, json.dumps(entry))
        self._publish(staging)

    def _publish(self, staging: Folder) -> None:
        entry = json.loads(staging.read_marker(_ENTRY))
        if self.has_applied(entry["change"]):
            return
        if entry["vacated"] and not (staging / _EMPTIED).exists():
            self.replace_with_nothing(entry["vacated"])
            staging.write_marker(_EMPTIED)
        for subdir, partitions in entry["filled"].items():
            sources = [staging / subdir / name for name in partitions]
            _run_in_parallel(
                Folder.move_to, sources, [self.folder / name for name in partitions]
            )
        self._applied.write_marker(entry["change"])
