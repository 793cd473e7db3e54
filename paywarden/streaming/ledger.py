"""Stateful deduplication of streamed payments, handling resends and out-of-order delivery.

For each transaction, the message with the lowest sequence number is the active version. It is
kept in Spark's state store without a watermark, because a duplicate may arrive arbitrarily
late. The cost of a batch therefore scales with its own size rather than with the history.

Batches need not arrive in sequence order. When a lower sequence number arrives late, the
previously active version is retracted, so outputs never depend on batch boundaries.
"""

from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paywarden.functions.times import period_index
from paywarden.operators.frames import join_group_summary, bloom_prefilter
from paywarden.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions
from paywarden.sources.folders import Folder
from paywarden.streaming.job import INTERVAL_SECONDS, StreamJob
from paywarden.streaming.messages import decode_payments
from paywarden.streaming.tables import BatchLog

VERSION_KEY = ["transaction_id", "sequence_number"]

# One state row per transaction would exceed the heap, so use RocksDB to keep state on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def select_new_versions(payments: DataFrame) -> DataFrame:
    """Return the payment versions that become active in each batch, for update output mode.

    ``counted_at`` is the batch timestamp, which Spark fixes per batch and reuses on replay.
    ``replaces_since`` is null for a new transaction; otherwise it is the time the transaction
    was first seen, which bounds the lookback for the superseded version.
    """
    batch_time_ms = F.unix_millis(F.current_timestamp())
    version = F.struct(*payments.drop("transaction_id").columns, "counted_at")
    state = (
        payments.withColumn("counted_at", batch_time_ms)
        .groupBy("transaction_id")
        .agg(
            F.min_by(version, F.struct("sequence_number", "counted_at")).alias(
                "version"
            ),
            F.min("counted_at").alias("first_seen"),
            F.max("counted_at").alias("last_seen"),
        )
    )
    replaces_since = F.when(
        F.col("first_seen") != F.col("last_seen"), F.col("first_seen")
    )
    return state.filter(F.col("version.counted_at") == batch_time_ms).select(
        "transaction_id", "version.*", replaces_since.alias("replaces_since")
    )


@dataclass(frozen=True)
class LedgerChanges:
    """One batch's ledger changes. ``withdrawn`` is None in the usual case of no retractions."""

    batch: int
    added: DataFrame
    withdrawn: DataFrame | None
    event_hours: frozenset[int]

    @property
    def changed(self) -> DataFrame:
        return (
            self.added
            if self.withdrawn is None
            else self.added.unionByName(self.withdrawn)
        )


class Ledger:
    """Deduplicated payments, stored as two append-only logs: versions and their rare retractions.

    Entries include their UTC event hour and day since the Unix epoch. With ``by_event_day`` they
    are partitioned by that day, so a time range can be read without scanning the full history:
    other day partitions are pruned, and Parquet statistics skip the other hours.
    """

    def __init__(self, folder: Folder, schema: str, by_event_day: bool) -> None:
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        entry_schema = f"{schema}, counted_at long, replaces_since long, event_hour long, event_day long"
        self._entries = BatchLog(
            folder / "payments", entry_schema, "event_day" if by_event_day else None
        )
        self._withdrawals = BatchLog(
            folder / "withdrawn", f"{entry_schema}, counted_in long"
        )

    def record(self, batch_id: int, versions: DataFrame) -> LedgerChanges:
        """Append the output of :func:`select_new_versions` and retract superseded versions."""
        current_batch = range(batch_id, batch_id + 1)
        event_hours = F.collect_set("event_hour")
        entries = versions.withColumns(
            {
                "event_hour": period_index(F.col("transaction_ts"), timedelta(hours=1)),
                "event_day": period_index(F.col("transaction_ts"), timedelta(days=1)),
            }
        )
        max_counted_at = F.greatest(
            F.max("counted_at"), F.lit(self._clock(batch_id - 1) if batch_id else 0)
        )
        aggregates = {
            "hours": event_hours,
            "since": F.min("replaces_since"),
            "clock": max_counted_at,
        }
        entry_stats = self._entries.append(batch_id, entries, **aggregates)
        added = self._entries.read(current_batch)
        if entry_stats["since"] is None:
            self._withdrawals.skip(batch_id)
            return LedgerChanges(
                batch_id,
                added.select(*self.columns),
                None,
                frozenset(entry_stats["hours"]),
            )
        replacements = added.filter(F.isnotnull("replaces_since"))
        prior_versions = self._counted(
            range(self._batch_at(entry_stats["since"], batch_id), batch_id)
        )
        candidates = bloom_prefilter(prior_versions, replacements, "transaction_id")
        superseded = candidates.join(replacements, "transaction_id", "left_semi")
        superseded = superseded.withColumnRenamed("batch", "counted_in")
        retraction_stats = self._withdrawals.append(
            batch_id, superseded, hours=event_hours
        )
        return LedgerChanges(
            batch_id,
            added.select(*self.columns),
            self._withdrawals.read(current_batch).select(*self.columns),
            frozenset(entry_stats["hours"] + retraction_stats["hours"]),
        )

    def read(
        self, batch_id: int | None = None, hours: Collection[int] | None = None
    ) -> DataFrame:
        """Read payments as of the given or last committed batch, optionally by event hour."""
        batch_id = self._withdrawals.last_batch() if batch_id is None else batch_id
        return self._counted(range(batch_id + 1), hours).select(*self.columns)

    def since_undisturbed(
        self, batch_id: int, keys: DataFrame
    ) -> tuple[int, DataFrame]:
        """Return a baseline batch ID for the given keys, and their payments added after it.

        None of the keys' payments active at the baseline have since been retracted, so their
        aggregates as of that batch are still valid and only later payments need to be read.
        """
        start, earliest = batch_id + 1, batch_id
        while earliest is not None and earliest < start:
            start, retractions = earliest, self._withdrawals.read(
                range(earliest, start)
            )
            key_retractions = join_group_summary(
                retractions, keys, keys.columns, "left_semi"
            )
            earliest = key_retractions.agg(F.min("counted_in")).first()[0]
        later_payments = join_group_summary(
            self._counted(range(start, batch_id + 1)), keys, keys.columns, "left_semi"
        )
        return start - 1, later_payments.select(*self.columns)

    def _clock(self, batch_id: int) -> int:
        """Return the maximum ``counted_at`` up to and including the given batch."""
        return self._entries.figures(batch_id)["clock"]

    def _batch_at(self, timestamp_ms: int, end_batch_id: int) -> int:
        """Find the first batch with a ``counted_at`` at or after the given timestamp."""
        return bisect_left(range(end_batch_id), timestamp_ms, key=self._clock)

    def _folders(self, hours: Collection[int] | None) -> set[int] | None:
        can_prune = hours is not None and self._entries.partition_by
        return {hour // 24 for hour in hours} if can_prune else None

    def _counted(
        self, batch_ids: range, hours: Collection[int] | None = None
    ) -> DataFrame:
        """Return the versions added in these batches and still active after the last one."""
        entries = self._entries.read(batch_ids, self._folders(hours))
        if hours is not None:
            entries = entries.filter(F.col("event_hour").isin(*hours))
        return entries.join(self._withdrawals.read(batch_ids), VERSION_KEY, "left_anti")


class LedgerJob(StreamJob):
    """Base class for jobs that process deduplicated payments, each using its own ledger."""

    # DDL for the columns the job needs besides transaction ID, sequence number and event time.
    fields: str
    by_event_day = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        base_schema = (
            "transaction_id string, sequence_number long, transaction_ts timestamp"
        )
        self.ledger = Ledger(
            self.folder, f"{base_schema}, {self.fields}", self.by_event_day
        )

    def _prepare(self, payments: DataFrame) -> DataFrame:
        """Add the derived columns in ``fields`` that are not part of the payment schema."""
        return payments

    def _update(self, changes: LedgerChanges) -> None:
        """Apply a batch's ledger changes to the job's other outputs."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(versions: DataFrame, batch_id: int) -> None:
            self._update(self.ledger.record(batch_id, versions))

        payments = self._prepare(decode_payments(stream)).select(*self.ledger.columns)
        return (
            select_new_versions(payments)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def start(
        self, stream: DataFrame, interval_seconds: int | None = INTERVAL_SECONDS
    ) -> StreamingQuery:
        spark = stream.sparkSession
        state_conf = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        with overridden(
            spark,
            state_conf | {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))},
        ):
            return super().start(stream, interval_seconds)
