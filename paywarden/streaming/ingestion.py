"""Streaming ingestion jobs: raw landing, error routing, reference checks and monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paywarden import schemas
from paywarden.functions.times import date_partition_columns, period_start, utc_date
from paywarden.operators.enrichment import MasterTables, with_reference_checks
from paywarden.operators.frames import union_all
from paywarden.sources import lake
from paywarden.streaming.job import BUFFER_BYTES, MESSAGE_BYTES, StreamJob
from paywarden.streaming.messages import classify_messages, decode
from paywarden.streaming.recovery import with_repairs
from paywarden.streaming.tables import BatchLog, LiveTable
from paywarden.workspace import saved

_REJECTED_SCHEMA = (
    "sequence_number long, record_key string, payload string, arrival_ts timestamp, "
    "error_type string"
)


class RawLanding(StreamJob):
    """Append raw, unparsed payloads to gzipped text files partitioned by arrival date.

    Each batch reads all available messages, so throughput is limited only by the cluster's
    write rate. Files roll over after about ``buffer_bytes`` of payloads.
    """

    def __init__(
        self, spark: SparkSession, path: str, buffer_bytes: int = BUFFER_BYTES
    ) -> None:
        super().__init__(spark, path)
        self.lines_per_file = max(buffer_bytes // MESSAGE_BYTES, 1)

    @property
    def raw_path(self) -> str:
        return (self.folder / "transactions").path

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # The text sink appends a newline, so strip the payload's trailing newline first.
        payload = F.col("payload")
        line = F.when(payload.endswith("\n"), F.left(payload, F.length(payload) - 1))
        return (
            stream.withColumns(date_partition_columns(utc_date(F.col("arrival_ts"))))
            .select(line.otherwise(payload).alias("line"), *schemas.ARRIVAL_DAY_COLUMNS)
            .writeStream.format("text")
            .options(
                path=self.raw_path,
                compression="gzip",
                maxRecordsPerFile=self.lines_per_file,
            )
            .partitionBy(*schemas.ARRIVAL_DAY_COLUMNS)
        )

    def read(self) -> DataFrame:
        return lake.read_raw_lines(self.spark, self.raw_path)


class MessageArchive(StreamJob):
    """Archive full messages, with key and sequence number, beyond the source's retention period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.messages = BatchLog(self.folder / "messages", schemas.MESSAGE.toDDL())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda df, batch_id: self.messages.append(batch_id, df)
        )

    def read(self) -> DataFrame:
        """Return all archived messages, with their batch ID in the ``batch`` column."""
        return self.messages.read()

    def batch_sizes(self) -> DataFrame:
        """Return record count, bytes and arrival time range per batch, for tuning buffering."""
        by_batch = self.read().groupBy("batch")
        return by_batch.agg(
            F.count("*").alias("record_count"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )


class ErrorRouting(StreamJob):
    """Route each message to ``good`` or to ``errors``, which is partitioned by error type.

    Messages are treated as valid once recovered. The repaired version is stored with the valid
    records, and the original stays unchanged in the error files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.good = BatchLog(self.folder / "good", schemas.MESSAGE.toDDL())
        self.errors = BatchLog(
            self.folder / "errors", _REJECTED_SCHEMA, partition_by="error_type"
        )
        self.recovered = BatchLog(
            self.good.folder / "_recovered", schemas.MESSAGE.toDDL()
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            classify_messages(stream)
            .drop("payment")
            .writeStream.foreachBatch(self._route)
        )

    def _route(self, messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        try:
            self.good.append(
                batch_id, messages.filter(F.isnull("error_type")).drop("error_type")
            )
            self.errors.append(batch_id, messages.filter(F.isnotnull("error_type")))
        finally:
            messages.unpersist()

    def read(self) -> DataFrame:
        """Return the union of both outputs; ``error_type`` is null for valid records."""
        recovered = self.recovered.read()
        committed_batches = range(self.errors.last_batch() + 1)
        errors = self.errors.read(committed_batches).join(
            recovered, "sequence_number", "left_anti"
        )
        combined = union_all([self.good.read(committed_batches), recovered, errors])
        return combined.select("sequence_number", "error_type", "payload")

    def recover(self) -> DataFrame:
        """Attempt to repair the error records not processed by a previous recovery run.

        Each run is atomic and safe while the stream is active. Returns the ``sequence_number``
        and ``outcome`` of those records, with the fields of each recovered payment.
        """
        run_id = self.recovered.last_batch() + 1
        start = self.recovered.figures(run_id - 1)["until"] if run_id else 0
        batch_ids = range(start, self.errors.last_batch() + 1)
        results = saved(
            with_repairs(self.errors.read(batch_ids)).drop("payload"), "repairs"
        )
        repaired = results.filter(F.isnotnull("repaired")).withColumnRenamed(
            "repaired", "payload"
        )
        self.recovered.append(
            run_id, repaired[schemas.MESSAGE.names], until=F.lit(batch_ids.stop)
        )
        payments = decode(self.recovered.read(range(run_id, run_id + 1)))
        outcomes = results.join(payments, "sequence_number", "left")
        return outcomes.select("sequence_number", "outcome", *schemas.PAYMENT_FIELDS)


class ErrorLanding(StreamJob):
    """Write undecodable messages in full to a dead-letter table partitioned by error type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.errors = BatchLog(self.folder, _REJECTED_SCHEMA, partition_by="error_type")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rejected = (
            classify_messages(stream).drop("payment").filter(F.isnotnull("error_type"))
        )
        return rejected.writeStream.foreachBatch(
            lambda df, batch_id: self.errors.append(batch_id, df)
        )

    def read(self) -> DataFrame:
        return self.errors.read().drop("batch")


class ReferenceChecks(StreamJob):
    """Check each valid record's foreign keys and enrich it with master data attributes."""

    _SCHEMA = (
        "sequence_number long, transaction_id string, customer_known boolean, "
        "account_known boolean, merchant_known boolean, risk_tier string, kyc_status string, "
        "account_status string, merchant_category string"
    )

    def __init__(self, spark: SparkSession, path: str, masters: MasterTables) -> None:
        super().__init__(spark, path)
        self.masters = masters
        self.checked = BatchLog(self.folder / "checked", self._SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        join_keys = schemas.MASTER_KEYS.values()
        records = decode(stream).select("sequence_number", "transaction_id", *join_keys)
        return records.writeStream.foreachBatch(self._check)

    def _check(self, records: DataFrame, batch_id: int) -> None:
        checked = with_reference_checks(records, self.masters)
        self.checked.append(batch_id, checked.drop(*schemas.MASTER_KEYS.values()))

    def read(self) -> DataFrame:
        return self.checked.read().drop("batch")


class DeliveryMonitor(StreamJob):
    """Track record count, bytes and key skew per arrival minute, without parsing payloads.

    Counts per minute and key are appended to a log, and the windows affected by a batch are
    re-aggregated from that log. Out-of-order messages update the window they belong to.
    """

    _PER_KEY = (
        "window_start timestamp, record_key string, records long, bytes long, largest long, "
        "arrival_day int"
    )
    _METRICS = (
        "window_start timestamp, record_count long, payload_bytes long, max_payload_bytes long, "
        "key_count long, top_key string, top_key_records long"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._per_key = BatchLog(self.folder / "keys", self._PER_KEY, "arrival_day")
        self.metrics = LiveTable(
            self.folder / "metrics", self._METRICS, ["window_start"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        payload_sizes = stream.select(
            period_start(F.col("arrival_ts"), timedelta(minutes=1)).alias(
                "window_start"
            ),
            "record_key",
            F.octet_length("payload").cast("long").alias("bytes"),
        )
        return payload_sizes.writeStream.foreachBatch(self._update)

    def _update(self, payload_sizes: DataFrame, batch_id: int) -> None:
        window_start = F.col("window_start")
        batch_counts = payload_sizes.groupBy(window_start, "record_key").agg(
            F.count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest"),
            F.unix_date(utc_date(window_start)).alias("arrival_day"),
        )
        batch_stats = self._per_key.append(
            batch_id,
            batch_counts,
            days=F.collect_set("arrival_day"),
            start=F.unix_seconds(F.min(window_start)),
        )
        per_key = (
            self._per_key.read(range(batch_id + 1), batch_stats["days"])
            .filter(
                window_start >= F.timestamp_seconds(F.lit(batch_stats["start"] or 0))
            )
            .groupBy(window_start, "record_key")
            .agg(
                F.sum("records").alias("records"),
                F.sum("bytes").alias("bytes"),
                F.max("largest").alias("largest"),
            )
        )
        metrics = per_key.groupBy(window_start).agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("max_payload_bytes"),
            F.count("*").alias("key_count"),
            F.min_by("record_key", F.struct(-F.col("records"), "record_key")).alias(
                "top_key"
            ),
            F.max("records").alias("top_key_records"),
        )
        self.metrics.update(batch_id, metrics)

    def read(self) -> DataFrame:
        return self.metrics.read()
