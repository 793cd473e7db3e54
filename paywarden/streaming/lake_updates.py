"""Load the processed and feature tables from the stream and the raw zone."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paywarden import schemas
from paywarden.functions.json_text import STANDARD_JSON_OPTIONS
from paywarden.functions.rows import unpack_sort_key
from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.operators import cleaning
from paywarden.operators.frames import bloom_prefilter, union_all
from paywarden.plans.lake_jobs import write_features, write_processed
from paywarden.sources import lake
from paywarden.sources.folders import Folder
from paywarden.sources.partitioned_table import (
    REPLACED_IN,
    PartitionedTable,
    partition_path,
)
from paywarden.streaming.ingestion import ErrorLanding, RawLanding
from paywarden.streaming.job import StreamJob, file_stream
from paywarden.streaming.messages import decode
from paywarden.workspace import saved, saved_with, get_shared_folder


def follow_raw(
    spark: SparkSession, raw_path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read newly landed raw files as a stream."""
    return (
        file_stream(spark, schemas.RAW, batch_bytes)
        .options(**STANDARD_JSON_OPTIONS)
        .json(raw_path)
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate transactions by precedence, summing ``copy_count`` across duplicates."""
    merged = df.groupBy("transaction_id").agg(
        F.min(cleaning.precedence_key()).alias("winner"),
        F.sum("copy_count").alias("copy_count"),
        F.max(REPLACED_IN).alias(REPLACED_IN),
        F.lit(None).cast("string").alias("merge_id"),
    )
    return merged.select(
        "*", *unpack_sort_key(F.col("winner"), cleaning.PRECEDENCE_COLUMNS)
    ).drop("winner")


class ProcessedUpdates(StreamJob):
    """Upsert a stream of raw rows into the processed table, counting each payment's occurrences.

    The table itself is the deduplication state. Each batch scans its ID column to find the day
    partitions with matching rows, and rewrites only those. New payments are appended as new files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = PartitionedTable(spark, path, schemas.STORED_PROCESSED)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        payments = cleaning.with_parsed_time(cleaning.filter_complete_rows(stream))
        return payments.withColumn("copy_count", F.lit(1)).writeStream.foreachBatch(
            self._upsert
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        # The table may outlive a checkpoint, and a new checkpoint restarts batch IDs at 0.
        query_id = json.loads((self.folder / "_checkpoint").read_marker("metadata"))[
            "id"
        ]
        table = self.table.open_for_writing()
        merge_id = f"{query_id}-{batch_id}"
        if table.has_applied(merge_id):
            return
        with get_shared_folder(self.spark).scratch("raw-batch") as scratch_dir:
            batch_df = saved(batch_df, "copies", scratch_dir)
            existing = self._earlier_copies(batch_df, scratch_dir)
            combined = union_all(
                [existing.withColumn(REPLACED_IN, partition_path()), batch_df]
            )
            table.upsert(_merge_duplicates(combined), "transaction_id", merge_id)

    def _earlier_copies(self, batch_df: DataFrame, scratch_dir: Folder) -> DataFrame:
        """Return stored rows matching the batch's IDs, fully reading only matching partitions."""
        stored_ids = self.table.read().select(
            "transaction_id", *schemas.ARRIVAL_DAY_COLUMNS
        )
        if stored_ids.isEmpty():
            return self._stored()
        incoming_ids = batch_df.select("transaction_id").distinct()
        candidates = bloom_prefilter(stored_ids, batch_df, "transaction_id")
        matched_ids = candidates.join(incoming_ids, "transaction_id", "left_semi")
        matched_ids, partitions = saved_with(
            matched_ids, F.collect_set(partition_path()), "resent", scratch_dir
        )
        candidates = bloom_prefilter(
            self._stored(partitions), matched_ids, "transaction_id"
        )
        return candidates.join(matched_ids, "transaction_id", "left_semi")

    def _stored(self, partitions: list[str] | None = None) -> DataFrame:
        """Read the table, defaulting ``copy_count`` to 1 because batch jobs do not set it."""
        return (
            self.table.read(partitions)
            .fillna({"copy_count": 1})
            .drop(REPLACED_IN, "merge_id")
        )

    def read(self) -> DataFrame:
        return self._stored()


def stream_to_features(
    messages: DataFrame,
    lake_path: str,
    rules: RiskRules = DEFAULT_RULES,
    first_day: date | None = None,
) -> DataFrame:
    """Land available messages, clean and score the raw data, and return the feature table.

    Valid records are landed one per line, and invalid ones are written to ``raw/errors``.
    Safe to rerun after a failure in any stage: landing resumes from its checkpoint, and the other
    two stages overwrite their targets. Raw partitions before ``first_day`` are skipped.
    """
    spark = messages.sparkSession
    processed_path = f"{lake_path}/processed"
    features_path = f"{lake_path}/features"
    # Safe to strip: in valid JSON, line breaks occur only as whitespace between tokens.
    single_line_payload = F.replace(
        F.replace("payload", F.lit("\n")), F.lit("\r")
    ).alias("payload")
    landing = RawLanding(spark, f"{lake_path}/raw")
    valid_df = decode(messages).select(single_line_payload, "arrival_ts")
    error_query = ErrorLanding(spark, f"{lake_path}/raw/errors").start(
        messages, interval_seconds=None
    )
    try:
        landing.start(valid_df, interval_seconds=None).awaitTermination()
        error_query.awaitTermination()
    finally:
        error_query.stop()
    lake.require_landed_files(spark, landing.raw_path, first_day)
    write_processed(
        "clean", lake.read_raw(spark, landing.raw_path, first_day), processed_path
    )
    processed = lake.read_processed(spark, processed_path)
    write_features("score", processed, features_path, rules, processed_path)
    return lake.read_features(spark, features_path)
