"""Publish, read and decode messages on the transaction stream.

The stream is either a Kafka topic or a directory of Parquet files. In both cases, jobs receive
messages with the schema :data:`paywarden.schemas.MESSAGE`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions import json_text
from paywarden.functions.times import format_event_time
from paywarden.operators.cleaning import with_parsed_time
from paywarden.operators.scoring import filter_scorable_payments
from paywarden.sources.folders import Folder
from paywarden.sources.splits import repartition_if_needed
from paywarden.streaming.job import MESSAGE_BYTES, file_stream

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_RECORD = "malformed_record"

# A Kafka message's sequence number packs its offset above this many low bits of partition ID.
_PARTITION_BITS = 16


def encode(processed: DataFrame) -> DataFrame:
    """Serialize each payment to a JSON line ``payload``, with customer ID as ``record_key``."""
    return processed.withColumn(
        "transaction_ts", format_event_time(F.col("transaction_ts"))
    ).select(
        F.col("customer_id").alias("record_key"),
        F.concat(json_text.payment_to_json(), F.lit("\n")).alias("payload"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded ``payment``, and an ``error_type`` that is null for a valid record.

    A valid record is a single complete JSON object with correctly typed amount and boolean fields.
    Missing and unknown fields are allowed.
    """
    payload = F.col("payload")
    error_type = (
        F.when(F.isnotnull("payment"), None)
        .when(json_text.is_blank(payload), EMPTY_PAYLOAD)
        .otherwise(MALFORMED_RECORD)
    )
    decoded = json_text.with_parsed_json(messages, "payment", payload, schemas.PAYMENT)
    return decoded.withColumn("error_type", error_type)


def decode(messages: DataFrame) -> DataFrame:
    """Return valid records with the message columns and the sixteen flattened payment fields."""
    return (
        classify_messages(messages)
        .filter(F.isnotnull("payment"))
        .select(*messages.columns, "payment.*")
    )


def decode_payments(messages: DataFrame) -> DataFrame:
    """Return valid, complete records with a parseable timestamp. Duplicates are not removed."""
    return filter_scorable_payments(with_parsed_time(decode(messages)))


@dataclass(frozen=True)
class FolderStream:
    """A Parquet-backed stream: either an append-only directory or a single file."""

    spark: SparkSession
    path: str

    def publish(self, processed: DataFrame) -> None:
        """Append one message per payment, with sequence numbers above the current maximum."""
        Folder(self.spark, self.path).create()
        max_sequence = self.read_all().agg(F.max("sequence_number")).first()[0] or 0
        messages = encode(processed).withColumns(
            {
                "sequence_number": F.monotonically_increasing_id() + max_sequence + 1,
                "arrival_ts": F.current_timestamp(),
            }
        )
        messages.select(*schemas.MESSAGE.names).write.parquet(self.path, mode="append")

    def read_all(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self.spark.read.schema(schemas.MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def follow(self, batch_bytes: int | None = None) -> DataFrame:
        """Read messages as a streaming DataFrame, optionally limiting the batch size."""
        reader = file_stream(self.spark, schemas.MESSAGE, batch_bytes)
        reader = reader.option("recursiveFileLookup", True)
        if not Folder(self.spark, self.path).existing().is_file():
            return reader.parquet(self.path)
        # Spark streams from a single file only if the path is a glob pattern.
        parent, separator, file_name = self.path.rpartition("/")
        return repartition_if_needed(
            reader.parquet(f"{parent}{separator}{{{file_name}}}"),
            self.path,
            "sequence_number",
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Sequence numbers increase within a partition, and therefore for each customer.
    """
    sequence_number = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(
        sequence_number.alias("sequence_number"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("record_key"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )


@dataclass(frozen=True)
class KafkaStream:
    """A stream backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str

    def publish(self, processed: DataFrame) -> None:
        """Send one message per payment with at-least-once delivery. Consumers deduplicate."""
        writer = encode(processed).toDF("key", "value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()

    def follow(self, batch_bytes: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers},
            subscribe=self.topic,
            startingOffsets="earliest",
            # Split a partition skewed by a high-volume customer across multiple tasks.
            minPartitions=self.spark.sparkContext.defaultParallelism,
        )
        if batch_bytes:
            reader = reader.option(
                "maxOffsetsPerTrigger", batch_bytes // MESSAGE_BYTES + 1
            )
        return from_kafka(reader.load())


def open_stream(spark: SparkSession, uri: str) -> FolderStream | KafkaStream:
    """Open a Kafka stream for ``kafka://servers/topic``, or a Parquet stream for any other path."""
    if uri.startswith("kafka://"):
        servers, _, topic = uri.removeprefix("kafka://").partition("/")
        return KafkaStream(spark, servers, topic)
    return FolderStream(spark, uri)
