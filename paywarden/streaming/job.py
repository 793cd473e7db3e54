"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paywarden.sources.folders import Folder

# Buffering defaults: the trigger interval and the target payload bytes per output file.
INTERVAL_SECONDS = 60
BUFFER_BYTES = 5 * 2**20
# Typical payload size, used to convert byte limits to record limits for Spark and Kafka.
MESSAGE_BYTES = 512


def file_stream(
    spark: SparkSession, schema: StructType, max_bytes: int | None
) -> DataStreamReader:
    """Create a file stream reader that reads up to ``max_bytes`` per batch, and at least one file.

    Set a limit only when processing a backlog, where batches run back to back. With a
    processing-time trigger it would cap the job's throughput.
    """
    # By default Spark would skip a new file whose modification time is a week behind the others.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint in one directory.

    Restarting on the same directory resumes from the checkpoint without data loss or duplicates.
    To start from scratch, use a new directory: outputs are tied to the checkpoint's batch IDs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main output as of the last committed batch."""

    def start(
        self, stream: DataFrame, interval_seconds: int | None = INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start the query at the given trigger interval; if None, process the backlog and stop."""
        writer = self._writer(stream)
        if interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
        return writer.option(
            "checkpointLocation", (self.folder / "_checkpoint").path
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the job's main output."""
        self.start(stream, interval_seconds=None).awaitTermination()
        return self.read()
