"""I/O for the raw, processed and feature areas, partitioned by arrival ``year=/month=/day=``."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.json_text import STANDARD_JSON_OPTIONS
from paywarden.functions.times import arrival_date
from paywarden.sources.folders import Folder


def has_day_partitions(folder: Folder) -> bool:
    return any(name.startswith("year=") for name in folder.names())


def has_sink_metadata(folder: Folder) -> bool:
    """Return whether this is a streaming file sink, where readers see only the logged files."""
    return (folder / "_spark_metadata").exists()


def since(df: DataFrame, first_day: date | None) -> DataFrame:
    """Keep rows that arrived on or after ``first_day``, if given. Older partitions are pruned."""
    return df.filter(arrival_date() >= first_day) if first_day else df


def read_raw(
    spark: SparkSession, path: str, first_day: date | None = None
) -> DataFrame:
    """Read the raw area's gzipped JSON Lines, taking the arrival day from the partition path.

    A field of the wrong type is null, as are all fields of a malformed line. A missing file that
    is still in the sink's log causes an error, so pass ``first_day`` once older days have expired.
    """
    return since(
        spark.read.schema(schemas.RAW).options(**STANDARD_JSON_OPTIONS).json(path),
        first_day,
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw area as unparsed text: each non-empty ``line`` and its arrival day."""
    lines_df = spark.read.schema(schemas.RAW_LINES).text(path)
    # With no partition directories, Spark would treat the partition columns as data columns.
    return (
        lines_df.filter("line <> ''")
        if has_day_partitions(Folder(spark, path))
        else lines_df.limit(0)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and arrival day of each file in an area without opening it."""
    # Spark pushes file metadata filters down to the file listing, so expired days can be pruned.
    day_cols = (
        F.regexp_extract("_metadata.file_path", f".*/{name}=([^/]+)/", 1).alias(name)
        for name in schemas.ARRIVAL_DAY_COLUMNS
    )
    return (
        spark.read.format("binaryFile").load(path).select("path", "length", *day_cols)
    )


def require_landed_files(
    spark: SparkSession, path: str, first_day: date | None = None
) -> None:
    """Fail if a landed file is missing, before a job overwrites its target with partial data."""
    if has_sink_metadata(Folder(spark, path)):
        since(list_files(spark, path), first_day).agg(F.sum("length")).collect()


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PROCESSED).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schemas.FEATURES)
        .parquet(path)
        .select(*schemas.FEATURES.names)
    )


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by arrival day before a write to produce fewer, evenly sized files.

    Without this, every task writes a file for every day. Skewed days are split across tasks.
    """
    return df.hint("rebalance", *schemas.ARRIVAL_DAY_COLUMNS)


def day_partition_writer(
    df: DataFrame, keep_other_days: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites the whole target, or only the day partitions in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_days else "static")
        .partitionBy(*schemas.ARRIVAL_DAY_COLUMNS)
    )


def write_day_partitions(
    df: DataFrame, path: str, keep_other_days: bool = False
) -> None:
    """Write processed or scored rows as Parquet, with a few files per day partition."""
    day_partition_writer(repartition_by_day(df), keep_other_days).parquet(path)


def write_raw(df: DataFrame, path: str, keep_other_days: bool = False) -> None:
    """Write raw rows in the same format as the streaming landing job."""
    day_partition_writer(df, keep_other_days).json(
        path, compression="gzip", ignoreNullFields=False
    )


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet table with ``df`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_export(payments_df: DataFrame, path: str) -> None:
    """Overwrite an export with the sixteen payment fields as UTF-8 JSON Lines, including nulls."""
    export_df = payments_df.select(*schemas.PAYMENT_FIELDS)
    export_df.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PAYMENT).json(path)
