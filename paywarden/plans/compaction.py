"""Compact the raw zone's many small gzip files into a few large ones.

Lines are copied as text, which preserves malformed payloads and unknown fields. Output goes to a
separate directory and the source is never modified, so an interrupted run cannot lose or duplicate
data. A rerun overwrites any day partitions that were already written.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.operators.frames import union_all
from paywarden.session import overridden
from paywarden.sources import lake
from paywarden.sources.folders import Folder, require_disjoint_paths
from paywarden.sources.partitioned_table import partition_path

TARGET_FILE_BYTES = 128 * 2**20

# Small files are packed into evenly sized input splits, about this many per output file.
_SPLITS_PER_FILE = 8


def get_daily_file_sizes(
    spark: SparkSession, path: str, first_day: date | None = None
) -> DataFrame:
    """Return ``file_count`` and compressed ``bytes`` per arrival day, using only the file listing."""
    files = lake.since(lake.list_files(spark, path), first_day)
    return files.groupBy(*schemas.ARRIVAL_DAY_COLUMNS).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("bytes")
    )


def _collect_by_partition_path(sizes: DataFrame) -> dict[str, Row]:
    return {
        row["folder"]: row
        for row in sizes.withColumn("folder", partition_path()).collect()
    }


def _rewrite_partitions(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    file_counts: dict[str, int],
    file_bytes: int,
) -> None:
    """Rewrite each day partition without a shuffle, coalescing to one task per output file."""
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": str(file_bytes // _SPLITS_PER_FILE + 1),
        "spark.sql.files.openCostInBytes": "0",
        # Otherwise all single-file days would be assigned to the same task.
        "spark.sql.unionOutputPartitioning": "false",
        # Each task handles a single day, so the sort by day before writing can be skipped.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    lines = lake.read_raw_lines(spark, source_path).withColumn(
        "folder", partition_path()
    )
    coalesced = union_all(
        lines.filter(lines.folder == day).coalesce(n) for day, n in file_counts.items()
    )
    writer = lake.day_partition_writer(coalesced.drop("folder"), keep_other_days=True)
    with overridden(spark, conf_overrides):
        writer.option("maxRecordsPerFile", 0).text(target_path, compression="gzip")


def compact_raw(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    first_day: date | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each day from ``first_day`` on into files of about ``file_bytes``, keeping the layout.

    Large files compress better than small ones, but the ratio is not known in advance. A day whose
    output files average less than half the target size is rewritten based on its measured size.
    Source files larger than the target size are not split.
    """
    require_disjoint_paths(spark, source_path, target_path)
    Folder(spark, target_path).create()
    pending = _collect_by_partition_path(
        get_daily_file_sizes(spark, source_path, first_day)
    )
    while pending:
        file_counts = {
            day: max(1, round(stats["bytes"] / file_bytes))
            for day, stats in pending.items()
        }
        _rewrite_partitions(spark, source_path, target_path, file_counts, file_bytes)
        if max(file_counts.values()) == 1:
            break
        pending = {
            day: stats
            for day, stats in _collect_by_partition_path(
                get_daily_file_sizes(spark, target_path)
            ).items()
            if file_counts.get(day, 1) > 1
            and stats["bytes"] < stats["file_count"] * file_bytes / 2
        }


def describe_raw_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Count rows, distinct payment records and files per arrival day, to verify a compaction."""
    row_counts = (
        lake.read_raw(spark, path)
        .groupBy(*schemas.RAW.names)
        .count()
        .groupBy(*schemas.ARRIVAL_DAY_COLUMNS)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
    return row_counts.join(
        get_daily_file_sizes(spark, path), list(schemas.ARRIVAL_DAY_COLUMNS)
    ).drop("bytes")
