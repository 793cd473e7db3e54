"""Persisted sketches and Bloom filters that can be queried after their source rows expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywarden.operators import sketches
from paywarden.sources.lake import replace_table
from paywarden.sources.partitioned_table import PartitionedTable, partition_path
from paywarden.workspace import saved_with, get_shared_folder

_DAILY_CUSTOMERS_DDL = (
    "arrival_date date, row_count long, customers binary, victims binary, year int"
)


def _get_daily_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, StructType.fromDDL(_DAILY_CUSTOMERS_DDL), ["year"]
    )


def write_daily_customer_sketches(payments: DataFrame, summary_path: str) -> None:
    """Upsert one summary row per arrival day in ``payments``, which must contain complete days."""
    table = _get_daily_summary_table(
        payments.sparkSession, summary_path
    ).open_for_writing()
    daily_sketches = sketches.build_daily_customer_sketches(payments).withColumn(
        "year", F.year("arrival_date")
    )
    with get_shared_folder(table.spark).scratch("daily-customers") as scratch:
        daily_sketches, year_partitions = saved_with(
            daily_sketches, F.collect_set(partition_path(["year"])), "days", scratch
        )
        unchanged = table.read(year_partitions).join(
            daily_sketches, "arrival_date", "left_anti"
        )
        table.replace(year_partitions, unchanged.unionByName(daily_sketches))


def estimate_active_customers(spark: SparkSession, summary_path: str) -> DataFrame:
    """Estimate rolling counts of active and defrauded customers using only the stored sketches."""
    return sketches.estimate_rolling_customer_counts(
        _get_daily_summary_table(spark, summary_path).read()
    )


def write_id_bloom_filter(processed: DataFrame, filter_path: str) -> None:
    """Overwrite the stored Bloom filter of processed IDs, which uses about two bytes per ID."""
    replace_table(sketches.id_filter(processed), filter_path)


def screen_replays(raw: DataFrame, filter_path: str) -> DataFrame:
    """Flag raw IDs that may already have been processed, using only the stored Bloom filter."""
    return sketches.probe_bloom_filter(raw, raw.sparkSession.read.parquet(filter_path))
