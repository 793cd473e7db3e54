"""Erase customers from the stored tables and produce an audit receipt of what was deleted.

Only partitions with matching rows are rewritten, through the table's journal. The journal contains
only retained rows, so no file keeps an erased row, and an interrupted run is safe to retry.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.json_text import STANDARD_JSON_OPTIONS
from paywarden.functions.keys import ascii_lower
from paywarden.functions.rows import evaluate_once
from paywarden.operators.enrichment import lookup_master_columns
from paywarden.operators.frames import join_group_summary, union_all
from paywarden.session import overridden
from paywarden.sources import lake
from paywarden.sources.folders import Folder
from paywarden.sources.partitioned_table import PartitionedTable, partition_path
from paywarden.workspace import saved, saved_with, get_shared_folder

_BY_DAY = {"processed_history": schemas.STORED_PROCESSED, "features": schemas.FEATURES}
_RAW = "raw_transactions"
_RECEIPT_KEY = ("table_name", *schemas.ARRIVAL_DAY_COLUMNS)
# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_COUNT_BY_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _normalize_customer_id(customer_id: Column) -> Column:
    return ascii_lower(F.trim(customer_id))


def _load_partitioned_table(
    spark: SparkSession, name: str, path: str
) -> PartitionedTable:
    folder = Folder(spark, path).existing()
    if name == _RAW:
        if lake.has_sink_metadata(folder):
            raise ValueError(
                f"{path} is read by its landing log; erase from a compacted copy"
            )
        return PartitionedTable(spark, path, schemas.RAW_LINES, as_lines=True)
    if name in _BY_DAY:
        return PartitionedTable(spark, path, _BY_DAY[name])
    # Infer a master table's schema and partitioning to preserve its extra columns and buckets.
    partition_columns = {
        child.partition("=")[0] for child in folder.names() if "=" in child
    }
    return PartitionedTable(
        spark, path, spark.read.parquet(path).schema, sorted(partition_columns)
    )


def _get_day_partition_columns(table: PartitionedTable) -> list[str]:
    return [
        column for column in schemas.ARRIVAL_DAY_COLUMNS if column in table.partition_by
    ]


def _flag_rows_to_erase(
    name: str, table: PartitionedTable, ids: DataFrame
) -> DataFrame:
    """Return the table's rows with a ``listed`` flag that is true if the customer is in ``ids``."""
    parsed = F.from_json("line", "customer_id string", STANDARD_JSON_OPTIONS)
    customer_id = parsed["customer_id"] if name == _RAW else F.col("customer_id")
    keyed = table.read().withColumn(
        "comparable", evaluate_once(_normalize_customer_id(customer_id))
    )
    return lookup_master_columns(keyed, ids, "comparable", known="listed")


def _union_receipt_parts(
    spark: SparkSession, parts: Mapping[str, DataFrame], figures: str
) -> DataFrame:
    """Union the per-table ``parts`` under the receipt key; ``figures`` is the other columns' DDL."""
    key_ddl = ", ".join(f"{name} string" for name in _RECEIPT_KEY)
    tagged = (df.withColumn("table_name", F.lit(name)) for name, df in parts.items())
    return union_all(
        [spark.createDataFrame([], f"{key_ddl}, {figures}").limit(0), *tagged]
    )


def _count_erased_rows_per_day(
    spark: SparkSession,
    tables: Mapping[str, PartitionedTable],
    marked: Mapping[str, DataFrame],
) -> DataFrame:
    """Count ``erased_rows`` per table and day, and collect their partition paths in ``touched``."""
    parts = {}
    for name, table in tables.items():
        affected_partition = F.when(F.col("listed"), partition_path(table.partition_by))
        parts[name] = marked[name].select(
            *_get_day_partition_columns(table), affected_partition.alias("folder")
        )
        if not _get_day_partition_columns(table):
            # Add a placeholder row so that even an empty master table appears on the receipt.
            parts[name] = union_all(
                [parts[name], spark.range(1, numPartitions=1).select()]
            )
    return (
        _union_receipt_parts(spark, parts, "folder string")
        .groupBy(*_RECEIPT_KEY)
        .agg(
            F.count("folder").alias("erased_rows"),
            F.collect_set("folder").alias("touched"),
        )
    )


def _count_retained_rows_per_day(
    spark: SparkSession, tables: Mapping[str, PartitionedTable]
) -> DataFrame:
    """Count ``kept_rows`` per table and day by reading back the current files."""
    row_count = F.count("*").alias("kept_rows")
    parts = {
        name: table.read().groupBy(*_get_day_partition_columns(table)).agg(row_count)
        for name, table in tables.items()
    }
    return _union_receipt_parts(spark, parts, "kept_rows long")


def erase_customers(customers: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Delete all rows of the given ``customers``, ignoring case and surrounding spaces in IDs.

    ``paths`` maps each table to erase from (any of customers, accounts, raw_transactions,
    processed_history and features) to its directory. All other rows are left unchanged, and raw
    lines are preserved byte for byte.

    Returns:
        One row per table and arrival day that had data, with ``erased_rows`` and the ``kept_rows``
        counted after the rewrite. A master table has a single row with a null day.
    """
    spark = customers.sparkSession
    tables = {
        name: _load_partitioned_table(spark, name, path) for name, path in paths.items()
    }
    with get_shared_folder(spark).scratch("erasure") as scratch:
        ids = customers.select(
            _normalize_customer_id(F.col("customer_id")).alias("comparable")
        ).distinct()
        ids = saved(ids, "ids", scratch)
        marked = {
            name: _flag_rows_to_erase(name, tables[name].open_for_writing(), ids)
            for name in tables
        }
        partitions_agg = F.collect_list(F.struct("table_name", "touched"))
        erased_counts, day_rows = saved_with(
            _count_erased_rows_per_day(spark, tables, marked),
            partitions_agg,
            "days",
            scratch,
        )
        for name, table in tables.items():
            affected_partitions = [
                partition
                for row in day_rows
                if row.table_name == name
                for partition in row.touched
            ]
            is_retained = partition_path(table.partition_by).isin(
                affected_partitions
            ) & ~F.col("listed")
            table.replace(affected_partitions, marked[name].filter(is_retained))
        with overridden(spark, _COUNT_BY_FOOTERS):
            receipt = join_group_summary(
                erased_counts.drop("touched"),
                _count_retained_rows_per_day(spark, tables),
                _RECEIPT_KEY,
            )
            return saved(receipt.fillna({"kept_rows": 0}), "erasure-receipt")
