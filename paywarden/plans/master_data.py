"""Load, export and upsert master data: customers, accounts and merchants."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from paywarden import schemas
from paywarden.operators.enrichment import MasterTables
from paywarden.operators.frames import first_per_key, bloom_prefilter, union_all
from paywarden.session import get_shuffle_partitions
from paywarden.sources.deliveries import parse_master_records
from paywarden.sources.folders import Folder
from paywarden.sources.lake import replace_table
from paywarden.sources.master_csv import read_master_csv, write_csv
from paywarden.sources.partitioned_table import (
    REPLACED_IN,
    PartitionedTable,
    partition_path,
)
from paywarden.workspace import saved, get_shared_folder

log = logging.getLogger(__name__)

# Columns that order records across deliveries. Among records with the same key, the greatest wins.
_DELIVERY_COLUMN_TYPES = {
    "delivered_at": TimestampType(),
    "file_name": StringType(),
    "position": IntegerType(),
}


def parse_delivered_records(files: DataFrame, entity: str) -> DataFrame:
    """Parse the files that belong to ``entity`` into typed records."""
    return parse_master_records(files.filter(F.col("entity") == entity), entity)


def _get_latest_records(records: DataFrame, key: str) -> DataFrame:
    return first_per_key(
        records.filter(F.isnotnull(key)),
        [key],
        list(map(F.desc, _DELIVERY_COLUMN_TYPES)),
    )


def load_masters(files: DataFrame, target_path: str) -> dict[str, DataFrame]:
    """Overwrite one typed table per entity with the records from the delivered CSV files.

    Duplicate keys are kept, each with its delivery metadata. Returns the written tables by entity.
    """
    tables = {}
    for entity, schema in schemas.MASTER_SCHEMAS.items():
        records = parse_delivered_records(files, entity).select(
            *_DELIVERY_COLUMN_TYPES, *schema.names
        )
        tables[entity] = replace_table(records, f"{target_path}/{entity}")
    return tables


def load_master_snapshots(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return the latest row per key of each table, stored as ``<entity>`` or ``<entity>.parquet``.

    The results are materialized copies, so reloading the tables does not affect a long-running job.
    """
    stored_names = {
        name.removesuffix(".parquet"): name for name in Folder(spark, path).names()
    }
    tables = {}
    for entity, key in schemas.MASTER_KEYS.items():
        reader = spark.read.schema(
            schemas.extend_schema(
                schemas.MASTER_SCHEMAS[entity], **_DELIVERY_COLUMN_TYPES
            )
        )
        records = reader.parquet(f"{path}/{stored_names.get(entity, entity)}")
        tables[entity] = saved(
            _get_latest_records(records, key).drop(*_DELIVERY_COLUMN_TYPES), entity
        )
    return tables


def export_masters(masters: MasterTables, target_path: str) -> dict[str, int]:
    """Export each table as CSV to a directory named after its entity, and return the row counts.

    An empty table does not overwrite its previous export.
    """
    counts = {}
    for entity, table in masters.items():
        folder = Folder(table.sparkSession, target_path) / entity
        counts[entity] = write_csv(
            table.select(*schemas.MASTER_SCHEMAS[entity].names), folder.path
        )
        log.info("exported %d %s to %s", counts[entity], entity, folder.path)
    return counts


def read_exported_masters(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables written by :func:`export_masters`. A missing export yields an empty table."""
    tables = {}
    for entity, schema in schemas.MASTER_SCHEMAS.items():
        folder = Folder(spark, path) / entity
        if folder.exists():
            tables[entity] = read_master_csv(spark, folder.path, entity)
        else:
            tables[entity] = spark.createDataFrame([], schema)
    return tables


def union_master_tables(
    tables: Mapping[str, DataFrame], *leading_columns: str
) -> DataFrame:
    """Union all entity tables, selecting ``leading_columns`` followed by every master column."""
    columns = dict.fromkeys(
        name for schema in schemas.MASTER_SCHEMAS.values() for name in schema.names
    )
    tagged = (
        table.withColumn("entity", F.lit(entity)) for entity, table in tables.items()
    )
    return union_all(tagged).select(*leading_columns, *columns)


class CustomerTable:
    """The stored customer table, updated by upserting CSV deliveries.

    Each row records its source delivery, so files can be replayed or applied out of order. Rows are
    partitioned into hash buckets, and a delivery rewrites only the buckets in which it updates a
    row. The bucket count is persisted on the first write: ``buckets`` if given, otherwise the
    number of shuffle partitions (at least ``FEWEST_BUCKETS``). Choose a count higher than the
    number of customers that a delivery changes.
    """

    FEWEST_BUCKETS = 16
    _STORED = schemas.extend_schema(
        schemas.CUSTOMERS,
        **_DELIVERY_COLUMN_TYPES,
        replaced_in=StringType(),
        bucket=IntegerType(),
    )

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._table = PartitionedTable(spark, path, self._STORED, ["bucket"])
        self._wanted_buckets = buckets

    def read(self) -> DataFrame:
        """Return the current customers, with ``source_file`` set on rows from a delivery."""
        source_file = F.col("file_name").alias("source_file")
        return self._table.read().select(*schemas.CUSTOMERS.names, source_file)

    def add(self, customers: DataFrame) -> None:
        """Insert customers that are not yet in the table. Any delivery takes precedence over them."""
        null_metadata = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _DELIVERY_COLUMN_TYPES.items()
        }
        self._upsert(
            customers.select(*schemas.CUSTOMERS.names).withColumns(null_metadata)
        )

    def apply(self, files: DataFrame) -> None:
        """Upsert full rows from the delivered files. Customers are never deleted.

        The latest delivery wins, then the greatest file name, then the last record in the file.
        """
        self._upsert(parse_delivered_records(files, "customers"))

    def _buckets(self) -> int:
        folder = self._table.folder
        requested_buckets = self._wanted_buckets
        if folder.read_marker("_buckets") is None:
            default_buckets = max(
                self.FEWEST_BUCKETS, get_shuffle_partitions(folder.spark)
            )
            folder.write_marker("_buckets", str(requested_buckets or default_buckets))
        buckets = int(folder.read_marker("_buckets"))
        if requested_buckets not in (None, buckets):
            raise ValueError(f"{folder.path} has {buckets} buckets")
        return buckets

    def _upsert(self, records: DataFrame) -> None:
        table = self._table.open_for_writing()
        delivery_order = F.struct(*_DELIVERY_COLUMN_TYPES)
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(self._buckets()))
        stored_partition = partition_path(["bucket"]).alias(REPLACED_IN)
        with get_shared_folder(table.spark).scratch("customers") as scratch:
            incoming = saved(
                _get_latest_records(records, "customer_id"), "new", scratch
            )
            candidates = bloom_prefilter(table.read(), incoming, "customer_id")
            stored = candidates.select(
                "customer_id", stored_partition, delivery_order.alias("stored")
            )
            should_upsert = F.isnull(REPLACED_IN) | (delivery_order > F.col("stored"))
            upserts = incoming.join(stored, "customer_id", "left").filter(should_upsert)
            table.upsert(
                upserts.withColumn("bucket", bucket), "customer_id", uuid.uuid4().hex
            )
