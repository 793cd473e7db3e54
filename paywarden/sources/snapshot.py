"""Read a lake snapshot: a directory that stores each table as ``<name>.parquet``.

The directory may also be a live lake, in which case ``raw_transactions`` and
``processed_history`` fall back to its raw and processed areas.
"""

from pyspark.sql import DataFrame, SparkSession

from paywarden import schemas
from paywarden.sources import lake
from paywarden.sources.folders import Folder
from paywarden.sources.splits import repartition_if_needed

TABLES = {
    "raw_transactions": schemas.RAW,
    "processed_history": schemas.PROCESSED,
    "stream_records": schemas.MESSAGE,
    "payment_facts": schemas.PAYMENT_FACTS,
    "batch_files": schemas.BATCH_FILES,
    "master_files": schemas.MASTER_FILES,
    **schemas.MASTER_SCHEMAS,
}
_ARCHIVES = ("batch_files", "master_files")
_LAKE_AREAS = {
    "raw_transactions": ("raw/transactions", lake.read_raw),
    "processed_history": ("processed", lake.read_processed),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table stored as a single file or a directory of files."""
    path = table_path(data_dir, name)
    if name in _LAKE_AREAS and not Folder(spark, path).exists():
        area, read_area = _LAKE_AREAS[name]
        return read_area(spark, (Folder(spark, data_dir) / area).path)
    df = spark.read.schema(TABLES[name]).parquet(path)
    return repartition_if_needed(df, path, "file_name") if name in _ARCHIVES else df


def read_masters(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the customers, accounts and merchants tables, keyed by name."""
    return {
        entity: read_table(spark, data_dir, entity) for entity in schemas.MASTER_SCHEMAS
    }
