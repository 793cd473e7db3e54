"""Increase parallelism for Parquet inputs containing text that is expensive to parse.

Parquet splits only at row group boundaries, and one row group of compressed JSON or CSV can take
a long time to parse. Large tables have enough row groups, and small ones are not worth a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.sources.folders import Folder

SMALL_BYTES = 8 * 2**20
LARGE_BYTES_PER_SLOT = 128 * 2**20


def repartition_if_needed(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition a batch or streaming read of ``path`` by a unique key to use all task slots.

    Applies only to mid-sized inputs that would otherwise leave at least half the slots idle.
    """
    spark = rows.sparkSession
    num_slots = spark.sparkContext.defaultParallelism
    if not SMALL_BYTES < Folder(spark, path).size() < num_slots * LARGE_BYTES_PER_SLOT:
        return rows
    partition_ids_df = (
        spark.read.schema(rows.schema).parquet(path).select(F.spark_partition_id())
    )
    return (
        rows
        if 2 * partition_ids_df.distinct().count() > num_slots
        else rows.repartition(num_slots, key)
    )
