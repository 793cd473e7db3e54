"""Generic DataFrame helpers for unions, joins and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# About 64 MB of narrow rows in a join's hash table.
MOST_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's summary using null-safe key equality.

    A null-safe join also forces a separate shuffle of the summary. Adaptive query execution needs
    that to split skewed partitions, which it cannot do if the join reuses an aggregate's
    partitioning.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the per-key limit within each task before the shuffle, so a hot key sends only
    one row per task and does not overload the receiving task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether broadcast joins are enabled and ``row_count`` narrow rows fit the limit."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and row_count <= MOST_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` allows; larger ones are shuffled."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, row_count) else df


def bloom_prefilter(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may occur in ``other_df``, without shuffling ``df``.

    The keys of ``other_df`` are broadcast as a Bloom filter of bounded size. The false positive
    rate is under 0.1% for a million keys and rises with the number of keys.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(MOST_BROADCAST_ROWS))
    hash_bits = (F.expr(f"shiftleft(1L, hash(`{key}`, {seed}))") for seed in range(3))
    bitmask = reduce(lambda a, b: a.bitwiseOR(b), hash_bits)
    bloom_filter_df = other_df.groupBy(bucket.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (bucket == F.col("_cell")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")
