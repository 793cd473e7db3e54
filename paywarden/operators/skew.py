"""Skewed key detection and salted joins for groups that are too large for one task.

Skew is detected from a small sample, which only affects partitioning and never changes results.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved_with, get_shared_folder

SALT_COLUMN = "_salt"
# A slice is half the average rows per task; each contributes about SAMPLES_PER_SLICE sample rows.
_SLICES_PER_TASK = 2
SAMPLES_PER_SLICE = 32
# Salts hash to tasks at random, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# Upper bound on a stored key's size. A sampling rate below the minimum means the size is unknown.
_MOST_BYTES_PER_ROW, _LEAST_RATE = 128, 1e-9
# Must be far from the initial sampling seed, because Spark adds the partition index to each seed.
_DOWNSAMPLING_SEED = 2**31


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto broadcast join threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def load_sample(
    rows: DataFrame, keys: Sequence[str], *columns: str, rows_per_task: float = math.inf
) -> Iterator[tuple[DataFrame, int]]:
    """Yield a sample with a fixed number of rows per task, and the table's estimated row count.

    Assumes one task per shuffle partition, or more if each would exceed ``rows_per_task``.

    Keys are replaced by ``_hash`` to keep sample rows small regardless of key length. A single
    pass oversamples based on the table's estimated size, and the result is then downsampled. The
    rows are counted and resampled only if that estimate turns out to be far too high.
    """
    samples_per_task = _SLICES_PER_TASK * SAMPLES_PER_SLICE
    target_size = get_shuffle_partitions(rows.sparkSession) * samples_per_task
    required_rate = samples_per_task / rows_per_task
    projected_df = rows.select(*keys, *columns)
    with get_shared_folder(rows.sparkSession).scratch("load") as scratch:

        def draw_sample(rate: float, label: str) -> tuple[DataFrame, int, float]:
            rate = min(1.0, max(rate, required_rate))
            hashed_df = projected_df.sample(rate, seed=0).select(
                F.xxhash64(*keys).alias("_hash"), *columns
            )
            return *saved_with(hashed_df, F.count("*"), label, scratch), rate

        rate = (
            target_size
            * _MOST_BYTES_PER_ROW
            / max(_estimate_size_bytes(projected_df), 1)
        )
        sample_df, sample_count, rate = (
            draw_sample(rate, "first") if rate > _LEAST_RATE else (None, 0, rate)
        )
        if rate < 1 and sample_count < target_size:
            sample_df, sample_count, rate = draw_sample(
                target_size / max(rows.count(), 1), "second"
            )
        downsample_rate = min(
            1.0, max(target_size / max(sample_count, 1), required_rate / rate)
        )
        yield sample_df.sample(downsample_rate, seed=_DOWNSAMPLING_SEED), round(
            sample_count / rate
        )


def build_skewed_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a condition on ``keys`` that matches groups larger than about one slice.

    There are at most about two such groups per shuffle partition.
    """
    with load_sample(rows, keys) as (sample_df, _):
        key_counts_df = sample_df.groupBy("_hash").count()
        skewed_groups = key_counts_df.filter(
            F.col("count") >= SAMPLES_PER_SLICE
        ).collect()
    return F.xxhash64(*keys).isin([group["_hash"] for group in skewed_groups])


def _salt_count(rows: DataFrame, is_skewed: Column) -> Column:
    return F.when(
        is_skewed, get_shuffle_partitions(rows.sparkSession) * _SALTS_PER_TASK
    ).otherwise(1)


def with_salt(rows: DataFrame, is_skewed: Column, by: Column) -> DataFrame:
    """Add ``SALT_COLUMN``, hashing ``by`` to spread skewed rows across tasks. Other rows get 0."""
    return rows.withColumn(
        SALT_COLUMN, F.pmod(F.hash(by), _salt_count(rows, is_skewed))
    )


def replicate_per_salt(table: DataFrame, is_skewed: Column) -> DataFrame:
    """Replicate each row once per salt value that :func:`with_salt` can assign to its key."""
    return table.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), _salt_count(table, is_skewed) - 1))
    )


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    is_skewed: Column,
    by: Column,
) -> DataFrame:
    """Left-join ``table``, salting skewed keys with a hash of ``by`` to spread them across tasks.

    ``is_skewed`` is a condition on the join keys. The join is balanced with or without AQE.
    """
    return (
        with_salt(rows, is_skewed, by)
        .join(replicate_per_salt(table, is_skewed), [*keys, SALT_COLUMN], "left")
        .drop(SALT_COLUMN)
    )
