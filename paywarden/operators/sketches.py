"""Approximate metrics from bounded-size sketches, for when exact computation is too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.rows import added, explode_rows, is_true
from paywarden.functions.rules import DEFAULT_RULES
from paywarden.functions.times import arrival_date
from paywarden.session import get_shuffle_partitions

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB; its standard error is 0.8%.
_HLL_LG_CONFIG_K = 14

DISTINCT_ESTIMATE_COLUMNS = {
    "transaction_estimate": "transaction_id",
    "customer_estimate": "customer_id",
    "merchant_estimate": "merchant_id",
    "device_estimate": "device_fingerprint",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
HOT_KEY_COLUMNS = ("customer_id", "merchant_id", "device_fingerprint")

# The Bloom filter sets one bit in each of a block's eight 64-bit words. At 32 ids per block it
# uses about two bytes per id and has a false positive rate of about 0.1%.
_BLOOM_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_IDS_PER_BLOOM_BLOCK = 32


def _build_hll_sketch(value: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def estimate_daily_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids, customers, merchants and devices per arrival day."""
    return raw_df.groupBy(*schemas.ARRIVAL_DAY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_estimate(_build_hll_sketch(F.col(source_column))).alias(name)
            for name, source_column in DISTINCT_ESTIMATE_COLUMNS.items()
        ),
    )


def estimate_amount_quantiles(
    payments_df: DataFrame,
    limit: float = DEFAULT_RULES.high_amount,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate ``QUANTILES`` and count amounts above ``limit`` per category and currency.

    Each estimate is an observed amount whose relative rank error is at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    # One task merges all sketches of a group, so coalesce to bound their number as the table grows.
    spark = payments_df.sparkSession
    coalesced_df = payments_df.coalesce(
        get_shuffle_partitions(spark) + spark.sparkContext.defaultParallelism
    )
    return coalesced_df.groupBy("merchant_category", "currency").agg(
        F.count("*").alias("payment_count"),
        F.count_if(F.col("amount") > limit).alias("above_limit_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_hot_keys(
    raw_df: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find customers, merchants and devices in at least ``min_share`` of all rows.

    Estimated counts are within ``tolerance`` of the total row count, and no key with a share
    below ``min_share - tolerance`` is reported. Only frequent-item sketches are shuffled, never
    the keys, and they are merged in two stages so that no single task receives all of them.
    """
    # A sketch that tracks m items has an error below 3.5 / m. Allowing half the tolerance on
    # either side of the cutoff satisfies both guarantees.
    max_items_tracked = F.lit(math.ceil(3.5 / (tolerance / 2)))
    share_cutoff = min_share - tolerance / 2
    top_k = F.lit(math.ceil(1 / (min_share - tolerance)))
    num_buckets = math.isqrt(raw_df.sparkSession.sparkContext.defaultParallelism * 100)

    def call_approx_top_k(step: str, column: str, size: Column) -> Column:
        return F.call_function(f"approx_top_k_{step}", F.col(column), size)

    partial_sketches_df = (
        raw_df.withColumn("lane", F.spark_partition_id() % num_buckets)
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *(
                call_approx_top_k("accumulate", name, max_items_tracked).alias(name)
                for name in HOT_KEY_COLUMNS
            ),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *(
            call_approx_top_k("combine", name, max_items_tracked).alias(name)
            for name in HOT_KEY_COLUMNS
        ),
    )
    top_keys = explode_rows(
        *(
            {
                "key_column": F.lit(name),
                "leaders": call_approx_top_k("estimate", name, top_k),
            }
            for name in HOT_KEY_COLUMNS
        )
    )
    exploded_top_keys = F.inline("leaders").alias("key_value", "estimated_rows")
    return (
        merged_df.select(top_keys, "total_rows")
        .select("key_column", exploded_top_keys, "total_rows")
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= share_cutoff * F.col("total_rows"))
        )
    )


def build_daily_customer_sketches(payments_df: DataFrame) -> DataFrame:
    """Count rows and build mergeable ``customers`` and ``victims`` HLL sketches per arrival day."""
    customer_id = F.col("customer_id")
    return payments_df.groupBy(arrival_date().alias("arrival_date")).agg(
        F.count("*").alias("row_count"),
        _build_hll_sketch(customer_id).alias("customers"),
        _build_hll_sketch(F.when(F.col("is_fraud"), customer_id)).alias("victims"),
    )


def estimate_rolling_customer_counts(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate 7- and 30-day active customers and 30-day fraud victims from the daily sketches."""
    age_days = F.col("age")

    def estimate_distinct(sketch_column: str, window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(age_days < window_days, F.col(sketch_column)), True
        )
        return F.hll_sketch_estimate(merged_sketch).alias(
            f"{sketch_column}_{window_days}d"
        )

    return (
        daily_sketches_df.withColumn("age", F.explode(F.lit(list(range(30)))))
        .groupBy(F.date_add("arrival_date", age_days).alias("arrival_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("row_count"))).alias("row_count"),
            estimate_distinct("customers", 7),
            estimate_distinct("customers", 30),
            estimate_distinct("victims", 30),
        )
        .filter(F.isnotnull("row_count"))
    )


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(num_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return an id's single-bit mask for each word, each selected by six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), "transaction_id")
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def id_filter(processed_df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the transaction ids as a DataFrame with one row per block.

    As a DataFrame, it is built and probed in parallel and need not fit on a single machine.
    See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
    """
    num_blocks = processed_df.count() // _IDS_PER_BLOOM_BLOCK + 1
    return processed_df.groupBy(_bloom_block_index(num_blocks).alias("block")).agg(
        F.lit(num_blocks).cast("long").alias("blocks"),
        *(F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()),
    )


def probe_bloom_filter(raw_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Flag raw ids as ``maybe_seen`` using :func:`id_filter`. Only false positives can occur."""
    size_row = bloom_filter_df.select("blocks").first()
    missing_bit_count = added(
        (F.col(word).bitwiseAND(mask) == 0).cast("int")
        for word, mask in _bloom_bit_masks().items()
    )
    return (
        raw_df.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.count("*").alias("raw_rows"))
        .withColumn("block", _bloom_block_index(size_row["blocks"] if size_row else 1))
        .join(bloom_filter_df, "block", "left")
        .select(
            "transaction_id",
            "raw_rows",
            is_true(missing_bit_count == 0).alias("maybe_seen"),
        )
    )
