"""Approximate queries backed by sketches. Tests check the results against their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import sketches
from paywarden.plans import summaries
from paywarden.sources.snapshot import read_table
from paywarden.workspace import new_work_path


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions, customers, merchants and devices per arrival day."""
    return sketches.estimate_daily_distinct_counts(
        read_table(spark, data_dir, "raw_transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category and currency, alongside the fixed threshold."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "processed_history")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers, merchants and devices in the raw transactions."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "raw_transactions"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and defrauded customers over trailing windows from stored daily sketches."""
    history_df, raw_df = (
        read_table(spark, data_dir, table_name).drop("transaction_ts")
        for table_name in ("processed_history", "raw_transactions")
    )
    sketch_path = new_work_path(spark, "daily-customers")
    summaries.write_daily_customer_sketches(history_df.unionByName(raw_df), sketch_path)
    return summaries.estimate_active_customers(spark, sketch_path)


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw ids against a stored Bloom filter of processed ids to detect possible replays."""
    filter_path = new_work_path(spark, "id-filter")
    summaries.write_id_bloom_filter(
        read_table(spark, data_dir, "processed_history"), filter_path
    )
    return summaries.screen_replays(
        read_table(spark, data_dir, "raw_transactions"), filter_path
    )
