"""Queries for behavioural features and suspicious patterns in payment history."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import history, patterns
from paywarden.queries import sql_parts as sql
from paywarden.sources.snapshot import read_table


def _trailing_window_sql(seconds: int, partition_keys: str = "customer_id") -> str:
    """Build a SQL window spec for the range (transaction_ts - seconds, transaction_ts]."""
    range_micros = seconds * 1_000_000 - 1
    return f"(PARTITION BY {partition_keys} ORDER BY epoch_us(transaction_ts) RANGE {range_micros} PRECEDING)"


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's rolling payment counts and spend for each payment."""
    return history.velocity(read_table(spark, data_dir, "processed_history"))


VELOCITY_FEATURES_SQL = f"""
SELECT transaction_id, customer_id, count(*) OVER {_trailing_window_sql(60)} AS count_1m,
    count(*) OVER {_trailing_window_sql(3600)} AS count_1h, count(*) OVER {_trailing_window_sql(86400)} AS count_24h,
    round(sum(amount) OVER {_trailing_window_sql(86400, "customer_id, currency")}, 2) AS amount_24h,
    (epoch_us(transaction_ts) - max(epoch_us(transaction_ts)) OVER (
        PARTITION BY customer_id ORDER BY epoch_us(transaction_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_previous
FROM {sql.TIMESTAMPED_PAYMENTS}
"""


def rolling_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's distinct merchants, devices and countries in a 24-hour window."""
    return history.with_rolling_distinct_counts(
        read_table(spark, data_dir, "processed_history")
    )


ROLLING_DISTINCT_FEATURES_SQL = f"""
SELECT transaction_id, customer_id,
    count(DISTINCT nullif(merchant_id, '')) OVER recent AS merchants_24h,
    count(DISTINCT nullif(device_fingerprint, '')) OVER recent AS devices_24h,
    count(DISTINCT nullif(country_code, '')) OVER recent AS countries_24h
FROM {sql.TIMESTAMPED_PAYMENTS} WINDOW recent AS {_trailing_window_sql(86400)}
"""


def amount_deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment's amount with the customer's prior spending."""
    return history.with_amount_deviation(
        read_table(spark, data_dir, "processed_history")
    )


AMOUNT_DEVIATION_FEATURES_SQL = f"""
SELECT transaction_id, count(*) OVER past AS prior_count, avg(amount) OVER past AS prior_mean,
    stddev_samp(amount) OVER past AS prior_stddev,
    if(prior_count >= 5, amount - (prior_mean + 3 * prior_stddev) > 0.001, amount > 1000)::INT
        AS unusual_amount_flag
FROM {sql.TIMESTAMPED_PAYMENTS} WHERE amount > 0
WINDOW past AS (PARTITION BY customer_id, currency ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def first_seen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new device, merchant and country flags and customer tenure for each payment."""
    return history.first_seen(
        read_table(spark, data_dir, "processed_history"),
        read_table(spark, data_dir, "customers"),
    )


def _first_seen_flag_sql(column: str) -> str:
    first_seen_ts = f"min(transaction_ts) OVER (PARTITION BY customer_id, {column})"
    return f"if({column} <> '' AND transaction_ts = {first_seen_ts}, 1, 0)"


FIRST_SEEN_FEATURES_SQL = f"""
SELECT transaction_id, customer_id, {_first_seen_flag_sql("device_fingerprint")} AS new_device_flag,
    {_first_seen_flag_sql("merchant_id")} AS new_merchant_flag, {_first_seen_flag_sql("country_code")} AS new_country_flag,
    ({sql.TRANSACTION_TS_UTC}::DATE - account_open_date)::INT AS tenure_days
FROM {sql.TIMESTAMPED_PAYMENTS} LEFT JOIN customers USING (customer_id)
"""


def merchant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant volume and fraud rate over the 30 days before each payment's arrival."""
    return history.with_merchant_history(
        read_table(spark, data_dir, "processed_history")
    )


MERCHANT_HISTORY_FEATURES_SQL = f"""
SELECT transaction_id, merchant_id, count(merchant_id) OVER earlier AS payments_30d,
    count(merchant_id) FILTER (is_fraud IS NOT NULL) OVER earlier AS labelled_30d,
    count(merchant_id) FILTER (is_fraud) OVER earlier AS fraud_30d,
    fraud_30d / nullif(labelled_30d, 0) AS fraud_rate_30d
FROM processed_history
WINDOW earlier AS (PARTITION BY merchant_id ORDER BY {sql.ARRIVAL_DATE}
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY transaction_ts IS NOT NULL
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments charged again under a new id, which deduplication by id cannot catch."""
    return patterns.detect_double_charges(
        read_table(spark, data_dir, "processed_history")
    )


DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, customer_id, merchant_id,
    amount,
    (epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER alike) / 1e6 AS gap_seconds
FROM {sql.TIMESTAMPED_PAYMENTS} WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY customer_id, account_id, merchant_id, currency, amount
    ORDER BY transaction_ts, transaction_id)
QUALIFY gap_seconds <= 60
"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect purchases split into smaller payments within an hour, evading the high-amount flag."""
    return patterns.detect_split_payments(
        read_table(spark, data_dir, "processed_history")
    )


SPLIT_PAYMENTS_SQL = f"""
SELECT transaction_id, customer_id, merchant_id, currency, amount,
    count(*) OVER parts AS part_count,
    (sum(amount::DECIMAL(24, 6)) OVER parts)::DOUBLE AS total_amount
FROM {sql.TIMESTAMPED_PAYMENTS} WHERE merchant_id IS NOT NULL AND amount > 0 AND amount <= 1000
WINDOW parts AS (PARTITION BY customer_id, merchant_id, currency
    ORDER BY epoch_us(transaction_ts) RANGE 3599999999 PRECEDING)
QUALIFY total_amount > 1000
"""


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more rapid payments per customer, account and merchant."""
    return patterns.detect_velocity_bursts(
        read_table(spark, data_dir, "processed_history")
    )


VELOCITY_BURSTS_SQL = f"""
WITH starts AS (
    SELECT *, if(transaction_ts - lag(transaction_ts) OVER (
        PARTITION BY customer_id, account_id, merchant_id ORDER BY transaction_ts)
        <= INTERVAL 60 SECONDS, NULL, transaction_ts) AS opens
    FROM {sql.TIMESTAMPED_PAYMENTS} WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL),
runs AS (
    SELECT *, max(opens) OVER (
        PARTITION BY customer_id, account_id, merchant_id ORDER BY transaction_ts) AS first_ts
    FROM starts)
SELECT customer_id, account_id, merchant_id, first_ts, max(transaction_ts) AS last_ts,
    count(*) AS payment_count, count(DISTINCT device_fingerprint) AS device_count,
    count(*) FILTER (is_fraud AND fraud_type = 'VELOCITY') AS labelled_count
FROM runs GROUP BY ALL HAVING payment_count >= 5
"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel: consecutive in-person payments in two countries within 2 hours."""
    return patterns.detect_country_hops(
        read_table(spark, data_dir, "processed_history")
    )


COUNTRY_HOPS_SQL = f"""
SELECT transaction_id, customer_id, lag(transaction_id) OVER trip AS previous_id,
    lag(upper(country_code)) OVER trip AS from_country, upper(country_code) AS to_country,
    (epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER trip) / 1e6 AS gap_seconds
FROM {sql.TIMESTAMPED_PAYMENTS} WHERE NOT is_online AND country_code IS NOT NULL
WINDOW trip AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)
QUALIFY from_country <> to_country AND gap_seconds <= 7200
"""
