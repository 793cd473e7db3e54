"""Queries for rule-based scoring: alerts, evaluation metrics and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import (
    cleaning,
    enrichment,
    evaluation,
    patterns,
    scoring,
    thresholds,
    versions,
)
from paywarden.plans import master_data, training
from paywarden.queries import sql_parts as sql
from paywarden.sources.snapshot import read_table
from paywarden.workspace import saved, new_work_path


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(read_table(spark, data_dir, "processed_history"))


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score raw rows, then count payments and labelled fraud per risk band."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return evaluation.summarise_risk_bands(scoring.score(cleaning.clean(raw_df)))


RISK_BAND_SUMMARY_SQL = f"""
SELECT fraud_risk_band, count(*) AS payment_count, count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / payment_count AS fraud_rate
FROM {sql.score_payments(sql.clean_transactions("raw_transactions"))} GROUP BY fraud_risk_band
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring payments per arrival day, with their risk flags."""
    return scoring.build_review_queue(_build_features(spark, data_dir))


REVIEW_QUEUE_SQL = f"""
SELECT year, month, day, row_number() OVER (PARTITION BY year, month, day
        ORDER BY fraud_risk_score DESC, amount DESC, transaction_id)::INT AS queue_rank,
    {", ".join(scoring.FEATURE_VIEW_COLUMNS)}
FROM {sql.FEATURES} QUALIFY queue_rank <= 20
"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's payments with a score of at least 3 into review cases."""
    return patterns.group_alerts_into_cases(_build_features(spark, data_dir))


ALERT_CASES_SQL = f"""
WITH starts AS (
    SELECT *, if(epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER (
        PARTITION BY customer_id ORDER BY transaction_ts) <= 86400e6, NULL, transaction_ts) AS opens
    FROM {sql.FEATURES} WHERE fraud_risk_score >= 3),
cases AS (
    SELECT *, max(opens) OVER (PARTITION BY customer_id ORDER BY transaction_ts) AS first_ts
    FROM starts)
SELECT customer_id, first_ts, max(transaction_ts) AS last_ts, count(*) AS alert_count,
    max(fraud_risk_score) AS top_score,
    first(transaction_id ORDER BY fraud_risk_score DESC, amount DESC, transaction_id)
        AS lead_transaction_id,
    count(*) FILTER (is_fraud) AS fraud_count
FROM cases GROUP BY customer_id, first_ts
"""


def rescore_with_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose score changes when re-enriched with current customer data."""
    history_df = read_table(spark, data_dir, "processed_history")
    return enrichment.find_score_changes(
        history_df, read_table(spark, data_dir, "customers")
    )


RESCORE_WITH_MASTER_DATA_SQL = f"""
WITH refreshed AS (
    SELECT p.* REPLACE (c.registered_country AS registered_country, risk_tier AS customer_risk_tier,
        coalesce(country_code, c.registered_country) AS country_code)
    FROM processed_history p JOIN customers c USING (customer_id))
SELECT transaction_id, a.customer_id, a.fraud_risk_score AS old_score,
    b.fraud_risk_score AS new_score, a.fraud_risk_band AS old_band, b.fraud_risk_band AS new_band
FROM {sql.FEATURES} a JOIN {sql.score_payments("refreshed")} b USING (transaction_id)
WHERE old_score <> new_score
"""


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's country, risk tier and KYC status."""
    updates_df = master_data.parse_delivered_records(
        read_table(spark, data_dir, "master_files"), "customers"
    )
    return versions.build_customer_versions(
        read_table(spark, data_dir, "customers"), updates_df
    )


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new payments using the customer attributes valid at transaction time."""
    payments_df = saved(
        cleaning.clean(read_table(spark, data_dir, "raw_transactions")), "processed"
    )
    return versions.compute_point_in_time_scores(
        payments_df, customer_versions(spark, data_dir)
    )


def score_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and recall per fraud type at each rule score threshold."""
    return evaluation.compute_threshold_metrics(_build_features(spark, data_dir))


SCORE_THRESHOLD_METRICS_SQL = f"WITH features AS {sql.FEATURES}" + " UNION ALL ".join(
    f"""SELECT {min_score} AS min_score,
        count(*) FILTER (alerted AND is_fraud) AS true_positives,
        count(*) FILTER (alerted AND NOT is_fraud) AS false_positives,
        count(*) FILTER (NOT alerted AND is_fraud) AS false_negatives,
        count(*) FILTER (NOT alerted AND NOT is_fraud) AS true_negatives,
        avg(is_fraud::INT) FILTER (alerted) AS alert_precision,
        avg(alerted::INT) FILTER (is_fraud) AS alert_recall,
        avg(alerted::INT) FILTER (is_fraud AND fraud_type = 'HIGH_VALUE') AS high_value_recall,
        avg(alerted::INT) FILTER (is_fraud AND fraud_type = 'GEO_ANOMALY') AS geo_anomaly_recall,
        avg(alerted::INT) FILTER (is_fraud AND fraud_type = 'VELOCITY') AS velocity_recall
    FROM (SELECT *, fraud_risk_score >= {min_score} AS alerted FROM features)"""
    for min_score in range(6)
)


def flag_combination_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each combination of the five risk flags."""
    return evaluation.compute_flag_lift(_build_features(spark, data_dir))


FLAG_COMBINATION_LIFT_SQL = f"""
WITH labelled AS (FROM {sql.FEATURES} WHERE is_fraud IS NOT NULL)
SELECT *, fraud_rate / (SELECT nullif(avg(is_fraud::INT), 0) FROM labelled) AS lift FROM (
    SELECT COLUMNS('_flag$'), count(*) AS payment_count, count(*) FILTER (is_fraud) AS fraud_count,
        avg(is_fraud::INT) AS fraud_rate
    FROM labelled GROUP BY ALL)
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of scores between consecutive arrival weeks."""
    return evaluation.compute_score_drift(_build_features(spark, data_dir))


SCORE_DRIFT_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', {sql.ARRIVAL_DATE})::DATE AS week_start, count(*) AS payment_count,
        avg(fraud_risk_score) AS mean_score, histogram(fraud_risk_score) AS counts
    FROM {sql.FEATURES} GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(counts[score::INT], 0) + 0.5) / (payment_count + 3) AS share
    FROM (SELECT *, unnest(range(6)) AS score FROM weeks))
SELECT p.week_start, p.payment_count, p.mean_score,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p LEFT JOIN shares q ON q.week_start = p.week_start - 7 AND q.score = p.score
GROUP BY ALL
"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve over all high-amount thresholds, per currency."""
    return evaluation.compute_amount_threshold_curve(
        read_table(spark, data_dir, "processed_history")
    )


AMOUNT_THRESHOLD_CURVE_SQL = """
SELECT DISTINCT currency, amount AS threshold, count(*) OVER above AS alert_count,
    count(*) FILTER (is_fraud) OVER above AS fraud_alerts,
    fraud_alerts / nullif(alert_count, 0) AS alert_precision,
    fraud_alerts / nullif(count(*) FILTER (is_fraud) OVER (PARTITION BY currency), 0)
        AS alert_recall
FROM processed_history WHERE is_fraud IS NOT NULL
WINDOW above AS (PARTITION BY currency ORDER BY amount
    RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
"""


def customer_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write high-amount thresholds per customer and currency from exact quartiles."""
    history_df = read_table(spark, data_dir, "processed_history")
    return training.write_customer_thresholds(
        history_df, new_work_path(spark, "customer-thresholds")
    )


CUSTOMER_AMOUNT_THRESHOLDS_SQL = """
WITH limits AS (
    SELECT customer_id, currency, count(*) AS payment_count, list_sort(list(amount)) AS amounts,
        amounts[ceil(payment_count * 0.25)::BIGINT] AS lower_quartile,
        amounts[ceil(payment_count * 0.5)::BIGINT] AS median_amount,
        amounts[ceil(payment_count * 0.75)::BIGINT] AS upper_quartile,
        if(payment_count >= 10, round(upper_quartile + 3 * (upper_quartile - lower_quartile), 2),
            1000) AS threshold
    FROM processed_history WHERE amount > 0 AND is_fraud IS NOT TRUE GROUP BY customer_id, currency)
SELECT * EXCLUDE amounts, len([a FOR a IN amounts IF a > threshold]) AS above_count FROM limits
"""


def clipped_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-amount thresholds per category and currency by iterative sigma clipping."""
    return thresholds.clipped_thresholds(
        read_table(spark, data_dir, "processed_history")
    )


CLIPPED_AMOUNT_THRESHOLDS_SQL = """
WITH RECURSIVE clipping AS (
    SELECT merchant_category, currency, count(*) AS payment_count, list(amount) AS kept, 0 AS rounds
    FROM processed_history WHERE amount > 0 GROUP BY ALL
    UNION ALL
    SELECT merchant_category, currency, payment_count, [a FOR a IN kept IF a <= reach], rounds + 1
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 0.001 AS reach FROM clipping)
    WHERE list_max(kept) > reach)
SELECT merchant_category, currency, payment_count, len(kept) AS kept_count,
    list_avg(kept) AS kept_mean, kept_mean + 3 * list_stddev_pop(kept) AS threshold, rounds
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY merchant_category, currency)
"""
