"""Queries that train models on the processed history. Tests evaluate them on held-out payments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.models import anomalies, segments
from paywarden.operators.cleaning import clean
from paywarden.operators.rule_mining import mine_rules
from paywarden.operators.scoring import score
from paywarden.plans import training
from paywarden.queries import sql_parts as sql
from paywarden.sources.snapshot import read_table
from paywarden.workspace import new_work_path

# Payments before the cutoff form the training set; those at or after it form the test set.
TRAIN_TEST_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Train a classifier on payments before the cutoff and predict test-set fraud probabilities."""
    history_df = read_table(spark, data_dir, "processed_history")
    backtest = training.train_and_backtest(
        history_df, cutoff, new_work_path(spark, "classifier")
    )
    return backtest.scores.drop("fraud_risk_score")


def behavioural_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict test-set fraud probabilities with a model that also uses behavioural features."""
    history_df = read_table(spark, data_dir, "processed_history")
    customers_df = read_table(spark, data_dir, "customers")
    run_path = new_work_path(spark, "classifier")
    backtest = training.train_with_behavioural_features(
        history_df, customers_df, cutoff, run_path
    )
    return backtest.scores.drop("fraud_risk_score")


def fraud_rule_mining(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Mine minimal fraud rules from the training set and evaluate them on the test set."""
    return mine_rules(read_table(spark, data_dir, "processed_history"), cutoff)


FRAUD_RULE_MINING_SQL = f"""
WITH labelled AS (
    SELECT transaction_ts < TIMESTAMPTZ '{TRAIN_TEST_CUTOFF}' AS earlier, is_fraud, list_sort(list_distinct([
        'merchant_id=' || merchant_id, 'merchant_category=' || merchant_category,
        'country_code=' || country_code, 'currency=' || currency, 'device_type=' || device_type,
        if(night_transaction_flag, 'night', NULL), if(foreign_transaction_flag, 'foreign', NULL),
        if(high_amount_flag, 'high_amount', NULL), if(online_transaction_flag, 'online', NULL),
        if(high_risk_customer_flag, 'high_risk_customer', NULL)])) AS held
    FROM {sql.FEATURES} WHERE is_fraud IS NOT NULL
), qualified AS (
    SELECT list_filter(held, lambda c, i: (mask >> (i - 1)) % 2 = 1) AS conditions,
        count(*) FILTER (earlier) AS payment_count,
        count(*) FILTER (earlier AND is_fraud) AS fraud_count,
        count(*) FILTER (NOT earlier) AS later_payments,
        count(*) FILTER (NOT earlier AND is_fraud) AS later_fraud
    FROM (SELECT *, unnest(range(1, 1 << len(held))) AS mask FROM labelled) GROUP BY 1
    HAVING fraud_count >= 5 AND 2 * fraud_count >= payment_count
        AND 1000 * fraud_count >= (SELECT count(*) FROM labelled WHERE earlier AND is_fraud))
SELECT array_to_string(conditions, ' & ') AS rule_text, * EXCLUDE (conditions) FROM qualified r
WHERE NOT EXISTS (FROM qualified part
    WHERE part.conditions <> r.conditions AND list_has_all(r.conditions, part.conditions))
"""


def model_alert_reasons(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Return test-set payments flagged by the model, with the features that drove each alert."""
    history_df = read_table(spark, data_dir, "processed_history")
    transaction_ts = F.col("transaction_ts")
    model = training.load_or_train_model(
        history_df.filter(transaction_ts < cutoff), new_work_path(spark, "model")
    )
    return model.explain_alerts(history_df.filter(transaction_ts >= cutoff))


def learned_flag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a weight for each of the five flags, to replace the unweighted score."""
    history_df = read_table(spark, data_dir, "processed_history")
    return training.write_flag_weights(history_df, new_work_path(spark, "flag-weights"))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new payments using customer limits and flag weights learned from the history."""
    calibration_path = new_work_path(spark, "calibration")
    training.calibrate(
        read_table(spark, data_dir, "processed_history"), calibration_path
    )
    return training.score_calibrated(
        clean(read_table(spark, data_dir, "raw_transactions")), calibration_path
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment and flag the top 1%."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "processed_history"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by how often they trigger the behavioural flags."""
    return segments.segment_customers(
        score(read_table(spark, data_dir, "processed_history"))
    )
