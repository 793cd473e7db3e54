"""Classification metrics and score drift monitoring for the fraud rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.rows import added, explode_rows
from paywarden.functions.rules import (
    FLAG_COLUMNS,
    GEO_ANOMALY,
    HIGH_VALUE,
    SCORE_RANGE,
    VELOCITY,
)
from paywarden.functions.times import arrival_date
from paywarden.operators.measures import SumMeasure
from paywarden.operators.ordered import SlicedWindow

# Additive smoothing for each score's count, so that no proportion in the drift metric is zero.
_DRIFT_SMOOTHING = 0.5


def labelled(payments_df: DataFrame) -> DataFrame:
    return payments_df.filter(F.isnotnull("is_fraud"))


def fraud_count_aggregates() -> list[Column]:
    """Return the ``payment_count`` and ``fraud_count`` aggregate expressions."""
    return [
        F.count("*").alias("payment_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    ]


def fraud_rate() -> Column:
    return F.col("fraud_count") / F.col("payment_count")


def summarise_risk_bands(features_df: DataFrame) -> DataFrame:
    """Compute the payment count, labelled fraud count and fraud rate per risk band."""
    bands_df = features_df.groupBy("fraud_risk_band").agg(*fraud_count_aggregates())
    return bands_df.withColumn("fraud_rate", fraud_rate())


def compute_threshold_metrics(features_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each inclusive score threshold."""
    is_fraud = F.col("is_fraud")
    label_conditions = {
        "fraud": is_fraud,
        "normal": ~is_fraud,
        **{
            name.lower(): is_fraud & (F.col("fraud_type") == name)
            for name in (HIGH_VALUE, GEO_ANOMALY, VELOCITY)
        },
    }
    per_score_df = (
        labelled(features_df)
        .groupBy("fraud_risk_score")
        .agg(
            *(
                F.count_if(condition).alias(label)
                for label, condition in label_conditions.items()
            )
        )
    )

    def count_at_or_above(label: str, threshold: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("fraud_risk_score") >= threshold, F.col(label)))
        )

    # Always one row, even for empty input: per label, the counts scoring at least 0, 1, 2, etc.
    cumulative_df = per_score_df.agg(
        *(
            F.array(
                *(count_at_or_above(label, threshold) for threshold in SCORE_RANGE)
            ).alias(label)
            for label in label_conditions
        )
    )

    def alert_count(label: str) -> Column:
        return F.get(label, F.col("min_score"))

    def recall(label: str) -> Column:
        return F.try_divide(alert_count(label), F.get(label, 0))

    precision = F.try_divide(
        alert_count("fraud"), alert_count("fraud") + alert_count("normal")
    )
    return cumulative_df.select(
        "*", explode_rows(*({"min_score": F.lit(s)} for s in SCORE_RANGE))
    ).select(
        "min_score",
        alert_count("fraud").alias("true_positives"),
        alert_count("normal").alias("false_positives"),
        (F.get("fraud", 0) - alert_count("fraud")).alias("false_negatives"),
        (F.get("normal", 0) - alert_count("normal")).alias("true_negatives"),
        precision.alias("alert_precision"),
        recall("fraud").alias("alert_recall"),
        recall("high_value").alias("high_value_recall"),
        recall("geo_anomaly").alias("geo_anomaly_recall"),
        recall("velocity").alias("velocity_recall"),
    )


def count_flag_combinations(features_df: DataFrame) -> DataFrame:
    """Count labelled payments and fraud per combination of the five flags (at most 32 rows)."""
    return labelled(features_df).groupBy(*FLAG_COLUMNS).agg(*fraud_count_aggregates())


def compute_flag_lift(features_df: DataFrame) -> DataFrame:
    """Compute each flag combination's fraud rate and its lift over the overall rate."""
    global_window = Window.partitionBy()
    total_frauds, total_payments = (
        F.sum(c).over(global_window) for c in ("fraud_count", "payment_count")
    )
    return count_flag_combinations(features_df).withColumns(
        {
            "fraud_rate": fraud_rate(),
            "lift": F.try_divide(fraud_rate(), total_frauds / total_payments),
        }
    )


def compute_amount_threshold_curve(payments_df: DataFrame) -> DataFrame:
    """Compute precision and recall per currency for alerting above each distinct amount."""
    labelled_df = labelled(payments_df)
    histogram_df = labelled_df.groupBy("currency", "amount").agg(
        *fraud_count_aggregates()
    )
    payment_sum = SumMeasure("payment_count")
    fraud_sum = SumMeasure("fraud_count")
    cumulative_df = SlicedWindow(["currency"], ["amount"], like=labelled_df).apply(
        histogram_df,
        through={"payments_so_far": payment_sum, "frauds_so_far": fraud_sum},
        overall={"all_payments": payment_sum, "all_frauds": fraud_sum},
    )
    alert_count = F.col("all_payments") - F.col("payments_so_far")
    true_positives = F.col("all_frauds") - F.col("frauds_so_far")
    return cumulative_df.select(
        "currency",
        F.col("amount").alias("threshold"),
        alert_count.alias("alert_count"),
        true_positives.alias("fraud_alerts"),
        F.try_divide(true_positives, alert_count).alias("alert_precision"),
        F.try_divide(true_positives, F.col("all_frauds")).alias("alert_recall"),
    )


def compute_score_drift(features_df: DataFrame) -> DataFrame:
    """Compute the mean score and week-over-week population stability index per arrival week."""
    week_start = F.trunc(arrival_date(), "week").alias("week_start")
    smoothed_total = F.count("*") + _DRIFT_SMOOTHING * len(SCORE_RANGE)
    proportions = (
        (F.count_if(F.col("fraud_risk_score") == score) + _DRIFT_SMOOTHING)
        / smoothed_total
        for score in SCORE_RANGE
    )
    weekly_df = features_df.groupBy(week_start).agg(
        F.count("*").alias("payment_count"),
        F.avg("fraud_risk_score").alias("mean_score"),
        F.array(*proportions).alias("shares"),
    )
    # An unpartitioned window is safe here: its input has only one row per calendar week.
    previous_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7, -7
    )
    proportion_pairs = (
        (F.get("shares", score), F.get("earlier", score)) for score in SCORE_RANGE
    )
    return (
        weekly_df.withColumn("earlier", F.first("shares").over(previous_week_window))
        .withColumn(
            "stability_index", added((p - q) * F.ln(p / q) for p, q in proportion_pairs)
        )
        .drop("shares", "earlier")
    )


def compute_roc_auc(payments_df: DataFrame, *score_columns: str) -> DataFrame:
    """Return ``score_name`` and the exact ``roc_auc`` for each score column; ties count as half."""
    score_rows = (
        {"score_name": F.lit(name), "score": F.col(name).cast("double")}
        for name in score_columns
    )
    unpivoted_df = labelled(payments_df).select("is_fraud", explode_rows(*score_rows))
    histogram_df = unpivoted_df.groupBy("score_name", "score").agg(
        F.count_if("is_fraud").cast("double").alias("frauds"),
        F.count_if(~F.col("is_fraud")).cast("double").alias("normals"),
    )
    cumulative_df = SlicedWindow(["score_name"], ["score"], like=unpivoted_df).apply(
        histogram_df, through={"normals_so_far": SumMeasure("normals")}
    )
    u_statistic = F.sum(
        F.col("frauds") * (F.col("normals_so_far") - F.col("normals") / 2)
    )
    pair_count = F.sum("frauds") * F.sum("normals")
    return cumulative_df.groupBy("score_name").agg(
        F.try_divide(u_statistic, pair_count).alias("roc_auc")
    )
