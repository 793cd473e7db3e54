"""Rule-based scoring. Each row is scored independently, so scoring needs no shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.rows import added, all_not_null, to_flag
from paywarden.functions.rules import DEFAULT_RULES, FLAG_COLUMNS, RiskRules
from paywarden.functions.times import utc_hour
from paywarden.operators.cleaning import REQUIRED_COLUMNS
from paywarden.operators.frames import join_group_summary

# Columns shown to analysts: the payment, its scoring features and its label.
FEATURE_VIEW_COLUMNS = (
    *REQUIRED_COLUMNS,
    "transaction_hour",
    *FLAG_COLUMNS,
    "fraud_risk_score",
    "fraud_risk_band",
    "is_fraud",
)
PREVIEW_ROWS = 20
REVIEW_QUEUE_SIZE = 20


def filter_scorable_payments(processed_df: DataFrame) -> DataFrame:
    """Keep payments whose required columns and timestamp are all non-null."""
    return processed_df.filter(all_not_null(*REQUIRED_COLUMNS, "transaction_ts"))


def score(processed_df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return scorable payments with a non-null hour, five flags, risk score and risk band."""
    flags = {name: to_flag(condition) for name, condition in rules.conditions().items()}
    return (
        filter_scorable_payments(processed_df)
        .withColumns({"transaction_hour": utc_hour(F.col("transaction_ts")), **flags})
        .withColumn("fraud_risk_score", added(map(F.col, FLAG_COLUMNS)))
        .withColumn("fraud_risk_band", rules.band(F.col("fraud_risk_score")))
    )


def with_personalized_score(
    features_df: DataFrame, thresholds_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add a risk score and band based on each customer's own amount threshold.

    ``thresholds_df`` has a ``threshold`` per customer and currency; ``rules`` sets the fallback.
    """
    join_keys = ["customer_id", "currency"]
    above_limit_flag = to_flag(F.col("amount") > F.col("amount_limit"))
    return (
        join_group_summary(
            features_df, thresholds_df.select(*join_keys, "threshold"), join_keys
        )
        .withColumn("amount_limit", F.coalesce("threshold", F.lit(rules.high_amount)))
        .withColumn(
            "personal_score",
            F.col("fraud_risk_score") - F.col("high_amount_flag") + above_limit_flag,
        )
        .withColumn("personal_band", rules.band(F.col("personal_score")))
        .drop("threshold")
    )


def select_feature_view(features_df: DataFrame) -> DataFrame:
    return features_df.select(*FEATURE_VIEW_COLUMNS)


def build_review_queue(
    features_df: DataFrame, queue_size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the top payments per arrival day by risk score, then amount, with their flags.

    Each task keeps only its local top rows per day before the shuffle.
    """
    risk_window = Window.partitionBy(*schemas.ARRIVAL_DAY_COLUMNS).orderBy(
        F.desc("fraud_risk_score"), F.desc("amount"), "transaction_id"
    )
    rank = F.row_number().over(risk_window).alias("queue_rank")
    ranked_df = features_df.select(
        *schemas.ARRIVAL_DAY_COLUMNS, rank, *FEATURE_VIEW_COLUMNS
    )
    return ranked_df.filter(F.col("queue_rank") <= queue_size)
