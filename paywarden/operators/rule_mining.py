"""Mine minimal combinations of conditions that predict fraud.

A rule's fraud support cannot exceed that of any of its conditions (the Apriori property).
Infrequent values are therefore pruned first, and payments are aggregated to counts per itemset
of the remaining conditions. Only those itemsets are expanded into the rules they match.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.rows import all_not_null
from paywarden.functions.rules import DEFAULT_RULES
from paywarden.operators.enrichment import lookup_master_columns
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved, get_shared_folder

VALUE_COLUMNS = (
    "merchant_id",
    "merchant_category",
    "country_code",
    "currency",
    "device_type",
)
# Maps each flag column to its name in the rule text.
FLAG_NAMES = {
    "night_transaction_flag": "night",
    "foreign_transaction_flag": "foreign",
    "high_amount_flag": "high_amount",
    "high_risk_customer_flag": "high_risk_customer",
    "online_transaction_flag": "online",
}


def _format_condition(column: str) -> Column:
    return F.concat(F.lit(f"{column}="), column)


def _explode_subsets(df: DataFrame, array_column: str, output_column: str) -> DataFrame:
    """Return one row per non-empty subset of an array column, preserving element order."""
    bitmasks = F.explode(
        F.sequence(F.lit(1), F.expr(f"shiftleft(1, size({array_column})) - 1"))
    )
    subset = F.filter(array_column, lambda _, index: F.bit_get("mask", index) == 1)
    return (
        df.filter(F.size(array_column) > 0)
        .withColumn("mask", bitmasks)
        .withColumn(output_column, subset)
    )


def mine_rules(
    payments_df: DataFrame,
    cutoff: datetime,
    min_frauds: int = 5,
    min_fraud_share: float = 0.001,
    min_precision: float = 0.5,
) -> DataFrame:
    """Return rules that qualify on payments before ``cutoff`` and have no qualifying proper subset.

    A rule is a set of flags and ``column=value`` conditions. It qualifies if it matches at least
    ``min_frauds`` frauds and ``min_fraud_share`` of all frauds, with a precision of at least
    ``min_precision``. Matches at or after the cutoff are counted separately. Payments without a
    timestamp or label are ignored.
    """
    if cutoff.tzinfo is None or min_frauds < 1:
        raise ValueError("the cutoff needs a time zone, and a rule at least one fraud")
    spark = payments_df.sparkSession
    labelled_df = payments_df.filter(all_not_null("transaction_ts", "is_fraud"))
    is_before_cutoff = F.col("transaction_ts") < cutoff
    is_fraud = F.col("is_fraud")
    count_conditions = {
        "payment_count": is_before_cutoff,
        "fraud_count": is_before_cutoff & is_fraud,
        "later_payments": ~is_before_cutoff,
        "later_fraud": ~is_before_cutoff & is_fraud,
    }
    frauds_df = labelled_df.filter(is_before_cutoff & is_fraud)
    fraud_count = F.col("fraud_count")
    is_frequent = (fraud_count >= min_frauds) & (
        fraud_count / max(frauds_df.count(), 1) >= min_fraud_share
    )
    with get_shared_folder(spark).scratch("rule-mining") as scratch:
        values_df = frauds_df.select(
            F.explode(F.array(*map(_format_condition, VALUE_COLUMNS))).alias("value")
        )
        value_counts_df = values_df.groupBy("value").agg(
            F.count("value").alias("fraud_count")
        )
        frequent_df = saved(
            value_counts_df.filter(is_frequent).select("value"), "frequent", scratch
        )
        conditions = {f"on_{name}": _format_condition(name) for name in VALUE_COLUMNS}
        flagged_df = conditions_df = labelled_df.withColumns(conditions)
        for name in conditions:
            flagged_df = lookup_master_columns(
                flagged_df,
                frequent_df.toDF(name),
                name,
                f"frequent_{name}",
                like=conditions_df,
            )
        item_exprs = [
            F.when(F.col(f"frequent_{name}"), F.col(name)) for name in conditions
        ]
        item_exprs += [
            F.when(condition, FLAG_NAMES[flag])
            for flag, condition in DEFAULT_RULES.conditions().items()
        ]
        itemsets_df = flagged_df.groupBy(
            F.sort_array(F.array_compact(F.array(*item_exprs))).alias("held")
        ).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        # Repartition explicitly, or Spark would size tasks by the row count before the explode.
        rules_df = _explode_subsets(
            itemsets_df.repartition(get_shuffle_partitions(spark), "held"),
            "held",
            "rule",
        )
        rule_counts_df = rules_df.groupBy("rule").agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )
        is_precise = F.try_divide(fraud_count, "payment_count") >= min_precision
        qualified_df = saved(
            rule_counts_df.filter(is_frequent & is_precise), "qualified", scratch
        )
        subsets_df = _explode_subsets(qualified_df, "rule", "part").filter(
            "part != rule"
        )
        redundant_df = subsets_df.join(
            qualified_df.select(F.col("rule").alias("part")), "part", "left_semi"
        )
        minimal_df = qualified_df.join(redundant_df.select("rule"), "rule", "left_anti")
        rule_text = F.array_join("rule", " & ").alias("rule_text")
        return saved(minimal_df.select(rule_text, *count_conditions), "mined-rules")
