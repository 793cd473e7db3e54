"""Fraud reports by customer, merchant, device, country corridor and day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.money import sum_money
from paywarden.functions.rows import all_not_null
from paywarden.functions.times import arrival_date, to_micros, utc_date
from paywarden.operators.evaluation import fraud_count_aggregates, fraud_rate, labelled
from paywarden.operators.frames import join_group_summary
from paywarden.operators.measures import SumMeasure
from paywarden.operators.ordered import SlicedWindow
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved

CUBE_DIMENSIONS = (
    "merchant_category",
    "registered_country",
    "country_code",
    "device_type",
)


def _fraud_victim_id() -> Column:
    return F.when(F.col("is_fraud"), F.col("customer_id"))


def build_customer_risk_profiles(
    customers_df: DataFrame, accounts_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Build one risk profile per customer from master data, accounts and scored payments.

    Payments are pre-aggregated to one row per customer and merchant, country or category, so
    the distinct counts and the most frequent category can be computed without collecting sets.
    """
    dimensions = ("merchant_id", "country_code", "merchant_category")
    dimension_stats_df = features_df.groupingSets(
        [("customer_id", dimension) for dimension in dimensions],
        "customer_id",
        *dimensions,
    ).agg(
        (F.grouping("merchant_category") == 0).alias("by_category"),
        *fraud_count_aggregates(),
        F.count_if(F.col("fraud_risk_band") == "HIGH").alias("high_band_count"),
        F.sum("fraud_risk_score").alias("score_sum"),
        F.max("transaction_ts").alias("last_ts"),
    )

    def sum_over_categories(name: str) -> Column:
        return F.sum(F.when(F.col("by_category"), F.col(name)))

    category = F.col("merchant_category")
    category_sort_key = F.when(
        category.isNotNull(), F.struct(-F.col("payment_count"), category)
    )
    activity_df = dimension_stats_df.groupBy("customer_id").agg(
        *(
            sum_over_categories(name).alias(name)
            for name in ("payment_count", "fraud_count", "high_band_count")
        ),
        (sum_over_categories("score_sum") / sum_over_categories("payment_count")).alias(
            "mean_score"
        ),
        F.count("merchant_id").alias("merchant_count"),
        F.count("country_code").alias("country_count"),
        F.max("last_ts").alias("last_ts"),
        F.min_by(category, category_sort_key).alias("top_category"),
    )
    account_counts_df = accounts_df.groupBy("customer_id").agg(
        F.count("*").alias("account_count")
    )
    count_columns = [
        name
        for name in (*account_counts_df.columns, *activity_df.columns)
        if name.endswith("_count")
    ]
    return (
        customers_df.select("customer_id", "risk_tier", "kyc_status")
        .join(account_counts_df, "customer_id", "left")
        .join(activity_df, "customer_id", "left")
        .fillna(0, count_columns)
    )


def rank_merchants_by_fraud_rate(
    payments_df: DataFrame, merchants_df: DataFrame, min_payments: int = 20
) -> DataFrame:
    """Rank merchants with at least ``min_payments`` labelled payments by fraud rate per category."""
    activity_df = (
        labelled(payments_df)
        .groupBy("merchant_id")
        .agg(
            *fraud_count_aggregates(),
            F.count_distinct(_fraud_victim_id()).alias("victim_count"),
        )
    )
    merchant_rates_df = saved(
        merchants_df.select("merchant_id", "merchant_name", "merchant_category")
        .join(activity_df, "merchant_id")
        .withColumn("fraud_rate", fraud_rate()),
        "merchant-rates",
    )
    descending_sort_keys = {
        "by_rate": -F.col("fraud_rate"),
        "by_size": -F.col("payment_count"),
    }
    sortable_df = merchant_rates_df.withColumns(descending_sort_keys)
    is_eligible = F.col("payment_count") >= min_payments
    ranked_df = SlicedWindow(
        ["merchant_category"], [*descending_sort_keys, "merchant_id"], like=sortable_df
    ).apply(
        sortable_df,
        through={"rank": SumMeasure(is_eligible.cast("int"))},
        overall={
            "all_frauds": SumMeasure("fraud_count"),
            "all_payments": SumMeasure("payment_count"),
        },
    )
    return ranked_df.filter(is_eligible).select(
        *merchant_rates_df.columns,
        (F.col("all_frauds") / F.col("all_payments")).alias("category_rate"),
        F.col("rank").cast("int").alias("category_rank"),
    )


def build_fraud_rate_cube(payments_df: DataFrame) -> DataFrame:
    """Aggregate payment, customer and fraud metrics for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the omitted dimensions, which distinguishes subtotals from real
    nulls. The built-in cube would shuffle every customer sixteen times for the distinct count.
    Instead, pre-aggregated rows are repartitioned by customer once and rolled up locally.
    """
    count_exprs = {
        "payment_count": F.count("*"),
        "labelled": F.count("is_fraud"),
        "fraud_count": F.count_if("is_fraud"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    masked_dimensions = (
        F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    )
    return (
        payments_df.groupBy("customer_id", *CUBE_DIMENSIONS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .repartition(get_shuffle_partitions(payments_df.sparkSession), "customer_id")
        .withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
        )
        .groupBy("customer_id", "rolled_up", *masked_dimensions)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_exprs, F.count("*").alias("customer_count"))
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "payment_count",
            "customer_count",
            "fraud_count",
            F.try_divide("fraud_count", "labelled").alias("fraud_rate"),
        )
    )


def compute_daily_fraud_trend(payments_df: DataFrame) -> DataFrame:
    """Compute counts, amounts and a rolling 7-day fraud rate per currency and UTC event date."""
    amount = F.col("amount")
    daily_df = (
        payments_df.filter(F.isnotnull("transaction_ts"))
        .groupBy("currency", utc_date(F.col("transaction_ts")).alias("event_date"))
        .agg(
            *fraud_count_aggregates(),
            sum_money(amount).alias("total_amount"),
            sum_money(F.when(F.col("is_fraud"), amount)).alias("fraud_amount"),
        )
    )
    window_7d = (
        Window.partitionBy("currency")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    fraud_rate_7d = F.sum("fraud_count").over(window_7d) / F.sum("payment_count").over(
        window_7d
    )
    return daily_df.withColumn("fraud_rate_7d", fraud_rate_7d)


def shared_devices(raw_df: DataFrame) -> DataFrame:
    """Return fingerprints used by multiple customers, with distinct payment and fraud counts."""
    valid_df = raw_df.filter(
        all_not_null("transaction_id", "customer_id")
        & (F.col("device_fingerprint") != "")
    )
    id_columns = ("customer_id", "transaction_id")
    device_usage_df = valid_df.groupingSets(
        [("device_fingerprint", id_column) for id_column in id_columns],
        "device_fingerprint",
        *id_columns,
    ).agg(
        F.bool_or("is_fraud").alias("fraud"),
        F.min(arrival_date()).alias("first_arrival"),
        F.max(arrival_date()).alias("last_arrival"),
    )
    return (
        device_usage_df.groupBy("device_fingerprint")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count("transaction_id").alias("payment_count"),
            F.count_if(F.col("fraud") & F.isnotnull("transaction_id")).alias(
                "fraud_count"
            ),
            F.count_if(F.col("fraud") & F.isnotnull("customer_id")).alias(
                "victim_count"
            ),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("customer_count") >= 2)
    )


def common_purchase_points(
    payments_df: DataFrame,
    look_back: timedelta = timedelta(days=14),
    min_victims: int = 2,
) -> DataFrame:
    """Return merchants that several customers paid within ``look_back`` before their first fraud."""
    timestamped_df = payments_df.filter(F.isnotnull("transaction_ts"))
    first_frauds_df = (
        timestamped_df.filter("is_fraud")
        .groupBy("customer_id")
        .agg(F.min("transaction_ts").alias("first_fraud"))
    )
    micros_before_fraud = F.unix_micros("first_fraud") - F.unix_micros("transaction_ts")
    merchant_customers_df = (
        join_group_summary(
            timestamped_df.filter(F.isnotnull("merchant_id")),
            first_frauds_df,
            ["customer_id"],
        )
        .groupBy("merchant_id", "customer_id")
        .agg(
            F.bool_or(
                (micros_before_fraud > 0)
                & (micros_before_fraud <= to_micros(look_back))
            ).alias("exposed")
        )
    )
    return (
        merchant_customers_df.groupBy("merchant_id")
        .agg(
            F.count_if("exposed").alias("exposed_victims"),
            F.count("*").alias("customer_count"),
        )
        .filter(F.col("exposed_victims") >= min_victims)
        .withColumn("exposed_share", F.col("exposed_victims") / F.col("customer_count"))
    )
