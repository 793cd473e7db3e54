"""Detect suspicious patterns: double charges, split payments, bursts and impossible travel."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.money import exact_part
from paywarden.functions.rows import all_not_null, is_true
from paywarden.functions.rules import DEFAULT_RULES, VELOCITY
from paywarden.functions.times import to_micros, period_index, seconds_between
from paywarden.operators.frames import bloom_prefilter
from paywarden.operators.measures import MaxMeasure, SumMeasure
from paywarden.operators.ordered import SlicedWindow, with_previous
from paywarden.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions
from paywarden.workspace import saved

_TIME_ORDER = ("transaction_ts", "transaction_id")
_CARD_MERCHANT_KEYS = ("customer_id", "account_id", "merchant_id")


def _is_within_gap(
    start_ts: str | Column, end_ts: str | Column, max_gap: timedelta
) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) <= to_micros(max_gap)


def _filter_by_previous_gap(df: DataFrame, max_gap: timedelta) -> DataFrame:
    previous_ts = F.col("previous.transaction_ts")
    current_ts = F.col("transaction_ts")
    return df.filter(_is_within_gap(previous_ts, current_ts, max_gap)).withColumns(
        {
            "previous_id": F.col("previous.transaction_id"),
            "gap_seconds": seconds_between(previous_ts, current_ts),
        }
    )


def detect_double_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find duplicate charges: same card, merchant, currency and amount within ``max_gap``.

    Each duplicate has its own transaction ID.
    """
    charges_df = payments.filter(
        all_not_null("transaction_ts", "account_id", "merchant_id")
        & (F.col("amount") > 0)
    )
    with_previous_df = with_previous(
        charges_df, [*_CARD_MERCHANT_KEYS, "currency", "amount"], _TIME_ORDER
    )
    return _filter_by_previous_gap(with_previous_df, max_gap).select(
        "transaction_id",
        "previous_id",
        "customer_id",
        "merchant_id",
        "amount",
        "gap_seconds",
    )


def detect_country_hops(
    payments: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find a customer's consecutive in-person payments in different countries within ``max_gap``."""
    in_person_df = payments.filter(
        ~F.col("is_online") & all_not_null("transaction_ts", "country_code")
    ).withColumn("to_country", F.upper("country_code"))
    with_previous_df = with_previous(
        in_person_df, ["customer_id"], _TIME_ORDER, ["to_country"]
    )
    previous_country = F.col("previous.to_country")
    return (
        _filter_by_previous_gap(with_previous_df, max_gap)
        .filter(previous_country != F.col("to_country"))
        .select(
            "transaction_id",
            "customer_id",
            "previous_id",
            previous_country.alias("from_country"),
            "to_country",
            "gap_seconds",
        )
    )


def detect_split_payments(
    payments: DataFrame,
    span: timedelta = timedelta(hours=1),
    limit: float = DEFAULT_RULES.high_amount,
) -> DataFrame:
    """Find payments that are individually within ``limit`` but together exceed it within ``span``.

    Payments are grouped by customer, merchant and currency. A payment is returned when the rolling
    total over ``(transaction_ts - span, transaction_ts]`` exceeds the limit.
    """
    keys = ["customer_id", "merchant_id", "currency"]
    amount = F.col("amount")
    candidates_df = payments.filter(
        all_not_null("transaction_ts", "merchant_id") & (amount > 0) & (amount <= limit)
    ).withColumn("at", F.unix_micros("transaction_ts"))
    sum_inputs = {"part_count": F.lit(1), "total_amount": exact_part(amount)}
    measures = {name: SumMeasure(value) for name, value in sum_inputs.items()}
    measures |= {
        f"old_{name}": SumMeasure(value, to_micros(span))
        for name, value in sum_inputs.items()
    }
    return (
        SlicedWindow(keys, ["at"], like=candidates_df)
        .apply(candidates_df, through=measures)
        .withColumns(
            {name: F.col(name) - F.zeroifnull(f"old_{name}") for name in sum_inputs}
        )
        .withColumn("total_amount", F.col("total_amount").cast("double"))
        .filter(F.col("total_amount") > limit)
        .select("transaction_id", *keys, "amount", *sum_inputs)
    )


def _sessionize_payments(
    payments: DataFrame, keys: Sequence[str], max_gap: timedelta, min_payments: int = 1
) -> DataFrame:
    """Return payments in sessions of at least ``min_payments``, with the session's ``first_ts``.

    A group's payments in the same fixed time bucket of length ``max_gap`` always share a session,
    so sessions are built from buckets. The window then sees at most one row per bucket, however
    skewed the group is.
    """
    bucketed_df = payments.filter(all_not_null("transaction_ts", *keys)).withColumn(
        "period", period_index(F.col("transaction_ts"), max_gap)
    )
    bucket_stats_df = bucketed_df.groupBy(*keys, "period").agg(
        F.min("transaction_ts").alias("opens"),
        F.max("transaction_ts").alias("closes"),
        F.count("*").alias("payments"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("period")
    continues_session = is_true(
        _is_within_gap(F.lag("closes").over(bucket_window), "opens", max_gap)
    )
    sessions_df = (
        bucket_stats_df.withColumn(
            "first_ts", F.when(~continues_session, F.col("opens"))
        )
        .withColumn("first_ts", F.max("first_ts").over(bucket_window))
        .withColumn(
            "size", F.sum("payments").over(Window.partitionBy(*keys, "first_ts"))
        )
        .filter(F.col("size") >= min_payments)
    )
    return bucketed_df.join(sessions_df, ["period", *keys])


def _prefilter_burst_candidates(
    payments: DataFrame, keys: Sequence[str], max_gap: timedelta, min_payments: int
) -> DataFrame:
    """Return a superset of the payments in qualifying sessions, shuffling only hashed counts.

    Time is bucketed by the longest duration that ``min_payments`` consecutive payments of a session
    can span. Those payments then fall in at most two adjacent buckets, one of which holds at least
    half of them. So every payment of a qualifying session is in or next to such a dense bucket.
    Hash collisions only add false positives, and dropping the other payments can neither create
    nor extend a session.
    """
    time_bucket = period_index(F.col("transaction_ts"), max_gap * (min_payments - 1))
    # Halve the hash so that the sum cannot overflow.
    bucketed_df = payments.filter(all_not_null("transaction_ts", *keys)).withColumn(
        "slot", F.shiftright(F.xxhash64(*keys), 1) + time_bucket
    )
    dense_buckets_df = (
        bucketed_df.groupBy("slot")
        .count()
        .filter(F.col("count") >= math.ceil(min_payments / 2))
    )
    neighbouring_buckets = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    candidates_df = bloom_prefilter(
        bucketed_df, dense_buckets_df.select(neighbouring_buckets.alias("slot")), "slot"
    ).drop("slot")
    # The counts have a tiny shuffle size, so AQE would coalesce too many into one task's memory.
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(payments.sparkSession)),
    }
    with overridden(payments.sparkSession, no_coalesce_conf):
        return saved(candidates_df, "possible-runs")


def detect_velocity_bursts(
    payments: DataFrame,
    max_gap: timedelta = timedelta(seconds=60),
    min_payments: int = 5,
) -> DataFrame:
    """Find bursts of payments by one card at one merchant, with gaps of at most ``max_gap``."""
    is_velocity_fraud = F.col("is_fraud") & (F.col("fraud_type") == VELOCITY)
    candidates_df = payments.select(
        *_CARD_MERCHANT_KEYS,
        "transaction_ts",
        "device_fingerprint",
        is_velocity_fraud.alias("labelled"),
    )
    # For shorter bursts, every non-empty bucket is dense and the prefilter would remove nothing.
    if min_payments > 2:
        candidates_df = _prefilter_burst_candidates(
            candidates_df, _CARD_MERCHANT_KEYS, max_gap, min_payments
        )
    return (
        _sessionize_payments(candidates_df, _CARD_MERCHANT_KEYS, max_gap, min_payments)
        .groupBy(*_CARD_MERCHANT_KEYS, "first_ts")
        .agg(
            F.max("transaction_ts").alias("last_ts"),
            F.count("*").alias("payment_count"),
            F.count_distinct("device_fingerprint").alias("device_count"),
            F.count_if("labelled").alias("labelled_count"),
        )
    )


def group_alerts_into_cases(
    features: DataFrame, min_score: int = 3, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Group each customer's payments scoring at least ``min_score`` into cases for analyst review.

    A case stays open until ``max_gap`` passes without an alert. Its ``lead_transaction_id`` is the
    payment to review first, ranked by highest score, then largest amount, then lowest ID.
    """
    score = F.col("fraud_risk_score")
    priority_key = F.struct(-score, -F.col("amount"), "transaction_id")
    return (
        _sessionize_payments(
            features.filter(score >= min_score), ["customer_id"], max_gap
        )
        .groupBy("customer_id", "first_ts")
        .agg(
            F.max("transaction_ts").alias("last_ts"),
            F.count("*").alias("alert_count"),
            F.max(score).alias("top_score"),
            F.min_by("transaction_id", priority_key).alias("lead_transaction_id"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )


def detect_foreign_after_domestic(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find foreign payments at most ``max_gap`` after a domestic payment by the same customer.

    ``last_home_ts`` is the timestamp of the latest such domestic payment.
    """
    is_domestic = F.col("country_code") == F.col("registered_country")
    last_domestic_ts = MaxMeasure(F.when(is_domestic, F.col("transaction_ts")))
    return (
        SlicedWindow(["customer_id"], ["transaction_ts"], like=payments)
        .apply(payments, through={"last_home_ts": last_domestic_ts})
        .filter(
            ~is_domestic & _is_within_gap("last_home_ts", "transaction_ts", max_gap)
        )
        .select(
            "transaction_id",
            "customer_id",
            "country_code",
            "transaction_ts",
            "last_home_ts",
        )
    )
