"""Point-in-time features computed from the history of each payment, with no look-ahead.

A rolling total is the current cumulative total minus the cumulative total one window length ago.
A sliding window frame would re-aggregate the whole window for every row, in quadratic time.

Each feature set scans the payments three times and shuffles them once: sampling detects the skewed
customers that are too large for one task, their payments are pre-aggregated, and then the window
runs over all payments.
"""

from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions import money
from paywarden.functions.rows import explode_rows, to_flag, is_true
from paywarden.functions.rules import DEFAULT_RULES
from paywarden.functions.times import arrival_date, to_micros, period_index, utc_date
from paywarden.operators.frames import union_all
from paywarden.operators.measures import MaxMeasure, Measure, MomentsMeasure, SumMeasure
from paywarden.operators.ordered import SlicedWindow
from paywarden.operators.skew import (
    SALT_COLUMN,
    build_skewed_key_condition,
    replicate_per_salt,
    with_salt,
)
from paywarden.workspace import saved

DAY = timedelta(hours=24)
COUNT_WINDOWS = {
    "count_1m": timedelta(minutes=1),
    "count_1h": timedelta(hours=1),
    "count_24h": DAY,
}
DISTINCT_COUNTS = {
    "merchants_24h": "merchant_id",
    "devices_24h": "device_fingerprint",
    "countries_24h": "country_code",
}
NOVELTY_FLAGS = {
    "new_device_flag": "device_fingerprint",
    "new_merchant_flag": "merchant_id",
    "new_country_flag": "country_code",
}
# An amount must exceed a computed limit by this margin, so rounding errors cannot flip the result.
LIMIT_MARGIN = 0.001


def _filter_timestamped(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null timestamp and add it as ``at``, in epoch microseconds."""
    timestamped_df = payments.filter(F.isnotnull("transaction_ts"))
    return timestamped_df.withColumn("at", F.unix_micros("transaction_ts"))


def _build_customer_window(timestamped_df: DataFrame, weight: int = 1) -> SlicedWindow:
    return SlicedWindow(["customer_id"], ["at"], like=timestamped_df, weight=weight)


class _FeatureSet(NamedTuple):
    """Cumulative per-customer ``measures`` and the feature ``columns`` derived from them."""

    measures: dict[str, Measure]
    columns: dict[str, Column]


def _with_features(
    timestamped_df: DataFrame, window: SlicedWindow, *feature_sets: _FeatureSet
) -> DataFrame:
    measures = {
        name: measure
        for features in feature_sets
        for name, measure in features.measures.items()
    }
    columns = (
        column.alias(name)
        for features in feature_sets
        for name, column in features.columns.items()
    )
    return window.apply(timestamped_df, through=measures).select(
        *timestamped_df.columns, *columns
    )


def _oversized_units(payments: DataFrame) -> list[float]:
    """Return the distinct magnitude scales of corrupt, oversized amounts, in ascending order.

    Files that contain no such amount are skipped without being read.
    """
    amount = F.col("amount")
    scales_df = payments.filter(money.is_oversized(amount)).select(
        money.magnitude_scale(amount)
    )
    return sorted(row[0] for row in scales_df.distinct().collect())


def _subtract_expired(total: str, expired: str) -> Column:
    return F.zeroifnull(total) - F.zeroifnull(expired)


def _build_velocity_features(scales: list[float]) -> _FeatureSet:
    """Build the velocity features.

    Each magnitude scale has a separate decimal total, so expired amounts are subtracted exactly.
    """
    one, amount = F.lit(1), F.col("amount")
    measures = {
        f"old_{name}": SumMeasure(one, to_micros(span))
        for name, span in COUNT_WINDOWS.items()
    }
    measures |= {"count": SumMeasure(one), "previous": MaxMeasure("at", lag=1)}

    def add_rolling_sum(name: str, value: Column) -> Column:
        measures[name] = SumMeasure(value, within=["currency"])
        measures[f"old_{name}"] = SumMeasure(value, to_micros(DAY), ["currency"])
        return _subtract_expired(name, f"old_{name}")

    oversized_sums = (
        add_rolling_sum(f"units_{i}", money.to_scaled_decimal(amount, scale)) * scale
        for i, scale in enumerate(scales)
    )
    regular_sum = add_rolling_sum("spent", money.exact_part(amount))
    total = money.rounded_total(regular_sum, sum(oversized_sums, F.lit(0.0)))
    columns = {
        name: _subtract_expired("count", f"old_{name}") for name in COUNT_WINDOWS
    }
    gap_seconds = (F.col("at") - F.col("previous")) / 1e6
    return _FeatureSet(
        measures, columns | {"amount_24h": total, "seconds_since_previous": gap_seconds}
    )


def velocity(payments: DataFrame) -> DataFrame:
    """Compute per-customer payment counts for the last minute, hour and day, and 24-hour spend.

    Spend covers only the payment's currency. Each window ends at the payment's timestamp and
    includes all payments with that timestamp.
    """
    timestamped_df = _filter_timestamped(payments)
    features = _build_velocity_features(_oversized_units(payments))
    features_df = _with_features(
        timestamped_df, _build_customer_window(timestamped_df), features
    )
    return features_df.select("transaction_id", "customer_id", *features.columns)


def _unpivot_values(
    timestamped_df: DataFrame, source_columns: Iterable[str]
) -> DataFrame:
    """Unpivot columns into ``source`` and ``value`` rows, dropping null and empty values."""
    unpivoted = explode_rows(
        *(
            {"source": F.lit(source), "value": F.col(source)}
            for source in source_columns
        )
    )
    return timestamped_df.select(
        "customer_id", "transaction_ts", "at", unpivoted
    ).filter(F.col("value") != "")


def _build_interval_events(timestamped_df: DataFrame) -> DataFrame:
    """Build start (``sign`` 1) and end (-1) events for each value's active intervals.

    The intervals are derived from daily aggregates.
    """
    value_keys = ["customer_id", "source", "value"]
    daily_df = (
        _unpivot_values(timestamped_df, DISTINCT_COUNTS.values())
        .groupBy(*value_keys, period_index(F.col("transaction_ts"), DAY))
        .agg(F.min("at").alias("opens"), (F.max("at") + to_micros(DAY)).alias("closes"))
    )
    # Clip each interval so it cannot overlap the previous one. The window sees one row per day.
    previous_end = F.lag("closes").over(
        Window.partitionBy(*value_keys).orderBy("opens")
    )
    interval_start = F.greatest("opens", previous_end).alias("opens")
    intervals_df = saved(
        daily_df.select("customer_id", "source", interval_start, "closes"),
        "value-spans",
    )
    events = explode_rows(
        {"at": F.col("opens"), "sign": F.lit(1)},
        {"at": F.col("closes"), "sign": F.lit(-1)},
    )
    return intervals_df.select("customer_id", "source", events)


def with_rolling_distinct_counts(payments: DataFrame) -> DataFrame:
    """Compute exact 24-hour distinct counts of merchants, devices and countries per customer.

    A value is active from an occurrence until 24 hours pass without another. Its intervals never
    overlap, so the number of intervals open at a payment's timestamp equals the distinct count,
    and no set of values is ever materialized. Null and empty values are not counted.
    """
    timestamped_df = _filter_timestamped(payments)
    event_time = F.col("at")
    day_micros = to_micros(DAY)
    # Each payment of a skewed customer adds up to two interval events per distinct count.
    window = _build_customer_window(timestamped_df, weight=1 + 2 * len(DISTINCT_COUNTS))

    def with_single_slice_counts(rows: DataFrame) -> DataFrame:
        """Add counts for single-slice customers, using the payments as interval boundaries."""
        boundary_flags = {}
        distinct_counts = {}
        range_between = window.within_slice().rangeBetween
        for name, source in DISTINCT_COUNTS.items():
            value_window = window.within_slice(source)
            has_value = F.col(source) != ""
            boundary_flags[f"opens_{name}"] = to_flag(
                has_value
                & ~is_true(
                    event_time - F.lag(event_time).over(value_window) < day_micros
                )
            )
            boundary_flags[f"closes_{name}"] = to_flag(
                has_value
                & ~is_true(
                    F.lead(event_time).over(value_window) - event_time < day_micros
                )
            )
            opened_count = F.sum(f"opens_{name}").over(
                range_between(Window.unboundedPreceding, 0)
            )
            closed_count = F.sum(f"closes_{name}").over(
                range_between(Window.unboundedPreceding, -day_micros)
            )
            distinct_counts[f"own_{name}"] = opened_count - F.zeroifnull(closed_count)
        return rows.withColumns(boundary_flags).withColumns(distinct_counts)

    events_df = _build_interval_events(timestamped_df.filter(window.is_cut))
    open_interval_counts = {
        name: SumMeasure(F.when(F.col("source") == source, F.col("sign")))
        for name, source in DISTINCT_COUNTS.items()
    }
    timeline_df = union_all([timestamped_df, events_df])
    counts_df = window.apply(
        timeline_df,
        through=open_interval_counts,
        origin=events_df,
        also=with_single_slice_counts,
    )
    count_columns = (
        F.when(window.is_cut, F.zeroifnull(name))
        .otherwise(F.col(f"own_{name}"))
        .alias(name)
        for name in DISTINCT_COUNTS
    )
    return counts_df.filter(F.isnull("sign")).select(
        "transaction_id", "customer_id", *count_columns
    )


def _build_deviation_features(
    scales: list[float],
    min_history: int = 5,
    deviations: float = 3.0,
    default_limit: float = DEFAULT_RULES.high_amount,
) -> _FeatureSet:
    """Build the amount deviation features.

    If there are oversized amounts, moments are also computed at a reduced scale to avoid overflow.
    """
    amount = F.when(F.col("amount") > 0, F.col("amount"))
    prior_moments = F.col("past")
    measures = {}

    def add_mean_and_stddev(name: str, scale: float) -> tuple[Column, Column]:
        measures[name], moments = MomentsMeasure(
            amount * scale, 1, ["currency"]
        ), F.col(name)
        variance = F.when(moments["low"] == moments["high"], 0.0).otherwise(
            moments["m2"] / (moments["n"] - 1)
        )
        return moments["mean"] / scale, F.when(
            moments["n"] >= 2, F.sqrt(variance) / scale
        )

    mean, stddev = unscaled_stats = add_mean_and_stddev("past", 1.0)
    if scales:
        is_overflow_safe = prior_moments["high"] < money.SQUARABLE_BELOW
        scaled_stats = add_mean_and_stddev("shrunk_past", money.SHRINK_FACTOR)
        mean, stddev = (
            F.when(is_overflow_safe, a).otherwise(b)
            for a, b in zip(unscaled_stats, scaled_stats)
        )
    exceeds_customer_limit = amount - (mean + deviations * stddev) > LIMIT_MARGIN
    is_unusual = F.when(
        prior_moments["n"] >= min_history, exceeds_customer_limit
    ).otherwise(amount > default_limit)
    columns = {
        "prior_count": F.zeroifnull(prior_moments["n"]),
        "prior_mean": mean,
        "prior_stddev": stddev,
        "unusual_amount_flag": to_flag(is_unusual),
    }
    return _FeatureSet(
        measures,
        {name: F.when(amount.isNotNull(), column) for name, column in columns.items()},
    )


def with_amount_deviation(
    payments: DataFrame,
    min_history: int = 5,
    deviations: float = 3.0,
    default_limit: float = DEFAULT_RULES.high_amount,
) -> DataFrame:
    """Compare each positive amount with the customer's strictly earlier ones in the same currency.

    With fewer than ``min_history`` earlier amounts, ``default_limit`` is used as the threshold.
    """
    eligible_df = _filter_timestamped(payments.filter(F.col("amount") > 0))
    features = _build_deviation_features(
        _oversized_units(payments), min_history, deviations, default_limit
    )
    features_df = _with_features(
        eligible_df, _build_customer_window(eligible_df), features
    )
    return features_df.select("transaction_id", *features.columns)


def _with_first_seen_features(
    rows: DataFrame, timestamped_df: DataFrame, customers: DataFrame, is_skewed: Column
) -> DataFrame:
    """Add first-seen features to ``rows``, which is ``timestamped_df`` plus any extra columns.

    A skewed customer's payments are salted by timestamp to spread them across tasks. Each value's
    first-seen time is aggregated separately and sent as a marker row to the partition that holds
    the payments with that exact timestamp.
    """
    event_time = F.col("at")
    source_columns = NOVELTY_FLAGS.values()
    grouped_values = _unpivot_values(
        timestamped_df.filter(is_skewed), source_columns
    ).groupBy("customer_id", "source", "value")
    markers_df = grouped_values.agg(
        F.min(event_time).alias("at"), F.lit(True).alias("is_notice")
    ).withColumns(
        {
            source: F.when(F.col("source") == source, F.col("value"))
            for source in source_columns
        }
    )
    salted_df = with_salt(
        union_all([rows, markers_df]), is_skewed, event_time
    ).repartition("customer_id", SALT_COLUMN)
    open_dates_df = replicate_per_salt(
        customers.select("customer_id", "account_open_date"), is_skewed
    )
    joined_df = salted_df.join(open_dates_df, ["customer_id", SALT_COLUMN], "left")
    # Sorting by a hash is faster than sorting by the key itself.
    joined_df = joined_df.withColumn(
        "_customer", F.xxhash64("customer_id", SALT_COLUMN)
    )
    feature_columns = {}
    for name, source in NOVELTY_FLAGS.items():
        value_window = Window.partitionBy(
            "_customer", "customer_id", SALT_COLUMN, source
        )
        first_seen_time = F.min(
            F.when(F.col("is_notice") | ~is_skewed, event_time)
        ).over(value_window)
        feature_columns[name] = to_flag(
            (F.col(source) != "") & (event_time == first_seen_time)
        )
    feature_columns["tenure_days"] = F.datediff(
        utc_date(F.col("transaction_ts")), "account_open_date"
    )
    return (
        joined_df.withColumns(feature_columns)
        .filter(F.isnull("is_notice"))
        .select(*rows.columns, *feature_columns)
    )


def first_seen(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag devices, merchants and countries new to the customer, and compute tenure in days."""
    timestamped_df = _filter_timestamped(payments)
    features_df = _with_first_seen_features(
        timestamped_df,
        timestamped_df,
        customers,
        build_skewed_key_condition(timestamped_df, ["customer_id"]),
    )
    return features_df.select(
        "transaction_id", "customer_id", *NOVELTY_FLAGS, "tenure_days"
    )


def with_merchant_history(payments: DataFrame) -> DataFrame:
    """Compute merchant payment and fraud statistics for the 30 days before each arrival date."""
    join_keys = ["merchant_id", "arrived"]
    dated_df = payments.withColumn("arrived", F.unix_date(arrival_date()))
    # The window runs over daily totals: one row per merchant and day.
    prior_30d_window = (
        Window.partitionBy("merchant_id").orderBy("arrived").rangeBetween(-30, -1)
    )
    counts: dict[str, Column] = {
        "payments_30d": F.count("*"),
        "labelled_30d": F.count("is_fraud"),
        "fraud_30d": F.count_if("is_fraud"),
    }
    history_df = dated_df.groupBy(*join_keys).agg(
        *(
            F.sum(count).over(prior_30d_window).alias(name)
            for name, count in counts.items()
        )
    )
    return (
        dated_df.filter(F.isnotnull("transaction_ts"))
        .join(history_df, join_keys, "left")
        .select(
            "transaction_id",
            "merchant_id",
            *(F.zeroifnull(name).alias(name) for name in counts),
            F.try_divide("fraud_30d", "labelled_30d").alias("fraud_rate_30d"),
        )
    )


def with_behaviour(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Return timestamped payments with velocity, first-seen and amount deviation features."""
    timestamped_df = _filter_timestamped(payments)
    scales = _oversized_units(payments)
    window = _build_customer_window(timestamped_df)
    features_df = _with_features(
        timestamped_df,
        window,
        _build_velocity_features(scales),
        _build_deviation_features(scales),
    )
    return _with_first_seen_features(
        features_df, timestamped_df, customers, window.is_cut
    ).drop("at")
