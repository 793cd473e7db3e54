"""Data-driven high-amount thresholds that replace a single fixed threshold."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import SHRINK_FACTOR, SQUARABLE_BELOW
from paywarden.functions.rows import is_true
from paywarden.functions.rules import DEFAULT_RULES
from paywarden.operators.frames import join_group_summary
from paywarden.operators.history import LIMIT_MARGIN
from paywarden.operators.measures import SumMeasure
from paywarden.operators.ordered import SlicedWindow, with_latest_event
from paywarden.sources.folders import Folder
from paywarden.workspace import saved, saved_with, get_shared_folder

QUARTILES = {"lower_quartile": 0.25, "median_amount": 0.5, "upper_quartile": 0.75}
_PEER_GROUP_KEYS = ("merchant_category", "currency")


def customer_thresholds(
    payments_df: DataFrame,
    min_payments: int = 10,
    iqr_multiplier: float = 3.0,
    default_limit: float = DEFAULT_RULES.high_amount,
) -> DataFrame:
    """Compute exact quartiles of non-fraud amounts and a threshold per customer and currency.

    The threshold is ``Q3 + iqr_multiplier * IQR``, or ``default_limit`` for groups with fewer
    than ``min_payments`` payments. Quartiles are derived from running counts, so no task has to
    hold all of a customer's amounts.
    """
    group_keys = ["customer_id", "currency"]
    amount = F.col("amount")
    non_fraud_df = payments_df.filter((amount > 0) & ~is_true("is_fraud"))
    ranked_df = SlicedWindow(group_keys, ["amount"], like=non_fraud_df).apply(
        non_fraud_df,
        through={"so_far": SumMeasure(F.lit(1))},
        overall={"n": SumMeasure(F.lit(1))},
    )

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("so_far") >= F.col("n") * probability, amount))

    iqr = F.col("upper_quartile") - F.col("lower_quartile")
    threshold = F.when(
        F.col("payment_count") >= min_payments,
        F.round(F.col("upper_quartile") + iqr_multiplier * iqr, 2),
    ).otherwise(default_limit)
    thresholds_df = (
        ranked_df.groupBy(*group_keys)
        .agg(
            F.max("n").alias("payment_count"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
        .withColumn("threshold", threshold)
    )
    above_count = F.count_if(amount > F.col("threshold")).alias("above_count")
    return (
        join_group_summary(non_fraud_df, thresholds_df, group_keys, "inner")
        .groupBy(*thresholds_df.columns)
        .agg(above_count)
    )


def _compute_cumulative_baselines(
    histogram_df: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute each group's cumulative count, mean and threshold up to and including each amount."""
    bounds_df = histogram_df.groupBy(*_PEER_GROUP_KEYS).agg(
        F.min("amount").alias("least"), F.max("amount").alias("greatest")
    )
    # Shift by the minimum, which is never clipped, to avoid cancellation error in the variance.
    shifted_amount = F.col("amount") - F.col("least")
    weight = F.col("count")
    scales = {"plain": 1.0, "shrunk": SHRINK_FACTOR}
    measures = {"kept_count": SumMeasure(weight)}
    for name, scale in scales.items():
        measures[f"{name}_sum"] = SumMeasure(weight * (shifted_amount * scale))
        measures[f"{name}_squares"] = SumMeasure(
            weight * (shifted_amount * scale) * (shifted_amount * scale)
        )
    window = SlicedWindow(_PEER_GROUP_KEYS, ["amount"], like=histogram_df)
    cumulative_df = window.apply(
        join_group_summary(histogram_df, bounds_df, _PEER_GROUP_KEYS), through=measures
    )

    def compute_baseline(scale_name: str) -> Column:
        shifted_mean = F.col(f"{scale_name}_sum") / F.col("kept_count")
        variance = (
            F.col(f"{scale_name}_squares") / F.col("kept_count") - shifted_mean**2
        )
        mean = F.col("least") + shifted_mean / scales[scale_name]
        stddev = F.sqrt(F.greatest(variance, F.lit(0.0))) / scales[scale_name]
        return F.struct(
            mean.alias("kept_mean"), (mean + num_stddevs * stddev).alias("threshold")
        )

    baseline = F.when(
        shifted_amount < SQUARABLE_BELOW, compute_baseline("plain")
    ).otherwise(compute_baseline("shrunk"))
    return cumulative_df.withColumn("baseline", baseline).select(
        *_PEER_GROUP_KEYS,
        "amount",
        (F.col("amount") == F.col("greatest")).alias("is_start"),
        "kept_count",
        "baseline.*",
    )


def _compute_clipping_steps(baselines_df: DataFrame) -> DataFrame:
    """Map each amount above its own threshold to the largest amount left after one iteration."""
    upper_bound = F.col("threshold") + LIMIT_MARGIN
    outliers_df = baselines_df.filter(F.col("amount") > upper_bound).withColumn(
        "at", upper_bound
    )
    matched_df = with_latest_event(
        outliers_df, baselines_df.withColumn("at", F.col("amount")), _PEER_GROUP_KEYS
    )
    max_remaining_amount = F.col("latest_event").alias("left")
    return matched_df.select(
        *_PEER_GROUP_KEYS,
        "amount",
        "is_start",
        max_remaining_amount,
        F.lit(1).alias("rounds"),
    )


def _resolve_jump_chains(jumps_df: DataFrame, scratch: Folder) -> DataFrame:
    """Follow clipping steps by pointer doubling until the chain from each group's maximum ends."""
    max_rounds_expr = F.max(F.when(F.col("is_start"), F.col("rounds")))
    for iteration in count():
        jumps_df, max_rounds = saved_with(
            jumps_df, max_rounds_expr, f"jumps-{iteration}", within=scratch
        )
        if (max_rounds or 0) < 2**iteration:
            break
        next_jumps_df = jumps_df.select(
            *_PEER_GROUP_KEYS,
            F.col("amount").alias("left"),
            F.col("left").alias("then_left"),
            F.col("rounds").alias("then_rounds"),
        )
        jumps_df = join_group_summary(
            jumps_df, next_jumps_df, [*_PEER_GROUP_KEYS, "left"]
        ).select(
            *_PEER_GROUP_KEYS,
            "amount",
            "is_start",
            F.coalesce("then_left", "left").alias("left"),
            (F.col("rounds") + F.zeroifnull("then_rounds")).alias("rounds"),
        )
    return jumps_df.filter("is_start").select(*_PEER_GROUP_KEYS, "left", "rounds")


def clipped_thresholds(payments_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute a threshold per category and currency by iterative sigma clipping.

    Each round removes amounts more than ``num_stddevs`` standard deviations above the mean of
    the remaining amounts. These always form a prefix of the sorted amounts, so one round is
    precomputed for every prefix at once. Following these steps from the maximum amount takes
    log2(rounds) joins over distinct amounts, and the payments are scanned only once.
    """
    histogram_df = (
        payments_df.filter(F.col("amount") > 0)
        .groupBy(*_PEER_GROUP_KEYS, "amount")
        .count()
    )
    with get_shared_folder(payments_df.sparkSession).scratch("clipping") as scratch:
        histogram_df = saved(histogram_df, "histogram", within=scratch)
        baselines_df = saved(
            _compute_cumulative_baselines(histogram_df, num_stddevs),
            "baselines",
            within=scratch,
        )
        resolved_chains_df = _resolve_jump_chains(
            _compute_clipping_steps(baselines_df), scratch
        )
        final_amounts_df = join_group_summary(
            baselines_df.filter("is_start"), resolved_chains_df, _PEER_GROUP_KEYS
        ).select(
            *_PEER_GROUP_KEYS,
            F.col("kept_count").alias("payment_count"),
            F.coalesce("left", "amount").alias("amount"),
            F.zeroifnull("rounds").alias("rounds"),
        )
        converged_df = join_group_summary(
            final_amounts_df, baselines_df, [*_PEER_GROUP_KEYS, "amount"], "inner"
        ).select(
            *_PEER_GROUP_KEYS,
            "payment_count",
            "kept_count",
            "kept_mean",
            "threshold",
            "rounds",
        )
        return saved(converged_df, "clipped-thresholds")
