"""Unsupervised anomaly detection for payments.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): the sum, over all
inputs, of the negative log relative frequency of the payment's level.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.rows import added
from paywarden.models import inputs as model_inputs
from paywarden.models.inputs import CategoricalInput
from paywarden.operators.ordered import with_rank
from paywarden.workspace import saved, get_shared_folder

DEFAULT_INPUTS = (
    model_inputs.amount_bands([-0.01, 0, *(2**power for power in range(1, 17))]),
    model_inputs.LOCATION,
    model_inputs.hour_bands(3),
    model_inputs.CHANNEL,
    model_inputs.RISK_TIER,
    model_inputs.categorical_input("device", "device_type", ["MOBILE", "WEB", "POS"]),
)
OUTLIER_FRACTION = Fraction(1, 100)


def _is_top_outlier(scored: DataFrame, num_outliers: int, min_score: float) -> Column:
    """Return a condition matching exactly the top ``num_outliers`` rows by score, then lowest id.

    Only rows scoring at least ``min_score`` are ranked, to find the cutoff row. Every row is then
    compared with the cutoff, which avoids sorting the full table.
    """
    score = F.col("anomaly_score")
    with get_shared_folder(scored.sparkSession).scratch("outliers") as scratch:
        candidates = scored.filter(score >= min_score).select(
            (-score).alias("negated"), "transaction_id"
        )
        candidates = saved(
            candidates.withColumn("all", F.lit(0)), "highest", within=scratch
        )
        ranked = with_rank(candidates, ["all"], ["negated", "transaction_id"], "rank")
        cutoff = ranked.filter(F.col("rank") == num_outliers).first()
    wins_tiebreak = (score == -cutoff["negated"]) & (
        F.col("transaction_id") <= cutoff["transaction_id"]
    )
    return (score > -cutoff["negated"]) | wins_tiebreak


def score_anomalies(
    payments: DataFrame,
    inputs: Sequence[CategoricalInput] = DEFAULT_INPUTS,
    fraction: Fraction = OUTLIER_FRACTION,
) -> DataFrame:
    """Compute ``anomaly_score`` for timestamped payments and flag the top ``fraction``."""
    timestamped = payments.filter(F.isnotnull("transaction_ts"))
    levels, counts = model_inputs.count_cells(timestamped, inputs, F.count("*"))
    cell_counts = counts[:, 0]
    level_scores = []
    for feature, feature_levels in zip(inputs, levels.T):
        smoothed_counts = (
            np.bincount(
                feature_levels, weights=cell_counts, minlength=len(feature.labels)
            )
            + 1
        )
        level_scores.append(-np.log(smoothed_counts / smoothed_counts.sum()))
    score = added(
        feature.pick(scores.tolist()) for feature, scores in zip(inputs, level_scores)
    )
    scored = timestamped.select(
        "transaction_id", "is_fraud", score.alias("anomaly_score")
    )
    num_outliers = math.ceil(int(cell_counts.sum()) * fraction)
    if not num_outliers:
        return scored.withColumn("is_outlier", F.lit(False))
    # The cell counts already determine the cutoff score, up to floating-point rounding.
    cell_scores = sum(
        scores[feature_levels] for scores, feature_levels in zip(level_scores, levels.T)
    )
    descending = np.argsort(-cell_scores)
    cutoff_score = cell_scores[
        descending[np.searchsorted(cell_counts[descending].cumsum(), num_outliers)]
    ]
    return scored.withColumn(
        "is_outlier", _is_top_outlier(scored, num_outliers, float(cutoff_score) - 1e-9)
    )
