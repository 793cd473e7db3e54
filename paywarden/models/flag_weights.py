"""Learned weights for the five fraud flags, as an alternative to equal weighting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.rows import added
from paywarden.functions.rules import FLAG_COLUMNS
from paywarden.models.logistic import fit_logistic
from paywarden.operators.evaluation import count_flag_combinations

# The intercept, followed by the flags in FLAG_COLUMNS order.
TERMS = ("intercept", "night", "foreign", "high_amount", "high_risk_customer", "online")

_SCHEMA = pa.schema(
    {"term": pa.string(), "weight": pa.float64(), "row_count": pa.int64()}
)


def flag_weights(features: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression and return each term's log-odds ``weight`` and ``row_count``.

    Labelled payments are aggregated into at most 32 flag combinations, whose counts are sufficient
    statistics for the fit. The result is empty unless both classes are present.
    """
    spark = features.sparkSession
    cells = np.array(sorted(count_flag_combinations(features).collect())).reshape(
        -1, len(TERMS) + 1
    )
    flags = cells[:, :-2]
    payment_counts = cells[:, -2]
    fraud_counts = cells[:, -1]
    if not 0 < fraud_counts.sum() < payment_counts.sum():
        return spark.createDataFrame(_SCHEMA.empty_table())
    intercept, weights = fit_logistic(flags, payment_counts, fraud_counts, penalty)
    columns = [
        TERMS,
        [intercept, *weights],
        [payment_counts.sum(), *(payment_counts @ flags)],
    ]
    return spark.createDataFrame(pa.table(columns, schema=_SCHEMA))


def weighted_probability(weights: DataFrame) -> Column:
    """Return the fraud probability predicted from the flags, or null if ``weights`` is empty."""
    weight_by_term = dict(weights.select("term", "weight").take(len(TERMS)))
    if not weight_by_term:
        return F.lit(None).cast("double")
    intercept, *coefficients = (weight_by_term[term] for term in TERMS)
    log_odds = intercept + added(
        F.col(name) * w for name, w in zip(FLAG_COLUMNS, coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))
