"""Categorical model inputs, each mapping a payment row to one of a few levels.

Payments with the same levels are indistinguishable to a model, so a table of any size can be used
in full for training with a single aggregation. The result has at most one row per combination of
levels (a cell). No input reads ``is_fraud`` or ``fraud_type``.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of level combinations that may be collected to the driver for fitting.
MAX_CELLS = 500_000


@dataclass(frozen=True)
class CategoricalInput:
    """A feature whose level is the first matching SQL condition, defaulting to ``otherwise``.

    Conditions are SQL strings so that a saved model can include its own feature preparation.
    """

    name: str
    conditions: dict[str, str]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [*self.conditions, self.otherwise]

    def level(self) -> Column:
        """Return the index of the payment's level in ``labels``; never null."""
        cases = (
            f"WHEN {condition} THEN {i}"
            for i, condition in enumerate(self.conditions.values())
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE {len(self.conditions)} END")

    def pick(self, level_values: Sequence[float] | Sequence[str]) -> Column:
        """Look up the element of ``level_values`` for the payment's level."""
        return F.get(F.lit(list(level_values)), self.level())


def amount_bands(upper_bounds: Sequence[float]) -> CategoricalInput:
    """Bucket the amount using the given ascending, inclusive upper bounds."""
    bands = {f"up to {upper_bounds[0]:g}": f"amount <= {upper_bounds[0]}"}
    bands |= {
        f"{low:g} to {high:g}": f"amount <= {high}"
        for low, high in pairwise(upper_bounds)
    }
    return CategoricalInput("amount", bands, f"above {upper_bounds[-1]:g}")


def hour_bands(hours: int) -> CategoricalInput:
    """Bucket the UTC time of day into bands of the given number of hours."""
    hour_expr = "pmod(unix_seconds(transaction_ts), 86400) div 3600"
    bands = {
        f"{end - hours:02}-{end:02} UTC": f"{hour_expr} < {end}"
        for end in range(hours, 24, hours)
    }
    return CategoricalInput("time", bands, f"{len(bands) * hours:02}-24 UTC")


def categorical_input(
    name: str, column: str, values: Iterable[str]
) -> CategoricalInput:
    """Match a string column against known uppercase values, ignoring case and padding."""
    return CategoricalInput(
        name, {value: f"upper(trim({column})) = '{value}'" for value in values}, "other"
    )


LOCATION = CategoricalInput(
    "place",
    {
        "at home": "upper(trim(country_code)) = upper(trim(registered_country))",
        "abroad": "country_code IS NOT NULL AND registered_country IS NOT NULL",
    },
    "unknown",
)
CHANNEL = CategoricalInput(
    "channel", {"online": "is_online", "in person": "NOT is_online"}, "unknown"
)
RISK_TIER = categorical_input(
    "risk_tier", "customer_risk_tier", ["LOW", "MEDIUM", "HIGH"]
)

# These inputs require the columns added by paywarden.operators.history.with_behaviour.
BEHAVIOUR_INPUTS = (
    CategoricalInput(
        "last_minute",
        {"1 payment": "count_1m = 1", "2 payments": "count_1m = 2"},
        "3 or more",
    ),
    CategoricalInput(
        "device_history", {"new to the customer": "new_device_flag = 1"}, "not new"
    ),
    CategoricalInput(
        "spending", {"unusual for the customer": "unusual_amount_flag = 1"}, "usual"
    ),
)


def count_cells(
    payments: DataFrame, inputs: Sequence[CategoricalInput], *count_exprs: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed level combinations, one per row, and the aggregated counts for each."""
    num_cells = math.prod(len(feature.labels) for feature in inputs)
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"the inputs have {num_cells} combinations of levels; at most {MAX_CELLS}"
        )
    level_cols = (feature.level().alias(feature.name) for feature in inputs)
    rows = sorted(payments.groupBy(*level_cols).agg(*count_exprs).collect())
    matrix = np.array(rows, dtype=np.int64).reshape(
        len(rows), len(inputs) + len(count_exprs)
    )
    return matrix[:, : len(inputs)], matrix[:, len(inputs) :]
