"""Fraud rules: five flags that are summed into a risk score and mapped to a risk band."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paywarden.functions.times import utc_hour

FLAG_COLUMNS = (
    "night_transaction_flag",
    "foreign_transaction_flag",
    "high_amount_flag",
    "high_risk_customer_flag",
    "online_transaction_flag",
)
SCORE_RANGE = range(len(FLAG_COLUMNS) + 1)

# Fraud types used in labels.
HIGH_VALUE = "HIGH_VALUE"
GEO_ANOMALY = "GEO_ANOMALY"
VELOCITY = "VELOCITY"


@dataclass(frozen=True)
class RiskRules:
    """Configurable thresholds for the fraud rules.

    Attributes:
        high_amount: amounts strictly above this are flagged as high, regardless of currency.
        night_hours: first and last UTC hour of the night window, inclusive.
        medium_score: minimum score for the MEDIUM band.
        high_score: minimum score for the HIGH band.
    """

    high_amount: float = 1000.0
    night_hours: tuple[int, int] = (0, 5)
    medium_score: int = 2
    high_score: int = 4

    def conditions(self) -> dict[str, Column]:
        """Map each flag column to its condition on a processed payment. Labels are not used."""
        return {
            "night_transaction_flag": utc_hour(F.col("transaction_ts")).between(
                *self.night_hours
            ),
            "foreign_transaction_flag": F.col("country_code")
            != F.col("registered_country"),
            "high_amount_flag": F.col("amount") > self.high_amount,
            "high_risk_customer_flag": F.upper("customer_risk_tier") == "HIGH",
            "online_transaction_flag": F.col("is_online"),
        }

    def band(self, score: Column) -> Column:
        return (
            F.when(score >= self.high_score, "HIGH")
            .when(score >= self.medium_score, "MEDIUM")
            .otherwise("LOW")
        )


DEFAULT_RULES = RiskRules()
