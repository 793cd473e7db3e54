"""The fraud model: a logistic scorecard with one weight for each level of each input.

Training takes one pass over the payments. Scoring is a row-level SQL expression, so batch and
streaming results are identical. The log odds are additive, so every alert can be attributed
exactly to the inputs that triggered it.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.rows import added
from paywarden.models import inputs as model_inputs
from paywarden.models.inputs import CategoricalInput
from paywarden.models.logistic import fit_logistic
from paywarden.operators.evaluation import fraud_count_aggregates, labelled
from paywarden.sources.folders import Folder

DEFAULT_INPUTS = (
    model_inputs.amount_bands(
        [0, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000, 10000]
    ),
    model_inputs.LOCATION,
    model_inputs.hour_bands(6),
    model_inputs.CHANNEL,
    model_inputs.RISK_TIER,
)
ALERT_THRESHOLD = 0.5

_FILE_NAME = "scorecard.json"


@dataclass(frozen=True)
class Scorecard:
    """Models a payment's log odds of fraud as ``baseline`` plus one effect per input.

    Effects are mean-centred on the training data, so a positive effect means that the input
    contributes more risk than it does for the average payment.
    """

    inputs: tuple[CategoricalInput, ...]
    effects: dict[str, list[float]]
    baseline: float

    @classmethod
    def train(
        cls,
        payments: DataFrame,
        inputs: Sequence[CategoricalInput] = DEFAULT_INPUTS,
        penalty: float = 1e-4,
    ) -> "Scorecard":
        """Fit on all labelled, timestamped payments. Effects are zero if a class is missing."""
        training_df = labelled(payments).filter(F.isnotnull("transaction_ts"))
        levels, counts = model_inputs.count_cells(
            training_df, inputs, *fraud_count_aggregates()
        )
        payment_counts, fraud_counts = counts.T
        if not 0 < fraud_counts.sum() < payment_counts.sum():
            smoothed_odds = (fraud_counts.sum() + 0.5) / (
                payment_counts.sum() - fraud_counts.sum() + 0.5
            )
            zero_effects = {
                feature.name: [0.0] * len(feature.labels) for feature in inputs
            }
            return cls(tuple(inputs), zero_effects, float(np.log(smoothed_odds)))
        cardinalities = [len(feature.labels) for feature in inputs]
        one_hot = np.hstack(
            [
                np.eye(n)[feature_levels]
                for n, feature_levels in zip(cardinalities, levels.T)
            ]
        )
        baseline, weights = fit_logistic(one_hot, payment_counts, fraud_counts, penalty)
        effects = {}
        for feature, feature_levels, coefs in zip(
            inputs, levels.T, np.split(weights, np.cumsum(cardinalities)[:-1])
        ):
            mean_effect = float(
                np.average(coefs[feature_levels], weights=payment_counts)
            )
            effects[feature.name] = (coefs - mean_effect).tolist()
            baseline += mean_effect
        return cls(tuple(inputs), effects, baseline)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and input conditions as JSON. An existing model is never overwritten."""
        Folder(spark, path).write_marker(_FILE_NAME, json.dumps(asdict(self), indent=2))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return (Folder(spark, path) / _FILE_NAME).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        model_json = Folder(spark, path).read_marker(_FILE_NAME)
        if model_json is None:
            raise FileNotFoundError(f"no model is saved at {path}")
        model_data = json.loads(model_json)
        inputs = tuple(CategoricalInput(**spec) for spec in model_data["inputs"])
        return cls(inputs, model_data["effects"], model_data["baseline"])

    def _effect(self, feature: CategoricalInput) -> Column:
        return feature.pick(self.effects[feature.name])

    def probability(self) -> Column:
        """Return the fraud probability of a processed payment; never null."""
        return 1 / (1 + F.exp(-(self.baseline + added(map(self._effect, self.inputs)))))

    def explain_alerts(
        self, payments: DataFrame, threshold: float = ALERT_THRESHOLD
    ) -> DataFrame:
        """Return payments with a fraud probability of at least ``threshold``, with explanations.

        ``baseline_log_odds`` and the ``*_effect`` columns sum to the payment's log odds.
        ``reasons`` lists the inputs with a positive effect, largest (``main_reason``) first.
        """
        effects = {
            f"{feature.name}_effect": self._effect(feature) for feature in self.inputs
        }
        contributions = (
            F.struct(
                F.col(effect_col).alias("effect"),
                feature.pick(
                    [f"{feature.name}: {label}" for label in feature.labels]
                ).alias("text"),
            )
            for feature, effect_col in zip(self.inputs, effects)
        )
        sorted_contributions = F.sort_array(F.array(*contributions), asc=False)
        reasons = F.filter(sorted_contributions, lambda x: x["effect"] > 0)["text"]
        return (
            payments.withColumns({"fraud_probability": self.probability(), **effects})
            .filter(F.col("fraud_probability") >= threshold)
            .withColumn("reasons", reasons)
            .select(
                "transaction_id",
                "customer_id",
                "amount",
                "fraud_probability",
                F.lit(self.baseline).alias("baseline_log_odds"),
                *effects,
                F.get("reasons", 0).alias("main_reason"),
                F.array_join("reasons", "; ").alias("reasons"),
            )
        )
