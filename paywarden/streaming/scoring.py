"""Score streaming payments using risk rules or a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.models.scorecard import Scorecard
from paywarden.operators.scoring import score
from paywarden.streaming.ledger import LedgerJob, LedgerChanges
from paywarden.streaming.tables import GROWING_SNAPSHOT_EVERY, LiveTable


class RuleScoring(LedgerJob):
    """Compute each payment's risk score and band, and raise one alert per HIGH-band payment."""

    fields = "customer_id string, amount double, fraud_risk_score int, fraud_risk_band string"

    def __init__(
        self, spark: SparkSession, path: str, rules: RiskRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self.rules = rules
        self.alerts = LiveTable(
            self.folder / "alerts",
            self.ledger.schema,
            ["transaction_id"],
            GROWING_SNAPSHOT_EVERY,
        )

    def _prepare(self, payments: DataFrame) -> DataFrame:
        return score(payments, self.rules)

    def _update(self, changes: LedgerChanges) -> None:
        is_high_risk = F.col("fraud_risk_band") == "HIGH"
        retracted_alerts = (
            None
            if changes.withdrawn is None
            else changes.withdrawn.filter(is_high_risk)
        )
        self.alerts.update(
            changes.batch, changes.added.filter(is_high_risk), retracted_alerts
        )

    def read(self) -> DataFrame:
        return self.ledger.read().select(
            "transaction_id",
            "sequence_number",
            "customer_id",
            "amount",
            "transaction_ts",
            "fraud_risk_score",
            "fraud_risk_band",
        )


class ModelScoring(LedgerJob):
    """Predict each payment's fraud probability with a saved model, passing the label through."""

    fields = "is_fraud boolean, fraud_probability double"

    def __init__(self, spark: SparkSession, path: str, model_path: str) -> None:
        super().__init__(spark, path)
        self.model = Scorecard.load(spark, model_path)

    def _prepare(self, payments: DataFrame) -> DataFrame:
        return payments.withColumn("fraud_probability", self.model.probability())

    def read(self) -> DataFrame:
        return self.ledger.read().drop("transaction_ts")
