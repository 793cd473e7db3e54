"""Running aggregates over the payment stream. Each batch writes only the rows it changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.rows import to_flag
from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.functions.times import period_start
from paywarden.operators.frames import join_group_summary, union_all
from paywarden.operators.scoring import score
from paywarden.streaming.ledger import LedgerJob, LedgerChanges
from paywarden.streaming.tables import LiveTable

_COUNTS = ("payment_count", "fraud_count")


def _read_previous_rows(table: LiveTable, changes: LedgerChanges) -> DataFrame:
    """Read the table as of the previous batch, filtered to the keys this batch changes."""
    changed_keys = changes.changed.select(*table.keys).distinct()
    return table.read(changes.batch - 1).join(changed_keys, table.keys, "left_semi")


def _counted(payments: DataFrame, sign: int) -> DataFrame:
    return payments.withColumns(
        {"payment_count": F.lit(sign), "fraud_count": sign * to_flag(F.col("is_fraud"))}
    )


class BandWindows(LedgerJob):
    """Payment and labelled fraud counts per risk band and UTC hour, including late arrivals."""

    fields = "window_start timestamp, fraud_risk_band string, is_fraud boolean"
    _SCHEMA = "window_start timestamp, fraud_risk_band string, payment_count long, fraud_count long"

    def __init__(
        self, spark: SparkSession, path: str, rules: RiskRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self.rules = rules
        keys = ["window_start", "fraud_risk_band"]
        self.table = LiveTable(self.folder / "hours", self._SCHEMA, keys)

    def _prepare(self, payments: DataFrame) -> DataFrame:
        hour = period_start(F.col("transaction_ts"), timedelta(hours=1))
        return score(payments, self.rules).withColumn("window_start", hour)

    def _update(self, changes: LedgerChanges) -> None:
        count_dfs = [
            _read_previous_rows(self.table, changes),
            _counted(changes.added, 1),
        ]
        if changes.withdrawn is not None:
            count_dfs.append(_counted(changes.withdrawn, -1))
        sums = (F.sum(name).alias(name) for name in _COUNTS)
        totals = union_all(count_dfs).groupBy(*self.table.keys).agg(*sums)
        has_payments = F.col("payment_count") > 0
        deletes = None if changes.withdrawn is None else totals.filter(~has_payments)
        self.table.update(changes.batch, totals.filter(has_payments), deletes)

    def read(self) -> DataFrame:
        return self.table.read()


class CustomerState(LedgerJob):
    """Totals and latest payment per customer. A late, older payment only updates the totals."""

    fields = (
        "customer_id string, amount double, is_fraud boolean, country_code string, "
        "device_fingerprint string"
    )
    _SCHEMA = (
        "customer_id string, payment_count long, fraud_count long, max_amount double, "
        "first_ts timestamp, last_ts timestamp, last_sequence long, last_transaction_id string, "
        "last_country string, last_device string"
    )
    # Maps each latest-payment column to its source column. The first two are the ordering keys.
    _LATEST = {
        "last_ts": "transaction_ts",
        "last_sequence": "sequence_number",
        "last_transaction_id": "transaction_id",
        "last_country": "country_code",
        "last_device": "device_fingerprint",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = LiveTable(self.folder / "customers", self._SCHEMA, ["customer_id"])

    def _as_states(self, payments: DataFrame) -> DataFrame:
        """Convert each payment into a single-payment customer state row."""
        sources = {"max_amount": "amount", "first_ts": "transaction_ts", **self._LATEST}
        return _counted(payments, 1).withColumns(
            {name: F.col(c) for name, c in sources.items()}
        )

    def _update(self, changes: LedgerChanges) -> None:
        states = union_all(
            [_read_previous_rows(self.table, changes), self._as_states(changes.added)]
        )
        if changes.withdrawn is not None:
            # A max cannot be retracted, so recompute these customers from an earlier state.
            affected_ids = changes.withdrawn.select("customer_id").distinct()
            base_batch, replay_payments = self.ledger.since_undisturbed(
                changes.batch, affected_ids
            )
            base_states = join_group_summary(
                self.table.read(base_batch), affected_ids, ["customer_id"], "left_semi"
            )
            unaffected_states = join_group_summary(
                states, affected_ids, ["customer_id"], "left_anti"
            )
            states = union_all(
                [unaffected_states, base_states, self._as_states(replay_payments)]
            )
        merged = states.groupBy("customer_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            F.max("max_amount").alias("max_amount"),
            F.min("first_ts").alias("first_ts"),
            F.max(F.struct(*self._LATEST)).alias("latest"),
        )
        upserts = merged.select("*", "latest.*").drop("latest")
        self.table.update(changes.batch, upserts, changes.withdrawn)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_sequence")
