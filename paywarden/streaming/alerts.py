"""Streaming alerts on payments by the same customer that are close in event time.

These payments may arrive out of order and any number of micro-batches apart, so each batch is
combined with nearby payments from the ledger. Only the event hours around the batch are read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.times import period_index
from paywarden.operators.frames import join_group_summary, union_all
from paywarden.operators.patterns import detect_foreign_after_domestic
from paywarden.streaming.ledger import VERSION_KEY, Ledger, LedgerJob, LedgerChanges
from paywarden.streaming.tables import GROWING_SNAPSHOT_EVERY, LiveTable
from paywarden.workspace import saved, get_shared_folder


def _find_prior_nearby_payments(
    ledger: Ledger, changes: LedgerChanges, interval: timedelta
) -> DataFrame:
    """Return unretracted payments from prior batches near a changed payment of the same customer.

    Near means in the same or an adjacent time bucket of length ``interval`` (at most one hour).
    """
    period = period_index(F.col("transaction_ts"), interval)
    nearby_periods = F.explode(F.array(period - 1, period, period + 1)).alias("period")
    join_keys_df = changes.changed.select("customer_id", nearby_periods).distinct()
    hours = {hour + offset for hour in changes.event_hours for offset in (-1, 0, 1)}
    prior_df = ledger.read(changes.batch - 1, hours).withColumn("period", period)
    if changes.withdrawn is not None:
        prior_df = prior_df.join(changes.withdrawn, VERSION_KEY, "left_anti")
    return join_group_summary(
        prior_df, join_keys_df, ["customer_id", "period"], "left_semi"
    ).drop("period")


class VelocityAlerts(LedgerJob):
    """Emit one alert per customer and sliding window with at least ``min_payments`` payments.

    Windows are five minutes long and slide by one minute.
    """

    fields = "customer_id string"
    by_event_day = True
    WINDOW_MINUTES = 5
    _SCHEMA = (
        "customer_id string, window_start timestamp, payment_count long, first_ts timestamp, "
        "last_ts timestamp"
    )

    def __init__(self, spark: SparkSession, path: str, min_payments: int = 5) -> None:
        super().__init__(spark, path)
        self.min_payments = min_payments
        keys = ["customer_id", "window_start"]
        self.table = LiveTable(
            self.folder / "alerts", self._SCHEMA, keys, GROWING_SNAPSHOT_EVERY
        )

    def _update(self, changes: LedgerChanges) -> None:
        window_duration = timedelta(minutes=self.WINDOW_MINUTES)
        dfs_by_role = {
            "added": changes.added,
            "withdrawn": changes.withdrawn,
            "earlier": _find_prior_nearby_payments(
                self.ledger, changes, window_duration
            ),
        }
        payments_df = union_all(
            df.withColumn("role", F.lit(role))
            for role, df in dfs_by_role.items()
            if df is not None
        )
        role = F.col("role")
        active_ts = F.when(role != "withdrawn", F.col("transaction_ts"))
        window = F.window(
            "transaction_ts", f"{self.WINDOW_MINUTES} minutes", "1 minute"
        )
        windows_df = (
            payments_df.groupBy("customer_id", window["start"].alias("window_start"))
            .agg(
                F.count(active_ts).alias("payment_count"),
                F.min(active_ts).alias("first_ts"),
                F.max(active_ts).alias("last_ts"),
                F.bool_or(role != "earlier").alias("changed"),
                F.bool_or(role == "withdrawn").alias("shrunk"),
            )
            .filter("changed")
        )
        is_alert = F.col("payment_count") >= self.min_payments
        deletes_df = (
            None
            if changes.withdrawn is None
            else windows_df.filter(F.col("shrunk") & ~is_alert)
        )
        self.table.update(
            changes.batch,
            windows_df.filter(is_alert).drop("changed", "shrunk"),
            deletes_df,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class GeoAlerts(LedgerJob):
    """Emit one alert per foreign payment within an hour after the customer's domestic payment."""

    fields = "customer_id string, country_code string, registered_country string"
    by_event_day = True
    MAX_GAP = timedelta(hours=1)
    _SCHEMA = (
        "transaction_id string, customer_id string, country_code string, "
        "transaction_ts timestamp, last_home_ts timestamp"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        keys = ["transaction_id"]
        self.table = LiveTable(
            self.folder / "alerts", self._SCHEMA, keys, GROWING_SNAPSHOT_EVERY
        )

    def _update(self, changes: LedgerChanges) -> None:
        nearby_df = _find_prior_nearby_payments(self.ledger, changes, self.MAX_GAP)
        with get_shared_folder(self.spark).scratch("neighbours") as temp_dir:
            payments_df = changes.added.unionByName(
                saved(nearby_df, "payments", within=temp_dir)
            )
            alerts_df = detect_foreign_after_domestic(payments_df, self.MAX_GAP)
            self.table.update(
                changes.batch, alerts_df, self._in_doubt(payments_df, changes.withdrawn)
            )

    def _in_doubt(
        self, payments_df: DataFrame, retracted_df: DataFrame | None
    ) -> DataFrame | None:
        """Return payments whose alerts a retraction may invalidate.

        Their alerts are deleted unless the current batch emits them again.
        """
        if retracted_df is None:
            return None
        period = period_index(F.col("transaction_ts"), self.MAX_GAP)
        affected_periods = F.explode(F.array(period, period + 1)).alias("period")
        join_keys_df = retracted_df.select("customer_id", affected_periods).distinct()
        foreign_df = payments_df.filter(
            F.col("country_code") != F.col("registered_country")
        )
        affected_df = join_group_summary(
            foreign_df.withColumn("period", period),
            join_keys_df,
            join_keys_df.columns,
            "left_semi",
        )
        return union_all([affected_df, retracted_df])

    def read(self) -> DataFrame:
        return self.table.read()
