"""Customer history as a type 2 slowly changing dimension (SCD), and point-in-time scoring.

The customer table holds only the latest state. Using it to score historical payments would cause
data leakage, since a risk tier may have been raised because of those same payments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.operators.frames import first_per_key, union_all
from paywarden.operators.ordered import with_latest_event, with_previous
from paywarden.operators.scoring import score
from paywarden.workspace import saved

RISK_ATTRIBUTES = ("registered_country", "risk_tier", "kyc_status")

# Sentinel for a null valid_from, in epoch microseconds. Sorts before any real timestamp.
_MIN_VALID_FROM_MICROS = -(2**62)


def _valid_from_micros() -> Column:
    return F.coalesce(F.unix_micros("valid_from"), F.lit(_MIN_VALID_FROM_MICROS))


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per period in which a customer's ``RISK_ATTRIBUTES`` were unchanged.

    ``customers`` is the initial state, before any ``updates``. Among updates with the same
    delivery time, the last record in the file with the greatest name wins. ``valid_from`` is
    inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    keys = ["customer_id"]
    attributes = F.struct(*RISK_ATTRIBUTES).alias("attributes")
    latest_first = [F.desc("file_name"), F.desc("position")]
    keyed_updates = updates.filter(F.isnotnull("customer_id"))
    deduplicated = first_per_key(keyed_updates, [*keys, "delivered_at"], latest_first)
    states = union_all([customers, deduplicated]).withColumnRenamed(
        "delivered_at", "valid_from"
    )
    states = saved(
        states.select(
            *keys, "valid_from", _valid_from_micros().alias("at"), attributes
        ),
        "states",
    )
    has_changed = ~F.col("attributes").eqNullSafe(F.col("previous.attributes"))
    changes = (
        with_previous(states, keys, ["at"], ["attributes"])
        .filter(has_changed)
        .drop("previous")
    )
    reversed_changes = saved(changes.withColumn("at", -F.col("at")), "changes")
    return with_previous(reversed_changes, keys, ["at"], ["valid_from"]).select(
        *keys,
        "valid_from",
        F.col("previous.valid_from").alias("valid_to"),
        "attributes.*",
    )


def compute_point_in_time_scores(
    processed: DataFrame, versions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score each payment against the customer version that was valid at transaction time.

    ``copied_score`` is computed from the customer attributes denormalized onto the payment. Those
    attributes are also the fallback when no customer version existed at the time.
    """
    version = F.col("latest_event")
    has_version = version.isNotNull()
    column_map = {
        "registered_country": "registered_country",
        "customer_risk_tier": "risk_tier",
    }
    payments = score(processed, rules).withColumns(
        {
            "at": F.unix_micros("transaction_ts"),
            "copied_score": F.col("fraud_risk_score"),
        }
    )
    events = versions.withColumn("at", _valid_from_micros())
    joined = with_latest_event(
        payments, events, ["customer_id"], list(column_map.values())
    )
    as_of_columns = {
        name: F.when(has_version, version[field]).otherwise(F.col(name))
        for name, field in column_map.items()
    }
    return score(joined.withColumns(as_of_columns), rules).select(
        "transaction_id",
        "customer_id",
        has_version.alias("customer_known"),
        *column_map,
        "copied_score",
        "fraud_risk_score",
        "fraud_risk_band",
    )
