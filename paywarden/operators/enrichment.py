"""Enrich payments with customer, account and merchant master data.

Master tables grow with the business, so none has a broadcast hint. Spark broadcasts a table
automatically while it is under the session's size threshold. Above that, both sides are shuffled,
and hot customer, account or merchant keys, detected by sampling, are salted across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions import keys
from paywarden.functions.money import currency_of, round_to_cents
from paywarden.functions.rows import explode_rows, is_true
from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.functions.times import format_event_time
from paywarden.operators.scoring import score
from paywarden.operators.skew import (
    SALT_COLUMN,
    build_skewed_key_condition,
    replicate_per_salt,
    with_salt,
    will_be_broadcast,
)

# The customers, accounts and merchants tables by name, each with one row per key.
MasterTables = Mapping[str, DataFrame]


def _join_master_tables(
    df: DataFrame, master_dfs: Sequence[DataFrame], join_key: str, like: DataFrame
) -> DataFrame:
    """Left-join master tables that share a join key, shuffling ``df`` at most once."""
    join_columns = [join_key]
    if not (df.isStreaming or all(map(will_be_broadcast, master_dfs))):
        is_skewed = build_skewed_key_condition(like, [join_key])
        join_columns = [join_key, SALT_COLUMN]
        df = with_salt(df, is_skewed, by=F.col(like.columns[0]))
        master_dfs = [
            replicate_per_salt(master_df, is_skewed) for master_df in master_dfs
        ]
    for master_df in master_dfs:
        df = df.join(master_df, join_columns, "left")
    return df.drop(SALT_COLUMN)


def lookup_master_columns(
    df: DataFrame,
    master_df: DataFrame,
    join_key: str,
    known: str | None = None,
    like: DataFrame | None = None,
    **columns: str,
) -> DataFrame:
    """Look up master columns by ``join_key``, each given as ``new_name="master_column"``.

    They overwrite columns of the same name and are null for unmatched rows. ``known`` names an
    optional boolean column that flags matched rows. ``like`` is sampled for hot keys: it should
    hold the same rows as ``df`` before any other lookup, with the row id as its first column.
    """
    value_columns = [F.col(source).alias(name) for name, source in columns.items()]
    match_flag = [F.lit(True).alias(known)] if known else []
    lookup_df = master_df.select(join_key, *match_flag, *value_columns)
    joined_df = _join_master_tables(
        df.drop(*columns), [lookup_df], join_key, df if like is None else like
    )
    return joined_df.withColumn(known, is_true(known)) if known else joined_df


def with_text_keys(facts_df: DataFrame) -> DataFrame:
    """Derive the customer, account and merchant string keys from each fact's numeric ids."""
    return facts_df.withColumns(
        {
            "customer_id": keys.customer_key(F.col("customer_number")),
            "merchant_id": keys.merchant_key(F.col("merchant_number")),
        }
    ).withColumn("account_id", keys.first_account_key(F.col("customer_id")))


def with_customer(payments_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the customer's registered country and risk tier.

    A null ``country_code`` defaults to the registered country.
    """
    return lookup_master_columns(
        payments_df,
        customers_df,
        "customer_id",
        known="customer_known",
        registered_country="registered_country",
        customer_risk_tier="risk_tier",
    ).withColumn("country_code", F.coalesce("country_code", "registered_country"))


def with_merchant(payments_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Add the merchant's category."""
    return lookup_master_columns(
        payments_df, merchants_df, "merchant_id", merchant_category="merchant_category"
    )


def conform_facts(facts_df: DataFrame, master_tables: MasterTables) -> DataFrame:
    """Conform upstream facts to the sixteen-field payment schema.

    Currency is derived from the payment's country, falling back to the account's currency. Amounts
    are rounded to cents and never converted. Unlabelled facts are treated as non-fraud.
    """
    keyed_df = with_text_keys(facts_df)
    risk_tier = F.col("risk_tier").alias("customer_risk_tier")
    customers_df = master_tables["customers"].select(
        "customer_id", "registered_country", risk_tier
    )
    # The account key is derived from the customer key, so both tables can join on customer_id.
    customer_id = keys.customer_key_from_account(F.col("account_id")).alias(
        "customer_id"
    )
    accounts_df = master_tables["accounts"].select(customer_id, "currency")
    merchants_df = master_tables["merchants"].select("merchant_id", "merchant_category")
    payments_df = _join_master_tables(
        keyed_df, [customers_df, accounts_df], "customer_id", like=keyed_df
    )
    payments_df = _join_master_tables(
        payments_df, [merchants_df], "merchant_id", like=keyed_df
    )
    country = F.coalesce("country_code", "registered_country")
    return payments_df.withColumns(
        {
            "country_code": country,
            "amount": round_to_cents(F.col("amount")),
            "currency": F.coalesce(currency_of(country), "currency"),
            "transaction_ts": format_event_time(F.col("event_ts")),
            "is_fraud": is_true("is_fraud"),
        }
    ).select(*schemas.PAYMENT_FIELDS)


def with_reference_checks(
    payments_df: DataFrame, master_tables: MasterTables
) -> DataFrame:
    """Flag whether each foreign key exists in its master table, and add current attributes."""
    checked_df = lookup_master_columns(
        payments_df,
        master_tables["customers"],
        "customer_id",
        known="customer_known",
        risk_tier="risk_tier",
        kyc_status="kyc_status",
    )
    checked_df = lookup_master_columns(
        checked_df,
        master_tables["accounts"],
        "account_id",
        known="account_known",
        like=payments_df,
        account_status="account_status",
    )
    return lookup_master_columns(
        checked_df,
        master_tables["merchants"],
        "merchant_id",
        known="merchant_known",
        like=payments_df,
        merchant_category="merchant_category",
    )


def find_attribute_mismatches(
    payments_df: DataFrame, customers_df: DataFrame, merchants_df: DataFrame
) -> DataFrame:
    """Return one row per payment and denormalised column that differs from its source.

    A check is skipped when its customer, merchant or country is unknown. Comparisons are null-safe.
    """
    enriched_df = lookup_master_columns(
        payments_df,
        customers_df,
        "customer_id",
        known="customer_known",
        master_country="registered_country",
        master_tier="risk_tier",
    )
    enriched_df = lookup_master_columns(
        enriched_df,
        merchants_df,
        "merchant_id",
        known="merchant_known",
        like=payments_df,
        master_category="merchant_category",
    )
    local_currency = currency_of(F.col("country_code"))
    expectations = {
        "registered_country": (F.col("customer_known"), F.col("master_country")),
        "customer_risk_tier": (F.col("customer_known"), F.col("master_tier")),
        "merchant_category": (F.col("merchant_known"), F.col("master_category")),
        "currency": (local_currency.isNotNull(), local_currency),
    }
    checks = (
        {
            "column_name": F.lit(name),
            "found_value": F.col(name),
            "expected_value": expected,
            "failed": is_applicable & ~F.col(name).eqNullSafe(expected),
        }
        for name, (is_applicable, expected) in expectations.items()
    )
    return (
        enriched_df.select("transaction_id", explode_rows(*checks))
        .filter("failed")
        .drop("failed")
    )


def find_score_changes(
    processed_df: DataFrame, customers_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return payments whose score changes when rescored with current customer attributes."""

    def with_prefixed_score(payments_df: DataFrame, prefix: str) -> DataFrame:
        return score(payments_df, rules).withColumnsRenamed(
            {"fraud_risk_score": f"{prefix}_score", "fraud_risk_band": f"{prefix}_band"}
        )

    rescored_df = with_prefixed_score(
        with_customer(with_prefixed_score(processed_df, "old"), customers_df), "new"
    )
    return rescored_df.filter(
        F.col("customer_known") & (F.col("old_score") != F.col("new_score"))
    ).select(
        "transaction_id",
        "customer_id",
        "old_score",
        "new_score",
        "old_band",
        "new_band",
    )
