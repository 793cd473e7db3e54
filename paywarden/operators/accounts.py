"""Account and owner reports. Payments are aggregated by key before joining to a master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import sum_money
from paywarden.functions.rows import to_flag, is_true
from paywarden.operators.enrichment import lookup_master_columns
from paywarden.operators.frames import union_all


def join_account_owners(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join accounts, including suspended ones, to their owners' risk attributes."""
    return accounts.join(customers, "customer_id").select(
        "account_id",
        "customer_id",
        "registered_country",
        "risk_tier",
        "kyc_status",
        "account_type",
        "account_status",
        "balance",
        "currency",
    )


def find_customers_without_account(
    customers: DataFrame, accounts: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Return customers who have no account, with the number of raw rows that reference them."""
    raw_row_counts = raw_payments.groupBy("customer_id").count()
    return (
        customers.join(
            accounts.select("customer_id").distinct(), "customer_id", "left_anti"
        )
        .join(raw_row_counts, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "kyc_status",
            "account_open_date",
            F.zeroifnull("count").alias("raw_rows"),
        )
    )


def detect_account_misuse(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return suspended accounts that have payments, and accounts used by a non-owner.

    Owners are unioned with the payers and aggregated rather than joined to them. This keeps the
    only join one-to-one, even for an account used by a very large number of customers.
    """
    payer_keys = ["account_id", "customer_id"]
    owners = accounts.select(*payer_keys, F.lit(True).alias("owns"))
    per_payer = (
        union_all([payments.select(*payer_keys, "transaction_ts"), owners])
        .groupBy(*payer_keys)
        .agg(
            F.count_if(F.isnull("owns")).alias("paid"),
            (F.count("owns") == 0).alias("stranger"),
            F.max("transaction_ts").alias("last_ts"),
        )
    )
    per_account = per_payer.groupBy("account_id").agg(
        F.sum("paid").alias("payment_count"),
        F.sum(F.col("paid") * to_flag(F.col("stranger"))).alias("stranger_payments"),
        F.count_if("stranger").alias("stranger_count"),
        F.max("last_ts").alias("last_ts"),
    )
    has_owner = to_flag(F.isnotnull("customer_id"))
    return (
        accounts.join(per_account.filter(F.col("payment_count") > 0), "account_id")
        .select(
            "account_id",
            F.col("customer_id").alias("owner_id"),
            is_true(F.upper("account_status") == "SUSPENDED").alias("suspended"),
            "payment_count",
            (has_owner * F.col("stranger_payments")).alias("stranger_payments"),
            (has_owner * F.col("stranger_count")).alias("stranger_count"),
            "last_ts",
        )
        .filter(F.col("suspended") | (F.col("stranger_payments") > 0))
    )


def compute_kyc_exposure(
    accounts: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate balances, payments and fraud by owner KYC status, risk tier and currency."""
    activity = payments.groupBy("account_id").agg(
        F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds")
    )
    enriched = lookup_master_columns(
        accounts.join(activity, "account_id", "left"),
        customers,
        "customer_id",
        known="owner_known",
        kyc_status="kyc_status",
        owner_tier="risk_tier",
    )
    known_owner_id = F.when(F.col("owner_known"), F.col("customer_id"))
    return enriched.groupBy(
        "kyc_status", F.upper("owner_tier").alias("risk_tier"), "currency"
    ).agg(
        F.count("*").alias("account_count"),
        F.count_distinct(known_owner_id).alias("customer_count"),
        sum_money(F.col("balance")).alias("total_balance"),
        F.zeroifnull(F.sum("payments")).alias("payment_count"),
        F.zeroifnull(F.sum("frauds")).alias("fraud_count"),
    )
