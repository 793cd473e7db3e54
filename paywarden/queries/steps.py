"""Individual pipeline steps as queries, for tracing value lineage and debugging dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.money import currency_of, round_to_cents
from paywarden.functions.times import format_event_time
from paywarden.operators import cleaning, enrichment, quality, scoring
from paywarden.plans.batches import append_batches
from paywarden.queries import sql_parts as sql
from paywarden.sources import lake, master_csv
from paywarden.sources.deliveries import extract_batch_records, read_files
from paywarden.sources.snapshot import read_masters, read_table, table_path
from paywarden.workspace import new_work_path

# Reading and writing


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed table with its explicit schema."""
    return lake.read_processed(spark, table_path(data_dir, "processed_history"))


SCAN_PARQUET_SQL = "SELECT * FROM processed_history"


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all parseable batch files."""
    return extract_batch_records(read_files(spark, table_path(data_dir, "batch_files")))


SCAN_JSON_ARRAY_SQL = f"SELECT {sql.PAYMENT_COLUMNS} FROM {sql.BATCH_RECORDS}"


def sink_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table as Parquet partitioned by arrival day and read it back."""
    path = new_work_path(spark, "processed")
    lake.write_day_partitions(read_table(spark, data_dir, "processed_history"), path)
    return lake.read_processed(spark, path)


SINK_PARTITIONED_PARQUET_SQL = "SELECT * FROM processed_history"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as CSV with a header and read them back."""
    path = new_work_path(spark, "accounts")
    accounts_df = read_table(spark, data_dir, "accounts")
    if not master_csv.write_csv(accounts_df, path):
        return accounts_df
    return master_csv.read_master_csv(spark, path, "accounts")


SINK_CSV_SQL = "SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM accounts"


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw payments as JSON Lines with explicit nulls and read them back."""
    path = new_work_path(spark, "payments")
    lake.write_json_export(read_table(spark, data_dir, "raw_transactions"), path)
    return lake.read_json_export(spark, path)


SINK_JSON_SQL = f"SELECT {sql.PAYMENT_COLUMNS} FROM raw_transactions"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw payments with the batch file records, keeping duplicates."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return append_batches(raw_df, scan_json_array(spark, data_dir))


UNION_BATCHES_SQL = f"{SINK_JSON_SQL} UNION ALL {SCAN_JSON_ARRAY_SQL}"


# Cleaning


def retention_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that arrived within 30 days of the latest arrival date."""
    return cleaning.filter_by_retention(read_table(spark, data_dir, "raw_transactions"))


RETENTION_WINDOW_SQL = f"""
SELECT * FROM raw_transactions QUALIFY {sql.ARRIVAL_DATE} >= max({sql.ARRIVAL_DATE}) OVER () - 30
"""


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null transaction ID, customer ID and amount."""
    return cleaning.filter_complete_rows(
        read_table(spark, data_dir, "raw_transactions")
    )


FILTER_REQUIRED_SQL = f"SELECT * FROM raw_transactions WHERE {sql.HAS_REQUIRED_FIELDS}"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with ``transaction_ts`` parsed as a timestamp."""
    return cleaning.with_parsed_time(read_table(spark, data_dir, "raw_transactions"))


PARSE_TIMESTAMP_SQL = f"""
SELECT * REPLACE ({sql.PARSED_TIMESTAMP} AS transaction_ts) FROM raw_transactions
"""


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows missing required fields and deduplicate by transaction ID."""
    return cleaning.clean(read_table(spark, data_dir, "raw_transactions"))


DEDUP_TRANSACTIONS_SQL = f"SELECT * FROM {sql.clean_transactions('raw_transactions')}"


# Scoring


def filter_scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed payments that have a timestamp and all required fields."""
    return scoring.filter_scorable_payments(
        read_table(spark, data_dir, "processed_history")
    )


FILTER_SCORABLE_SQL = (
    f"SELECT * FROM {sql.TIMESTAMPED_PAYMENTS} WHERE {sql.HAS_REQUIRED_FIELDS}"
)


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored payment with its eight features and its label."""
    return scoring.select_feature_view(
        scoring.score(read_table(spark, data_dir, "processed_history"))
    )


FEATURE_VIEW_SQL = (
    f"SELECT {', '.join(scoring.FEATURE_VIEW_COLUMNS)} FROM {sql.FEATURES}"
)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the feature view, ordered by ID for deterministic output."""
    return (
        feature_view(spark, data_dir)
        .orderBy("transaction_id")
        .limit(scoring.PREVIEW_ROWS)
    )


FEATURE_PREVIEW_SQL = f"{FEATURE_VIEW_SQL} ORDER BY transaction_id LIMIT 20"


def _select_feature_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    features_df = scoring.score(read_table(spark, data_dir, "processed_history"))
    return features_df.select("transaction_id", *columns)


def _build_feature_sql(columns: str) -> str:
    return f"SELECT transaction_id, {columns} FROM {sql.FEATURES}"


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's timestamp and UTC hour."""
    return _select_feature_columns(
        spark, data_dir, "transaction_ts", "transaction_hour"
    )


TRANSACTION_HOUR_SQL = _build_feature_sql("transaction_ts, transaction_hour")


def night_transaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's UTC hour and night transaction flag."""
    return _select_feature_columns(
        spark, data_dir, "transaction_hour", "night_transaction_flag"
    )


NIGHT_TRANSACTION_FLAG_SQL = _build_feature_sql(
    "transaction_hour, night_transaction_flag"
)


def foreign_transaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's transaction and registered countries, and whether they differ."""
    country_columns = ("country_code", "registered_country")
    return _select_feature_columns(
        spark, data_dir, *country_columns, "foreign_transaction_flag"
    )


FOREIGN_TRANSACTION_FLAG_SQL = _build_feature_sql(
    "country_code, registered_country, foreign_transaction_flag"
)


def high_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amount and whether it exceeds the high-amount threshold."""
    return _select_feature_columns(spark, data_dir, "amount", "high_amount_flag")


HIGH_AMOUNT_FLAG_SQL = _build_feature_sql("amount, high_amount_flag")


def high_risk_customer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's denormalised customer risk tier and whether it is HIGH."""
    return _select_feature_columns(
        spark, data_dir, "customer_risk_tier", "high_risk_customer_flag"
    )


HIGH_RISK_CUSTOMER_FLAG_SQL = _build_feature_sql(
    "customer_risk_tier, high_risk_customer_flag"
)


def online_transaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's original ``is_online`` value and the derived non-null flag."""
    return _select_feature_columns(
        spark, data_dir, "is_online", "online_transaction_flag"
    )


ONLINE_TRANSACTION_FLAG_SQL = _build_feature_sql("is_online, online_transaction_flag")


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's risk score, which is the sum of its risk flags."""
    return _select_feature_columns(spark, data_dir, "fraud_risk_score")


FRAUD_RISK_SCORE_SQL = _build_feature_sql("fraud_risk_score")


def fraud_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's risk score and risk band."""
    return _select_feature_columns(
        spark, data_dir, "fraud_risk_score", "fraud_risk_band"
    )


FRAUD_RISK_BAND_SQL = _build_feature_sql("fraud_risk_score, fraud_risk_band")


# Validation


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of the three master tables, for referential integrity checks."""
    return quality.union_master_keys(read_masters(spark, data_dir)).distinct()


DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{key}' AS key_column, {key} AS key_value FROM {entity}"
    for entity, key in schemas.MASTER_KEYS.items()
)


def _find_orphans(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return quality.find_orphan_payments(
        raw_df, read_table(spark, data_dir, entity), schemas.MASTER_KEYS[entity]
    )


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw rows whose customer ID is null or missing from the master table."""
    return _find_orphans(spark, data_dir, "customers")


ORPHAN_CUSTOMERS_SQL = (
    f"SELECT * FROM raw_transactions p WHERE {sql.unknown('customer_id')}"
)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw rows whose account ID is null or missing from the master table."""
    return _find_orphans(spark, data_dir, "accounts")


ORPHAN_ACCOUNTS_SQL = (
    f"SELECT * FROM raw_transactions p WHERE {sql.unknown('account_id')}"
)


def orphan_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw rows whose merchant ID is null or missing from the master table."""
    return _find_orphans(spark, data_dir, "merchants")


ORPHAN_MERCHANTS_SQL = (
    f"SELECT * FROM raw_transactions p WHERE {sql.unknown('merchant_id')}"
)


def geo_label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw rows labelled GEO_ANOMALY fraud that occurred in the registered country."""
    return read_table(spark, data_dir, "raw_transactions").filter(
        quality.violates_geo_label()
    )


GEO_LABEL_VIOLATIONS_SQL = f"SELECT * FROM raw_transactions WHERE {sql.GEO_VIOLATION}"


def high_value_label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full raw rows labelled HIGH_VALUE fraud whose amount is below the threshold."""
    return read_table(spark, data_dir, "raw_transactions").filter(
        quality.violates_high_value_label()
    )


HIGH_VALUE_LABEL_VIOLATIONS_SQL = (
    f"SELECT * FROM raw_transactions WHERE {sql.HIGH_VALUE_VIOLATION}"
)


def unique_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and distinct transaction IDs, treating null as one distinct value."""
    return quality.count_transaction_ids(
        read_table(spark, data_dir, "raw_transactions")
    )


UNIQUE_ID_COUNT_SQL = """
SELECT count(*) AS transaction_count, count(DISTINCT [transaction_id]) AS unique_ids
FROM raw_transactions
"""


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, fraud and non-fraud row counts of the raw table."""
    return read_table(spark, data_dir, "raw_transactions").agg(
        *quality.label_count_aggregates()
    )


FRAUD_SUMMARY_SQL = """
SELECT count(*) AS total_count, count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (is_fraud IS NOT TRUE) AS normal_count
FROM raw_transactions
"""


# Conforming upstream facts

_KEYED_FACTS = """(SELECT *, printf('CUST-%05d', customer_number) AS customer_id,
    printf('MERCH-%04d', merchant_number) AS merchant_id FROM payment_facts)"""


def _read_keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.with_text_keys(read_table(spark, data_dir, "payment_facts"))


def format_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fact's customer and merchant numbers as string keys."""
    return _read_keyed_facts(spark, data_dir).select(
        "transaction_id", "customer_id", "merchant_id"
    )


FORMAT_KEYS_SQL = f"SELECT transaction_id, customer_id, merchant_id FROM {_KEYED_FACTS}"


def derive_account_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each fact's account ID from its customer ID."""
    return _read_keyed_facts(spark, data_dir).select(
        "transaction_id", "customer_id", "account_id"
    )


DERIVE_ACCOUNT_ID_SQL = f"""
SELECT transaction_id, customer_id, 'ACC-' || customer_id[6:] AS account_id FROM {_KEYED_FACTS}
"""


def enrich_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich facts with the customer's country and risk tier, filling null country codes."""
    customers_df = read_table(spark, data_dir, "customers")
    return enrichment.with_customer(
        _read_keyed_facts(spark, data_dir), customers_df
    ).select(
        "transaction_id",
        "customer_id",
        "country_code",
        "registered_country",
        "customer_risk_tier",
    )


ENRICH_CUSTOMER_SQL = f"""
SELECT transaction_id, customer_id, coalesce(country_code, registered_country) AS country_code,
    registered_country, risk_tier AS customer_risk_tier
FROM {_KEYED_FACTS} LEFT JOIN customers USING (customer_id)
"""


def enrich_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich facts with the merchant's category."""
    merchants_df = read_table(spark, data_dir, "merchants")
    enriched_df = enrichment.with_merchant(
        _read_keyed_facts(spark, data_dir), merchants_df
    )
    return enriched_df.select("transaction_id", "merchant_id", "merchant_category")


ENRICH_MERCHANT_SQL = f"""
SELECT transaction_id, merchant_id, merchant_category
FROM {_KEYED_FACTS} LEFT JOIN merchants USING (merchant_id)
"""


def currency_for_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's country to a currency, falling back to the row's original currency."""
    currency_col = F.coalesce(currency_of(F.col("country_code")), "currency").alias(
        "currency"
    )
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return raw_df.select("transaction_id", "country_code", currency_col)


CURRENCY_FOR_COUNTRY_SQL = f"""
SELECT transaction_id, country_code,
    coalesce({sql.map_country_to_currency("country_code")}, currency) AS currency
FROM raw_transactions
"""


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's original amount and the amount rounded to cents."""
    rounded_col = round_to_cents(F.col("amount")).alias("rounded_amount")
    return read_table(spark, data_dir, "payment_facts").select(
        "transaction_id", "amount", rounded_col
    )


ROUND_MONEY_SQL = """
SELECT transaction_id, amount, round_even(amount, 2) AS rounded_amount FROM payment_facts
"""


def format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fact's event time as the ISO-8601 string used in payment records."""
    iso_ts_col = format_event_time(F.col("event_ts")).alias("transaction_ts")
    return read_table(spark, data_dir, "payment_facts").select(
        "transaction_id", iso_ts_col
    )


FORMAT_ISO_SQL = f"""
SELECT transaction_id, {sql.format_iso_timestamp("event_ts")} AS transaction_ts FROM payment_facts
"""
