"""Data quality queries: foreign keys, labels, duplicates, late arrivals and denormalised values."""

from pyspark.sql import DataFrame, SparkSession

from paywarden import schemas
from paywarden.operators import enrichment, profiling, quality
from paywarden.plans import batches
from paywarden.queries import sql_parts as sql
from paywarden.sources.deliveries import extract_batch_records
from paywarden.sources.snapshot import read_masters, read_table
from paywarden.workspace import new_work_path


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw payments with an unknown customer, account or merchant, one row per orphan key."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return quality.find_orphan_keys(raw_df, read_masters(spark, data_dir))


ORPHAN_TRANSACTIONS_SQL = " UNION ALL ".join(
    f"""SELECT transaction_id, '{key}' AS key_column, {key} AS key_value, year, month, day
    FROM raw_transactions p WHERE {sql.unknown(key)}"""
    for key in schemas.MASTER_KEYS.values()
)


def label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw payments whose fraud label is inconsistent with their country or amount."""
    return quality.find_label_violations(
        read_table(spark, data_dir, "raw_transactions")
    )


LABEL_VIOLATIONS_SQL = f"""
SELECT transaction_id, fraud_type, amount, country_code, registered_country, year, month, day
FROM raw_transactions WHERE {sql.GEO_VIOLATION} OR {sql.HIGH_VALUE_VIOLATION}
"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, with their distinct version count and arrival date range."""
    return quality.duplicate_ids(read_table(spark, data_dir, "raw_transactions"))


DUPLICATE_IDS_SQL = f"""
SELECT transaction_id, count(*) - 1 AS extra_rows, count(DISTINCT ({sql.PAYMENT_COLUMNS})) AS versions,
    min({sql.ARRIVAL_DATE}) AS first_arrival, max({sql.ARRIVAL_DATE}) AS last_arrival
FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1
"""


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud-labelled raw rows per fraud type, with overall total, fraud and normal counts."""
    return quality.compute_fraud_distribution(
        read_table(spark, data_dir, "raw_transactions")
    )


FRAUD_DISTRIBUTION_SQL = """
SELECT *, total_count - fraud_count AS normal_count FROM (
    SELECT fraud_type, count(*) AS type_count,
        (SELECT count(*) FROM raw_transactions) AS total_count,
        (SELECT count(*) FROM raw_transactions WHERE is_fraud) AS fraud_count
    FROM raw_transactions WHERE is_fraud GROUP BY fraud_type)
"""


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept valid batch files, quarantine the rest and return a verdict for each file."""
    files_df = read_table(spark, data_dir, "batch_files")
    master_tables = read_masters(spark, data_dir)
    return batches.apply_quality_gate(
        files_df, master_tables, new_work_path(spark, "gate")
    )


BATCH_QUALITY_GATE_SQL = f"""
WITH counts AS (
    SELECT file_name, count(*) AS records,
        count(*) - count(DISTINCT [transaction_id]) AS duplicate_ids, {sql.INVALID_COUNTS}
    FROM {sql.BATCH_RECORDS} p GROUP BY file_name),
judged AS (
    SELECT file_name, coalesce(records, 0) AS record_count,
        coalesce({sql.TOTAL_VIOLATIONS}, 0) AS violation_count
    FROM {sql.READABLE_FILES} LEFT JOIN counts USING (file_name))
SELECT file_name, record_count, violation_count,
    CASE WHEN violation_count = 0 THEN 'PASS' WHEN violation_count > 0 THEN 'FAIL'
        ELSE 'UNREADABLE' END AS verdict
FROM batch_files LEFT JOIN judged USING (file_name)
"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six quality checks on the raw table and return a verdict for each arrival day."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return quality.validate_per_day(raw_df, read_masters(spark, data_dir))


DAILY_QUALITY_REPORT_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.ARRIVAL_DATE}) AS copy
    FROM raw_transactions)
SELECT *, if({sql.TOTAL_VIOLATIONS} = 0, 'PASS', 'FAIL') AS verdict FROM (
    SELECT year, month, day, count(*) AS transaction_count,
        count(*) FILTER (copy > 1) AS duplicate_ids, {sql.INVALID_COUNTS}
    FROM numbered p GROUP BY year, month, day)
"""


def batch_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batch file payments with the raw table by transaction id and amount."""
    batch_df = extract_batch_records(read_table(spark, data_dir, "batch_files"))
    return profiling.reconcile_sent_with_raw(
        batch_df, read_table(spark, data_dir, "raw_transactions")
    )


BATCH_LAKE_RECONCILIATION_SQL = f"""
WITH sent AS (
    SELECT transaction_id, count(*) AS batch_rows, list_sort(list_distinct(list(amount))) AS amounts
    FROM {sql.BATCH_RECORDS} WHERE transaction_id IS NOT NULL GROUP BY ALL),
landed AS (
    SELECT transaction_id, count(*) AS n, list_sort(list_distinct(list(amount))) AS amounts,
        min({sql.ARRIVAL_DATE}) AS first_arrival
    FROM raw_transactions GROUP BY ALL)
SELECT transaction_id, batch_rows, coalesce(n, 0) AS raw_rows,
    CASE WHEN n IS NULL THEN 'missing' WHEN sent.amounts = landed.amounts THEN 'matched'
        ELSE 'amount_differs' END AS status,
    first_arrival
FROM sent LEFT JOIN landed USING (transaction_id)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw payment column: null, empty and distinct counts, and maximum length."""
    return profiling.profile_columns(read_table(spark, data_dir, "raw_transactions"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        if({is_string}, count(*) FILTER ({column}::VARCHAR = ''), NULL) AS empty_count,
        if({is_string}, max(length({column}::VARCHAR)), NULL)::INT AS max_length
    FROM raw_transactions"""
    for column in schemas.PAYMENT_FIELDS
    for is_string in [column not in ("amount", "is_online", "is_fraud")]
)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types observed in stream payloads with the declared schema."""
    return profiling.detect_schema_drift(read_table(spark, data_dir, "stream_records"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT arrival_ts, key AS field_name,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type
    FROM (FROM {sql.MESSAGES} WHERE json_type(doc) = 'OBJECT'), json_each(doc)
    QUALIFY row_number() OVER (PARTITION BY sequence_number, key ORDER BY id DESC) = 1)
SELECT field_name, json_type, count(*) AS record_count, min(arrival_ts) AS first_seen,
    max(arrival_ts) AS last_seen,
    field_name IN {schemas.PAYMENT_FIELDS} AND json_type IN ('null', CASE field_name
        WHEN 'amount' THEN 'number' WHEN 'is_online' THEN 'boolean' WHEN 'is_fraud' THEN 'boolean'
        ELSE 'string' END) AS conforms
FROM fields GROUP BY field_name, json_type
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days from event to first arrival, to size the reprocessing window."""
    return profiling.profile_late_arrivals(
        read_table(spark, data_dir, "raw_transactions")
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH payments AS (
    SELECT min({sql.ARRIVAL_DATE}) AS arrival_date, min({sql.PARSED_TIMESTAMP}) AS event_ts
    FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT arrival_date, (arrival_date - timezone('UTC', event_ts)::DATE)::INT AS days_late,
    count(*) AS payment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS day_share
FROM payments GROUP BY arrival_date, days_late
"""


def copied_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalised countries, tiers, categories and currencies that differ from the source."""
    return enrichment.find_attribute_mismatches(
        read_table(spark, data_dir, "processed_history"),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "merchants"),
    )


COPIED_ATTRIBUTE_AUDIT_SQL = f"""
FROM (
    SELECT transaction_id, 'registered_country' AS column_name,
        p.registered_country AS found_value, c.registered_country AS expected_value
    FROM processed_history p JOIN customers c USING (customer_id)
    UNION ALL SELECT transaction_id, 'customer_risk_tier', customer_risk_tier, risk_tier
    FROM processed_history JOIN customers USING (customer_id)
    UNION ALL SELECT transaction_id, 'merchant_category', p.merchant_category, m.merchant_category
    FROM processed_history p JOIN merchants m USING (merchant_id)
    UNION ALL SELECT transaction_id, 'currency', currency, {sql.map_country_to_currency("country_code")} AS due
    FROM processed_history WHERE due IS NOT NULL)
WHERE found_value IS DISTINCT FROM expected_value
"""
