"""Data lake queries that ingest, transform and export payments and master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.operators import cleaning, enrichment
from paywarden.operators.frames import union_all
from paywarden.plans import batches, lake_jobs, master_data
from paywarden.queries import sql_parts as sql
from paywarden.sources.deliveries import extract_batch_records
from paywarden.sources.lake import read_json_export
from paywarden.sources.snapshot import read_masters, read_table
from paywarden.workspace import new_work_path


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform upstream facts to the 16-field payment schema, enriching them with master data."""
    facts_df = read_table(spark, data_dir, "payment_facts")
    return enrichment.conform_facts(facts_df, read_masters(spark, data_dir))


CONFORM_TRANSACTIONS_SQL = f"""
WITH keyed AS (
    SELECT *, printf('CUST-%05d', customer_number) AS customer_id,
        printf('ACC-%05d', customer_number) AS account_id,
        printf('MERCH-%04d', merchant_number) AS merchant_id
    FROM payment_facts)
SELECT transaction_id, f.customer_id, f.account_id, f.merchant_id, merchant_category,
    round_even(amount, 2) AS amount,
    coalesce({sql.map_country_to_currency("coalesce(f.country_code, registered_country)")}, a.currency)
        AS currency,
    {sql.format_iso_timestamp("event_ts")} AS transaction_ts,
    coalesce(f.country_code, registered_country) AS country_code, registered_country, is_online,
    device_type, device_fingerprint, risk_tier AS customer_risk_tier, fraud_type,
    coalesce(is_fraud, false) AS is_fraud
FROM keyed f
LEFT JOIN customers c ON c.customer_id = f.customer_id
LEFT JOIN accounts a ON a.account_id = f.account_id
LEFT JOIN merchants m ON m.merchant_id = f.merchant_id
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage from raw to features, and in each master table."""
    master_counts = (
        df.agg(F.lit(entity).alias("stage"), F.count("*").alias("row_count"))
        for entity, df in read_masters(spark, data_dir).items()
    )
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return union_all([cleaning.stage_counts(raw_df), *master_counts])


STAGE_COUNTS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS raw, count(*) FILTER (NOT ({sql.HAS_REQUIRED_FIELDS})) AS incomplete,
        count(DISTINCT transaction_id) FILTER ({sql.HAS_REQUIRED_FIELDS}) AS processed,
        count(DISTINCT transaction_id)
            FILTER ({sql.HAS_REQUIRED_FIELDS} AND {sql.PARSED_TIMESTAMP} IS NOT NULL) AS features
    FROM raw_transactions)
SELECT 'raw' AS stage, raw AS row_count FROM counts
UNION ALL SELECT 'incomplete', incomplete FROM counts
UNION ALL SELECT 'duplicate', raw - incomplete - processed FROM counts
UNION ALL SELECT 'processed', processed FROM counts
UNION ALL SELECT 'unscorable', processed - features FROM counts
UNION ALL SELECT 'features', features FROM counts
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'merchants', count(*) FROM merchants
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw rows excluded from the feature table, with rejection reasons."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return lake_jobs.quarantine_rejected(raw_df, new_work_path(spark, "quarantine"))


REJECTED_ROWS_SQL = f"""
WITH ranked AS (
    SELECT *, {sql.PARSED_TIMESTAMP} AS parsed, row_number() OVER (
        PARTITION BY transaction_id, {sql.HAS_REQUIRED_FIELDS}
        ORDER BY parsed, year, month, day, {sql.TIEBREAK_COLUMNS}, transaction_ts) AS place
    FROM raw_transactions)
SELECT * EXCLUDE (parsed, place),
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN place > 1 THEN 'duplicate'
        WHEN parsed IS NULL THEN 'unreadable_time' END AS reason
FROM ranked WHERE reason IS NOT NULL
"""


def batch_append_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batch file records to the raw rows, export as JSON Lines and read the result back."""
    combined_df = batches.append_batches(
        read_table(spark, data_dir, "raw_transactions"),
        extract_batch_records(read_table(spark, data_dir, "batch_files")),
    )
    export_path = new_work_path(spark, "payment-export")
    batches.export_payments(combined_df, export_path)
    return read_json_export(spark, export_path)


BATCH_APPEND_EXPORT_SQL = f"""
SELECT {sql.PAYMENT_COLUMNS} FROM raw_transactions UNION ALL SELECT {sql.PAYMENT_COLUMNS} FROM {sql.BATCH_RECORDS}
"""


def master_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into one typed table per entity and return their union."""
    files_df = read_table(spark, data_dir, "master_files")
    tables = master_data.load_masters(files_df, new_work_path(spark, "master-load"))
    return master_data.union_master_tables(tables, "file_name", "entity")


def master_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three master tables as CSV, read them back and return their union."""
    export_path = new_work_path(spark, "master-export")
    master_data.export_masters(read_masters(spark, data_dir), export_path)
    tables = {
        entity: df.withColumn("record_key", F.col(schemas.MASTER_KEYS[entity]))
        for entity, df in master_data.read_exported_masters(spark, export_path).items()
    }
    return master_data.union_master_tables(tables, "entity", "record_key")


MASTER_DATA_EXPORT_SQL = """
WITH records AS (
    SELECT 'customers' AS entity, customer_id AS record_key, * FROM customers
    UNION ALL BY NAME SELECT 'accounts' AS entity, account_id AS record_key, * FROM accounts
    UNION ALL BY NAME SELECT 'merchants' AS entity, merchant_id AS record_key, * FROM merchants)
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM records
"""
