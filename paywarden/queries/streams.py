"""Queries that run each streaming job until it has processed all messages in a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.plans.training import load_or_train_model
from paywarden.queries import sql_parts as sql
from paywarden.sources.snapshot import read_masters, read_table, table_path
from paywarden.streaming import alerts, ingestion, lake_updates, scoring, totals
from paywarden.streaming.job import BUFFER_BYTES
from paywarden.streaming.messages import FolderStream
from paywarden.workspace import new_work_path

_ARRIVAL_DAY_COLUMNS = """strftime(timezone('UTC', arrival_ts), '%Y') AS year,
    strftime(timezone('UTC', arrival_ts), '%m') AS month,
    strftime(timezone('UTC', arrival_ts), '%d') AS day"""


def _read_message_stream(
    spark: SparkSession, data_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    return FolderStream(spark, table_path(data_dir, "stream_records")).follow(
        max_batch_bytes
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed history as JSON Lines keyed by customer and read back the sink."""
    sink = FolderStream(spark, new_work_path(spark, "published"))
    sink.publish(read_table(spark, data_dir, "processed_history"))
    payload_fields = ("transaction_id", "transaction_ts")
    return (
        sink.read_all()
        .select("*", F.json_tuple("payload", *payload_fields).alias(*payload_fields))
        .withColumn("payload", F.rtrim("payload", F.lit("\n")))
        .select("transaction_id", "record_key", "transaction_ts", "payload")
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the keyed stream without parsing and return the archived messages."""
    archive = ingestion.MessageArchive(spark, new_work_path(spark, "archive"))
    return archive.catch_up(_read_message_stream(spark, data_dir)).drop("batch")


STREAM_SOURCE_SQL = "SELECT * FROM stream_records"


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the backlog with a soft batch size limit and return each micro-batch's size."""
    archive = ingestion.MessageArchive(spark, new_work_path(spark, "archive"))
    max_batch_bytes = BUFFER_BYTES * spark.sparkContext.defaultParallelism
    archive.catch_up(_read_message_stream(spark, data_dir, max_batch_bytes))
    return archive.batch_sizes()


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream unchanged in the raw zone as gzipped lines partitioned by arrival date."""
    job = ingestion.RawLanding(spark, new_work_path(spark, "landing"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_LAND_RAW_SQL = rf"""
FROM (SELECT unnest(string_split_regex(payload, '[\r\n]')) AS line, {_ARRIVAL_DAY_COLUMNS}
    FROM stream_records)
WHERE line <> ''
"""


def stream_error_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid records and dead-letter records partitioned by error type."""
    job = ingestion.ErrorRouting(spark, new_work_path(spark, "routing"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_ERROR_ROUTING_SQL = rf"""
SELECT sequence_number,
    CASE WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty_payload'
        WHEN NOT is_good THEN 'malformed_record' END AS error_type,
    payload
FROM {sql.MESSAGES}
"""


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to repair type mismatches in rejected messages and return each outcome."""
    job = ingestion.ErrorRouting(spark, new_work_path(spark, "routing"))
    job.catch_up(_read_message_stream(spark, data_dir))
    payment_columns = "transaction_id", "amount", "is_online", "is_fraud"
    return job.recover().select("sequence_number", "outcome", *payment_columns)


_REPAIRED_BOOLEAN = """CASE WHEN json_type(doc, '$.{0}') IN ('VARCHAR', 'BOOLEAN')
    THEN MAP {{'true': true, 'yes': true, 'y': true, 'false': false, 'no': false, 'n': false}}[
        lower(doc ->> '$.{0}')]
    ELSE MAP {{1.0: true, 0.0: false}}[try_cast(doc ->> '$.{0}' AS DOUBLE)] END AS {0}"""
ERROR_RECOVERY_SQL = rf"""
WITH repaired AS (
    SELECT sequence_number, doc, doc ->> '$.transaction_id' AS transaction_id,
        CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR regexp_full_match(doc ->> '$.amount', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(doc ->> '$.amount' AS DOUBLE) END AS amount,
        {_REPAIRED_BOOLEAN.format("is_online")}, {_REPAIRED_BOOLEAN.format("is_fraud")}
    FROM {sql.MESSAGES} WHERE NOT is_good)
SELECT sequence_number,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (amount IS NULL) = ((doc ->> '$.amount') IS NULL)
            AND (is_online IS NULL) = ((doc ->> '$.is_online') IS NULL)
            AND (is_fraud IS NULL) = ((doc ->> '$.is_fraud') IS NULL) THEN 'recovered'
        ELSE 'unrepairable' END AS outcome,
    if(outcome = 'recovered', COLUMNS('transaction_id|amount|is_.*'), NULL) AS '\0'
FROM repaired
"""


def stream_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: stream, raw files, processed table, scored features."""
    features_df = lake_updates.stream_to_features(
        _read_message_stream(spark, data_dir), new_work_path(spark, "lake")
    )
    payment_columns = (
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_ts",
        "is_fraud",
    )
    return features_df.select(
        *payment_columns, "year", "month", "day", "fraud_risk_score", "fraud_risk_band"
    )


STREAM_TO_FEATURES_SQL = f"""
WITH landed AS (SELECT *, {_ARRIVAL_DAY_COLUMNS} FROM {sql.VALID_RECORDS})
SELECT transaction_id, customer_id, amount, transaction_ts, is_fraud, year, month, day,
    fraud_risk_score, fraud_risk_band
FROM {sql.score_payments(sql.clean_transactions("landed"))}
"""


def stream_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the foreign keys of streaming records and enrich them from the master tables."""
    master_tables = read_masters(spark, data_dir)
    job = ingestion.ReferenceChecks(
        spark, new_work_path(spark, "key-checks"), master_tables
    )
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_REFERENCE_CHECKS_SQL = f"""
SELECT sequence_number, transaction_id, c.customer_id IS NOT NULL AS customer_known,
    a.account_id IS NOT NULL AS account_known, m.merchant_id IS NOT NULL AS merchant_known,
    risk_tier, kyc_status, account_status, m.merchant_category
FROM {sql.VALID_RECORDS} p
LEFT JOIN customers c ON c.customer_id = p.customer_id
LEFT JOIN accounts a ON a.account_id = p.account_id
LEFT JOIN merchants m ON m.merchant_id = p.merchant_id
"""


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's record count, payload bytes and key skew per arrival minute."""
    job = ingestion.DeliveryMonitor(spark, new_work_path(spark, "delivery-monitor"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_DELIVERY_MONITOR_SQL = """
WITH per_key AS (
    SELECT date_trunc('minute', arrival_ts) AS window_start, record_key, count(*) AS records,
        sum(strlen(payload)) AS bytes, max(strlen(payload)) AS largest
    FROM stream_records GROUP BY ALL)
SELECT window_start, sum(records)::BIGINT AS record_count, sum(bytes)::BIGINT AS payload_bytes,
    max(largest) AS max_payload_bytes, count(*) AS key_count,
    first(record_key ORDER BY records DESC, record_key) AS top_key, max(records) AS top_key_records
FROM per_key GROUP BY window_start
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, deduplicate and score streaming payments, alerting on the HIGH risk band."""
    job = scoring.RuleScoring(spark, new_work_path(spark, "rule-scoring"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_SCORING_SQL = f"""
SELECT transaction_id, sequence_number, customer_id, amount, transaction_ts, fraud_risk_score,
    fraud_risk_band
FROM {sql.score_payments(sql.STREAM_PAYMENTS)}
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming payments with a fraud model trained on the processed history."""
    model_path = new_work_path(spark, "model")
    load_or_train_model(read_table(spark, data_dir, "processed_history"), model_path)
    job = scoring.ModelScoring(spark, new_work_path(spark, "model-scoring"), model_path)
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_band_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming payments and labelled fraud per risk band in hourly tumbling windows."""
    job = totals.BandWindows(spark, new_work_path(spark, "band-windows"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_BAND_WINDOWS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', {sql.TRANSACTION_TS_UTC})) AS window_start, fraud_risk_band,
    count(*) AS payment_count, count(*) FILTER (is_fraud) AS fraud_count
FROM {sql.score_payments(sql.STREAM_PAYMENTS)} GROUP BY ALL
"""


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each customer's running totals and latest payment."""
    job = totals.CustomerState(spark, new_work_path(spark, "customer-state"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_CUSTOMER_STATE_SQL = f"""
SELECT customer_id, count(*) OVER own AS payment_count,
    count(*) FILTER (is_fraud) OVER own AS fraud_count, max(amount) OVER own AS max_amount,
    min(transaction_ts) OVER own AS first_ts, transaction_ts AS last_ts,
    transaction_id AS last_transaction_id, country_code AS last_country,
    device_fingerprint AS last_device
FROM {sql.STREAM_PAYMENTS} WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY transaction_ts DESC, sequence_number DESC) = 1
"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on customers who make five or more payments in a five-minute sliding window."""
    job = alerts.VelocityAlerts(spark, new_work_path(spark, "velocity-alerts"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_VELOCITY_ALERTS_SQL = f"""
SELECT customer_id, date_trunc('minute', transaction_ts) - to_minutes(back) AS window_start,
    count(*) AS payment_count, min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
FROM (SELECT *, unnest(range(5)) AS back FROM {sql.STREAM_PAYMENTS})
GROUP BY ALL HAVING payment_count >= 5
"""


def stream_geo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on foreign payments made within an hour after the same customer's domestic payment."""
    job = alerts.GeoAlerts(spark, new_work_path(spark, "geo-alerts"))
    return job.catch_up(_read_message_stream(spark, data_dir))


STREAM_GEO_ALERTS_SQL = f"""
SELECT transaction_id, customer_id, country_code, transaction_ts,
    max(transaction_ts) FILTER (country_code = registered_country) OVER (
        PARTITION BY customer_id ORDER BY transaction_ts RANGE INTERVAL 1 HOUR PRECEDING)
        AS last_home_ts
FROM {sql.STREAM_PAYMENTS}
QUALIFY country_code <> registered_country AND last_home_ts IS NOT NULL
"""
