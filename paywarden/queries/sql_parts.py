"""DuckDB SQL fragments shared across queries."""

from paywarden import schemas

PAYMENT_COLUMNS = ", ".join(schemas.PAYMENT_FIELDS)
ARRIVAL_DATE = "make_date(year::INT, month::INT, day::INT)"
TRANSACTION_TS_UTC = "timezone('UTC', transaction_ts)"
HAS_REQUIRED_FIELDS = (
    "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL"
)
TIMESTAMPED_PAYMENTS = (
    "(SELECT * FROM processed_history WHERE transaction_ts IS NOT NULL)"
)
TIEBREAK_COLUMNS = """customer_id, account_id, merchant_id, merchant_category, amount, currency,
    country_code, registered_country, is_online, device_type, device_fingerprint,
    customer_risk_tier, fraud_type, is_fraud"""

PARSED_TIMESTAMP = r"""CASE
    WHEN regexp_full_match(trim(transaction_ts), '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast(trim(transaction_ts) AS TIMESTAMPTZ)
    WHEN regexp_full_match(trim(transaction_ts), '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
        THEN timezone('UTC', try_cast(trim(transaction_ts) AS TIMESTAMP))
    END"""

GEO_VIOLATION = """(is_fraud AND fraud_type = 'GEO_ANOMALY'
    AND country_code IS NOT DISTINCT FROM registered_country)"""
HIGH_VALUE_VIOLATION = "(is_fraud AND fraud_type = 'HIGH_VALUE' AND amount < 1000)"


def unknown(key_column: str) -> str:
    """Return a predicate for payments ``p`` whose foreign key is null or has no master row."""
    return f"NOT EXISTS (FROM {key_column.removesuffix('_id')}s m WHERE m.{key_column} = p.{key_column})"


INVALID_COUNTS = f"""
    count(*) FILTER ({unknown("customer_id")}) AS invalid_customer_ids,
    count(*) FILTER ({unknown("account_id")}) AS invalid_account_ids,
    count(*) FILTER ({unknown("merchant_id")}) AS invalid_merchant_ids,
    count(*) FILTER ({GEO_VIOLATION}) AS invalid_geo_anomaly,
    count(*) FILTER ({HIGH_VALUE_VIOLATION}) AS invalid_high_value"""
TOTAL_VIOLATIONS = """(duplicate_ids + invalid_customer_ids + invalid_account_ids + invalid_merchant_ids
    + invalid_geo_anomaly + invalid_high_value)"""


def format_iso_timestamp(timestamp_expr: str) -> str:
    return f"strftime(timezone('UTC', {timestamp_expr}), '%Y-%m-%dT%H:%M:%S.%f+00:00')"


def map_country_to_currency(country_expr: str) -> str:
    return f"""CASE {country_expr} WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP' WHEN 'CA' THEN 'CAD'
        WHEN 'DE' THEN 'EUR' WHEN 'FR' THEN 'EUR' WHEN 'SG' THEN 'SGD' WHEN 'AE' THEN 'AED' END"""


def deduplicate_transactions(relation: str) -> str:
    """Return a subquery keeping the earliest row per transaction ID. Expects parsed timestamps."""
    return f"""(FROM {relation} QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY transaction_ts, year, month, day, {TIEBREAK_COLUMNS}) = 1)"""


def clean_transactions(relation: str) -> str:
    parsed_sql = f"(SELECT * REPLACE ({PARSED_TIMESTAMP} AS transaction_ts) FROM {relation} WHERE {HAS_REQUIRED_FIELDS})"
    return deduplicate_transactions(parsed_sql)


def score_payments(relation: str, high_amount_threshold: str = "1000") -> str:
    return f"""(SELECT *,
        hour({TRANSACTION_TS_UTC})::INT AS transaction_hour,
        if(transaction_hour < 6, 1, 0) AS night_transaction_flag,
        if(country_code <> registered_country, 1, 0) AS foreign_transaction_flag,
        if(amount > {high_amount_threshold}, 1, 0) AS high_amount_flag,
        if(upper(customer_risk_tier) = 'HIGH', 1, 0) AS high_risk_customer_flag,
        if(is_online, 1, 0) AS online_transaction_flag,
        night_transaction_flag + foreign_transaction_flag + high_amount_flag
            + high_risk_customer_flag + online_transaction_flag AS fraud_risk_score,
        CASE WHEN fraud_risk_score >= 4 THEN 'HIGH' WHEN fraud_risk_score >= 2 THEN 'MEDIUM'
            ELSE 'LOW' END AS fraud_risk_band
    FROM {relation} WHERE transaction_ts IS NOT NULL)"""


FEATURES = score_payments("processed_history")

_HAS_VALID_TYPES = """json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.amount'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(doc, '$.is_online'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(doc, '$.is_fraud'), 'NULL') IN ('NULL', 'BOOLEAN')"""
_DECODED_FIELDS = ", ".join(
    f"try_cast(doc ->> '$.{field.name}' AS {field.dataType.simpleString()}) AS {field.name}"
    for field in schemas.PAYMENT
)

MESSAGES = f"""(SELECT *, coalesce({_HAS_VALID_TYPES}, false) AS is_good
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM stream_records))"""
VALID_RECORDS = f"""(SELECT sequence_number, arrival_ts, {_DECODED_FIELDS}
    FROM {MESSAGES} WHERE is_good)"""
STREAM_PAYMENTS = f"""(
    FROM (SELECT * REPLACE ({PARSED_TIMESTAMP} AS transaction_ts) FROM {VALID_RECORDS})
    WHERE {HAS_REQUIRED_FIELDS} AND transaction_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sequence_number) = 1)"""

READABLE_FILES = f"""(
    FROM (SELECT file_name, try_cast(content AS JSON) AS body FROM batch_files)
    WHERE json_type(body) = 'ARRAY'
        AND [1 FOR doc IN json_extract(body, '$[*]') IF NOT coalesce({_HAS_VALID_TYPES}, false)] = [])"""
BATCH_RECORDS = f"""(SELECT file_name, {_DECODED_FIELDS}
    FROM (SELECT file_name, unnest(json_extract(body, '$[*]')) AS doc FROM {READABLE_FILES}))"""
