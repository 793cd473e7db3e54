"""Explicit schemas for all data lake datasets. Readers never infer a schema from text files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema``, overriding existing column types and appending new columns."""
    return _build_schema(
        **{field.name: field.dataType for field in schema} | column_types
    )


# The payment record as producers send it; transaction_ts is an ISO-8601 string.
PAYMENT = _build_schema(
    transaction_id=_STRING,
    customer_id=_STRING,
    account_id=_STRING,
    merchant_id=_STRING,
    merchant_category=_STRING,
    amount=DoubleType(),
    currency=_STRING,
    transaction_ts=_STRING,
    country_code=_STRING,
    registered_country=_STRING,
    is_online=BooleanType(),
    device_type=_STRING,
    device_fingerprint=_STRING,
    customer_risk_tier=_STRING,
    fraud_type=_STRING,
    is_fraud=BooleanType(),
)
PAYMENT_FIELDS = tuple(PAYMENT.names)

# Partition columns: the zero-padded UTC date on which a record arrived, not its event date.
ARRIVAL_DAY_COLUMNS = ("year", "month", "day")

RAW = extend_schema(PAYMENT, year=_STRING, month=_STRING, day=_STRING)
RAW_LINES = _build_schema(line=_STRING, year=_STRING, month=_STRING, day=_STRING)
PROCESSED = extend_schema(RAW, transaction_ts=TimestampType())
# Storage schema for upsert jobs. Adds the payment's occurrence count, the ID of the merge that
# wrote the row, and the day partition of the replaced row. Other readers do not see these columns.
STORED_PROCESSED = extend_schema(
    PROCESSED, copy_count=LongType(), merge_id=_STRING, replaced_in=_STRING
)
FEATURES = extend_schema(
    PROCESSED,
    transaction_hour=_INT,
    night_transaction_flag=_INT,
    foreign_transaction_flag=_INT,
    high_amount_flag=_INT,
    high_risk_customer_flag=_INT,
    online_transaction_flag=_INT,
    fraud_risk_score=_INT,
    fraud_risk_band=_STRING,
)

CUSTOMERS = _build_schema(
    customer_id=_STRING,
    full_name=_STRING,
    email=_STRING,
    registered_country=_STRING,
    risk_tier=_STRING,
    kyc_status=_STRING,
    account_open_date=DateType(),
)
ACCOUNTS = _build_schema(
    account_id=_STRING,
    customer_id=_STRING,
    account_type=_STRING,
    account_status=_STRING,
    balance=DoubleType(),
    currency=_STRING,
)
MERCHANTS = _build_schema(
    merchant_id=_STRING,
    merchant_name=_STRING,
    merchant_category=_STRING,
    country_code=_STRING,
)
MASTER_SCHEMAS = {"customers": CUSTOMERS, "accounts": ACCOUNTS, "merchants": MERCHANTS}
# The primary key of each master table. Payments use the same column name for the foreign key.
MASTER_KEYS = {entity: schema.names[0] for entity, schema in MASTER_SCHEMAS.items()}

# One message on the transaction stream.
MESSAGE = _build_schema(
    sequence_number=LongType(),
    record_key=_STRING,
    payload=_STRING,
    arrival_ts=TimestampType(),
)

# Payments from an upstream system, before string keys and denormalised attributes are added.
PAYMENT_FACTS = _build_schema(
    transaction_id=_STRING,
    customer_number=LongType(),
    merchant_number=LongType(),
    amount=DoubleType(),
    event_ts=TimestampType(),
    country_code=_STRING,
    is_online=BooleanType(),
    device_type=_STRING,
    device_fingerprint=_STRING,
    fraud_type=_STRING,
    is_fraud=BooleanType(),
)

# Input files, one per row: batch files hold JSON arrays of payments, master files hold CSV.
BATCH_FILES = _build_schema(file_name=_STRING, content=_STRING)
MASTER_FILES = _build_schema(
    file_name=_STRING,
    entity=_STRING,
    delivered_at=TimestampType(),
    content=_STRING,
)
