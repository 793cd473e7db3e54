"""Builders for test rows and files. All people, IDs and payments in the tests are synthetic."""

import csv
import gzip
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden import schemas

NOON = datetime(2025, 12, 1, 12, tzinfo=UTC)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def record(transaction_id: str | None, **overrides) -> dict:
    """Build a payment record in the producer's format, with typical default values."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "CUST-00001",
        "account_id": "ACC-00001",
        "merchant_id": "MERCH-0001",
        "merchant_category": "fuel",
        "amount": 10.0,
        "currency": "USD",
        "transaction_ts": NOON.isoformat(),
        "country_code": "US",
        "registered_country": "US",
        "is_online": False,
        "device_type": "POS",
        "device_fingerprint": "device-1",
        "customer_risk_tier": "LOW",
        "fraud_type": None,
        "is_fraud": False,
    } | overrides


def make_raw_row(transaction_id: str | None, **overrides) -> dict:
    return record(transaction_id, year="2025", month="12", day="01") | overrides


def payment(transaction_id: str, **overrides) -> dict:
    return make_raw_row(transaction_id, transaction_ts=NOON) | overrides


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.RAW)


def make_payments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.PROCESSED)


def make_csv_content(entity: str, *records: Sequence, line_end: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [schemas.MASTER_SCHEMAS[entity].names, *records]
    )
    return buffer.getvalue()


def write_raw_file(raw_dir: Path, day: str, name: str, *lines: dict | str) -> None:
    """Write JSON records or raw text lines to a gzip file in a December 2025 day partition."""
    partition_dir = raw_dir / "year=2025" / "month=12" / f"day={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    (partition_dir / f"{name}.json.gz").write_bytes(gzip.compress(text.encode()))


def list_data_files(folder: Path) -> list[Path]:
    """List the files under ``folder`` that Spark would read, skipping hidden and metadata paths."""
    return sorted(
        path
        for path in folder.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    )
