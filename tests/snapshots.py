"""Builders for small test snapshots. All data, including the corrupted text, is synthetic.

The edge-case snapshot samples every value from a short list of problematic inputs, so that ties,
exact window boundaries, nulls, near-identical keys and key skew coincide far more often than in
real data.
"""

import json
import random
from datetime import date, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from paywarden import schemas
from paywarden.operators.graphs import PLACEHOLDER_DEVICE
from paywarden.sources.snapshot import TABLES
from tests.builders import NOON, make_arrow_table, make_csv_content

CUSTOMERS = [f"CUST-{number:05}" for number in range(1, 13)]
ACCOUNTS = [f"ACC-{number:05}" for number in range(1, 10)]
MERCHANTS = [f"MERCH-{number:04}" for number in range(1, 7)]
NAMES = [
    "Ann",
    "",
    None,
    " padded ",
    "a, b",
    'say "x"',
    "two\nlines",
    "back\\slash\\",
    "é🌿",
]
COUNTRIES = ["US", "US", "US", "us", "GB", "DE", "JP", "", None]
CATEGORIES = ["fuel", "fuel", "Fuel", "café", "café", None]
TIERS = ["LOW", "HIGH", "high", "HIGH ", None]
CURRENCIES = ["USD", "USD", "USD", "usd", "EUR", None]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    0.1,
    0.0,
    -5.25,
    19.99,
    500.0,
    999.99,
    1000.0,
    1000.01,
    250000.5,
]
MALFORMED_PAYLOADS = [
    "",
    " \t\r\n",
    "null",
    "42\n",
    '"ping"',
    "[]",
    '[{"transaction_id": "in-array"}]',
    '{"transaction_id": "cut',
    '{"transaction_id": "one"} {"transaction_id": "two"}',
    '{"transaction_id": "one"}\n{"transaction_id": "two"}\n',
    '{"transaction_id": "tail"} tail',
    "{'transaction_id': 'single-quoted'}",
    "{}",
]


def _time(rng: random.Random):
    offset = timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 2, 14, 35]),
        hours=rng.choice([0, 0, 0, 1, 2, 6, 12]),
        minutes=rng.choice([0, 0, 1, 2, 5]),
        microseconds=rng.choice([0, 0, 1, -1]),
    )
    return NOON - offset


def _random_arrival_day(rng: random.Random) -> dict:
    day = date(2025, 12, 1) - timedelta(days=rng.choice([0, 1, 1, 7, 8, 30, 31]))
    return dict(zip(schemas.ARRIVAL_DAY_COLUMNS, day.isoformat().split("-")))


def _random_payment_fields(rng: random.Random) -> dict:
    use_hot_key = rng.random() < 0.4
    return {
        "customer_id": (
            CUSTOMERS[0] if use_hot_key else rng.choice([*CUSTOMERS, "cust-00001", ""])
        ),
        "account_id": (
            ACCOUNTS[0] if use_hot_key else rng.choice([*ACCOUNTS, "ACC-X", None])
        ),
        "merchant_id": (
            MERCHANTS[0] if use_hot_key else rng.choice([*MERCHANTS, "", None])
        ),
        "merchant_category": rng.choice(CATEGORIES),
        "amount": rng.choice(AMOUNTS),
        "currency": rng.choice(CURRENCIES),
        "country_code": rng.choice(COUNTRIES),
        "registered_country": rng.choice(COUNTRIES),
        "is_online": rng.choice([True, False, False, None]),
        "device_type": rng.choice(["POS", "WEB", None]),
        "device_fingerprint": rng.choice(
            [f"device-{rng.randrange(2000)}", "", None, PLACEHOLDER_DEVICE]
        ),
        "customer_risk_tier": rng.choice(TIERS),
        "fraud_type": rng.choice(
            [None, "HIGH_VALUE", "GEO_ANOMALY", "VELOCITY", "velocity", ""]
        ),
        "is_fraud": rng.choice([True, False, False, False, False, False, False, None]),
    }


def _random_source_record(rng: random.Random) -> dict:
    timestamp = _time(rng)
    timestamp_strings = [
        timestamp.isoformat(),
        timestamp.isoformat(),
        timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        timestamp.isoformat(" ").replace("+00:00", "Z"),
        f" {timestamp.replace(tzinfo=None).isoformat()} ",
        rng.choice([None, "", "soon", "2025-02-30T10:00:00Z", "2025"]),
    ]
    ids = [f"t{rng.randrange(200, 500)}"] * 12 + [
        "resent",
        "resent",
        "resent",
        "",
        None,
    ]
    base_fields = {
        "transaction_id": rng.choice(ids),
        "transaction_ts": rng.choice(timestamp_strings),
    }
    null_overrides = [{}] * 20 + [{"amount": None}, {"customer_id": None}]
    return base_fields | _random_payment_fields(rng) | rng.choice(null_overrides)


def _random_payload(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    schema_mismatches = [
        {"amount": "12"},
        {"is_online": 1},
        {"is_fraud": "no"},
        {"tip": {"a": [1]}},
    ]
    fields = _random_source_record(rng) | rng.choice(
        [{}] * 20 + schema_mismatches + [{"year": "1999"}]
    )
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    text = json.dumps(fields, indent=rng.choice([None] * 9 + [1]))
    return text + rng.choice(["\n", "", "\r\n"])


def _random_batch_content(rng: random.Random) -> str:
    records = [_random_source_record(rng) for _ in range(rng.choice([0, 1, 1, 2, 9]))]
    text = json.dumps(records, indent=2)
    malformed_contents = [
        text[:-1],
        text + "]",
        "{}",
        "",
        "[null]",
        "[1]",
        '[{"amount": "1"}]',
    ]
    return rng.choice(malformed_contents) if rng.random() < 0.3 else text


def _random_master_tables(rng: random.Random) -> dict[str, list]:
    opening_dates = [date(2020, 2, 29), date(2026, 1, 1), None]
    return {
        "customers": [
            (
                customer_id,
                *map(
                    rng.choice,
                    (NAMES, NAMES, COUNTRIES, TIERS, ["VERIFIED", None], opening_dates),
                ),
            )
            for customer_id in CUSTOMERS[:-1]
        ],
        "accounts": [
            (
                account_id,
                rng.choice([customer_id, customer_id, CUSTOMERS[0], "CUST-X", None]),
                "CURRENT",
                rng.choice(["ACTIVE", "SUSPENDED", "suspended", None]),
                rng.choice([*AMOUNTS, 12345678.9, None]),
                rng.choice(CURRENCIES),
            )
            for account_id, customer_id in zip(ACCOUNTS, CUSTOMERS)
        ],
        "merchants": [
            (merchant_id, *map(rng.choice, (NAMES, CATEGORIES, COUNTRIES)))
            for merchant_id in [*MERCHANTS[:-1], ""]
        ],
    }


def _random_master_file(rng: random.Random, file_number: int) -> tuple:
    entity = rng.choice(list(schemas.MASTER_SCHEMAS))
    records = [
        rng.choice(
            [row, row, row, row[:-1], (*row, "surplus"), ("", *row[1:]), (), (" ",)]
        )
        for row in rng.choices(
            _random_master_tables(rng)[entity], k=rng.choice([0, 3, 12])
        )
    ]
    content = make_csv_content(entity, *records, line_end=rng.choice(["\n", "\r\n"]))
    return (
        f"{entity}-{file_number}.csv",
        entity,
        NOON + timedelta(hours=rng.randrange(3)),
        content,
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    raw_rows = [
        _random_source_record(rng) | _random_arrival_day(rng) for _ in range(400)
    ]
    entity_numbers = [1, 1, 2, 5, 12, 1234567, None]
    return {
        **_random_master_tables(rng),
        "raw_transactions": raw_rows
        + raw_rows[:40]
        + [row | _random_payment_fields(rng) for row in raw_rows[40:80]],
        "processed_history": [
            {
                "transaction_id": f"t{n}",
                "transaction_ts": _time(rng) if n % 20 else None,
            }
            | _random_payment_fields(rng)
            | _random_arrival_day(rng)
            for n in range(400)
        ],
        "stream_records": [
            (
                number,
                rng.choice([*CUSTOMERS[:3], "unknown"]),
                _random_payload(rng),
                _time(rng),
            )
            for number in rng.sample(range(10_000), 400)
        ],
        "batch_files": [
            (f"batch-{number}.json", _random_batch_content(rng)) for number in range(60)
        ],
        "master_files": [_random_master_file(rng, number) for number in range(30)],
        "payment_facts": [
            _random_source_record(rng)
            | {
                "customer_number": rng.choice(entity_numbers),
                "merchant_number": rng.choice(entity_numbers),
            }
            | {"amount": rng.choice([0.125, 0.375, -1.625, 2.3449, None])}
            | {"event_ts": rng.choice([_time(rng), None])}
            for _ in range(100)
        ],
    }


def write_snapshot(snapshot_dir: Path, **tables: list) -> str:
    """Write every snapshot table as Parquet, leaving tables that are not provided empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
