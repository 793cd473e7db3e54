"""Tests for column expressions, checked against Python's handling of times, numbers, JSON and CSV."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions import keys, money, times
from paywarden.operators.profiling import detect_schema_drift
from paywarden.streaming import messages
from tests.builders import NOON, after_noon, make_df
from tests.comparing import collect_rows


def evaluate(spark, column_fn, data_type: str, values) -> list:
    indexed_df = make_df(spark, enumerate(values), f"n int, value {data_type}")
    return [
        row[1]
        for row in collect_rows(indexed_df.select("n", column_fn(F.col("value"))))
    ]


def test_parses_event_times_as_iso_8601_in_utc(spark):
    cases = {
        "2025-12-01T12:00:00+00:00": NOON,
        "2025-12-01T17:30:00+05:30": NOON,
        "2025-12-01T04:00:00-0800": NOON,
        "2025-12-01 12:00:00Z": NOON,
        " 2025-12-01T12:00:00\n": NOON,
        "2025-12-01T12:00": NOON,
        "2025-12-01T13:00+01": NOON,
        "2025-12-01": after_noon(hours=-12),
        "2025-12-01T12:00:00.5": after_noon(seconds=0.5),
        "2025-12-01T12:00:00.000001999Z": after_noon(microseconds=1),
        # This local time falls in a DST gap in the session time zone.
        "2025-10-05T02:30:00": datetime(2025, 10, 5, 2, 30, tzinfo=UTC),
    }
    assert evaluate(spark, times.parse_event_time, "string", cases) == list(
        cases.values()
    )


def test_malformed_and_out_of_range_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "soon",
        "now",
        "2025",
        "10:15",
        "1765432109876",
        "31/12/2025 18:04",
    ]
    inputs += [
        "2025-02-30T10:00:00",
        "2025-12-01T25:00:00",
        "2025-12-01T12:00:00 Europe/Paris",
    ]
    assert evaluate(spark, times.parse_event_time, "string", inputs) == [None] * len(
        inputs
    )


@given(
    st.lists(
        st.datetimes(min_value=datetime(1000, 1, 1), timezones=st.just(UTC)),
        min_size=30,
    )
)
@example([datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)])
def test_timestamp_format_hour_and_date_match_python(spark, timestamps):
    def build_time_fields(ts):
        formatted = times.format_event_time(ts)
        round_trips = times.parse_event_time(formatted) == ts
        return F.struct(formatted, round_trips, times.utc_hour(ts), times.utc_date(ts))

    actual = [
        tuple(row.values())
        for row in evaluate(spark, build_time_fields, "timestamp", timestamps)
    ]
    assert actual == [
        (t.isoformat("T", "microseconds"), True, t.hour, t.date()) for t in timestamps
    ]


def test_parse_date_accepts_only_valid_yyyy_mm_dd(spark):
    inputs = [
        "2020-02-29",
        "2021-02-29",
        "2021-3-7",
        "2021",
        " 2021-03-17",
        "2021-03-17T00:00",
    ]
    assert (
        evaluate(spark, times.parse_date, "string", inputs)
        == [date(2020, 2, 29)] + [None] * 5
    )


def test_keys_are_zero_padded_without_truncation(spark):
    numbers = [42, 1234567, None]
    customer_keys = evaluate(spark, keys.customer_key, "long", numbers)
    merchant_keys = evaluate(spark, keys.merchant_key, "long", numbers)
    account_keys = evaluate(spark, keys.first_account_key, "string", customer_keys)
    assert customer_keys == ["CUST-00042", "CUST-1234567", None]
    assert merchant_keys == ["MERCH-0042", "MERCH-1234567", None]
    assert account_keys == ["ACC-00042", "ACC-1234567", None]


def test_currency_lookup_requires_exact_country_code(spark):
    actual = evaluate(
        spark, money.currency_of, "string", ["DE", "FR", "AE", "de", "JP", None]
    )
    assert actual == ["EUR", "EUR", "AED", None, None, None]


def test_round_to_cents_rounds_half_to_even(spark):
    actual = evaluate(
        spark, money.round_to_cents, "double", [0.125, 0.375, -1.625, 2.3451, None]
    )
    assert actual == [0.12, 0.38, -1.62, 2.35, None]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e16, 0.01, -1e16], 0.01),
        ([0.1] * 3, 0.3),
        ([1e300, 5.0], 1e300),
        ([None], 0.0),
    ],
)
def test_sum_money_preserves_cent_precision_without_overflow(spark, amounts, total):
    df = make_df(spark, [(amount,) for amount in amounts], "amount double")
    assert df.agg(money.sum_money(F.col("amount"))).first()[0] == total


def make_messages_df(spark, payloads):
    rows = [(i, "key", payload, NOON) for i, payload in enumerate(payloads)]
    return make_df(spark, rows, schemas.MESSAGE)


def collect_error_types(spark, payloads) -> list:
    classified_df = messages.classify_messages(make_messages_df(spark, payloads))
    return [
        row[1] for row in collect_rows(classified_df, "sequence_number", "error_type")
    ]


def test_valid_payload_is_single_json_object_matching_schema(spark):
    # The corrupted payloads are synthetic.
    valid = [
        "{}",
        ' {"amount": 1}\r\n',
        '{"amount": null, "currency": 5, "tip": {"amount": "x"}}',
    ]
    valid += [
        '{"Amount": "x"}',
        '{\n"transaction_ts": "soon"\n}',
        '{"rejected_text": "x"}',
    ]
    empty = ["", " \t\r\n"]
    malformed = [
        "null",
        "42",
        '""',
        "[{}]",
        "{}{}",
        "{},{}",
        "{},null",
        "{} x",
        "{}]}",
        "\f",
    ]
    malformed += [
        '{"a": 1,}',
        "{'a': 1}",
        '{"amount": NaN}',
        '{"amount": "NaN"}',
        '{"amount": ""}',
    ]
    malformed += [
        '{"amount": "1"}',
        '{"amount": true}',
        '{"is_online": 1}',
        '{"is_fraud": "true"}',
    ]
    malformed += [
        "{},null]} x",
        '{}],"more":[{}',
        "{}]}} x",
        '{}],"values":[{}',
        '{}]},"a":{"b":[',
    ]
    assert collect_error_types(spark, valid) == [None] * len(valid)
    assert collect_error_types(spark, empty) == ["empty_payload"] * len(empty)
    assert collect_error_types(spark, malformed) == ["malformed_record"] * len(
        malformed
    )


def test_record_truncated_at_any_offset_is_malformed(spark):
    payload = json.dumps(
        {"amount": 1.5, "tags": [None, {"a": "x,]}"}], "is_fraud": None}
    )
    truncated = [payload[:length] for length in range(1, len(payload))]
    assert set(collect_error_types(spark, truncated)) == {"malformed_record"}


def test_schema_drift_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    payloads = [
        r'{"amount": "1", "amount": 1e999, "a\" b": "{", "": "", "Amount": "true"}',
        '{"is_online": false, "tip": {"a": 1, "a": 2}, "currency": null, "list": []}',
        '{"skipped": 1} x',
    ]
    drift_df = detect_schema_drift(make_messages_df(spark, payloads))
    assert collect_rows(
        drift_df, "field_name", "json_type", "record_count", "conforms"
    ) == [
        ("", "string", 1, False),
        ("Amount", "string", 1, False),
        ('a" b', "string", 1, False),
        ("amount", "number", 1, True),
        ("currency", "null", 1, True),
        ("is_online", "boolean", 1, True),
        ("list", "array", 1, False),
        ("tip", "object", 1, False),
    ]
