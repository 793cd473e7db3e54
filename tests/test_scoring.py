"""Tests for cleaning and scoring, using hand-written cases."""

import random
from datetime import UTC, date, datetime, time

from paywarden import schemas
from paywarden.functions.rules import FLAG_COLUMNS, RiskRules
from paywarden.operators import cleaning, scoring
from tests.builders import (
    NOON,
    after_noon,
    make_df,
    payment,
    make_payments_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparing import collect_rows
from tests.snapshots import make_edge_case_tables

# UTC time, country, registered country, amount, tier, online; then the expected flags and band.
CASES = [
    ("06:00:00", "US", "US", 1000.0, "LOW", False, "00000", "LOW"),
    ("05:59:59.999999", "US", "US", 10.0, "MEDIUM", False, "10000", "LOW"),
    ("23:59:59", "US", "US", 1000.01, "high", False, "00110", "MEDIUM"),
    ("00:00:00", "us", "US", 10.0, "LOW", True, "11001", "MEDIUM"),
    ("12:00:00", "DE", "GB", 2500.0, "HIGH", True, "01111", "HIGH"),
    ("02:30:00", "SG", "CA", 5000.0, "High", True, "11111", "HIGH"),
    ("12:00:00", None, "US", -5.0, None, None, "00000", "LOW"),
    ("12:00:00", None, None, 0.0, "HIGH ", False, "00000", "LOW"),
]


def test_flags_score_and_band_at_boundary_values(spark):
    input_cols = (
        "country_code",
        "registered_country",
        "amount",
        "customer_risk_tier",
        "is_online",
    )
    rows = [
        payment(
            f"t{index}",
            transaction_ts=datetime.combine(NOON, time.fromisoformat(time_of_day), UTC),
            **dict(zip(input_cols, values)),
        )
        for index, (time_of_day, *values) in enumerate(CASES)
    ]
    features_df = scoring.score(make_payments_df(spark, *rows))
    assert features_df.columns == schemas.FEATURES.names
    output_cols = (*FLAG_COLUMNS, "fraud_risk_score", "fraud_risk_band")
    actual = collect_rows(features_df, "transaction_id", *output_cols)
    expected = [(*map(int, flags), flags.count("1"), band) for *_, flags, band in CASES]
    assert [row[1:] for row in actual] == expected


def test_rule_thresholds_are_configurable(spark):
    rules = RiskRules(high_amount=5, night_hours=(12, 13), medium_score=1, high_score=2)
    features_df = scoring.score(make_payments_df(spark, payment("a")), rules)
    assert collect_rows(features_df, "fraud_risk_score", "fraud_risk_band") == [
        (2, "HIGH")
    ]


def test_deduplication_keeps_earliest_complete_row(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row("resent", day="03"),
        make_raw_row("resent", day="02"),
        make_raw_row("incomplete first", amount=None),
        make_raw_row("incomplete first", day="05"),
        make_raw_row("corrected", transaction_ts="soon"),
        make_raw_row("corrected", transaction_ts="2025-12-01T16:30:00+05:30", day="04"),
        make_raw_row("corrected", day="02"),
        make_raw_row("unreadable", transaction_ts=""),
        make_raw_row("", amount=-1.0),
        make_raw_row(None),
        make_raw_row("nobody's", customer_id=None),
    )
    assert collect_rows(
        cleaning.clean(raw_df), "transaction_id", "transaction_ts", "day"
    ) == [
        ("", NOON, "01"),
        ("corrected", after_noon(hours=-1), "04"),
        ("incomplete first", NOON, "05"),
        ("resent", NOON, "02"),
        ("unreadable", None, "01"),
    ]


def test_deduplication_breaks_time_and_day_ties_by_code_point_with_nulls_last(spark):
    duplicates = [make_raw_row("a", account_id=key) for key in (None, "🌿", "～")]
    assert collect_rows(
        cleaning.clean(make_raw_df(spark, *duplicates)), "account_id"
    ) == [("～",)]


def test_cleaning_ignores_row_order_and_extra_duplicates(spark):
    rows = make_edge_case_tables()["raw_transactions"]
    shuffled_rows = random.Random(0).sample(rows * 2, 2 * len(rows))
    expected_df, actual_df = (
        cleaning.clean(make_df(spark, data, schemas.RAW))
        for data in (rows, shuffled_rows)
    )
    assert collect_rows(expected_df) == collect_rows(actual_df)


def test_rejected_and_scored_counts_sum_to_raw_count(spark):
    raw_df = make_df(
        spark,
        make_edge_case_tables()["raw_transactions"] + [make_raw_row("echo")] * 300,
        schemas.RAW,
    )
    rejected_df = cleaning.get_rejected_rows(raw_df)
    assert rejected_df.filter("transaction_id = 'echo'").count() == 299
    assert (
        rejected_df.count() + scoring.score(cleaning.clean(raw_df)).count()
        == raw_df.count()
    )


def test_retention_cutoff_is_inclusive(spark):
    raw_df = make_raw_df(
        spark, *(make_raw_row(day, day=day) for day in ("01", "02", "20"))
    )
    retained_df = cleaning.filter_by_retention(raw_df, as_of=date(2026, 1, 1))
    assert collect_rows(retained_df, "day") == [("02",), ("20",)]
    assert collect_rows(cleaning.filter_by_retention(raw_df, days=17), "day") == [
        ("20",)
    ]
