"""Tests comparing sketch estimates with exact results, including inputs that exceed sketch capacity."""

import bisect
from collections import Counter, defaultdict
from datetime import date

import pytest

from paywarden import schemas
from paywarden.operators import sketches
from paywarden.plans import summaries
from paywarden.queries import estimates
from tests.builders import list_data_files, make_raw_df, make_raw_row
from tests.comparing import collect_rows
from tests.snapshots import read_rows

parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["sample_dir", "awkward_dir"]
)


def about(values) -> object:
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=3)


def arrival_date(row: dict) -> date:
    return date(*(int(row[column]) for column in schemas.ARRIVAL_DAY_COLUMNS))


def assert_hot_keys(actual, rows: list[dict]) -> None:
    counts = Counter(
        (column, row[column]) for row in rows for column in sketches.HOT_KEY_COLUMNS
    )
    reported = {
        (column, value): (estimate, total) for column, value, estimate, total in actual
    }
    for (column, value), count in counts.items():
        if value is None or count < 0.0008 * len(rows):
            assert (column, value) not in reported
        elif count >= 0.001 * len(rows) or (column, value) in reported:
            assert reported[column, value] == (
                pytest.approx(count, abs=2e-4 * len(rows)),
                len(rows),
            )


def assert_quantiles(actual, rows: list[dict]) -> None:
    groups = defaultdict(list)
    for row in rows:
        groups[row["merchant_category"], row["currency"]].append(row["amount"])
    assert len(actual) == len(groups)
    for category, currency, n, high_value_count, *quantile_estimates in actual:
        amounts = sorted(groups[category, currency])
        assert (n, high_value_count) == (
            len(amounts),
            sum(amount > 1000 for amount in amounts),
        )
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), quantile_estimates, strict=True
        ):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.0005 * n + 1)
                <= quantile * n
                <= max_rank + (0.0005 * n + 1)
            )


@parametrize_snapshots
def test_daily_distincts(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    rows_by_day = defaultdict(list)
    for row in read_rows(data_dir, "raw_transactions"):
        rows_by_day[row["year"], row["month"], row["day"]].append(row)
    source_columns = sketches.DISTINCT_ESTIMATE_COLUMNS.values()
    assert collect_rows(estimates.approx_daily_distincts(spark, data_dir)) == [
        (
            *day,
            len(rows),
            *(about(row[column] for row in rows) for column in source_columns),
        )
        for day, rows in sorted(rows_by_day.items())
    ]


def test_sketches_count_empty_strings_and_ignore_nulls(spark):
    raw_df = make_raw_df(spark, make_raw_row("", customer_id=None))
    counts_df = sketches.estimate_daily_distinct_counts(raw_df)
    assert collect_rows(counts_df, "transaction_estimate", "customer_estimate") == [
        (1, 0)
    ]
    assert "customer_id" not in {
        row[0] for row in collect_rows(sketches.find_hot_keys(raw_df))
    }


@parametrize_snapshots
def test_quantiles_and_hot_keys(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    quantiles = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert_quantiles(quantiles, read_rows(data_dir, "processed_history"))
    hot_keys = collect_rows(estimates.approx_hot_keys(spark, data_dir))
    assert_hot_keys(hot_keys, read_rows(data_dir, "raw_transactions"))


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=3).selectExpr(
        "string(int(pow(rand(1), -2) % 1e9)) AS customer_id",
        "string(int(sqrt(rand(2)) * 1900)) AS merchant_id",
        "string(if(id % 1000 = 0, -1, id)) AS device_fingerprint",
        "'fuel' AS merchant_category",
        "'USD' AS currency",
        "exp(randn(3) * 3) AS amount",
    )
    rows = df.toArrow().to_pylist()
    assert_hot_keys(collect_rows(sketches.find_hot_keys(df)), rows)
    assert_quantiles(collect_rows(sketches.estimate_amount_quantiles(df)), rows)


@parametrize_snapshots
def test_active_customers(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    rows = read_rows(data_dir, "processed_history") + read_rows(
        data_dir, "raw_transactions"
    )
    events = [(arrival_date(row), row["customer_id"], row["is_fraud"]) for row in rows]

    def expected_active_count(day: date, window_days: int, only_fraud: bool = False):
        window_events = (
            event for event in events if 0 <= (day - event[0]).days < window_days
        )
        return about(
            customer
            for _, customer, is_fraud in window_events
            if is_fraud or not only_fraud
        )

    assert collect_rows(estimates.approx_active_customers(spark, data_dir)) == [
        (
            day,
            count,
            expected_active_count(day, 7),
            expected_active_count(day, 30),
            expected_active_count(day, 30, only_fraud=True),
        )
        for day, count in sorted(Counter(event[0] for event in events).items())
    ]


def test_daily_sketch_rerun_overwrites_only_days_in_input(spark, tmp_path):
    day1_row = make_raw_row("a", customer_id="x")
    day2_row = make_raw_row("b", customer_id="y", day="02")
    for rows in ([day1_row, day2_row], [day2_row, day2_row]):
        summaries.write_daily_customer_sketches(
            make_raw_df(spark, *rows), str(tmp_path)
        )
    assert collect_rows(summaries.estimate_active_customers(spark, str(tmp_path))) == [
        (date(2025, 12, 1), 1, 1, 1, 0),
        (date(2025, 12, 2), 2, 2, 2, 0),
    ]


@parametrize_snapshots
def test_replay_screen_has_no_false_negatives(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    processed_ids = {
        row["transaction_id"] for row in read_rows(data_dir, "processed_history")
    }
    raw_id_counts = Counter(
        row["transaction_id"] for row in read_rows(data_dir, "raw_transactions")
    )
    raw_id_counts.pop(None)
    screened_rows = collect_rows(estimates.approx_replay_screen(spark, data_dir))
    flagged_ids = {key for key, _, maybe_seen in screened_rows if maybe_seen}
    assert [row[:2] for row in screened_rows] == sorted(raw_id_counts.items())
    assert flagged_ids >= processed_ids & set(raw_id_counts) != set()
    assert len(flagged_ids - processed_ids) <= max(
        10, 0.01 * len(set(raw_id_counts) - processed_ids)
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr("id", "md5(string(id)) AS transaction_id")
    summaries.write_id_bloom_filter(ids_df.filter("id < 100000"), str(tmp_path))
    flagged_count = (
        summaries.screen_replays(ids_df, str(tmp_path)).filter("maybe_seen").count()
    )
    assert 100_000 <= flagged_count < 100_300
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3 * 100_000
