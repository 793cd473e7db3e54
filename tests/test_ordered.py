"""Compare sliced windows with brute-force results, using groups and ties large enough to be split."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paywarden.operators import history, patterns
from paywarden.operators.measures import MaxMeasure, MomentsMeasure, SumMeasure
from paywarden.operators.ordered import (
    SlicedWindow,
    with_latest_event,
    with_previous,
    with_rank,
)
from paywarden.operators.thresholds import clipped_thresholds
from paywarden.session import SHUFFLE_PARTITIONS_KEY, overridden
from tests.builders import after_noon, make_df, payment, make_payments_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "id long, key string, at long, value long"


def random_rows(seed: int, size: int = 600) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([50, rng.randrange(100), rng.randrange(100)]),
            rng.choice([None, *range(-3, 10)]),
        )
        for row_id in range(size)
    ]


def values_until(rows, key, upper_bound) -> list[int]:
    return [
        v for _, k, at, v in rows if k == key and at <= upper_bound and v is not None
    ]


@pytest.mark.parametrize("seed", range(3))
def test_running_lagged_and_overall_aggregates(spark, seed):
    rows = random_rows(seed)
    df = make_df(spark, rows, SCHEMA)
    lags = (0, 1, 7, 40, 500)
    result_df = SlicedWindow(["key"], ["at"], like=df).apply(
        df,
        through={f"sum_{lag}": SumMeasure("value", lag) for lag in lags}
        | {"max": MaxMeasure("value", 2)},
        overall={"all": SumMeasure("value")},
    )

    def compute_expected(key, at):
        frames = (values_until(rows, key, at - lag) for lag in (*lags, -math.inf))
        *running_sums, total = (sum(values) if values else None for values in frames)
        return *running_sums, max(values_until(rows, key, at - 2), default=None), total

    assert_same_rows(
        collect_rows(result_df), [(*row, *compute_expected(*row[1:3])) for row in rows]
    )


def test_moments_are_numerically_stable_for_large_values(spark):
    rows = [
        (row_id, key, at, None if v is None else 10**9 + v)
        for row_id, key, at, v in random_rows(0)
    ]
    df = make_df(spark, rows, SCHEMA)
    window = SlicedWindow(["key"], ["at"], like=df)
    for row in window.apply(
        df, through={"past": MomentsMeasure("value", lag=1)}
    ).collect():
        prior_values = values_until(rows, row.key, row.at - 1)
        if prior_values:
            m2 = pytest.approx(
                statistics.pvariance(prior_values) * len(prior_values), rel=1e-6
            )
            mean = pytest.approx(statistics.mean(prior_values), rel=1e-12)
            assert tuple(row.past) == (
                len(prior_values),
                mean,
                m2,
                min(prior_values),
                max(prior_values),
            )
        else:
            assert row.past is None


def test_previous_row_and_rank_are_correct_across_slices(spark):
    rows = random_rows(1)
    df = make_df(spark, rows, SCHEMA)
    ranked_df = with_rank(
        with_previous(df, ["key"], ["at", "id"]), ["key"], ["at", "id"], "rank"
    )
    expected = []
    for key in {row[1] for row in rows}:
        ids = [
            row_id for _, row_id in sorted((at, i) for i, k, at, _ in rows if k == key)
        ]
        expected += zip(ids, [None, *ids], range(1, len(ids) + 1))
    assert_same_rows(collect_rows(ranked_df, "id", "previous.id", "rank"), expected)


def test_latest_event_as_of_join_includes_exact_matches(spark):
    probes = random_rows(2)
    events = random_rows(3, size=150)
    result_df = with_latest_event(
        make_df(spark, probes, SCHEMA), make_df(spark, events, SCHEMA), ["key"]
    )
    expected = [
        (
            row_id,
            max(
                (
                    event_at
                    for _, k, event_at, _ in events
                    if k == key and event_at <= at
                ),
                default=None,
            ),
        )
        for row_id, key, at, _ in probes
    ]
    assert collect_rows(result_df, "id", "latest_event") == expected


def test_sliced_window_handles_thousands_of_slice_boundaries(spark):
    df = spark.range(200_000).withColumn("key", F.lit("hot"))
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "4000"}):
        window = SlicedWindow(["key"], ["id"], like=df)
    counts_df = window.apply(
        df, through={"all": SumMeasure(F.lit(1)), "old": SumMeasure(F.lit(1), 1000)}
    )
    is_correct = "all = id + 1 AND coalesce(old, 0) = greatest(id - 999, 0)"
    assert counts_df.filter(is_correct).count() == 200_000


def test_corrupt_amount_does_not_affect_later_rolling_sums(spark):
    amounts = {0: 1e30, 1: 3e25, 2: 0.1, 25.5: 0.2, 26: 0.05}
    rows = [
        payment(f"{h:04}", transaction_ts=after_noon(hours=h), amount=a)
        for h, a in amounts.items()
    ]
    features_df = history.velocity(make_payments_df(spark, *rows))
    spend_by_id = dict(collect_rows(features_df, "transaction_id", "amount_24h"))
    assert (spend_by_id["0000"], spend_by_id["25.5"], spend_by_id["0026"]) == (
        1e30,
        0.3,
        0.25,
    )


def test_corrupt_amount_does_not_flag_later_amounts_as_unusual(spark):
    amounts = enumerate([1.7e308] + [10.0] * 199)
    rows = [
        payment(f"t{i}", transaction_ts=after_noon(hours=i), amount=a)
        for i, a in amounts
    ]
    deviation_df = history.with_amount_deviation(make_payments_df(spark, *rows))
    assert collect_rows(
        deviation_df.filter("unusual_amount_flag = 1"), "transaction_id"
    ) == [("t0",)]


def test_rolling_sum_avoids_catastrophic_cancellation(spark):
    amounts = {0: 1e40, 48: 2e17, 49: -1.7e308, 50: 1.7e308, 75: 3.3e25}
    rows = [
        payment(f"{h:02}", transaction_ts=after_noon(hours=h), amount=a)
        for h, a in amounts.items()
    ]
    actual = collect_rows(
        history.velocity(make_payments_df(spark, *rows)), "transaction_id", "amount_24h"
    )
    assert [spend for _, spend in actual] == [1e40, 2e17, -1.7e308, 2e17, 3.3e25]


def test_extreme_amount_does_not_overflow_stddev_and_is_clipped_in_one_iteration(spark):
    amounts = [1e200] + [10.0 + i for i in range(130)]
    hourly_amounts = enumerate(amounts)
    rows = [
        payment(f"{h:03}", transaction_ts=after_noon(hours=h), amount=a)
        for h, a in hourly_amounts
    ]
    payments_df = make_payments_df(spark, *rows)
    inliers = amounts[1:]
    actual = collect_rows(
        history.with_amount_deviation(payments_df), "transaction_id", "prior_stddev"
    )
    expected = [statistics.stdev(amounts[:i]) for i in range(2, len(amounts))]
    assert [stddev for _, stddev in actual[2:]] == pytest.approx(expected)
    threshold = statistics.mean(inliers) + 3 * statistics.pstdev(inliers)
    assert_same_rows(
        collect_rows(clipped_thresholds(payments_df), "threshold", "rounds"),
        [(threshold, 1)],
    )


def test_identical_prior_amounts_have_exactly_zero_stddev(spark):
    rows = [
        payment(f"t{i}", transaction_ts=after_noon(seconds=i), amount=0.1)
        for i in range(200)
    ]
    deviation_df = history.with_amount_deviation(make_payments_df(spark, *rows))
    assert set(collect_rows(deviation_df, "prior_stddev", "unusual_amount_flag")) == {
        (None, 0),
        (0.0, 0),
    }


def test_burst_spans_midnight_and_ends_when_max_gap_is_exceeded(spark):
    timestamps = [after_noon(hours=11, minutes=minute) for minute in range(121)]
    timestamps += [after_noon(hours=13, seconds=60, microseconds=1)] * 4
    rows = [payment(f"t{i}", transaction_ts=ts) for i, ts in enumerate(timestamps)]
    bursts_df = patterns.detect_velocity_bursts(make_payments_df(spark, *rows))
    assert collect_rows(bursts_df, "first_ts", "last_ts", "payment_count") == [
        (timestamps[0], timestamps[120], 121)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6])
def test_bursts_at_max_gap_are_fully_detected_for_any_start_time(spark, size):
    start_times = [
        after_noon(days=days, seconds=s)
        for days in (0, -30_000)
        for s in range(0, 300, 20)
    ]
    sessions = {
        f"{start} {length}": [
            start + timedelta(minutes=minute) for minute in range(length)
        ]
        for start in start_times
        for length in (size - 1, size, size + 1, 2 * size + 1)
    }
    rows = [
        payment("t", customer_id=customer, transaction_ts=ts)
        for customer in sessions
        for ts in sessions[customer]
    ]
    bursts_df = patterns.detect_velocity_bursts(
        make_payments_df(spark, *rows), min_payments=size
    )
    expected = [
        (customer, times[0], times[-1], len(times))
        for customer, times in sessions.items()
        if len(times) >= size
    ]
    actual = collect_rows(
        bursts_df, "customer_id", "first_ts", "last_ts", "payment_count"
    )
    assert actual == sorted(expected)


def test_burst_counts_duplicates_and_empty_strings_but_excludes_null_keys(spark):
    rows = [
        payment("t", merchant_id="", device_fingerprint=device)
        for device in (None, "", "a")
    ]
    rows += [payment("t", merchant_id="", is_fraud=True, fraud_type="VELOCITY")] * 2
    rows.append(payment("t", merchant_id="", is_fraud=None, fraud_type="VELOCITY"))
    for column in ("customer_id", "account_id", "merchant_id", "transaction_ts"):
        rows += [payment("t", **{column: None})] * 5
    bursts_df = patterns.detect_velocity_bursts(make_payments_df(spark, *rows))
    assert collect_rows(
        bursts_df, "payment_count", "device_count", "labelled_count"
    ) == [(6, 3, 2)]


def test_sigma_clipping_iterates_until_convergence(spark):
    amounts = [1.0] * 30 + [10.0**power for power in range(1, 41)]
    rows = [payment(f"t{i}", amount=amount) for i, amount in enumerate(amounts)]
    rows.append(payment("alone", currency=None, amount=7.0))
    assert collect_rows(clipped_thresholds(make_payments_df(spark, *rows))) == [
        ("fuel", "USD", 70, 30, 1.0, 1.0, 40),
        ("fuel", None, 1, 1, 7.0, 7.0, 0),
    ]
