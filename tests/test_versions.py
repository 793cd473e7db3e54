"""Check customer versions and point-in-time scores against a replay of the master data deliveries."""

from collections import defaultdict
from itertools import groupby, zip_longest

import pytest

from paywarden import schemas
from paywarden.operators import versions
from paywarden.operators.cleaning import clean
from paywarden.operators.scoring import score
from paywarden.plans.master_data import parse_delivered_records
from paywarden.queries import rules
from paywarden.sources.snapshot import read_table
from tests.builders import (
    after_noon,
    make_csv_content,
    make_df,
    payment,
    make_payments_df,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.snapshots import read_rows
from tests.test_deliveries import parse_delivery

parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["sample_dir", "awkward_dir"]
)


def replay_customer_history(data_dir: str) -> dict[str, dict]:
    """Return each customer's risk attributes keyed by delivery time (None for the initial state)."""
    files = [
        file
        for file in read_rows(data_dir, "master_files")
        if file["entity"] == "customers"
    ]
    files.sort(key=lambda file: (file["delivered_at"], file["file_name"]))
    records = [(None, row) for row in read_rows(data_dir, "customers")]
    records += [
        (file["delivered_at"], row) for file in files for row in parse_delivery(file)
    ]
    history = defaultdict(dict)
    for delivered_at, row in records:
        history[row["customer_id"]][delivered_at] = tuple(
            map(row.get, versions.RISK_ATTRIBUTES)
        )
    history.pop(None, None)
    return history


@parametrize_snapshots
def test_version_is_valid_until_an_attribute_changes(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    expected = []
    for customer_id, states in replay_customer_history(data_dir).items():
        starts = [next(times) for _, times in groupby(states, key=states.get)]
        expected += [
            (customer_id, start, end, *states[start])
            for start, end in zip_longest(starts, starts[1:])
        ]
    assert_same_rows(collect_rows(rules.customer_versions(spark, data_dir)), expected)


@parametrize_snapshots
def test_payment_uses_customer_attributes_as_of_transaction_time(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    expected = []
    history = replay_customer_history(data_dir)
    columns = ("transaction_id", "registered_country", "customer_risk_tier")
    payments_df = score(clean(read_table(spark, data_dir, "raw_transactions")))
    for customer_id, txn_ts, txn_id, *fallback_attrs in collect_rows(
        payments_df, "customer_id", "transaction_ts", *columns
    ):
        known_states = [
            state
            for ts, state in history[customer_id].items()
            if not ts or ts <= txn_ts
        ]
        expected.append(
            (
                txn_id,
                *(known_states[-1][:2] if known_states else fallback_attrs),
                bool(known_states),
            )
        )
    actual_df = rules.point_in_time_scores(spark, data_dir)
    assert_same_rows(collect_rows(actual_df, *columns, "customer_known"), expected)


def test_risk_tier_increase_applies_only_from_delivery_time(spark):
    content = make_csv_content("customers", ["CUST-00001", "Ann", "", "US", "HIGH"])
    files_df = make_df(
        spark,
        [("f", "customers", after_noon(minutes=200), content)],
        schemas.MASTER_FILES,
    )
    versions_df = versions.build_customer_versions(
        make_df(spark, [], schemas.CUSTOMERS),
        parse_delivered_records(files_df, "customers"),
    )
    rows = [
        payment(f"t{minute:03}", transaction_ts=after_noon(minutes=minute))
        for minute in range(400)
    ]
    scores_df = versions.compute_point_in_time_scores(
        make_payments_df(spark, *rows), versions_df
    )
    actual = collect_rows(
        scores_df, "transaction_id", "copied_score", "fraud_risk_score"
    )
    assert actual == [(f"t{minute:03}", 0, int(minute >= 200)) for minute in range(400)]
