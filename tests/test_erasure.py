"""Tests for erasing customers from stored tables, including the CLI and recovery from interruptions."""

import gzip
import json
from unittest.mock import Mock

import pytest

from paywarden import commands, schemas
from paywarden.plans import erasure, lake_jobs
from paywarden.plans.erasure import erase_customers
from paywarden.plans.master_data import CustomerTable
from paywarden.session import overridden
from paywarden.sources import lake
from paywarden.sources.folders import Folder
from tests.builders import (
    list_data_files,
    make_df,
    write_raw_file,
    payment,
    make_payments_df,
    record,
)
from tests.comparing import get_physical_plan, collect_rows

CUSTOMERS_BY_DAY = {
    "01": ["stays", None],
    "02": [" GONE ", "stays", "stays", "gone\t"],
    "03": ["gone"],
}


@pytest.fixture
def paths(spark, tmp_path) -> dict[str, str]:
    table_names = (
        "customers",
        "accounts",
        "raw_transactions",
        "processed_history",
        "features",
    )
    paths = {name: str(tmp_path / name) for name in table_names}
    master_rows = [
        {"customer_id": name, "account_id": name} for name in ("Gone", "stays")
    ]
    CustomerTable(spark, paths["customers"]).add(
        make_df(spark, master_rows, schemas.CUSTOMERS)
    )
    lake.replace_table(make_df(spark, master_rows, schemas.ACCOUNTS), paths["accounts"])
    for day, customer_ids in CUSTOMERS_BY_DAY.items():
        records = (
            record("t", customer_id=customer, amount="wrong", tip=1)
            for customer in customer_ids
        )
        write_raw_file(tmp_path / "raw_transactions", day, "a", *records)
    rows = [
        payment("t", customer_id=customer or "", day=day)
        for day in CUSTOMERS_BY_DAY
        for customer in CUSTOMERS_BY_DAY[day]
    ]
    lake.write_day_partitions(
        make_payments_df(spark, *rows), paths["processed_history"]
    )
    lake_jobs.write_features("score", make_payments_df(spark, *rows), paths["features"])
    return paths


def run_erasure(spark, paths) -> list[tuple]:
    receipt_df = erase_customers(
        make_df(spark, [("gONE ",), (None,)], "customer_id string"), paths
    )
    return collect_rows(receipt_df, "table_name", "day", "erased_rows", "kept_rows")


def test_erasure_changes_only_matching_rows_and_partitions(
    spark, paths, tmp_path, capsys
):
    unaffected_files = [
        path for path in list_data_files(tmp_path) if path.parent.name == "day=01"
    ]
    daily_counts = ("01", 0, 2), ("02", 1, 3), ("03", 1, 0)
    expected = [(name, None, 1, 1) for name in ("accounts", "customers")]
    assert run_erasure(spark, paths) == expected + [
        (n, *counts) for n in sorted(paths)[2:] for counts in daily_counts
    ]
    assert all(path.exists() for path in unaffected_files)
    raw_contents = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("[!.]*.gz")
    )
    retained_ids = CUSTOMERS_BY_DAY["01"] + CUSTOMERS_BY_DAY["02"][1:]
    retained_records = [
        record("t", customer_id=customer, amount="wrong", tip=1)
        for customer in retained_ids
    ]
    assert sorted(b"".join(raw_contents).decode().splitlines()) == sorted(
        map(json.dumps, retained_records)
    )
    (tmp_path / "ids.txt").write_text("gone\n")
    commands.erase(spark, str(tmp_path / "ids.txt"), *paths.values())
    _, _, *lines = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[4] for line in lines] == ["0"] * 8


def test_erasure_scans_all_tables_in_one_query_and_pushes_down_parquet_counts(
    spark, paths, monkeypatch
):
    plans = []
    original_save = erasure.saved
    original_conf = spark.conf.getAll

    def capture_plan_and_save(df, *args):
        plans.append(get_physical_plan(df, "formatted"))
        return original_save(df, *args)

    monkeypatch.setattr(erasure, "saved", capture_plan_and_save)
    monkeypatch.setattr(erasure, "saved_with", Mock(wraps=erasure.saved_with))
    run_erasure(spark, paths)
    assert erasure.saved_with.call_count == 1
    assert plans[-1].count("PushedAggregation: [COUNT(*)]") == 4
    assert spark.conf.getAll == original_conf


def test_receipt_reflects_rows_lost_during_rewrite(spark, paths, monkeypatch):
    monkeypatch.setattr(Folder, "move_to", lambda source, target: None)
    table_names = "features", "raw_transactions"
    daily_counts = ("01", 0, 2), ("02", 1, 0), ("03", 1, 0)
    receipt = run_erasure(spark, {name: paths[name] for name in table_names})
    assert receipt == [
        (name, *counts) for name in table_names for counts in daily_counts
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_erasure_handles_empty_tables_and_malformed_lines(
    spark, tmp_path, broadcast_bytes
):
    paths = {
        name: str(tmp_path / name)
        for name in ("accounts", "features", "raw_transactions")
    }
    lake.replace_table(make_df(spark, [], schemas.ACCOUNTS), paths["accounts"])
    lake_jobs.write_features("score", make_payments_df(spark), paths["features"])
    to_erase = record("t", customer_id="gone")
    null_ids = record(None, customer_id=None)
    # The malformed line is synthetic.
    write_raw_file(
        tmp_path / "raw_transactions",
        "01",
        "a",
        to_erase,
        to_erase,
        null_ids,
        null_ids,
        "",
        "{broken",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert run_erasure(spark, paths) == [
            ("accounts", None, 0, 0),
            ("raw_transactions", "01", 2, 3),
        ]


@pytest.mark.parametrize(("name", "kept"), [("accounts", 1), ("raw_transactions", 5)])
def test_erasure_interrupted_after_delete_recovers_without_data_loss(
    spark, paths, monkeypatch, name, kept
):
    def interrupt_move(source, target):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", interrupt_move)
        run_erasure(spark, {name: paths[name]})
    receipt = run_erasure(spark, {name: paths[name]})
    assert (sum(row[2] for row in receipt), sum(row[3] for row in receipt)) == (0, kept)


def test_erasure_rejects_streaming_sink_before_modifying_files(spark, paths, tmp_path):
    (tmp_path / "raw_transactions/_spark_metadata").mkdir()
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="compacted copy"):
        run_erasure(spark, paths)
    assert list_data_files(tmp_path) == files_before
