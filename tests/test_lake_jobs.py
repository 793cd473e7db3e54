"""Test the data lake batch jobs on the local filesystem, including reruns and failure recovery."""

import gzip
import logging
import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from paywarden import schemas
from paywarden.functions.rules import RiskRules
from paywarden.operators.cleaning import clean
from paywarden.plans import compaction, lake_jobs, merge
from paywarden.session import overridden
from paywarden.sources import catalog, lake, partitioned_table
from paywarden.sources.catalog import CatalogTable
from paywarden.sources.folders import Folder
from paywarden.sources.partitioned_table import PartitionedTable
from tests.builders import (
    list_data_files,
    write_raw_file,
    payment,
    make_payments_df,
    make_raw_df,
    make_raw_row,
    record,
)
from tests.comparing import get_physical_plan, collect_rows
from tests.snapshots import make_edge_case_tables

EARLIER = "2025-12-01T11:00:00Z"


@pytest.fixture
def database(spark, request):
    name = f"lake_{abs(hash(request.node.name))}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_clean_and_score_by_catalog_name(spark, database, tmp_path, caplog):
    write_raw_file(
        tmp_path / "raw", "01", "a", record("a"), record("b", transaction_ts="soon")
    )
    # The truncated JSON line is synthetic test data.
    write_raw_file(
        tmp_path / "raw", "08", "b", record("a"), record("c" * 80, amount=2000), '{"tra'
    )
    raw_path, processed_path, features_path = (
        str(tmp_path / name) for name in ("raw", "processed", "features")
    )
    CatalogTable(spark, database, "raw").register("raw", raw_path)
    caplog.set_level(logging.INFO, "paywarden")
    for _ in range(2):
        clean_report = lake_jobs.raw_to_processed(
            spark, "clean", database, "raw", processed_path
        )
        CatalogTable(spark, database, "processed").register("processed", processed_path)
        score_report = lake_jobs.processed_to_features(
            spark, "score", database, "processed", features_path
        )
        assert (clean_report.source_rows, clean_report.target_rows) == (5, 3)
        assert (score_report.source_rows, score_report.target_rows) == (3, 2)
        features_df = lake.read_features(spark, features_path)
        actual = collect_rows(features_df, "transaction_id", "day", "fraud_risk_score")
        assert actual == [("a", "01", 0), ("c" * 80, "08", 1)]
    assert (
        score_report.target_schema.names
        == features_df.columns
        == schemas.FEATURES.names
    )
    assert (tmp_path / "features/year=2025/month=12/day=08").is_dir()
    assert "transaction_ts: timestamp" in caplog.text
    assert sorted(row.transaction_id for row in score_report.preview) == ["a", "c" * 80]


@pytest.mark.parametrize("lines", [[], [record(None)]])
def test_reports_row_counts_for_empty_output(spark, tmp_path, lines):
    write_raw_file(tmp_path / "raw", "01", "a", *lines)
    raw_df = lake.read_raw(spark, str(tmp_path / "raw"))
    report = lake_jobs.write_processed("clean", raw_df, str(tmp_path / "processed"))
    assert (report.source_rows, report.target_rows) == (len(lines), 0)


@pytest.mark.parametrize("target", ["raw", "raw/inside", ".", "other/../raw/"])
def test_rejects_target_path_overlapping_source(spark, database, tmp_path, target):
    write_raw_file(tmp_path / "raw", "01", "a", record("a"))
    CatalogTable(spark, database, "raw").register("raw", str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="overlaps"):
        lake_jobs.raw_to_processed(
            spark, "clean", database, "raw", f"{tmp_path}/{target}"
        )


def test_catalog_discovers_new_partitions_and_rejects_location_change(
    spark, database, tmp_path
):
    raw_dir = tmp_path / "it's raw"
    write_raw_file(
        raw_dir, "01", "a", record("a"), record("a"), record(None, transaction_ts=None)
    )
    table = CatalogTable(spark, database, "raw").register("raw", str(raw_dir))
    assert table.read().count() == 3
    write_raw_file(raw_dir, "02", "b", record(""))
    expected = [
        ("raw", "2025", "12", "01", 3, 1, 2),
        ("raw", "2025", "12", "02", 1, 1, 1),
    ]
    assert collect_rows(catalog.count_rows_by_day(table)) == expected
    assert (
        collect_rows(catalog.count_rows_by_day(table.register("raw", str(raw_dir))))
        == expected
    )
    (tmp_path / "elsewhere").mkdir()
    with pytest.raises(ValueError, match="already registered"):
        table.register("raw", str(tmp_path / "elsewhere"))


def test_register_rejects_parent_of_table_root(spark, database, tmp_path):
    write_raw_file(tmp_path / "transactions", "01", "a", record("a"))
    with pytest.raises(ValueError, match="no year= folders"):
        CatalogTable(spark, database, "raw").register("raw", str(tmp_path))


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    processed_path = str(tmp_path / "processed")
    features_path = str(tmp_path / "features")
    days = ("01", "02", "03", "04")
    rows = [payment(day, day=day, amount=700.0) for day in days]
    lake.write_day_partitions(make_payments_df(spark, *rows), processed_path)
    lake_jobs.write_features(
        "score", lake.read_processed(spark, processed_path), features_path
    )
    first_file, *_, last_file = list_data_files(tmp_path / "features")
    for _ in range(2):
        date_range = date(2025, 12, 2), date(2025, 12, 3)
        report = lake_jobs.backfill_features(
            spark, processed_path, features_path, *date_range, RiskRules(500)
        )
        flags = collect_rows(
            lake.read_features(spark, features_path), "day", "high_amount_flag"
        )
        assert flags == list(zip(days, (0, 1, 1, 0))) and report.source_rows == 2
    assert first_file.exists() and last_file.exists()


def test_backfill_handles_payment_moved_to_another_partition(spark, tmp_path):
    processed_path = str(tmp_path / "processed")
    features_path = str(tmp_path / "features")
    lake_jobs.write_features(
        "score", make_payments_df(spark, payment("a", day="01")), features_path
    )
    lake.write_day_partitions(
        make_payments_df(spark, payment("a", day="02")), processed_path
    )
    date_range = date(2025, 12, 1), date(2025, 12, 2)
    for target_path in (features_path, str(tmp_path / "new")):
        lake_jobs.backfill_features(
            spark, processed_path, target_path, *date_range, RiskRules()
        )
        assert collect_rows(
            lake.read_features(spark, target_path), "transaction_id", "day"
        ) == [("a", "02")]


def test_refresh_rescores_only_changed_partitions(spark, tmp_path):
    processed_path = str(tmp_path / "processed")
    features_path = str(tmp_path / "features")
    lake.write_day_partitions(
        make_payments_df(spark, payment("kept"), payment("moved", day="02")),
        processed_path,
    )
    assert (
        lake_jobs.refresh_features(spark, processed_path, features_path).target_rows
        == 2
    )
    unchanged_file = list_data_files(tmp_path / "features")[0]
    raw_df = make_raw_df(
        spark, make_raw_row("moved", transaction_ts=EARLIER, day="09", is_online=True)
    )
    merge.merge_into_processed(raw_df, processed_path)
    for expected_count in (1, 0):
        assert (
            lake_jobs.refresh_features(spark, processed_path, features_path).target_rows
            == expected_count
        )
        actual = collect_rows(
            lake.read_features(spark, features_path), "day", "fraud_risk_score"
        )
        assert actual == [("01", 0), ("09", 1)] and unchanged_file.exists()
    assert (
        lake_jobs.refresh_features(
            spark, processed_path, features_path, RiskRules(5)
        ).target_rows
        == 2
    )


def test_score_backfill_merge_and_refresh_track_stale_partitions_consistently(
    spark, database, tmp_path
):
    processed_path = str(tmp_path / "processed")
    features_path = str(tmp_path / "features")
    rows = [payment(day, day=day, amount=700.0) for day in ("01", "02", "03")]
    lake.write_day_partitions(make_payments_df(spark, *rows), processed_path)
    CatalogTable(spark, database, "processed").register("processed", processed_path)
    lake_jobs.processed_to_features(
        spark, "score", database, "processed", features_path, RiskRules(800)
    )
    date_range = date(2025, 12, 2), date(2025, 12, 3)
    lake_jobs.backfill_features(
        spark, processed_path, features_path, *date_range, RiskRules(500)
    )
    assert (
        lake_jobs.refresh_features(spark, processed_path, features_path).target_rows
        == 0
    )
    new_rows = make_raw_row("late", day="03", amount=600.0), make_raw_row(
        "next", day="04", amount=900.0
    )
    merge.merge_into_processed(make_raw_df(spark, *new_rows), processed_path)
    report = lake_jobs.refresh_features(spark, processed_path, features_path)
    assert sorted(day[-2:] for day in report.days) == ["03", "04"]
    flags = collect_rows(
        lake.read_features(spark, features_path), "transaction_id", "high_amount_flag"
    )
    assert flags == [("01", 0), ("02", 1), ("03", 1), ("late", 1), ("next", 1)]


def test_insert_only_merge_does_not_rewrite_existing_files(spark, tmp_path):
    lake.write_day_partitions(make_payments_df(spark, payment("old")), str(tmp_path))
    [existing_file] = list_data_files(tmp_path)
    merge.merge_into_processed(
        make_raw_df(spark, make_raw_row("old"), make_raw_row("new")), str(tmp_path)
    )
    [new_file] = set(list_data_files(tmp_path)) - {existing_file}
    assert existing_file.exists() and spark.read.parquet(str(new_file)).count() == 1


def test_quarantine_is_partitioned_by_reason(spark, tmp_path):
    raw_df = make_raw_df(
        spark, make_raw_row("a"), make_raw_row("a"), make_raw_row("b", amount=None)
    )
    lake_jobs.quarantine_rejected(raw_df, str(tmp_path))
    partitions = {path.parent.name for path in list_data_files(tmp_path)}
    assert partitions == {"reason=duplicate", "reason=missing_amount"}


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    existing_rows = [
        payment("kept"),
        payment("moved", day="02"),
        payment("tied", day="03"),
    ]
    lake.write_day_partitions(make_payments_df(spark, *existing_rows), str(tmp_path))
    unchanged_file = list_data_files(tmp_path)[0]
    raw_df = make_raw_df(
        spark,
        make_raw_row("kept"),
        make_raw_row("moved", transaction_ts=EARLIER, day="09"),
        make_raw_row("tied", amount=9.0, day="03"),
        make_raw_row("new", day="09"),
    )
    changes_df = merge.merge_into_processed(raw_df, str(tmp_path))
    merged_df = merge.with_merge_actions(changes_df, str(tmp_path))
    assert collect_rows(
        merged_df, "transaction_id", "day", "amount", "merge_action"
    ) == [
        ("kept", "01", 10.0, "unchanged"),
        ("moved", "09", 10.0, "updated"),
        ("new", "09", 10.0, "inserted"),
        ("tied", "03", 9.0, "updated"),
    ]
    files = list_data_files(tmp_path)
    assert unchanged_file in files
    assert merge.merge_into_processed(raw_df, str(tmp_path)).isEmpty()
    assert list_data_files(tmp_path) == files


def test_merge_shuffles_by_id_once_and_reads_only_updated_keys_from_staging(
    spark, tmp_path, monkeypatch
):
    plans, staged_keys = [], []
    original_upsert = PartitionedTable.upsert
    original_staged = PartitionedTable._staged

    def spy_upsert(table, df, *args):
        plans.append(get_physical_plan(df))
        original_upsert(table, df, *args)

    def spy_staged(table, folder):
        staged_keys.extend(
            collect_rows(original_staged(table, folder), "transaction_id")
        )
        return original_staged(table, folder)

    monkeypatch.setattr(PartitionedTable, "upsert", spy_upsert)
    monkeypatch.setattr(PartitionedTable, "_staged", spy_staged)
    lake.write_day_partitions(make_payments_df(spark, payment("old")), str(tmp_path))
    raw_df = make_raw_df(
        spark,
        make_raw_row("old", amount=9.0),
        make_raw_row("new"),
        make_raw_row("newer"),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge.merge_into_processed(raw_df, str(tmp_path))
    assert staged_keys == [("old",)]
    join_to_window_plan = plans[0][
        plans[0].index("SortMergeJoin") : plans[0].index("Window")
    ]
    assert "Exchange" not in join_to_window_plan


def test_merge_deduplicates_edge_case_rows_into_single_partition(spark, tmp_path):
    existing_rows = (
        payment("stays"),
        payment(""),
        payment("untimed", transaction_ts=None),
    )
    lake.write_day_partitions(make_payments_df(spark, *existing_rows), str(tmp_path))
    invalid_rows = [
        make_raw_row(None),
        make_raw_row("stays", transaction_ts=EARLIER, amount=None),
    ]
    valid_rows = [
        make_raw_row("", amount=9.0),
        make_raw_row("untimed"),
        make_raw_row("new", transaction_ts=None),
    ]
    raw_df = make_raw_df(
        spark, *invalid_rows, *valid_rows, *valid_rows, make_raw_row("stays", day="02")
    )
    merged_df = merge.with_merge_actions(
        merge.merge_into_processed(raw_df, str(tmp_path)), str(tmp_path)
    )
    assert collect_rows(
        merged_df, "transaction_id", "day", "amount", "merge_action"
    ) == [
        ("", "01", 9.0, "updated"),
        ("new", "01", 10.0, "inserted"),
        ("stays", "01", 10.0, "unchanged"),
        ("untimed", "01", 10.0, "updated"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, partitioned_table.BROADCAST_BYTES])
def test_incremental_merges_match_full_clean(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioned_table, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_edge_case_tables()["raw_transactions"]
    for batch_index in range(3):
        merge.merge_into_processed(
            make_raw_df(spark, *rows[batch_index::3]), str(tmp_path)
        )
    expected = collect_rows(clean(make_raw_df(spark, *rows)))
    assert collect_rows(lake.read_processed(spark, str(tmp_path))) == expected


def test_merge_interrupted_after_partition_delete_loses_no_data(
    spark, tmp_path, monkeypatch
):
    existing_df = make_payments_df(
        spark, payment("expired from raw"), payment("new", amount=99.0)
    )
    lake.write_day_partitions(existing_df, str(tmp_path))
    raw_df = make_raw_df(spark, make_raw_row("new"))

    def delete_partition_and_fail(table, staging):
        for path in list_data_files(tmp_path):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_fail)
        merge.merge_into_processed(raw_df, str(tmp_path))
    merge.merge_into_processed(raw_df, str(tmp_path))
    actual = collect_rows(
        lake.read_processed(spark, str(tmp_path)), "transaction_id", "amount"
    )
    assert actual == [("expired from raw", 10.0), ("new", 10.0)]


@pytest.mark.parametrize("moved_files", [0, 1])
def test_merge_interrupted_during_partition_move_recovers_on_next_run(
    spark, tmp_path, monkeypatch, moved_files
):
    lake.write_day_partitions(
        make_payments_df(spark, payment("kept"), payment("moved")), str(tmp_path)
    )
    rows = [
        make_raw_row(txn_id, transaction_ts=EARLIER, day="09")
        for txn_id in ("moved", "new", "newer")
    ]

    def move_partially_and_fail(source, target):
        """Simulate an interrupted object store rename: some files moved, one only copied, the rest untouched."""
        files = list_data_files(Path(source.path))
        target_dir = target.create().path
        for path in files[:moved_files]:
            shutil.move(path, target_dir)
        shutil.copy(files[moved_files], target_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_partially_and_fail)
        with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            merge.merge_into_processed(make_raw_df(spark, *rows), str(tmp_path))
    assert merge.merge_into_processed(make_raw_df(spark), str(tmp_path)).isEmpty()
    actual = collect_rows(
        lake.read_processed(spark, str(tmp_path)), "transaction_id", "day"
    )
    assert actual == [("kept", "01"), ("moved", "09"), ("new", "09"), ("newer", "09")]


def test_truncates_multiple_partitions_in_one_spark_job(spark, tmp_path):
    days = [f"{day:02}" for day in range(1, 21)]
    lake.write_day_partitions(
        make_payments_df(spark, *(payment(day, day=day) for day in days)), str(tmp_path)
    )
    table = PartitionedTable(spark, str(tmp_path), schemas.PROCESSED)
    files = list_data_files(tmp_path)
    table.replace_with_nothing([])
    assert list_data_files(tmp_path) == files
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    table.replace_with_nothing({f"year=2025/month=12/day={day}" for day in days[1:]})
    assert scheduler.numTotalJobs() - initial_job_count == 1
    assert list_data_files(tmp_path) == files[:1]
    assert collect_rows(table.read(), "transaction_id", "day") == [("01", "01")]


def test_rejects_path_traversal_in_partition_value(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), schemas.PROCESSED)
    with pytest.raises(ValueError, match="partition folder"):
        table.replace_with_nothing(["year=2025/month=12/day=01/../.."])
    with pytest.raises(ValueError, match="partition folder"):
        merge.merge_into_processed(
            make_raw_df(spark, make_raw_row("a", day="01/../..")), str(tmp_path)
        )


def lines_per_day(table_dir) -> Counter:
    return Counter(
        (path.parent.name, line)
        for path in list_data_files(table_dir)
        for line in gzip.decompress(path.read_bytes()).splitlines()
    )


def test_compaction_preserves_lines_per_partition(spark, tmp_path):
    source = tmp_path / "raw"
    target = tmp_path / "compacted"
    for i in range(6):
        # The malformed lines are synthetic test data.
        write_raw_file(
            source, "01", f"f{i}", record("a"), record(f"t{i}", tip=1), "{cut", " "
        )
        write_raw_file(source, "02", f"f{i}", record(None))
    compaction.compact_raw(spark, str(source), str(target), first_day=date(2025, 12, 2))
    assert [path.parent.name for path in list_data_files(target)] == ["day=02"]
    for _ in range(2):
        compaction.compact_raw(spark, str(source), str(target))
        assert lines_per_day(target) == lines_per_day(source)
    assert collect_rows(compaction.describe_raw_partitions(spark, str(target))) == [
        ("2025", "12", "01", 18, 8, 1),
        ("2025", "12", "02", 6, 1, 1),
    ]


def test_compaction_meets_target_file_size_regardless_of_compression_ratio(
    spark, tmp_path
):
    source = tmp_path / "raw"
    target = tmp_path / "compacted"
    rng = random.Random(0)
    for i in range(60):
        write_raw_file(
            source, "01", f"f{i}", *(rng.randbytes(40).hex() for _ in range(10))
        )
        write_raw_file(source, "02", f"f{i}", record("always the same"))
    compaction.compact_raw(spark, str(source), str(target), file_bytes=5000)
    assert lines_per_day(target) == lines_per_day(source)
    *high_entropy_files, low_entropy_file = list_data_files(target)
    assert low_entropy_file.parent.name == "day=02" and len(high_entropy_files) > 3
    assert all(2500 < path.stat().st_size < 7500 for path in high_entropy_files)
