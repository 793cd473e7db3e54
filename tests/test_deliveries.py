"""Tests for CSV and JSON ingestion, checked against Python's csv module and hand-written cases."""

import csv
import io
import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paywarden import schemas
from paywarden.plans import batches, master_data
from paywarden.queries import lake as lake_queries
from paywarden.sources import deliveries, master_csv
from paywarden.sources.snapshot import read_table
from tests.builders import (
    NOON,
    make_csv_content,
    list_data_files,
    make_df,
    make_raw_df,
    make_raw_row,
    record,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.snapshots import read_rows

SPECIAL_CHAR_TEXT = st.text('a ,"\\\r\n\t#é🌿\uffff', max_size=6)
MERCHANT_ROWS = st.lists(st.tuples(*[SPECIAL_CHAR_TEXT] * 4), min_size=40, max_size=80)
parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["sample_dir", "awkward_dir"]
)


def parse_delivery(file: dict) -> list[dict]:
    def parse_field(name: str, text: str):
        try:
            return {"balance": float, "account_open_date": date.fromisoformat}[name](
                text
            )
        except ValueError:
            return None
        except KeyError:
            return text or None

    header, *records = filter(
        None, csv.reader(io.StringIO(file["content"], newline=""))
    )
    padding = [""] * len(header)
    return [
        dict(zip(header, map(parse_field, header, fields + padding)))
        for fields in records
    ]


def empty_as_null(rows) -> list[tuple]:
    return [tuple(text or None for text in row) for row in rows]


@parametrize_snapshots
def test_master_data_load_matches_csv_module(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    loaded_df = lake_queries.master_data_load(spark, data_dir)
    expected = [
        tuple(map((file | row).get, loaded_df.columns))
        for file in read_rows(data_dir, "master_files")
        for row in parse_delivery(file)
    ]
    assert_same_rows(collect_rows(loaded_df), expected)


def test_unbalanced_quotes_and_invalid_numbers_do_not_affect_other_records(spark):
    # The corrupted records are synthetic.
    body = (
        'a,5" card,,,NaN\n\nb,#x,,,1f\r\n"",,,,-.5\nc,x\ry,,, 1\nd,,,,1e999\ne,"cut off'
    )
    files_df = make_df(
        spark, [("f", make_csv_content("accounts") + body)], schemas.BATCH_FILES
    )
    records_df = deliveries.parse_master_records(files_df, "accounts")
    assert collect_rows(
        records_df, "position", "account_id", "customer_id", "balance"
    ) == [
        (1, "a", '5" card', None),
        (2, "b", "#x", None),
        (3, None, None, -0.5),
        (4, "c", "x\ry", None),
        (5, "d", None, None),
        (6, "e", "cut off", None),
    ]


def test_parses_long_records_and_ignores_extra_fields(spark):
    rows = [("m1", 'long "name",\n' * 5000, None, "US"), ("m2", "short", "fuel", None)]
    content = make_csv_content("merchants", rows[0], rows[1] + ("surplus", "") * 15_000)
    files_df = make_df(spark, [("f", content)], schemas.BATCH_FILES)
    assert (
        collect_rows(
            deliveries.parse_master_records(files_df, "merchants"),
            *schemas.MERCHANTS.names,
        )
        == rows
    )


def test_all_readers_preserve_noncharacters_quoted_crlf_and_following_records(
    spark, tmp_path
):
    rows = [
        ("CUST-00001", "a\uffffb"),
        ("CUST-00002", "a\r\nb"),
        ("CUST-00003", '"\uffff",\r'),
    ]
    content = make_csv_content("customers", *rows)
    (tmp_path / "customers.csv").write_bytes(content.encode())
    files_df = make_df(spark, [("f", "customers", NOON, content)], schemas.MASTER_FILES)
    table = master_data.CustomerTable(spark, f"{tmp_path}/table")
    table.apply(files_df)
    loaded_df = master_data.load_masters(files_df, f"{tmp_path}/loaded")["customers"]
    csv_df = master_csv.read_master_csv(spark, f"{tmp_path}/customers.csv", "customers")
    for customers_df in (table.read(), loaded_df, csv_df):
        assert collect_rows(customers_df, "customer_id", "full_name") == rows


@given(MERCHANT_ROWS)
def test_csv_export_round_trips_through_spark_and_csv_module(
    spark, tmp_path_factory, rows
):
    export_dir = tmp_path_factory.mktemp("export")
    merchants_df = make_df(spark, rows, schemas.MERCHANTS)
    assert master_csv.write_csv(
        merchants_df, str(export_dir / "merchants"), records_per_file=3
    ) == len(rows)
    csv_rows = []
    for path in list_data_files(export_dir):
        assert path.suffix == ".csv"
        assert path.read_bytes().startswith(make_csv_content("merchants").encode())
        csv_rows += list(
            csv.reader(io.StringIO(path.read_bytes().decode(), newline=""))
        )[1:]
    assert_same_rows(csv_rows, rows)
    exported_df = master_data.read_exported_masters(spark, str(export_dir))["merchants"]
    assert_same_rows(collect_rows(exported_df), empty_as_null(rows))


def test_export_is_overwritten_unless_table_is_empty(spark, tmp_path):
    latest_row = ("m2", ' "A",\nB\\ ', None, "US")
    for rows in ([("m1", "first", None, None)], [latest_row], []):
        tables = {"merchants": make_df(spark, rows, schemas.MERCHANTS)}
        assert master_data.export_masters(tables, str(tmp_path)) == {
            "merchants": len(rows)
        }
    exported_df = master_csv.read_master_csv(
        spark, str(tmp_path / "merchants"), "merchants"
    )
    assert collect_rows(exported_df) == [latest_row]


@parametrize_snapshots
def test_customer_upserts_are_order_independent_and_idempotent(
    spark, request, snapshot, tmp_path
):
    data_dir = request.getfixturevalue(snapshot)
    files = [
        file
        for file in read_rows(data_dir, "master_files")
        if file["entity"] == "customers"
    ]
    files.sort(key=lambda file: (file["delivered_at"], file["file_name"]))
    versions = [(*row.values(), None) for row in read_rows(data_dir, "customers")]
    versions += [
        (*row.values(), f["file_name"]) for f in files for row in parse_delivery(f)
    ]
    expected = {version[0]: version for version in versions}
    expected.pop(None, None)
    table = master_data.CustomerTable(spark, str(tmp_path))
    table.apply(make_df(spark, files[len(files) // 2 :], schemas.MASTER_FILES))
    table.add(read_table(spark, data_dir, "customers"))
    table.apply(read_table(spark, data_dir, "master_files"))
    table.apply(make_df(spark, files[:2], schemas.MASTER_FILES))
    assert_same_rows(collect_rows(table.read()), expected.values())


def test_small_upsert_rewrites_only_affected_customer_file(spark, tmp_path):
    table = master_data.CustomerTable(spark, str(tmp_path))
    table.add(
        make_df(
            spark, [{"customer_id": f"c{n}"} for n in range(200)], schemas.CUSTOMERS
        )
    )
    files_before = set(list_data_files(tmp_path))
    delivery = (
        "f.csv",
        "customers",
        NOON,
        make_csv_content("customers", ["c7", "New Name"]),
    )
    table.apply(make_df(spark, [delivery], schemas.MASTER_FILES))
    files_after = set(list_data_files(tmp_path))
    assert len(files_before - files_after) == 1
    table.apply(make_df(spark, [delivery], schemas.MASTER_FILES))
    assert set(list_data_files(tmp_path)) == files_after


def test_customer_table_persists_bucket_count(spark, tmp_path):
    customers_df = make_df(
        spark, [{"customer_id": f"c{n}"} for n in range(200)], schemas.CUSTOMERS
    )
    master_data.CustomerTable(spark, str(tmp_path), buckets=3).add(
        customers_df.limit(1)
    )
    master_data.CustomerTable(spark, str(tmp_path)).add(customers_df)
    assert len({path.parent for path in list_data_files(tmp_path)}) == 3
    with pytest.raises(ValueError, match="has 3 buckets"):
        master_data.CustomerTable(spark, str(tmp_path), buckets=4).add(customers_df)


def test_master_snapshot_keeps_latest_record_per_key(spark, tmp_path):
    contents = {
        "a": [["c1", "first"]],
        "b": [["c1", "second"], ["c1", "last"], ["", "no key"]],
    }
    files = [
        (n, "customers", NOON, make_csv_content("customers", *r))
        for n, r in contents.items()
    ]
    master_data.load_masters(make_df(spark, files, schemas.MASTER_FILES), str(tmp_path))
    snapshot_df = master_data.load_master_snapshots(spark, str(tmp_path))["customers"]
    master_data.load_masters(make_df(spark, [], schemas.MASTER_FILES), str(tmp_path))
    assert collect_rows(snapshot_df, "customer_id", "full_name") == [("c1", "last")]


def test_file_names_are_relative_to_input_directory(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    for name in ("a b.json", "monday/a b.json"):
        (tmp_path / name).write_text("[]")
    file_names = collect_rows(deliveries.read_files(spark, f"{tmp_path}/"), "file_name")
    assert file_names == [("a b.json",), ("monday/a b.json",)]
    assert (
        collect_rows(deliveries.read_files(spark, f"{tmp_path}/a b.json"), "file_name")
        == file_names[:1]
    )


def validate(spark, base_dir, *contents: str):
    (base_dir / "batches").mkdir(exist_ok=True)
    for i, content in enumerate(contents):
        (base_dir / "batches" / f"{i}.json").write_text(content)
    for entity, key in schemas.MASTER_KEYS.items():
        master_row = [record("any")[key]]
        (base_dir / f"{entity}.csv").write_bytes(
            make_csv_content(entity, master_row, master_row).encode()
        )
    master_paths = (
        str(base_dir / f"{entity}.csv") for entity in schemas.MASTER_SCHEMAS
    )
    return batches.validate_files(
        spark, str(base_dir / "batches"), *master_paths, f"{base_dir}/reports"
    )


def test_empty_directory_passes_validation(spark, tmp_path):
    assert collect_rows(validate(spark, tmp_path).report) == [(0,) * 9 + ("PASS",)]


def test_zero_byte_file_is_reported_as_unreadable(spark, tmp_path):
    report = validate(spark, tmp_path, json.dumps([record("a")]), "").report
    assert collect_rows(report) == [(1, 1, 0, 0, 0, 0, 0, 0, 1, "FAIL")]
    (tmp_path / "batches/100% a+b.json").touch()
    files_df = deliveries.read_batch_files(spark, str(tmp_path / "batches"))
    assert collect_rows(files_df.filter("content = ''"), "file_name") == [
        ("1.json",),
        ("100% a+b.json",),
    ]


def test_fraud_label_boundary_cases_pass_validation(spark, tmp_path):
    records = [
        record("a", is_fraud=True, fraud_type="HIGH_VALUE", amount=1000),
        record("b", is_fraud=True, fraud_type="HIGH_VALUE", amount=None),
        record("c", is_fraud=True, fraud_type="GEO_ANOMALY", country_code=None),
        record("d", is_fraud=False, fraud_type="GEO_ANOMALY"),
        record(None, is_fraud=True),
    ]
    report, fraud_types = validate(spark, tmp_path, json.dumps(records, indent=2), "[]")
    assert collect_rows(report) == [(5, 5, 0, 0, 0, 0, 0, 0, 0, "PASS")]
    assert collect_rows(fraud_types) == [
        ("GEO_ANOMALY", 1),
        ("HIGH_VALUE", 2),
        (None, 1),
    ]


def test_persisted_report_includes_all_fraud_types(spark, tmp_path):
    records = [
        record(f"t{n}", is_fraud=True, fraud_type=f"type {n}") for n in range(150)
    ]
    validate(spark, tmp_path, json.dumps(records))
    assert spark.read.parquet(f"{tmp_path}/reports/fraud_types").count() == 150
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/reports/report"), "verdict"
    ) == [("PASS",)]


def test_reads_hidden_files_and_skips_only_marker_files(spark, tmp_path):
    valid_names = [
        "plain.json",
        ".dot.json",
        "_late/deep/a.json",
        "day=1/_metadata.json",
        "_id=1/b.json",
    ]
    contents = {name: json.dumps([record(name)]) for name in valid_names}
    # The truncated files are synthetic.
    contents |= dict.fromkeys(
        ["_late.json", "_SUCCESS", "_temporary/0/part.json", ".x.crc"], "[{"
    )
    for name, content in contents.items():
        (tmp_path / "batches" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "batches" / name).write_text(content)
    assert collect_rows(validate(spark, tmp_path).report) == [
        (5, 5, 0, 0, 0, 0, 0, 0, 1, "FAIL")
    ]
    single_file_df = deliveries.read_batch_files(
        spark, f"{tmp_path}/batches/_late.json"
    )
    assert collect_rows(single_file_df, "file_name", "content") == [
        ("_late.json", "[{")
    ]


def test_parses_files_with_deeply_nested_or_long_extra_fields(spark, tmp_path):
    extras = ["[" * 3000 + "]" * 3000, "9" * 3000]
    records = (
        json.dumps(record(extra[0]))[:-1] + f', "extra": {extra}}}' for extra in extras
    )
    report = validate(spark, tmp_path, f"[{','.join(records)}]").report
    assert collect_rows(report, "transaction_count", "verdict") == [(2, "PASS")]


def test_counts_each_violation_type_per_record(spark, tmp_path):
    null_countries = {"country_code": None, "registered_country": None}
    first_batch = [
        record("a", customer_id="nobody"),
        record("a", customer_id="nobody", account_id="acc-00001"),
        record(None, is_fraud=True, fraud_type="GEO_ANOMALY", **null_countries),
    ]
    second_batch = [
        record("a", is_fraud=True, fraud_type="HIGH_VALUE", amount=999.99),
        {},
    ]
    contents = (
        json.dumps(first_batch),
        json.dumps(second_batch),
        json.dumps(first_batch)[:-1],
    )
    assert collect_rows(validate(spark, tmp_path, *contents).report) == [
        (5, 2, 3, 3, 2, 1, 1, 1, 1, "FAIL")
    ]


def test_quality_gate_accepts_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    masters = {
        name: make_df(spark, [record("any")], schema)
        for name, schema in schemas.MASTER_SCHEMAS.items()
    }
    contents = {
        "clean": json.dumps([record("a"), record("b")]),
        "empty": "[]",
        "repeats": json.dumps([record("a"), record("a")], indent=1),
        "wrong type": json.dumps([record("c"), record("d", is_online="yes")]),
    }
    files_df = make_df(spark, contents.items(), schemas.BATCH_FILES)
    assert collect_rows(
        batches.apply_quality_gate(files_df, masters, str(tmp_path))
    ) == [
        ("clean", 2, 0, "PASS"),
        ("empty", 0, 0, "PASS"),
        ("repeats", 2, 1, "FAIL"),
        ("wrong type", None, None, "UNREADABLE"),
    ]
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("accepted", "quarantine")
    )
    assert collect_rows(accepted_df) == [tuple(record(key).values()) for key in "ab"]
    assert (
        collect_rows(quarantined_df, "file_name", "content")
        == list(contents.items())[2:]
    )


def test_payment_export_writes_explicit_nulls_and_counts_labels(spark, tmp_path):
    labels = {"a": True, "b": False, "c": None}
    raw_df = make_raw_df(
        spark, *(make_raw_row(key, is_fraud=label) for key, label in labels.items())
    )
    for _ in range(2):
        counts = batches.export_payments(raw_df, str(tmp_path))
    assert counts == {"total_count": 3, "fraud_count": 1, "normal_count": 2}
    lines = sorted(
        line
        for path in list_data_files(tmp_path)
        for line in path.read_text().splitlines()
    )
    assert list(map(json.loads, lines)) == [
        record(k, is_fraud=v) for k, v in labels.items()
    ]
