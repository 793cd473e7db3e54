"""Test that streaming results are independent of batch boundaries, message order and restarts."""

import gzip
import json
import os
import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paywarden import schemas
from paywarden.operators.cleaning import clean, filter_complete_rows
from paywarden.plans import compaction, lake_jobs, merge
from paywarden.queries import streams
from paywarden.sources import lake
from paywarden.sources.catalog import CatalogTable
from paywarden.sources.folders import Folder
from paywarden.streaming import (
    alerts,
    ingestion,
    lake_updates,
    messages,
    scoring,
    tables,
    totals,
)
from paywarden.streaming.tables import LiveTable
from tests.builders import (
    NOON,
    after_noon,
    make_arrow_table,
    list_data_files,
    make_df,
    write_raw_file,
    payment,
    make_payments_df,
    make_raw_df,
    make_raw_row,
    record,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.snapshots import read_rows

JOBS = {
    ingestion.RawLanding: streams.STREAM_LAND_RAW_SQL,
    ingestion.ErrorRouting: streams.STREAM_ERROR_ROUTING_SQL,
    ingestion.DeliveryMonitor: streams.STREAM_DELIVERY_MONITOR_SQL,
    scoring.RuleScoring: streams.STREAM_SCORING_SQL,
    totals.BandWindows: streams.STREAM_BAND_WINDOWS_SQL,
    totals.CustomerState: streams.STREAM_CUSTOMER_STATE_SQL,
    alerts.VelocityAlerts: streams.STREAM_VELOCITY_ALERTS_SQL,
    alerts.GeoAlerts: streams.STREAM_GEO_ALERTS_SQL,
}


class Producer:
    """Writes messages to a folder stream, one Parquet file per call."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.stream = messages.FolderStream(spark, str(folder))
        folder.mkdir()

    def send(self, rows):
        file_name = f"{len(list_data_files(self.folder))}.parquet"
        pq.write_table(make_arrow_table(rows, schemas.MESSAGE), self.folder / file_name)
        return self.stream.follow()

    def send_records(self, records_by_seq: dict[int, dict]):
        return self.send(
            [
                (seq, "key", json.dumps(fields), NOON)
                for seq, fields in records_by_seq.items()
            ]
        )


@pytest.fixture
def producer(spark, tmp_path):
    return Producer(spark, tmp_path / "stream")


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last batch commits."""
    commits_dir = job_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in list_data_files(commits_dir))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def crash_before_marker(monkeypatch, run_job, position: int) -> None:
    """Run a job and inject a failure just before it writes its ``position``-th marker."""
    write_marker, attempts = Folder.write_marker, []

    def write_or_fail(folder, *args):
        attempts.append(folder)
        if len(attempts) == position:
            raise InterruptedError("stopped by the test")
        write_marker(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(Folder, "write_marker", write_or_fail)
        run_job()


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_job_matches_sql_with_out_of_order_batches_and_restarts(
    spark, awkward_dir, producer, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr(tables, "MERGED_RUNS", (2,))
    rows = read_rows(awkward_dir, "stream_records")
    for batch_rows in (rows[0::3], rows[1::3], [], rows[2::3]):
        result = job_class(spark, str(tmp_path / "job")).catch_up(
            producer.send(batch_rows)
        )
        if batch_rows == rows[1::3]:
            delete_last_commit(tmp_path / "job")
    assert_matches_sql(result, awkward_dir, JOBS[job_class])


@pytest.mark.parametrize("position", [1, 2, 3])
def test_crash_between_output_writes_does_not_double_count(
    spark, awkward_dir, producer, tmp_path, monkeypatch, position
):
    rows = read_rows(awkward_dir, "stream_records")
    job = totals.CustomerState(spark, str(tmp_path / "job"))
    rows_before_crash = collect_rows(job.catch_up(producer.send(rows[0::2])))
    crash_before_marker(
        monkeypatch, lambda: job.catch_up(producer.send(rows[1::2])), position
    )
    assert collect_rows(job.read()) == rows_before_crash
    ids = collect_rows(job.ledger.read(), "transaction_id")
    assert len(ids) == len(set(ids))
    result = job.catch_up(producer.stream.follow())
    assert_matches_sql(result, awkward_dir, streams.STREAM_CUSTOMER_STATE_SQL)


def test_duplicate_does_not_repeat_alert_and_earlier_message_retracts_alert(
    spark, producer, tmp_path
):
    high_risk = {
        "amount": 5000,
        "is_online": True,
        "country_code": "SG",
        "customer_risk_tier": "HIGH",
    }
    job = scoring.RuleScoring(spark, str(tmp_path / "job"))
    job.catch_up(
        producer.send_records(
            {10: record("a", **high_risk), 11: record("b", **high_risk)}
        )
    )
    job.catch_up(
        producer.send_records(
            {10: record("a", **high_risk), 12: record("a", **high_risk)}
        )
    )
    assert spark.read.parquet(str(tmp_path / "job/alerts")).count() == 2
    scored_df = job.catch_up(producer.send_records({1: record("b")}))
    assert collect_rows(scored_df, "transaction_id", "sequence_number") == [
        ("a", 10),
        ("b", 1),
    ]
    assert collect_rows(job.alerts.read(), "transaction_id") == [("a",)]


def at(transaction_id: str, minutes: float, **overrides) -> dict:
    """Build a record timestamped ``minutes`` after the midnight following ``NOON``."""
    timestamp = after_noon(hours=12, minutes=minutes).isoformat()
    return record(transaction_id, transaction_ts=timestamp, **overrides)


@pytest.mark.parametrize(
    ("job_class", "waiting", "decisive"),
    [
        (alerts.GeoAlerts, [at("abroad", 30, country_code="SG")], at("x", -30)),
        (alerts.VelocityAlerts, [at(f"t{n}", 3.9) for n in range(4)], at("x", -1)),
        (totals.CustomerState, [], at("x", 0)),
    ],
)
def test_late_payment_adds_output_row_and_retraction_removes_it(
    spark, producer, tmp_path, job_class, waiting, decisive
):
    job = job_class(spark, str(tmp_path / "job"))
    batches = [
        dict(enumerate(waiting, 10)),
        {50: decisive},
        {1: decisive | {"customer_id": "other"}},
    ]
    results = (job.catch_up(producer.send_records(batch)) for batch in batches)
    assert [df.filter("customer_id <> 'other'").count() for df in results] == [0, 1, 0]


def test_live_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    schema, rng, expected = "key int, value int", random.Random(0), {}
    table = LiveTable(Folder(spark, str(tmp_path)), schema, ["key"], snapshot_every=3)
    assert collect_rows(table.read()) == []
    for batch_id in range(8):
        upserts = dict.fromkeys(rng.sample(range(10), 3), batch_id)
        deleted_keys = rng.sample(range(10), 3)
        deletes_df = make_df(spark, [(key,) for key in deleted_keys], "key int")
        table.update(batch_id, make_df(spark, upserts.items(), schema), deletes_df)
        expected = {
            key: v for key, v in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_rows(table.read()) == sorted(expected.items())


def test_running_job_writes_gzip_lines_partitioned_by_utc_arrival_date(
    spark, producer, tmp_path
):
    job = ingestion.RawLanding(spark, str(tmp_path / "lake"))
    query = job.start(producer.stream.follow(), interval_seconds=1)
    try:
        for message in [
            (1, "k", "é \n", after_noon(hours=11.9)),
            (2, "k", "no end", after_noon(hours=12)),
        ]:
            producer.send([message])
            query.processAllAvailable()
    finally:
        query.stop()
    raw_dir = tmp_path / "lake" / "transactions"
    content_by_partition = {
        str(path.parent.relative_to(raw_dir)): gzip.decompress(
            path.read_bytes()
        ).decode()
        for path in list_data_files(raw_dir)
    }
    assert content_by_partition == {
        "year=2025/month=12/day=01": "é \n",
        "year=2025/month=12/day=02": "no end\n",
    }


def test_initially_empty_stream_discovers_files_in_new_subfolders(
    spark, producer, tmp_path
):
    stream_df = producer.stream.follow()
    Producer(spark, producer.folder / "hour=1").send([(1, "key", "text", NOON)])
    archived_df = ingestion.MessageArchive(spark, str(tmp_path / "archive")).catch_up(
        stream_df
    )
    assert collect_rows(archived_df) == [(1, "key", "text", NOON, 0)]


def test_new_file_is_ingested_regardless_of_modification_time(
    spark, producer, tmp_path
):
    archive = ingestion.MessageArchive(spark, str(tmp_path / "archive"))
    archive.catch_up(producer.send_records({1: record("a")}))
    stream_df = producer.send_records({2: record("restored")})
    os.utime(list_data_files(producer.folder)[-1], (1e9, 1e9))
    assert archive.catch_up(stream_df).count() == 2


def test_missing_raw_file_raises_unless_its_partition_is_excluded(
    spark, producer, tmp_path
):
    job = ingestion.RawLanding(spark, str(tmp_path / "lake"))
    target_path = str(tmp_path / "target")
    arrival_times = {"expired": NOON, "kept": after_noon(days=1)}
    job.catch_up(
        producer.send(
            [
                (1, "key", json.dumps(record(name)), ts)
                for name, ts in arrival_times.items()
            ]
        )
    )
    CatalogTable(spark, "expiry", "raw").register("raw", job.raw_path)
    batch_jobs = [
        partial(
            lake_jobs.raw_to_processed, spark, "clean", "expiry", "raw", target_path
        ),
        partial(compaction.compact_raw, spark, job.raw_path, f"{tmp_path}/compacted"),
    ]
    batch_jobs[0]()
    list_data_files(tmp_path / "lake")[0].unlink()
    for run in [*batch_jobs, lake.read_raw(spark, job.raw_path).collect]:
        with pytest.raises(Exception, match="does not exist"):
            run()
    assert lake.read_processed(spark, target_path).count() == 2
    for run in batch_jobs:
        run(first_day=arrival_times["kept"].date())
    for df in (
        lake.read_processed(spark, target_path),
        lake.read_raw(spark, f"{tmp_path}/compacted"),
    ):
        assert collect_rows(df, "transaction_id") == [("kept",)]


def test_landing_ingests_multi_buffer_backlog_in_first_batch(spark, producer, tmp_path):
    for _ in range(3):
        producer.send([(seq, "key", "x" * 511, NOON) for seq in range(15_000)])
    job = ingestion.RawLanding(spark, str(tmp_path / "lake"))
    query = job.start(producer.stream.follow())
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 60_000
        while not query.lastProgress:
            query.awaitTermination(0.1)
        assert (query.lastProgress.batchId, query.lastProgress.numInputRows) == (
            0,
            45_000,
        )
    finally:
        query.stop()
    sizes = [
        len(gzip.decompress(path.read_bytes()))
        for path in list_data_files(tmp_path / "lake")
    ]
    assert max(sizes) == 5 * 2**20 and sum(sizes) == 45_000 * 512


def test_only_standard_json_is_valid_regardless_of_depth_or_length(
    spark, producer, tmp_path
):
    extra_values = {
        "deep": "[" * 3000 + "]" * 3000,
        "long": "9" * 3000,
        "not standard": "NaN",
    }
    payloads = [
        json.dumps(record(name))[:-1] + f', "x": {x}}}'
        for name, x in extra_values.items()
    ]
    job = ingestion.RawLanding(spark, str(tmp_path / "lake"))
    job.catch_up(producer.send([(1, "key", payload, NOON) for payload in payloads]))
    cleaned_df = clean(lake.read_raw(spark, job.raw_path))
    for df in (messages.decode(producer.stream.read_all()), cleaned_df):
        assert collect_rows(df, "transaction_id") == [("deep",), ("long",)]


def test_recovery_moves_repairable_errors_to_valid_records_exactly_once(
    spark, producer, tmp_path, monkeypatch
):
    repairable = [
        {"amount": "-10.50"},
        {"is_online": "YES", "is_fraud": 0},
        {"is_fraud": "n"},
    ]
    unrepairable = [{"amount": a} for a in ("12,40", " 1", "1e3", "1.", "", True)]
    unrepairable += [
        {"is_online": "1"},
        {"is_online": 2},
        {"amount": "1", "is_fraud": "maybe"},
    ]
    invalid_records = {
        n: record(f"t{n}", **fields)
        for n, fields in enumerate(repairable + unrepairable)
    }
    job = ingestion.ErrorRouting(spark, str(tmp_path / "job"))
    job.catch_up(producer.send_records(invalid_records | {20: [1], 21: record("good")}))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_marker", None)
        job.recover()
    assert collect_rows(
        job.recover(), "sequence_number", "outcome", "amount", "is_online"
    ) == [
        (0, "recovered", -10.5, False),
        (1, "recovered", 10.0, True),
        (2, "recovered", 10.0, False),
        *((seq, "unrepairable", None, None) for seq in range(3, len(invalid_records))),
        (20, "unreadable", None, None),
    ]
    job.catch_up(producer.send_records({30: record("later", amount="7")}))
    assert collect_rows(job.recover()) == [
        (30, "recovered", *record("later", amount=7.0).values())
    ]
    assert job.recover().isEmpty()
    actual = collect_rows(job.read(), "sequence_number", "error_type")
    assert [seq for seq, error in actual if not error] == [0, 1, 2, 21, 30]
    assert len(actual) == len(invalid_records) + 3


def input_folders(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_batch_log_compaction_reduces_folders_read(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(tables, "MERGED_RUNS", (3, 9))
    log = tables.BatchLog(
        Folder(spark, str(tmp_path)), "id long, day long", partition_by
    )
    for batch_id in range(23):
        assert log.last_batch() == batch_id - 1
        if batch_id % 2:
            log.skip(batch_id)
        else:
            log.append(
                batch_id, make_df(spark, [(batch_id, batch_id // 9)], log.schema)
            )
    expected = [(batch_id, batch_id // 9, batch_id) for batch_id in range(0, 23, 2)]
    assert collect_rows(log.read(), "id", "day", "batch") == expected
    assert collect_rows(log.read(range(4, 19)), "id", "day", "batch") == expected[2:10]
    assert len(input_folders(log.read())) == 4


def test_late_duplicate_scans_log_only_from_first_batch_of_payment(
    spark, producer, tmp_path, monkeypatch
):
    job = totals.CustomerState(spark, f"{tmp_path}/job")
    original_read = tables.BatchLog.read
    start_batch_ids = []
    monkeypatch.setattr(tables, "MERGED_RUNS", (2, 4))
    for index in range(5):
        producer.send_records({10 + index: record(f"t{index}", amount=index)})
        os.utime(list_data_files(producer.folder)[-1], (1e9 + index, 1e9 + index))
    job.catch_up(producer.stream.follow(batch_bytes=1))

    def spy_read(log, batches=None, partitions=None):
        if log.folder.path.endswith("payments"):
            start_batch_ids.append(batches.start)
        return original_read(log, batches, partitions)

    monkeypatch.setattr(tables.BatchLog, "read", spy_read)
    state_df = job.catch_up(producer.send_records({1: record("t4", amount=-1)}))
    assert (
        collect_rows(state_df, "payment_count", "max_amount") == [(5, 3.0)]
        and min(start_batch_ids) == 4
    )


def test_batch_bytes_splits_backlog_into_batches(spark, producer, tmp_path):
    for seq in range(3):
        producer.send([(seq, "key", "four", NOON)])
    archive = ingestion.MessageArchive(spark, str(tmp_path / "archive"))
    archive.catch_up(producer.stream.follow(batch_bytes=1))
    assert collect_rows(archive.batch_sizes()) == [
        (batch_id, 1, 4, NOON, NOON) for batch_id in range(3)
    ]


def test_lake_pipeline_can_be_rerun_as_messages_arrive(
    spark, awkward_dir, producer, tmp_path
):
    rows = read_rows(awkward_dir, "stream_records")
    for batch_rows in (rows[0::2], rows[1::2], []):
        features_df = lake_updates.stream_to_features(
            producer.send(batch_rows), str(tmp_path / "lake")
        )
    expected_df = streams.stream_to_features(spark, awkward_dir)
    assert features_df.columns == schemas.FEATURES.names
    assert collect_rows(features_df, *expected_df.columns) == collect_rows(expected_df)
    landed_count = ingestion.RawLanding(spark, f"{tmp_path}/lake/raw").read().count()
    error_count = (
        ingestion.ErrorLanding(spark, f"{tmp_path}/lake/raw/errors").read().count()
    )
    assert error_count and landed_count + error_count == len(rows)


def test_incremental_cleaning_matches_batch_cleaning(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_rows(awkward_dir, "raw_transactions")
    raw_dir = tmp_path / "raw"
    job = lake_updates.ProcessedUpdates(spark, str(tmp_path / "processed"))

    def catch_up():
        return job.catch_up(lake_updates.follow_raw(spark, str(raw_dir)))

    write_raw_file(raw_dir, "09", "late", *rows[0::3])
    write_raw_file(raw_dir, "10", "alone", record("moves"))
    catch_up()
    delete_last_commit(tmp_path / "processed")
    write_raw_file(raw_dir, "01", "early", *rows[1::3], record("moves"))
    crash_before_marker(monkeypatch, catch_up, position=2)
    write_raw_file(raw_dir, "09", "again", *rows[2::3])
    result = catch_up()
    raw_df = lake.read_raw(spark, str(raw_dir))
    copy_counts_df = filter_complete_rows(raw_df).groupBy("transaction_id").count()
    assert collect_rows(result) == collect_rows(
        clean(raw_df).join(copy_counts_df, "transaction_id")
    )


def test_incremental_cleaning_updates_table_written_by_other_jobs(spark, tmp_path):
    lake.write_day_partitions(
        make_payments_df(spark, payment("a"), payment("b")), f"{tmp_path}/processed"
    )
    (tmp_path / "raw").mkdir()
    initially_empty_stream = lake_updates.follow_raw(spark, f"{tmp_path}/raw")
    write_raw_file(tmp_path / "raw", "02", "resend", record("b"))
    job = lake_updates.ProcessedUpdates(spark, f"{tmp_path}/processed")
    result = job.catch_up(initially_empty_stream)
    rows_before_merge = collect_rows(result, "transaction_id", "day", "copy_count")
    assert rows_before_merge == [("a", "01", 1), ("b", "01", 2)]
    for transaction_id in "ab":
        preferred_row = make_raw_row(transaction_id, amount=1.0)
        merge.merge_into_processed(
            make_raw_df(spark, preferred_row), f"{tmp_path}/processed"
        )
        assert (
            collect_rows(job.read(), "transaction_id", "day", "copy_count")
            == rows_before_merge
        )
    shutil.rmtree(tmp_path / "processed/_checkpoint")
    write_raw_file(tmp_path / "other", "02", "new", record("c"))
    assert (
        job.catch_up(lake_updates.follow_raw(spark, f"{tmp_path}/other")).count() == 3
    )


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_published_payload_decodes_to_source_row(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    expected = []
    for row in read_rows(data_dir, "processed_history"):
        timestamp = row["transaction_ts"] and row["transaction_ts"].isoformat(
            "T", "microseconds"
        )
        fields = {name: row[name] for name in schemas.PAYMENT_FIELDS} | {
            "transaction_ts": timestamp
        }
        expected.append(
            (row["transaction_id"], row["customer_id"], timestamp, json.dumps(fields))
        )
    published = collect_rows(streams.stream_publish(spark, data_dir))
    assert not any("\n" in payload for *_, payload in published)
    decoded = [
        (*other_values, json.dumps(json.loads(payload)))
        for *other_values, payload in published
    ]
    assert_same_rows(decoded, expected)


def test_published_messages_have_increasing_sequence_numbers_and_one_trailing_newline(
    spark, tmp_path
):
    stream = messages.open_stream(spark, str(tmp_path))
    for customer_id in ("first\n", "second"):
        stream.publish(make_payments_df(spark, payment("a", customer_id=customer_id)))
    published = collect_rows(stream.read_all())
    assert [key for _, key, _, _ in published] == ["first\n", "second"]
    assert all(
        payload.index("\n") == len(payload) - 1 for _, _, payload, _ in published
    )


def test_kafka_records_are_converted_to_messages(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = make_df(
        spark, [(b"c1", "é".encode(), 3, 0, NOON), (None, None, 0, 1, NOON)], schema
    )
    assert collect_rows(messages.from_kafka(kafka_df)) == [
        (3, "c1", "é", NOON),
        (65536, "", "", NOON),
    ]
    kafka_stream = messages.open_stream(spark, "kafka://a:9092,b:9092/payments")
    assert (kafka_stream.servers, kafka_stream.topic) == ("a:9092,b:9092", "payments")
