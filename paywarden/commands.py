"""CLI commands. Each runs a job given a SparkSession and simple arguments such as paths."""

import inspect
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.models.scorecard import Scorecard
from paywarden.operators.scoring import filter_scorable_payments
from paywarden.plans import (
    batches,
    compaction,
    lake_jobs,
    master_data,
    summaries,
    training,
)
from paywarden.plans.erasure import erase_customers
from paywarden.plans.master_data import load_master_snapshots
from paywarden.plans.merge import merge_into_processed
from paywarden.plans.reporting import print_rows, print_table
from paywarden.queries import all_queries
from paywarden.sources import deliveries, lake
from paywarden.sources.catalog import CatalogTable
from paywarden.sources.folders import Folder, require_disjoint_paths
from paywarden.streaming import alerts, ingestion, lake_updates, scoring, totals
from paywarden.streaming.job import BUFFER_BYTES, INTERVAL_SECONDS, StreamJob
from paywarden.streaming.messages import open_stream

_STREAM_JOBS = {
    "archive": ingestion.MessageArchive,
    "route-errors": ingestion.ErrorRouting,
    "delivery-monitor": ingestion.DeliveryMonitor,
    "rule-scoring": scoring.RuleScoring,
    "band-windows": totals.BandWindows,
    "customer-state": totals.CustomerState,
    "velocity-alerts": alerts.VelocityAlerts,
    "geo-alerts": alerts.GeoAlerts,
}


def _run_stream(
    job: StreamJob, source: DataFrame, interval_seconds: int, once: bool
) -> None:
    job.start(source, None if once else interval_seconds).awaitTermination()


def register(
    spark: SparkSession,
    database: str,
    table: str,
    area: Literal["raw", "processed", "features"],
    path: str,
) -> None:
    """Register a lake directory as a catalog table, or refresh its date partitions."""
    CatalogTable(spark, database, table).register(area, path)


def clean(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    source_path: str | None = None,
    first_day: date | None = None,
) -> None:
    """Clean the raw table into the processed table, optionally starting at --first-day.

    With --source-path, that directory is first registered as the source table.
    """
    if source_path:
        register(spark, source_database, source_table, "raw", source_path)
    lake_jobs.raw_to_processed(
        spark, job_name, source_database, source_table, target_path, first_day
    )


def score(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    source_path: str | None = None,
    high_amount: float = DEFAULT_RULES.high_amount,
) -> None:
    """Score the processed table into the feature table.

    With --source-path, that directory is first registered as the source table.
    """
    if source_path:
        register(spark, source_database, source_table, "processed", source_path)
    report = lake_jobs.processed_to_features(
        spark,
        job_name,
        source_database,
        source_table,
        target_path,
        RiskRules(high_amount),
    )
    print_rows(f"{job_name} preview", report.preview)


def backfill(
    spark: SparkSession,
    processed_path: str,
    features_path: str,
    first_day: date,
    last_day: date,
    high_amount: float,
) -> None:
    """Rescore a range of arrival dates with a different amount threshold."""
    rules = RiskRules(high_amount)
    lake_jobs.backfill_features(
        spark, processed_path, features_path, first_day, last_day, rules
    )


def refresh(
    spark: SparkSession,
    processed_path: str,
    features_path: str,
    high_amount: float | None = None,
) -> None:
    """Rescore the arrival date partitions that have changed since they were last scored.

    With --high-amount, that threshold is applied to every partition that was not backfilled.
    """
    rules = None if high_amount is None else RiskRules(high_amount)
    lake_jobs.refresh_features(spark, processed_path, features_path, rules)


def merge(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    first_day: date | None = None,
) -> None:
    """Upsert raw rows into the processed table, optionally starting at --first-day."""
    changes = merge_into_processed(
        lake.read_raw(spark, raw_path, first_day), processed_path
    )
    print_table(f"changes to {processed_path}", changes.groupBy("merge_action").count())


def quarantine(
    spark: SparkSession, raw_path: str, target_path: str, first_day: date | None = None
) -> None:
    """Quarantine unscorable raw rows by rejection reason, optionally starting at --first-day."""
    require_disjoint_paths(spark, raw_path, target_path)
    rejected = lake_jobs.quarantine_rejected(
        lake.read_raw(spark, raw_path, first_day), target_path
    )
    print_table("rejected rows", rejected.groupBy("reason").count())


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    first_day: date | None = None,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> None:
    """Copy raw data into a few large files per day, optionally starting at --first-day."""
    compaction.compact_raw(spark, source_path, target_path, first_day, file_bytes)


def summarise(
    spark: SparkSession, raw_path: str, summary_path: str, first_day: date | None = None
) -> None:
    """Write daily customer sketches that remain available after the raw files expire."""
    require_disjoint_paths(spark, raw_path, summary_path)
    summaries.write_daily_customer_sketches(
        lake.read_raw(spark, raw_path, first_day), summary_path
    )


def screen_replays(
    spark: SparkSession,
    raw_path: str,
    filter_path: str,
    target_path: str,
    processed_path: str | None = None,
    first_day: date | None = None,
) -> None:
    """Flag raw ids that may already have been processed, optionally starting at --first-day.

    With --processed-path, the stored Bloom filter of processed ids is rebuilt first.
    """
    for source_path in filter(None, (raw_path, filter_path, processed_path)):
        require_disjoint_paths(spark, source_path, target_path)
    if processed_path:
        for source_path in (raw_path, processed_path):
            require_disjoint_paths(spark, source_path, filter_path)
        summaries.write_id_bloom_filter(
            lake.read_processed(spark, processed_path), filter_path
        )
    raw_df = lake.read_raw(spark, raw_path, first_day)
    lake.replace_table(summaries.screen_replays(raw_df, filter_path), target_path)


def validate(
    spark: SparkSession,
    batches_path: str,
    customers_path: str,
    accounts_path: str,
    merchants_path: str,
    report_path: str | None = None,
) -> None:
    """Validate JSON batch files against master data keys in CSV, and report PASS or FAIL.

    With --report-path, the report and the fraud counts per type are also written as tables.
    """
    master_paths = customers_path, accounts_path, merchants_path
    result = batches.validate_files(spark, batches_path, *master_paths, report_path)
    print_table(f"quality of {batches_path}", result.report)
    print_table(
        "fraud records per type",
        result.fraud_types.sort("fraud_count", ascending=False),
    )


def gate(
    spark: SparkSession, batches_path: str, masters_path: str, target_path: str
) -> None:
    """Accept batch files that pass the quality gate and quarantine the rest."""
    require_disjoint_paths(spark, batches_path, target_path)
    files = deliveries.read_batch_files(spark, batches_path)
    results = batches.apply_quality_gate(
        files, load_master_snapshots(spark, masters_path), target_path
    )
    print_table("files", results.groupBy("verdict").count())


def export_payments(
    spark: SparkSession,
    raw_path: str,
    batches_path: str,
    target_path: str,
    first_day: date | None = None,
) -> None:
    """Export raw rows (optionally starting at --first-day) and batch file records as JSON."""
    for source_path in (raw_path, batches_path):
        require_disjoint_paths(spark, source_path, target_path)
    batch_records = deliveries.extract_batch_records(
        deliveries.read_files(spark, batches_path)
    )
    combined_df = batches.append_batches(
        lake.read_raw(spark, raw_path, first_day), batch_records
    )
    batches.export_payments(combined_df, target_path)


def load_masters(spark: SparkSession, files_path: str, target_path: str) -> None:
    """Load master data CSV files, one directory per entity, into typed tables."""
    require_disjoint_paths(spark, files_path, target_path)
    master_data.load_masters(
        deliveries.read_master_files(spark, files_path), target_path
    )


def export_masters(spark: SparkSession, masters_path: str, target_path: str) -> None:
    """Export the customers, accounts and merchants tables as CSV."""
    require_disjoint_paths(spark, masters_path, target_path)
    master_data.export_masters(load_master_snapshots(spark, masters_path), target_path)


def update_customers(
    spark: SparkSession,
    files_path: str,
    table_path: str,
    masters_path: str | None = None,
    buckets: int | None = None,
) -> None:
    """Apply incoming CSV files to the stored customer table.

    With --masters-path, the customers at that path are first added to the table.
    """
    table = master_data.CustomerTable(spark, table_path, buckets)
    if masters_path:
        table.add(load_master_snapshots(spark, masters_path)["customers"])
    table.apply(deliveries.read_master_files(spark, files_path))


def erase(
    spark: SparkSession,
    ids_path: str,
    customers_path: str,
    accounts_path: str,
    raw_path: str,
    processed_path: str,
    features_path: str,
) -> None:
    """Erase the customers listed in text files, one id per line, and print an erasure report."""
    paths = {
        "customers": customers_path,
        "accounts": accounts_path,
        "raw_transactions": raw_path,
        "processed_history": processed_path,
        "features": features_path,
    }
    report = erase_customers(spark.read.text(ids_path).toDF("customer_id"), paths)
    print_table("erased and kept rows", report.orderBy(*report.columns))


def train(
    spark: SparkSession, processed_path: str, cutoff: datetime, run_path: str
) -> None:
    """Train the fraud model up to a cutoff such as 2025-11-01T00:00Z, and backtest on the rest."""
    processed_df = lake.read_processed(spark, processed_path)
    backtest = training.train_and_backtest(processed_df, cutoff, run_path)
    print_table(f"model and rules on the payments from {cutoff} on", backtest.quality)


def explain_alerts(
    spark: SparkSession,
    processed_path: str,
    model_path: str,
    target_path: str,
    first_day: date | None = None,
) -> None:
    """Write a saved model's alerts with their reasons, optionally starting at --first-day."""
    for source_path in (processed_path, model_path):
        require_disjoint_paths(spark, source_path, target_path)
    payments = filter_scorable_payments(
        lake.since(lake.read_processed(spark, processed_path), first_day)
    )
    lake.replace_table(
        Scorecard.load(spark, model_path).explain_alerts(payments), target_path
    )


def calibrate(spark: SparkSession, processed_path: str, tables_path: str) -> None:
    """Fit and save per-customer amount thresholds and a weight for each flag."""
    require_disjoint_paths(spark, processed_path, tables_path)
    training.calibrate(lake.read_processed(spark, processed_path), tables_path)


def score_calibrated(
    spark: SparkSession, processed_path: str, tables_path: str, target_path: str
) -> None:
    """Score payments with the saved thresholds and weights, alongside their rule-based score."""
    for source_path in (processed_path, tables_path):
        require_disjoint_paths(spark, source_path, target_path)
    scores = training.score_calibrated(
        lake.read_processed(spark, processed_path), tables_path
    )
    lake.replace_table(scores, target_path)


def publish(spark: SparkSession, source_table: str, sink: str) -> None:
    """Publish a processed table (catalog name or path) to a directory or kafka://servers/topic."""
    is_path = "/" in source_table
    payments = (
        lake.read_processed(spark, source_table)
        if is_path
        else spark.table(source_table)
    )
    open_stream(spark, sink).publish(payments)


def land(
    spark: SparkSession,
    source: str,
    target_path: str,
    interval_seconds: int = INTERVAL_SECONDS,
    buffer_bytes: int = BUFFER_BYTES,
    once: bool = False,
) -> None:
    """Ingest a stream (a directory or kafka://servers/topic) into the raw layer."""
    job = ingestion.RawLanding(spark, target_path, buffer_bytes)
    _run_stream(job, open_stream(spark, source).follow(), interval_seconds, once)


def stream(
    spark: SparkSession,
    job: Literal[*_STREAM_JOBS],
    source: str,
    target_path: str,
    interval_seconds: int = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Run a streaming job; with --once, stop after processing all available data."""
    messages = open_stream(spark, source).follow()
    _run_stream(_STREAM_JOBS[job](spark, target_path), messages, interval_seconds, once)


def recover_errors(spark: SparkSession, target_path: str) -> None:
    """Repair wrongly typed values in the error area of the route-errors job at --target-path."""
    job = ingestion.ErrorRouting(spark, Folder(spark, target_path).existing().path)
    print_table("new errors", job.recover().groupBy("outcome").count())


def stream_checks(
    spark: SparkSession,
    source: str,
    masters_path: str,
    target_path: str,
    interval_seconds: int = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Validate and enrich streaming records using the master tables."""
    job = ingestion.ReferenceChecks(
        spark, target_path, load_master_snapshots(spark, masters_path)
    )
    _run_stream(job, open_stream(spark, source).follow(), interval_seconds, once)


def stream_model(
    spark: SparkSession,
    source: str,
    model_path: str,
    target_path: str,
    interval_seconds: int = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Score streaming payments with a saved fraud model."""
    job = scoring.ModelScoring(spark, target_path, model_path)
    _run_stream(job, open_stream(spark, source).follow(), interval_seconds, once)


def follow_raw(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    interval_seconds: int = 15 * INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Incrementally update the processed table as new raw files arrive."""
    require_disjoint_paths(spark, raw_path, processed_path)
    job = lake_updates.ProcessedUpdates(spark, processed_path)
    _run_stream(job, lake_updates.follow_raw(spark, raw_path), interval_seconds, once)


def run_lake(
    spark: SparkSession, source: str, lake_path: str, first_day: date | None = None
) -> None:
    """Ingest available messages, then clean and score raw data, optionally from --first-day on."""
    messages = open_stream(spark, source).follow()
    lake_updates.stream_to_features(messages, lake_path, first_day=first_day)


def query(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    target_path: str | None = None,
) -> None:
    """Run a predefined query on a snapshot or a lake; without --name, list the available queries.

    With --target-path, the result is written as Parquet; otherwise its first rows are printed.
    """
    queries = all_queries()
    if name is None:
        for query_name, query_func in queries.items():
            print(f"{query_name:30}{inspect.getdoc(query_func)}")
    elif name not in queries:
        raise SystemExit(f"there is no query named {name}")
    elif target_path:
        require_disjoint_paths(spark, data_dir, target_path)
        lake.replace_table(queries[name](spark, data_dir), target_path)
    else:
        queries[name](spark, data_dir).show(truncate=False)


COMMANDS = (
    publish,
    land,
    register,
    clean,
    score,
    run_lake,
    merge,
    follow_raw,
    refresh,
    backfill,
    quarantine,
    compact,
    summarise,
    screen_replays,
    validate,
    gate,
    export_payments,
    load_masters,
    export_masters,
    update_customers,
    erase,
    train,
    explain_alerts,
    calibrate,
    score_calibrated,
    stream,
    recover_errors,
    stream_checks,
    stream_model,
    query,
)
