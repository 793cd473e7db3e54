"""The data lake's two core ETL jobs: raw to processed, and processed to features.

Both overwrite their target and never modify their source, so they are safe to rerun after a
failure. Row counts are collected as observed metrics in the same pass that writes the result.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywarden import schemas
from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.functions.times import arrival_date
from paywarden.operators import cleaning, scoring
from paywarden.operators.frames import union_all
from paywarden.plans.scoring_record import ScoringRecord, compute_partition_fingerprints
from paywarden.sources import lake
from paywarden.sources.catalog import CatalogTable
from paywarden.sources.folders import Folder, require_disjoint_paths
from paywarden.sources.partitioned_table import PartitionedTable, partition_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """A job's input and output schemas and row counts, written partitions and scored-row preview."""

    job_name: str
    source_schema: StructType
    source_rows: int
    target_schema: StructType
    target_rows: int
    days: frozenset[str]
    preview: tuple[Row, ...] = ()

    def __str__(self) -> str:
        return (
            f"{self.job_name} read {self.source_rows} rows of\n{self.source_schema.treeString()}"
            f"and wrote {self.target_rows} rows of\n{self.target_schema.treeString()}"
        )


def _write(
    job_name: str,
    source: DataFrame,
    result: DataFrame,
    target_path: str,
    read_metrics: Observation | None = None,
    keep_other_days: bool = False,
) -> JobReport:
    write_metrics = Observation()
    days = F.collect_set(partition_path()).alias("days")
    observed = result.observe(write_metrics, F.count("*").alias("rows"), days)
    lake.day_partition_writer(observed, keep_other_days).parquet(target_path)
    target_rows = write_metrics.get["rows"]
    days = frozenset(write_metrics.get["days"])
    # If the result is empty, Spark prunes the plan at runtime, including the source observation.
    source_rows = (
        read_metrics.get["rows"] if read_metrics and target_rows else source.count()
    )
    report = JobReport(
        job_name, source.schema, source_rows, result.schema, target_rows, days
    )
    log.info("%s", report)
    return report


def _run_job(
    job_name: str,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target_path: str,
) -> JobReport:
    read_metrics = Observation()
    result = transform(source.observe(read_metrics, F.count("*").alias("rows")))
    return _write(job_name, source, result, target_path, read_metrics)


def _resolve_catalog_source(
    spark: SparkSession, database: str, table: str, target_path: str
) -> CatalogTable:
    source = CatalogTable(spark, database, table)
    require_disjoint_paths(spark, source.location(), target_path)
    spark.catalog.refreshTable(source.name)
    return source


def write_processed(job_name: str, raw: DataFrame, target_path: str) -> JobReport:
    """Clean ``raw`` and overwrite the processed table with the result."""
    return _run_job(
        job_name,
        raw,
        lambda df: lake.repartition_by_day(cleaning.clean(df)),
        target_path,
    )


def write_features(
    job_name: str,
    processed: DataFrame,
    target_path: str,
    rules: RiskRules = DEFAULT_RULES,
    processed_path: str | None = None,
) -> JobReport:
    """Score ``processed``, overwrite the feature table and return a report with a preview.

    The source is already partitioned by day, so no shuffle is needed. If ``processed_path`` is
    given, its partition fingerprints are recorded so that a later refresh can skip unchanged days.
    """
    spark = processed.sparkSession
    source_fingerprints = (
        compute_partition_fingerprints(spark, processed_path) if processed_path else {}
    )
    report = _run_job(
        job_name, processed, lambda df: scoring.score(df, rules), target_path
    )
    scored_fingerprints = {
        day: source_fingerprints[day]
        for day in report.days & source_fingerprints.keys()
    }
    ScoringRecord(rules, scored_fingerprints).store(Folder(spark, target_path))
    view = scoring.select_feature_view(scoring.score(processed, rules))
    return replace(report, preview=tuple(view.take(scoring.PREVIEW_ROWS)))


def raw_to_processed(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    first_day: date | None = None,
) -> JobReport:
    """Clean a raw catalog table and write it as Parquet, with one complete row per transaction.

    A missing file raises an error unless it belongs to a day before ``first_day``.
    """
    raw = _resolve_catalog_source(spark, source_database, source_table, target_path)
    lake.require_landed_files(spark, raw.location(), first_day)
    return write_processed(job_name, lake.since(raw.read(), first_day), target_path)


def processed_to_features(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    rules: RiskRules = DEFAULT_RULES,
) -> JobReport:
    """Score a processed catalog table and write the result to the feature table."""
    processed = _resolve_catalog_source(
        spark, source_database, source_table, target_path
    )
    return write_features(
        job_name, processed.read(), target_path, rules, processed.location()
    )


def _rescore_partitions(
    job_name: str,
    processed_path: str,
    features: PartitionedTable,
    days: Collection[str],
    record: ScoringRecord,
) -> JobReport:
    """Overwrite the given day partitions of the feature table, clearing any with no payments left.

    The scoring record is committed last, so a retry after a failure finds the same days stale.
    """
    days_by_rules: dict[RiskRules, list[str]] = {record.rules: []}
    for day in days:
        days_by_rules.setdefault(record.rules_of(day), []).append(day)
    source = lake.read_processed(features.spark, processed_path).filter(
        partition_path().isin(*days)
    )
    scored = union_all(
        scoring.score(source.filter(partition_path().isin(rule_days)), rules)
        for rules, rule_days in days_by_rules.items()
    )
    report = _write(
        job_name, source, scored, features.folder.path, keep_other_days=True
    )
    features.replace_with_nothing(set(days) - report.days)
    record.store(features.folder)
    return report


def _open_feature_table(
    spark: SparkSession, processed_path: str, features_path: str
) -> PartitionedTable:
    require_disjoint_paths(spark, processed_path, features_path)
    return PartitionedTable(spark, features_path, schemas.FEATURES).open_for_writing()


def backfill_features(
    spark: SparkSession,
    processed_path: str,
    features_path: str,
    first_day: date,
    last_day: date,
    rules: RiskRules,
) -> JobReport:
    """Rescore an inclusive range of arrival days. Other partitions are not read or written.

    Backfilled days keep these rules across refreshes, until the whole table is rebuilt.
    """
    if first_day > last_day:
        raise ValueError(f"the range {first_day} to {last_day} is empty")
    features = _open_feature_table(spark, processed_path, features_path)
    record = ScoringRecord.load(features.folder)
    fingerprints = compute_partition_fingerprints(spark, processed_path)
    combined = union_all([lake.read_processed(spark, processed_path), features.read()])
    days = features.partitions_of(
        combined.filter(arrival_date().between(first_day, last_day))
    )
    record.backfilled |= dict.fromkeys(days, rules)
    record.fingerprints |= {
        day: fingerprints[day] for day in days & fingerprints.keys()
    }
    job_name = f"backfill of {first_day} to {last_day}"
    return _rescore_partitions(job_name, processed_path, features, days, record)


def refresh_features(
    spark: SparkSession,
    processed_path: str,
    features_path: str,
    rules: RiskRules | None = None,
) -> JobReport:
    """Incrementally rescore the days whose processed files changed, each with its existing rules.

    Passing ``rules`` replaces the table's default rules, which apply to all non-backfilled days.
    """
    features = _open_feature_table(spark, processed_path, features_path)
    old_record = ScoringRecord.load(features.folder)
    fingerprints = compute_partition_fingerprints(spark, processed_path)
    new_record = ScoringRecord(
        rules or old_record.rules, fingerprints, old_record.backfilled
    )
    stale_days = {
        day
        for day in fingerprints.keys() | old_record.fingerprints.keys()
        if fingerprints.get(day) != old_record.fingerprints.get(day)
        or new_record.rules_of(day) != old_record.rules_of(day)
    }
    return _rescore_partitions(
        "refresh", processed_path, features, stale_days, new_record
    )


def read_within_retention(
    spark: SparkSession,
    raw_path: str,
    as_of: date | None = None,
    days: int = cleaning.RETENTION_DAYS,
) -> DataFrame:
    """Read the raw rows within the retention period. Older partitions are not read or deleted.

    ``as_of`` defaults to the latest day that has files, determined from the file listing alone.
    """
    as_of = (
        as_of or lake.list_files(spark, raw_path).agg(F.max(arrival_date())).first()[0]
    )
    return cleaning.filter_by_retention(lake.read_raw(spark, raw_path), as_of, days)


def quarantine_rejected(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected raw rows, partitioned by reason."""
    return lake.replace_table(
        cleaning.get_rejected_rows(raw), quarantine_path, "reason"
    )
