"""Jobs for upstream batch files: validation, quality gating, appending and export."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.operators import quality
from paywarden.operators.enrichment import MasterTables
from paywarden.sources import lake
from paywarden.sources.deliveries import (
    extract_batch_records,
    parse_batch_files,
    read_batch_files,
)
from paywarden.sources.folders import require_disjoint_paths
from paywarden.sources.master_csv import read_master_csv

log = logging.getLogger(__name__)


def validate_files(
    spark: SparkSession,
    batches_path: str,
    customers_path: str,
    accounts_path: str,
    merchants_path: str,
    report_path: str | None = None,
) -> quality.ValidationResult:
    """Validate JSON batch files against the keys in the master CSVs. A FAIL does not raise.

    If ``report_path`` is set, overwrite the ``report`` and ``fraud_types`` tables under it.
    """
    master_paths = {
        "customers": customers_path,
        "accounts": accounts_path,
        "merchants": merchants_path,
    }
    # Keys are never null, so treat an empty CSV key field as an empty string.
    masters = {
        entity: read_master_csv(spark, master_paths[entity], entity)
        .select(key)
        .fillna("")
        .distinct()
        for entity, key in schemas.MASTER_KEYS.items()
    }
    files = read_batch_files(spark, batches_path)
    result = quality.validate_batches(parse_batch_files(files), masters)
    if report_path is None:
        return result
    for source_path in (batches_path, *master_paths.values()):
        require_disjoint_paths(spark, source_path, report_path)
    tables = result._asdict().items()
    return result._make(
        lake.replace_table(df, f"{report_path}/{name}") for name, df in tables
    )


def apply_quality_gate(
    files: DataFrame, masters: MasterTables, target_path: str
) -> DataFrame:
    """Validate each batch file independently and return the per-file verdicts.

    Overwrites three tables under ``target_path``: ``verdicts``, ``accepted`` (the records of
    passing files) and ``quarantine`` (all other files, complete and unmodified).
    """

    def write_table(df: DataFrame, name: str) -> DataFrame:
        return lake.replace_table(df, f"{target_path}/{name}")

    verdicts = write_table(
        quality.validate_per_file(parse_batch_files(files), masters), "verdicts"
    )
    rejected = verdicts.filter(F.col("verdict") != "PASS").select(
        "file_name", "verdict"
    )
    write_table(
        extract_batch_records(files.join(rejected, "file_name", "left_anti")),
        "accepted",
    )
    write_table(files.join(rejected, "file_name"), "quarantine")
    return verdicts


def append_batches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union the sixteen payment fields of two batches by name, keeping duplicates."""
    return first.select(*schemas.PAYMENT_FIELDS).union(
        second.select(*schemas.PAYMENT_FIELDS)
    )


def export_payments(payments: DataFrame, target_path: str) -> dict[str, int]:
    """Overwrite a JSON Lines export and return its total, fraud and normal row counts."""
    observation = Observation()
    lake.write_json_export(
        payments.observe(observation, *quality.label_count_aggregates()), target_path
    )
    log.info("exported to %s: %s", target_path, observation.get)
    return observation.get
