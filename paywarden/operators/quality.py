"""Six data quality checks: duplicate ids, three foreign keys and two label consistency rules."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.rows import added, explode_rows
from paywarden.functions.rules import GEO_ANOMALY, HIGH_VALUE
from paywarden.functions.times import arrival_date, date_partition_columns
from paywarden.operators.enrichment import MasterTables, lookup_master_columns
from paywarden.operators.frames import union_all
from paywarden.workspace import saved

# Inclusive minimum amount for a valid HIGH_VALUE label. The scoring flag requires a larger amount.
HIGH_VALUE_MIN_AMOUNT = 1000

VIOLATION_COUNT_COLUMNS = (
    "duplicate_ids",
    "invalid_customer_ids",
    "invalid_account_ids",
    "invalid_merchant_ids",
    "invalid_geo_anomaly",
    "invalid_high_value",
)


def _has_fraud_label(fraud_type: str) -> Column:
    return F.col("is_fraud") & (F.col("fraud_type") == fraud_type)


def violates_geo_label() -> Column:
    """Match geo-anomaly fraud in the registered country. Two null countries compare equal."""
    return _has_fraud_label(GEO_ANOMALY) & F.col("country_code").eqNullSafe(
        F.col("registered_country")
    )


def violates_high_value_label() -> Column:
    """Match high-value fraud below the minimum amount. A null amount is not a violation."""
    return _has_fraud_label(HIGH_VALUE) & (F.col("amount") < HIGH_VALUE_MIN_AMOUNT)


def find_label_violations(raw_df: DataFrame) -> DataFrame:
    """Return rows that violate either label rule, with the columns the rules check."""
    detail_columns = ("fraud_type", "amount", "country_code", "registered_country")
    violations_df = raw_df.filter(violates_geo_label() | violates_high_value_label())
    return violations_df.select(
        "transaction_id", *detail_columns, *schemas.ARRIVAL_DAY_COLUMNS
    )


def find_orphan_payments(
    payments_df: DataFrame, master_df: DataFrame, join_key: str
) -> DataFrame:
    """Return payments whose key is null or not in the master table. Ownership is not checked."""
    return payments_df.join(master_df.select(join_key), join_key, "left_anti").select(
        *payments_df.columns
    )


def find_orphan_keys(raw_df: DataFrame, masters: MasterTables) -> DataFrame:
    """Return one row per null or unmatched foreign key of each raw row, in a single pass."""
    checks, flagged_df = [], raw_df
    for entity, key in schemas.MASTER_KEYS.items():
        flagged_df = lookup_master_columns(
            flagged_df, masters[entity], key, known=f"in_{entity}", like=raw_df
        )
        checks.append(
            {
                "key_column": F.lit(key),
                "key_value": F.col(key),
                "known": F.col(f"in_{entity}"),
            }
        )
    checks_df = flagged_df.select(
        "transaction_id", explode_rows(*checks), *schemas.ARRIVAL_DAY_COLUMNS
    )
    return checks_df.filter(~F.col("known")).drop("known")


def union_master_keys(masters: MasterTables) -> DataFrame:
    """Union the keys of all three master tables as ``key_column`` and ``key_value``."""
    return union_all(
        masters[entity].select(
            F.lit(key).alias("key_column"), F.col(key).alias("key_value")
        )
        for entity, key in schemas.MASTER_KEYS.items()
    )


def count_transaction_ids(payments_df: DataFrame) -> DataFrame:
    """Return one row with ``transaction_count`` and exact ``unique_ids``. Null counts as one id."""
    id_counts_df = payments_df.groupBy("transaction_id").count()
    return id_counts_df.agg(
        F.zeroifnull(F.sum("count")).alias("transaction_count"),
        F.count("*").alias("unique_ids"),
    )


def duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate ids with their extra row count, version count and arrival date range."""
    versions_df = raw_df.groupBy(*schemas.PAYMENT_FIELDS).agg(
        F.count("*").alias("rows"),
        F.min(arrival_date()).alias("first_arrival"),
        F.max(arrival_date()).alias("last_arrival"),
    )
    return (
        versions_df.groupBy("transaction_id")
        .agg(
            (F.sum("rows") - 1).alias("extra_rows"),
            F.count("*").alias("versions"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("extra_rows") > 0)
    )


def label_count_aggregates() -> list[Column]:
    """Return the total, fraud and normal count aggregates. Unlabelled rows count as normal."""
    total_count = F.count("*")
    fraud_count = F.count_if("is_fraud")
    normal_count = total_count - fraud_count
    return [
        total_count.alias("total_count"),
        fraud_count.alias("fraud_count"),
        normal_count.alias("normal_count"),
    ]


def compute_fraud_distribution(payments_df: DataFrame) -> DataFrame:
    """Count fraud rows per ``fraud_type``, alongside the overall total, fraud and normal counts."""
    type_counts_df = saved(
        payments_df.groupBy("fraud_type").agg(*label_count_aggregates()), "fraud-types"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in type_counts_df.drop("fraud_type").columns
    )
    return (
        type_counts_df.filter(F.col("fraud_count") > 0)
        .withColumn("totals", type_counts_df.agg(F.struct(*sum_exprs)).scalar())
        .select("fraud_type", F.col("fraud_count").alias("type_count"), "totals.*")
    )


def _explode_check_keys(
    payments_df: DataFrame,
    group_column: str,
    is_payment: Column,
    **extra_checks: Column,
) -> DataFrame:
    """Explode each payment into the ``key_column`` and ``key_value`` pairs used by the checks.

    This lets all checks share one scan and one aggregation. Identical pairs are pre-aggregated
    before the shuffle, so a hot key costs one row per task and each distinct key is looked up once.
    """
    key_columns = ("transaction_id", *schemas.MASTER_KEYS.values())
    label_checks = {
        "geo_anomaly": violates_geo_label(),
        "high_value": violates_high_value_label(),
    }
    check_specs = [
        *((key, F.col(key), is_payment) for key in key_columns),
        ("fraud_type", F.col("fraud_type"), F.col("is_fraud")),
        *(
            (name, F.lit(""), condition)
            for name, condition in (label_checks | extra_checks).items()
        ),
    ]
    exploded_keys = explode_rows(
        *(
            {"key_column": F.lit(name), "key_value": value, "holds": condition}
            for name, value, condition in check_specs
        )
    )
    return payments_df.select(group_column, exploded_keys).filter("holds")


def _explode_file_check_keys(parsed_files_df: DataFrame) -> DataFrame:
    """Explode all records into check keys. An empty or unreadable file yields one marker row."""
    is_unreadable = F.col("unreadable")
    is_missing_record = F.isnull("record")
    records_df = (
        parsed_files_df.withColumn("unreadable", F.isnull("records"))
        .select("file_name", "unreadable", F.explode_outer("records").alias("record"))
        .select("*", "record.*")
    )
    return _explode_check_keys(
        records_df,
        "file_name",
        ~is_missing_record,
        unreadable=is_unreadable,
        empty=is_missing_record & ~is_unreadable,
    )


def _aggregate_check_counts(
    key_counts_df: DataFrame, masters: MasterTables, *group_columns: Column | str
) -> DataFrame:
    """Compute the check metrics per group from distinct check keys and their ``count``."""

    def is_key_column(name: str) -> Column:
        return F.col("key_column") == name

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    master_keys_df = union_master_keys(masters).withColumn("known", F.lit(True))
    return (
        key_counts_df.join(master_keys_df, ["key_column", "key_value"], "left")
        .groupBy(*group_columns)
        .agg(
            count_rows_where(is_key_column("customer_id")).alias("transaction_count"),
            F.count_if(is_key_column("transaction_id")).alias("unique_ids"),
            *(
                count_rows_where(is_key_column(key) & F.isnull("known")).alias(
                    f"invalid_{key}s"
                )
                for key in schemas.MASTER_KEYS.values()
            ),
            count_rows_where(is_key_column("geo_anomaly")).alias("invalid_geo_anomaly"),
            count_rows_where(is_key_column("high_value")).alias("invalid_high_value"),
            count_rows_where(is_key_column("unreadable")).alias("unreadable_files"),
            count_rows_where(is_key_column("fraud_type")).alias("fraud_count"),
        )
        .withColumn("duplicate_ids", F.col("transaction_count") - F.col("unique_ids"))
    )


def _total_violations() -> Column:
    return added(map(F.col, VIOLATION_COUNT_COLUMNS))


def _check_status(violation_count: Column) -> Column:
    return F.when(violation_count == 0, "PASS").otherwise("FAIL")


class ValidationResult(NamedTuple):
    """The result of validating a set of batch files together."""

    report: DataFrame
    """One row with record and id counts, six violation counts, unreadable files and the verdict."""
    fraud_types: DataFrame
    """Fraud record counts per ``fraud_type``. These do not affect the verdict."""


def validate_batches(
    parsed_files_df: DataFrame, masters: MasterTables
) -> ValidationResult:
    """Run the checks across the records of all files combined. Empty input is a PASS."""
    key_counts_df = (
        _explode_file_check_keys(parsed_files_df)
        .groupBy("key_column", "key_value")
        .count()
    )
    fraud_type = F.when(F.col("key_column") == "fraud_type", F.col("key_value"))
    check_counts_df = saved(
        _aggregate_check_counts(key_counts_df, masters, fraud_type.alias("fraud_type")),
        "check-counts",
    )
    report_columns = (
        "transaction_count",
        "unique_ids",
        *VIOLATION_COUNT_COLUMNS,
        "unreadable_files",
    )
    totals_df = check_counts_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in report_columns)
    )
    return ValidationResult(
        totals_df.withColumn(
            "verdict", _check_status(_total_violations() + F.col("unreadable_files"))
        ),
        check_counts_df.filter(F.col("fraud_count") > 0).select(
            "fraud_type", "fraud_count"
        ),
    )


def validate_per_file(parsed_files_df: DataFrame, masters: MasterTables) -> DataFrame:
    """Run the checks on each file independently and report PASS, FAIL or UNREADABLE."""
    key_counts_df = (
        _explode_file_check_keys(parsed_files_df)
        .groupBy("file_name", "key_column", "key_value")
        .count()
    )
    is_readable = F.col("unreadable_files") == 0
    return _aggregate_check_counts(key_counts_df, masters, "file_name").select(
        "file_name",
        F.when(is_readable, F.col("transaction_count")).alias("record_count"),
        F.when(is_readable, _total_violations()).alias("violation_count"),
        F.when(is_readable, _check_status(_total_violations()))
        .otherwise("UNREADABLE")
        .alias("verdict"),
    )


def validate_per_day(raw_df: DataFrame, masters: MasterTables) -> DataFrame:
    """Run the checks per arrival day. A duplicate is counted on the day it arrives."""
    check_keys_df = _explode_check_keys(
        raw_df.withColumn("arrived", arrival_date()), "arrived", F.lit(True)
    )
    # Deduplicate transaction ids across all days and attribute each to its first arrival day.
    grouping_date = F.when(F.col("key_column") != "transaction_id", F.col("arrived"))
    key_counts_df = check_keys_df.groupBy(
        "key_column", "key_value", grouping_date.alias("own_day")
    ).agg(F.count("*").alias("count"), F.min("arrived").alias("arrived"))
    return (
        _aggregate_check_counts(key_counts_df, masters, "arrived")
        .withColumns(
            {
                **date_partition_columns(F.col("arrived")),
                "verdict": _check_status(_total_violations()),
            }
        )
        .select(
            *schemas.ARRIVAL_DAY_COLUMNS,
            "transaction_count",
            *VIOLATION_COUNT_COLUMNS,
            "verdict",
        )
    )
