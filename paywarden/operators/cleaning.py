"""Clean and deduplicate raw transactions, and report on the rejected rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.functions.rows import all_not_null, explode_rows, nulls_last_key
from paywarden.functions.times import arrival_date, parse_event_time
from paywarden.operators.frames import first_per_key
from paywarden.operators.skew import build_skewed_key_condition
from paywarden.session import get_shuffle_partitions

# A row with a null in any of these columns is not a valid payment.
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "amount")
RETENTION_DAYS = 30

# Deduplication keeps the row that sorts first by these columns. The ordering covers every column,
# so the result does not depend on row order or on how duplicates were split across batches.
TIME_COLUMNS = ("transaction_ts", *schemas.ARRIVAL_DAY_COLUMNS)
DETAIL_COLUMNS = tuple(
    name
    for name in schemas.PAYMENT_FIELDS
    if name not in ("transaction_id", *TIME_COLUMNS)
)
PRECEDENCE_COLUMNS = TIME_COLUMNS + DETAIL_COLUMNS


def precedence_key(columns: Sequence[str] = PRECEDENCE_COLUMNS) -> Column:
    """Build a nulls-last sort key over ``columns``; the duplicate with the smallest key is kept."""
    return nulls_last_key(map(F.col, columns))


def filter_complete_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null required column. Empty strings and negative amounts are kept."""
    return raw_df.filter(all_not_null(*REQUIRED_COLUMNS))


def with_parsed_time(raw_df: DataFrame) -> DataFrame:
    """Parse ``transaction_ts`` into a timestamp; unparseable values become null."""
    return raw_df.withColumn(
        "transaction_ts", parse_event_time(F.col("transaction_ts"))
    )


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Keep the first row per ``transaction_id`` by ``PRECEDENCE_COLUMNS``, across arrival days."""
    order_by = [F.asc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    return first_per_key(df, ["transaction_id"], order_by)


def clean(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete rows, parse timestamps and deduplicate transactions.

    Incomplete rows are dropped first so that an incomplete duplicate never replaces a complete one.
    """
    return deduplicate_transactions(with_parsed_time(filter_complete_rows(raw_df)))


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the feature table, unchanged, with a ``reason`` column.

    Duplicates are part of the output, so they cannot be dropped before the shuffle as in
    :func:`clean`. To handle skew, rows with a hot id are first ranked within salted buckets, and
    the top rows of those buckets are then ranked against each other. All other ids are resolved in
    the first pass, and their retained rows are left out of the second shuffle.
    """
    reason = F.col("reason")
    salt = F.col("_heat")
    is_skewed = F.col("_crowded")
    missing_reasons = [
        F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS
    ]
    order_by = [
        F.asc_nulls_last(name)
        for name in ("_time", *PRECEDENCE_COLUMNS[1:], "transaction_ts")
    ]
    final_reason = F.coalesce(reason, F.when(F.isnull("_time"), "unreadable_time"))

    def mark_duplicates(df: DataFrame, use_salt: Column) -> DataFrame:
        window = Window.partitionBy("transaction_id", reason, F.when(use_salt, salt))
        duplicate_reason = F.when(
            F.row_number().over(window.orderBy(*order_by)) > 1, "duplicate"
        )
        return df.withColumn("reason", F.coalesce(reason, duplicate_reason))

    # Hashing the partition id spreads even identical rows and, unlike rand(), is stable on retry.
    row_hash = F.xxhash64(F.spark_partition_id(), *schemas.RAW.names)
    df = raw_df.withColumns(
        {
            "reason": F.coalesce(*missing_reasons),
            "_time": parse_event_time(F.col("transaction_ts")),
            "_heat": row_hash % (4 * get_shuffle_partitions(raw_df.sparkSession)),
            "_crowded": build_skewed_key_condition(raw_df, ["transaction_id"]),
        }
    )
    df = mark_duplicates(df, reason.isNotNull() | is_skewed).filter(
        final_reason.isNotNull() | is_skewed
    )
    df = mark_duplicates(df, reason.isNotNull()).filter(final_reason.isNotNull())
    return df.select(*schemas.RAW.names, final_reason.alias("reason"))


def stage_counts(raw_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each pipeline ``stage``, from a single pass over four columns.

    raw = incomplete + duplicate + processed, and processed = unscorable + features.
    """
    payment_id = F.when(all_not_null(*REQUIRED_COLUMNS), F.col("transaction_id")).alias(
        "payment"
    )
    has_valid_time = parse_event_time(F.col("transaction_ts")).isNotNull()
    per_id_df = raw_df.groupBy(payment_id).agg(
        F.count("*").alias("rows"), F.bool_or(has_valid_time).alias("timed")
    )
    is_complete = F.isnotnull("payment")
    counts = {
        "raw": F.sum("rows"),
        "incomplete": F.sum(F.when(~is_complete, F.col("rows"))),
        "duplicate": F.sum(F.when(is_complete, F.col("rows") - 1)),
        "processed": F.count_if(is_complete),
        "unscorable": F.count_if(is_complete & ~F.col("timed")),
        "features": F.count_if(is_complete & F.col("timed")),
    }
    totals_df = per_id_df.agg(
        *(F.zeroifnull(count).alias(stage) for stage, count in counts.items())
    )
    return totals_df.select(
        explode_rows(
            *({"stage": F.lit(stage), "row_count": F.col(stage)} for stage in counts)
        )
    )


def filter_by_retention(
    raw_df: DataFrame, as_of: date | None = None, days: int = RETENTION_DAYS
) -> DataFrame:
    """Keep rows that arrived at most ``days`` days before ``as_of`` (default: the latest arrival).

    The filter uses only partition columns, so older partitions are pruned.
    """
    if as_of is None:
        as_of = raw_df.agg(F.max(arrival_date())).first()[0]
    return raw_df.filter(arrival_date() >= F.date_sub(F.lit(as_of).cast("date"), days))
