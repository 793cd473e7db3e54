"""Upsert newly landed rows into the processed table.

A full rebuild would lose every payment whose raw files have expired, whereas a merge preserves
them. It appends files for new payments and rewrites only the day partitions with a replaced row.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden import schemas
from paywarden.operators.cleaning import (
    DETAIL_COLUMNS,
    TIME_COLUMNS,
    clean,
    filter_complete_rows,
    precedence_key,
)
from paywarden.operators.frames import bloom_prefilter, union_all
from paywarden.sources.partitioned_table import (
    REPLACED_IN,
    PartitionedTable,
    partition_path,
)
from paywarden.workspace import saved_with, get_shared_folder


def _read_match_candidates(
    table: PartitionedTable, incoming: DataFrame, arrival_days: list[str]
) -> DataFrame:
    """Read the stored rows that may share an ID with an incoming row, with their precedence keys.

    Duplicates are ranked by time and arrival day first. The detail columns only break ties, so
    they are read only from the partitions in which the incoming rows arrived.
    """
    stored = bloom_prefilter(table.read(), incoming, "transaction_id").select(
        "transaction_id",
        "copy_count",
        partition_path().alias(REPLACED_IN),
        precedence_key(TIME_COLUMNS).alias("stored_timing"),
        precedence_key(DETAIL_COLUMNS).alias("stored_details"),
    )
    may_tie = F.col(REPLACED_IN).isin(*arrival_days)
    return union_all(
        [stored.filter(may_tie), stored.filter(~may_tie).drop("stored_details")]
    )


def _supersedes_stored_row() -> Column:
    timing = precedence_key(TIME_COLUMNS)
    stored_timing = F.col("stored_timing")
    wins_tie = (timing == stored_timing) & (
        precedence_key(DETAIL_COLUMNS) < F.col("stored_details")
    )
    return (timing < stored_timing) | wins_tie


def _merge_action() -> Column:
    return F.when(F.isnull(REPLACED_IN), "inserted").otherwise("updated")


def merge_into_processed(raw: DataFrame, processed_path: str) -> DataFrame:
    """Upsert ``raw``, keeping the highest-precedence row per transaction ID across all days.

    The merge is idempotent and gives the same table however the input is batched. It therefore
    does not count duplicates; any existing ``copy_count`` is preserved.

    Returns:
        The changed rows, each with this run's ``merge_id`` and a ``merge_action`` of inserted or
        updated. Consume the result before the table is modified again.
    """
    spark = raw.sparkSession
    merge_id = uuid.uuid4().hex
    table = PartitionedTable(
        spark, processed_path, schemas.STORED_PROCESSED
    ).open_for_writing()
    with get_shared_folder(spark).scratch("merge") as scratch:
        # Materialize before cleaning, so that cleaning and the join share one shuffle by ID.
        incoming, days = saved_with(
            filter_complete_rows(raw), F.collect_set(partition_path()), "new", scratch
        )
        joined = clean(incoming).join(
            _read_match_candidates(table, incoming, days), "transaction_id", "left"
        )
        upserts = joined.filter(F.isnull(REPLACED_IN) | _supersedes_stored_row())
        table.upsert(
            upserts.withColumn("merge_id", F.lit(merge_id)), "transaction_id", merge_id
        )
    changes = table.read().filter(F.col("merge_id") == merge_id)
    return changes.withColumn("merge_action", _merge_action()).drop(REPLACED_IN)


def with_merge_actions(changes: DataFrame, processed_path: str) -> DataFrame:
    """Return the merged table with each row's ``merge_action``: inserted, updated or unchanged."""
    is_changed = F.col("merge_id").isin(
        [row[0] for row in changes.select("merge_id").take(1)]
    )
    action = (
        F.when(is_changed, _merge_action()).otherwise("unchanged").alias("merge_action")
    )
    table = PartitionedTable(
        changes.sparkSession, processed_path, schemas.STORED_PROCESSED
    )
    return table.read().select(*schemas.PROCESSED.names, action)
