"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

See Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress: A Notion of Fairness in Resource
Allocation" (1996). The stream is a sequence of slots, each holding one block of documents. Block j
of a source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Earliest-deadline-first scheduling of the released blocks meets all deadlines, so after any number
of slots every source is less than one block away from its target share.

The schedule repeats with a bounded period. Only one period is computed on the driver; Spark ranks
each source's documents and joins them to that schedule.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden.operators.frames import join_group_summary
from paywarden.session import get_shuffle_partitions

# Weights are rounded to multiples of 1 / RESOLUTION, keeping percentages and small fractions exact.
RESOLUTION = 100_800
MOST_SOURCES = 10_000
_BUCKETS_PER_TASK = 8

Source = str | None


def count_rows_by_source(docs: DataFrame) -> dict[Source, int]:
    """Return the row count for each ``source``, sorted by name with null first."""
    row_counts = dict(
        docs.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MOST_SOURCES + 1)
        .collect()
    )
    if len(row_counts) > MOST_SOURCES:
        raise ValueError(
            f"there are more than {MOST_SOURCES} sources; group the small ones"
        )
    return row_counts


def compute_temperature_weights(
    row_counts: Mapping[Source, int], temperature: float = 2.0, max_epochs: float = 4.0
) -> dict[Source, float]:
    """Return temperature sampling weights, capped at ``max_epochs`` passes over any source."""
    max_size = max(row_counts.values(), default=0)
    return {
        source: size * min((max_size / size) ** (1 - 1 / temperature), max_epochs)
        for source, size in row_counts.items()
    }


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Round the weights and reduce them to the smallest integers with the same ratios."""
    total = sum(weights)
    scaled_weights = [max(1, round(RESOLUTION * weight / total)) for weight in weights]
    divisor = math.gcd(*scaled_weights)
    return [weight // divisor for weight in scaled_weights]


def build_pfair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Ties go to the earlier source."""
    period = sum(shares)
    releases = defaultdict(list)
    for source, share in enumerate(shares):
        for block in range(share):
            deadline = math.ceil((block + 1) * period / share)
            releases[block * period // share].append((deadline, source))
    ready_queue: list[tuple[int, int]] = []
    slots: list[list[int]] = [[] for _ in shares]
    for slot in range(period):
        for released_block in releases.pop(slot, ()):
            heapq.heappush(ready_queue, released_block)
        slots[heapq.heappop(ready_queue)[1]].append(slot)
    return slots


def _compute_quotas(
    row_counts: Sequence[int],
    slots: Sequence[Sequence[int]],
    block_size: int,
    length: int | None,
) -> list[int]:
    """Return the number of documents each source contributes to a stream of ``length`` slots."""
    period = sum(map(len, slots))
    blocks_per_epoch = [math.ceil(size / block_size) for size in row_counts]
    if length is None:
        last_blocks = (
            divmod(blocks - 1, len(offsets))
            for blocks, offsets in zip(blocks_per_epoch, slots)
        )
        length = max(
            (
                n * period + offsets[i] + 1
                for (n, i), offsets in zip(last_blocks, slots)
            ),
            default=0,
        )
    allocated = (
        length // period * len(offsets) + sum(s < length % period for s in offsets)
        for offsets in slots
    )
    # Do not start a new epoch just to pad a source's last block.
    return [
        size if n == epoch_blocks else n * block_size
        for size, epoch_blocks, n in zip(row_counts, blocks_per_epoch, allocated)
    ]


def _create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a broadcast lookup table from a bounded number of sources, buckets or slots."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return F.broadcast(spark.createDataFrame(table))


def _with_source_rank(rows: DataFrame, total: int) -> DataFrame:
    """Add each row's zero-based ``rank`` within its source, ordered by the ``draw`` hash.

    The hashes are uniform, so equal-width ranges split a source of any size into buckets small
    enough for one task to sort. There are a few buckets per task, plus one per source.
    """
    rows_per_bucket = (
        total // (_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)) + 1
    )
    normalised_hash = F.shiftrightunsigned("draw", 12) / 2**52
    rows = rows.withColumn(
        "bucket", F.floor(normalised_hash * F.ceil(F.col("size") / rows_per_bucket))
    )
    bucket_offsets, running_counts = [], Counter()
    for stream, bucket, count in sorted(
        rows.groupBy("stream", "bucket").count().collect()
    ):
        bucket_offsets.append((stream, bucket, running_counts[stream]))
        running_counts[stream] += count
    offsets_df = _create_broadcast_table(
        rows.sparkSession, bucket_offsets, "stream long, bucket long, start long"
    )
    bucket_window = Window.partitionBy("stream", "bucket").orderBy(
        normalised_hash, "draw"
    )
    rank = F.col("start") + F.row_number().over(bucket_window) - 1
    return rows.join(offsets_df, ["stream", "bucket"]).withColumn("rank", rank)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    *,
    block_size: int = 16,
    slots: int | None = None,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Build a training stream with one row, and its position, per use of a row of ``docs``.

    By default the stream ends as soon as every source has completed one epoch. No document is
    then omitted, and a source that is exhausted earlier starts another ``epoch``. These columns
    are added, replacing any with the same names: ``epoch``; the source's ``block`` with its
    ``release`` and ``deadline``; the assigned ``slot``; ``position``, the stream's sort key; and
    the source's rounded ``target_weight``.

    A null ``source`` is treated like any other. Duplicate rows and rows with null keys each get
    their own positions. Empty input produces an empty stream.

    Args:
        weights: each source's relative share of the blocks; defaults to
            :func:`compute_temperature_weights`. Sources without a positive weight are excluded,
            and the weight of a source with no rows is redistributed among the others.
        block_size: the number of documents per slot. Only a source's last block can have fewer.
        slots: a fixed length for the stream, which may then use only part of a source.
        keys: the columns that identify a row. Hashed with ``seed`` to order each source's rows.
    """
    if block_size < 1 or (slots or 0) < 0:
        raise ValueError("block_size must be at least 1, and slots not negative")
    row_counts = count_rows_by_source(docs)
    weights = compute_temperature_weights(row_counts) if weights is None else weights
    row_counts = {
        source: size
        for source, size in row_counts.items()
        if weights.get(source, 0) > 0
    }
    shares = _to_integer_shares([weights[source] for source in row_counts])
    schedule = build_pfair_schedule(shares)
    period = max(sum(shares), 1)
    quotas = _compute_quotas(list(row_counts.values()), schedule, block_size, slots)
    sources_df = _create_broadcast_table(
        docs.sparkSession,
        zip(row_counts, range(len(row_counts)), row_counts.values(), shares, quotas),
        "source string, stream long, size long, share long, quota long",
    )
    schedule_df = _create_broadcast_table(
        docs.sparkSession,
        (
            (stream, *entry)
            for stream, offsets in enumerate(schedule)
            for entry in enumerate(offsets)
        ),
        "stream long, turn long, offset long",
    )
    sort_hash = F.xxhash64(*keys, F.lit(seed)).alias("draw")
    hashed_df = docs.select(F.struct("*").alias("row"), "source", sort_hash)
    joined_df = join_group_summary(hashed_df, sources_df, ["source"], "inner")
    rank, size, share, block = map(F.col, ("rank", "size", "share", "block"))
    source_position = F.col("epoch") * size + rank
    slot = F.expr("block div share") * period + F.col("offset")
    new_columns = {
        "epoch": F.col("epoch"),
        "block": block,
        "release": F.expr(f"block * {period} div share"),
        "deadline": F.expr(f"((block + 1) * {period} + share - 1) div share"),
        "slot": slot,
        "position": slot * block_size + source_position % block_size,
        "target_weight": share / period,
    }
    return (
        _with_source_rank(joined_df, sum(row_counts.values()))
        .where(rank < F.col("quota"))
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0L, (quota - 1 - rank) div size)"))
        )
        .withColumn("block", F.floor(source_position / block_size))
        .withColumn("turn", block % share)
        .join(schedule_df, ["stream", "turn"])
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in new_columns
            ),
            *(column.alias(name) for name, column in new_columns.items()),
        )
    )
