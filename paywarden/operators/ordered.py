"""Skew-tolerant running aggregates over groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task, which does not scale once a single
customer or currency holds a large share of the table. :class:`SlicedWindow` computes the same
results using a parallel prefix scan:

1. Sampling picks boundaries in the sort order that split each skewed group into slices. Every
   other group is a single slice.
2. A regular window runs within each slice. This is the only shuffle of the rows. A larger table
   gets more slices and more tasks, so the sort size per task does not grow with the table.
3. Each slice of a split group is reduced to one row of partial aggregates, and the prefix
   aggregate of the preceding slices is merged into the slice's rows. There are only a few
   aggregate rows per task, so they are broadcast.

Rows that tie with a boundary form their own slice. They all get the same result, computed from the
partial aggregates alone, so any number of them can be spread across tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paywarden.functions.rows import evaluate_once, to_flag, is_true
from paywarden.operators.frames import join_group_summary, broadcast_if_small, union_all
from paywarden.operators.measures import MaxMeasure, Measure, AggregateScope, SumMeasure
from paywarden.operators.skew import SAMPLES_PER_SLICE, load_sample
from paywarden.session import get_shuffle_partitions
from paywarden.workspace import saved_with

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
# A task buffers its rows once per sort order, at a few hundred bytes per row.
_ROWS_PER_TASK = 2**16


def _estimate_partition_count(spark: SparkSession, rows: int) -> int | None:
    """Return a partition count for ``rows`` rows in full task waves, or None if one wave suffices.

    Adaptive query execution coalesces partitions down to one per slot based on their compressed
    size, which is far below the memory needed to sort them. It respects an explicit count.
    """
    task_slots = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_waves = math.ceil(rows / (task_slots * _ROWS_PER_TASK))
    return num_waves * task_slots if num_waves > 1 else None


def _make_window_scope(frame: WindowSpec) -> AggregateScope:
    return lambda aggregate: aggregate.over(frame)


def _is_boundary_slice() -> Column:
    """Check for a slice of rows on a boundary. These have odd IDs; all others have even IDs."""
    return F.col("_slice") % 2 == 1


class _OutputColumn(NamedTuple):
    """A column added by :meth:`SlicedWindow.apply`; ``extent`` names the argument defining it."""

    name: str
    measure: Measure
    extent: str

    def _value(self) -> Column:
        return F.when(F.col(f"_counts_{self.measure.lag}"), self.measure.value)

    def inside_slice(self, rows: WindowSpec) -> Column:
        frame = {
            "through": rows.rangeBetween(_START, -self.measure.lag),
            "before": rows.rowsBetween(_START, -1),
            "overall": rows.rowsBetween(_START, _END),
        }[self.extent]
        return self.measure.of_rows(self._value(), _make_window_scope(frame))

    def of_whole_slice(self) -> Column:
        return self.measure.of_rows(self._value(), lambda aggregate: aggregate).alias(
            self.name
        )

    def from_summaries(self, cross_slice_window: WindowSpec) -> Column:
        def aggregate_up_to(frame_end: int) -> Column:
            frame = cross_slice_window.rangeBetween(_START, frame_end)
            return self.measure.of_slices(F.col(self.name), _make_window_scope(frame))

        prefix_agg = aggregate_up_to(_END if self.extent == "overall" else -1)
        if self.extent == "through":
            prefix_agg = F.when(_is_boundary_slice(), aggregate_up_to(0)).otherwise(
                prefix_agg
            )
        return prefix_agg.alias(f"_carried_{self.name}")

    def merged(self) -> Column:
        prefix_agg = F.col(f"_carried_{self.name}")
        local_agg = F.col(self.name)
        if self.extent == "overall":
            return F.coalesce(prefix_agg, local_agg)
        return F.when(_is_boundary_slice(), prefix_agg).otherwise(
            self.measure.merge(prefix_agg, local_agg)
        )


class SlicedWindow:
    """A skew-tolerant window partitioned by ``keys`` (null-safe) and sorted ascending by ``order``.

    ``like`` is sampled to choose the slice boundaries. It is usually the DataFrame that the window
    will run over, but for an aggregate its cheaper input works too. ``is_cut`` is a predicate on
    the keys that is true for groups split into several slices. If the caller adds rows to those
    groups, ``weight`` is the maximum number of rows that each original row expands to, and the
    slices are made smaller by that factor.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame,
        weight: int = 1,
    ) -> None:
        self.keys = tuple(keys)
        self.order = tuple(order)
        self._slice_key = ("_hash", *keys, "_slice")
        self._position = F.struct(*order) if len(order) > 1 else F.col(order[0])
        group_window = Window.partitionBy("_hash").orderBy(*order)
        group_sample_count = F.count("*").over(group_window.rowsBetween(_START, _END))
        step = max(SAMPLES_PER_SLICE // weight, 1)
        # There are only a few boundaries per task. Collecting them here ensures that every branch
        # of the plan, and every retried task, uses the same boundaries.
        with load_sample(like, keys, *order, rows_per_task=_ROWS_PER_TASK) as (
            sample_df,
            row_count,
        ):
            boundaries = (
                sample_df.withColumns(
                    {
                        "_place": F.row_number().over(group_window),
                        "_sampled": group_sample_count,
                    }
                )
                .filter(
                    (F.col("_sampled") >= SAMPLES_PER_SLICE)
                    & (F.col("_place") % step == 0)
                )
                .groupBy("_hash")
                .agg(F.sort_array(F.collect_set(self._position)).alias("_cuts"))
                .toArrow()
            )
        self._tasks = _estimate_partition_count(like.sparkSession, row_count)
        self.is_cut = F.xxhash64(*keys).isin(boundaries["_hash"].to_pylist())
        self._cuts = (
            like.sparkSession.createDataFrame(boundaries)
            if boundaries.num_rows
            else None
        )
        self._most_cuts = max(map(len, boundaries["_cuts"]), default=0)

    def apply(
        self,
        rows: DataFrame,
        *,
        through: Mapping[str, Measure] | None = None,
        before: Mapping[str, Measure] | None = None,
        overall: Mapping[str, Measure] | None = None,
        origin: DataFrame | None = None,
        also: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add one new column per named measure.

        Args:
            through: measures over the group's rows up to and including the current row and its ties.
            before: measures over the rows preceding the current row. The order must have no ties.
            overall: measures over the whole group.
            origin: a cheaper DataFrame containing every row that has a value to aggregate. If
                given, the per-slice partial aggregates are computed from it.
            also: a transform that adds extra columns using :meth:`within_slice` windows, reusing
                the same shuffle.
        """
        measures_by_extent = {"through": through, "before": before, "overall": overall}
        outputs = [
            _OutputColumn(name, measure, extent)
            for extent, measures in measures_by_extent.items()
            for name, measure in (measures or {}).items()
        ]
        lags = sorted({0, *(output.measure.lag for output in outputs)})
        local_aggs = {
            output.name: output.inside_slice(self.within_slice(*output.measure.within))
            for output in outputs
        }
        sliced_df = self._in_slices(rows, lags, "left")
        # Use one partition key: Spark drops constants from a window's keys and would shuffle again.
        salt = F.when(_is_boundary_slice(), F.spark_partition_id())
        partition_key = F.col("_part")
        sliced_df = sliced_df.withColumn("_part", F.xxhash64("_hash", "_slice", salt))
        # Repartition up front, or each window over a subset of a slice would get its own shuffle.
        result_df = (
            sliced_df.repartition(self._tasks, partition_key)
            if self._tasks
            else sliced_df.repartition(partition_key)
        )
        # Add the extra columns first so that the measures can reuse their last sort.
        result_df = (also(result_df) if also else result_df).withColumns(local_aggs)
        output_columns = [
            *rows.columns,
            *(name for name in result_df.columns if name not in sliced_df.columns),
        ]
        if self._cuts is not None:
            result_df = result_df.filter("_counts_0")
            split_groups_df = self._in_slices(
                rows if origin is None else origin, lags, "inner"
            )
            result_df = self._with_carried(
                result_df, split_groups_df, outputs, sparse=origin is not None
            )
            result_df = result_df.withColumns(
                {output.name: output.merged() for output in outputs}
            )
        return result_df.select(*output_columns)

    def within_slice(self, *columns: str) -> WindowSpec:
        """Return a window partitioned by slice and ``columns``. An unsplit group is one slice."""
        # The hash comes first because Spark sorts on an eight-byte prefix, which string keys share.
        return Window.partitionBy("_part", *self._slice_key, *columns).orderBy(
            *self.order
        )

    def _with_carried(
        self,
        rows: DataFrame,
        split_groups_df: DataFrame,
        outputs: Sequence[_OutputColumn],
        sparse: bool,
    ) -> DataFrame:
        """Join each row of a split group to the prefix aggregates of the preceding slices."""
        subgroup_keys = list(
            dict.fromkeys(name for output in outputs for name in output.measure.within)
        )
        join_keys = [*self._slice_key, *subgroup_keys]
        partial_aggs_df = split_groups_df.groupBy(*join_keys).agg(
            *(output.of_whole_slice() for output in outputs)
        )
        if sparse:
            # A slice with no rows to aggregate still needs a prefix aggregate.
            groups = split_groups_df.groupBy("_hash", *self.keys, *subgroup_keys)
            slice_ids = F.explode(F.sequence(F.lit(0), 2 * F.col("_size")))
            all_slices_df = groups.agg(
                F.max(F.size("_cuts")).alias("_size")
            ).withColumn("_slice", slice_ids)
            partial_aggs_df = join_group_summary(
                all_slices_df, partial_aggs_df, join_keys
            )

        def build_cross_slice_window(output: _OutputColumn) -> WindowSpec:
            return Window.partitionBy(*self.keys, *output.measure.within).orderBy(
                "_slice"
            )

        prefix_aggs_df = partial_aggs_df.select(
            *join_keys,
            *(
                output.from_summaries(build_cross_slice_window(output))
                for output in outputs
            ),
        )
        if not subgroup_keys:
            return join_group_summary(rows, F.broadcast(prefix_aggs_df), join_keys)
        prefix_aggs_df, row_count = saved_with(
            prefix_aggs_df, F.count("*"), "slice-summaries"
        )
        return join_group_summary(
            rows, broadcast_if_small(prefix_aggs_df, row_count), join_keys
        )

    def _in_slices(self, rows: DataFrame, lags: Sequence[int], how: str) -> DataFrame:
        """Assign each row to its ``_slice`` and replicate it to any other slice a lag shifts it to.

        ``_counts_<lag>`` is true if the row starts contributing in this slice for that lag.
        """
        default_flags = {f"_counts_{lag}": F.lit(True) for lag in lags}
        rows = rows.withColumns(
            {"_hash": F.xxhash64(*self.keys), "_slice": F.lit(0), **default_flags}
        )
        if self._cuts is None:
            return rows
        rows = rows.join(F.broadcast(self._cuts), "_hash", how)
        if len(lags) == 1:
            return self._located(rows, self._position)
        row_lags = F.when(F.isnull("_cuts"), F.lit([0])).otherwise(F.lit(list(lags)))
        rows = rows.withColumn("_lag", F.explode(row_lags))
        rows = self._located(rows, self._position + F.col("_lag"))

        def starts_in_slice(lag: int) -> Column:
            shifted_position = self._position + lag
            is_out_of_range = is_true(
                (shifted_position <= F.col("_lower"))
                | (shifted_position >= F.col("_upper"))
            )
            return F.when(_is_boundary_slice(), F.col("_lag") == lag).otherwise(
                ~is_out_of_range
            )

        rows = rows.withColumns(
            {f"_counts_{lag}": starts_in_slice(lag) for lag in lags}
        )
        first_matching_lag = F.coalesce(
            *(F.when(F.col(f"_counts_{lag}"), lag) for lag in lags)
        )
        return rows.filter(F.col("_lag") == first_matching_lag)

    def _located(self, rows: DataFrame, position: Column) -> DataFrame:
        """Add the ``_slice`` of ``position`` and its enclosing boundaries, using binary search."""
        boundary_index = F.col("_passed")
        search_key = F.col("_point")
        rows = rows.withColumns({"_passed": F.lit(0), "_point": position})
        for power in reversed(range(self._most_cuts.bit_length())):
            should_advance = (
                F.get("_cuts", boundary_index + (2**power - 1)) <= search_key
            )
            rows = rows.withColumn(
                "_passed",
                F.when(should_advance, boundary_index + 2**power).otherwise(
                    boundary_index
                ),
            )
        # If inlined into downstream join keys, the expression would triple in size with each step.
        rows = rows.withColumn("_passed", evaluate_once(boundary_index))
        lower_bound = F.get("_cuts", boundary_index - 1)
        upper_bound = F.get("_cuts", boundary_index)
        slice_id = 2 * boundary_index - to_flag(lower_bound == search_key)
        return rows.withColumns(
            {"_slice": slice_id, "_lower": lower_bound, "_upper": upper_bound}
        )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of ``order`` and ``values`` from the group's preceding row.

    ``order`` must be unique within a group.
    """
    previous_row = MaxMeasure(F.struct(*order, *values))
    return SlicedWindow(keys, order, like=rows).apply(
        rows, before={"previous": previous_row}
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must be unique within a group."""
    return SlicedWindow(keys, order, like=rows).apply(
        rows, through={name: SumMeasure(F.lit(1))}
    )


def with_latest_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Add ``latest_event``: the group's latest event ``at`` on or before each probe's ``at``.

    With ``values``, it is a struct of that event's ``at`` and those columns. This as-of join unions
    probes and events into one sorted timeline, so it costs a sort and generates no row pairs.
    """
    event = F.struct("at", *values) if values else F.col("at")
    timeline_df = union_all([probes, events.select(*keys, "at", event.alias("_event"))])
    measures = {"latest_event": MaxMeasure("_event")}
    result_df = SlicedWindow(keys, ["at"], like=timeline_df).apply(
        timeline_df, through=measures
    )
    return result_df.filter(F.isnull("_event")).drop("_event")
