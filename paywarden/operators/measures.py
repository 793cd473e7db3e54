"""Mergeable aggregates, computed from the partial aggregates of consecutive slices of a group."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applies an aggregate over a window frame, or returns it unchanged for use in a groupBy.
AggregateScope = Callable[[Column], Column]


class Measure(ABC):
    """A mergeable aggregate over the non-null values of ``value``; null if there are none.

    With ``lag``, a row contributes only to positions at least that far after its own. This requires
    ordering by a single integer column, such as a timestamp in microseconds. With ``within``, only
    the group's rows that match the current row on those columns are aggregated.
    """

    def __init__(
        self, value: Column | str, lag: int = 0, within: Sequence[str] = ()
    ) -> None:
        self.value = F.col(value) if isinstance(value, str) else value
        self.lag = lag
        self.within = tuple(within)

    @abstractmethod
    def of_rows(self, value: Column, scope: AggregateScope) -> Column:
        """Aggregate row values into a partial aggregate."""

    def of_slices(self, partial_agg: Column, scope: AggregateScope) -> Column:
        """Combine the partial aggregates of several slices."""
        return self.of_rows(partial_agg, scope)

    @abstractmethod
    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""


class SumMeasure(Measure):
    """The sum of the values."""

    def of_rows(self, value: Column, scope: AggregateScope) -> Column:
        return scope(F.sum(value))

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier + later, earlier, later)


class MaxMeasure(Measure):
    """The maximum value. For a struct that begins with the sort columns, this is the last row."""

    def of_rows(self, value: Column, scope: AggregateScope) -> Column:
        return scope(F.max(value))

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.greatest(earlier, later)


class MomentsMeasure(Measure):
    """A struct of count ``n``, ``mean``, sum of squared deviations ``m2``, ``low`` and ``high``.

    Slices are merged with the pairwise formula of Chan, Golub and LeVeque (1979), which avoids
    the catastrophic cancellation of a naive sum of squares.
    """

    @staticmethod
    def _pack(n: Column, mean: Column, m2: Column, low: Column, high: Column) -> Column:
        fields = {"n": n, "mean": mean, "m2": m2, "low": low, "high": high}
        return F.when(
            n > 0, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    def of_rows(self, value: Column, scope: AggregateScope) -> Column:
        agg_funcs = (F.count, F.avg, F.var_pop, F.min, F.max)
        n, mean, variance, low, high = (
            scope(agg_func(value)) for agg_func in agg_funcs
        )
        return self._pack(n, mean, variance * n, low, high)

    def of_slices(self, partial_agg: Column, scope: AggregateScope) -> Column:
        reference_mean = scope(F.first(partial_agg["mean"], ignorenulls=True))
        offset = F.coalesce(partial_agg["mean"] - reference_mean, F.lit(0.0))
        n = scope(F.sum(partial_agg["n"]))
        mean_offset = scope(F.sum(partial_agg["n"] * offset)) / n
        m2 = (
            scope(F.sum(partial_agg["m2"] + partial_agg["n"] * offset * offset))
            - n * mean_offset * mean_offset
        )
        low = scope(F.min(partial_agg["low"]))
        high = scope(F.max(partial_agg["high"]))
        return self._pack(
            n, reference_mean + mean_offset, F.greatest(m2, F.lit(0.0)), low, high
        )

    def merge(self, earlier: Column, later: Column) -> Column:
        n = earlier["n"] + later["n"]
        delta = later["mean"] - earlier["mean"]
        later_weight = later["n"] / n
        merged = self._pack(
            n,
            earlier["mean"] + delta * later_weight,
            earlier["m2"] + later["m2"] + delta * delta * earlier["n"] * later_weight,
            F.least(earlier["low"], later["low"]),
            F.greatest(earlier["high"], later["high"]),
        )
        return F.coalesce(merged, earlier, later)
