"""Row-level column expression helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Empty strings count as non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition or boolean column, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")


def added(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def nulls_last_key(values: Iterable[Column]) -> Column:
    """Build a struct sort key that orders by ``values``, each ascending with nulls last."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(
        *(part.alias(f"part_{position}") for position, part in enumerate(parts))
    )


def unpack_sort_key(key: Column, names: Iterable[str]) -> list[Column]:
    """Extract the original values from a :func:`nulls_last_key`, aliased to ``names``."""
    return [
        key[f"part_{2 * position + 1}"].alias(name)
        for position, name in enumerate(names)
    ]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    The generator acts as an optimization barrier: the optimizer cannot inline the expression into
    every downstream filter, projection and join key that references it.
    """
    return F.explode(F.array(expr))


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Expand each input row into several, each given as a mapping of column names to values."""
    names = list(rows[0])
    values = [row[name] for row in rows for name in names]
    return F.stack(F.lit(len(rows)), *values).alias(*names)
