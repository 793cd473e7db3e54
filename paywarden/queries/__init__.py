"""Predefined queries over a snapshot of the data lake.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
listed in :mod:`paywarden.sources.snapshot`. The snapshot is read-only: any output goes to a new
directory under ``spark.checkpoint.dir``.

Most queries have a matching ``<NAME>_SQL`` constant, a reference implementation in DuckDB SQL
written for clarity rather than scale. The tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "lake",
    "quality",
    "rules",
    "reports",
    "behaviour",
    "networks",
    "estimates",
    "learning",
    "streams",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
