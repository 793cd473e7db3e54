"""Print job results to the console."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


def print_rows(title: str, rows: Iterable[Row]) -> None:
    """Print a title, then the header and all rows as tab-separated values, without truncation."""
    print(title)
    for index, row in enumerate(rows):
        if not index:
            print(*row.asDict(), sep="\t")
        print(*row, sep="\t")


def print_table(title: str, df: DataFrame) -> None:
    """Print all rows of a report, fetching one partition at a time."""
    print_rows(title, df.toLocalIterator())
