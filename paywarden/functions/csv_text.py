"""RFC 4180 CSV parsing and formatting. Quotes are escaped by doubling; backslashes are literal."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

from paywarden.functions.times import parse_date

LINE_END = "\r\n"

# A quote opens a quoted section only at the start of a field. The quantifiers are possessive, so
# matching takes linear time and constant stack space regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?'
_QUOTED_CONTENT_PATTERN = r'^"((?:[^"]++|"")*+)'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, header included, stripping the LF or CRLF."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN)), "")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes.

    Avoids ``from_csv``, which treats U+FFFF as end of input and corrupts the next record.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    quoted = F.replace(
        F.regexp_extract(field, _QUOTED_CONTENT_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "")
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), F.concat(quoted, suffix))
        .otherwise(field)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Strictly cast a field to its declared type, returning null if it is malformed."""
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
    return text


def format_record(values: Iterable[Column]) -> Column:
    """Format a CSV record with minimal quoting and no line ending. Nulls become empty fields."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))
