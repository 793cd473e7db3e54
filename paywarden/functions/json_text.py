"""Strict decoding and lossless encoding of payments as JSON."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from paywarden import schemas
from paywarden.functions.rows import evaluate_once

# Accept only standard JSON, with no practical limit on nesting depth or number length.
STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_STRICT_JSON_OPTIONS = STANDARD_JSON_OPTIONS | {
    "columnNameOfCorruptRecord": "rejected_text"
}
# The key is random so that input text cannot spoof the wrapper object.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: DataType
) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is exactly one valid ``data_type`` value.

    ``from_json`` stops after the first value and ignores trailing content. To detect trailing or
    truncated input, the text is parsed inside a wrapper object that must end with a sentinel key.
    """
    map_type = MapType(StringType(), ArrayType(data_type))
    schema = StructType().add(_SENTINEL, map_type).add("rejected_text", StringType())
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"values":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )
    entries = F.col(name)[_SENTINEL]
    values = F.get(F.map_values(entries), 0)
    has_sentinel = F.get(F.map_keys(entries), 1) == _SENTINEL
    is_valid = (
        F.col(name)["rejected_text"].isNull() & has_sentinel & (F.size(values) == 1)
    )
    parsed_df = df.withColumn(
        name, evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )
    return parsed_df.withColumn(name, evaluate_once(F.when(is_valid, F.get(values, 0))))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only JSON whitespace."""
    return F.btrim(text, F.lit(" \t\r\n")) == ""


def payment_to_json() -> Column:
    """Serialize the sixteen payment fields as one JSON line, including null fields."""
    return F.to_json(F.struct(*schemas.PAYMENT_FIELDS), {"ignoreNullFields": "false"})
