"""Recover rejected payments whose only errors are type mismatches.

Values are never trimmed or guessed: they are coerced only when the conversion is unambiguous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from paywarden import schemas
from paywarden.functions import json_text
from paywarden.functions.keys import ascii_lower

RECOVERED = "recovered"
UNREADABLE = "unreadable"
UNREPAIRABLE = "unrepairable"
# String representations of booleans used by producers.
TRUE_WORDS = ("true", "yes", "y")
FALSE_WORDS = ("false", "no", "n")

_PLAIN_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?\z"
_TEXT, _NUMBER = StringType(), DoubleType()
_UNTYPED_PAYMENT_SCHEMA = schemas.extend_schema(
    schemas.PAYMENT, amount=_TEXT, is_online=_TEXT, is_fraud=_TEXT
)


def _repair_amount(text: Column, number: Column) -> Column:
    parsed_text = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(_NUMBER))
    amount = F.coalesce(number, parsed_text)
    return F.when(F.abs(amount) < float("inf"), amount)


def _repair_boolean(text: Column, number: Column) -> Column:
    lowercase = ascii_lower(text)
    is_true = (number == 1) | lowercase.isin(*TRUE_WORDS)
    return F.when(is_true, True).when(
        (number == 0) | lowercase.isin(*FALSE_WORDS), False
    )


_REPAIRS = {
    "amount": _repair_amount,
    "is_online": _repair_boolean,
    "is_fraud": _repair_boolean,
}


def with_repairs(errors: DataFrame) -> DataFrame:
    """Add each rejected message's ``outcome`` and, if recovered, a ``repaired`` payload.

    The payload contains the sixteen payment fields. Amounts given as plain decimal strings are
    cast to numbers; 1, 0, ``TRUE_WORDS`` and ``FALSE_WORDS`` (ignoring ASCII case) to booleans.
    """
    parsed = json_text.with_parsed_json(
        errors, "written", F.col("payload"), _UNTYPED_PAYMENT_SCHEMA
    )
    fields = {name: F.col("written")[name] for name in schemas.PAYMENT_FIELDS}
    is_repairable = F.lit(True)
    for name, repair_fn in _REPAIRS.items():
        # Parse again as a number: a string schema cannot tell JSON numbers from quoted numbers.
        numeric_schema = StructType().add(name, _NUMBER)
        parsed = json_text.with_parsed_json(
            parsed, f"numeric_{name}", F.col("payload"), numeric_schema
        )
        repaired_value = repair_fn(fields[name], F.col(f"numeric_{name}")[name])
        is_repairable &= fields[name].isNull() | repaired_value.isNotNull()
        fields[name] = repaired_value
    outcome = F.when(F.isnull("written"), UNREADABLE).when(is_repairable, RECOVERED)
    json_line = F.concat(json_text.payment_to_json(), F.lit("\n"))
    return parsed.withColumns(
        {"outcome": outcome.otherwise(UNREPAIRABLE), **fields}
    ).select(
        *errors.columns,
        "outcome",
        F.when(F.col("outcome") == RECOVERED, json_line).alias("repaired"),
    )
