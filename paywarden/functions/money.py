"""Currency lookup, rounding, and order-independent sums of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment currency for each supported country.
COUNTRY_CURRENCIES = {
    "US": "USD",
    "GB": "GBP",
    "CA": "CAD",
    "DE": "EUR",
    "FR": "EUR",
    "SG": "SGD",
    "AE": "AED",
}

# A double this large no longer has cent precision to preserve.
_MAX_EXACT_AMOUNT = 1e17
_EXACT_DECIMAL_TYPE = "decimal(24,6)"
# Larger amounts are bucketed by magnitude. Each bucket spans this many bits and has its own scale.
_MAGNITUDE_BITS, _LAST_MAGNITUDE = 32, 31
_SCALED_DECIMAL_TYPE = "decimal(28,17)"
# Sums of squares may overflow above this limit. Scaling by the factor prevents that for any double.
SQUARABLE_BELOW, SHRINK_FACTOR = 1e140, 2.0**-600


def currency_of(country: Column) -> Column:
    """Map a country code to its currency by exact match, returning null for unknown codes."""
    currency = F.when(country.isNull(), None)
    for country_code, currency_code in COUNTRY_CURRENCIES.items():
        currency = currency.when(country == country_code, currency_code)
    return currency


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2)


def exact_part(amount: Column) -> Column:
    """Cast an amount to decimal for exact addition and subtraction; null if oversized."""
    return F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, amount).cast(_EXACT_DECIMAL_TYPE)


def oversized_part(amount: Column) -> Column:
    """Return the amount if too large for :func:`exact_part` (e.g. corrupt data), otherwise null."""
    return F.when(is_oversized(amount), amount)


def is_oversized(amount: Column) -> Column:
    """Check for an oversized amount. Avoids ``abs`` so that predicate pushdown can skip files."""
    return (amount >= _MAX_EXACT_AMOUNT) | (amount <= -_MAX_EXACT_AMOUNT)


def magnitude_scale(amount: Column) -> Column:
    """Return the power-of-two divisor that scales an oversized amount to at most ten integer digits."""
    magnitude = F.least(
        F.floor(F.log2(F.abs(amount)) / _MAGNITUDE_BITS), F.lit(_LAST_MAGNITUDE)
    )
    return F.when(is_oversized(amount), F.pow(F.lit(2.0), _MAGNITUDE_BITS * magnitude))


def to_scaled_decimal(amount: Column, scale: float) -> Column:
    """Return ``amount / scale`` as a full-precision decimal; null for other magnitude buckets."""
    return F.when(magnitude_scale(amount) == scale, amount / scale).try_cast(
        _SCALED_DECIMAL_TYPE
    )


def rounded_total(exact_sum: Column, oversized_sum: Column) -> Column:
    """Combine the exact and oversized sums, rounded to cents; 0 if both are null."""
    rounded_sum = F.round(exact_sum, 2).cast("double")
    return F.coalesce(rounded_sum, F.lit(0.0)) + F.coalesce(oversized_sum, F.lit(0.0))


def sum_money(amount: Column) -> Column:
    """Aggregate non-null amounts into a sum rounded to cents; 0 if there are none."""
    return rounded_total(F.sum(exact_part(amount)), F.sum(oversized_part(amount)))
