"""String keys for the master tables, derived from upstream numeric ids."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key formats. The widths are minimums, so longer ids are never truncated.
CUSTOMER_KEY_FORMAT = "CUST-%05d"
MERCHANT_KEY_FORMAT = "MERCH-%04d"
ACCOUNT_KEY_PREFIX = "ACC-"


def customer_key(number: Column) -> Column:
    """Format a numeric id as a customer key, e.g. 42 as ``CUST-00042``. Preserves nulls."""
    return F.when(number.isNotNull(), F.format_string(CUSTOMER_KEY_FORMAT, number))


def merchant_key(number: Column) -> Column:
    """Format a numeric id as a merchant key, e.g. 42 as ``MERCH-0042``. Preserves nulls."""
    return F.when(number.isNotNull(), F.format_string(MERCHANT_KEY_FORMAT, number))


def first_account_key(customer_id: Column) -> Column:
    """Derive a customer's first account key, e.g. ``ACC-00042`` from ``CUST-00042``."""
    digits = F.substr(customer_id, F.instr(customer_id, "-") + 1)
    return F.concat(F.lit(ACCOUNT_KEY_PREFIX), digits)


def customer_key_from_account(account_id: Column) -> Column:
    """Invert :func:`first_account_key`, returning null if the account prefix is missing."""
    digits = F.substr(account_id, F.lit(len(ACCOUNT_KEY_PREFIX) + 1))
    prefix = F.lit(CUSTOMER_KEY_FORMAT.partition("%")[0])
    return F.when(account_id.startswith(ACCOUNT_KEY_PREFIX), F.concat(prefix, digits))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
