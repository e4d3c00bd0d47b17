"""Numeric parsing for raw-layer string columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl, regexp_extract_all, try_divide, when

from quotelake.functions.columns import as_column, reused
from quotelake.functions.text import ends_with_char_in_range

_DECIMAL = (
    r"(?U)^\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)
_NOT_FINITE = r"(?i)^\p{IsWhite_Space}*+[+-]?(?:nan|inf|infinity)\p{IsWhite_Space}*+\z"


@reused
def number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for anything else.

    A plain cast would also accept ``nan``, ``inf``, ``12.5d`` and hexadecimal floats.
    """
    text = as_column(text)
    # Fast path: a decimal prefix and suffix rule out those forms, so skip the slower regex.
    has_decimal_prefix = text.between("1", "9~") | text.startswith("0.")
    ends_with_digit = ends_with_char_in_range(text, "0", "9")
    matched = get(regexp_extract_all(text, lit(_DECIMAL)), 0)
    value = (
        when(has_decimal_prefix & ends_with_digit, text)
        .otherwise(matched)
        .try_cast("double")
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nanvl(value % math.inf, lit(None))


def is_unreadable(text: Column | str) -> Column:
    """Return whether strict numeric parsing would fail. Null, NaN and infinities are accepted."""
    text = as_column(text)
    return text.isNotNull() & number(text).isNull() & ~text.rlike(_NOT_FINITE)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def gross_margin(sell_price: Column | str, buy_price: Column | str) -> Column:
    """Compute the gross margin as a fraction of the buy price: 0.10 is ten percent."""
    return try_divide(as_column(sell_price), as_column(buy_price)) - 1


def strict_least(left: Column | str, right: Column | str) -> Column:
    """Return the smaller value, or null if either is null. Spark's ``least`` skips nulls."""
    left, right = as_column(left), as_column(right)
    return when(left <= right, left).when(right < left, right)


def mean_of_two(left: Column, right: Column) -> Column:
    """Compute the mean of two doubles without overflow."""
    return when(left == right, left).otherwise(left / 2 + right / 2)
