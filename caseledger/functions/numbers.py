"""Numeric cleaning of raw counts.

Feeds send counts as floats, as text with junk, or not at all.  These builders turn
them into nullable 64-bit integers without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count written as an optional sign, digits, then an optional decimal fraction and
# an optional exponent.  Anything else (separators, words, NaN, blanks, line ends) is junk.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Text to a nullable bigint, truncated toward zero; junk gives NULL.

    The fraction is cut off as text, so no rounding can carry into the number.  Only
    a number with an exponent goes through a decimal.
    """
    text = text.cast("string")
    plain = F.regexp_extract(text, r"^[+-]?[0-9]+", 0).try_cast("bigint")
    scaled = text.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(text.rlike(NUMBER_PATTERN), F.when(text.rlike("[eE]"), scaled).otherwise(plain))


def whole_number(value: Column) -> Column:
    """A double to a bigint truncated toward zero; NULL and NaN give NULL."""
    return F.when(value.isNotNull() & ~F.isnan(value), value.try_cast("bigint"))


def fill_zero(value: Column) -> Column:
    """A missing number becomes 0."""
    return F.coalesce(value, F.lit(0).cast("bigint"))


def prior_total(total: Column, increment: Column) -> Column:
    """The total before the increment; NULL propagates and negatives are kept."""
    return total - increment
