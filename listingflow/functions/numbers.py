"""Numeric parsing for the text that shops display. Unparseable text returns null, never an error."""

import math
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import find, has, is_ascii

_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_DIGIT_VALUES = "".join(str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS)

_PLAIN_NUMBER = r"^\s*([+-]?(?:\d++(?:\.\d*+)?|\.\d++))\s*\z"
_LEADING_NUMBER = r"^\s*(\d+(?:\.\d+)?)"

# Captures up to three decimal places; more cannot affect the integer count after scaling by 1000.
_COUNT = r"^\s*([+-]?(?:\d++(?:\.\d{0,3})?|\.\d{1,3}))\d*+(?-i:[Kk])?\s*\z"


def normalize_digits(column: str) -> Column:
    """Replace Unicode decimal digits from any script with ASCII 0-9."""
    text = F.col(column)
    return F.when(is_ascii(text), text).otherwise(
        F.translate(text, _NON_ASCII_DIGITS, _DIGIT_VALUES)
    )


def null_if_out_of_range(number: Column, bounds: tuple[float, float]) -> Column:
    """Return the number if it is within the inclusive bounds, otherwise null."""
    return F.when(number.between(*bounds), number)


@cache
def plain_number(column: str) -> Column:
    """Parse text that contains only a decimal number and optional surrounding whitespace."""
    number = find(normalize_digits(column), _PLAIN_NUMBER, 1).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


@cache
def embedded_number(column: str) -> Column:
    """The number left once all but digits and dots is deleted: ``EGP 44,999.00`` gives 44999."""
    number = F.regexp_replace(normalize_digits(column), "[^0-9.]+", "").try_cast(
        "double"
    )
    return F.nullif(number, F.lit(math.inf))


@cache
def leading_number(column: str) -> Column:
    """Parse the number at the start of the text, ignoring any unit that follows."""
    return find(normalize_digits(column), _LEADING_NUMBER, 1).try_cast("double")


@cache
def displayed_count(column: str) -> Column:
    """Parse a formatted count: ``(1,234)`` becomes 1234 and ``1.2K`` becomes 1200."""
    number = find(F.translate(normalize_digits(column), ",،()[]", ""), _COUNT, 1)
    multiplier = F.when(F.col(column).rlike("[Kk]"), 1000).otherwise(1)
    return (number.try_cast("decimal(23,3)") * multiplier).try_cast("bigint")


@cache
def gigabytes(column: str) -> Column:
    """Parse a leading size into GB: ``1.5 TB SSD`` becomes 1500. Zero becomes null."""
    multiplier = F.when(has(F.col(column), rf"{_LEADING_NUMBER}\s*TB"), 1000).otherwise(
        1
    )
    number = find(normalize_digits(column), rf"{_LEADING_NUMBER}\s*[GT]B", 1).try_cast(
        "double"
    )
    return F.nullif(F.nullif(number * multiplier, F.lit(0.0)), F.lit(math.inf))


def format_plain_decimal(number: Column) -> Column:
    """Format a number, avoiding Spark's scientific notation for large values such as ``1.0E7``."""
    decimal_text = F.regexp_replace(
        number.try_cast("decimal(38,10)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.coalesce(F.when(F.abs(number) >= 1e7, decimal_text), number.cast("string"))


def round_price(price: Column) -> Column:
    """Round a price to whole piastres (two decimals), half to even on the floating-point value."""
    return F.rint(price * 100) / 100


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half to even to one decimal, or null if the denominator is zero."""
    return F.bround(F.try_divide(numerator * 100.0, denominator), 1)
