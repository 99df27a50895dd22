"""Numeric helpers that tolerate dirty data, and fixed-point formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

Number = Column | float

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. This relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent as a double, or return null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def clamp(value: Column, low: Number, high: Number) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def clip(value: Column, low: Number, high: Number) -> Column:
    """Like :func:`clamp`, but preserve nulls instead of replacing them with ``low``."""
    return when(value.isNotNull(), clamp(value, low, high))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(0.0)


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` in decimal arithmetic, so that 0.7 of 90 is 63 and not 62."""
    return floor(count * lit(Decimal(str(fraction)))).cast("long")


def format_fixed_point(value: Column, places: int, suffix: str = "") -> Column:
    """Format a number with ``places`` decimals and a suffix, preserving nulls.

    Rounding to six decimals first removes floating-point noise, so exact halves round up.
    """
    formatted = format_string(
        f"%.{places}f%s", F.round(F.round(value, 6), places), lit(suffix)
    )
    return when(value.isNotNull(), formatted)
