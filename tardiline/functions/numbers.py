"""Numeric parsing and clipping. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def clip(number: Column, bounds: tuple[float, float]) -> Column:
    """Clip a number to `bounds`. Unlike `least` and `greatest`, this preserves nulls."""
    low, high = bounds
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Returns null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this returns null for `NaN`, `1d` and hexadecimal strings."""
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))
