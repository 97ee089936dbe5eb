"""Numeric parsing, rounding and division helpers that do not fail on invalid values."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, signum, try_divide, when

# An ASCII decimal number with optional sign, decimal point and exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Multiplier for splitting a double into 26-bit high and low parts (Dekker, 1971).
_SPLITTER = 2.0**27 + 1


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true if none of the given columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def round_hundredths(value: Column) -> Column:
    """Round a double below 1e13 to two decimal places by its exact binary value, half to even.

    The double 2.675 is stored just below the midpoint, so it rounds to 2.67. Spark's ``round`` and
    ``bround`` use the decimal representation and return 2.68. Scaling by 100 can turn a near-tie
    into a tie, so the exact floating-point error of the product is used as the tiebreaker.
    """
    scaled = value * 100
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * 100 - scaled) + (value - high) * 100
    tiebreak = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.25
    ).otherwise(0.0)
    return rint(scaled + tiebreak) / 100


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts or doubles, returning null when the denominator is zero."""
    return try_divide(numerator, denominator)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))
