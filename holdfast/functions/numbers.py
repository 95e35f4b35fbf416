"""Predicates and cleaning helpers for numeric columns that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(value: Column) -> Column:
    """Return true for null and NaN."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def zero_if_missing(value: Column) -> Column:
    """Replace null and NaN with 0, returning a double. Infinities are preserved."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))
