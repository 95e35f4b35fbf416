"""Array expressions that run in near-linear time on very long documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: fn(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(array)))), array, add_shifted
        )

    return let(values, scan)
