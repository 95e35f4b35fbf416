"""Exact quantiles for groups too large for Spark's ``percentile``, which buffers each group in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ordering import with_running_totals


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], column: str = "value"
) -> DataFrame:
    """Return ``rows``, ``rows_before`` and ``rows_total`` per group and distinct non-null ``value``."""
    non_null_df = df.filter(F.col(column).isNotNull())
    counts_df = non_null_df.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count("*").alias("rows")
    )
    return with_running_totals(counts_df, group_cols, ["value"], ["rows"])


def quantile(probability: float, count_col: str = "rows") -> Column:
    """Aggregate a value distribution to the interpolated value at position ``probability * (n - 1)``."""
    cumulative_count = F.col(f"{count_col}_before") + F.col(count_col)
    position = probability * (F.col(f"{count_col}_total") - 1)
    value = F.col("value").cast("double")
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(F.max(f"{count_col}_total") > 0, interpolated)


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return an interpolated quantile of a column of finite numbers, or None if it has no values."""
    return (
        compute_value_distribution(df, [], column).agg(quantile(probability)).first()[0]
    )
