"""Log cleaning rules: drop rows with a null user ID and treat missing measures as zero usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fill values for null or NaN measures. Event times and labels are never filled.
FILL_VALUES = {"call_duration_mins": 0.0, "data_usage_mb": 0.0, "complaint_flag": 0}


def drop_keyless(log: DataFrame) -> DataFrame:
    """Drop rows whose user_id is null. Empty and whitespace-only IDs are treated as valid."""
    return log.filter(F.col("user_id").isNotNull())


def filter_dated_events(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null user_id and event_time."""
    return drop_keyless(log).filter(F.col("event_time").isNotNull())


def fill_measures(
    log: DataFrame, fill_values: Mapping[str, float] = FILL_VALUES
) -> DataFrame:
    """Fill null and NaN measures. Negative and infinite values are left unchanged."""
    return log.na.fill(dict(fill_values))


def clean_log(log: DataFrame) -> DataFrame:
    """Drop rows with a null user_id and fill missing measures. This operation is idempotent."""
    return fill_measures(drop_keyless(log))


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns. Unlike a plain limit, the result is deterministic."""
    return df.orderBy(*df.columns).limit(num_rows)
