"""Data quality reports for a typed log, including issues that cleaning and aggregation would hide."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from holdfast.functions.numbers import is_missing
from holdfast.functions.times import ON_TIME_HOURS, day_of, hours_interval
from holdfast.operators.cleaning import drop_keyless, fill_measures
from holdfast.operators.features import FEATURE_UNITS, SUMMED_MEASURES
from holdfast.sources.schema import LOG_COLUMNS, LOG_SCHEMA, check_column


def validate_schema(
    df: DataFrame, expected_schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Report the status and the row, null and NaN counts of each expected column, in one pass.

    The status is ``missing``, ``wrong_type``, ``null_key`` for a null in a non-nullable column, or ``ok``.
    """

    def validate_field(field: StructField) -> Column:
        schema_error = check_column(df.schema, field)
        null_count = nan_count = F.lit(None)
        if schema_error != "missing":
            is_float = isinstance(
                df.schema[field.name].dataType, (FloatType, DoubleType)
            )
            null_count = F.count_if(F.isnull(field.name))
            nan_count = F.count_if(F.isnan(field.name)) if is_float else F.lit(0)
        status = F.lit(schema_error or "ok")
        if not schema_error and not field.nullable:
            status = F.when(null_count > 0, "null_key").otherwise(status)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            status.alias("status"),
            F.count("*").alias("row_count"),
            null_count.cast("bigint").alias("null_count"),
            nan_count.cast("bigint").alias("nan_count"),
        )

    return df.agg(
        F.array(*map(validate_field, expected_schema)).alias("findings")
    ).select(F.inline("findings"))


def arrival_quality(log: DataFrame, late_hours: int = ON_TIME_HOURS) -> DataFrame:
    """Count the rows that cleaning drops or fills, and the suspect rows it keeps, per received date."""
    minutes = F.col("call_duration_mins")
    megabytes = F.col("data_usage_mb")
    flag = F.col("complaint_flag")
    label = F.col("churn_label")
    event_time = F.col("event_time")
    received_at = F.col("received_at")

    def is_out_of_range(value: Column) -> Column:
        return (value < 0) | (value == math.inf)

    has_invalid_code = ~flag.isin(0, 1) | ~label.isin(0, 1)
    quality_checks = {
        "filled_minutes": is_missing(minutes),
        "filled_megabytes": is_missing(megabytes),
        "filled_flags": flag.isNull(),
        "impossible_rows": is_out_of_range(minutes)
        | is_out_of_range(megabytes)
        | has_invalid_code,
        "undated_rows": event_time.isNull(),
        "late_rows": received_at - hours_interval(late_hours) > event_time,
        "future_rows": event_time > received_at,
    }
    has_user_id = F.col("user_id").isNotNull()
    return log.groupBy(day_of("received_at").alias("received_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_user_id).alias("dropped_rows"),
        *[
            F.count_if(has_user_id & condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )


def compute_duplicate_impact(log: DataFrame) -> DataFrame:
    """Compute how much duplicate events inflate the totals of each affected user."""
    events = drop_keyless(log).groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))
    duplicate_count = F.col("copies") - 1

    def sum_duplicates(measure: str) -> Column:
        upcast_value = F.col(measure).cast(
            "bigint" if measure == "complaint_flag" else "double"
        )
        return F.sum(F.when(duplicate_count > 0, upcast_value * duplicate_count))

    return (
        fill_measures(events)
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_events"),
            *[
                sum_duplicates(measure).alias(f"surplus_{unit}")
                for unit, measure in zip(FEATURE_UNITS, SUMMED_MEASURES.values())
            ],
        )
        .filter(F.col("row_count") > F.col("distinct_events"))
    )


def audit_labels(log: DataFrame) -> DataFrame:
    """Summarize each user's labelled events with a status: unknown, invalid, retained, returned or churned."""
    label = F.col("churn_label")
    churn_time = F.when(label == 1, F.col("event_time"))
    retained_time = F.when(label == 0, F.col("event_time"))
    status = (
        F.when(F.count(label) == 0, "unknown")
        .when(F.bool_or(~label.isin(0, 1)), "invalid")
        .when(F.max(label) == 0, "retained")
        .when(F.max(retained_time) > F.max(churn_time), "returned")
        .otherwise("churned")
    )
    return (
        drop_keyless(log)
        .groupBy("user_id")
        .agg(
            F.zeroifnull(F.max(label)).alias("label"),
            F.count(label).alias("labelled_events"),
            F.count_if(label == 1).alias("churn_events"),
            F.min(churn_time).alias("first_churn_time"),
            status.alias("status"),
        )
    )
