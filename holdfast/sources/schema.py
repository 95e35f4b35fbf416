"""The usage log schema and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LOG_SCHEMA = (
    StructType()
    .add("user_id", StringType(), nullable=False)
    .add("event_time", TimestampNTZType())
    .add("call_duration_mins", FloatType())
    .add("data_usage_mb", FloatType())
    .add("complaint_flag", IntegerType())
    .add("churn_label", IntegerType())
)
UNLABELLED_LOG_SCHEMA = StructType(
    [field for field in LOG_SCHEMA if field.name != "churn_label"]
)

LOG_COLUMNS = tuple(LOG_SCHEMA.names)
METERED_COLUMNS = ("call_duration_mins", "data_usage_mb")


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def _to_timestamp_ntz(dtype: DataType) -> DataType:
    return TimestampNTZType() if isinstance(dtype, TimestampType) else dtype


def check_column(actual: StructType, expected: StructField) -> str | None:
    """Return ``missing``, ``wrong_type`` or None if valid. Timestamps match with or without a time zone."""
    if expected.name not in actual.names:
        return "missing"
    if _to_timestamp_ntz(actual[expected.name].dataType) != _to_timestamp_ntz(
        expected.dataType
    ):
        return "wrong_type"
    return None


def describe_schema_errors(actual: StructType, expected: StructType) -> str:
    """Return a message listing each invalid column and its error, or an empty string if there are none."""
    errors = {field.simpleString(): check_column(actual, field) for field in expected}
    return ", ".join(f"{column} ({error})" for column, error in errors.items() if error)


def require_columns(df: DataFrame, expected: StructType = LOG_SCHEMA) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``SchemaError`` listing every missing or mistyped column."""
    if errors := describe_schema_errors(df.schema, expected):
        raise SchemaError(f"expected {errors} in {df.schema.simpleString()}")
    return df


def with_event_time(df: DataFrame) -> DataFrame:
    """Rename ``timestamp``, the name used in CSV headers, to ``event_time`` unless that column exists."""
    return (
        df
        if "event_time" in df.columns
        else df.withColumnRenamed("timestamp", "event_time")
    )


def conform_to_schema(df: DataFrame, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them. Values that cannot be cast become null."""
    columns = [
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return with_event_time(df).select(*columns)
