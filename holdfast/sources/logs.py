"""Read a usage log from any supported storage format."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.csv_logs import is_csv_export, read_csv_log
from holdfast.sources.published import Output, read_table
from holdfast.sources.schema import (
    UNLABELLED_LOG_SCHEMA,
    require_columns,
    with_event_time,
)


def is_csv_log(spark: SparkSession, path: str) -> bool:
    """Return whether the log at ``path`` is CSV rather than a typed table."""
    output = Output(spark, path)
    if output.exists():
        return is_csv_export(output)
    name = output.root.first_data_file() or path
    return ".csv" in PurePosixPath(name.lower()).suffixes and not name.endswith(
        ".parquet"
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, a CSV export, Parquet files, or files named like ``*.csv`` or ``*.csv.gz``.

    The time column may be named ``event_time`` or ``timestamp``. Unlabelled CSV is read with null labels.
    """
    return (
        read_csv_log(spark, path)
        if is_csv_log(spark, path)
        else with_event_time(read_table(spark, path))
    )


def read_scoring_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log as ``read_log`` does, drop the label column and validate the schema.

    A typed log is validated immediately. A CSV header is validated when its file is opened, so a job fails
    with the file and column name before it publishes anything.
    """
    log_df = (
        read_csv_log(spark, path, check_header=True)
        if is_csv_log(spark, path)
        else read_log(spark, path)
    )
    return require_columns(log_df.drop("churn_label"), UNLABELLED_LOG_SCHEMA)
