"""Ingest typed and CSV deliveries into one log by column name, and track them in an audit table.

The permissive loader maps fields by position, so it would not detect a collector reordering its columns.
Here, a delivery that does not match the declared schema is rejected in full and the reason is recorded.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.cleaning import drop_keyless
from holdfast.runtime import broadcast_if_small, local_frame, materialize
from holdfast.sources.csv_logs import CSV_HEADER, read_csv_log
from holdfast.sources.logs import is_csv_log
from holdfast.sources.published import Table, read_table
from holdfast.sources.raw_lines import read_headers
from holdfast.sources.schema import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    UNLABELLED_LOG_SCHEMA,
    describe_schema_errors,
    conform_to_schema,
    with_event_time,
)

logger = logging.getLogger(__name__)

UNLABELLED_HEADER = CSV_HEADER.removesuffix(",churn_label")
DELIVERY_KEYS = ["kind", "delivery"]


class Deliveries(NamedTuple):
    """``verdicts`` holds each delivery's rejection ``reason`` (null if accepted); ``rows`` holds accepted rows."""

    verdicts: DataFrame
    rows: DataFrame


def validate_typed_delivery(name: str, df: DataFrame) -> Deliveries:
    """Accept a table if it has the declared column names and types. The label column is optional."""
    spark, df = df.sparkSession, with_event_time(df)
    reason = describe_schema_errors(df.schema, UNLABELLED_LOG_SCHEMA) or None
    if reason:
        df = local_frame(spark, [], LOG_SCHEMA.toDDL())
    elif "churn_label" not in df.columns:
        df = df.withColumn("churn_label", F.lit(None))
    return Deliveries(
        local_frame(
            spark,
            [("typed", name, reason)],
            "kind string, delivery string, reason string",
        ),
        conform_to_schema(df).withColumns(
            {"kind": F.lit("typed"), "delivery": F.lit(name)}
        ),
    )


def validate_csv_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """Accept each file at or under ``path`` that starts with the declared header. The label column is optional."""
    header = F.col("header")
    files_df = materialize(read_headers(spark, path, [CSV_HEADER, UNLABELLED_HEADER]))
    files_df = files_df.select(
        F.lit("csv").alias("kind"), F.col("file_name").alias("delivery"), header
    )
    accepted_df = (
        read_csv_log(spark, path, with_file_name=True)
        .withColumnRenamed("file_name", "delivery")
        .join(broadcast_if_small(files_df.filter(header.isNotNull())), "delivery")
        .withColumn("churn_label", F.when(header == CSV_HEADER, F.col("churn_label")))
    )
    reason = F.when(header.isNull(), "line 1 is not the declared header").alias(
        "reason"
    )
    return Deliveries(
        files_df.select(*DELIVERY_KEYS, reason),
        accepted_df.select(*LOG_COLUMNS, *DELIVERY_KEYS),
    )


def ingest_deliveries(deliveries: Sequence[Deliveries], output_path: str) -> DataFrame:
    """Publish the keyed rows of the accepted deliveries as one log, and return the audit table.

    Both overwrite the previous run's output. The audit table is written to ``register`` under the output path
    and summarizes the stored rows per delivery. Delivery names must be unique within each kind.
    """
    validation_df, accepted_df = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*deliveries)
    )
    if (
        duplicate := validation_df.groupBy(*DELIVERY_KEYS)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"several {duplicate.kind} deliveries are named {duplicate.delivery}"
        )
    log_table, audit_table = (
        Table(accepted_df.sparkSession, path)
        for path in (output_path, f"{output_path}/register")
    )
    log_table.replace(drop_keyless(accepted_df))
    logger.info("The admitted rows are in %s", log_table.folder())

    counts = {
        "row_count": F.count("*"),
        "users": F.count_distinct("user_id"),
        "labelled_rows": F.count("churn_label"),
    }
    times = {"first_event": F.min("event_time"), "last_event": F.max("event_time")}
    stats_df = (
        log_table.read()
        .groupBy(*DELIVERY_KEYS)
        .agg(*[expr.alias(name) for name, expr in (counts | times).items()])
    )
    audit_df = validation_df.join(stats_df, DELIVERY_KEYS, "left").fillna(
        0, list(counts)
    )
    audit_table.replace(
        audit_df.select(
            *DELIVERY_KEYS,
            F.isnull("reason").alias("accepted"),
            *counts,
            *times,
            "reason",
        )
    )
    return audit_table.read()


def ingest_paths(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> DataFrame:
    """Run ``ingest_deliveries`` on CSV files, CSV directories and typed tables, named after their paths."""

    def validate_path(path: str) -> Deliveries:
        if is_csv_log(spark, path):
            return validate_csv_deliveries(spark, path)
        return validate_typed_delivery(
            PurePosixPath(path).name.removesuffix(".parquet"), read_table(spark, path)
        )

    return ingest_deliveries([validate_path(path) for path in paths], output_path)
