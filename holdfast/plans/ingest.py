"""Jobs that ingest delivered logs into tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import unordered_checksum
from holdfast.functions.times import day_of, in_month
from holdfast.operators.cleaning import clean_log, drop_keyless, fill_measures
from holdfast.operators.csv_checks import is_data_row, validate_rows
from holdfast.operators.features import (
    FEATURE_AGGREGATES,
    SUMMED_MEASURES,
    aggregate_users,
    fill_aggregates,
)
from holdfast.runtime import materialize
from holdfast.sources.arrivals import monthly_arrivals
from holdfast.sources.csv_logs import read_csv_log
from holdfast.sources.published import Table
from holdfast.sources.schema import LOG_COLUMNS, require_columns

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def _log_raw_row_count(row_count: int, csv_path: str) -> None:
    logger.info("Read %d raw rows from %s", row_count, csv_path)


def load_users(spark: SparkSession, csv_path: str) -> DataFrame:
    """Build and materialize user features from CSV logs, logging the raw row count from the same pass.

    Rows without a key are aggregated as their own group so that they are counted, then dropped.
    """
    aggregates = {**FEATURE_AGGREGATES, "raw_rows": "count(*)"}
    aggregated_df = materialize(
        aggregate_users(fill_measures(read_csv_log(spark, csv_path)), aggregates)
    )
    _log_raw_row_count(
        aggregated_df.agg(F.zeroifnull(F.sum("raw_rows"))).first()[0], csv_path
    )
    return fill_aggregates(drop_keyless(aggregated_df)).drop("raw_rows")


def run_cleaning(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load and clean CSV logs, logging the raw row count, the validated schema and a preview of clean rows."""
    raw_df = read_csv_log(spark, csv_path)
    _log_raw_row_count(raw_df.count(), csv_path)
    clean_df = require_columns(clean_log(raw_df))
    logger.info("Clean log schema:\n%s", clean_df.schema.treeString())
    preview_rows = (
        clean_df.limit(PREVIEW_ROWS).select(F.to_csv(F.struct("*"))).collect()
    )
    logger.info("First clean rows:\n%s", "\n".join(line for (line,) in preview_rows))
    return clean_df


def archive_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Parse CSV logs once into a typed table that keeps every raw row with its source file name."""
    table = Table(spark, table_path)
    table.replace(read_csv_log(spark, csv_path, with_file_name=True))
    return table.read()


def load_strictly(lines_df: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Store valid rows as typed records, quarantine malformed lines as text with a reason, and return both.

    They form the ``accepted`` and ``quarantine`` partitions of one table, written in one pass and
    published only if their combined row count matches the input.
    """
    is_valid = F.col("reason").isNull()
    classified_df = validate_rows(lines_df).withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            **{name: F.when(is_valid, F.col(name)) for name in LOG_COLUMNS},
            "side": F.when(is_valid, "accepted").otherwise("quarantine"),
        }
    )

    def reconcile_row_counts(df: DataFrame) -> None:
        read_count = lines_df.filter(is_data_row()).count()
        stored_counts = dict(df.groupBy("side").count().collect())
        if sum(stored_counts.values()) != read_count:
            raise RuntimeError(f"read {read_count} rows, but stored {stored_counts}")
        logger.info("Read %d rows and stored %s", read_count, stored_counts)

    table = Table(lines_df.sparkSession, table_path)
    table.replace(classified_df, partition_by=["side"], check=reconcile_row_counts)
    stored_df = table.read()
    is_accepted = F.col("side") == "accepted"
    return (
        stored_df.filter(is_accepted).select("file_name", "line_no", *LOG_COLUMNS),
        stored_df.filter(~is_accepted).select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )


def load_month(
    log: DataFrame, month: date, table_path: str, delivery: str | None = None
) -> None:
    """Load the clean rows received in ``month`` into a table partitioned by event day.

    Files are written per delivery and month, so late-arriving rows are added to earlier partitions without a
    rewrite, new deliveries append to the month, and a delivery with no rows for it is a no-op. ``delivery``
    defaults to a row checksum, making reruns idempotent. Set it so a corrected or extended version replaces the old.
    """
    clean_df = clean_log(log.filter(in_month("received_at", month)))
    if delivery is None:
        (delivery,) = clean_df.agg(
            unordered_checksum(F.struct(*sorted(clean_df.columns)).cast("string"))
        ).first()
    clean_df = clean_df.withColumn(
        "event_day", F.coalesce(day_of("event_time").cast("string"), F.lit("undated"))
    )
    table = Table(log.sparkSession, table_path)
    # Rebalance so that low-volume days get a single file and skewed days are split across writers.
    staging_path, partitions = table.stage_divided(
        clean_df.hint("rebalance", "event_day"), "event_day"
    )
    table.amend(
        {f"{month:%Y-%m}/{delivery}": staging_path} if partitions else {},
        clean_df.schema,
    )


def backfill_months(
    log: DataFrame, table_path: str, delivery: str | None = None
) -> list[date]:
    """Load each month of a log with ``load_month``, oldest first, and return the months."""
    with monthly_arrivals(log) as monthly_batches:
        for month, batch_df in monthly_batches.items():
            load_month(batch_df, month, table_path, delivery)
        return list(monthly_batches)


def daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the row count, distinct users and summed measures per event day of a ``load_month`` table."""
    return (
        Table(spark, table_path)
        .read()
        .groupBy("event_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            *[F.sum(measure).alias(name) for name, measure in SUMMED_MEASURES.items()],
        )
    )
