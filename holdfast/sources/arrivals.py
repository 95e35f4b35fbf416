"""Partition a table by date for daily or monthly backfills."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame

from holdfast.functions.times import month_of
from holdfast.sources.files import Folder


@contextmanager
def staged_by_date(table: DataFrame, day: Column) -> Iterator[dict[date, DataFrame]]:
    """Stage ``table`` partitioned by ``day`` and yield a mapping of date to DataFrame, oldest first.

    Staging scans the table once, whereas filtering would need a full scan per date. ``day`` must not be
    null, and the DataFrames are valid only inside the ``with`` block.
    """
    spark = table.sparkSession
    with Folder.scratch(spark, "arrivals") as scratch_dir:
        staging_dir = Folder(spark, scratch_dir / "rows")
        table.withColumn("arrived", day).write.partitionBy("arrived").parquet(
            staging_dir.path
        )
        reader = spark.read.schema(table.schema)
        yield {
            date.fromisoformat(name.removeprefix("arrived=")): reader.parquet(
                staging_dir / name
            )
            for name in scratch_dir.children("rows")
            if name.startswith("arrived=")
        }


def monthly_arrivals(table: DataFrame) -> AbstractContextManager[dict[date, DataFrame]]:
    """Stage ``table`` by calendar month of received_at. See ``staged_by_date``."""
    return staged_by_date(table, month_of("received_at"))
