"""Row numbers and running totals over groups of any size.

A window function sorts a whole group in one task. To avoid that, rows are range-partitioned, sorted and
split into blocks of consecutive rows. Window functions run within each block, and the results are combined
using an offset table with one row per block. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.numbers import integer_divide
from holdfast.runtime import materialize

BLOCK_ROWS = 1 << 16


def block_id(position_col: str) -> Column:
    """Return a block ID shared by at most ``BLOCK_ROWS`` consecutive positions."""
    return integer_divide(F.col(position_col), BLOCK_ROWS)


def assign_blocks(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, which increases in ``order_by`` order within each group, and its ``block`` ID.

    Range partition boundaries are resampled on every action, so a result that is read twice must be
    materialized first.
    """
    return (
        rows.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("block", block_id("position"))
    )


def preceding_rows_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over the preceding rows in the same group and block."""
    return (
        Window.partitionBy(*by, "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def preceding_blocks_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over the group's preceding blocks. Expects one row per group and block."""
    return (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _all_blocks_window(by: Sequence[str]) -> WindowSpec:
    return preceding_blocks_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``row_no`` within each group, and the group's size as ``group_rows``."""
    blocks = materialize(assign_blocks(rows, by, order_by))
    block_sizes = blocks.groupBy(*by, "block").agg(
        F.count("*").alias("size"), F.min("position").alias("start")
    )
    offsets = block_sizes.select(
        *by,
        "block",
        (
            F.zeroifnull(F.sum("size").over(preceding_blocks_window(by)))
            - F.col("start")
        ).alias("offset"),
        F.sum("size").over(_all_blocks_window(by)).alias("group_rows"),
    )
    return blocks.join(offsets, [*by, "block"]).select(
        *rows.columns,
        (F.col("position") + F.col("offset")).alias("row_no"),
        "group_rows",
    )


def accumulate(
    blocks: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums and maxima over materialized blocks.

    For each column in ``sum_cols``, add ``<name>_before`` (the sum over the group's preceding rows) and
    ``<name>_total``. For each column in ``peaks``, add ``<name>_before`` (the preceding maximum, or null).
    """
    row_window = preceding_rows_window(by)
    block_window = preceding_blocks_window(by)
    block_aggs, offset_cols, output_cols = [], [], []
    for name in sum_cols:
        block_aggs.append(F.sum(name).alias(name))
        offset_cols.append(
            F.zeroifnull(F.sum(name).over(block_window)).alias(f"{name}_carried")
        )
        offset_cols.append(
            F.sum(name).over(_all_blocks_window(by)).alias(f"{name}_total")
        )
        preceding_sum = F.col(f"{name}_carried") + F.zeroifnull(
            F.sum(name).over(row_window)
        )
        output_cols += [preceding_sum.alias(f"{name}_before"), F.col(f"{name}_total")]
    for name in peaks:
        block_aggs.append(F.max(name).alias(name))
        offset_cols.append(F.max(name).over(block_window).alias(f"{name}_carried"))
        output_cols.append(
            F.greatest(f"{name}_carried", F.max(name).over(row_window)).alias(
                f"{name}_before"
            )
        )
    offsets = (
        blocks.groupBy(*by, "block").agg(*block_aggs).select(*by, "block", *offset_cols)
    )
    return (
        blocks.join(offsets, [*by, "block"])
        .select(*blocks.columns, *output_cols)
        .drop("position", "block")
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Sort each group by ``order_by`` and add the running aggregates described in ``accumulate``."""
    return accumulate(
        materialize(assign_blocks(rows, by, order_by)), by, sum_cols, peaks
    )
