"""Isotonic calibration: the non-decreasing mapping from scores to churn rates that minimizes squared error.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose rates do not increase, and its
result is independent of merge order. Blocks of sorted scores are therefore pooled in parallel, then
adjacent blocks are merged until each group is a single sequence. MLlib's estimator fits only one
group and runs its final pass on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import integer_divide
from holdfast.operators.ordering import accumulate, assign_blocks
from holdfast.runtime import materialize

BLOCKS_PER_MERGE = 64


def _pool_adjacent_violators(pools: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge all runs of non-increasing rates in vectorized passes until the rates are strictly increasing.

    Each pool takes its remaining columns from its first row.
    """

    def pool_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        first_indices = np.arange(len(pdf))
        row_counts = pdf["row_count"].to_numpy()
        churners = pdf["churners"].to_numpy()
        while len(
            starts := np.flatnonzero(np.diff(churners / row_counts, prepend=-1) > 0)
        ) < len(first_indices):
            first_indices = first_indices[starts]
            row_counts = np.add.reduceat(row_counts, starts)
            churners = np.add.reduceat(churners, starts)
        return pdf.iloc[first_indices].assign(row_count=row_counts, churners=churners)

    return pools.groupBy(*group_cols).applyInPandas(pool_group, pools.schema)


def calibrate(scored: DataFrame, group_cols: Sequence[str] = ("scorer",)) -> DataFrame:
    """Return the ``row_count``, ``churners`` and ``calibrated`` rate for each group and distinct score."""
    counts = scored.groupBy(*group_cols, "score").agg(
        F.count("*").alias("row_count"), F.sum("label").alias("churners")
    )
    blocks = materialize(assign_blocks(counts, group_cols, ["score"]))
    block_keys = [*group_cols, "block"]
    block_no = F.row_number().over(Window.partitionBy(*group_cols).orderBy("block")) - 1
    spans = (
        blocks.select(*block_keys)
        .distinct()
        .withColumn("span", block_no.cast("bigint"))
    )
    max_span = spans.agg(F.max("span")).first()[0]

    pools = _pool_adjacent_violators(blocks.drop("score"), block_keys).join(
        spans, block_keys
    )
    while max_span:
        pools = _pool_adjacent_violators(
            pools.withColumn("span", integer_divide(F.col("span"), BLOCKS_PER_MERGE)),
            [*group_cols, "span"],
        )
        max_span //= BLOCKS_PER_MERGE

    # Rates increase across pools, so a running maximum forward-fills each pool's rate to its scores.
    pool_rates = pools.select(
        "position", (F.col("churners") / F.col("row_count")).alias("rate")
    )
    with_rates = materialize(blocks.join(pool_rates, "position", "left"))
    return accumulate(with_rates, group_cols, peaks=["rate"]).select(
        *group_cols,
        "score",
        "row_count",
        "churners",
        F.greatest("rate", "rate_before").alias("calibrated"),
    )
