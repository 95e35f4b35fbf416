"""Approximate aggregates from fixed-size, mergeable sketches, where exact results need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.functions.times import day_of, month_of
from holdfast.operators.cleaning import filter_dated_events, drop_keyless
from holdfast.operators.metrics import concordant_pairs, auc_from_pairs
from holdfast.operators.targeting import HIGH_VALUE_QUANTILE
from holdfast.runtime import broadcast_if_small, materialize
from holdfast.sources.schema import METERED_COLUMNS

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# A distinct-count sketch keeps 2^14 hashes: it is exact below that, and has a standard error of 0.8% above.
DISTINCT_SKETCH_BITS = 14

# Per-task sketches are merged into this many groups before the final merge, regardless of the task count.
MERGE_GROUPS = 256


def estimate_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = ("scorer",), bins: int = 1000
) -> DataFrame:
    """Compute exact counts and ``approx_auc`` per group in one pass, without sorting the scores.

    Each label's scores are summarized as ``bins / 2`` evenly spaced quantiles, which form the steps of
    the ROC curve. With the defaults, the AUC error is at most 0.003 for any distribution.
    """
    num_quantiles = bins // 2
    midpoints = ", ".join(f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles))
    quantiles_df = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(
            "score", F.expr(f"array({midpoints})"), RANK_ACCURACY
        ).alias("scores"),
    )
    is_churner = F.col("label") == 1
    row_count = F.col("rows")
    lower_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        quantiles_df.select(
            *group_cols, "label", "rows", F.explode("scores").alias("score")
        )
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(is_churner).alias("churners"),
            F.count_if(~is_churner).alias("stayers"),
            F.max(F.when(is_churner, row_count).otherwise(0)).alias("churner_rows"),
            F.max(F.when(~is_churner, row_count).otherwise(0)).alias("stayer_rows"),
        )
        .withColumn(
            "won",
            concordant_pairs(F.zeroifnull(F.sum("stayers").over(lower_scores_window))),
        )
        .groupBy(*group_cols)
        .agg(
            (F.max("churner_rows") + F.max("stayer_rows")).alias("row_count"),
            F.max("churner_rows").alias("churners"),
            auc_from_pairs(F.col("won")).alias("approx_auc"),
        )
    )


def monthly_value_cutoffs(
    log: DataFrame, probability: float = HIGH_VALUE_QUANTILE
) -> DataFrame:
    """Estimate each month's high-value threshold in call minutes, with the exact user count at or above it."""
    values_df = materialize(
        filter_dated_events(log)
        .groupBy("user_id", month_of("event_time").alias("event_month"))
        .agg(
            F.zeroifnull(F.sum(finite_or_null(F.col("call_duration_mins")))).alias(
                "value"
            )
        )
        .drop("user_id")
    )
    cutoffs_df = values_df.groupBy("event_month").agg(
        F.count("*").alias("users"),
        F.percentile_approx("value", probability, RANK_ACCURACY).alias("value_cutoff"),
    )
    return (
        values_df.join(broadcast_if_small(cutoffs_df), "event_month")
        .groupBy(*cutoffs_df.columns)
        .agg(
            F.count_if(F.col("value") >= F.col("value_cutoff")).alias(
                "high_value_users"
            )
        )
    )


def estimate_active_users(log: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each date's event count and approximate distinct users, daily and over the trailing ``window_days``.

    One sketch is built per day; only the sketches are merged across the window, which includes the date itself.
    """
    daily_df = (
        filter_dated_events(log).groupBy(day_of("event_time").alias("day"))
        # Hash the keys first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("user_id"), DISTINCT_SKETCH_BITS).alias(
                "users"
            ),
        )
    )
    is_same_day = F.col("day") == F.col("event_date")

    def estimate_distinct(sketches: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketches, DISTINCT_SKETCH_BITS)
        )

    return (
        daily_df.withColumn(
            "event_date",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("event_date")
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("event_count"),
            estimate_distinct(F.when(is_same_day, F.col("users"))).alias("daily_users"),
            estimate_distinct(F.col("users")).alias(f"users_{window_days}_days"),
        )
        .filter(F.col("event_count").isNotNull())
    )


def estimate_usage_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate monthly percentiles of minutes and megabytes per event, ignoring non-finite values."""

    def profile_measure(measure: str) -> Column:
        values = finite_or_null(F.col(measure)).cast("double")
        estimates = F.percentile_approx(
            values, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(values).alias("value_count"),
            estimates.alias("estimates"),
        )

    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)), F.col("estimates")
    )
    return (
        filter_dated_events(log)
        .groupBy(month_of("event_time").alias("event_month"))
        .agg(F.array(*map(profile_measure, METERED_COLUMNS)).alias("profiles"))
        .select("event_month", F.inline("profiles"))
        .select("*", F.explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("event_month", "measure", "pct", "value_count", "estimate")
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every user with at least ``min_share`` of the keyed rows, and none with less than half of that.

    Frequent-item sketches avoid shuffling all users. They are sized to keep the count error
    below a quarter of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
    )
    return (
        drop_keyless(log)
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(user_id, {max_tracked})").alias("summary"),
        )
        # Without a grouping key, Spark fails to merge the sketch of an empty partition.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_expr).alias("heaviest"))
        .select(F.inline("heaviest").alias("user_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
