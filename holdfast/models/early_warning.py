"""Backtests a forest day by day to measure how early it would have flagged each churner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import day_of, in_date_range
from holdfast.models.node_table import NodeForest
from holdfast.operators.cleaning import clean_log
from holdfast.operators.features import sum_totals, event_totals, features_from_totals


def compute_lead_times(
    forest: NodeForest, log: DataFrame, start: date, end: date
) -> DataFrame:
    """One row per user with events from ``start`` up to ``end``, and the days on which they were flagged.

    Events are reduced to days first, so the calendar bounds each user's window and number of scores.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user_id")
    is_scored = F.col("churn_date").isNull() | (day < F.col("churn_date"))
    daily_features = (
        clean_log(log.filter(in_date_range("event_time", start, end)))
        .groupBy("user_id", day_of("event_time").alias("day"))
        .agg(*event_totals(), F.bool_or(F.col("churn_label") == 1).alias("churns"))
        .select(
            "user_id",
            day,
            *sum_totals(user_window.orderBy(day)),
            F.min(F.when(F.col("churns"), day)).over(user_window).alias("churn_date"),
            F.min(day).over(user_window).alias("first_day"),
        )
        # Always keep the first day, so that a user who churned on that day still has a row.
        .filter(is_scored | (day == F.col("first_day")))
        .select("user_id", day, "churn_date", *features_from_totals())
    )
    is_flagged = is_scored & (F.col("prediction") == 1)
    return (
        forest.score(daily_features, "day", "churn_date")
        .groupBy("user_id", "churn_date")
        .agg(
            F.count_if(is_scored).alias("scored_days"),
            F.count_if(is_flagged).alias("flagged_days"),
            F.min(F.when(is_flagged, day)).alias("first_flagged_on"),
        )
        .withColumn("lead_days", F.datediff("churn_date", "first_flagged_on"))
    )
