"""Per-user time-series features.

Events are aggregated by day or month before any window function runs, so the size of a user's window
partition is bounded by the date range, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null, is_finite, integer_divide
from holdfast.functions.times import day_of, in_date_range, start_of_day, month_of
from holdfast.operators.cleaning import filter_dated_events, fill_measures
from holdfast.operators.features import (
    FEATURE_UNITS,
    SUMMED_MEASURES,
    sum_totals,
    event_totals,
    features_from_totals,
)

TREND_WEEKS = 12
DAYS_PER_MASK = 63

# Optional forecast inputs in addition to the three base features.
RECENCY_SIGNALS = ("tenure_days", "days_since_event", "days_since_complaint")
TREND_SIGNALS = tuple(f"{unit}_slope" for unit in FEATURE_UNITS)
SIGNALS = (*RECENCY_SIGNALS, *TREND_SIGNALS)
SIGNAL_SETS = {
    "none": (),
    "recency": RECENCY_SIGNALS,
    "trends": TREND_SIGNALS,
    "both": SIGNALS,
}

# Models do not accept nulls, so users with no complaints get a sentinel recency of 100 years.
MISSING_RECENCY_DAYS = 36_500


def monthly_features(log: DataFrame) -> DataFrame:
    """Compute features and the label per user and calendar month, with month-over-month changes."""
    monthly_df = (
        fill_measures(filter_dated_events(log))
        .groupBy("user_id", month_of("event_time").alias("event_month"))
        .agg(*event_totals(), F.zeroifnull(F.max("churn_label")).alias("label"))
        .select("user_id", "event_month", *features_from_totals(), "label")
    )
    user_window = Window.partitionBy("user_id").orderBy("event_month")
    is_consecutive = F.add_months(F.lag("event_month").over(user_window), 1) == F.col(
        "event_month"
    )

    def lag_one_month(column: str) -> Column:
        return F.when(is_consecutive, F.lag(column).over(user_window))

    minutes = F.col("total_call_duration")
    previous_minutes = lag_one_month("total_call_duration")
    is_comparable = (
        is_finite(minutes) & is_finite(previous_minutes) & (previous_minutes > 0)
    )
    return monthly_df.withColumns(
        {
            "minutes_ratio": F.when(is_comparable, minutes / previous_minutes),
            "complaints_change": F.col("total_complaints")
            - lag_one_month("total_complaints"),
        }
    )


def rolling_features(log: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute features over the trailing ``window_days`` calendar days for each day a user was active."""
    trailing_window = (
        Window.partitionBy("user_id").orderBy("day_no").rangeBetween(1 - window_days, 0)
    )
    return (
        fill_measures(filter_dated_events(log))
        .groupBy("user_id", F.unix_date(day_of("event_time")).alias("day_no"))
        .agg(*event_totals())
        .select(
            "user_id",
            F.date_from_unix_date("day_no").alias("event_date"),
            *sum_totals(trailing_window),
        )
        .select("user_id", "event_date", "event_count", *features_from_totals())
    )


def recency(log: DataFrame, cutoff: date) -> DataFrame:
    """Compute tenure, recency, active days, longest gap and days since the last complaint, as of ``cutoff``.

    Each user's active days are packed into a few bitmasks to avoid shuffling one row per day.
    """
    spans_df = (
        filter_dated_events(log)
        .filter(F.col("event_time") < start_of_day(cutoff))
        .withColumn("days_ago", F.datediff(F.lit(cutoff), day_of("event_time")))
        .groupBy(
            "user_id", integer_divide(F.col("days_ago"), DAYS_PER_MASK).alias("span")
        )
        .agg(
            F.bit_or(F.expr(f"shiftleft(1L, days_ago % {DAYS_PER_MASK})")).alias(
                "active"
            ),
            F.max("days_ago").alias("oldest"),
            F.min("days_ago").alias("newest"),
            F.min(F.when(F.col("complaint_flag") > 0, F.col("days_ago"))).alias(
                "newest_complaint"
            ),
        )
    )
    # In the mask's binary string, each gap between active days is zero or more 0s followed by a 1.
    gap_matches = F.regexp_extract_all(F.bin("active"), F.lit("(?<=1)0*1"), 0)
    gap_within_span = F.array_max(F.transform(gap_matches, F.length))
    gap_between_spans = F.col("newest") - F.lag("oldest").over(
        Window.partitionBy("user_id").orderBy("span")
    )
    return (
        spans_df.withColumn("gap", F.greatest(gap_within_span, gap_between_spans))
        .groupBy("user_id")
        .agg(
            F.max("oldest").alias("tenure_days"),
            F.min("newest").alias("days_since_event"),
            F.sum(F.bit_count("active")).alias("active_days"),
            F.max("gap").alias("longest_gap_days"),
            F.min("newest_complaint").alias("days_since_complaint"),
        )
    )


def _week_since(start: date) -> Column:
    return integer_divide(F.datediff(day_of("event_time"), F.lit(start)), 7).cast("int")


def _slopes(week_index: Column, num_weeks: int) -> dict[str, Column]:
    """Build least-squares slope aggregates over clean events, ignoring those with a null ``week_index``."""
    centered_week = week_index - (num_weeks - 1) / 2
    sum_of_squares = num_weeks * (num_weeks**2 - 1) / 12
    return {
        name: finite_or_null(F.sum(centered_week * F.col(measure)) / sum_of_squares)
        for name, measure in zip(TREND_SIGNALS, SUMMED_MEASURES.values())
    }


def usage_trends(
    log: DataFrame, cutoff: date, num_weeks: int = TREND_WEEKS
) -> DataFrame:
    """Compute least-squares slopes of each user's weekly sums over the weeks before ``cutoff``.

    Inactive weeks count as 0. All users share the same week indices, so a slope is a weighted sum
    of the events and needs no intermediate weekly table. It is null if a measure is infinite.
    """
    if not 2 <= num_weeks <= 64:
        raise ValueError("a trend spans 2 to 64 weeks")
    start = cutoff - timedelta(weeks=num_weeks)
    slopes = [
        slope.alias(name) for name, slope in _slopes(F.col("week"), num_weeks).items()
    ]
    return (
        fill_measures(filter_dated_events(log))
        .filter(in_date_range("event_time", start, cutoff))
        .withColumn("week", _week_since(start))
        .groupBy("user_id")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, week)"))).alias("active_weeks"),
            *slopes,
        )
    )


def signal_aggregates(
    cutoff: date, signal_names: Sequence[str] = SIGNALS
) -> list[Column]:
    """Build aggregates that compute the named ``SIGNALS`` from a user's clean events as of ``cutoff``.

    They match the columns of ``recency`` and ``usage_trends`` with nulls filled, and can share a
    single ``groupBy`` with any other aggregates.
    """
    if not signal_names:
        return []
    event_day = F.when(F.col("event_time") < start_of_day(cutoff), day_of("event_time"))
    last_complaint = F.max(F.when(F.col("complaint_flag") > 0, event_day))
    start = cutoff - timedelta(weeks=TREND_WEEKS)
    slopes = _slopes(
        F.when(in_date_range("event_time", start, cutoff), _week_since(start)),
        TREND_WEEKS,
    )
    signals = {
        "tenure_days": F.datediff(F.lit(cutoff), F.min(event_day)),
        "days_since_event": F.datediff(F.lit(cutoff), F.max(event_day)),
        "days_since_complaint": F.coalesce(
            F.datediff(F.lit(cutoff), last_complaint), F.lit(MISSING_RECENCY_DAYS)
        ),
        **{name: F.zeroifnull(slope) for name, slope in slopes.items()},
    }
    return [signals[name].alias(name) for name in signal_names]
