"""Churn signals in a user's event history: repeat complaints and long inactivity gaps between sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import hours_interval, period_of
from holdfast.operators.cleaning import filter_dated_events
from holdfast.operators.ordering import with_running_totals

REPEAT_WINDOW_DAYS = 7
SESSION_GAP_DAYS = 14


def distinct_complaints(log: DataFrame) -> DataFrame:
    """One row per user and time at which they complained."""
    return (
        filter_dated_events(log)
        .filter(F.col("complaint_flag") > 0)
        .select("user_id", "event_time")
        .distinct()
    )


def find_repeat_complaints(complaints: DataFrame) -> DataFrame:
    """Return distinct complaints made within seven days of the previous one, with its time and the 7-day count.

    Each complaint increments a running count at its event time and decrements it a week later. This needs
    one sort, whereas a sliding window would rescan a high-volume account's whole week for every complaint.
    """
    event_time = F.col("event_time")
    increment = F.struct(event_time.alias("moment"), F.lit(1).alias("change"))
    decrement = F.struct(
        (event_time + hours_interval(24 * REPEAT_WINDOW_DAYS)).alias("moment"),
        F.lit(-1).alias("change"),
    )
    deltas = complaints.select(
        "user_id", F.inline(F.array(increment, decrement))
    ).withColumn("event_time", F.when(F.col("change") == 1, F.col("moment")))
    running_counts = with_running_totals(
        deltas, ["user_id"], ["moment", F.desc("change")], ["change"], ["event_time"]
    )
    return running_counts.filter(
        event_time.isNotNull() & (F.col("change_before") > 0)
    ).select(
        "user_id",
        "event_time",
        F.col("event_time_before").alias("previous_time"),
        (F.col("change_before") + 1).alias("complaints_7_days"),
    )


def build_activity_intervals(
    log: DataFrame, gap_days: int = SESSION_GAP_DAYS
) -> DataFrame:
    """Pre-aggregate each user's events for ``merge_sessions``, in fixed periods too short to contain a session gap."""
    return (
        filter_dated_events(log)
        .groupBy("user_id", period_of("event_time", gap_days).alias("period"))
        .agg(
            F.min("event_time").alias("spell_start"),
            F.max("event_time").alias("spell_end"),
            F.count("*").alias("event_count"),
            F.zeroifnull(F.sum("complaint_flag")).alias("complaints"),
        )
        .drop("period")
    )


def merge_sessions(
    intervals: DataFrame, gap_days: int = SESSION_GAP_DAYS, **aggregates: Column
) -> DataFrame:
    """Merge each user's activity intervals or sessions that overlap or are at most ``gap_days`` apart.

    Additional ``aggregates`` are computed over the input rows of each merged session.
    """
    user_window = Window.partitionBy("user_id").orderBy("spell_start")
    previous_max_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence",
            F.col("spell_start") > previous_max_end + hours_interval(24 * gap_days),
        )
        .withColumn("spell_no", F.count_if("after_silence").over(user_window))
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("complaints").alias("complaints"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .drop("spell_no")
    )


def compute_session_changes(
    sessions: DataFrame, intervals: DataFrame, gap_days: int = SESSION_GAP_DAYS
) -> DataFrame:
    """Return the upserts and deletes that new intervals cause in a session table keyed by user and start time.

    New or updated sessions are upserts. Existing start times that no longer begin a session are
    deletes, marked by a null ``event_count``.
    """
    existing_sessions = sessions.withColumn("known_start", F.col("spell_start"))
    changed_sessions = merge_sessions(
        existing_sessions.unionByName(intervals, allowMissingColumns=True),
        gap_days,
        known_starts=F.collect_list("known_start"),
        has_grown=F.bool_or(F.isnull("known_start")),
    ).filter("has_grown")
    return (
        changed_sessions.withColumn(
            "start", F.explode(F.array_union(F.array("spell_start"), "known_starts"))
        )
        .withColumn(
            "event_count",
            F.when(F.col("start") == F.col("spell_start"), F.col("event_count")),
        )
        .withColumn("spell_start", F.col("start"))
        .select(*sessions.columns)
    )
