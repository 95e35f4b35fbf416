"""Streaming jobs that detect churn risk signals.

Late events can change earlier results, so these jobs upsert each batch into a state table instead of
finalizing windows.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import start_of_day, period_of
from holdfast.operators.activity import (
    REPEAT_WINDOW_DAYS,
    SESSION_GAP_DAYS,
    build_activity_intervals,
    distinct_complaints,
    merge_sessions,
    find_repeat_complaints,
    compute_session_changes,
)
from holdfast.runtime import broadcast_if_small, materialize
from holdfast.sources.published import KeyedTable
from holdfast.streaming.common import StreamJob, on_time_events
from holdfast.streaming.history import EventHistory, get_event_days


class RepeatComplaintAlerts(StreamJob):
    """Emits an alert for each complaint within seven days of the user's previous one, however late it arrives."""

    @cached_property
    def _complaints(self) -> EventHistory:
        return EventHistory(self.spark, f"{self.folder}/complaints")

    @cached_property
    def _alerts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/alerts", ["user_id", "event_time"]
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                "alerts", events.filter(F.col("complaint_flag") > 0), self._revise
            )
        ]

    def _revise(self, events: DataFrame, batch_no: int) -> None:
        """Recompute the alerts affected by a batch of complaints.

        A complaint affects only alerts in the following week, and each alert needs only a one-week lookback.
        """
        new_complaints = materialize(distinct_complaints(events))
        days = get_event_days(new_complaints)
        self._complaints.add(batch_no, new_complaints)

        # Recompute each user's complaint week and the next one. The previous week is read only for lookback.
        week = period_of("event_time", REPEAT_WINDOW_DAYS)
        join_keys = ["user_id", "week"]
        user_weeks = broadcast_if_small(
            new_complaints.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy("user_id", (week + F.col("step")).alias("week"))
            .agg(F.bool_or(F.col("step") >= 0).alias("affected"))
        )
        offsets = range(-REPEAT_WINDOW_DAYS, 2 * REPEAT_WINDOW_DAYS)
        history = self._complaints.on(
            {
                day - day % REPEAT_WINDOW_DAYS + offset
                for day in days
                for offset in offsets
            }
        )
        candidates = (
            history.withColumn("week", week)
            .join(user_weeks, join_keys, "left_semi")
            .distinct()
        )
        alerts = find_repeat_complaints(candidates).withColumn("week", week)
        self._alerts.upsert(
            alerts.join(user_weeks.filter("affected"), join_keys, "left_semi").drop(
                "week"
            )
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class ActivitySpells(StreamJob):
    """Groups each user's on-time events into sessions, using a two-week inactivity gap."""

    _KEY = ["user_id", "spell_start"]

    @cached_property
    def _spells(self) -> KeyedTable:
        end_period = period_of("spell_end", SESSION_GAP_DAYS)
        return KeyedTable(
            self.spark, f"{self.folder}/spells", self._KEY, period=end_period
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        activity = on_time_events(events).select(
            "user_id", "event_time", "complaint_flag"
        )
        return [self._each_batch("spells", activity, self._extend)]

    def _extend(self, events: DataFrame, batch_no: int) -> None:
        """Merge a batch into its users' sessions, deleting any session that was merged into another."""
        if self._spells.notes().get("batch_no") == batch_no:
            return
        if not self._spells.exists():
            self._spells.upsert(
                merge_sessions(build_activity_intervals(events)), batch_no=batch_no
            )
            return
        intervals = materialize(build_activity_intervals(events))
        changes = compute_session_changes(self._within_reach(intervals), intervals)
        self._spells.upsert(
            changes, delete_where=F.col("event_count").isNull(), batch_no=batch_no
        )

    def _within_reach(self, intervals: DataFrame) -> DataFrame:
        """Read these users' stored sessions, pruning those that timed out before the batch's earliest event."""
        (first_period,) = intervals.agg(
            F.min(period_of("spell_start", SESSION_GAP_DAYS))
        ).first()
        if first_period is None:
            return intervals
        return self._spells.read(
            broadcast_if_small(intervals.select("user_id")), since=first_period - 1
        )

    def result(self) -> DataFrame:
        return self._spells.read()

    def silent_users(self, as_of_date: date) -> DataFrame:
        """Return the inactive users, whose latest session timed out before the start of ``as_of_date``."""
        last_activity = (
            self.result()
            .groupBy("user_id")
            .agg(F.max("spell_end").alias("silent_since"))
        )
        return last_activity.filter(
            F.col("silent_since")
            < start_of_day(as_of_date - timedelta(SESSION_GAP_DAYS))
        )
