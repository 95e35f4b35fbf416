"""Streaming jobs that clean, aggregate and deduplicate the usage log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import hour_of
from holdfast.operators.cleaning import clean_log, fill_measures
from holdfast.operators.features import event_totals
from holdfast.runtime import broadcast_if_small, materialize
from holdfast.sources.published import KeyedTable
from holdfast.sources.schema import LOG_COLUMNS
from holdfast.streaming.common import OnTimeJob, StreamJob, on_time_events
from holdfast.streaming.history import EventHistory, get_event_days

EVENT_KEY_BYTES = 16


class CleanIngest(StreamJob):
    """Cleans incoming events and appends them to the clean table exactly once."""

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        return [self._append("clean", clean_log(events))]

    def result(self) -> DataFrame:
        return self._appended("clean")


class HourlyUsage(OnTimeJob):
    """Aggregates on-time events by hour. Totals are upserted as they change, so partial hours are visible.

    Whether a row is included depends only on its own event and arrival times, so files may arrive in any
    order. State is never evicted and grows by one row per hour, or 8,760 rows a year.
    """

    @cached_property
    def _hours(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/hours", ["hour_start"])

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        hourly_totals = (
            fill_measures(on_time_events(events))
            .groupBy(hour_of("event_time").alias("hour_start"))
            .agg(*event_totals())
        )
        upsert_query = self._each_batch(
            "hours", hourly_totals, lambda updates, _: self._hours.upsert(updates)
        )
        return [upsert_query, self._start_side_table(events)]

    def result(self) -> DataFrame:
        return self._hours.read()


class FirstCopies(OnTimeJob):
    """Deduplicates on-time events, regardless of how often or in what order they are delivered.

    Each batch is compared with earlier output for the same event days, users and timestamps. Spark's
    streaming ``dropDuplicates`` would shuffle all duplicates of an event to one task, causing skew, whereas
    an aggregation combines them before the shuffle.
    """

    @cached_property
    def _passed(self) -> EventHistory:
        return EventHistory(self.spark, f"{self.folder}/events")

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        on_time = on_time_events(events).select(*LOG_COLUMNS)
        return [
            self._each_batch("events", on_time, self._pass_on),
            self._start_side_table(events),
        ]

    def _pass_on(self, batch_df: DataFrame, batch_no: int) -> None:
        if self._passed.has(batch_no):
            return
        events = materialize(batch_df.distinct())
        if self._passed.exists():
            events = events.subtract(self._passed_at_the_times_of(events))
        self._passed.add(batch_no, events)

    def _passed_at_the_times_of(self, events: DataFrame) -> DataFrame:
        join_key = F.xxhash64("user_id", "event_time")
        batch_keys = broadcast_if_small(
            events.select(join_key.alias("moment")), EVENT_KEY_BYTES * events.count()
        )
        return self._passed.on(get_event_days(events)).join(
            batch_keys, join_key == F.col("moment"), "left_semi"
        )

    def result(self) -> DataFrame:
        return self._passed.read()
