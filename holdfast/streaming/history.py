"""An append-only history table for streaming jobs, with lookups by event day."""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import period_of
from holdfast.sources.published import Table


def get_event_days(events: DataFrame) -> set[int]:
    """Return the distinct day numbers of the given timestamped events."""
    return {
        day
        for (day,) in events.select(period_of("event_time", days=1))
        .distinct()
        .collect()
    }


class EventHistory:
    """Stores each batch exactly once, partitioned by the day of its ``time`` column, which must not be null.

    A lookup lists only the parts that contain the requested days and reads only those partitions. The cost
    per batch therefore scales with the days it touches, not the age of the stream. Every
    ``batches_per_part`` batches are compacted into one part to limit the number of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "event_time",
        batches_per_part: int = 64,
    ):
        self._table = Table(spark, path)
        self._time = time
        self._batches_per_part = batches_per_part

    def _days_by_part(self) -> dict[str, list[int]]:
        return self._table.current().notes.get("days", {})

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._table.exists()

    def has(self, batch_no: int) -> bool:
        """Return whether the given batch has already been committed."""
        return batch_no <= self._table.current().notes.get("batch_no", -1)

    def add(self, batch_no: int, df: DataFrame) -> None:
        """Append the next batch. A replayed batch is skipped."""
        if self.has(batch_no):
            return
        batch_parts = [
            part for part in self._days_by_part() if part.startswith("batch-")
        ]
        if len(batch_parts) >= self._batches_per_part:
            self._store(
                f"before-{batch_no}",
                self._table.read(batch_parts),
                instead_of=batch_parts,
            )
        self._store(f"batch-{batch_no}", df, instead_of=[], batch_no=batch_no)

    def _store(
        self, part: str, df: DataFrame, instead_of: list[str], **metadata
    ) -> None:
        df = df.withColumn("day_no", period_of(self._time, days=1))
        staged, written_days = self._table.stage_divided(
            df.hint("rebalance", "day_no"), "day_no"
        )
        days = {
            name: part_days
            for name, part_days in self._days_by_part().items()
            if name not in instead_of
        }
        days[part] = sorted(map(int, written_days))
        self._table.amend(
            {**dict.fromkeys(instead_of), part: staged},
            df.schema,
            days=days,
            **metadata,
        )

    def on(self, days: Set[int]) -> DataFrame:
        """Read the stored rows for the given day numbers."""
        parts = [
            part
            for part, part_days in self._days_by_part().items()
            if not days.isdisjoint(part_days)
        ]
        return (
            self._table.read(parts)
            .filter(F.col("day_no").isin(sorted(days)))
            .drop("day_no")
        )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read().drop("day_no")
