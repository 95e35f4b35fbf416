"""Shared source, trigger and late-data handling for the streaming jobs.

A job takes a streaming DataFrame and a folder for its output tables and checkpoints. ``start`` returns
the running queries. Restarting a job with the same folder resumes from its checkpoints.
"""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.functions.times import ON_TIME_HOURS, hours_interval
from holdfast.operators.cleaning import drop_keyless
from holdfast.sources.files import watch_options

logger = logging.getLogger(__name__)

# Applied only to config keys that are not already set on the session.
STREAM_DEFAULTS = {
    # State grows with the number of users, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # None of these jobs emit output when only the watermark advances.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the streaming defaults temporarily, since a query copies the session config at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STREAM_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land under ``folder`` as a stream.

    ``max_files`` caps the files per micro-batch, which limits reprocessing if a job fails during a backlog.
    """
    return (
        spark.readStream.schema(schema)
        .options(**watch_options(max_files))
        .parquet(folder)
    )


def is_on_time() -> Column:
    """Return whether ``event_time`` is within 72 hours before or after ``received_at``. Never null."""
    tolerance = hours_interval(ON_TIME_HOURS)
    received_at = F.col("received_at")
    return (
        F.col("event_time")
        .between(received_at - tolerance, received_at + tolerance)
        .eqNullSafe(True)
    )


def on_time_events(events: DataFrame) -> DataFrame:
    """Return the on-time events that have a user ID."""
    return drop_keyless(events).filter(is_on_time())


class StreamJob(ABC):
    """Base class for streaming jobs.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the queries run until stopped. Otherwise
    they process the available data and terminate, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, events: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run(self, events: DataFrame) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        queries = self.start(events)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
        query = writer.trigger(**self._trigger).start()
        logger.info("Streaming into %s/%s as query %s", self.folder, name, query.id)
        return query

    def _each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch's updated rows. It must tolerate a replay of its last batch."""
        with _stream_defaults(self.spark):
            return self._launch(
                name, df.writeStream.outputMode("update").foreachBatch(process_batch)
            )

    def _append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append to the Parquet table ``name``. Spark's file sink guarantees exactly-once output."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        with _stream_defaults(self.spark):
            return self._launch(name, writer)

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class OnTimeJob(StreamJob):
    """Base class for jobs that process on-time events and route other events with a user ID to a side table."""

    def _start_side_table(self, events: DataFrame) -> StreamingQuery:
        return self._append("set_aside", drop_keyless(events).filter(~is_on_time()))

    def set_aside(self) -> DataFrame:
        """Return the events with a user ID that had no timestamp, were late or were dated far in the future."""
        return self._appended("set_aside")
