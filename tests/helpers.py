"""Test helpers for comparing results and building small inputs."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pytest

from holdfast import runtime
from holdfast.operators import ordering
from holdfast.runtime import local_frame
from holdfast.sources import warehouse


def sample_dir(name: str) -> str:
    """Return the path of the sample warehouse ``name``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def as_if_huge(spark) -> Iterator[None]:
    """Simulate large-scale execution on small data: small blocks, no partition coalescing, no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "BLOCK_ROWS", 16)
        patch.setattr(runtime, "BROADCAST_BYTES", -1)
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)


@contextmanager
def running_ahead(
    request, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each ``name`` in the module's selected tests and yield the futures by name.

    On small data, queries spend most of their time in single-threaded planning, so several run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    )
    pool = ThreadPoolExecutor(runtime.CONCURRENT_JOBS)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def sql_table(data_dir: str, query: str):
    """Run a DuckDB query against a warehouse and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return connection.sql(query).to_arrow_table()


def sql_frame(data_dir: str, query: str):
    """Run a DuckDB query against a warehouse and return a pandas DataFrame."""
    return sql_table(data_dir, query).to_pandas()


def _sort_key(row):
    exact_keys = [
        (value is not None, str(value))
        for value in row
        if not isinstance(value, (float, list))
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v, i)
        for i, v in enumerate(row)
        if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _values_match(actual, expected) -> bool:
    if isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists are equal, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = sql_table(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows(df, list(zip(*[column.to_pylist() for column in expected.columns])))


def pairwise_auc(scores, labels) -> float | None:
    """Compute the AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def event(
    user="A", time=None, minutes=1.0, megabytes=1.0, complaint=0, label=0, received=None
) -> tuple:
    """Build a usage row. Timestamps are ISO strings, and ``received`` defaults to the event time."""
    event_time = time and datetime.fromisoformat(time)
    received_at = datetime.fromisoformat(received or time or "2024-01-01")
    return user, event_time, minutes, megabytes, complaint, label, received_at


def make_log(spark, *events):
    """Build a usage log DataFrame from ``event`` rows."""
    return local_frame(spark, events, warehouse.USAGE_LOG_SCHEMA.toDDL())


def final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def corrupt_files(*files: Path) -> None:
    """Corrupt data files, preserving their size and timestamps, to verify that a job does not read them."""
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
