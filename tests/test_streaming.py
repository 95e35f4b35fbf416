"""Test streaming jobs with late data, duplicates and clock skew."""

import os
from datetime import datetime, timedelta

import pytest
from holdfast.runtime import local_frame
from holdfast.sources import warehouse
from holdfast.sources.csv_logs import CSV_HEADER, watch_csv_logs
from holdfast.sources.published import Output, Table
from holdfast.streaming.common import watch_parquet
from holdfast.streaming.history import EventHistory, get_event_days
from holdfast.streaming.ingest import CleanIngest, FirstCopies, HourlyUsage
from holdfast.streaming.signals import ActivitySpells, RepeatComplaintAlerts
from tests.helpers import assert_rows, event, final_plan, make_log, corrupt_files


def january(day, hour=0):
    return datetime(2024, 1, day, hour)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on one new batch of events and returns the job's result table."""
    input_dir = str(tmp_path / "inbox")

    def run_batch(job, *events):
        make_log(spark, *events).coalesce(1).write.mode("append").parquet(input_dir)
        job.run(watch_parquet(spark, input_dir, warehouse.USAGE_LOG_SCHEMA))
        return job.result()

    return run_batch


def test_hourly_usage_counts_on_time_rows_and_quarantines_invalid_event_times(
    spark, tmp_path, feed
):
    job = HourlyUsage(spark, str(tmp_path))
    received_at = "2024-01-10 00:59:59"
    feed(
        job,
        event("far ahead", "2030-01-01", received=received_at),
        event("A", "2024-01-13 00:59:59", received=received_at),
    )
    feed(job, event("undated", None, received=received_at), event(None, received_at))
    hourly_df = feed(
        job,
        *[
            event(user, time, received=received_at)
            for user, time in [
                ("A", "2024-01-07 00:59:59"),
                ("late", "2024-01-07 00:59:58"),
            ]
        ],
    )
    assert_rows(
        hourly_df.select("hour_start", "event_count"),
        [(january(7), 1), (january(13), 1)],
    )
    assert_rows(
        job.set_aside().select("user_id"), [("far ahead",), ("undated",), ("late",)]
    )


def test_out_of_order_backlog_loses_no_events_with_one_file_per_trigger(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    job = HourlyUsage(spark, str(tmp_path))
    for time in ("2024-01-01", "2024-12-31", "2024-12-31", "2024-01-01"):
        make_log(spark, event(time=time)).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    job.run(watch_parquet(spark, input_dir, warehouse.USAGE_LOG_SCHEMA, max_files=1))
    hourly_df = job.result().select("hour_start", "event_count")
    assert_rows(hourly_df, [(january(1), 2), (datetime(2024, 12, 31), 2)])
    assert Output(spark, str(tmp_path / "hours")).current().version == 4


def test_on_time_far_future_event_does_not_close_earlier_windows(spark, tmp_path, feed):
    job = HourlyUsage(spark, str(tmp_path))
    for time in ("2030-01-01", "2024-01-03", "2024-01-04", "2024-01-03"):
        hourly_df = feed(job, event(time=time)).select("hour_start", "event_count")
    assert_rows(
        hourly_df, [(january(3), 2), (january(4), 1), (datetime(2030, 1, 1), 1)]
    )


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path, kind):
    input_dir = tmp_path / "inbox"
    job = CleanIngest(spark, str(tmp_path))
    for user, age in [("fresh", timedelta(0)), ("restored", timedelta(days=30))]:
        df = make_log(spark, event(user)).coalesce(1)
        df.write.format(kind).option("header", True).save(str(input_dir / user))
        for file in (input_dir / user).iterdir():
            os.utime(file, ((datetime.now() - age).timestamp(),) * 2)
        if kind == "csv":
            job.run(watch_csv_logs(spark, str(input_dir)))
        else:
            job.run(watch_parquet(spark, str(input_dir), warehouse.USAGE_LOG_SCHEMA))
    assert_rows(job.result().select("user_id"), [("fresh",), ("restored",)])


def test_csv_ingest_replays_uncommitted_batch_idempotently(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CleanIngest(spark, str(tmp_path))
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(f"{CSV_HEADER}\nA\n")
    job.run(watch_csv_logs(spark, str(input_dir)))
    # Simulate a crash between writing a batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "progress/clean/commits").iterdir():
        commit_file.unlink()
    (input_dir / "second.csv").write_text(f"{CSV_HEADER}\nB\n")
    job.run(watch_csv_logs(spark, str(input_dir)))
    assert_rows(
        job.result().select("file_name", "user_id"),
        [("first.csv", "A"), ("second.csv", "B")],
    )


def test_late_duplicates_and_undated_events_are_quarantined(spark, tmp_path, feed):
    job = FirstCopies(spark, str(tmp_path))
    invalid_events = [event("A", "2024-01-01", received="2024-01-09")] * 2 + [
        event("undated")
    ]
    events_df = feed(job, event("A", "2024-01-01"), event(None), *invalid_events)
    assert_rows(events_df, [event("A", "2024-01-01")[:6]])
    assert_rows(job.set_aside(), invalid_events)


def test_duplicates_are_dropped_throughout_allowed_lateness(spark, tmp_path, feed):
    job = FirstCopies(spark, str(tmp_path))
    feed(job, event("A", "2024-01-04", minutes=None, received="2024-01-01"))
    for user in "BC":
        feed(job, event(user, "2024-01-10", received="2024-01-07"))
    events_df = feed(
        job,
        *[
            event("A", "2024-01-04", minutes=m, received="2024-01-07")
            for m in (None, 0.0)
        ],
    )
    assert_rows(
        events_df.filter("user_id = 'A'").select("call_duration_mins"),
        [(None,), (0.0,)],
    )


def test_very_late_complaint_creates_and_updates_alerts(spark, tmp_path, feed):
    job = RepeatComplaintAlerts(spark, str(tmp_path))
    alerts_df = feed(
        job, *[event(time=f"2024-01-{day:02}", complaint=1) for day in (1, 14, 15)]
    )
    assert_rows(alerts_df, [("A", january(15), january(14), 2)])
    alerts_df = feed(
        job,
        *[
            event(time=f"2024-01-{day:02}", complaint=2, received="2024-09-01")
            for day in (8, 14)
        ],
    )
    assert_rows(
        alerts_df,
        [
            ("A", january(8), january(1), 2),
            ("A", january(14), january(8), 2),
            ("A", january(15), january(14), 3),
        ],
    )


def test_delayed_event_merges_two_sessions(spark, tmp_path, feed):
    job = ActivitySpells(spark, str(tmp_path))
    assert (
        feed(
            job, event(time="2024-01-01"), event(time="2024-01-16", complaint=None)
        ).count()
        == 2
    )
    sessions_df = feed(
        job, event(time="2024-01-15", complaint=1, received="2024-01-17")
    )
    assert_rows(sessions_df, [("A", january(1), january(16), 3, 1)])
    assert [job.silent_users(january(day).date()).count() for day in (30, 31)] == [0, 1]


def test_history_lookup_reads_only_batches_for_requested_days(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path))
    batches = [
        make_log(spark, event(time=f"2024-01-0{day}")).coalesce(1)
        for day in (1, 2, 3, 2)
    ]
    for batch_id, batch_df in enumerate(batches):
        history.add(batch_id, batch_df)
    matched_df = history.on(get_event_days(batches[1]))
    assert matched_df.count() == len(matched_df.inputFiles()) == 2


def test_history_compacts_small_batches_and_ignores_replays(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), batches_per_part=3)
    batches = [make_log(spark, event(time=f"2024-01-0{day}")) for day in range(1, 8)]
    for batch_id in [*range(7), 6, 0]:
        history.add(batch_id, batches[batch_id])
    assert len(Output(spark, str(tmp_path)).folders()) == 3
    assert_rows(
        history.read().select("event_time"), [(january(day),) for day in range(1, 8)]
    )
    assert_rows(history.on(get_event_days(batches[4])), batches[4])
    assert "PartitionFilters: [isnotnull(day_no" in final_plan(
        history.on(get_event_days(batches[4]))
    )


@pytest.mark.parametrize(
    "job_type, table",
    [
        (FirstCopies, "events"),
        (RepeatComplaintAlerts, "complaints"),
        (ActivitySpells, "spells"),
    ],
)
def test_batch_prunes_history_partitions_outside_its_time_range(
    spark, tmp_path, feed, job_type, table
):
    job = job_type(spark, str(tmp_path))
    feed(
        job, *[event(time=f"2024-{month:02}-01", complaint=1) for month in range(1, 12)]
    )
    *old_files, _ = sorted((tmp_path / table).glob("data/*/*=*/*.parquet"))
    original_contents = {file: file.read_bytes() for file in old_files}
    corrupt_files(*old_files)
    result_df = feed(
        job,
        event(time="2024-11-01", complaint=1),
        event(time="2024-11-02", complaint=1),
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        len(old_files) == 10
        and result_df.count() == {"events": 12, "complaints": 1, "spells": 11}[table]
    )
