"""Tests for jobs that write data: published output, idempotency and failure recovery."""

import gzip
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.models.artifact import load_artifact, score_log
from holdfast.models.registry import Registry
from holdfast.operators.features import build_user_features
from holdfast.plans import ingest, scoring, training, user_tables
from holdfast.plans.scheduled import RunStopped, ScheduledRun
from holdfast.queries import features_sql, modelling, scoring_sql, shared_sql
from holdfast.queries import scoring as scoring_queries
from holdfast.sources import warehouse
from holdfast.sources.arrivals import monthly_arrivals
from holdfast.sources.csv_logs import CSV_HEADER
from holdfast.sources.files import Folder
from holdfast.sources.published import KeyedTable, Output, Table, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    event,
    make_log,
    sample_dir,
    corrupt_files,
    sql_frame,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).withColumn(
                "id", F.expr("if(id = 99, raise_error('disk full'), id)")
            )
        )
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_table_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("left here by someone else")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_df = table.read()
    original_folders = table.folders()
    table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert (original_df.first().id, table.read().first().id) == (0, 1)
    assert table.superseded() == original_folders and (tmp_path / "notes.txt").exists()


def test_current_returns_latest_commit(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.published()
    for version in range(1, 20):
        output.commit({}, number=version)
        assert (output.current().version, output.current().notes) == (
            version,
            {"number": version},
        )


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3), {}
    for step in range(8):
        changes = {
            key: None if (key + step) % 3 == 0 else step
            for key in range(step % 4, step % 4 + 4)
        }
        table.upsert(
            runtime.local_frame(spark, list(changes.items()), "key int, value int"),
            F.isnull("value"),
        )
        expected |= changes
        assert_rows(
            read_table(spark, str(tmp_path)),
            [item for item in expected.items() if item[1] is not None],
        )
        assert len(Output(spark, str(tmp_path)).folders()) <= 3


def test_small_changes_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=3)
    output = Output(spark, str(tmp_path))
    table.upsert(spark.range(100_000))
    (base_folder,) = output.folders()
    for key in range(6):
        table.upsert(spark.range(key, key + 1), delete_where=F.lit(True))
    assert base_folder in output.folders() and len(output.folders()) <= 3
    assert table.read().agg(F.count("*"), F.min("id")).first() == (99_994, 6)


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with Folder.scratch(spark, "test") as folder:
        folder.create_text("a/b.txt", "größe")
        assert folder.read_text("a/b.txt") == "größe" and folder.path.startswith(
            runtime.shared_folder(spark)
        )
        with pytest.raises(FileExistsError):
            folder.create_text("a/b.txt", "")
    assert not folder.exists(".")


def test_arrivals_are_partitioned_by_month(spark):
    rows = [
        event(received=time)
        for time in ("2025-01-01", "2024-12-31 23:59:59.999999", "2024-12-01")
    ]
    with monthly_arrivals(make_log(spark, *rows)) as arrivals:
        assert list(arrivals) == [date(2024, 12, 1), date(2025, 1, 1)]
        december, january = arrivals.values()
        assert_rows(december, rows[1:])
        assert_rows(january, rows[:1])
        assert set(december.inputFiles()).isdisjoint(january.inputFiles())


def test_late_rows_land_in_event_day_partition_and_reload_is_idempotent(
    spark, tmp_path
):
    log = make_log(
        spark,
        event("A", "2024-11-30"),
        event("B", "2024-11-30", received="2024-12-31 23:59:59"),
    )
    for month, row_count in [(11, 1), (12, 2), (11, 2), (12, 2)]:
        ingest.load_month(log, date(2024, month, 1), str(tmp_path))
        assert_rows(
            ingest.daily_totals(spark, str(tmp_path)).select("event_day", "row_count"),
            [("2024-11-30", row_count)],
        )
    assert all(
        (Path(folder) / "event_day=2024-11-30").is_dir()
        for folder in Output(spark, str(tmp_path)).folders()
    )


def test_load_month_appends_deliveries_and_replaces_only_named_ones(spark, tmp_path):
    def load_delivery(users, delivery=None, month="05"):
        log = make_log(spark, *[event(user, f"2024-{month}-02") for user in users])
        ingest.load_month(log, MAY, str(tmp_path), delivery)
        return "".join(
            sorted(row.user_id for row in read_table(spark, str(tmp_path)).collect())
        )

    assert [
        load_delivery("AAB"),
        load_delivery("C"),
        load_delivery("ABA"),
        load_delivery("Z", month="06"),
    ] == ["AAB", "AABC", "AABC", "AABC"]
    assert [
        load_delivery("X", "east"),
        load_delivery("XY", "east"),
        load_delivery("", "east"),
    ] == ["AABCX", "AABCXY", "AABCXY"]


def test_interrupted_backfill_commits_months_atomically_and_can_be_rerun(
    spark, tmp_path, monkeypatch
):
    log = make_log(
        spark,
        *[
            event("A", "2024-04-30", received=f"2024-0{month}-01")
            for month in (5, 5, 6)
        ],
    )
    original_commit = Output.commit

    def fail_after_first_commit(output, *args, **kwargs):
        if output.exists():
            raise OSError("power cut")
        original_commit(output, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Output, "commit", fail_after_first_commit)
        ingest.backfill_months(log, str(tmp_path))
    assert ingest.daily_totals(spark, str(tmp_path)).first().row_count == 2
    assert ingest.backfill_months(log, str(tmp_path)) == [MAY, JUNE]
    ingest.load_month(log, date(2024, 5, 17), str(tmp_path))
    assert ingest.daily_totals(spark, str(tmp_path)).first()[:2] == ("2024-04-30", 3)


def test_rebuilding_one_snapshot_preserves_the_others(spark, tmp_path):
    def rebuild(cutoffs, **event_fields):
        table = user_tables.backfill_snapshots(
            make_log(spark, event(time="2024-04-01", **event_fields)),
            cutoffs,
            str(tmp_path),
        )
        return table.select("cutoff_date", "total_call_duration")

    rebuild([MAY, JUNE])
    assert_rows(rebuild([JUNE], minutes=7.0), [(MAY, 1.0), (JUNE, 7.0)])
    assert_rows(rebuild([MAY], label=1), [(JUNE, 7.0)])


def test_feature_store_merges_each_file_exactly_once_despite_failure(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store = user_tables.FeatureStore(spark, str(tmp_path / "store"))
    store.build(make_log(spark, event("A", label=None), event("B")))
    (inbox / "first.csv").write_text(f"{CSV_HEADER}\nA,,2,3,1,-1\n")
    assert [store.merge_csv(str(inbox)) for _ in range(2)] == [1, 0]
    expected = [("A", 2, 3.0, 2.0, 1, -1, "updated"), ("B", 1, 1.0, 1.0, 0, 0, "kept")]
    assert_rows(store.features(), expected)

    (inbox / "second.csv").write_text(f"{CSV_HEADER}\nC,,5,,,1\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *_: 1 / 0)
        store.merge_csv(str(inbox))
    assert_rows(store.features(), expected)
    assert store.merge_csv(str(inbox)) == 1
    assert_rows(
        store.features().select("user_id", "event_count"),
        [("A", 2), ("B", 1), ("C", 1)],
    )


def test_feature_store_deduplicates_files_by_name_and_content_without_rereading(
    spark, tmp_path
):
    store = user_tables.FeatureStore(spark, str(tmp_path / "store"))
    store.build(make_log(spark, event("A")))

    def merge_then_corrupt(**users_by_folder):
        files = [
            tmp_path / "inbox" / folder / "usage [1].csv.gz"
            for folder in users_by_folder
        ]
        for file, user in zip(files, users_by_folder.values()):
            file.parent.mkdir(parents=True)
            file.write_bytes(gzip.compress(f"{CSV_HEADER}\n{user},,1,1,0,0\n".encode()))
        merged_count = store.merge_csv(str(tmp_path / "inbox"))
        corrupt_files(*files)
        return merged_count

    merged_counts = [
        merge_then_corrupt(july="A"),
        merge_then_corrupt(august="B", copy="B"),
        merge_then_corrupt(again="A"),
        merge_then_corrupt(last="C"),
    ]
    assert merged_counts == [1, 1, 0, 1]
    assert_rows(
        store.features().select("user_id", "event_count"),
        [("A", 2), ("B", 1), ("C", 1)],
    )


def test_score_upsert_does_not_read_or_rewrite_unaffected_scorers(spark, tmp_path):
    rows = [("A", "", MAY, 0.1, 0), ("A", "a/b", JUNE, 0.2, 0)]
    history = runtime.local_frame(spark, rows, warehouse.SCORES_SCHEMA)
    output = Output(spark, str(tmp_path))
    scoring.upsert_scores(history, MAY, str(tmp_path))
    (unaffected_folder,) = output.folders()
    scoring.upsert_scores(history, JUNE, str(tmp_path))
    assert_rows(
        read_table(spark, str(tmp_path)),
        [(*row[:4], None, None, False) for row in rows],
    )
    corrupt_files(*Path(unaffected_folder).glob("*.parquet"))
    scoring.upsert_scores(history, JUNE, str(tmp_path))
    assert unaffected_folder in output.folders() and len(output.folders()) == 2


def test_label_notice_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    notices = warehouse.label_notices(spark, awkward_dir)
    table = user_tables.OutcomeTable(spark, str(tmp_path))
    table.build(warehouse.scoring_log(spark, awkward_dir))
    for condition in ("month(decided_at) > 2", "true", "month(decided_at) = 2"):
        table.apply(notices.where(condition))
    assert_matches_sql(table.read(), awkward_dir, features_sql.LABEL_NOTICE_MERGE)


def test_score_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    for month in (7, 1, 3, 4, 2, 4):
        scoring.upsert_scores(
            warehouse.score_history(spark, awkward_dir),
            date(2024, month, 15),
            str(tmp_path),
        )
    assert_matches_sql(
        read_table(spark, str(tmp_path)), awkward_dir, scoring_sql.CURRENT_SCORE_UPSERT
    )


def test_resumed_run_skips_completed_stages_and_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    logs = warehouse.usage_log(spark, awkward_dir), warehouse.scoring_log(
        spark, awkward_dir
    )
    baseline_run, interrupted_run = (
        ScheduledRun(*logs, str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    assert [row.finished_in for row in baseline_run.attempt().collect()] == [1, 1, 1, 1]
    with pytest.raises(
        RunStopped, match="attempt 1 was stopped during the model stage"
    ):
        interrupted_run.attempt(gate=lambda stage, rows: stage != "model")
    assert not Output(spark, interrupted_run.path("model")).exists()

    rerun_stages = []
    report = interrupted_run.attempt(
        gate=lambda stage, rows: rerun_stages.append(stage) is None
    )
    assert rerun_stages == ["model", "scores"] and [
        row.finished_in for row in report.collect()
    ] == [1, 1, 2, 2]
    for stage in ("clean", "features", "scores"):
        assert_rows(
            *[
                read_table(spark, run.path(stage))
                for run in (interrupted_run, baseline_run)
            ]
        )


def test_batch_scoring_covers_every_user_in_unlabelled_log(spark, data_dir):
    scored = scoring_queries.batch_score_job(spark, data_dir).collect()
    expected = sql_frame(
        data_dir, f"SELECT * EXCLUDE (event_count) FROM {shared_sql.SCORING_USERS}"
    )
    assert_rows([row[:4] for row in scored], expected.values.tolist())
    for *_, probability, prediction in (
        row for row in scored if all(map(math.isfinite, row[1:4]))
    ):
        assert 0 <= probability <= 1 and prediction == (probability > 0.5)


def test_forecast_does_not_leak_data_past_cutoff(spark, awkward_dir, tmp_path):
    log = warehouse.usage_log(spark, awkward_dir)
    pre_cutoff_log = log.where("event_time < '2024-05-01'")
    paths = str(tmp_path / "model"), str(tmp_path / "forecast")
    scoring.publish_forecast(log, JUNE, *paths)
    forecast = scoring.publish_forecast(log, MAY, *paths, horizon_days=20)
    assert_rows(
        forecast, scoring.forecast(pre_cutoff_log, MAY, 20)[1].drop("cutoff_date")
    )
    assert_rows(
        forecast,
        score_log(load_artifact(spark, paths[0]), pre_cutoff_log).join(
            forecast, "user_id", "left_semi"
        ),
    )
    assert_rows(
        read_table(spark, paths[1]).select("cutoff_date").distinct(), [(MAY,), (JUNE,)]
    )


def test_retention_list_ranks_top_call_duration_quartile_by_churn_risk(spark, data_dir):
    forecast = scoring_queries.churn_next_30_days_job(spark, data_dir).toPandas()
    active_users_sql = f"""SELECT user_id, {shared_sql.FEATURES} FROM {shared_sql.DATED_EVENTS}
        WHERE event_time < '2024-07-01'
        GROUP BY user_id HAVING count(*) FILTER (churn_label = 1) = 0 AND {shared_sql.HAS_FINITE_FEATURES}"""
    assert_rows(
        forecast.iloc[:, :4].values.tolist(),
        sql_frame(data_dir, active_users_sql).values.tolist(),
    )

    high_value_users = forecast[
        forecast.total_call_duration >= forecast.total_call_duration.quantile(0.75)
    ]
    ranked = high_value_users.sort_values(
        ["churn_probability", "user_id"], ascending=[False, True]
    )
    expected = ranked[["user_id", "total_call_duration", "churn_probability"]].assign(
        rank=range(1, len(ranked) + 1)
    )
    assert_rows(
        scoring_queries.high_value_churn_list_job(spark, data_dir),
        expected.values.tolist(),
    )


def test_challenger_is_promoted_only_if_auc_improves(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    inputs = warehouse.scoring_log(spark, data_dir), warehouse.label_notices(
        spark, data_dir
    )
    registry = Registry(spark, str(tmp_path))
    baseline_nodes = runtime.local_frame(
        spark, [(0, 1, True, -1, 0.0, 1, 1)], warehouse.NODES_SCHEMA
    )
    registry.add(baseline_nodes, promote=True)

    improved, tied = (
        training.retrain_and_promote(*inputs, registry).first() for _ in range(2)
    )
    assert improved.promoted and improved.deployed_auc == 0.5 and improved.new_auc > 0.7
    assert not tied.promoted and tied.deployed_auc == tied.new_auc == improved.new_auc
    assert (registry.versions(), registry.in_service(), registry.metrics(3)) == (
        [1, 2, 3],
        2,
        tied.asDict(),
    )

    registry.promote(1)
    assert_rows(
        registry.load().score(build_user_features(make_log(spark, event()))),
        [("A", 0.5, 0.5, 0)],
    )


def test_retraining_uses_latest_valid_notice_per_user(spark, data_dir):
    users = sql_frame(
        data_dir,
        f"FROM ({features_sql.LABEL_NOTICE_MERGE}) WHERE {shared_sql.HAS_FINITE_FEATURES}",
    ).dropna()
    report = modelling.retrain_and_promote_job(spark, data_dir).first()
    assert (report.users, report.churners) == (len(users), users.label.sum())
    assert report.promoted == (report.new_auc > report.deployed_auc)
