"""Test the CLI end to end by chaining commands into typical operator workflows."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from holdfast.cli import main
from holdfast.models.registry import Registry
from holdfast.queries.catalog import all_queries
from holdfast.sources.csv_logs import CSV_HEADER
from holdfast.sources.published import read_table
from holdfast.sources.schema import SchemaError
from tests.helpers import assert_rows


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``~`` to a temporary directory and ``@`` to the warehouse path."""

    def run_command(command: str) -> None:
        main(
            [
                arg.replace("~", str(tmp_path)).replace("@", awkward_dir)
                for arg in command.split()
            ]
        )

    return run_command


@pytest.fixture
def rows(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name)).count()


def test_end_to_end_pipeline_from_mock_data_to_scores(
    spark, run, rows, capsys, tmp_path
):
    run("generate --output ~/csv --end 2024-07-01 --rows 2000 --users 100")
    run("clean --csv ~/csv --output ~/clean")
    run("features --csv ~/csv --output ~/features")
    run("train --csv ~/csv --model ~/model --trees 5")
    assert "accuracy" in capsys.readouterr().out
    for log_name in ("clean", "csv"):
        run(f"score --model ~/model --log ~/{log_name} --output ~/scores")
    assert [rows(name) for name in ("clean", "features", "scores")] == [2000, 100, 100]
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "output",
        "output",
    ]
    run("locate --path ~/scores")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "current",
        "superseded",
    ]
    with pytest.raises(SchemaError):
        run("score --model ~/model --log ~/features --output ~/scores")

    run("register --model ~/model --registry ~/models")
    run("score-in-service --registry ~/models --log ~/csv --output ~/reasons")
    score_dfs = [
        read_table(spark, str(tmp_path / name)) for name in ("scores", "reasons")
    ]
    assert_rows(*[df.select("user_id", "churn_probability") for df in score_dfs])
    assert Registry(spark, str(tmp_path / "models")).metrics(1)["users"] == 100


def test_printed_paths_are_readable_by_spark_and_scoring_validates_input(
    spark, run, capsys, tmp_path, awkward_dir
):
    def run_and_get_output_path(command: str) -> str:
        run(command)
        return capsys.readouterr().out.split()[-1]

    model = PipelineModel.load(
        run_and_get_output_path(
            "fit --log @/usage_log.parquet --model ~/model --trees 3 --seed 1"
        )
    )
    assert (model.stages[-1].getNumTrees, model.stages[-1].getSeed()) == (3, 1)

    log_df = spark.read.parquet(f"{awkward_dir}/usage_log.parquet")
    tz_aware_df = log_df.withColumn(
        "timestamp", log_df.event_time.cast("timestamp")
    ).drop("event_time", "received_at")
    tz_aware_df.write.parquet(str(tmp_path / "zoned"))
    scores_df = spark.read.parquet(
        run_and_get_output_path("score --model ~/model --log ~/zoned --output ~/scores")
    )
    assert scores_df.count() == model.transform(tz_aware_df).count()

    unlabelled_header = CSV_HEADER.removesuffix(",churn_label")
    swapped_header = unlabelled_header.replace(
        "call_duration_mins,data_usage_mb", "data_usage_mb,call_duration_mins"
    )
    for name, header in [("sound", unlabelled_header), ("swapped", swapped_header)]:
        (tmp_path / f"{name}.csv").write_text(f"{header}\nA,,2,5000,0\n")
    run("score --model ~/model --log ~/sound.csv --output ~/scores")
    with pytest.raises(Exception, match="CSV header does not conform"):
        run("score --model ~/model --log ~/swapped.csv --output ~/scores")
    assert read_table(spark, str(tmp_path / "scores")).first()[:3] == ("A", 2.0, 5000.0)


def test_loaders_read_only_latest_export(spark, run, rows, tmp_path):
    run("export --log @/usage_log.parquet --output ~/csv")
    run("generate --output ~/csv --end 2024-07-01 --rows 300 --users 10")
    run("archive --csv ~/csv --output ~/archive")
    run("load-strictly --csv ~/csv --output ~/strict")
    run("audit --csv ~/csv --output ~/audit")
    run("refresh-features --log ~/archive --csv ~/csv --folder ~/store")
    assert [rows(name) for name in ("archive", "strict", "store")] == [300, 300, 10]
    assert (
        read_table(spark, str(tmp_path / "audit")).groupBy().sum("row_count").first()[0]
        == 300
    )


def test_table_maintenance_and_forecast_commands(run, rows):
    log_option = "--log @/usage_log.parquet"
    run(f"backfill {log_option} --output ~/daily")
    run(f"load-month {log_option} --month 2024-02-01 --output ~/daily")
    run(
        f"snapshots {log_option} --cutoff 2024-05-01 --weeks 2 --horizon 14 --output ~/snapshots"
    )
    run(
        f"forecast {log_option} --cutoff 2024-05-01 --horizon 14 --model ~/model --output ~/forecast --trees 4"
    )
    run(f"retention-list {log_option} --cutoff 2024-05-01 --output ~/list --depth 2")
    run(f"backtest-list {log_option} --cutoff 2024-05-01 --signals both")
    run(
        f"scheduled-run {log_option} --scoring-log @/scoring_log.parquet --folder ~/run"
    )
    run(
        "apply-notices --log @/scoring_log.parquet --notices @/label_notices.parquet --folder ~/outcomes"
    )
    run(
        "upsert-scores --history @/score_history.parquet --scored-on 2024-02-15 --output ~/current"
    )
    run("query --name label_audit --data @ --output ~/audit")
    assert all(
        map(
            rows,
            (
                "daily",
                "snapshots",
                "forecast",
                "list",
                "run/scores",
                "outcomes",
                "current",
                "audit",
            ),
        )
    )


def test_ingestion_handover_lifetimes_and_settle_commands(run, rows):
    log_option = "--log @/usage_log.parquet"
    run(f"imitate {log_option} --output ~/mock")
    run("admit --deliveries ~/mock @/scoring_log.parquet --output ~/admitted")
    run("hand-over --log ~/admitted --model ~/handover --trees 2")
    run(f"score {log_option} --model ~/handover --output ~/scores")
    run(
        f"lifetimes {log_option} --start 2024-03-01 --cutoff 2024-05-01 --model ~/weibull --output ~/lifetimes"
    )
    run(
        f"settle {log_option} --history @/score_history.parquet --as-of 2024-05-01T12:00 --output ~/settled"
    )
    assert all(
        map(
            rows,
            (
                "admitted",
                "admitted/register",
                "scores",
                "weibull",
                "lifetimes",
                "settled",
            ),
        )
    )


def test_model_registry_and_streaming_commands(spark, run, rows, tmp_path, awkward_dir):
    run("register --nodes @/deployed_forest.parquet --registry ~/models")
    run(
        "retrain --log @/scoring_log.parquet --notices @/label_notices.parquet --registry ~/models"
    )
    run("promote --registry ~/models --version 1")
    assert Registry(spark, str(tmp_path / "models")).in_service() == 1

    for name in ("usage_log", "label_notices"):
        spark.read.parquet(f"{awkward_dir}/{name}.parquet").write.parquet(
            str(tmp_path / name)
        )
    spark.range(3).write.csv(str(tmp_path / "csv"), header=True)
    run("stream-csv --inbox ~/csv --folder ~ --max-files 2")
    run("stream-usage --job hourly --inbox ~/usage_log --folder ~")
    run("stream-usage --job spells --inbox ~/usage_log --folder ~")
    run("silent-users --folder ~ --cutoff 2024-07-01 --output ~/silent")
    run("stream-watchlist --inbox ~/usage_log --registry ~/models --folder ~")
    run(
        "stream-learning --inbox ~/usage_log --notices ~/label_notices --folder ~/online"
    )
    assert all(
        map(
            rows,
            ("clean", "hours", "set_aside", "silent", "watchlist", "online/scores"),
        )
    )


def test_query_reads_cutoff_and_spark_conf_from_args_file(
    spark, tmp_path, awkward_dir, configure
):
    configure("spark.sql.files.openCostInBytes", "1")
    (tmp_path / "options").write_text(
        "--cutoff=2000-01-03\n--conf=spark.sql.files.openCostInBytes=2"
    )
    output = str(tmp_path / "recency")
    main(
        f"query --name recency_features --data {awkward_dir} --output {output} @{tmp_path}/options".split()
    )
    assert read_table(spark, output).groupBy().min("days_since_event").first()[0] == 2
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "2"


def test_describe_lists_all_queries_and_prints_query_description(capsys):
    main(["describe"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["describe", "--name", "label_audit"])
    assert "One row per user" in capsys.readouterr().out


def test_errors_propagate_to_caller(run):
    with pytest.raises(AnalysisException):
        run("train --csv ~/absent")
    with pytest.raises(SystemExit):
        run("forecast --cutoff tomorrow")
    with pytest.raises(ValueError, match="label_audit takes no cutoff"):
        run("query --name label_audit --data @ --cutoff 2024-01-01")
