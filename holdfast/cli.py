"""Command-line interface. Each command's options are derived from its function signature.

Exceptions are not caught, so a failed job ends with a traceback and a non-zero exit status.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import SEED
from holdfast.models.artifact import save_artifact
from holdfast.models.forest import FORECAST_FOREST_SETTINGS, ForestSettings
from holdfast.models.registry import Registry
from holdfast.operators.csv_checks import audit_files
from holdfast.operators.horizon import HORIZON_DAYS
from holdfast.operators.sampling import SPLITS
from holdfast.operators.timeline import SIGNAL_SETS
from holdfast.plans import ingest, intake, scoring, training, user_tables
from holdfast.plans.scheduled import ScheduledRun
from holdfast.queries.catalog import all_queries
from holdfast.runtime import get_or_create_session
from holdfast.sources import warehouse
from holdfast.sources.csv_logs import export_csv_log, watch_csv_logs
from holdfast.sources.logs import read_log, read_scoring_log
from holdfast.sources.published import Output, Table, read_table
from holdfast.sources.raw_lines import read_lines
from holdfast.sources.synthetic import LogProfile, generate_mock_log, profile_log
from holdfast.streaming.common import watch_parquet
from holdfast.streaming.ingest import CleanIngest, FirstCopies, HourlyUsage
from holdfast.streaming.learning import (
    MAX_TRAINING_USERS,
    OnlineLearner,
    union_usage_and_notices,
)
from holdfast.streaming.signals import ActivitySpells, RepeatComplaintAlerts
from holdfast.streaming.users import LiveFeatures, RiskWatchlist

COMMAND_REGISTRY: dict[str, Callable[..., None]] = {}

STREAMING_JOBS = {
    "features": LiveFeatures,
    "hourly": HourlyUsage,
    "first-copies": FirstCopies,
    "alerts": RepeatComplaintAlerts,
    "spells": ActivitySpells,
}

# A command's ``forest`` parameter expands to these options.
FOREST_OPTIONS = ("trees", "depth", "seed")

OPTION_CHOICES = {
    "job": STREAMING_JOBS,
    "name": all_queries(),
    "signals": SIGNAL_SETS,
    "split": SPLITS,
}

OPTION_HELP = {
    "as_of": "the time up to which events and their arrival are known",
    "csv": "a CSV usage log, or a folder of them",
    "cutoff": "the first day whose events are not yet known, such as 2024-07-01",
    "data": "the warehouse folder",
    "deliveries": "CSV files, folders of them, and typed tables",
    "delivery": "a name under which a later load replaces these rows",
    "depth": "the most levels of splits in a tree",
    "end": "the time of the latest possible event; now unless given",
    "every": 'keep running and look for new files this often, such as "1 minute"',
    "folder": "where the job keeps its tables and its progress",
    "history": "the table of past scores",
    "horizon": "days to look ahead",
    "inbox": "the folder in which new files land",
    "job": "which table to keep current",
    "log": "a usage log: CSV, Parquet, or a table that another command wrote",
    "max_files": "work off a backlog in batches of this many files",
    "max_training_users": "learn from at most this many users, those whose outcomes are newest",
    "min_rows": "the fewest rows with which a stage may be published",
    "model": "the folder of the saved model",
    "month": "any date in the month of arrival",
    "name": "a query, as listed by the describe command",
    "nodes": "a table with one row per tree node",
    "notices": "billing's outcomes, as Parquet",
    "output": "where to publish the result",
    "path": "where an output was published",
    "registry": "the folder of the model versions",
    "rows": "how many events to draw",
    "scored_on": "the date of the runs to take in",
    "scoring_log": "the usage log whose users are scored",
    "seed": "fixes every random draw",
    "signals": "what the forest is told besides the three features",
    "split": "hold users out by the hash of their key, or by Spark's sampler",
    "start": "the first day of the period observed",
    "trees": "the number of trees in the forest",
    "users": "how many users to draw the events from",
    "version": "the number of a stored model",
    "weeks": "how many weekly snapshots to build",
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command. If it takes ``spark``, a SparkSession is passed in."""
    COMMAND_REGISTRY[function.__name__.replace("_", "-")] = function
    return function


def _show_or_publish(df: DataFrame, output: str | None) -> None:
    if output:
        Table(df.sparkSession, output).replace(df)
    else:
        df.show(truncate=40)


@command
def generate(
    spark: SparkSession,
    output: str,
    end: datetime | None = None,
    rows: int = LogProfile.rows,
    users: int = LogProfile.users,
    seed: int = SEED,
) -> None:
    """Write a mock usage log as CSV."""
    export_csv_log(
        generate_mock_log(spark, LogProfile(end or datetime.now(), rows, users), seed),
        output,
    )


@command
def imitate(spark: SparkSession, log: str, output: str, seed: int = SEED) -> None:
    """Write a mock usage log as CSV, matching the size, value ranges and rates of a real log."""
    export_csv_log(
        generate_mock_log(spark, profile_log(read_log(spark, log)), seed), output
    )


@command
def clean(spark: SparkSession, csv: str, output: str | None = None) -> None:
    """Load and clean CSV logs, and report their row count, schema and first rows."""
    cleaned_df = ingest.run_cleaning(spark, csv)
    if output:
        Table(spark, output).replace(cleaned_df)


@command
def features(spark: SparkSession, csv: str, output: str | None = None) -> None:
    """Aggregate CSV logs into one feature row per user."""
    _show_or_publish(user_tables.run_features(spark, csv), output)


@command
def train(
    spark: SparkSession,
    csv: str,
    model: str | None = None,
    split: str = "hash",
    forest: ForestSettings = ForestSettings(),
) -> None:
    """Train the churn random forest on CSV logs and report its AUC and accuracy on held-out users."""
    run = training.run_training(spark, csv, forest, split)
    run.report.show()
    if model:
        save_artifact(spark, run.model, model, **run.report.first().asDict())


@command
def fit(
    spark: SparkSession, log: str, model: str, forest: ForestSettings = ForestSettings()
) -> None:
    """Train the churn random forest on all users in a log and save it."""
    training.train_artifact(read_log(spark, log), model, forest)


@command
def hand_over(
    spark: SparkSession, log: str, model: str, forest: ForestSettings = ForestSettings()
) -> None:
    """Train the churn model and export it for other teams as a validated Spark pipeline and a node table."""
    training.train_and_export(read_log(spark, log), model, forest)


@command
def tune(spark: SparkSession, log: str, model: str) -> None:
    """Tune the random forest's size by cross-validation and save the best model."""
    training.tune_hyperparameters(read_log(spark, log), model).show()


@command
def score(spark: SparkSession, model: str, log: str, output: str) -> None:
    """Score every user in a log with a saved model."""
    scoring.score_batch(spark, model, log, output)


@command
def forecast(
    spark: SparkSession,
    log: str,
    cutoff: date,
    model: str,
    output: str,
    horizon: int = HORIZON_DAYS,
    forest: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> None:
    """Forecast which users will churn within the horizon after a cutoff."""
    scoring.publish_forecast(
        read_log(spark, log), cutoff, model, output, horizon, forest
    )


@command
def lifetimes(
    spark: SparkSession, log: str, start: date, cutoff: date, model: str, output: str
) -> None:
    """Predict the remaining lifetime of users active at a cutoff, training on the preceding period."""
    scoring.publish_lifetimes(read_log(spark, log), start, cutoff, model, output)


@command
def settle(
    spark: SparkSession,
    history: str,
    log: str,
    as_of: datetime,
    output: str,
    horizon: int = HORIZON_DAYS,
) -> None:
    """Label each past forecast with the actual outcome observed in the log."""
    scoring.publish_outcomes(
        read_table(spark, history), read_log(spark, log), as_of, output, horizon
    )


@command
def retention_list(
    spark: SparkSession,
    log: str,
    cutoff: date,
    output: str,
    horizon: int = HORIZON_DAYS,
    signals: str = "none",
    forest: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> None:
    """Rank high-value users by churn risk."""
    scoring.publish_retention_list(
        read_log(spark, log), cutoff, output, horizon, SIGNAL_SETS[signals], forest
    )


@command
def backtest_list(
    spark: SparkSession,
    log: str,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    signals: str = "none",
    forest: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> None:
    """Report how many churned users the retention list for a past cutoff would have captured."""
    events_df = read_log(spark, log)
    backtest_df = scoring.backtest_retention_list(
        events_df, cutoff, horizon, SIGNAL_SETS[signals], forest
    )
    backtest_df.orderBy("list_percent").show()


@command
def scheduled_run(
    spark: SparkSession, log: str, scoring_log: str, folder: str, min_rows: int = 1
) -> None:
    """Start or resume the end-to-end scoring pipeline, stopping if a stage produces too few rows."""
    run = ScheduledRun(
        read_log(spark, log), read_scoring_log(spark, scoring_log), folder
    )
    run.attempt(gate=lambda stage, rows: rows >= min_rows).show()


@command
def audit(spark: SparkSession, csv: str, output: str | None = None) -> None:
    """Report each CSV file's header, row count and malformed records."""
    _show_or_publish(audit_files(read_lines(spark, csv)), output)


@command
def archive(spark: SparkSession, csv: str, output: str) -> None:
    """Convert CSV logs to a typed table, keeping every row."""
    ingest.archive_csv(spark, csv, output)


@command
def load_strictly(spark: SparkSession, csv: str, output: str) -> None:
    """Convert CSV logs to a typed table, quarantining malformed lines."""
    ingest.load_strictly(read_lines(spark, csv), output)


@command
def admit(spark: SparkSession, deliveries: list[str], output: str) -> None:
    """Ingest typed and CSV deliveries into one log, rejecting those that do not match the declared schema."""
    intake.ingest_paths(spark, deliveries, output).orderBy("accepted").show(truncate=40)


@command
def load_month(
    spark: SparkSession, log: str, month: date, output: str, delivery: str | None = None
) -> None:
    """Load the rows received in the given month into the clean daily table."""
    ingest.load_month(read_log(spark, log), month, output, delivery)


@command
def backfill(
    spark: SparkSession, log: str, output: str, delivery: str | None = None
) -> None:
    """Backfill the clean daily table with every month in a log."""
    ingest.backfill_months(read_log(spark, log), output, delivery)


@command
def export(spark: SparkSession, log: str, output: str) -> None:
    """Export a log as CSV that round-trips without data loss."""
    export_csv_log(read_log(spark, log), output)


@command
def snapshots(
    spark: SparkSession,
    log: str,
    cutoff: date,
    output: str,
    weeks: int = 1,
    horizon: int = HORIZON_DAYS,
) -> None:
    """Build the weekly training snapshots up to a cutoff."""
    cutoffs = [cutoff - timedelta(weeks=offset) for offset in range(weeks)]
    user_tables.backfill_snapshots(read_log(spark, log), cutoffs, output, horizon)


@command
def refresh_features(
    spark: SparkSession, csv: str, folder: str, log: str | None = None
) -> None:
    """Merge new CSV files into the feature store, rebuilding it first if a log is given."""
    store = user_tables.FeatureStore(spark, folder)
    if log:
        store.build(read_log(spark, log))
    store.merge_csv(csv)


@command
def apply_notices(
    spark: SparkSession, notices: str, folder: str, log: str | None = None
) -> None:
    """Upsert billing outcomes into the user table, building it first if a log is given."""
    table = user_tables.OutcomeTable(spark, folder)
    if log:
        table.build(read_log(spark, log))
    table.apply(read_table(spark, notices))


@command
def upsert_scores(
    spark: SparkSession, history: str, scored_on: date, output: str
) -> None:
    """Upsert one date of score history into the current scores table."""
    scoring.upsert_scores(read_table(spark, history), scored_on, output)


@command
def register(
    spark: SparkSession,
    registry: str,
    model: str | None = None,
    nodes: str | None = None,
) -> None:
    """Register and deploy a saved model, or a random forest given as a node table."""
    if bool(model) == bool(nodes):
        raise ValueError("give either a model or a node table")
    if model:
        training.register_artifact(spark, model, Registry(spark, registry))
    else:
        Registry(spark, registry).add(read_table(spark, nodes), promote=True)


@command
def score_in_service(spark: SparkSession, registry: str, log: str, output: str) -> None:
    """Score every user in a log with the deployed model and explain each score."""
    scoring.score_with_deployed_model(
        read_scoring_log(spark, log), Registry(spark, registry), output
    )


@command
def retrain(
    spark: SparkSession,
    log: str,
    notices: str,
    registry: str,
    forest: ForestSettings = ForestSettings(),
) -> None:
    """Train a challenger on billing outcomes and promote it if it outperforms the deployed model."""
    model_registry = Registry(spark, registry)
    training.retrain_and_promote(
        read_log(spark, log), read_table(spark, notices), model_registry, forest
    ).show()


@command
def promote(spark: SparkSession, registry: str, version: int) -> None:
    """Deploy or roll back to a registered model version."""
    Registry(spark, registry).promote(version)


@command
def stream_csv(
    spark: SparkSession,
    inbox: str,
    folder: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Clean CSV files as they arrive."""
    CleanIngest(spark, folder, every).run(watch_csv_logs(spark, inbox, max_files))


@command
def stream_usage(
    spark: SparkSession,
    job: str,
    inbox: str,
    folder: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run one of the streaming jobs over labelled Parquet events."""
    events_df = watch_parquet(spark, inbox, warehouse.USAGE_LOG_SCHEMA, max_files)
    STREAMING_JOBS[job](spark, folder, every).run(events_df)


@command
def silent_users(
    spark: SparkSession, folder: str, cutoff: date, output: str | None = None
) -> None:
    """List users with no activity in the sessionization (spells) stream in the two weeks before a cutoff."""
    _show_or_publish(ActivitySpells(spark, folder).silent_users(cutoff), output)


@command
def stream_watchlist(
    spark: SparkSession,
    inbox: str,
    registry: str,
    folder: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain a watchlist of users that the deployed model predicts will churn."""
    job = RiskWatchlist(spark, folder, Registry(spark, registry).load(), every)
    job.run(watch_parquet(spark, inbox, warehouse.SCORING_LOG_SCHEMA, max_files))


@command
def stream_learning(
    spark: SparkSession,
    inbox: str,
    notices: str,
    folder: str,
    every: str | None = None,
    max_training_users: int = MAX_TRAINING_USERS,
) -> None:
    """Score users as their events arrive, retraining the model as outcomes arrive."""
    usage_df = watch_parquet(spark, inbox, warehouse.SCORING_LOG_SCHEMA)
    outcomes_df = watch_parquet(spark, notices, warehouse.NOTICES_SCHEMA)
    OnlineLearner(spark, folder, every, max_training_users).run(
        union_usage_and_notices(usage_df, outcomes_df)
    )


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    start: date | None = None,
    cutoff: date | None = None,
) -> None:
    """Run a built-in query against a warehouse directory."""
    query_fn = all_queries()[name]
    date_args = {
        option: day for option, day in (("start", start), ("cutoff", cutoff)) if day
    }
    if unsupported := sorted(
        date_args.keys() - inspect.signature(query_fn).parameters.keys()
    ):
        raise ValueError(f"{name} takes no {' or '.join(unsupported)}")
    _show_or_publish(query_fn(spark, data, **date_args), output)


@command
def describe(name: str | None = None) -> None:
    """List the built-in queries, or show the documentation for one."""
    queries = all_queries()
    if name:
        print(inspect.getdoc(queries[name]))
        return
    width = max(map(len, queries))
    lines = [
        f"{query_name:{width}}  {inspect.getdoc(fn).splitlines()[0]}\n"
        for query_name, fn in queries.items()
    ]
    print("".join(lines), end="")


@command
def locate(spark: SparkSession, path: str) -> None:
    """List the current and superseded directories of a published output."""
    output = Output(spark, path)
    for state, folders in (
        ("current", output.folders()),
        ("superseded", output.superseded()),
    ):
        for folder in folders:
            print(state, folder)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is ForestSettings:
        for name in FOREST_OPTIONS:
            default = getattr(parameter.default, name)
            _add_option(
                parser, parameter.replace(name=name, annotation=int, default=default)
            )
        return
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    has_default = parameter.default not in (parameter.empty, None)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=getattr(value_type, "fromisoformat", value_type),
        nargs="+" if get_origin(parameter.annotation) is list else None,
        required=parameter.default is parameter.empty,
        default=parameter.default,
        choices=OPTION_CHOICES.get(parameter.name),
        metavar="NAME" if parameter.name == "name" else None,
        help=OPTION_HELP[parameter.name]
        + (" (default: %(default)s)" if has_default else ""),
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast",
        description="Customer-churn analytics on Apache Spark.",
        epilog="An argument @FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        parameters = dict(inspect.signature(function).parameters)
        needs_session = parameters.pop("spark", None)
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        if needs_session:
            subparser.add_argument(
                "--conf",
                type=_setting,
                action="append",
                metavar="KEY=VALUE",
                help="a Spark setting",
            )
    return parser


def _run_and_report(function: Callable[..., None], options: dict) -> None:
    """Run a command and print the model and output paths it publishes, which Spark can read directly."""
    outputs = {
        name: Output(options["spark"], options[name])
        for name in ("model", "output")
        if options.get(name)
    }
    previous_parts = {name: output.current().parts for name, output in outputs.items()}
    function(**options)
    for name, output in outputs.items():
        for part, folder in output.current().parts.items():
            if previous_parts[name].get(part) != folder:
                print(name if part == "all" else f"{name}:{part}", output.root / folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if "conf" in options:
        options["spark"] = get_or_create_session(
            f"holdfast {name}", dict(options.pop("conf") or ())
        )
    if forest_param := inspect.signature(COMMAND_REGISTRY[name]).parameters.get(
        "forest"
    ):
        options["forest"] = replace(
            forest_param.default,
            **{option: options.pop(option) for option in FOREST_OPTIONS},
        )
    _run_and_report(COMMAND_REGISTRY[name], options)
