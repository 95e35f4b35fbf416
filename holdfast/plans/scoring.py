"""Jobs that turn models and scores into tables for the retention team."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import predicted_class
from holdfast.functions.times import start_of_day
from holdfast.models.artifact import load_artifact, save_artifact, score_log
from holdfast.models.explain import compute_feature_contributions
from holdfast.models.forest import (
    FORECAST_FOREST_SETTINGS,
    Forest,
    ForestSettings,
    fit_forest,
    predict,
    build_training_set,
)
from holdfast.models.lifetimes import fit_lifetimes
from holdfast.models.registry import Registry
from holdfast.operators.features import FEATURES, build_user_features
from holdfast.operators.horizon import (
    HORIZON_DAYS,
    at_cutoff,
    build_churn_candidates,
    compute_observed_lifetimes,
)
from holdfast.operators.merging import merge_scores
from holdfast.operators.metrics import filter_valid_scores
from holdfast.operators.outcomes import resolve_forecast_outcomes
from holdfast.operators.targeting import (
    compute_cumulative_gains,
    filter_high_value_users,
    rank_by_risk,
)
from holdfast.runtime import materialize
from holdfast.sources.logs import read_scoring_log
from holdfast.sources.published import Table
from holdfast.sources.schema import UNLABELLED_LOG_SCHEMA, require_columns


def score_batch(
    spark: SparkSession, model_path: str, log_path: str, output_path: str
) -> DataFrame:
    """Score the users in a raw CSV or Parquet log with a saved artifact. A rerun overwrites the output.

    The log is rejected if its column names or types do not match the declared schema.
    """
    table = Table(spark, output_path)
    table.replace(
        score_log(load_artifact(spark, model_path), read_scoring_log(spark, log_path))
    )
    return table.read()


def score_with_deployed_model(
    log: DataFrame, registry: Registry, output_path: str
) -> DataFrame:
    """Write each user's score from the deployed model, with feature contributions and the model version."""
    version = registry.in_service()
    features_df = build_user_features(require_columns(log, UNLABELLED_LOG_SCHEMA))
    scored_df = compute_feature_contributions(
        registry.load(version), features_df
    ).withColumns(
        {
            "prediction": predicted_class(F.col("churn_probability")),
            "model_version": F.lit(version),
        }
    )
    table = Table(log.sparkSession, output_path)
    table.replace(scored_df)
    return table.read()


def _labelled_forecast(
    log: DataFrame,
    cutoff: date,
    horizon_days: int,
    signals: Sequence[str],
    settings: ForestSettings,
) -> tuple[Forest, DataFrame]:
    """Train on the previous horizon and score at ``cutoff``. Events at or after it affect only the ``label``."""
    training_cutoff = cutoff - timedelta(horizon_days)
    feature_cols = (*FEATURES, *signals)
    candidates_df = materialize(
        build_churn_candidates(log, [training_cutoff, cutoff], horizon_days, signals)
    )
    forest = fit_forest(
        build_training_set(at_cutoff(candidates_df, training_cutoff), feature_cols),
        settings,
    )
    return forest, predict(forest, at_cutoff(candidates_df, cutoff), feature_cols)


def forecast(
    log: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    signals: Sequence[str] = (),
    settings: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> tuple[Forest, DataFrame]:
    """Train on the latest horizon with known outcomes at ``cutoff``, and score the users active at that date.

    No data at or after the cutoff is used. ``signals`` names additional features from ``timeline.SIGNALS``.
    Returns the forest and the scored users.
    """
    history_df = log.filter(F.col("event_time") < start_of_day(cutoff))
    forest, scored_df = _labelled_forecast(
        history_df, cutoff, horizon_days, signals, settings
    )
    return forest, scored_df.drop("label")


def publish_forecast(
    log: DataFrame,
    cutoff: date,
    model_path: str,
    output_path: str,
    horizon_days: int = HORIZON_DAYS,
    settings: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> DataFrame:
    """Save the model and write the forecast to its cutoff date's partition, preserving other partitions."""
    forest, scored_df = forecast(log, cutoff, horizon_days, settings=settings)
    save_artifact(
        log.sparkSession,
        forest,
        model_path,
        cutoff=cutoff.isoformat(),
        horizon_days=horizon_days,
    )
    table = Table(log.sparkSession, output_path)
    table.put_each(scored_df, "cutoff_date", [cutoff])
    return at_cutoff(table.read(), cutoff).drop("cutoff_date")


def publish_retention_list(
    log: DataFrame,
    cutoff: date,
    output_path: str,
    horizon_days: int = HORIZON_DAYS,
    signals: Sequence[str] = (),
    settings: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> DataFrame:
    """Write all high-value users active at ``cutoff``, ranked by predicted churn risk."""
    _, scored_df = forecast(log, cutoff, horizon_days, signals, settings)
    high_value_df = filter_high_value_users(
        scored_df.select("user_id", "total_call_duration", "churn_probability")
    )
    table = Table(log.sparkSession, output_path)
    table.replace(rank_by_risk(high_value_df), cutoff=cutoff.isoformat())
    return table.read()


def backtest_retention_list(
    log: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    signals: Sequence[str] = (),
    settings: ForestSettings = FORECAST_FOREST_SETTINGS,
) -> DataFrame:
    """Compute cumulative gains for the retention list that would have been published at a past ``cutoff``."""
    _, scored_df = _labelled_forecast(log, cutoff, horizon_days, signals, settings)
    high_value_df = filter_high_value_users(
        scored_df.select("user_id", "total_call_duration", "churn_probability", "label")
    )
    return compute_cumulative_gains(high_value_df)


def publish_lifetimes(
    log: DataFrame, start: date, cutoff: date, model_path: str, output_path: str
) -> DataFrame:
    """Fit a lifetime model on users active at ``start``, and predict lifetimes for those active at ``cutoff``.

    The model is saved as a table of its terms. If no users churned between the dates, both outputs are empty.
    """
    lifetimes_df = materialize(compute_observed_lifetimes(log, start, cutoff))
    model = fit_lifetimes(at_cutoff(lifetimes_df, start))
    Table(log.sparkSession, model_path).replace(
        model.terms(log.sparkSession), start=start.isoformat()
    )
    table = Table(log.sparkSession, output_path)
    table.replace(
        model.predict(at_cutoff(lifetimes_df, cutoff)), cutoff=cutoff.isoformat()
    )
    return table.read()


def publish_outcomes(
    history_df: DataFrame,
    log: DataFrame,
    as_of: datetime,
    output_path: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Write every past forecast with its outcome as known at ``as_of``, overwriting the previous output."""
    table = Table(log.sparkSession, output_path)
    table.replace(
        resolve_forecast_outcomes(history_df, log, as_of, horizon_days),
        as_of=as_of.isoformat(),
    )
    return table.read()


def upsert_scores(history_df: DataFrame, scored_on: date, table_path: str) -> None:
    """Upsert one date of the score history into the table of current and previous scores.

    The table is partitioned by scorer. A run covers nearly every user, so the partitions of the scorers
    that ran are rewritten in full, and the others are not read.
    """
    table = Table(history_df.sparkSession, table_path)
    updates_df = filter_valid_scores(history_df.filter(F.col("scored_on") == scored_on))
    # Hash the scorer name because it may not round-trip as a directory name.
    partition_key = F.concat(F.lit("s"), F.md5("scorer"))
    affected_partitions = {
        name for (name,) in updates_df.select(partition_key).distinct().collect()
    }
    existing_df = (
        table.read(affected_partitions & table.current().parts.keys())
        if table.exists()
        else None
    )
    merged_df = merge_scores(existing_df, updates_df)
    table.amend(
        table.stage_divided(merged_df.withColumn("part", partition_key), "part")[1],
        merged_df.schema,
    )
