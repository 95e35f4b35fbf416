"""Jobs that train, tune and promote the random forest churn model."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import is_probability
from holdfast.models.artifact import (
    build_scoring_pipeline,
    load_artifact,
    save_artifact,
)
from holdfast.models.forest import (
    Forest,
    ForestSettings,
    churn_probability,
    fit_forest,
    score_labelled_users,
    build_training_set,
)
from holdfast.models.node_table import to_node_table
from holdfast.models.registry import Registry
from holdfast.models.selection import cross_validate
from holdfast.operators.features import (
    is_trainable,
    get_scorable_users,
    get_trainable_users,
)
from holdfast.operators.merging import get_latest_notices
from holdfast.operators.metrics import evaluate
from holdfast.operators.sampling import SPLITS, split_users
from holdfast.plans.ingest import load_users
from holdfast.runtime import local_frame, materialize
from holdfast.sources.published import Output
from holdfast.sources.schema import require_columns, with_event_time

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted forest, and a one-row report of its user counts, test AUC and test accuracy."""

    model: Forest
    report: DataFrame


def _format_metric(metric: float | None) -> str:
    return "undefined" if metric is None else f"{metric:.4f}"


def train_and_evaluate(
    users: DataFrame, settings: ForestSettings = ForestSettings(), split: str = "hash"
) -> TrainingRun:
    """Train on 80% of a materialized user feature table and evaluate on the rest.

    ``split`` selects a strategy from ``SPLITS``. Features and label cover the same period, so the model
    describes past churn; use ``forecast`` to predict future churn.
    """
    train, test = SPLITS[split](users.filter(is_trainable()), seed=settings.seed)
    training_set = build_training_set(train).with_both_labels()
    forest = fit_forest(training_set, settings)
    test_count, _, auc, accuracy = evaluate(score_labelled_users(forest, test)).first()
    logger.info(
        "Test AUC %s, accuracy %s", _format_metric(auc), _format_metric(accuracy)
    )
    report = local_frame(
        users.sparkSession,
        [
            (
                training_set.users + test_count,
                training_set.users,
                test_count,
                auc,
                accuracy,
            )
        ],
        "users bigint, train_users bigint, test_users bigint, auc double, accuracy double",
    )
    return TrainingRun(forest, report)


def run_training(
    spark: SparkSession,
    csv_path: str,
    settings: ForestSettings = ForestSettings(),
    split: str = "hash",
) -> TrainingRun:
    """Run the end-to-end job: load CSV logs, train a forest and evaluate it on held-out users."""
    return train_and_evaluate(load_users(spark, csv_path), settings, split)


def fit_and_save(
    users: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a forest on a full materialized table of trainable users and save it with its feature pipeline."""
    training_set = build_training_set(users)
    forest = fit_forest(training_set, settings)
    save_artifact(
        users.sparkSession,
        forest,
        model_path,
        users=training_set.users,
        churners=training_set.churners,
    )
    return forest


def train_artifact(
    log: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Run ``fit_and_save`` on the trainable users of a raw log."""
    return fit_and_save(materialize(get_trainable_users(log)), model_path, settings)


def train_and_export(
    log: DataFrame, output_path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on all trainable users, export it for use without this library, and return its nodes.

    Two output directories are committed atomically: ``all`` for ``PipelineModel.load``, and the Parquet
    table ``nodes`` for scoring outside Spark. Nothing is committed unless plain Spark can reload the
    artifact and score the raw log with it.
    """
    spark = log.sparkSession
    output = Output(log.sparkSession, output_path)
    users = materialize(get_trainable_users(require_columns(with_event_time(log))))
    training_set = build_training_set(users).with_both_labels()
    staging_dirs = {"all": output.stage(), "nodes": output.stage()}
    build_scoring_pipeline(fit_forest(training_set, settings)).save(staging_dirs["all"])

    reloaded = PipelineModel.load(staging_dirs["all"])
    scored_count = (
        reloaded.transform(log)
        .filter(is_probability(churn_probability(reloaded.stages[-1])))
        .count()
    )
    if scored_count < training_set.users:
        raise RuntimeError(
            f"the saved model scores only {scored_count} of its {training_set.users} training users"
        )
    to_node_table(spark, reloaded.stages[-1]).write.parquet(staging_dirs["nodes"])
    output.commit(
        staging_dirs, users=training_set.users, churners=training_set.churners
    )
    logger.info(
        "The model is in %s and its nodes are in %s",
        staging_dirs["all"],
        staging_dirs["nodes"],
    )
    return spark.read.parquet(staging_dirs["nodes"])


def tune_hyperparameters(log: DataFrame, model_path: str) -> DataFrame:
    """Cross-validate tree counts and depths, then refit the best candidate on all users and save it.

    Returns one row of metrics per candidate. Ties on mean AUC are broken by fewer trees, then lower depth.
    """
    users = materialize(get_trainable_users(log))
    fold_aucs = cross_validate(users)
    auc_stats = {
        settings: (fmean(aucs), min(aucs), max(aucs)) if aucs else (None, None, None)
        for settings, aucs in fold_aucs.items()
    }
    best = min(
        fold_aucs,
        key=lambda s: (
            -auc_stats[s][0] if fold_aucs[s] else math.inf,
            s.trees,
            s.depth,
        ),
    )
    fit_and_save(users, model_path, best)
    user_count = users.count()
    return local_frame(
        log.sparkSession,
        [
            (s.trees, s.depth, user_count, *stats, s == best)
            for s, stats in auc_stats.items()
        ],
        "num_trees int, max_depth int, users bigint, "
        "mean_auc double, min_auc double, max_auc double, is_best boolean",
    )


def register_artifact(spark: SparkSession, model_path: str, registry: Registry) -> int:
    """Register and promote a saved artifact's forest with its metadata, and return the model version."""
    nodes = to_node_table(spark, load_artifact(spark, model_path).stages[-1])
    return registry.add(
        nodes, Output(spark, model_path).published().notes, promote=True
    )


def retrain_and_promote(
    log: DataFrame,
    notices: DataFrame,
    registry: Registry,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a challenger on newly labelled users and promote it only if its AUC exceeds the champion's.

    Both models are evaluated on the same held-out users. The challenger is registered either way.
    """
    spark = log.sparkSession
    champion = registry.load()
    labels = get_latest_notices(notices).select("user_id", "label")
    train, test = split_users(
        materialize(get_scorable_users(log).join(labels, "user_id"))
    )
    training_set = build_training_set(train)
    challenger = fit_forest(training_set, settings)

    champion_scores = champion.score(test, "label").withColumnRenamed(
        "churn_probability", "score"
    )
    scores = score_labelled_users(challenger, test, is_new=True).unionByName(
        champion_scores.select(F.lit(False).alias("is_new"), "score", "label")
    )
    is_new = F.col("is_new")
    new_auc = F.max(F.when(is_new, F.col("auc")))
    deployed_auc = F.max(F.when(~is_new, F.col("auc")))
    test_count = F.zeroifnull(F.max("row_count"))
    comparison = evaluate(scores, ["is_new"]).agg(
        (test_count + training_set.users).alias("users"),
        (F.zeroifnull(F.max("churners")) + training_set.churners).alias("churners"),
        test_count.alias("test_users"),
        new_auc.alias("new_auc"),
        deployed_auc.alias("deployed_auc"),
        (new_auc > deployed_auc).eqNullSafe(True).alias("promoted"),
    )
    result = comparison.first()
    version = registry.add(
        to_node_table(spark, challenger), result.asDict(), promote=result.promoted
    )
    logger.info(
        "Stored version %d; version %d is in service", version, registry.in_service()
    )
    return local_frame(spark, [result], comparison.schema.toDDL())
