"""Training, comparison and inspection of churn models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import artifact, explain, forest, linear, segments, selection
from holdfast.models.node_table import NodeForest, to_node_table
from holdfast.models.registry import Registry
from holdfast.operators.features import (
    FEATURES,
    has_finite_features,
    is_trainable,
    get_scorable_users,
    get_trainable_users,
    build_user_features,
)
from holdfast.operators.horizon import HORIZON_DAYS, build_churn_candidates
from holdfast.operators.sampling import is_held_out, split_users
from holdfast.plans import training
from holdfast.queries.calendar import LAST_OBSERVED_CUTOFF
from holdfast.queries.loading import restore_packed_csv_files
from holdfast.runtime import materialize, new_workspace
from holdfast.sources import warehouse

BACKTEST_HORIZONS = 4


def _load_trainable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trainable_users(warehouse.usage_log(spark, data_dir))


def train_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training job on the source CSV files and return the test AUC and accuracy.

    Loads, cleans and aggregates the log, fits 50 trees of depth 5 on 80% of the trainable users and
    evaluates on the rest. Raises ``TrainingError`` unless the training set contains both classes.
    """
    return training.run_training(
        spark, restore_packed_csv_files(spark, data_dir)
    ).report


def model_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn probabilities from a fitted forest and its reloaded artifact.

    The artifact bundles cleaning, aggregation, vector assembly and the forest, and is applied to the raw
    log without labels. Matching probabilities show that it can be deployed standalone. Returns one row per
    user with finite features.
    """
    log = warehouse.usage_log(spark, data_dir)
    artifact_dir = new_workspace(spark, "artifact")
    users = materialize(build_user_features(log).filter(has_finite_features()))
    fitted_df = forest.predict(
        training.fit_and_save(users.filter(is_trainable()), artifact_dir), users
    )
    reloaded_df = artifact.score_log(
        artifact.load_artifact(spark, artifact_dir), log.drop("churn_label")
    )
    return fitted_df.select(
        "user_id", F.col("churn_probability").alias("fitted_probability")
    ).join(
        reloaded_df.select(
            "user_id",
            F.col("churn_probability").alias("reloaded_probability"),
            "prediction",
        ),
        "user_id",
    )


def model_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the full archive and export it as a standard Spark ML artifact and a node table.

    Returns one row per node of the reloaded model, in the ``deployed_forest`` schema. ``retained`` and
    ``churned`` count users in the tree's bootstrap sample. Raises ``TrainingError`` unless the trainable
    users include both classes.
    """
    return training.train_and_export(
        warehouse.usage_log(spark, data_dir), new_workspace(spark, "handover")
    )


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the latest labels from billing and compare it with the deployed forest.

    Returns one row with both models' AUC on the same holdout set. The challenger is always registered as a
    new version, but is ``promoted`` only if its AUC is higher.
    """
    registry = Registry(spark, new_workspace(spark, "registry"))
    registry.add(warehouse.deployed_forest(spark, data_dir), promote=True)
    log = warehouse.scoring_log(spark, data_dir)
    label_notices = warehouse.label_notices(spark, data_dir)
    return training.retrain_and_promote(log, label_notices, registry)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on 80% of the archive's users and summarize each tree.

    Returns one row per tree, with its depth, node count, leaf count and root split feature.
    """
    train, _ = split_users(materialize(_load_trainable_users(spark, data_dir)))
    return explain.summarize_trees(
        to_node_table(spark, forest.fit_forest(forest.build_training_set(train)))
    )


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on 80% of the archive's users and return votes, probabilities and predicted classes.

    Returns one row per trainable user. Votes are the per-class probabilities summed over all trees.
    Evaluate the model only on rows marked ``is_test``, which are held out from training.
    """
    users = materialize(
        _load_trainable_users(spark, data_dir).withColumn("is_test", is_held_out())
    )
    model = forest.fit_forest(
        forest.build_training_set(users.filter(~F.col("is_test")))
    )
    return forest.with_forest_predictions(model, users).drop(*FEATURES)


def forest_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on all trainable users in the archive and extract one decision rule per leaf.

    Each rule has a range per feature, from ``_above`` (exclusive) to ``_upto`` (inclusive), where null means
    unbounded. Rows also include the leaf's probability and the counts of matching users and churners.
    """
    users = materialize(_load_trainable_users(spark, data_dir))
    model = forest.fit_forest(forest.build_training_set(users))
    return explain.extract_leaf_rules(NodeForest(to_node_table(spark, model)), users)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's gain-based and permutation feature importances.

    Returns one row per feature. ``gain_share`` comes from training and is biased towards high-cardinality
    features; ``auc_drop`` is measured on the holdout set.
    """
    users = materialize(_load_trainable_users(spark, data_dir))
    train, test = split_users(users)
    importance = explain.compute_feature_importance(
        forest.fit_forest(forest.build_training_set(train)), test
    )
    return importance.select(
        "feature",
        F.lit(users.count()).cast("bigint").alias("users"),
        *importance.columns[1:],
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's tree count and depth by cross-validated grid search, and save the best model.

    Returns one row per combination of 20 or 50 trees and depth 3, 5 or 8, with its AUC over the same three
    folds. The combination marked ``is_best`` is refitted on all trainable users.
    """
    return training.tune_hyperparameters(
        warehouse.usage_log(spark, data_dir), new_workspace(spark, "tuned-model")
    )


def class_weighted_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Compare forests with and without class weights on the imbalanced 30-day churn label.

    Returns two confusion matrices on the same holdout set, one unweighted and one with balanced class
    weights. Expect balanced weights to improve recall at the cost of more false positives.
    """
    return selection.compare_weightings(
        build_churn_candidates(warehouse.usage_log(spark, data_dir), [cutoff])
    )


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with boosted trees, a linear model and a constant baseline.

    Returns one row per model, all trained and evaluated on the same split. The baseline shows how much of
    the accuracy is explained by the churn rate alone.
    """
    return selection.compare_families(_load_trainable_users(spark, data_dir))


def rolling_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Backtest four monthly retraining runs, evaluating each on the following 30 days.

    Returns one row per ``test_cutoff``, up to and including ``cutoff``. Each forest is fitted 30 days before
    it is tested, so its AUC estimates production performance.
    """
    cutoffs = [
        cutoff - timedelta(offset * HORIZON_DAYS)
        for offset in reversed(range(BACKTEST_HORIZONS))
    ]
    return selection.backtest(warehouse.usage_log(spark, data_dir), cutoffs)


def forecast_signal_gain(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Measure how much recency and trend features improve the 30-day forecast.

    Returns one row per ``signals`` value (none, recency, trends and both), fitted 30 days before the cutoff
    and evaluated after it. ``auc_gain`` is relative to ``none`` and indicates whether the retention list
    should use these features.
    """
    return selection.compare_signals(warehouse.usage_log(spark, data_dir), cutoff)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline and return its coefficients.

    Returns one row for the intercept and one per feature, in log-odds per unit of the asinh-transformed
    feature. The transform limits the influence of very large accounts. The result is empty unless both
    classes are present.
    """
    return linear.fit_logistic_coefficients(_load_trainable_users(spark, data_dir))


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four usage segments for targeting retention offers.

    Returns one row per user with finite features, clustered by k-means on a standardized, roughly
    logarithmic scale. Segment 0 is the largest. A higher ``distance`` means a user is less typical of
    their segment.
    """
    return segments.segment_users(
        get_scorable_users(warehouse.usage_log(spark, data_dir))
    )
