"""Model selection experiments. Each fits its models concurrently on one materialized user table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED, uniform_int
from holdfast.models.forest import (
    FORECAST_FOREST_SETTINGS,
    ForestSettings,
    fit_forest,
    score_labelled_users,
    build_training_set,
)
from holdfast.models.linear import fit_logistic
from holdfast.operators.features import FEATURES, asinh_transform
from holdfast.operators.horizon import HORIZON_DAYS, at_cutoff, build_churn_candidates
from holdfast.operators.metrics import compute_confusion_matrix, evaluate
from holdfast.operators.sampling import split_users
from holdfast.operators.timeline import SIGNAL_SETS, SIGNALS
from holdfast.runtime import run_concurrently, local_frame, materialize

GBT_PARAMS = {"maxIter": 15, "maxDepth": 3, "stepSize": 0.3, "seed": SEED}


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def assign_user_fold(num_folds: int) -> Column:
    """Return the cross-validation fold in which a user is held out."""
    return uniform_int("fold", SEED, "user_id", 0, num_folds - 1)


def cross_validate(
    users: DataFrame,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
) -> dict[ForestSettings, list[float]]:
    """Return each hyperparameter setting's AUC on every fold of the materialized ``users`` with both classes.

    Each setting is fitted once per fold, on the remaining folds. Folds are assigned by key hash, which needs
    no shuffle, and each fold's training set is reused across all settings.
    """
    spark = users.sparkSession
    with_folds = users.withColumn("fold", assign_user_fold(num_folds))
    training_sets = run_concurrently(
        spark,
        lambda fold: build_training_set(with_folds.filter(F.col("fold") != fold)),
        range(num_folds),
    )
    aucs = {ForestSettings(*params): [] for params in product(tree_counts, depths)}
    trials = [
        (settings, fold)
        for settings in reversed(aucs)
        for fold in range(num_folds)
        if training_sets[fold].users
    ]

    def compute_fold_auc(trial: tuple[ForestSettings, int]) -> float | None:
        settings, fold = trial
        forest = fit_forest(training_sets[fold], settings)
        return (
            evaluate(
                score_labelled_users(forest, with_folds.filter(F.col("fold") == fold))
            )
            .first()
            .auc
        )

    for (settings, _), auc in zip(
        trials, run_concurrently(spark, compute_fold_auc, trials)
    ):
        if auc is not None:
            aucs[settings].append(auc)
    return aucs


def compare_families(users: DataFrame) -> DataFrame:
    """Compare test AUC and accuracy of random forest, boosted trees, logistic regression and a constant baseline."""
    spark = users.sparkSession
    train, test = split_users(materialize(users))
    training_set = build_training_set(train)
    churn_rate = training_set.churners / max(training_set.users, 1)
    families = {
        "forest": lambda: score_labelled_users(fit_forest(training_set), test),
        "boosted_trees": lambda: score_labelled_users(
            GBTClassifier(**GBT_PARAMS).fit(training_set.rows), test
        ),
        "logistic": lambda: score_labelled_users(
            fit_logistic(training_set.rows), asinh_transform(test)
        ),
        "constant": lambda: test.select(F.lit(churn_rate).alias("score"), "label"),
    }

    def fit_and_score(name: str) -> DataFrame:
        # With single-class training data, every model family reduces to the constant baseline.
        return families[
            name if training_set.has_both_labels else "constant"
        ]().withColumn("model", F.lit(name))

    results = evaluate(
        _union_all(run_concurrently(spark, fit_and_score, families)), ["model"]
    )
    model_names = local_frame(spark, [(name,) for name in families], "model string")
    test_count = F.zeroifnull("row_count")
    return model_names.join(results, "model", "left").select(
        "model",
        (test_count + training_set.users).alias("users"),
        test_count.alias("test_users"),
        "auc",
        "accuracy",
    )


def compare_weightings(users: DataFrame) -> DataFrame:
    """Return the confusion matrices of an unweighted and a class-balanced forest on the same test set."""
    train, test = split_users(materialize(users))
    training_set = build_training_set(train)
    test_churners = F.col("true_pos") + F.col("false_neg")
    test_non_churners = F.col("true_neg") + F.col("false_pos")

    def evaluate_weighting(weighting: str) -> DataFrame:
        forest = fit_forest(training_set, balanced=weighting == "balanced")
        return compute_confusion_matrix(score_labelled_users(forest, test)).select(
            F.lit(weighting).alias("weighting"),
            (test_churners + test_non_churners + training_set.users).alias(
                "candidates"
            ),
            (test_churners + training_set.churners).alias("churners"),
            "*",
        )

    return _union_all(
        run_concurrently(users.sparkSession, evaluate_weighting, ["none", "balanced"])
    ).drop("accuracy")


def backtest(
    log: DataFrame, test_cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Run a walk-forward backtest: train one horizon before each cutoff and evaluate the forecast at the cutoff.

    The log is read once for all cutoffs. The AUC is null unless the train and test sets each contain both classes.
    """
    spark = log.sparkSession
    train_cutoffs = {
        cutoff: cutoff - timedelta(horizon_days) for cutoff in test_cutoffs
    }
    candidates = materialize(
        build_churn_candidates(
            log, [*train_cutoffs, *train_cutoffs.values()], horizon_days
        )
    )
    count_rows = (
        candidates.groupBy("cutoff_date").agg(F.count("*"), F.sum("label")).collect()
    )
    counts = {cutoff: (users, churners) for cutoff, users, churners in count_rows}

    def fit_and_score(cutoff: date) -> DataFrame:
        forest = fit_forest(
            build_training_set(at_cutoff(candidates, train_cutoffs[cutoff])),
            FORECAST_FOREST_SETTINGS,
        )
        return score_labelled_users(
            forest, at_cutoff(candidates, cutoff), test_cutoff=cutoff
        )

    two_class_cutoffs = {
        cutoff for cutoff, (users, churners) in counts.items() if 0 < churners < users
    }
    valid_cutoffs = [
        cutoff
        for cutoff, train_cutoff in train_cutoffs.items()
        if {cutoff, train_cutoff} <= two_class_cutoffs
    ]
    aucs = {}
    if valid_cutoffs:
        results = evaluate(
            _union_all(run_concurrently(spark, fit_and_score, valid_cutoffs)),
            ["test_cutoff"],
        )
        aucs = dict(results.select("test_cutoff", "auc").collect())
    return local_frame(
        spark,
        [
            (
                cutoff,
                *counts.get(train_cutoff, (0, 0)),
                *counts.get(cutoff, (0, 0)),
                aucs.get(cutoff),
            )
            for cutoff, train_cutoff in train_cutoffs.items()
        ],
        "test_cutoff date, train_users bigint, train_churners bigint, "
        "test_users bigint, test_churners bigint, auc double",
    )


def compare_signals(
    log: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast AUC at ``cutoff`` for each of ``SIGNAL_SETS``, and its gain over the base features.

    Every forest is trained one horizon before the cutoff, and the log is read once for all of them.
    """
    spark = log.sparkSession
    train_cutoff = cutoff - timedelta(horizon_days)
    candidates = materialize(
        build_churn_candidates(log, [train_cutoff, cutoff], horizon_days, SIGNALS)
    )

    def fit_and_score(name: str) -> DataFrame:
        feature_cols = (*FEATURES, *SIGNAL_SETS[name])
        forest = fit_forest(
            build_training_set(at_cutoff(candidates, train_cutoff), feature_cols),
            FORECAST_FOREST_SETTINGS,
        )
        return score_labelled_users(
            forest, at_cutoff(candidates, cutoff), feature_cols, signals=name
        )

    results = materialize(
        evaluate(
            _union_all(run_concurrently(spark, fit_and_score, SIGNAL_SETS)), ["signals"]
        )
    )
    baseline_auc = results.filter(F.col("signals") == "none").select("auc").scalar()
    return results.select(
        "signals",
        F.col("row_count").alias("test_users"),
        F.col("churners").alias("test_churners"),
        "auc",
        (F.col("auc") - baseline_auc).alias("auc_gain"),
    )
