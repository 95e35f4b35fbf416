"""Model evaluation queries over the score history.

Rows are included only if their score is in [0, 1] and, except for drift, their label is 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import bootstrap, calibration, metrics, monitoring, sketches
from holdfast.sources.warehouse import score_history, usage_log


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled_scores(score_history(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and accuracy of each scoring run.

    AUC is the probability that a churner scores higher than a non-churner, with ties counting as half. It
    is null unless both classes are present. For accuracy, a score above 0.5 predicts churn.
    """
    return metrics.evaluate(_load_labelled_scores(spark, data_dir), metrics.RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact AUC, pooled across its runs.

    Unlike per-run AUC, pooled AUC degrades when a scorer's scale shifts between runs.
    """
    return metrics.evaluate(_load_labelled_scores(spark, data_dir), ["scorer"]).drop(
        "accuracy"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix and accuracy, pooled across its runs.

    A score above 0.5 predicts churn. The classes are imbalanced (churners are rare), so check ``true_pos``
    before relying on accuracy.
    """
    return metrics.compute_confusion_matrix(
        _load_labelled_scores(spark, data_dir), ["scorer"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's AUC, pooled across its runs, without sorting the scores.

    Runs in a single pass with an absolute error of at most 0.003. Row and churner counts are exact.
    """
    return sketches.estimate_auc(_load_labelled_scores(spark, data_dir))


def roc_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves of each run.

    Returns one point per run and distinct score, treating scores at or above that ``threshold`` as
    predicted positives. Scores are not binned.
    """
    return metrics.compute_threshold_curve(_load_labelled_scores(spark, data_dir))


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best decision threshold, and evaluate the previous run's threshold on that run.

    Returns one row per run with both classes. The best threshold maximizes F1 but is chosen in-sample, so
    use ``carried_f1`` to estimate future performance.
    """
    return metrics.find_best_thresholds(_load_labelled_scores(spark, data_dir))


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gains (the share of churners captured) by descending score decile.

    Returns one row per run and decile. ``lift`` is the decile's churn rate divided by the run's overall rate.
    """
    return metrics.compute_lift_table(_load_labelled_scores(spark, data_dir))


def reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates in each score bin.

    Returns one row per run and non-empty bin of width 0.1. For a well-calibrated scorer, ``mean_score`` is
    close to ``churn_rate``.
    """
    return metrics.compute_reliability(_load_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from scores to observed churn rates for each scorer.

    Returns one row per scorer and distinct score, with all runs pooled. ``calibrated`` is the isotonic
    regression of the label on the score, and can be interpreted as a probability.
    """
    return calibration.calibrate(_load_labelled_scores(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's AUC.

    Returns one row per run with both classes. A change between runs that stays within the interval may be
    sampling noise.
    """
    return bootstrap.bootstrap_auc_intervals(_load_labelled_scores(spark, data_dir))


def scorer_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scorers pairwise on the users that both scored on the same date.

    Returns one row per date and scorer pair, with both AUCs and counts of the users that only one scorer
    classified correctly. Users scored more than once are deduplicated, keeping the highest score.
    """
    return monitoring.compare_scorers(_load_labelled_scores(spark, data_dir))


def metrics_by_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance between high-value users and all other users.

    Returns one row per run and tier. The high tier is the run's top quartile by total call minutes before
    the scoring date.
    """
    return monitoring.evaluate_by_value(
        _load_labelled_scores(spark, data_dir), usage_log(spark, data_dir)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each scorer's score distribution between consecutive runs, ignoring labels.

    Returns one row per run after a scorer's first. The population stability index (``stability_index``)
    needs no labels, so it can flag problems weeks before AUC is available. Values above about 0.25
    indicate a large shift.
    """
    return monitoring.compute_psi(
        metrics.filter_valid_scores(score_history(spark, data_dir))
    )
