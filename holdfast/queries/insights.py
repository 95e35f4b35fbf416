"""Reports on churn patterns, cohorts, and the distribution of events and users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cohorts, profiling, sketches
from holdfast.operators.features import get_scorable_users, get_trainable_users
from holdfast.queries.calendar import ARCHIVE_END, ARCHIVE_START, LAST_OBSERVED_CUTOFF
from holdfast.sources.warehouse import scoring_log, usage_log


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's distribution for churned and retained users.

    Returns one row per label and feature, over trainable users: mean, sample standard deviation, min, max
    and exact quartiles.
    """
    return profiling.summarize_by_label(get_trainable_users(usage_log(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the features and the churn label.

    Returns one row per pair, over trainable users. Very large accounts dominate ``pearson``, so compare it
    with ``spearman``.
    """
    return profiling.compute_correlations(
        get_trainable_users(usage_log(spark, data_dir))
    )


def churn_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by decile of each feature.

    Returns one row per feature and decile, over trainable users. Tied values always share a decile, so
    some deciles may be missing.
    """
    return profiling.churn_by_decile(get_trainable_users(usage_log(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and scoring populations.

    Returns one row per feature, with the exact median of each population. ``max_gap`` is the
    Kolmogorov-Smirnov statistic, from 0 (identical distributions) to 1. A large value indicates that the
    model needs retraining.
    """
    baseline_log = usage_log(spark, data_dir)
    current_log = scoring_log(spark, data_dir)
    return profiling.compute_feature_drift(
        get_scorable_users(baseline_log), get_scorable_users(current_log)
    )


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn, both by user count and weighted by call minutes.

    The denominator covers users who were active in the month and had not previously churned. A user churns
    at their first event labelled 1.
    """
    return cohorts.churn_by_month(usage_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month.

    Returns one row per ``cohort_month`` and ``months_later`` with any activity. Labels are not used, so the
    result also reflects users who simply become inactive and those who reactivate after an inactive month.
    """
    return cohorts.retention_by_cohort(usage_log(spark, data_dir))


def churn_survival_curve(
    spark: SparkSession,
    data_dir: str,
    start: date = ARCHIVE_START,
    cutoff: date = ARCHIVE_END,
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve for each monthly cohort.

    Uses events from ``start`` up to the cutoff. Returns one row per cohort and tenure at which a user
    churned or was last seen. Users who have not churned are right-censored at their last observation.
    """
    return cohorts.survival_curves(usage_log(spark, data_dir), start, cutoff)


def churn_after_complaint(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Compute the churn rate within 30 days of a user's first, second or subsequent complaint.

    Returns one row per ``complaint_no``, where 5 means the fifth or later. Only complaints made before the
    cutoff and before the user churned are included, and resent complaints are deduplicated.
    """
    return cohorts.churn_by_complaint_number(usage_log(spark, data_dir), cutoff)


def usage_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly usage and complaints over the eight weeks before churn.

    Returns one row per week relative to each user's churn date, excluding the churn date itself. Means
    ignore missing and infinite values.
    """
    return cohorts.weekly_usage_before_churn(usage_log(spark, data_dir))


def approx_high_value_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's call-minutes threshold for high-value users.

    The threshold is the approximate 75th percentile of monthly minutes per user. The total user count and
    the count at or above the threshold are exact.
    """
    return sketches.monthly_value_cutoffs(usage_log(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active users.

    Returns one row per date with events. These counts are the denominator for churn rates, and the
    estimates are typically within 1% of the exact values.
    """
    return sketches.estimate_active_users(usage_log(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of minutes and megabytes per event.

    Returns one row per month, measure and percentile from 25 to 99, over finite values only. Each estimate
    is an observed value with a rank error of at most 0.05 percentage points.
    """
    return sketches.estimate_usage_quantiles(usage_log(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: gateway and corporate accounts with at least 0.1% of the log's rows.

    These accounts skew per-user totals. There are no false negatives, but a few accounts somewhat below
    the threshold may be included. Each account is returned with an estimated row count.
    """
    return sketches.find_heavy_hitters(usage_log(spark, data_dir))
