"""Test metrics, calibration, confidence intervals and sketches against brute-force references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from holdfast.operators import bootstrap, calibration, metrics, monitoring, sketches
from holdfast.queries import evaluation, evaluation_sql, insights, shared_sql
from holdfast.runtime import local_frame
from tests.helpers import assert_matches_sql, assert_rows, pairwise_auc, sql_frame


def make_scoring_run(spark, scores, labels):
    rows = [
        ("s", date(2024, 1, 1), float(score), int(label))
        for score, label in zip(scores, labels)
    ]
    return local_frame(
        spark, rows, "scorer string, scored_on date, score double, label int"
    )


def load_labelled_scores(data_dir):
    return sql_frame(data_dir, f"SELECT * FROM {shared_sql.LABELLED_SCORES}")


def delong_error(scores, labels):
    pdf = pd.DataFrame({"score": scores, "label": labels})
    placements = pdf.score.rank() - pdf.groupby("label").score.rank()
    counts = pdf.label.value_counts()
    return np.sqrt(
        sum(
            (placements[pdf.label == c] / counts[1 - c]).var() / counts[c]
            for c in (0, 1)
        )
    )


@pytest.mark.parametrize(
    "scores, labels, expected",
    [
        ([0.9, 0.7, 0.7, 0.4, 0.2], [1, 0, 1, 1, 0], (5, 3, 0.75, 0.6)),
        ([0.5, 0.5], [0, 1], (2, 1, 0.5, 0.5)),
        ([0.5, 0.6], [1, 1], (2, 2, None, 0.5)),
        ([], [], (0, 0, None, None)),
    ],
)
def test_auc_and_accuracy_on_small_inputs(spark, scores, labels, expected):
    assert_rows(metrics.evaluate(make_scoring_run(spark, scores, labels)), [expected])


def test_auc_matches_pairwise_reference_and_mllib(spark, small_blocks):
    rng = np.random.default_rng(0)
    scores = rng.random(2000).round(3)
    labels = rng.random(2000) < scores
    scored_df = make_scoring_run(spark, scores, labels)
    auc = metrics.evaluate(scored_df).first().auc
    assert auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scored_df
        )
    )


def test_value_tier_metrics_match_sql_with_skewed_accounts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(monitoring, "FLOOD_SCORES", 5)
    tiers_df = evaluation.metrics_by_value_tier(spark, awkward_dir)
    assert_matches_sql(tiers_df, awkward_dir, evaluation_sql.METRICS_BY_VALUE_TIER)


def test_calibration_matches_isotonic_max_min_formula(spark, data_dir, monkeypatch):
    monkeypatch.setattr(calibration, "BLOCKS_PER_MERGE", 4)
    result = (
        evaluation.score_calibration(spark, data_dir)
        .toPandas()
        .sort_values(["scorer", "score"])
    )
    counts = (
        load_labelled_scores(data_dir)
        .groupby(["scorer", "score"], as_index=False)
        .label.agg(["size", "sum"])
    )
    assert result.drop(columns="calibrated").values.tolist() == counts.values.tolist()
    for _, fitted in result.groupby("scorer"):
        rows, churners = (
            np.concatenate([[0], fitted[name].cumsum()])
            for name in ("row_count", "churners")
        )
        expected = np.zeros(len(fitted))
        for start in range(len(fitted)):
            pooled_rates = (churners[start + 1 :] - churners[start]) / (
                rows[start + 1 :] - rows[start]
            )
            expected[start:] = np.maximum(
                expected[start:], np.minimum.accumulate(pooled_rates[::-1])[::-1]
            )
        assert fitted.calibrated.to_numpy() == pytest.approx(expected, abs=1e-12)


def test_confidence_intervals_contain_exact_auc_for_runs_with_both_labels(
    spark, data_dir
):
    intervals = evaluation.auc_confidence_interval(spark, data_dir).collect()
    exact = sql_frame(data_dir, evaluation_sql.METRICS_REPORT).dropna()
    assert_rows(
        [row[:3] for row in intervals],
        exact[["scorer", "scored_on", "auc"]].values.tolist(),
    )
    assert all(0 <= row.auc_low <= row.auc <= row.auc_high <= 1 for row in intervals)


@pytest.mark.parametrize(
    "separation, decimals", [(0.0, 9), (1.0, 9), (1.0, 1), (4.0, 9)]
)
def test_bootstrap_bounds_are_about_two_standard_errors_from_auc(
    spark, separation, decimals
):
    rng = np.random.default_rng(1)
    labels = (rng.random(30_000) < 0.06).astype(int)
    scores = (1 / (1 + np.exp(-rng.normal(separation * labels)))).round(decimals)
    _, _, auc, low, high = bootstrap.bootstrap_auc_intervals(
        make_scoring_run(spark, scores, labels)
    ).first()
    std_error = delong_error(scores, labels)
    assert ((auc - low) / std_error, (high - auc) / std_error) == pytest.approx(
        (1.96, 1.96), abs=0.45
    )


def test_approx_auc_is_within_tolerance_and_counts_are_exact(spark, data_dir):
    exact = sql_frame(data_dir, evaluation_sql.ROC_AUC).sort_values("scorer")
    actual = evaluation.approx_roc_auc(spark, data_dir).toPandas().sort_values("scorer")
    assert actual.iloc[:, :3].values.tolist() == exact.iloc[:, :3].values.tolist()
    assert actual.approx_auc.to_numpy() == pytest.approx(
        exact.auc.to_numpy(), abs=0.003, nan_ok=True
    )


def test_approx_auc_handles_tightly_clustered_scores(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(20_000) < 0.02
    scores = np.where(
        rng.random(20_000) < 0.33, 0.5, 0.5 + 1e-12 * rng.normal(labels * 1.5)
    )
    approx_auc = (
        sketches.estimate_auc(make_scoring_run(spark, scores, labels))
        .first()
        .approx_auc
    )
    assert approx_auc == pytest.approx(pairwise_auc(scores, labels), abs=0.003)


def test_monthly_cutoffs_are_observed_values_near_upper_quartile(spark, data_dir):
    user_totals = sql_frame(
        data_dir,
        f"""SELECT date_trunc('month', event_time)::DATE AS event_month, {shared_sql.FINITE_MINUTES} AS value
        FROM {shared_sql.DATED_EVENTS} GROUP BY user_id, 1""",
    )
    cutoffs = insights.approx_high_value_cutoff(spark, data_dir).collect()
    assert len(cutoffs) == user_totals.event_month.nunique()
    for month, user_count, cutoff, high_value_count in cutoffs:
        month_values = user_totals.value[user_totals.event_month == month]
        assert (user_count, high_value_count) == (
            len(month_values),
            (month_values >= cutoff).sum(),
        )
        assert (month_values == cutoff).any()
        assert (month_values < cutoff).mean() <= 0.751 and (
            month_values <= cutoff
        ).mean() >= 0.749


def test_usage_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    log = sql_frame(
        data_dir,
        f"SELECT *, date_trunc('month', event_time)::DATE AS month FROM {shared_sql.DATED_EVENTS}",
    )
    readings = log.melt("month", ["call_duration_mins", "data_usage_mb"])
    groups = readings[np.isfinite(readings.value)].groupby(["month", "variable"]).value
    estimates = insights.approx_usage_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for month, measure, percentile, count, estimate in estimates:
        values = groups.get_group((month, measure)).astype(float)
        assert count == len(values) and (values == estimate).any()
        assert (
            100 * (values < estimate).mean() - 0.1
            <= percentile
            <= 100 * (values <= estimate).mean() + 0.1
        )


def test_active_user_counts_are_exact_within_sketch_capacity(spark, data_dir):
    expected = sql_frame(
        data_dir,
        f"""SELECT today, count(*) FILTER (event_time::DATE = today),
            count(DISTINCT user_id) FILTER (event_time::DATE = today), count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_time::DATE AS today FROM {shared_sql.DATED_EVENTS})
        JOIN {shared_sql.DATED_EVENTS} ON event_time::DATE BETWEEN today - 29 AND today GROUP BY today""",
    )
    assert_rows(insights.approx_active_users(spark, data_dir), expected.values.tolist())


def test_active_user_counts_above_sketch_capacity_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    log_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "timestamp_ntz '2024-01-01' + make_dt_interval(id % 3) AS event_time",
    )
    rows = (
        sketches.estimate_active_users(log_df)
        .drop("event_count")
        .orderBy("event_date")
        .collect()
    )
    assert [row.daily_users for row in rows] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row.users_30_days for row in rows] == pytest.approx(
        [100_000, 200_000, 300_000], rel=0.03
    )
    assert_rows(
        sketches.estimate_active_users(log_df.union(log_df).coalesce(1)).drop(
            "event_count"
        ),
        rows,
    )


def test_heavy_hitter_counts_are_exact_for_small_log(spark, data_dir):
    counts = sql_frame(data_dir, "SELECT user_id FROM usage_log").user_id.value_counts()
    heavy_hitters = counts[counts >= 0.00075 * counts.sum()]
    assert_rows(
        insights.approx_heavy_users(spark, data_dir),
        [(*row, counts.sum()) for row in heavy_hitters.items()],
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 2100 = 1 THEN 'light'
        WHEN id % 3 = 0 THEN 'gateway' ELSE string(id) END"""
    log_df = spark.range(1_000_000).select(F.expr(user_id_expr).alias("user_id"))
    estimates = {
        row.user_id: row.estimated_rows
        for row in sketches.find_heavy_hitters(log_df).collect()
    }
    assert estimates == pytest.approx({"just": 1000, "gateway": 333_000}, abs=250)
