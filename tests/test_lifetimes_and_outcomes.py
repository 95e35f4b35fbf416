"""Tests for the customer lifetime (survival) model and observed forecast outcomes."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from holdfast.models.lifetimes import LifetimeModel, fit_lifetimes
from holdfast.operators.features import FEATURES
from holdfast.plans import scoring
from holdfast.queries import shared_sql
from holdfast.runtime import local_frame, materialize
from holdfast.sources import warehouse
from holdfast.sources.published import read_table
from tests.helpers import assert_rows, event, make_log, sql_frame

APRIL, JULY = date(2024, 4, 1), date(2024, 7, 1)


def current_users(data_dir, cutoff):
    """Return users not yet churned at the cutoff, with their churn day, and their design matrix."""
    users = sql_frame(
        data_dir,
        f"""FROM (
            SELECT user_id, {shared_sql.FEATURES} FROM {shared_sql.DATED_EVENTS} WHERE event_time < DATE '{cutoff}'
            GROUP BY user_id HAVING count(*) FILTER (churn_label = 1) = 0 AND {shared_sql.HAS_FINITE_FEATURES})
        LEFT JOIN (
            SELECT user_id, (min(event_time)::DATE - DATE '{cutoff}' + 1)::DOUBLE AS left_on
            FROM usage_log WHERE churn_label = 1 GROUP BY user_id) USING (user_id)""",
    )
    return users, np.column_stack(
        [np.ones(len(users)), np.arcsinh(users[list(FEATURES)].to_numpy(float))]
    )


def test_saved_lifetime_model_maximizes_likelihood_and_reproduces_predictions(
    spark, data_dir, tmp_path
):
    paths = str(tmp_path / "model"), str(tmp_path / "predictions")
    predictions = scoring.publish_lifetimes(
        warehouse.usage_log(spark, data_dir), APRIL, JULY, *paths
    )
    model = LifetimeModel.from_terms(read_table(spark, paths[0]))

    users, design_matrix = current_users(data_dir, APRIL)
    churned = (users.left_on <= 91).to_numpy()
    log_ratio = (
        np.log(np.where(churned, users.left_on, 91))
        - design_matrix @ model.coefficients
    )
    residuals = churned - np.exp(model.shape * log_ratio)
    gradient = [
        churned.sum() / model.shape + residuals @ log_ratio,
        *residuals @ design_matrix,
    ]
    assert model.leavers == churned.sum() and np.abs(gradient).max() < 1e-8

    users, design_matrix = current_users(data_dir, JULY)
    scale = np.exp(design_matrix @ model.coefficients)
    medians = scale * math.log(2) ** (1 / model.shape)
    churn_probs = 1 - np.exp(-((90 / scale) ** model.shape))
    assert_rows(predictions, zip(users.user_id, medians.tolist(), churn_probs.tolist()))


def test_lifetime_fit_recovers_true_parameters_under_heavy_censoring(spark):
    users = spark.range(40_000).selectExpr(
        "sinh(id % 3) AS total_call_duration",
        "0D AS avg_data_usage",
        "0L AS total_complaints",
        "exp(4.5 + 0.5 * (id % 3)) * sqrt(-ln((pmod(xxhash64(id), 99991) + 0.5) / 99991)) AS lifetime",
    )
    model = fit_lifetimes(
        materialize(
            users.selectExpr(
                "*", "least(lifetime, 91) AS days", "lifetime < 91 AS left"
            )
        )
    )
    assert (model.shape, *model.coefficients) == pytest.approx(
        (2, 4.5, 0.5, 0, 0), abs=0.05
    )


@pytest.mark.parametrize("label, rows", [(0, 0), (1, 1)])
def test_lifetime_fit_requires_a_churner_but_not_a_unique_maximum(
    spark, tmp_path, label, rows
):
    log = make_log(
        spark,
        event("A", "2024-03-01"),
        event("B", "2024-03-01"),
        event("B", "2024-06-30", label=label),
    )
    predictions = scoring.publish_lifetimes(
        log, APRIL, JULY, str(tmp_path / "model"), str(tmp_path / "predictions")
    )
    assert predictions.count() == rows


def test_republishing_updates_outcomes_without_duplicates(spark, tmp_path):
    history = local_frame(
        spark,
        [(user, "trees", APRIL, 0.5, None) for user in "ABCDE"],
        warehouse.SCORES_SCHEMA,
    )
    log = make_log(
        spark,
        event("A", "2024-03-31 23:59:59", label=1),
        event("B", "2024-04-01", label=1, received="2024-04-20"),
        event("C", "2024-05-01", label=1),
        event("D", "2024-06-01"),
    )

    def publish_as_of(as_of):
        return [
            row.outcome
            for row in sorted(
                scoring.publish_outcomes(history, log, as_of, str(tmp_path)).collect()
            )
        ]

    assert publish_as_of(datetime(2024, 4, 20)) == ["left_before", *["pending"] * 4]
    assert publish_as_of(datetime(2024, 5, 1)) == [
        "left_before",
        "left",
        *["unknown"] * 3,
    ]
    assert publish_as_of(datetime(2024, 7, 1)) == [
        "left_before",
        "left",
        "unknown",
        "stayed",
        "unknown",
    ]
