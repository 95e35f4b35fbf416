"""Weibull survival model of user lifetimes, with a shared shape and a scale that depends on the features.

The fit includes right-censored users, who have not churned yet. With
``z = shape * log(days) - weights . inputs``, each user contributes ``left * (log(shape) + z) - exp(z)`` to
the log-likelihood, which is concave. Newton's method therefore finds its maximum to full precision in a few
aggregations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.features import FEATURES, asinh_transform
from holdfast.runtime import local_frame

TERMS = ("shape", "intercept", *FEATURES)
FORECAST_HORIZON_DAYS = 90
MAX_ITERATIONS = 60
# Stop when the predicted gain in mean log-likelihood from a full Newton step falls below this.
CONVERGENCE_TOLERANCE = 1e-14


def _design_columns() -> list[Column]:
    return [F.lit(1.0), *map(F.col, FEATURES)]


def _dot(weights, values: list[Column]) -> Column:
    return sum(float(weight) * value for weight, value in zip(weights, values))


@dataclass(frozen=True)
class LifetimeModel:
    """Weibull model whose log scale is linear in the asinh-transformed features.

    A model fitted without churners returns no predictions.
    """

    leavers: int = 0
    shape: float = 1.0
    coefficients: tuple[float, ...] = (0.0,) * (1 + len(FEATURES))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row for each of ``TERMS``."""
        rows = [
            (term, value, self.leavers)
            for term, value in zip(TERMS, (self.shape, *self.coefficients))
        ]
        return local_frame(
            spark,
            rows if self.leavers else [],
            "term string, value double, leavers bigint",
        )

    @classmethod
    def from_terms(cls, terms: DataFrame) -> LifetimeModel:
        """Rebuild a model from the DataFrame returned by ``terms``."""
        rows = sorted(terms.collect(), key=lambda row: TERMS.index(row.term))
        return (
            cls(rows[0].leavers, rows[0].value, tuple(row.value for row in rows[1:]))
            if rows
            else cls()
        )

    def predict(self, users: DataFrame) -> DataFrame:
        """Predict each user's ``median_days`` until churn and probability of churning within 90 days."""
        log_scale = _dot(self.coefficients, _design_columns())
        cumulative_hazard = F.exp(
            self.shape * (math.log(FORECAST_HORIZON_DAYS) - log_scale)
        )
        return asinh_transform(users.filter(F.lit(self.leavers > 0))).select(
            "user_id",
            F.exp(log_scale + math.log(math.log(2)) / self.shape).alias("median_days"),
            (-F.expm1(-cumulative_hazard)).alias(
                f"churn_probability_{FORECAST_HORIZON_DAYS}_days"
            ),
        )


def _log_likelihood(
    users: DataFrame, params: np.ndarray, churn_rate: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log-likelihood, its gradient and its negative Hessian at ``params`` (shape, then weights)."""
    inputs = [F.log("days"), *[-x for x in _design_columns()]]
    cumulative_hazard = F.col("hazard")
    churned = F.col("left").cast("int")
    log_likelihood, gradient, neg_hessian = (
        users.withColumn("z", _dot(params, inputs))
        .withColumn("hazard", F.exp("z"))
        .agg(
            F.avg(churned * F.col("z") - cumulative_hazard),
            F.array(*[F.avg((churned - cumulative_hazard) * x) for x in inputs]),
            F.array(
                *[
                    F.array(*[F.avg(cumulative_hazard * (x * y)) for y in inputs])
                    for x in inputs
                ]
            ),
        )
        .first()
    )
    gradient[0] += churn_rate / params[0]
    neg_hessian[0][0] += churn_rate / params[0] ** 2
    return (
        log_likelihood + churn_rate * math.log(params[0]),
        np.array(gradient),
        np.array(neg_hessian),
    )


def fit_lifetimes(users: DataFrame) -> LifetimeModel:
    """Fit by unpenalized maximum likelihood on materialized ``users`` with features, ``days`` and ``left``.

    If the maximum is not unique or not finite, return the best estimate found within ``MAX_ITERATIONS``.
    """
    users = asinh_transform(users)
    num_users, num_churners, total_days = users.agg(
        F.count("*"), F.count_if("left"), F.sum("days")
    ).first()
    if not num_churners:
        return LifetimeModel()
    params = np.array(
        [1.0, math.log(total_days / num_churners), *[0.0] * len(FEATURES)]
    )
    best_log_likelihood = -math.inf
    step = np.zeros(len(params))
    for _ in range(MAX_ITERATIONS):
        while params[0] + step[0] <= 0:
            step /= 2
        log_likelihood, gradient, neg_hessian = _log_likelihood(
            users, params + step, num_churners / num_users
        )
        if not log_likelihood >= best_log_likelihood - CONVERGENCE_TOLERANCE:
            step /= 2
            continue
        best_log_likelihood = log_likelihood
        params = params + step
        step = np.linalg.lstsq(neg_hessian, gradient, rcond=1e-13)[0]
        if gradient @ step < CONVERGENCE_TOLERANCE:
            params += step
            break
    return LifetimeModel(
        num_churners, float(params[0]), tuple((params[1:] / params[0]).tolist())
    )
