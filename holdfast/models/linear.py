"""An interpretable logistic regression churn model, used as a baseline for the forest."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.features import FEATURES, asinh_transform, with_feature_vector
from holdfast.runtime import local_frame, materialize

# The loss is the mean log loss plus L2_PENALTY / 2 times the sum of squared coefficients, excluding the intercept.
L2_PENALTY = 0.001


def fit_logistic(users: DataFrame) -> LogisticRegressionModel:
    """Fit on asinh-transformed features without standardization. Apply ``asinh_transform`` before scoring too."""
    estimator = LogisticRegression(
        regParam=L2_PENALTY, standardization=False, tol=1e-9, maxIter=500
    )
    return estimator.fit(
        with_feature_vector(asinh_transform(users.select(*FEATURES, "label")))
    )


def _newton_step(users: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Refine the weights with one Newton step using the exact Hessian, since L-BFGS stops short of full precision."""
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    log_odds = sum(float(weight) * value for weight, value in zip(weights, inputs))
    probability = F.col("chance")
    gradient, hessian = (
        asinh_transform(users)
        .withColumn("chance", 1 / (1 + F.exp(-log_odds)))
        .agg(
            F.array(*[F.avg((probability - F.col("label")) * x) for x in inputs]),
            F.array(
                *[
                    F.array(
                        *[
                            F.avg(probability * (1 - probability) * x * y)
                            for y in inputs
                        ]
                    )
                    for x in inputs
                ]
            ),
        )
        .first()
    )
    penalty = np.diag([0.0] + [L2_PENALTY] * len(FEATURES))
    return weights - np.linalg.solve(hessian + penalty, gradient + penalty @ weights)


def fit_logistic_coefficients(users: DataFrame) -> DataFrame:
    """Return the fitted intercept and feature coefficients, or no rows if either class is missing."""
    users = materialize(users.select(*FEATURES, "label"))
    num_users, num_churners = users.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    terms = []
    if 0 < num_churners < num_users:
        model = fit_logistic(users)
        weights = _newton_step(users, np.array([model.intercept, *model.coefficients]))
        terms = [
            (term, weight, num_users)
            for term, weight in zip(["intercept", *FEATURES], weights.tolist())
        ]
    return local_frame(
        users.sparkSession, terms, "term string, coefficient double, users bigint"
    )
