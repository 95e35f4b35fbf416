"""Column expressions for validating, classifying and binning churn scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
NUM_SCORE_BINS = 10


def is_probability(score: Column) -> Column:
    """Return true for scores in [0, 1], which excludes null and NaN."""
    return score.between(0.0, 1.0)


def is_at_risk(score: Column) -> Column:
    """Return true if the score predicts churn."""
    return score > DECISION_THRESHOLD


def predicted_class(score: Column) -> Column:
    """Return 1 if the score predicts churn, 0 if it does not, and null for a null score."""
    return is_at_risk(score).cast("int")


def score_bin(score: Column) -> Column:
    """Assign the score to one of ten equal-width bins over [0, 1]. A score of 1 falls in the top bin."""
    return F.least(F.floor(score * NUM_SCORE_BINS), F.lit(NUM_SCORE_BINS - 1)).cast(
        "int"
    )
