"""Reproducible training and scoring for the random forest churn model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED
from holdfast.functions.scores import predicted_class
from holdfast.operators.features import FEATURES, with_feature_vector
from holdfast.runtime import materialize

Forest = RandomForestClassificationModel | RandomForestRegressionModel

ROWS_PER_FIT_TASK = 250_000
MIN_FIT_TASKS = 8

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class TrainingError(ValueError):
    """Raised when the training data cannot produce a meaningful model."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All other options use the defaults of MLlib's classifier.

    That classifier merges sibling leaves that predict the same class. When churners are rare, nearly
    all leaves predict 0, and merging discards most of the ranking information. Without ``merge_leaves`` the
    forest is fitted as a regression on the 0/1 label, which finds the same splits and keeps them all.
    """

    trees: int = 50
    depth: int = 5
    seed: int = SEED
    merge_leaves: bool = True


# Disable leaf merging because few users churn within any one forecast horizon.
FORECAST_FOREST_SETTINGS = ForestSettings(merge_leaves=False)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``features`` vectors partitioned for training, with user and churner counts."""

    rows: DataFrame
    users: int
    churners: int

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.churners < self.users

    def with_both_labels(self) -> TrainingSet:
        """Return this set, or raise ``TrainingError`` if either class is missing."""
        if not self.has_both_labels:
            raise TrainingError(
                f"training needs both labels, but {self.churners} of {self.users} training users churned"
            )
        return self


def repartition_deterministically(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort by ``key_cols``, deriving the number of partitions from ``row_count``.

    MLlib seeds its sampling per partition, so reproducible training also needs fixed partitions and row order.
    """
    num_partitions = max(MIN_FIT_TASKS, math.ceil(row_count / ROWS_PER_FIT_TASK))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def build_training_set(
    users: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> TrainingSet:
    """Build a training set from users with finite ``feature_cols`` and 0/1 labels.

    ``users`` is read twice, so pass a materialized DataFrame.
    """
    num_users, num_churners = users.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    partitioned = repartition_deterministically(
        users.select("user_id", *feature_cols, "label"), num_users, "user_id"
    )
    assembled = with_feature_vector(
        materialize(partitioned.drop("user_id")), feature_cols
    ).withMetadata("label", _BINARY_LABEL_METADATA)
    return TrainingSet(assembled, num_users, num_churners)


def fit_forest(
    training: TrainingSet,
    settings: ForestSettings = ForestSettings(),
    balanced: bool = False,
) -> Forest:
    """Fit a random forest. With ``balanced``, both classes get the same total weight."""
    if not training.users:
        raise TrainingError("there are no users to train on")
    estimator_cls = (
        RandomForestClassifier if settings.merge_leaves else RandomForestRegressor
    )
    estimator = estimator_cls(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
    )
    if not (balanced and training.has_both_labels):
        return estimator.fit(training.rows)
    class_size = F.when(F.col("label") == 1, training.churners).otherwise(
        training.users - training.churners
    )
    return estimator.setWeightCol("weight").fit(
        training.rows.withColumn("weight", training.users / 2 / class_size)
    )


def churn_probability(model: Model) -> Column:
    """Return the probability of label 1 from the output columns of ``model``."""
    is_regression = isinstance(model, RandomForestRegressionModel)
    return F.col("prediction") if is_regression else vector_to_array("probability")[1]


def predict(
    model: Model, users: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``churn_probability`` and ``prediction`` using a model fitted on ``feature_cols``."""
    scored = model.transform(with_feature_vector(users, feature_cols))
    scored = scored.select(
        *users.columns, churn_probability(model).alias("churn_probability")
    )
    return scored.withColumn("prediction", predicted_class(F.col("churn_probability")))


def score_labelled_users(
    model: Model, users: DataFrame, feature_cols: Sequence[str] = FEATURES, **tags
) -> DataFrame:
    """Return each user's ``score`` and ``label``, with ``tags`` as literal columns for grouped evaluation."""
    tag_cols = [F.lit(value).alias(name) for name, value in tags.items()]
    scored = predict(model, users, feature_cols)
    return scored.select(*tag_cols, F.col("churn_probability").alias("score"), "label")


def with_forest_predictions(
    forest: RandomForestClassificationModel, users: DataFrame
) -> DataFrame:
    """Add the class probabilities summed over all trees, and the resulting churn probability and prediction."""
    raw_prediction = vector_to_array("rawPrediction")
    scored = forest.transform(with_feature_vector(users)).select(
        *users.columns,
        raw_prediction[0].alias("stay_votes"),
        raw_prediction[1].alias("churn_votes"),
    )
    probability = F.col("churn_votes") / forest.getNumTrees
    return scored.withColumns(
        {"churn_probability": probability, "prediction": predicted_class(probability)}
    )
