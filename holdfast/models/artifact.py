"""A model artifact that scores a raw log: cleaning, aggregation, vector assembly and forest.

It uses only built-in MLlib stages, so any Spark application can load it without this library. Pass
``PipelineModel.load`` the directory that ``save_artifact`` returns and the commands print. This is a
subdirectory of the requested path, which also holds earlier versions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import predicted_class
from holdfast.models.forest import Forest, churn_probability
from holdfast.operators.cleaning import FILL_VALUES
from holdfast.operators.features import (
    FEATURE_AGGREGATES,
    FEATURES,
    build_assembler,
    has_finite_features,
)
from holdfast.sources.published import Output
from holdfast.sources.schema import (
    UNLABELLED_LOG_SCHEMA,
    require_columns,
    with_event_time,
)


def _fill_missing_sql(sql: str, fill_value: float, alias: str) -> str:
    return f"CASE WHEN {sql} IS NULL OR isnan({sql}) THEN {fill_value} ELSE {sql} END AS {alias}"


def build_scoring_pipeline(forest: Forest) -> PipelineModel:
    """Prepend the feature engineering stages to a fitted forest. No stage reads the label."""
    measures = ", ".join(
        _fill_missing_sql(name, value, name) for name, value in FILL_VALUES.items()
    )
    features = ", ".join(
        _fill_missing_sql(sql, 0, name) for name, sql in FEATURE_AGGREGATES.items()
    )
    cleaning = SQLTransformer(
        statement=f"SELECT user_id, {measures} FROM __THIS__ WHERE user_id IS NOT NULL"
    )
    aggregation = SQLTransformer(
        statement=f"SELECT user_id, {features} FROM __THIS__ GROUP BY user_id"
    )
    return PipelineModel([cleaning, aggregation, build_assembler(), forest])


def save_artifact(spark: SparkSession, forest: Forest, path: str, **metadata) -> str:
    """Publish the scoring pipeline as the current version at ``path`` and return its directory."""
    output = Output(spark, path)
    staging_dir = output.stage()
    build_scoring_pipeline(forest).save(staging_dir)
    output.commit({"all": staging_dir}, **metadata)
    return staging_dir


def load_artifact(spark: SparkSession, path: str) -> PipelineModel:
    """Load the current version of the artifact at ``path``."""
    return PipelineModel.load(Output(spark, path).folder())


def score_log(artifact: PipelineModel, log: DataFrame) -> DataFrame:
    """Return features, ``churn_probability`` and ``prediction`` per user in a raw log. Labels are optional.

    Users with an infinite feature remain in the result but are not scored.
    """
    scored = artifact.transform(
        require_columns(with_event_time(log), UNLABELLED_LOG_SCHEMA)
    )
    probability = F.when(has_finite_features(), churn_probability(artifact.stages[-1]))
    users = scored.select("user_id", *FEATURES, probability.alias("churn_probability"))
    return users.withColumn("prediction", predicted_class(F.col("churn_probability")))
