"""Aggregate usage events into one row per user, with three features and a churn label if the log has one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_finite, zero_if_missing
from holdfast.operators.cleaning import clean_log

# Model features in vector order, each defined as a SQL aggregate over a user's cleaned events.
FEATURE_AGGREGATES = {
    "total_call_duration": "sum(call_duration_mins)",
    "avg_data_usage": "avg(data_usage_mb)",
    "total_complaints": "sum(complaint_flag)",
}
FEATURES = tuple(FEATURE_AGGREGATES)

# Feature names used in report columns, in the same order as FEATURES.
FEATURE_UNITS = ("minutes", "megabytes", "complaints")

# Sums from which the features are derived. Unlike means, they are additive across days and batches.
SUMMED_MEASURES = {
    "call_minutes": "call_duration_mins",
    "data_mb": "data_usage_mb",
    "complaints": "complaint_flag",
}
TOTAL_COLUMNS = ("event_count", *SUMMED_MEASURES)


def aggregate_users(
    clean: DataFrame, aggregates: Mapping[str, str] = FEATURE_AGGREGATES
) -> DataFrame:
    """Aggregate a cleaned log by user in one shuffle. Map-side partial aggregation handles skewed accounts."""
    agg_exprs = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    if "churn_label" in clean.columns:
        agg_exprs.append(F.max("churn_label").alias("label"))
    return clean.groupBy("user_id").agg(*agg_exprs)


def fill_aggregates(users: DataFrame) -> DataFrame:
    """Fill null and NaN numeric values with 0, so unlabelled users count as retained."""
    return users.na.fill(0)


def build_user_features(log: DataFrame) -> DataFrame:
    """Clean a raw log and aggregate it by user. Nulls are filled first, so 100, null and 200 MB average to 100."""
    return (
        log.transform(clean_log).transform(aggregate_users).transform(fill_aggregates)
    )


def build_user_labels(log: DataFrame) -> DataFrame:
    """Return each user's label without reading the measure columns."""
    return build_user_features(log).select("user_id", "label")


def has_finite_features() -> Column:
    """True for users whose features are all finite, as required for training and scoring."""
    return reduce(and_, [is_finite(F.col(name)) for name in FEATURES])


def is_trainable() -> Column:
    """True for users with finite features and a label of 0 or 1."""
    return has_finite_features() & F.col("label").isin(0, 1)


def get_scorable_users(log: DataFrame) -> DataFrame:
    """Return user features, excluding users with any infinite value."""
    return (
        build_user_features(log)
        .filter(has_finite_features())
        .select("user_id", *FEATURES)
    )


def get_trainable_users(log: DataFrame) -> DataFrame:
    """Return the features and label of each user who is valid for training."""
    return build_user_features(log).filter(is_trainable())


def build_assembler(feature_cols: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build the pipeline stage that assembles unscaled columns into the ``features`` vector."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def with_feature_vector(
    users: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Append the ``features`` vector."""
    return build_assembler(feature_cols).transform(users)


def asinh_transform(users: DataFrame) -> DataFrame:
    """Replace each feature with its inverse hyperbolic sine, a log-like transform that handles 0 and negatives."""
    # Spark's asinh loses precision for negative inputs and returns -inf for very large negative ones.
    return users.withColumns(
        {name: F.signum(name) * F.asinh(F.abs(name)) for name in FEATURES}
    )


def unpivot_features(users: DataFrame, *id_cols: str) -> DataFrame:
    """One row per user and feature: the kept columns, the ``feature`` name and its ``value``."""
    wide_df = users.select(*id_cols, *[F.col(name).cast("double") for name in FEATURES])
    return wide_df.unpivot(list(id_cols), list(FEATURES), "feature", "value")


def event_totals(where: Column | None = None) -> list[Column]:
    """Return aggregates that compute ``TOTAL_COLUMNS`` over cleaned events, optionally filtered by ``where``."""
    where = F.lit(True) if where is None else where
    sums = [
        F.sum(F.when(where, F.col(measure))).alias(name)
        for name, measure in SUMMED_MEASURES.items()
    ]
    return [F.count_if(where).alias("event_count"), *sums]


def sum_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return expressions that sum ``TOTAL_COLUMNS``, either as aggregates or over ``window``."""
    return [
        (F.sum(name) if window is None else F.sum(name).over(window)).alias(name)
        for name in TOTAL_COLUMNS
    ]


def features_from_totals() -> list[Column]:
    """Return expressions that derive the three features from ``TOTAL_COLUMNS``."""
    return [
        zero_if_missing(F.col("call_minutes")).alias("total_call_duration"),
        zero_if_missing(F.try_divide("data_mb", "event_count")).alias("avg_data_usage"),
        F.col("complaints").alias("total_complaints"),
    ]
