"""Exact profiling statistics for user features: distributions, correlations and drift.

Inputs are user tables with finite features.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import integer_divide
from holdfast.operators.features import FEATURES, unpivot_features
from holdfast.operators.ordering import block_id, with_row_numbers, with_running_totals
from holdfast.operators.quantiles import quantile
from holdfast.runtime import local_frame, materialize


def _number_by_feature_value(users: DataFrame, by: list[str]) -> DataFrame:
    """Return one row per user and feature, numbered by value. Breaking ties by user_id avoids partition skew."""
    return with_row_numbers(
        unpivot_features(materialize(users), "user_id", "label"),
        by,
        ["value", "user_id"],
    )


def summarize_by_label(users: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per label and feature."""
    ordered = _number_by_feature_value(users, ["label", "feature"]).withColumns(
        {
            "rows": F.lit(1),
            "rows_before": F.col("row_no"),
            "rows_total": F.col("group_rows"),
        }
    )
    return ordered.groupBy("label", "feature").agg(
        F.count("*").alias("users"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        *[
            quantile(percentile / 100).alias(f"p{percentile}")
            for percentile in (25, 50, 75)
        ],
        F.max("value").alias("max_value"),
    )


def _with_mean_ranks(users: DataFrame) -> DataFrame:
    """Return each user's label with the value and rank of each feature. Tied values share their mean rank."""
    ordered = _number_by_feature_value(users, ["feature"]).withColumn(
        "stretch", block_id("row_no")
    )
    # Salt the join key with the block ID to avoid skew on common values, such as zero complaints.
    join_keys = ["feature", "value", "stretch"]
    tie_window = Window.partitionBy("feature", "value")
    ranks = (
        ordered.groupBy(*join_keys)
        .agg(F.min("row_no").alias("first"), F.max("row_no").alias("last"))
        .select(
            *join_keys,
            (
                (F.min("first").over(tie_window) + F.max("last").over(tie_window)) / 2
            ).alias("rank"),
        )
    )
    pivot_exprs = [
        F.max(F.when(F.col("feature") == name, F.col(field))).alias(f"{name}_{field}")
        for name in FEATURES
        for field in ("value", "rank")
    ]
    return ordered.join(ranks, join_keys).groupBy("user_id", "label").agg(*pivot_exprs)


def compute_correlations(users: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the features and a 0/1 label.

    Both are null if either column is constant.
    """
    # The ranks of a binary column are a linear function of its values, so the label can serve as its own rank.
    label = F.col("label").cast("double")
    ranked = _with_mean_ranks(users).withColumns(
        {"label_value": label, "label_rank": label}
    )

    def correlation(col_a: str, col_b: str) -> Column:
        both_vary = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
        stddev_product = F.stddev_pop(col_a) * F.stddev_pop(col_b)
        return F.when(
            both_vary, F.try_divide(F.covar_pop(col_a, col_b), stddev_product)
        )

    pairs = [
        F.struct(
            F.lit(first).alias("first_name"),
            F.lit(second).alias("second_name"),
            F.count("*").alias("users"),
            correlation(f"{first}_value", f"{second}_value").alias("pearson"),
            correlation(f"{first}_rank", f"{second}_rank").alias("spearman"),
        )
        for first, second in combinations([*FEATURES, "label"], 2)
    ]
    return ranked.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def churn_by_decile(users: DataFrame) -> DataFrame:
    """Compute the churn rate per decile of each feature. Equal values share a decile, so some may be empty."""
    counts = (
        unpivot_features(users, "label")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("users"), F.sum("label").alias("churners"))
    )
    decile = 1 + integer_divide(10 * F.col("users_before"), F.col("users_total"))
    return (
        with_running_totals(counts, ["feature"], ["value"], ["users"])
        .groupBy("feature", decile.cast("int").alias("decile"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("users").alias("users"),
            F.sum("churners").alias("churners"),
        )
        .withColumn("churn_rate", F.col("churners") / F.col("users"))
    )


def compute_feature_drift(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute the size and median of both populations and their Kolmogorov-Smirnov distance, per feature."""
    users = train.select(*FEATURES, F.lit(True).alias("trained_on")).unionByName(
        scoring.select(*FEATURES, F.lit(False).alias("trained_on"))
    )
    counts = (
        unpivot_features(users, "trained_on")
        .groupBy("feature", "value")
        .agg(
            F.count_if("trained_on").alias("train"),
            F.count_if(~F.col("trained_on")).alias("scoring"),
        )
    )
    datasets = ["train", "scoring"]

    def empirical_cdf(dataset: str) -> Column:
        return F.try_divide(
            F.col(f"{dataset}_before") + F.col(dataset), f"{dataset}_total"
        )

    drift_stats = (
        with_running_totals(counts, ["feature"], ["value"], datasets)
        .groupBy("feature")
        .agg(
            *[F.sum(dataset).alias(f"{dataset}_users") for dataset in datasets],
            *[
                quantile(0.5, dataset).alias(f"{dataset}_median")
                for dataset in datasets
            ],
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("scoring"))).alias(
                "max_gap"
            ),
        )
    )
    feature_names = local_frame(
        train.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return feature_names.join(drift_stats, "feature", "left").na.fill(
        0, [f"{dataset}_users" for dataset in datasets]
    )
