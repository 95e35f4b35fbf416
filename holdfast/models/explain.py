"""Explains a forest's predictions per user, per leaf and per feature."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED, seeded_hash
from holdfast.models.forest import Forest, predict
from holdfast.models.node_table import NodeForest, node_churn_rate
from holdfast.operators.features import FEATURE_UNITS, FEATURES, unpivot_features
from holdfast.operators.metrics import evaluate
from holdfast.operators.ordering import with_row_numbers
from holdfast.operators.quantiles import compute_value_distribution
from holdfast.runtime import (
    broadcast_if_small,
    local_frame,
    materialize,
    get_shuffle_partitions,
)

MAX_THRESHOLDS = 100_000


def compute_feature_contributions(forest: NodeForest, users: DataFrame) -> DataFrame:
    """Decompose each user's probability into the forest's base rate and one contribution per feature.

    At each split on the decision path, the change in churn rate is attributed to the split feature.
    """

    def sum_contributions(feature_no: int) -> Column:
        deltas = [
            F.when(
                F.col(f"split_{level}") == feature_no,
                forest.share_at(level + 1) - forest.share_at(level),
            )
            for level in range(forest.depth)
        ]
        return sum(map(F.zeroifnull, deltas), F.lit(0.0))

    return (
        forest.walk(users)
        .groupBy("user_id")
        .agg(
            F.avg(forest.share_at(0)).alias("base_probability"),
            *[
                F.avg(sum_contributions(idx)).alias(f"{unit}_effect")
                for idx, unit in enumerate(FEATURE_UNITS)
            ],
            F.avg("share").alias("churn_probability"),
        )
    )


def summarize_trees(nodes: DataFrame) -> DataFrame:
    """Return the depth, node count, leaf count and root split feature of each tree in a node table."""
    root_feature_no = F.max(
        F.when((F.col("node_no") == 1) & ~F.col("is_leaf"), F.col("feature_no"))
    )
    return nodes.groupBy("tree_no").agg(
        (F.length(F.bin(F.max("node_no"))) - 1).alias("depth"),
        F.count("*").alias("nodes"),
        F.count_if("is_leaf").alias("leaves"),
        F.get(F.lit(list(FEATURES)), root_feature_no).alias("root_feature"),
    )


def extract_leaf_rules(forest: NodeForest, users: DataFrame) -> DataFrame:
    """Return each leaf's feature ranges, its probability, and counts of the labelled users it covers.

    A range runs from ``<unit>_above`` (exclusive) to ``<unit>_upto`` (inclusive); null means unbounded.
    """
    leaf_keys = ["tree_no", "node_no"]
    splits = forest.nodes.filter(~F.col("is_leaf")).select(
        "tree_no", F.col("node_no").alias("parent"), "feature_no", "threshold"
    )
    decision_path = F.array(
        *[F.shiftright("node_no", levels_up) for levels_up in range(forest.depth + 1)]
    )
    bounds = []
    for feature_no, unit in enumerate(FEATURE_UNITS):
        threshold = F.when(F.col("feature_no") == feature_no, F.col("threshold"))
        bounds.append(
            F.max(F.when(F.col("step") % 2 == 1, threshold)).alias(f"{unit}_above")
        )
        bounds.append(
            F.min(F.when(F.col("step") % 2 == 0, threshold)).alias(f"{unit}_upto")
        )
    rules = (
        forest.nodes.filter("is_leaf")
        .select(
            *leaf_keys,
            node_churn_rate().alias("share"),
            F.explode(decision_path).alias("step"),
        )
        .withColumn("parent", F.shiftright("step", 1))
        .join(splits, ["tree_no", "parent"], "left")
        .groupBy(*leaf_keys)
        .agg(*bounds, F.max("share").alias("leaf_probability"))
    )
    users_by_leaf = forest.walk(users).groupBy(*leaf_keys)
    leaf_counts = users_by_leaf.agg(
        F.count("*").alias("users"), F.sum("label").alias("churners")
    )
    leaf_no = F.row_number().over(Window.partitionBy("tree_no").orderBy("node_no")) - 1
    return (
        rules.join(leaf_counts, leaf_keys, "left")
        .na.fill(0, ["users", "churners"])
        .withColumn("node_no", leaf_no)
        .withColumnRenamed("node_no", "leaf_no")
    )


def _with_feature_bins(forest: NodeForest, users: DataFrame) -> DataFrame:
    """Add ``<feature>_cell`` columns that bin each feature by the forest's split thresholds.

    If the forest has too many thresholds to send to every task, each distinct value gets its own bin.
    """
    bin_cols = [f"{name}_cell" for name in FEATURES]
    splits = (
        forest.nodes.filter(~F.col("is_leaf"))
        .select("feature_no", "threshold")
        .distinct()
    )
    split_rows = splits.take(MAX_THRESHOLDS + 1)
    if len(split_rows) > MAX_THRESHOLDS:
        return users.withColumns(
            {
                bin_col: F.col(name).cast("double")
                for bin_col, name in zip(bin_cols, FEATURES)
            }
        )
    # Buckets include their lower bound but tree ranges include their upper bound, so negate values and thresholds.
    negated_cols = {
        f"{name}_mirrored": -F.col(name).cast("double") for name in FEATURES
    }
    edges = [{-math.inf, 0.0, math.inf} for _ in FEATURES]
    for feature_no, threshold in split_rows:
        if math.isfinite(threshold):
            edges[feature_no].add(-threshold)
    bucketizer = Bucketizer(
        splitsArray=list(map(sorted, edges)),
        inputCols=list(negated_cols),
        outputCols=bin_cols,
    )
    # Adding 0.0 normalizes -0.0 so that it matches the 0.0 bin edge.
    return bucketizer.transform(
        users.withColumns({name: value + 0.0 for name, value in negated_cols.items()})
    )


def compute_partial_dependence(
    forest: NodeForest,
    users: DataFrame,
    percentiles: Sequence[int] = tuple(range(10, 100, 10)),
) -> DataFrame:
    """Compute the mean probability with one feature at a time fixed for all users at its exact percentiles.

    Users whose other features fall into the same bins get the same score, so only one representative is
    scored per group. Tree traversal cost is therefore bounded by the forest, not by the number of users.
    """
    users = materialize(users.select(*FEATURES))
    scaled_cumulative_count = 100 * (F.col("rows_before") + F.col("rows"))
    grid_points = [
        F.struct(
            F.lit(percentile).alias("grid_percent"),
            F.min(
                F.when(
                    scaled_cumulative_count >= percentile * F.col("rows_total"),
                    F.col("value"),
                )
            ).alias("grid_value"),
        )
        for percentile in percentiles
    ]
    grid = (
        compute_value_distribution(unpivot_features(users), ["feature"])
        .groupBy("feature")
        .agg(F.array(*grid_points).alias("points"))
        .select("feature", F.inline("points"))
    )
    is_target_feature = {name: F.col("feature") == name for name in FEATURES}
    representatives = (
        _with_feature_bins(forest, users)
        .withColumn("feature", F.explode(F.lit(list(FEATURES))))
        .groupBy(
            "feature",
            *[
                F.when(~is_target_feature[name], F.col(f"{name}_cell"))
                for name in FEATURES
            ],
        )
        .agg(
            F.count("*").alias("users"), *[F.min(name).alias(name) for name in FEATURES]
        )
        .select("feature", "users", *FEATURES)
        # These few rows fan out during tree traversal, so AQE must not coalesce them into one partition.
        .repartition(get_shuffle_partitions(users.sparkSession), *FEATURES)
        .join(broadcast_if_small(grid), "feature")
        .withColumns(
            {
                name: F.when(is_target_feature[name], F.col("grid_value")).otherwise(
                    F.col(name)
                )
                for name in FEATURES
            }
        )
    )
    return (
        forest.walk(representatives)
        .groupBy("feature", "grid_percent", "grid_value")
        .agg(
            (F.sum(F.col("share") * F.col("users")) / F.sum("users")).alias(
                "mean_probability"
            )
        )
    )


def compute_feature_importance(
    forest: Forest, test_users: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute each feature's share of the split gain, and the test AUC before and after permuting it.

    The permutation is a cyclic shift: test users are ordered randomly and each takes the next user's value.
    """
    keyed_users = test_users.withColumn(
        "ticket", seeded_hash("shuffle", seed, "user_id")
    )
    numbered_users = with_row_numbers(keyed_users, [], ["ticket", "user_id"])
    shifted_features = numbered_users.select(
        F.pmod(F.col("row_no") - 1, "group_rows").alias("row_no"),
        F.struct(*FEATURES).alias("neighbour"),
    )
    permuted_cols = {
        name: F.when(F.col("shuffled") == name, F.col("neighbour")[name]).otherwise(
            F.col(name)
        )
        for name in FEATURES
    }
    variants = (
        numbered_users.join(shifted_features, "row_no")
        .withColumn("shuffled", F.explode(F.lit(["nothing", *FEATURES])))
        .withColumns(permuted_cols)
    )
    scored = predict(forest, variants).withColumnRenamed("churn_probability", "score")
    auc_by_variant = dict(
        evaluate(scored, ["shuffled"]).select("shuffled", "auc").collect()
    )
    gains = forest.featureImportances.toArray().tolist()
    return local_frame(
        test_users.sparkSession,
        [
            (name, gain, auc_by_variant.get("nothing"), auc_by_variant.get(name))
            for name, gain in zip(FEATURES, gains)
        ],
        "feature string, gain_share double, test_auc double, shuffled_auc double",
    ).withColumn("auc_drop", F.col("test_auc") - F.col("shuffled_auc"))
