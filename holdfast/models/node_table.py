"""Random forests represented as node tables, the storage format of the production model.

In each tree the root is node 1 and node n has children 2n and 2n + 1. A user goes to the left child if the
feature at index ``feature_no`` is at most ``threshold``. A node's ``share`` is the churn rate of
the training users who reached it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import predicted_class
from holdfast.models.forest import Forest
from holdfast.operators.features import FEATURES
from holdfast.runtime import broadcast_if_small, local_frame, materialize
from holdfast.sources.files import Folder
from holdfast.sources.warehouse import NODES_SCHEMA

NODE_BYTES = 56


def node_churn_rate() -> Column:
    """Return the churn rate of the training users who reached a node."""
    return F.col("churned") / (F.col("retained") + F.col("churned"))


class NodeForest:
    """Scores users against a node table, using one join per tree level."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        tree_numbers = F.sort_array(
            F.collect_list(F.when(F.col("node_no") == 1, F.col("tree_no")))
        )
        node_count, max_node_no, self._tree_numbers = nodes.agg(
            F.count("*"), F.max("node_no"), tree_numbers
        ).first()
        self.trees = len(self._tree_numbers)
        if not self.trees:
            raise ValueError("the node table holds no tree")
        self.depth = max_node_no.bit_length() - 1
        # Leaves point to themselves: no value exceeds a NaN threshold, so traversal stays on the leaf.
        node_no = F.col("node_no")
        is_split = ~F.col("is_leaf")
        lookup = nodes.select(
            self._address(node_no).alias("address"),
            "node_no",
            F.zeroifnull(
                self._address(F.when(is_split, 2 * node_no).otherwise(node_no))
            ).alias("left"),
            F.coalesce(F.when(is_split, F.col("feature_no")), F.lit(-1)).alias("split"),
            F.coalesce(F.when(is_split, F.col("threshold")), F.lit(math.nan)).alias(
                "threshold"
            ),
            F.zeroifnull(node_churn_rate()).alias("share"),
        )
        self._lookup = broadcast_if_small(lookup, known_bytes=node_count * NODE_BYTES)

    def _address(self, node_no: Column) -> Column:
        """Return a node's dense integer join key, which lets Spark use an array instead of a hash table."""
        return F.shiftleft(F.col("tree_no").cast("bigint"), self.depth + 1).bitwiseOR(
            node_no
        )

    def walk(self, users: DataFrame) -> DataFrame:
        """One row per user and tree, with the ``node_no`` and ``share`` of the leaf reached.

        ``split_<level>`` is the feature that was tested at each level, and -1 from the leaf on.

        Spark compiles all levels into one method, which the JVM optimizes only while it is short.
        That is why the lookup has no nullable column and a step does no checked arithmetic.
        """
        tree_no = F.explode(F.lit(np.array(self._tree_numbers, np.int32)))
        paths = (
            users.withColumns(
                {name: F.zeroifnull(name).cast("double") for name in FEATURES}
            )
            .withColumn("tree_no", tree_no)
            .withColumn("address", self._address(F.lit(1)))
        )
        feature_value = F.col(FEATURES[0])
        for feature_no, name in enumerate(FEATURES[1:], start=1):
            feature_value = F.call_function(
                "if", F.col("split") == feature_no, F.col(name), feature_value
            )
        child = F.col("left").bitwiseOR(
            (feature_value > F.col("threshold")).cast("bigint")
        )
        for level in range(self.depth):
            paths = (
                paths.join(self._lookup, "address")
                .withColumn("address", child)
                .withColumnsRenamed(
                    {"split": f"split_{level}", "share": f"share_{level}"}
                )
                .drop("node_no", "left", "threshold")
            )
        return paths.join(self._lookup, "address").drop(
            "address", "left", "split", "threshold"
        )

    def share_at(self, level: int) -> Column:
        """Return the ``walk`` output column with the churn rate at depth ``level``, or at the leaf if shallower."""
        return F.col(f"share_{level}" if level < self.depth else "share")

    def score(self, users: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``churn_votes``, ``churn_probability`` and ``prediction`` for each user."""
        votes = (
            self.walk(users)
            .groupBy("user_id", *keep_cols)
            .agg(F.sum("share").alias("churn_votes"))
        )
        probability = F.col("churn_votes") / self.trees
        return votes.withColumns(
            {
                "churn_probability": probability,
                "prediction": predicted_class(probability),
            }
        )


def to_node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Convert an unweighted MLlib forest to a node table. Counts refer to each tree's bootstrap sample.

    MLlib only exposes nodes through the saved model. They are no larger than the model already in memory. With
    very few users, a tree's bootstrap sample may be empty; such a tree has no vote and is dropped.
    """
    # Impurity stats hold per-label counts for a classifier, and the row count and label sum for a regressor.
    first_stat, churned = (
        F.col("impurityStats")[index].cast("bigint") for index in (0, 1)
    )
    retained = (
        first_stat - churned
        if isinstance(forest, RandomForestRegressionModel)
        else first_stat
    )
    threshold = F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0))
    with Folder.scratch(spark, "forest") as tmp_dir:
        forest.save(tmp_dir / "model")
        saved_nodes = (
            spark.read.parquet(tmp_dir / "model/data")
            .select("treeID", "nodeData.*")
            .filter(retained + churned > 0)
            .select(
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "split.featureIndex",
                threshold,
                retained,
                churned,
            )
            .collect()
        )
    node_numbers, nodes = {}, []
    # Saved IDs are in preorder, so each parent assigns its children's numbers before they are visited.
    for tree_no, saved_id, left_id, right_id, *node_fields in sorted(saved_nodes):
        node_no = node_numbers.get((tree_no, saved_id), 1)
        node_numbers[tree_no, left_id], node_numbers[tree_no, right_id] = (
            2 * node_no,
            2 * node_no + 1,
        )
        nodes.append((tree_no, node_no, left_id < 0, *node_fields))
    # Materialize so the rows are not embedded in every downstream query plan, which would slow the optimizer.
    return materialize(local_frame(spark, nodes, NODES_SCHEMA).coalesce(1))
