"""Exact binary classification metrics for churn scores.

Inputs have a ``score`` and a 0/1 ``label``; ``by`` names the grouping columns, which must not be
null. Equal scores are aggregated before sorting, and the sort is distributed, so neither a large
run nor a large number of tied scores ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import integer_divide
from holdfast.functions.scores import score_bin, is_at_risk, is_probability
from holdfast.operators.ordering import (
    preceding_blocks_window,
    preceding_rows_window,
    assign_blocks,
    with_running_totals,
)
from holdfast.runtime import broadcast_if_small

# A scoring run is identified by its scorer and date.
RUN_KEYS = ("scorer", "scored_on")

LOG_LOSS_EPSILON = 1e-15


def filter_valid_scores(history: DataFrame) -> DataFrame:
    """Keep rows whose score is a valid probability."""
    return history.filter(is_probability(F.col("score")))


def filter_labelled_scores(history: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a label of 0 or 1."""
    return filter_valid_scores(history).filter(F.col("label").isin(0, 1))


def count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives (``churners``) and negatives (``stayers``) per group and distinct score."""
    label = F.col("label")
    return scored.groupBy(*by, "score").agg(
        F.count_if(label == 1).alias("churners"),
        F.count_if(label == 0).alias("stayers"),
    )


def concordant_pairs(negatives_below: Column) -> Column:
    """Count the concordant positive-negative pairs for the positives at one score. Ties count as half."""
    return F.col("churners") * (negatives_below + F.col("stayers") / 2)


def auc_from_pairs(concordant_count: Column) -> Column:
    """Return an AUC aggregate: concordant pairs divided by all positive-negative pairs, or null if there are no pairs."""
    return F.try_divide(
        F.sum(concordant_count), F.sum("churners").cast("double") * F.sum("stayers")
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``churners``, exact ROC ``auc`` and ``accuracy`` per group in one pass.

    The AUC is null unless both labels occur. Pairs are counted within each block of sorted scores,
    and then between blocks.
    """
    correct_count = F.when(is_at_risk(F.col("score")), F.col("churners")).otherwise(
        F.col("stayers")
    )
    block_stats = (
        assign_blocks(count_labels_by_score(scored, by), by, ["score"])
        .withColumn(
            "below", F.zeroifnull(F.sum("stayers").over(preceding_rows_window(by)))
        )
        .groupBy(*by, "block")
        .agg(
            F.sum("churners").alias("churners"),
            F.sum("stayers").alias("stayers"),
            F.sum(concordant_pairs(F.col("below"))).alias("won_inside"),
            F.sum(correct_count).alias("right"),
        )
        .withColumn(
            "below",
            F.zeroifnull(F.sum("stayers").over(preceding_blocks_window(by))).cast(
                "double"
            ),
        )
    )
    row_count = F.zeroifnull(F.sum("churners") + F.sum("stayers"))
    return block_stats.groupBy(*by).agg(
        row_count.alias("row_count"),
        F.zeroifnull(F.sum("churners")).alias("churners"),
        auc_from_pairs(F.col("won_inside") + F.col("churners") * F.col("below")).alias(
            "auc"
        ),
        F.try_divide(F.sum("right"), row_count).alias("accuracy"),
    )


def compute_confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts and accuracy per group."""
    predicted_pos = is_at_risk(F.col("score"))
    actual_pos = F.col("label") == 1
    return scored.groupBy(*by).agg(
        F.count_if(predicted_pos & actual_pos).alias("true_pos"),
        F.count_if(predicted_pos & ~actual_pos).alias("false_pos"),
        F.count_if(~predicted_pos & ~actual_pos).alias("true_neg"),
        F.count_if(~predicted_pos & actual_pos).alias("false_neg"),
        F.avg((predicted_pos == actual_pos).cast("double")).alias("accuracy"),
    )


def _cumulative_counts_by_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return label counts per score, with the true and false positives using that score as an inclusive threshold."""
    counts = with_running_totals(
        count_labels_by_score(scored, by),
        by,
        [F.desc("score")],
        ["churners", "stayers"],
    )
    return counts.withColumns(
        {
            "true_pos": F.col("churners_before") + F.col("churners"),
            "false_pos": F.col("stayers_before") + F.col("stayers"),
        }
    )


def compute_threshold_curve(
    scored: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per group and distinct score."""
    return _cumulative_counts_by_threshold(scored, by).select(
        *by,
        F.col("score").alias("threshold"),
        "true_pos",
        "false_pos",
        F.try_divide("true_pos", "churners_total").alias("true_pos_rate"),
        F.try_divide("false_pos", "stayers_total").alias("false_pos_rate"),
        (F.col("true_pos") / (F.col("true_pos") + F.col("false_pos"))).alias(
            "precision_rate"
        ),
    )


def find_best_thresholds(scored: DataFrame) -> DataFrame:
    """Find each run's F1-maximizing threshold, and its F1 at the best threshold of the scorer's previous run.

    Only runs with both labels are included. Ties on F1 are resolved in favor of the higher threshold.
    """
    curve = _cumulative_counts_by_threshold(scored, RUN_KEYS).filter(
        (F.col("churners_total") > 0) & (F.col("stayers_total") > 0)
    )
    predicted_pos_count = F.col("true_pos") + F.col("false_pos")
    candidate = F.struct(
        (2 * F.col("true_pos") / (predicted_pos_count + F.col("churners_total"))).alias(
            "best_f1"
        ),
        F.col("score").alias("best_threshold"),
        predicted_pos_count.alias("flagged_rows"),
    )
    best_thresholds = (
        curve.groupBy(*RUN_KEYS)
        .agg(F.max(candidate).alias("best"))
        .select(*RUN_KEYS, "best.*")
    )
    scorer_window = Window.partitionBy("scorer").orderBy("scored_on")
    best_thresholds = broadcast_if_small(
        best_thresholds.withColumn(
            "carried", F.lag("best_threshold").over(scorer_window)
        )
    )

    meets_prev_threshold = (F.col("score") >= F.col("carried")).cast("int")
    prev_predicted_pos_count = F.sum(
        meets_prev_threshold * (F.col("churners") + F.col("stayers"))
    )
    prev_threshold_f1 = (
        2
        * F.sum(meets_prev_threshold * F.col("churners"))
        / (prev_predicted_pos_count + F.sum("churners"))
    )
    return (
        curve.join(best_thresholds, list(RUN_KEYS))
        .groupBy(*RUN_KEYS, "best_threshold", "best_f1", "flagged_rows")
        .agg(prev_threshold_f1.alias("carried_f1"))
    )


def compute_lift_table(scored: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute churner count, lift and cumulative gain per decile, in descending score order.

    Ties are broken by user_id and label. Identical rows are aggregated into one count, which may span deciles.
    """
    counts = scored.groupBy(*by, "score", "user_id", "label").agg(
        F.count("*").alias("rows")
    )
    ordered = with_running_totals(
        counts, by, [F.desc("score"), "user_id", "label"], ["rows"]
    )
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("rows")
    total = F.col("rows_total")

    def decile_of(position: Column) -> Column:
        return (1 + integer_divide(10 * position, total)).cast("int")

    def decile_end(decile: Column) -> Column:
        return integer_divide(decile * total + 9, 10)

    rows_in_decile = F.least(end, decile_end(F.col("decile"))) - F.greatest(
        start, decile_end(F.col("decile") - 1)
    )
    deciles = (
        ordered.withColumn(
            "decile", F.explode(F.sequence(decile_of(start), decile_of(end - 1)))
        )
        .filter(rows_in_decile > 0)
        .groupBy(*by, "decile")
        .agg(
            F.sum(rows_in_decile).alias("row_count"),
            F.sum(rows_in_decile * F.col("label")).alias("churners"),
            F.min("score").alias("min_score"),
        )
    )
    group_window = Window.partitionBy(*by)
    total_churners = F.sum("churners").over(group_window)
    base_rate = total_churners / F.sum("row_count").over(group_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("churners") / F.col("row_count"), base_rate),
            "captured_share": F.try_divide(
                F.sum("churners").over(group_window.orderBy("decile")), total_churners
            ),
        }
    )


def compute_reliability(scored: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute calibration per score bin: mean score, observed churn rate, Brier score and log loss."""
    score, label = F.col("score"), F.col("label")
    true_class_prob = F.greatest(
        F.when(label == 1, score).otherwise(1 - score), F.lit(LOG_LOSS_EPSILON)
    )
    return scored.groupBy(*by, score_bin(score).alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("churn_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
        F.avg(-F.log(true_class_prob)).alias("log_loss"),
    )
