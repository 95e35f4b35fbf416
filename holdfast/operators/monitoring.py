"""Model monitoring over the score history: comparisons between runs, scorers and user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_finite
from holdfast.functions.scores import NUM_SCORE_BINS, score_bin, predicted_class
from holdfast.functions.times import count_started_days
from holdfast.operators.cleaning import filter_dated_events
from holdfast.operators.metrics import RUN_KEYS, evaluate
from holdfast.operators.quantiles import compute_value_distribution, quantile
from holdfast.operators.targeting import HIGH_VALUE_QUANTILE
from holdfast.runtime import broadcast_if_small, materialize

# An account with more rows than this in one run is a skewed join key that would overload a single task.
FLOOD_SCORES = 10_000


def compute_psi(scores: DataFrame) -> DataFrame:
    """Compute the population stability index of each run's valid scores against the scorer's previous run.

    Add-one smoothing keeps the index finite when a bin is empty.
    """
    bins = scores.groupBy(*RUN_KEYS, score_bin(F.col("score")).alias("band")).agg(
        F.count("*").alias("rows"), F.sum("score").alias("score_sum")
    )
    bin_counts = [
        F.sum(F.when(F.col("band") == bin_id, F.col("rows")).otherwise(0))
        for bin_id in range(NUM_SCORE_BINS)
    ]
    runs = bins.groupBy(*RUN_KEYS).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("score_sum") / F.sum("rows")).alias("mean_score"),
        F.array(
            *[(count + 1) / (F.sum("rows") + NUM_SCORE_BINS) for count in bin_counts]
        ).alias("shares"),
    )
    previous_run = F.lag(F.struct("scored_on", "mean_score", "shares")).over(
        Window.partitionBy("scorer").orderBy("scored_on")
    )
    psi_terms = F.zip_with(
        "shares",
        "previous.shares",
        lambda curr, prev: (curr - prev) * F.log(curr / prev),
    )
    return (
        runs.withColumn("previous", previous_run)
        .filter(F.col("previous").isNotNull())
        .select(
            *RUN_KEYS,
            F.col("previous.scored_on").alias("previous_on"),
            "row_count",
            "mean_score",
            F.col("previous.mean_score").alias("previous_mean_score"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "stability_index"
            ),
        )
    )


def compare_scorers(scored: DataFrame) -> DataFrame:
    """Compare each pair of scorers per date on their common users: AUCs and counts where only one is correct.

    Rows are first deduplicated to one score per date, user and scorer, so the number of pairs per user
    depends only on the number of scorers that day, not on the user's row count.
    """
    pair_keys = ["scored_on", "scorer_a", "scorer_b"]
    user_window = Window.partitionBy("scored_on", "user_id").orderBy("scorer")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    following_window = user_window.rowsBetween(1, Window.unboundedFollowing)
    scorer_b_struct = F.struct(
        F.col("scorer").alias("scorer_b"), F.col("score").alias("score_b")
    )
    paired_scores = materialize(
        scored.groupBy("scored_on", "user_id", "scorer")
        .agg(F.max("score").alias("score"), F.max("label").alias("label"))
        .select(
            "scored_on",
            F.col("scorer").alias("scorer_a"),
            F.col("score").alias("score_a"),
            F.max("label").over(unbounded_window).alias("label"),
            F.collect_list(scorer_b_struct).over(following_window).alias("rivals"),
        )
        .select("scored_on", "scorer_a", "score_a", "label", F.inline("rivals"))
    )
    a_correct, b_correct = (
        predicted_class(F.col(score_col)) == F.col("label")
        for score_col in ("score_a", "score_b")
    )
    disagreement_counts = paired_scores.groupBy(*pair_keys).agg(
        F.count("*").alias("users"),
        F.count_if(a_correct & ~b_correct).alias("only_a_right"),
        F.count_if(b_correct & ~a_correct).alias("only_b_right"),
    )
    aucs = (
        evaluate(
            paired_scores.unpivot(
                [*pair_keys, "label"], ["score_a", "score_b"], "side", "score"
            ),
            [*pair_keys, "side"],
        )
        .groupBy(*pair_keys)
        .agg(
            *[
                F.max(F.when(F.col("side") == f"score_{s}", F.col("auc"))).alias(
                    f"auc_{s}"
                )
                for s in "ab"
            ]
        )
    )
    return disagreement_counts.join(aucs, pair_keys).select(
        *pair_keys, "users", "auc_a", "auc_b", "only_a_right", "only_b_right"
    )


def with_cumulative_minutes(scored: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``value``: the sum of the user's finite call minutes before the run date.

    Each event is aggregated once, at the first run after it, and included in later runs by a running total.
    """
    run_dates = sorted(
        day for (day,) in scored.select("scored_on").distinct().collect()
    )
    scored = scored.withColumn(
        "run_no",
        count_started_days(F.col("scored_on").cast("timestamp_ntz"), run_dates) - 1,
    )
    minutes = F.col("call_duration_mins")
    calls = filter_dated_events(log).filter(is_finite(minutes))
    running_total = F.sum("minutes").over(
        Window.partitionBy("user_id").orderBy("run_no")
    )
    join_keys = ["user_id", "run_no"]
    user_totals = materialize(
        calls.select(
            "user_id",
            count_started_days(F.col("event_time"), run_dates).alias("run_no"),
            minutes,
        )
        .unionByName(scored.select(*join_keys, "score"), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.sum(minutes).alias("minutes"), F.count("score").alias("scores"))
        .select(*join_keys, "scores", F.zeroifnull(running_total).alias("value"))
        .filter(F.col("scores") > 0)
    )
    # Broadcast the totals for skewed accounts to avoid shuffling their rows.
    skewed_totals = broadcast_if_small(
        user_totals.filter(F.col("scores") > FLOOD_SCORES)
    )
    non_skewed = scored.join(skewed_totals, join_keys, "left_anti").join(
        user_totals, join_keys
    )
    return non_skewed.unionByName(scored.join(skewed_totals, join_keys)).drop(
        "run_no", "scores"
    )


def evaluate_by_value(
    scored: DataFrame, log: DataFrame, share: float = HIGH_VALUE_QUANTILE
) -> DataFrame:
    """Evaluate each run by tier: ``high`` if cumulative minutes reach the run's ``share`` quantile, else ``other``."""
    with_value = materialize(with_cumulative_minutes(scored, log).drop("user_id"))
    thresholds = broadcast_if_small(
        compute_value_distribution(with_value, RUN_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(quantile(share).alias("bar"))
    )
    tier = F.when(F.col("value") >= F.col("bar"), "high").otherwise("other")
    return evaluate(
        with_value.join(thresholds, list(RUN_KEYS)).withColumn("tier", tier),
        [*RUN_KEYS, "tier"],
    )
