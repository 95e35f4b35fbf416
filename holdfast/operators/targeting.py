"""Prioritize users for retention calls by value and churn risk.

The log has no revenue data, so call minutes are a proxy for user value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_finite, integer_divide
from holdfast.operators.metrics import filter_valid_scores
from holdfast.operators.ordering import with_row_numbers
from holdfast.operators.quantiles import exact_quantile
from holdfast.runtime import materialize

HIGH_VALUE_QUANTILE = 0.75


def filter_high_value_users(
    users: DataFrame,
    value_col: str = "total_call_duration",
    probability: float = HIGH_VALUE_QUANTILE,
) -> DataFrame:
    """Return the users whose value is at or above the exact quantile of all finite values."""
    finite_df = materialize(users.filter(is_finite(F.col(value_col))))
    return finite_df.filter(
        F.col(value_col) >= F.lit(exact_quantile(finite_df, value_col, probability))
    )


def get_latest_risk(history_df: DataFrame) -> DataFrame:
    """Return each user's highest valid score as ``risk``, for the latest date with any valid scores."""
    scores_df = filter_valid_scores(history_df)
    latest_date = scores_df.agg(F.max("scored_on")).scalar()
    return (
        scores_df.filter(F.col("scored_on") == latest_date)
        .groupBy("user_id")
        .agg(F.max("score").alias("risk"))
    )


def top_k_by_risk(users: DataFrame, k: int, risk_col: str = "risk") -> DataFrame:
    """Return the ``k`` highest-risk users with a 1-based ``risk_rank``, breaking ties by user_id."""
    sort_cols = [F.desc(risk_col), "user_id"]
    top_df = users.orderBy(*sort_cols).limit(k)
    return top_df.withColumn(
        "risk_rank", F.row_number().over(Window.orderBy(*sort_cols))
    )


def rank_by_risk(users: DataFrame, risk_col: str = "churn_probability") -> DataFrame:
    """Add a 1-based ``risk_rank`` in descending order of risk, breaking ties by user_id."""
    numbered_df = with_row_numbers(users, [], [F.desc(risk_col), "user_id"])
    return numbered_df.select(*users.columns, (F.col("row_no") + 1).alias("risk_rank"))


def compute_cumulative_gains(
    users: DataFrame,
    value_col: str = "total_call_duration",
    risk_col: str = "churn_probability",
) -> DataFrame:
    """Compute the cumulative gains from calling labelled users, by descending risk decile.

    Each ``list_percent`` row has the number of ``calls``, the churners among them (``leavers``), and
    their share of all churners and of all churned value.
    """
    start_percent = 10 * integer_divide(10 * F.col("row_no"), F.col("group_rows"))
    deciles_df = (
        with_row_numbers(users, [], [F.desc(risk_col), "user_id"])
        .groupBy(start_percent.alias("start_percent"))
        .agg(
            F.count("*").alias("users"),
            F.sum("label").alias("leavers"),
            F.sum(F.col("label") * F.col(value_col)).alias("lost_value"),
        )
    )

    def cumulative_sum(column: str) -> Column:
        return F.sum(
            F.when(F.col("start_percent") < F.col("list_percent"), F.col(column))
        )

    return (
        deciles_df.withColumn(
            "list_percent", F.explode(F.sequence(F.lit(10), F.lit(100), F.lit(10)))
        )
        .groupBy("list_percent")
        .agg(
            cumulative_sum("users").alias("calls"),
            cumulative_sum("leavers").alias("leavers"),
            F.try_divide(cumulative_sum("leavers"), F.sum("leavers")).alias(
                "leaver_share"
            ),
            F.try_divide(cumulative_sum("lost_value"), F.sum("lost_value")).alias(
                "lost_value_share"
            ),
        )
    )
