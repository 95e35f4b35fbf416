"""Merge logic for per-user tables, shared by the batch upserts and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.scores import is_at_risk
from holdfast.operators.cleaning import clean_log, drop_keyless
from holdfast.operators.features import TOTAL_COLUMNS, sum_totals, event_totals


def compute_user_totals(log: DataFrame) -> DataFrame:
    """Compute each user's additive totals and ``top_label``, which is null if no event has a label."""
    return (
        clean_log(log)
        .groupBy("user_id")
        .agg(*event_totals(), F.max("churn_label").alias("top_label"))
    )


def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum two tables of user totals. ``merge_action`` records whether a user was inserted, updated or kept."""
    columns = ["user_id", *TOTAL_COLUMNS, "top_label"]
    combined = existing.select(*columns, F.lit("kept").alias("action")).unionByName(
        incoming.select(*columns, F.lit("inserted").alias("action"))
    )
    in_incoming, in_existing = (
        F.bool_or(F.col("action") == action) for action in ("inserted", "kept")
    )
    return combined.groupBy("user_id").agg(
        *sum_totals(),
        F.max("top_label").alias("top_label"),
        F.when(in_incoming & in_existing, "updated")
        .when(in_existing, "kept")
        .otherwise("inserted")
        .alias("merge_action"),
    )


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Keep notices that have a user_id, a decision timestamp and a churn_label of 0 or 1."""
    return drop_keyless(notices).filter(
        F.col("decided_at").isNotNull() & F.col("churn_label").isin(0, 1)
    )


def notice_outcome() -> Column:
    """Return a notice's outcome as a struct that sorts by decided_at, then notice_id."""
    return F.struct("decided_at", "notice_id", F.col("churn_label").alias("label"))


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest valid billing notice for each user."""
    latest_notices = (
        filter_valid_notices(notices)
        .groupBy("user_id")
        .agg(F.max(notice_outcome()).alias("winner"))
    )
    return latest_notices.select("user_id", "winner.*")


def with_empty_notice_columns(users: DataFrame) -> DataFrame:
    """Add the typed null columns that ``get_label_updates`` populates."""
    column_types = {
        "label": "int",
        "notice_id": "bigint",
        "decided_at": "timestamp_ntz",
    }
    return users.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def get_label_updates(existing: DataFrame, latest_notices: DataFrame) -> DataFrame:
    """Return the rows to upsert from the latest notices. Notices no newer than the stored one are ignored."""
    fields = ["decided_at", "notice_id", "label"]
    incoming = latest_notices.select("user_id", F.struct(*fields).alias("offered"))
    return (
        incoming.join(existing, "user_id", "left")
        .filter(F.col("notice_id").isNull() | (F.col("offered") > F.struct(*fields)))
        .withColumns({name: F.col("offered")[name] for name in fields})
        .select(*existing.columns)
    )


def merge_scores(existing: DataFrame | None, run_scores: DataFrame) -> DataFrame:
    """Merge one date's valid scores, keeping the two latest scores per user and scorer.

    Dates may arrive in any order and may repeat a date that is already stored.
    """
    key_cols = ["user_id", "scorer"]

    def score_struct(date_col: str, score_col: str) -> Column:
        return F.struct(F.col(date_col).alias("day"), F.col(score_col).alias("score"))

    incoming = run_scores.groupBy(*key_cols).agg(
        F.max("scored_on").alias("run_on"), F.max("score").alias("run_score")
    )
    candidates = [score_struct("run_on", "run_score")]
    if existing is not None:
        incoming = incoming.join(existing, key_cols, "full")
        candidates += [
            score_struct("scored_on", "score"),
            score_struct("previous_on", "previous_score"),
        ]

    earlier_candidates = [
        F.when(candidate["day"] < F.col("latest.day"), candidate)
        for candidate in candidates
    ]
    score = F.col("latest.score")
    previous_score = F.col("previous.score")
    return (
        incoming.withColumn("latest", F.array_max(F.array(*candidates)))
        .withColumn("previous", F.array_max(F.array(*earlier_candidates)))
        .select(
            *key_cols,
            F.col("latest.day").alias("scored_on"),
            score.alias("score"),
            F.col("previous.day").alias("previous_on"),
            previous_score.alias("previous_score"),
            (is_at_risk(score) & ~is_at_risk(F.zeroifnull(previous_score))).alias(
                "newly_at_risk"
            ),
        )
    )
