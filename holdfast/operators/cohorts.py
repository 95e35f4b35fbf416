"""Analysis of churn timing and pre-churn behaviour. A user's churn time is their first event labelled 1."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null, integer_divide
from holdfast.functions.times import (
    day_of,
    hours_interval,
    in_date_range,
    start_of_day,
    month_of,
)
from holdfast.operators.cleaning import filter_dated_events
from holdfast.operators.horizon import HORIZON_DAYS
from holdfast.runtime import materialize

USER_SHARDS = 1024


def _churn_time() -> Column:
    """Return an aggregate expression for the earliest event time labelled 1, or null if there is none."""
    return F.min(F.when(F.col("churn_label") == 1, F.col("event_time")))


def churn_by_month(log: DataFrame) -> DataFrame:
    """Compute monthly churn and call minutes for users who were active that month and had not already churned."""
    month = F.col("event_month")
    minutes = F.col("minutes")
    user_window = Window.partitionBy("user_id")
    at_risk_users = (
        filter_dated_events(log)
        .groupBy("user_id", month_of("event_time").alias("event_month"))
        .agg(
            F.zeroifnull(F.sum(finite_or_null(F.col("call_duration_mins")))).alias(
                "minutes"
            ),
            _churn_time().isNotNull().alias("leaving"),
        )
        .withColumns(
            {
                "first_month": F.min(month).over(user_window),
                "churn_month": F.min(F.when(F.col("leaving"), month)).over(user_window),
            }
        )
        .filter(month <= F.coalesce("churn_month", month))
    )
    return at_risk_users.groupBy("event_month").agg(
        F.count("*").alias("exposed_users"),
        F.count_if(month == F.col("first_month")).alias("new_users"),
        F.count_if("leaving").alias("churners"),
        (F.count_if("leaving") / F.count("*")).alias("churn_rate"),
        F.sum(minutes).alias("exposed_minutes"),
        F.sum(F.when(F.col("leaving"), minutes).otherwise(0.0)).alias(
            "churner_minutes"
        ),
    )


def retention_by_cohort(log: DataFrame) -> DataFrame:
    """Count monthly active users per cohort, where a user's cohort is the month of their first event.

    Retention is based on events rather than labels, so it also reflects users who go inactive without a churn label.
    ``returning_users`` counts users who reactivate after at least one full month without events.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    cohort_activity = (
        filter_dated_events(log)
        .select("user_id", month_of("event_time").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.first("month").over(user_window))
        .withColumn(
            "returning", F.months_between("month", F.lag("month").over(user_window)) > 1
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("returning").alias("returning_users"),
        )
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn(
        "active_share", F.col("active_users") / cohort_size
    )


def survival_curves(log: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each monthly cohort's Kaplan-Meier curve from events in the date range [``start``, ``end``).

    Users who never churn are censored on their last active day.
    """
    last_day = F.coalesce(day_of("churn_time"), day_of("last_time"))
    outcome_counts = (
        filter_dated_events(log)
        .filter(in_date_range("event_time", start, end))
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            _churn_time().alias("churn_time"),
        )
        .groupBy(
            month_of("first_time").alias("cohort_month"),
            F.datediff(last_day, day_of("first_time")).alias("tenure_days"),
        )
        .agg(
            F.count("churn_time").alias("churners"),
            F.count_if(F.isnull("churn_time")).alias("censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    at_risk = F.sum(F.col("churners") + F.col("censored")).over(
        cohort_window.orderBy(F.desc("tenure_days"))
    )
    survival = F.product(1 - F.col("churners") / F.col("at_risk")).over(
        cohort_window.orderBy("tenure_days")
    )
    curve = outcome_counts.select(
        "cohort_month", "tenure_days", at_risk.alias("at_risk"), "churners", "censored"
    )
    return curve.withColumn("survival", survival)


def churn_by_complaint_number(
    log: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    max_complaint_no: int = 5,
) -> DataFrame:
    """Compute the rate of churn within the horizon after a user's nth complaint.

    Complaints are deduplicated by user and event time, and count only if made before ``cutoff`` and before churn.
    The ``max_complaint_no`` bucket also includes all later complaints. Complaints followed by churn are always
    a user's most recent, so two counts per user determine every bucket without sorting the user's events.
    """
    event_time = F.col("event_time")
    churn_time = F.col("churn_time")
    is_complaint = (F.col("complaint_flag") > 0) & (event_time < start_of_day(cutoff))
    is_churn = F.col("churn_label") == 1
    events = materialize(
        filter_dated_events(log)
        .filter(is_complaint | is_churn)
        .groupBy("user_id", F.when(is_complaint, event_time).alias("complaint_time"))
        .agg(_churn_time().alias("churn_time"))
        .withColumnRenamed("complaint_time", "event_time")
    )
    churners = (
        events.groupBy("user_id").agg(F.min(churn_time).alias("churn_time")).dropna()
    )
    # Salted join: replicate each churn time only to the shards that contain that user's complaints.
    salt = F.pmod(F.xxhash64(event_time), F.lit(USER_SHARDS))
    complaints = events.filter(event_time.isNotNull()).select(
        "user_id", event_time, salt.alias("shard")
    )
    churn_times = (
        complaints.select("user_id", "shard").distinct().join(churners, "user_id")
    )
    user_counts = (
        complaints.join(churn_times, ["user_id", "shard"], "left")
        .filter(churn_time.isNull() | (event_time < churn_time))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("made"),
            F.count_if(
                churn_time <= event_time + hours_interval(24 * horizon_days)
            ).alias("followed"),
        )
    )
    complaint_no = F.col("complaint_no")
    complaint_count = F.col("made")
    bucket_end = F.when(complaint_no == max_complaint_no, complaint_count).otherwise(
        complaint_no
    )
    excluded_count = F.greatest(complaint_no - 1, complaint_count - F.col("followed"))
    complaint_numbers = F.sequence(
        F.lit(1), F.least(complaint_count, F.lit(max_complaint_no)).cast("int")
    )
    return (
        user_counts.withColumn("complaint_no", F.explode(complaint_numbers))
        .groupBy("complaint_no")
        .agg(
            F.sum(bucket_end - complaint_no + 1).alias("complaints"),
            F.sum(F.greatest(bucket_end - excluded_count, F.lit(0))).alias(
                "followed_by_churn"
            ),
        )
        .withColumn("churn_rate", F.col("followed_by_churn") / F.col("complaints"))
    )


def weekly_usage_before_churn(log: DataFrame, weeks: int = 8) -> DataFrame:
    """Compute churners' mean usage per event and complaint rate for each week before their churn date."""
    measures = {
        "minutes": finite_or_null(F.col("call_duration_mins")),
        "megabytes": finite_or_null(F.col("data_usage_mb")),
    }
    daily_usage = (
        filter_dated_events(log)
        .groupBy("user_id", day_of("event_time").alias("day"))
        .agg(
            _churn_time().isNotNull().alias("leaving"),
            F.count("*").alias("events"),
            F.count_if(F.col("complaint_flag") > 0).alias("complaints"),
            *[F.sum(value).alias(unit) for unit, value in measures.items()],
            *[
                F.count(value).alias(f"{unit}_known")
                for unit, value in measures.items()
            ],
        )
    )
    churn_day = F.min(F.when(F.col("leaving"), F.col("day"))).over(
        Window.partitionBy("user_id")
    )
    return (
        daily_usage.withColumn("days_before", F.datediff(churn_day, "day"))
        .filter(F.col("days_before").between(1, 7 * weeks))
        .groupBy(
            integer_divide(F.col("days_before") + 6, 7)
            .cast("int")
            .alias("weeks_before")
        )
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.sum("events").alias("event_count"),
            *[
                F.try_divide(F.sum(unit), F.sum(f"{unit}_known")).alias(f"mean_{unit}")
                for unit in measures
            ],
            (F.sum("complaints") / F.sum("events")).alias("complaint_rate"),
        )
    )
