"""Observed outcomes for past churn forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import day_of, hours_interval
from holdfast.operators.cleaning import filter_dated_events
from holdfast.operators.horizon import HORIZON_DAYS
from holdfast.operators.metrics import RUN_KEYS, filter_valid_scores


def _label_evidence(log: DataFrame) -> DataFrame:
    """Return each user's ``last_retained`` timestamp and ``churn_times``, the first churn timestamp per day.

    Horizons start at midnight, so later churn events on the same day are redundant. This bounds the array size.
    """
    label = F.col("churn_label")
    event_time = F.col("event_time")
    return (
        filter_dated_events(log)
        .filter(label.isin(0, 1))
        .groupBy("user_id", F.when(label == 1, day_of("event_time")))
        .agg(
            F.min(F.when(label == 1, event_time)).alias("churned"),
            F.max(F.when(label == 0, event_time)).alias("retained"),
        )
        .groupBy("user_id")
        .agg(
            F.collect_list("churned").alias("churn_times"),
            F.max("retained").alias("last_retained"),
        )
    )


def resolve_forecast_outcomes(
    history: DataFrame,
    log: DataFrame,
    as_of: datetime,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """One row per user and scoring run, with its highest valid score, its ``outcome`` and any ``churn_time``.

    Only events that had both happened and arrived before ``as_of`` count. The outcome is the first that fits:
    left_before the window of the forecast, left within it, pending while it is open, stayed if the user was
    labelled 0 since it opened, or unknown.
    """
    if horizon_days < 1:
        raise ValueError("a horizon spans at least one day")
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    label_times = _label_evidence(
        log.filter((F.col("event_time") < as_of_ts) & (F.col("received_at") < as_of_ts))
    )
    horizon_start = F.col("scored_on").cast("timestamp_ntz")
    horizon_end = horizon_start + hours_interval(24 * horizon_days)
    churn_time = F.array_min(
        F.filter("churn_times", lambda ts: (ts >= horizon_start) & (ts < horizon_end))
    )
    outcome = (
        F.when(F.array_min("churn_times") < horizon_start, "left_before")
        .when(churn_time.isNotNull(), "left")
        .when(horizon_end > as_of_ts, "pending")
        .when(F.col("last_retained") >= horizon_start, "stayed")
        .otherwise("unknown")
    )
    forecasts = (
        filter_valid_scores(history)
        .groupBy("user_id", *RUN_KEYS)
        .agg(F.max("score").alias("score"))
    )
    return forecasts.join(label_times, "user_id", "left").select(
        *forecasts.columns, outcome.alias("outcome"), churn_time.alias("churn_time")
    )
