"""Forward-looking training tables: features from before a cutoff date, labels from the horizon after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import count_started_days, in_date_range, start_of_day
from holdfast.operators.cleaning import filter_dated_events, fill_measures
from holdfast.operators.features import (
    FEATURES,
    sum_totals,
    event_totals,
    features_from_totals,
    has_finite_features,
)
from holdfast.operators.timeline import signal_aggregates

HORIZON_DAYS = 30

# Labels are packed into a bigint bitmask, one bit per cutoff, which limits the cutoffs per pass.
CUTOFFS_PER_PASS = 62


def _horizon_end(cutoff: date, horizon_days: int) -> date:
    if horizon_days < 1:
        raise ValueError("a horizon spans at least one day")
    return cutoff + timedelta(horizon_days)


def _is_churn_event() -> Column:
    return F.col("churn_label") == 1


def build_horizon_table(
    log: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
    signals: Sequence[str] = (),
) -> DataFrame:
    """Build one row per cutoff_date and user with an earlier event, in a single pass and a single shuffle.

    The features, any ``signals`` and ``churned_before`` are computed from events before the cutoff.
    ``label`` is the maximum churn_label within the horizon (0 if there is none), and ``churns`` is true
    if any churn_label within the horizon is 1.
    """

    def aggregate_snapshot(cutoff: date) -> Column:
        before_cutoff = F.col("event_time") < start_of_day(cutoff)
        in_horizon = in_date_range(
            "event_time", cutoff, _horizon_end(cutoff, horizon_days)
        )
        return F.struct(
            F.lit(cutoff).alias("cutoff_date"),
            *event_totals(before_cutoff),
            *signal_aggregates(cutoff, signals),
            (F.count_if(before_cutoff & _is_churn_event()) > 0).alias("churned_before"),
            F.zeroifnull(F.max(F.when(in_horizon, F.col("churn_label")))).alias(
                "label"
            ),
            (F.count_if(in_horizon & _is_churn_event()) > 0).alias("churns"),
        )

    return (
        fill_measures(filter_dated_events(log))
        .filter(
            F.col("event_time") < start_of_day(_horizon_end(max(cutoffs), horizon_days))
        )
        .groupBy("user_id")
        .agg(
            F.array(
                *[aggregate_snapshot(cutoff) for cutoff in sorted(set(cutoffs))]
            ).alias("views")
        )
        .select("user_id", F.inline("views"))
        .filter(F.col("event_count") > 0)
        .select(
            "cutoff_date",
            "user_id",
            *features_from_totals(),
            *signals,
            "churned_before",
            "label",
            "churns",
        )
    )


def build_churn_candidates(
    log: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
    signals: Sequence[str] = (),
) -> DataFrame:
    """Return the users not yet churned at each cutoff, labelled 1 if they churn within the horizon."""
    return (
        build_horizon_table(log, cutoffs, horizon_days, signals)
        .filter(~F.col("churned_before") & has_finite_features())
        .select(
            "cutoff_date",
            "user_id",
            *FEATURES,
            *signals,
            F.col("churns").cast("int").alias("label"),
        )
    )


def compute_observed_lifetimes(log: DataFrame, start: date, end: date) -> DataFrame:
    """Return the users not yet churned at ``start`` and at ``end``, in one pass over events before ``end``.

    For the ``start`` cohort, ``days`` is the 1-based day of churn if ``left`` is true. Otherwise the lifetime
    is right-censored and ``days`` is the length of the observation period.
    """
    if end <= start:
        raise ValueError("the period observed must span at least one day")
    event_time = F.col("event_time")
    churn_time = F.col("churn_time")
    snapshots = [
        F.struct(
            F.lit(day).alias("cutoff_date"),
            *event_totals(event_time < start_of_day(day)),
        )
        for day in (start, end)
    ]
    days = F.coalesce(
        F.datediff(churn_time, "cutoff_date") + 1, F.datediff(F.lit(end), "cutoff_date")
    )
    return (
        fill_measures(filter_dated_events(log))
        .filter(event_time < start_of_day(end))
        .groupBy("user_id")
        .agg(
            F.min(F.when(_is_churn_event(), event_time)).alias("churn_time"),
            F.array(*snapshots).alias("views"),
        )
        .select("user_id", churn_time, F.inline("views"))
        .withColumns({"days": days, "left": churn_time.isNotNull()})
        .filter((F.col("event_count") > 0) & (~F.col("left") | (F.col("days") > 0)))
        .select("cutoff_date", "user_id", *features_from_totals(), "days", "left")
        .filter(has_finite_features())
    )


def at_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows for the given cutoff date."""
    return df.filter(F.col("cutoff_date") == cutoff)


def build_point_in_time_snapshots(
    log: DataFrame, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build training rows for each cutoff using only events that occurred and were received before it.

    Users already known to have churned are excluded. The label includes late-arriving data: a churn event
    within the horizon counts regardless of when it was received. Each event is aggregated once, at the first
    cutoff where it is available, and included in running totals, so the log is never duplicated per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    if len(cutoffs) > CUTOFFS_PER_PASS:
        batches = cutoffs[:CUTOFFS_PER_PASS], cutoffs[CUTOFFS_PER_PASS:]
        return DataFrame.union(
            *[
                build_point_in_time_snapshots(log, batch, horizon_days)
                for batch in batches
            ]
        )

    # A slot is an index into cutoffs. The mask sets a bit for each horizon that has started but not ended at event_time.
    event_time = F.col("event_time")
    horizon_mask = F.expr("shiftleft(1L, opened) - shiftleft(1L, closed)")
    slot_totals = (
        fill_measures(filter_dated_events(log))
        .withColumn("opened", count_started_days(event_time, cutoffs))
        .withColumn(
            "closed",
            count_started_days(
                event_time, [_horizon_end(day, horizon_days) for day in cutoffs]
            ),
        )
        .groupBy(
            "user_id",
            count_started_days(F.greatest(event_time, "received_at"), cutoffs).alias(
                "from_slot"
            ),
        )
        .agg(
            *event_totals(),
            F.bit_or(F.when(_is_churn_event(), horizon_mask)).alias("churn_slots"),
        )
    )

    running_window = Window.partitionBy("user_id").orderBy("from_slot")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        slot_totals.select(
            "user_id",
            "from_slot",
            F.lead("from_slot", 1, len(cutoffs))
            .over(running_window)
            .alias("next_slot"),
            *sum_totals(running_window),
            (F.count("churn_slots").over(running_window) > 0).alias("known_leaver"),
            F.zeroifnull(F.bit_or("churn_slots").over(unbounded_window)).alias(
                "churn_slots"
            ),
        )
        .filter(~F.col("known_leaver") & (F.col("from_slot") < len(cutoffs)))
        .withColumn("slot", F.explode(F.sequence("from_slot", F.col("next_slot") - 1)))
        .select(
            F.lit(cutoffs)[F.col("slot")].alias("cutoff_date"),
            "user_id",
            "event_count",
            *features_from_totals(),
            F.getbit("churn_slots", "slot").cast("int").alias("label"),
        )
    )
