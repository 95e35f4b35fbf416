"""Generate mock usage logs for development and load tests where customer data is not allowed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED, uniform_int
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.sampling import inject_null_measures
from holdfast.sources.schema import conform_to_schema

FIRST_USER_NO = 1000
PROBABILITY_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class LogProfile:
    """Parameters for generating a mock log. Ranges are sampled uniformly, and rates apply per event."""

    end_time: datetime
    rows: int = 50_000
    users: int = 4_000
    days: int = 30
    call_minutes: tuple[float, float] = (0.5, 120.0)
    data_megabytes: tuple[float, float] = (10.0, 5000.0)
    complaint_rate: float = 0.05
    churn_rate: float = 0.10


def profile_log(log_df: DataFrame) -> LogProfile:
    """Profile a log in one pass. Ranges span the 1st to 99th percentile, and the user count is approximate."""

    def percentile_range(measure: str) -> Column:
        return F.percentile_approx(finite_or_null(F.col(measure)), [0.01, 0.99], 1000)

    stats = log_df.agg(
        F.coalesce(F.max("received_at"), F.localtimestamp()).alias("end_time"),
        F.count("*").alias("rows"),
        F.nullifzero(F.approx_count_distinct("user_id")).alias("users"),
        (F.datediff(F.max("received_at"), F.min("received_at")) + 1).alias("days"),
        percentile_range("call_duration_mins").alias("call_minutes"),
        percentile_range("data_usage_mb").alias("data_megabytes"),
        F.avg((F.col("complaint_flag") > 0).cast("int")).alias("complaint_rate"),
        F.avg((F.col("churn_label") == 1).cast("int")).alias("churn_rate"),
    ).first()
    return LogProfile(
        **{name: value for name, value in stats.asDict().items() if value is not None}
    )


def generate_mock_log(
    spark: SparkSession, profile: LogProfile, seed: int = SEED
) -> DataFrame:
    """Generate a log from ``profile``. Each measure has two decimal places and exactly 5% nulls.

    The columns are independent, so an event's usage does not predict its label. The same profile and
    seed produce the same rows on any cluster.
    """

    def sample_int(salt: str, low: int, high: int) -> Column:
        return uniform_int(salt, seed, "id", low, high)

    def sample_measure(salt: str, low: float, high: float) -> Column:
        return sample_int(salt, round(low * 100), round(high * 100)) / 100

    def sample_bernoulli(salt: str, rate: float) -> Column:
        return sample_int(salt, 1, PROBABILITY_RESOLUTION) <= round(
            rate * PROBABILITY_RESOLUTION
        )

    user_no = sample_int("user", FIRST_USER_NO, FIRST_USER_NO + profile.users - 1)
    event_age = F.make_dt_interval(mins=F.lit(1)) * sample_int(
        "age", 0, profile.days * 24 * 60 - 1
    )
    events_df = spark.range(profile.rows).withColumns(
        {
            "user_id": F.concat(F.lit("USER_"), user_no.cast("string")),
            "event_time": F.lit(profile.end_time.isoformat()).cast("timestamp_ntz")
            - event_age,
            "call_duration_mins": sample_measure("minutes", *profile.call_minutes),
            "data_usage_mb": sample_measure("megabytes", *profile.data_megabytes),
            "complaint_flag": sample_bernoulli("complaint", profile.complaint_rate),
            "churn_label": sample_bernoulli("churn", profile.churn_rate),
        }
    )
    return conform_to_schema(inject_null_measures(events_df, ["id"], seed=seed))
