"""Test cleaning rules, per-user aggregation and time-based features."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import (
    cleaning,
    features,
    horizon,
    imputation,
    quality,
    timeline,
)
from holdfast.queries import features_sql
from holdfast.sources import warehouse
from holdfast.sources.schema import (
    LOG_COLUMNS,
    SchemaError,
    conform_to_schema,
    require_columns,
)
from tests.helpers import assert_matches_sql, assert_rows, event, make_log

JUNE = date(2024, 6, 1)


def test_cleaning_drops_null_keys_and_fills_missing_measures(spark):
    log_df = make_log(
        spark,
        event("USER_1", None, 10.0, None, None, 0),
        event(None, None, 5.0, 100.0, 0, 1),
    )
    assert_rows(
        cleaning.clean_log(log_df).select(*LOG_COLUMNS),
        [("USER_1", None, 10.0, 0.0, 0, 0)],
    )


def test_cleaning_fills_nan_but_keeps_infinities_blank_keys_and_null_labels(spark):
    log_df = make_log(
        spark,
        event(" ", None, math.nan, -math.inf, -1, None),
        event("", None, None, 2.0, 2, 9),
    )
    assert_rows(
        cleaning.clean_log(log_df).select(*LOG_COLUMNS),
        [(" ", None, 0.0, -math.inf, -1, None), ("", None, 0.0, 2.0, 2, 9)],
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = cleaning.clean_log(warehouse.usage_log(spark, awkward_dir))
    assert_rows(cleaning.clean_log(clean_df), clean_df)


def test_user_aggregation_includes_imputed_zeros_and_any_churn_event(spark):
    log_df = make_log(
        spark,
        event("A", None, 10.0, 100.0, 1, 0),
        event("A", None, None, None, None, 1),
        event("A", None, 2.5, 200.0, 2, None),
        event("unlabelled", None, math.nan, 50.0, 0, None),
        event("cancelling", None, math.inf, math.inf),
        event("cancelling", None, -math.inf, 1.0),
    )
    assert_rows(
        features.build_user_features(log_df),
        [
            ("A", 12.5, 100.0, 3, 1),
            ("unlabelled", 0.0, 50.0, 0, 0),
            ("cancelling", 0.0, math.inf, 0, 0),
        ],
    )
    assert {row.user_id for row in features.get_trainable_users(log_df).collect()} == {
        "A",
        "unlabelled",
    }


def test_measures_are_32_bit_but_summed_in_64_bits(spark):
    log_df = make_log(
        spark,
        event(minutes=0.1, complaint=2**31 - 1),
        event(minutes=2.0**24, complaint=2**31 - 1),
    )
    user = features.build_user_features(log_df).first()
    assert user.total_call_duration == float(np.float32(0.1)) + 2**24
    assert user.total_complaints == 2**32 - 2


def test_feature_vector_preserves_order_and_zeros(spark):
    log_df = make_log(
        spark, event("A", None, 3.0, 2.0, 1), event("idle", None, None, None, None)
    )
    vectors = {
        row.user_id: row.features
        for row in features.with_feature_vector(
            features.build_user_features(log_df)
        ).collect()
    }
    assert vectors["A"].toArray().tolist() == [3, 2, 1]
    assert vectors["idle"].toArray().tolist() == [0, 0, 0]


def test_asinh_transform_is_accurate_for_large_negative_features(spark):
    users_df = features.build_user_features(
        make_log(spark, event(minutes=-(2.0**100), megabytes=0.0, complaint=-(2**31)))
    )
    assert_rows(
        features.asinh_transform(users_df),
        [("A", math.asinh(-(2.0**100)), 0.0, math.asinh(-(2**31)), 0)],
    )


def test_horizon_includes_start_and_excludes_end(spark):
    churn_times = {
        "at_cutoff": "2024-06-01",
        "last_moment": "2024-06-30 23:59:59.999999",
        "too_late": "2024-07-01",
    }
    rows = [event(user, "2024-05-31 23:59:59.999999") for user in churn_times]
    rows += [
        event(user, time, minutes=99.0, label=1) for user, time in churn_times.items()
    ]
    candidates_df = horizon.build_churn_candidates(
        make_log(spark, *rows, event("newcomer", "2024-06-01")), [JUNE]
    )
    assert_rows(
        candidates_df.select("user_id", "total_call_duration", "label"),
        [("at_cutoff", 1.0, 1), ("last_moment", 1.0, 1), ("too_late", 1.0, 0)],
    )


def test_candidates_exclude_already_churned_users_and_ignore_invalid_labels(spark):
    log_df = make_log(
        spark,
        event("gone", "2024-05-01", label=1),
        event("infinite", "2024-05-01", minutes=math.inf),
        *[event("coded", time, label=9) for time in ("2024-05-01", "2024-06-02")],
        *[
            event("leaves", time, label=label)
            for time, label in [("2024-05-01", 9), ("2024-06-02", 9), ("2024-06-03", 1)]
        ],
    )
    assert_rows(
        horizon.build_churn_candidates(log_df, [JUNE]).select("user_id", "label"),
        [("coded", 0), ("leaves", 1)],
    )


def test_multiple_cutoffs_match_union_of_single_cutoffs(spark, awkward_dir):
    log_df = warehouse.usage_log(spark, awkward_dir)
    cutoffs = [date(2024, 3, 1), date(2024, 3, 9)]
    per_cutoff_dfs = [
        horizon.build_horizon_table(log_df, [cutoff], 14) for cutoff in cutoffs
    ]
    assert_rows(
        horizon.build_horizon_table(log_df, cutoffs, 14),
        per_cutoff_dfs[0].union(per_cutoff_dfs[1]),
    )


def test_snapshots_exclude_late_arriving_rows_until_received(spark):
    log_df = make_log(
        spark,
        event(time="2024-05-01"),
        event(time="2024-05-02", minutes=5.0, received="2024-06-01"),
    )
    snapshots_df = horizon.build_point_in_time_snapshots(
        log_df, [JUNE, date(2024, 6, 2)]
    )
    assert_rows(
        snapshots_df.select("cutoff_date", "total_call_duration"),
        [(JUNE, 1.0), (date(2024, 6, 2), 6.0)],
    )


def test_snapshots_for_many_cutoffs_match_churn_candidates_without_late_data(
    spark, awkward_dir
):
    log_df = warehouse.usage_log(spark, awkward_dir).withColumn(
        "received_at", F.col("event_time")
    )
    cutoffs = [date(2024, 2, 1) + timedelta(days) for days in range(70)]
    sampled_cutoffs = [cutoffs[index] for index in (0, 61, 62, 69)]
    expected_df = horizon.build_churn_candidates(log_df, sampled_cutoffs, 10)
    snapshots_df = horizon.build_point_in_time_snapshots(log_df, cutoffs, 10).filter(
        features.has_finite_features()
    )
    assert_rows(
        snapshots_df.filter(F.col("cutoff_date").isin(sampled_cutoffs)).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_infinite_value_expires_from_rolling_window_after_30_days(spark):
    log_df = make_log(
        spark,
        event(time="2024-01-01", minutes=math.inf),
        event(time="2024-01-30"),
        event(time="2024-01-31"),
    )
    rolling_rows = timeline.rolling_features(log_df).orderBy("event_date").collect()
    assert [row.total_call_duration for row in rolling_rows] == [
        math.inf,
        math.inf,
        2.0,
    ]


@pytest.mark.parametrize("giant_rows", [0, 12])
def test_median_imputation_matches_reference_sql_for_skewed_keys(
    spark, awkward_dir, small_blocks, giant_rows
):
    imputed_df = imputation.impute_with_median(
        warehouse.usage_log(spark, awkward_dir), giant_rows
    )
    assert_matches_sql(imputed_df, awkward_dir, features_sql.MEDIAN_FILLED_FEATURES)


def test_all_null_measure_is_imputed_with_zero(spark):
    log_df = make_log(
        spark,
        event(minutes=1.0, megabytes=None),
        event(minutes=2.0, megabytes=None),
        event("B", None, None, None),
    )
    assert_rows(
        imputation.impute_with_median(log_df),
        [("A", 3.0, 0.0, 0, 2), ("B", 1.5, 0.0, 1, 1)],
    )


def test_schema_violations_are_reported_with_counts(spark):
    log_df = make_log(spark, event(None, minutes=math.nan), event()).drop("churn_label")
    log_df = log_df.withColumns(
        {
            "call_duration_mins": F.col("call_duration_mins").cast("double"),
            "event_time": F.now(),
        }
    )
    with pytest.raises(
        SchemaError,
        match=r"call_duration_mins:float \(wrong_type\), churn_label:int \(missing\)",
    ):
        require_columns(log_df)
    report = {
        row[0]: tuple(row[1:]) for row in quality.validate_schema(log_df).collect()
    }
    assert report["user_id"] == ("null_key", 2, 1, 0)
    assert report["event_time"] == ("ok", 2, 0, 0)
    assert report["call_duration_mins"] == ("wrong_type", 2, 0, 1)
    assert report["churn_label"] == ("missing", 2, None, None)


def test_conform_to_schema_casts_by_name_and_nulls_invalid_values(spark):
    raw_values = dict(
        zip(LOG_COLUMNS, ["7", "2024-01-02 03:04:05", "1.5", "lots", "1", "3000000000"])
    )
    raw_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in reversed(raw_values.items())}
    )
    assert_rows(
        require_columns(conform_to_schema(raw_df)),
        [("7", datetime(2024, 1, 2, 3, 4, 5), 1.5, None, 1, None)],
    )
