"""Test the physical plan properties that determine job performance at scale."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.models.explain import compute_feature_contributions
from holdfast.models.node_table import NodeForest
from holdfast.operators.cleaning import clean_log
from holdfast.plans import ingest
from holdfast.queries import features, loading
from holdfast.queries.catalog import all_queries
from holdfast.sources import warehouse
from tests.helpers import final_plan


def assert_single_pass(df) -> None:
    """Assert one log scan, one shuffle after partial aggregation, and no Python UDFs or nested loop joins."""
    plan = final_plan(df)
    log_scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "tree_no" not in line
    ]
    assert len(log_scans) == 1 and plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan.split("Exchange hashpartitioning")[1]
    assert "Python" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "archive_user_features",
        "horizon_features",
        "usage_trend_features",
        "label_audit",
        "daily_log_quality",
        "csv_load_audit",
        "deployed_forest_scores",
        "risk_reasons",
    ],
)
def test_aggregations_scan_once_and_shuffle_once_after_partial_aggregation(
    spark, awkward_dir, name
):
    assert_single_pass(all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_user_features",
        "rolling_30_day_features",
        "recency_features",
        "monthly_churn_rate",
        "cohort_retention",
        "usage_before_churn",
    ],
)
def test_time_series_queries_scan_once_and_aggregate_before_windowing(
    spark, awkward_dir, name
):
    plan = final_plan(all_queries()[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "HashAggregate" in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_feature_job_counts_and_aggregates_in_single_pass(
    spark, awkward_dir, monkeypatch
):
    spy = Mock(wraps=runtime.materialize)
    monkeypatch.setattr(ingest, "materialize", spy)
    assert "FileScan" not in final_plan(features.user_features_job(spark, awkward_dir))
    spy.assert_called_once()
    assert_single_pass(*spy.call_args.args)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = final_plan(features.user_call_total(spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string,call_duration_mins:float>" in plan


def test_csv_cleaning_does_not_shuffle(spark, awkward_dir):
    plan = final_plan(clean_log(loading.csv_scan(spark, awkward_dir)))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan and "Exchange" not in plan


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (200, False)])
def test_broadcast_threshold_uses_byte_size_not_row_count(
    spark, small_blocks, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    lookup_df = runtime.broadcast_if_small(
        spark.range(10).withColumn("text", F.lit("x" * width))
    )
    assert (
        "BroadcastHashJoin" in final_plan(spark.range(100).join(lookup_df, "id"))
    ) == is_broadcast


def test_deep_forest_codegen_stays_under_jit_method_size_limit(spark, awkward_dir):
    splits = [(0, 2**depth, False, depth % 3, 1.0, 1, 1) for depth in range(10)]
    leaves = [
        (0, node, True, -1, 0.0, 1, 1)
        for node in [2**10, *[2**depth + 1 for depth in range(1, 11)]]
    ]
    forest = NodeForest(
        runtime.local_frame(spark, splits + leaves, warehouse.NODES_SCHEMA)
    )
    contributions = compute_feature_contributions(
        forest, features.archive_user_features(spark, awkward_dir)
    )
    contributions.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        contributions.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", stdout.getvalue()))) < 8000
    )
