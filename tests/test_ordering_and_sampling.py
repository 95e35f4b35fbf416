"""Test distributed ranks, running totals and quantiles against local Python results, plus sampling."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.operators import sampling
from holdfast.operators.ordering import (
    assign_blocks,
    with_row_numbers,
    with_running_totals,
)
from holdfast.operators.quantiles import exact_quantile
from holdfast.queries import features, loading, shared_sql
from holdfast.runtime import local_frame
from holdfast.sources import warehouse
from holdfast.sources.schema import require_columns
from holdfast.sources.synthetic import LogProfile, generate_mock_log, profile_log
from tests.awkward import write_warehouse
from tests.helpers import assert_rows, event, sql_frame

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def labelled_users(spark, num_users, num_partitions=3):
    """Build a DataFrame of users in which every fourth user is labelled as churned."""
    ids_df = spark.range(num_users, numPartitions=num_partitions)
    return ids_df.select(
        F.col("id").cast("string").alias("user_id"),
        (F.col("id") % 4 == 0).cast("int").alias("label"),
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(-9, 9)),
        min_size=40,
        max_size=150,
    )
)
def test_running_totals_cross_block_and_partition_boundaries(
    spark, small_blocks, items
):
    rows = [(group, step, amount, amount) for step, (group, amount) in enumerate(items)]
    df = local_frame(spark, rows, "g string, step int, amount int, peak int")
    expected = []
    for group, step, *amounts in rows:
        preceding = [row[2] for row in rows if row[0] == group and row[1] > step]
        total = sum(row[2] for row in rows if row[0] == group)
        expected.append(
            (group, step, *amounts, sum(preceding), total, max(preceding, default=None))
        )
    assert_rows(
        with_running_totals(df, ["g"], [F.desc("step")], ["amount"], ["peak"]), expected
    )


@few_examples
@given(
    st.lists(st.integers(-20, 20), min_size=1, max_size=90),
    st.sampled_from([0, 0.25, 0.5, 0.9, 1]),
)
def test_exact_quantile_matches_numpy(spark, small_blocks, values, probability):
    df = local_frame(spark, [(value,) for value in [*values, None]], "x int")
    assert exact_quantile(df, "x", probability) == pytest.approx(
        np.quantile(values, probability)
    )


def test_rows_are_numbered_without_group_keys(spark, small_blocks):
    assert_rows(
        with_row_numbers(spark.range(300), [], [F.desc("id")]),
        [(299 - n, n, 300) for n in range(300)],
    )


def test_row_numbering_recovers_from_shuffle_output_loss(spark, small_blocks):
    row_iter = with_row_numbers(
        spark.range(2000), [], [F.xxhash64("id")]
    ).toLocalIterator()
    rows = list(islice(row_iter, 500))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows += row_iter
    assert (
        sorted(row.id for row in rows)
        == sorted(row.row_no for row in rows)
        == list(range(2000))
    )


def test_skewed_group_is_distributed_across_partitions(spark, small_blocks):
    blocks_df = assign_blocks(
        spark.range(4000).withColumn("g", F.lit("hot")), ["g"], ["id"]
    )
    assignments = blocks_df.select("block", F.spark_partition_id()).collect()
    assert max(Counter(block for block, _ in assignments).values()) <= 16
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 1000


@pytest.mark.parametrize("count", [0, 1, 333, 999, 1000, 1200])
@pytest.mark.parametrize("spread", [1, 2**40, 2**53])
def test_bottom_k_is_exact_regardless_of_key_spacing(spark, count, spread):
    df = spark.range(1000)
    sampled_df = df.where(sampling.bottom_k_condition(df, F.col("id") * spread, count))
    assert sorted(row.id for row in sampled_df.collect()) == list(
        range(min(count, 1000))
    )


@pytest.mark.parametrize("split", [sampling.split_users, sampling.random_split_users])
def test_train_test_split_is_disjoint_complete_and_roughly_80_20(spark, split):
    train, test = (
        {row.user_id for row in df.collect()}
        for df in split(labelled_users(spark, 5000))
    )
    assert not train & test and len(train | test) == 5000
    assert 900 < len(test) < 1100


def test_random_split_query_assigns_each_user_once(spark, data_dir):
    expected = sql_frame(
        data_dir, f"SELECT user_id, label FROM {shared_sql.ARCHIVE_USERS}"
    )
    assert_rows(
        features.random_split(spark, data_dir).drop("side"), expected.values.tolist()
    )


def test_stratified_folds_are_balanced_within_each_label(spark, data_dir):
    folds = features.stratified_folds(spark, data_dir).toPandas()
    expected = sql_frame(
        data_dir,
        f"SELECT user_id, label FROM {shared_sql.ARCHIVE_USERS} WHERE label IN (0, 1)",
    )
    assert_rows(folds[["user_id", "label"]].values.tolist(), expected.values.tolist())
    for _, users in folds.groupby("label"):
        fold_sizes = users.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == list(range(5))
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


@pytest.mark.parametrize("draw", [sampling.deal_folds, sampling.balanced_sample])
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, draw):
    users_df = labelled_users(spark, 800)
    baseline_rows = draw(users_df).collect()
    assert_rows(
        draw(labelled_users(spark, 800, 7).orderBy(F.desc("user_id"))), baseline_rows
    )
    assert set(draw(users_df, seed=7).collect()) != set(baseline_rows)


def test_balanced_sample_preserves_row_values_and_weights_sum_to_class_counts(
    spark, data_dir
):
    population = sql_frame(data_dir, f"SELECT * FROM {shared_sql.TRAINABLE_USERS}")
    sample = features.balanced_user_sample(spark, data_dir).toPandas()
    class_counts = population.label.value_counts()
    assert sample.label.value_counts().tolist() == [class_counts.min()] * 2
    assert sample.groupby("label").weight.sum().to_dict() == pytest.approx(
        class_counts.to_dict()
    )
    expected = population[population.user_id.isin(sample.user_id)]
    assert_rows(sample.drop(columns="weight").values.tolist(), expected.values.tolist())


@pytest.mark.parametrize(
    "labels, kept", [([0, 1, 1, 0], 4), ([1, 1, 1, 0], 2), ([0, 0], 0), ([], 0)]
)
def test_balanced_sample_handles_equal_reversed_and_missing_classes(
    spark, labels, kept
):
    users_df = local_frame(
        spark,
        [(str(n), label) for n, label in enumerate(labels)],
        "user_id string, label int",
    )
    assert sampling.balanced_sample(users_df).count() == kept


def test_null_injection_changes_only_five_percent_of_each_measure(spark, data_dir):
    expected = warehouse.usage_log(spark, data_dir).drop("received_at").toPandas()
    actual = loading.missing_value_injection(spark, data_dir).toPandas()
    for measure, flag in sampling.NULL_INJECTION_FLAGS.items():
        assert actual[flag].sum() == len(expected) // 20
        expected[measure] = expected[measure].mask(actual[flag])
    assert actual[expected.columns].equals(expected)
    assert loading.missing_value_injection(spark, data_dir).toPandas().equals(actual)


def test_null_injection_samples_duplicate_rows_independently(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, usage_log=[event()] * 20_019)
    result = loading.missing_value_injection(spark, warehouse_dir).toPandas()
    assert result.minutes_blanked.sum() == result.megabytes_blanked.sum() == 1000
    assert abs(
        (result.minutes_blanked & result.megabytes_blanked).sum() - 50
    ) < 4 * math.sqrt(50)


def test_mock_log_has_expected_distributions(spark):
    end = datetime(2024, 3, 20, 12)
    log = require_columns(generate_mock_log(spark, LogProfile(end))).toPandas()
    assert len(log) == 50_000
    assert (log.user_id.min(), log.user_id.max()) == ("USER_1000", "USER_4999")
    assert log.event_time.between(
        end - timedelta(days=30), end, inclusive="right"
    ).all()
    for measure, (low, high) in {
        "call_duration_mins": (0.5, 120),
        "data_usage_mb": (10, 5000),
    }.items():
        values = log[measure].dropna().astype(float)
        assert len(values) == 47_500 and values.between(low, high).all()
        assert values.mean() == pytest.approx((low + high) / 2, rel=0.02)
        assert np.allclose(values, values.round(2), atol=1e-3)
    assert (log.complaint_flag.mean(), log.churn_label.mean()) == pytest.approx(
        (0.05, 0.10), abs=0.005
    )


def test_mock_log_is_independent_of_parallelism(spark, configure):
    expected = generate_mock_log(
        spark, LogProfile(datetime(2024, 1, 1), rows=500)
    ).collect()
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert_rows(
        generate_mock_log(spark, LogProfile(datetime(2024, 1, 1), rows=500)), expected
    )


def test_profiled_mock_log_matches_archive_size_and_rates(spark, data_dir):
    log_df = warehouse.usage_log(spark, data_dir)
    real = log_df.toPandas()
    mock = generate_mock_log(spark, profile_log(log_df)).toPandas()
    assert len(mock) == len(real) and mock.event_time.max() <= real.received_at.max()
    assert mock.user_id.nunique() == pytest.approx(real.user_id.nunique(), rel=0.15)
    assert mock.complaint_flag.mean() == pytest.approx(
        (real.complaint_flag > 0).mean(), rel=0.15
    )
