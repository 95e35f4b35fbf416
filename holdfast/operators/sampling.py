"""Train/test splits and samples that are reproducible across clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED, percent_bucket, seeded_hash
from holdfast.operators.ordering import with_row_numbers
from holdfast.runtime import run_concurrently, materialize

TEST_PERCENT = 20
SAMPLE_KEY_BITS = 63
BITS_PER_PASS = 12
NULL_INJECTION_FLAGS = {
    "call_duration_mins": "minutes_blanked",
    "data_usage_mb": "megabytes_blanked",
}


def is_held_out(test_percent: int = TEST_PERCENT, seed: int = SEED) -> Column:
    """Return a predicate for test users. It depends only on the key, so it is stable as the log grows."""
    return percent_bucket(F.col("user_id"), seed) >= 100 - test_percent


def split_users(
    users: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split users into training and test sets by key hash, without stratification."""
    is_test = is_held_out(test_percent, seed)
    return users.filter(~is_test), users.filter(is_test)


def random_split_users(
    users: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split users into training and test sets with ``randomSplit``, whose result depends on partitioning.

    The input is materialized first, because the splits could overlap if it were recomputed for each.
    """
    train_df, test_df = materialize(users).randomSplit(
        [100.0 - test_percent, float(test_percent)], seed
    )
    return train_df, test_df


SPLITS = {"hash": split_users, "random": random_split_users}


def deal_folds(users: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Assign a stratified ``fold`` round-robin in hash order, so sizes per label differ by at most one."""
    hashed_df = users.withColumn("ticket", seeded_hash("fold", seed, "user_id"))
    numbered_df = with_row_numbers(hashed_df, ["label"], ["ticket", "user_id"])
    return numbered_df.select(
        *users.columns, (F.col("row_no") % folds).cast("int").alias("fold")
    )


def bottom_k_condition(df: DataFrame, sample_key: Column, k: int) -> Column:
    """Return a predicate matching exactly the ``k`` rows with the lowest ``sample_key``, which must be unique.

    Uses radix selection instead of a sort. Each pass buckets rows by the next 12 bits of the key and
    refines only the bucket containing the threshold, so a trillion rows take about four passes.
    """
    lower_bound = 0
    remaining_bits = SAMPLE_KEY_BITS
    remaining_rows = k
    while remaining_rows and remaining_bits:
        candidates_df = df.filter(
            sample_key.between(lower_bound, lower_bound + (1 << remaining_bits) - 1)
        )
        remaining_bits = max(remaining_bits - BITS_PER_PASS, 0)
        bucket_counts = (
            candidates_df.groupBy(F.shiftright(sample_key, remaining_bits))
            .count()
            .collect()
        )
        if sum(size for _, size in bucket_counts) <= remaining_rows:
            return F.lit(True)
        for bucket, size in sorted(bucket_counts):
            lower_bound = bucket << remaining_bits
            if size > remaining_rows:
                break
            remaining_rows -= size
    return sample_key < lower_bound


def balanced_sample(users: DataFrame, seed: int = SEED) -> DataFrame:
    """Balance labels 0 and 1 by undersampling the majority class; ``weight`` is the inverse sampling rate."""
    users = materialize(users)
    label = F.col("label")
    class_counts = users.agg(F.count_if(label == 0), F.count_if(label == 1)).first()
    minority_count = min(class_counts)
    if not minority_count:
        return users.filter(F.lit(False)).withColumn("weight", F.lit(1.0))
    is_majority = label == class_counts.index(max(class_counts))
    is_sampled = bottom_k_condition(
        users.filter(is_majority),
        seeded_hash("balance", seed, "user_id"),
        minority_count,
    )
    weight = F.when(is_majority, max(class_counts) / minority_count).otherwise(1.0)
    return users.filter(~is_majority | is_sampled).withColumn("weight", weight)


def inject_null_measures(
    log: DataFrame, row_key: Sequence[Column | str], percent: int = 5, seed: int = SEED
) -> DataFrame:
    """Simulate meter failures by nulling exactly ``percent`` of each measure, sampled independently.

    ``row_key`` must uniquely identify every row, including duplicates. A flag per measure marks the sampled rows.
    """
    sample_size = log.count() * percent // 100

    def build_mask(measure: str) -> Column:
        return bottom_k_condition(
            log, seeded_hash(f"blank {measure}", seed, *row_key), sample_size
        )

    flags = dict(
        zip(
            NULL_INJECTION_FLAGS.values(),
            run_concurrently(log.sparkSession, build_mask, NULL_INJECTION_FLAGS),
        )
    )
    masked_measures = {
        measure: F.when(~F.col(flag), F.col(measure))
        for measure, flag in NULL_INJECTION_FLAGS.items()
    }
    return log.withColumns(flags).withColumns(masked_measures)
