"""Per-user features, labels and training tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import features, horizon, imputation, sampling, timeline
from holdfast.operators.cleaning import clean_log
from holdfast.plans import user_tables
from holdfast.queries.calendar import ARCHIVE_END, LAST_OBSERVED_CUTOFF
from holdfast.queries.loading import restore_csv_files, restore_packed_csv_files
from holdfast.runtime import new_workspace
from holdfast.sources import warehouse
from holdfast.sources.arrivals import monthly_arrivals

SNAPSHOT_WEEKS = 18


def user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the input CSV files, returning the feature vector as an array.

    Returns one row per user with the three features, the label and the unscaled feature vector. Logs the
    raw row count and the validated schema.
    """
    features_df = user_tables.run_features(
        spark, restore_packed_csv_files(spark, data_dir)
    )
    return features_df.withColumn("features", vector_to_array("features"))


def archive_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full archive into per-user features and labels.

    Returns one row per user, with no nulls. Missing values count as 0, including in the mean, and the label
    is the user's maximum, defaulting to 0. Requires one scan and one shuffle, regardless of account size.
    """
    return features.build_user_features(warehouse.usage_log(spark, data_dir))


def user_call_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total call minutes.

    Column pruning limits the archive scan to the user ID and call minutes.
    """
    return archive_user_features(spark, data_dir).select(
        "user_id", "total_call_duration"
    )


def user_data_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean megabytes per event, treating missing values as 0.

    For example, 100, null and 200 average to 100.
    """
    return archive_user_features(spark, data_dir).select("user_id", "avg_data_usage")


def user_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each user's complaint flags.

    Flags are summed rather than counted, so a flag of 2 contributes 2.
    """
    return archive_user_features(spark, data_dir).select("user_id", "total_complaints")


def user_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum churn label, or null if the user was never labelled.

    A single event labelled 1 marks the user as a churner.
    """
    cleaned_log = clean_log(warehouse.usage_log(spark, data_dir))
    return features.aggregate_users(cleaned_log).select("user_id", "label")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive user's assembled feature vector, with one column per element.

    The elements are minutes, megabytes and complaints, in the order indexed by a forest's
    ``feature_no``.
    """
    slot_columns = [
        vector_to_array("features")[i].alias(f"slot_{i}")
        for i in range(len(features.FEATURES))
    ]
    return features.with_feature_vector(archive_user_features(spark, data_dir)).select(
        "user_id", *slot_columns
    )


def horizon_features(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Build features from events before the cutoff and labels from the following 30 days.

    A model trained on this table predicts future churn rather than describing past churn. Returns one row
    per user with an event before the cutoff; ``churned_before`` flags users who had already churned.
    """
    horizon_df = horizon.build_horizon_table(
        warehouse.usage_log(spark, data_dir), [cutoff]
    )
    return horizon_df.drop("cutoff_date", "churns")


def horizon_snapshots(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Backfill 18 weekly point-in-time training snapshots, ending at the cutoff.

    Returns one row per ``cutoff_date`` and user not yet known to have churned. Late-arriving rows are
    included only from their arrival time, as in production. The table is partitioned by cutoff, so each
    week can be rebuilt independently.
    """
    log = warehouse.usage_log(spark, data_dir)
    cutoffs = [cutoff - timedelta(weeks=offset) for offset in range(SNAPSHOT_WEEKS)]
    return user_tables.backfill_snapshots(
        log, cutoffs, new_workspace(spark, "snapshots")
    )


def monthly_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's features per calendar month, with month-over-month changes.

    Returns one row per user and month with events. ``minutes_ratio`` and ``complaints_change`` are null if
    the previous month has no events. The ratio is also null if either total is non-finite or the previous
    total is not positive.
    """
    return timeline.monthly_features(warehouse.usage_log(spark, data_dir))


def rolling_30_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's features over a trailing 30-day window for every active day.

    The window ends on the row's date (inclusive), so later events never change a row. Megabytes are
    averaged over events, not days.
    """
    return timeline.rolling_features(warehouse.usage_log(spark, data_dir))


def recency_features(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_END
) -> DataFrame:
    """Compute each user's tenure, recency and inactivity gaps as of the cutoff.

    All values are in calendar days. ``longest_gap_days`` is null for users with a single active day, and
    ``days_since_complaint`` is null for users with no complaints.
    """
    return timeline.recency(warehouse.usage_log(spark, data_dir), cutoff)


def usage_trend_features(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_END
) -> DataFrame:
    """Compute each user's usage and complaint trends over the 12 weeks before the cutoff.

    Returns one row per user active in that window, with the regression slope of each weekly total.
    Inactive weeks count as 0, so a user who becomes inactive gets a negative slope.
    """
    return timeline.usage_trends(warehouse.usage_log(spark, data_dir), cutoff)


def median_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage features with median imputation instead of zero-filling.

    Zero-filling makes a user with a faulty meter look inactive. Null, NaN and infinite values are replaced
    with the user's exact median, falling back to the global median if the user has no valid values.
    Returns one row per user, with counts of imputed values.
    """
    return imputation.impute_with_median(warehouse.usage_log(spark, data_dir))


def monthly_feature_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's user totals, then merge the new month's files twice to simulate a redelivery.

    The incremental merge reads only the stored totals and the new files, but matches a full rebuild. The
    second merge is a no-op. ``merge_action`` shows whether a user was inserted, updated or kept.
    """
    store = user_tables.FeatureStore(spark, new_workspace(spark, "feature-store"))
    store.build(warehouse.usage_log(spark, data_dir))
    csv_path = restore_csv_files(spark, data_dir)
    store.merge_csv(csv_path)
    store.merge_csv(csv_path)
    return store.features()


def label_notice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored users, upsert billing notices in monthly batches, then replay the oldest batch.

    Returns the next training table: one row per user with features or a valid notice, with nulls for
    whichever is missing. The notice with the latest ``decided_at`` wins, regardless of arrival order.
    """
    table = user_tables.OutcomeTable(spark, new_workspace(spark, "outcomes"))
    table.build(warehouse.scoring_log(spark, data_dir))
    with monthly_arrivals(warehouse.label_notices(spark, data_dir)) as notices_by_month:
        batches = list(notices_by_month.values())
        for notices in batches + batches[:1]:
            table.apply(notices)
    return table.read()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label and train/test assignment in a hash-based 80/20 split.

    The assignment depends only on the user ID and seed, so it is stable across clusters and as the log grows.
    """
    split_col = F.when(sampling.is_held_out(), "test").otherwise("train")
    return features.build_user_labels(warehouse.usage_log(spark, data_dir)).withColumn(
        "side", split_col
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label and train/test assignment in an 80/20 split by Spark's seeded sampler.

    The assignment depends on how the users are partitioned. Prefer ``train_test_split`` when results must
    be reproducible.
    """
    train, test = sampling.random_split_users(
        features.build_user_labels(warehouse.usage_log(spark, data_dir))
    )
    return train.withColumn("side", F.lit("train")).unionByName(
        test.withColumn("side", F.lit("test"))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to five stratified cross-validation folds that preserve the overall churn rate.

    Returns one row per user labelled 0 or 1, with a ``fold`` from 0 to 4. Within each class, users are
    assigned round-robin in a seeded random order.
    """
    users = features.build_user_labels(warehouse.usage_log(spark, data_dir))
    return sampling.deal_folds(users.filter(F.col("label").isin(0, 1)))


def balanced_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with the majority class downsampled to the size of the minority class.

    There is one row per sampled trainable user. Summing ``weight`` recovers the original size of each
    class. The result is empty if only one class is present.
    """
    return sampling.balanced_sample(
        features.get_trainable_users(warehouse.usage_log(spark, data_dir))
    )
