"""Jobs that build and incrementally update per-user tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from holdfast.operators.features import (
    FEATURES,
    features_from_totals,
    build_user_features,
    with_feature_vector,
)
from holdfast.operators.horizon import HORIZON_DAYS, build_point_in_time_snapshots
from holdfast.operators.merging import (
    merge_totals,
    get_label_updates,
    compute_user_totals,
    get_latest_notices,
    with_empty_notice_columns,
)
from holdfast.plans.ingest import load_users
from holdfast.runtime import local_frame, materialize
from holdfast.sources.csv_logs import (
    compute_content_digests,
    list_deliveries,
    read_csv_log,
)
from holdfast.sources.published import KeyedTable, Manifest, Table
from holdfast.sources.schema import require_columns

logger = logging.getLogger(__name__)

MODEL_READY_SCHEMA = (
    StructType()
    .add("user_id", StringType())
    .add("total_call_duration", DoubleType())
    .add("avg_data_usage", DoubleType())
    .add("total_complaints", LongType())
    .add("label", IntegerType())
    .add("features", VectorUDT())
)
LEDGER_SCHEMA = (
    "path string, length bigint, modified bigint, file_name string, digest string"
)


def run_features(spark: SparkSession, csv_path: str) -> DataFrame:
    """Build one model-ready row per user from CSV logs, logging the raw row count and validated schema."""
    features_df = require_columns(
        with_feature_vector(load_users(spark, csv_path)), MODEL_READY_SCHEMA
    )
    logger.info("Model-ready schema:\n%s", features_df.schema.treeString())
    return features_df


def backfill_snapshots(
    log: DataFrame,
    cutoffs: Sequence[date],
    table_path: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Write or overwrite the training snapshots for the given cutoffs, and return the full table."""
    table = Table(log.sparkSession, table_path)
    table.put_each(
        build_point_in_time_snapshots(log, cutoffs, horizon_days),
        "cutoff_date",
        cutoffs,
    )
    return table.read()


class FeatureStore:
    """User features updated incrementally from new CSV files, without rescanning the archive.

    The table also stores the additive totals that the features are derived from. A ledger records each
    file against the table version that ingests it, and an entry takes effect only once that version is
    committed. Each file is therefore ingested exactly once, even if a merge is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._users = Table(spark, path)
        self._ledger = Table(spark, f"{path}/merged_files")

    def _publish(self, totals: DataFrame, built_as: int) -> None:
        label = F.zeroifnull("top_label").alias("label")
        self._users.replace(
            totals.select("*", *features_from_totals(), label), built_as=built_as
        )

    def build(self, archive: DataFrame) -> None:
        """Fully rebuild the table from a typed log."""
        totals = compute_user_totals(archive).withColumn("merge_action", F.lit("kept"))
        self._publish(totals, built_as=self._users.current().version + 1)

    def _noted(self, manifest: Manifest) -> DataFrame:
        if not self._ledger.exists():
            return local_frame(self._spark, [], LEDGER_SCHEMA)
        return self._ledger.read().filter(
            F.col("version").between(manifest.notes["built_as"] + 1, manifest.version)
        )

    def merge_csv(self, csv_path: str) -> int:
        """Merge the CSV files that have not been ingested yet, and return how many were merged.

        Files are deduplicated by file name and content digest. A file whose path, size and modification
        time match a ledger entry is skipped without being read.
        """
        spark = self._spark
        manifest = self._users.published()
        ledger = self._noted(manifest)
        dedup_keys = ["file_name", "digest"]
        candidates = list_deliveries(spark, csv_path).join(
            ledger, ["path", "length", "modified"], "left_anti"
        )
        candidates = materialize(candidates)
        if not (paths := [path for (path,) in candidates.select("path").collect()]):
            return 0
        candidates = materialize(
            candidates.join(compute_content_digests(spark, paths), "origin")
        )
        deduped = candidates.groupBy(*dedup_keys).agg(F.min("origin").alias("origin"))
        new_files = candidates.join(
            deduped.join(ledger, dedup_keys, "left_anti"), "origin", "left_semi"
        ).collect()

        version = manifest.version + bool(new_files)
        entry_name = (
            f"version-{version}"
            if new_files
            else f"redelivered-{self._ledger.current().version}"
        )
        self._ledger.put(entry_name, candidates.withColumn("version", F.lit(version)))
        if new_files:
            events = read_csv_log(
                spark, csv_path, only=[file.path for file in new_files]
            )
            self._publish(
                merge_totals(self._users.read(), compute_user_totals(events)),
                manifest.notes["built_as"],
            )
        merged_count = len({file.origin for file in new_files})
        logger.info("Merged %d new deliveries from %s", merged_count, csv_path)
        return merged_count

    def features(self) -> DataFrame:
        """Return each user's event count, features, label and latest merge action."""
        return self._users.read().select(
            "user_id", "event_count", *FEATURES, "label", "merge_action"
        )


class OutcomeTable:
    """Features of scored users, labelled from late-arriving billing notices for the next training run."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["user_id"])

    def exists(self) -> bool:
        return self._table.exists()

    def build(self, log: DataFrame) -> None:
        """Initialize the table with user features from an unlabelled log."""
        if self.exists():
            raise FileExistsError("the outcome table has been built already")
        self._table.upsert(with_empty_notice_columns(build_user_features(log)))

    def apply(self, notices: DataFrame) -> None:
        """Upsert label changes from the notices. The operation is idempotent and order-independent."""
        latest = materialize(get_latest_notices(notices))
        self._table.upsert(
            get_label_updates(self._table.read(among=latest.select("user_id")), latest)
        )

    def read(self) -> DataFrame:
        """One row per user with features or a valid notice."""
        return self._table.read().drop("decided_at")
