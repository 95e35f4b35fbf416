"""Readers for the warehouse tables, each stored as ``<name>.parquet`` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from holdfast.sources.schema import LOG_SCHEMA, UNLABELLED_LOG_SCHEMA

_RECEIVED_AT = StructField("received_at", TimestampNTZType())

USAGE_LOG_SCHEMA = StructType([*LOG_SCHEMA, _RECEIVED_AT]).toNullable()
SCORING_LOG_SCHEMA = StructType([*UNLABELLED_LOG_SCHEMA, _RECEIVED_AT]).toNullable()
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
NOTICES_SCHEMA = "notice_id bigint, user_id string, churn_label int, decided_at timestamp_ntz, received_at timestamp_ntz"
SCORES_SCHEMA = "user_id string, scorer string, scored_on date, score double, label int"
NODES_SCHEMA = (
    "tree_no int, node_no bigint, is_leaf boolean, feature_no int, threshold double, "
    "retained bigint, churned bigint"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the warehouse table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, labelled usage history, one row per event."""
    return spark.read.schema(USAGE_LOG_SCHEMA).parquet(
        table_path(data_dir, "usage_log")
    )


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled usage events submitted for scoring."""
    return spark.read.schema(SCORING_LOG_SCHEMA).parquet(
        table_path(data_dir, "scoring_log")
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recently delivered CSV files as raw text, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "log_lines"))


def label_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the churn labels reported by billing, which arrive late and out of order."""
    return spark.read.schema(NOTICES_SCHEMA).parquet(
        table_path(data_dir, "label_notices")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions for each scorer and run, with the labels observed afterwards."""
    return spark.read.schema(SCORES_SCHEMA).parquet(
        table_path(data_dir, "score_history")
    )


def deployed_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed random forest, one row per tree node."""
    return spark.read.schema(NODES_SCHEMA).parquet(
        table_path(data_dir, "deployed_forest")
    )
