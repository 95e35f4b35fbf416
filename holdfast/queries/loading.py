"""Ingestion, cleaning and validation of the usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import accounts, cleaning, csv_checks, quality
from holdfast.operators.sampling import NULL_INJECTION_FLAGS, inject_null_measures
from holdfast.plans import ingest, intake
from holdfast.queries.calendar import ARCHIVE_START
from holdfast.runtime import new_workspace
from holdfast.sources import warehouse
from holdfast.sources.arrivals import monthly_arrivals
from holdfast.sources.csv_logs import export_csv_log, read_csv_log
from holdfast.sources.raw_lines import pack_lines, restore_files
from holdfast.sources.schema import LOG_COLUMNS, conform_to_schema


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the source CSV files from the warehouse's raw lines and return their directory."""
    return restore_files(
        warehouse.log_lines(spark, data_dir), new_workspace(spark, "deliveries")
    )


def restore_packed_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Like ``restore_csv_files``, but cheaper, for jobs that do not need the original file names."""
    return pack_lines(
        warehouse.log_lines(spark, data_dir), new_workspace(spark, "deliveries")
    )


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(warehouse.table_path(data_dir, name))


def usage_log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive to the declared six-column schema, regardless of its stored schema.

    Columns are matched by name and cast. Values that cannot be cast become null.
    """
    return conform_to_schema(_read_raw_table(spark, data_dir, "usage_log"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files with the permissive loader.

    Returns one row per non-blank line after each file's header. Fields are matched by position. An empty,
    missing or unparseable field becomes null without affecting the rest of the row.
    """
    return read_csv_log(spark, restore_packed_csv_files(spark, data_dir))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows before cleaning.

    Returns a single ``row_count`` for reconciliation with the source system. See ``csv_load_audit`` for
    counts of malformed rows.
    """
    return csv_scan(spark, data_dir).agg(F.count("*").alias("row_count"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archive rows with a null ``user_id``.

    Applies only the first cleaning rule. Rows with empty or whitespace-only keys are kept.
    """
    return cleaning.drop_keyless(
        warehouse.usage_log(spark, data_dir).select(*LOG_COLUMNS)
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing minutes, megabytes and complaint flags in the archive with 0.

    Applies only the second cleaning rule. NaN counts as missing; timestamps and labels are never filled.
    """
    return cleaning.fill_measures(
        warehouse.usage_log(spark, data_dir).select(*LOG_COLUMNS)
    )


def clean_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the cleaned archive.

    Takes the first rows ordered by all columns, without a full sort of the log.
    """
    return cleaning.preview(
        cleaning.clean_log(warehouse.usage_log(spark, data_dir).select(*LOG_COLUMNS))
    )


def clean_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the source CSV files.

    Returns every event with a non-null ``user_id``, with missing measures set to 0. Duplicates, negative
    values and infinities are kept. Logs the raw row count, the validated schema and a five-row preview.
    """
    return ingest.run_cleaning(spark, restore_packed_csv_files(spark, data_dir))


def csv_to_typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the source CSV files to a typed table, keeping every row and its source file name.

    The CSV is parsed once so that downstream jobs can read Parquet. Nothing is dropped or filled, so the
    cleaning rules can still be changed later.
    """
    return ingest.archive_csv(
        spark, restore_csv_files(spark, data_dir), new_workspace(spark, "archive")
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity, row count and malformed row counts for each source file.

    Returns one row per file, counting rows with too few fields, too many fields, a missing key, or a
    non-empty field that cannot be parsed. A row can fail several checks. The permissive loader reports
    none of these errors.
    """
    return csv_checks.audit_files(warehouse.log_lines(spark, data_dir))


def csv_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files with strict validation and return the quarantined lines with their reasons.

    The reason is the first match among bad_header, field_count, no_key and bad_cell. Valid rows are written
    to a typed table. Nothing is published unless the valid and quarantined counts sum to the input count.
    """
    lines = warehouse.log_lines(spark, data_dir)
    _, quarantine = ingest.load_strictly(lines, new_workspace(spark, "strict-load"))
    return quarantine


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV and read it back with the loader.

    Shows that the export preserves microseconds, NaN, quotes and whitespace for downstream consumers.
    The only change is that empty keys become null.
    """
    export_dir = new_workspace(spark, "export")
    export_csv_log(warehouse.usage_log(spark, data_dir), export_dir)
    return read_csv_log(spark, export_dir)


def schema_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored training and scoring logs against the declared schema.

    Returns one row per table and declared column, with a status (ok, missing, wrong_type or null_key) and
    row, null and NaN counts. The label column is expected to be missing from the scoring log.
    """

    def validate_table(name: str) -> DataFrame:
        raw_df = _read_raw_table(spark, data_dir, name)
        return quality.validate_schema(raw_df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return validate_table("usage_log").unionByName(validate_table("scoring_log"))


def daily_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of dropped rows, filled values and anomalies that remain after cleaning.

    Returns one row per arrival date, so a meter or collector failure is visible on the day it starts.
    Among the retained rows, counts invalid values, missing timestamps, arrivals over 72 hours late and
    event times later than the arrival time.
    """
    return quality.arrival_quality(warehouse.usage_log(spark, data_dir))


def clean_log_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive in monthly batches, replay the last to simulate a retry, and return daily totals.

    Returns one row per ``event_day`` in the stored table, with null timestamps grouped under ``undated``.
    Late-arriving rows are assigned to their event date, and the reload is idempotent.
    """
    log = warehouse.usage_log(spark, data_dir)
    table_dir = new_workspace(spark, "daily-log")
    with monthly_arrivals(log) as arrivals:
        batches = list(arrivals.items()) or [(ARCHIVE_START, log)]
        for month, batch_df in batches + batches[-1:]:
            ingest.load_month(batch_df, month, table_dir, delivery="archive")
    return ingest.daily_totals(spark, table_dir)


def resent_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each user's features.

    Rows are duplicates if they match on every column except arrival time. Returns one row per affected
    user, with the excess minutes, megabytes and complaints.
    """
    return quality.compute_duplicate_impact(warehouse.usage_log(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the event-level labels that determine each user's churn label.

    Returns one row per user. The status is ``unknown`` if no event is labelled (the user defaults to
    retained), ``invalid`` for a label other than 0 or 1, ``returned`` if a 0 follows the last 1, and
    otherwise ``retained`` or ``churned``.
    """
    return quality.audit_labels(warehouse.usage_log(spark, data_dir))


def split_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant user keys to their account's canonical key.

    Keys that differ only in Unicode normalization, surrounding whitespace or ASCII case belong to one
    account, but their features are aggregated separately. Returns one row per variant key, with both its
    own label and the account's.
    """
    return accounts.find_split_accounts(warehouse.usage_log(spark, data_dir))


def missing_value_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a random 5% of each measure in the archive to null to simulate meter failures.

    Returns every row, with a flag per measure indicating whether it was sampled. The two samples are
    independent, exact in size and deterministic.
    """
    # The log has no primary key, so identify each row by its table-relative file path and row index.
    row_id_cols = [
        F.substring_index("_metadata.file_path", "/usage_log.parquet", -1),
        "_metadata.row_index",
    ]
    injected_df = inject_null_measures(
        warehouse.usage_log(spark, data_dir), row_id_cols
    )
    return injected_df.select(*LOG_COLUMNS, *NULL_INJECTION_FLAGS.values())


def delivery_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both typed logs and the source CSV files into one log, and return the ingestion manifest.

    Returns one row per delivery, with an ``accepted`` flag and statistics on its ingested rows. The archive
    is submitted with the collectors' ``timestamp`` column name, and the scoring log without labels.
    """
    typed_logs = {
        "usage_log": _read_raw_table(spark, data_dir, "usage_log").withColumnRenamed(
            "event_time", "timestamp"
        ),
        "scoring_log": _read_raw_table(spark, data_dir, "scoring_log"),
    }
    deliveries = [
        intake.validate_typed_delivery(name, df) for name, df in typed_logs.items()
    ]
    deliveries.append(
        intake.validate_csv_deliveries(spark, restore_csv_files(spark, data_dir))
    )
    return intake.ingest_deliveries(deliveries, new_workspace(spark, "intake")).drop(
        "reason"
    )
