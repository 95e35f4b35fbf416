"""Read, stream and export usage logs as CSV files with a header row."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holdfast.functions.draws import unordered_checksum
from holdfast.sources.files import watch_options
from holdfast.sources.published import Output
from holdfast.sources.schema import LOG_COLUMNS, LOG_SCHEMA

# The expected header row, in which event_time is named "timestamp".
CSV_HEADER = (
    "user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label"
)
CSV_SCHEMA = StructType(
    [
        StructField(name, field.dataType)
        for name, field in zip(CSV_HEADER.split(","), LOG_SCHEMA)
    ]
)

# Spark cannot parse a line with more fields than this. Set high to allow for files with missing line endings.
MAX_FIELDS = 200_000

CSV_DIALECT = {
    # Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(MAX_FIELDS),
}

# Partition key for the chunks of a split file. Its value is the original file's URL-encoded name.
SPLIT_FILE_MARKER = "pieces_of"

EXPORT_FILE_ROWS = 2_000_000


def source_file_name() -> Column:
    """Return the original name of a row's source file. URL decoding is slow, so it runs only when needed."""
    path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    is_chunk = path.contains(f"/{SPLIT_FILE_MARKER}=")
    partition_value = F.substring_index(
        F.substring_index(path, f"/{SPLIT_FILE_MARKER}=", -1), "/", 1
    )
    # Spark escapes the already encoded name twice more: as a directory name, and as part of a URI.
    decoded = F.when(
        is_chunk, F.url_decode(F.url_decode(F.url_decode(partition_value)))
    ).otherwise(F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))))
    encoded = F.when(is_chunk, partition_value).otherwise(file_name)
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def source_file_origin() -> Column:
    """Return the source path, which distinguishes same-named deliveries and is shared by a file's chunks."""
    path = F.col("_metadata.file_path")
    return F.regexp_replace(path, rf"/piece=\d+/{SPLIT_FILE_MARKER}=([^/]*)/.*", "/$1")


def _to_log_columns(parsed_df: DataFrame, with_file_name: bool) -> DataFrame:
    file_cols = [source_file_name().alias("file_name")] if with_file_name else []
    return parsed_df.select(
        *file_cols,
        *[F.col(old).alias(new) for old, new in zip(CSV_SCHEMA.names, LOG_COLUMNS)],
    )


def is_csv_export(output: Output) -> bool:
    """Return whether a published output is a CSV export rather than a table or a model."""
    return output.published().notes.get("format") == "csv"


def resolve_csv_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest export at ``path``, or ``path`` itself if it holds plain files."""
    export = Output(spark, path)
    if not export.exists():
        return path
    if not is_csv_export(export):
        raise ValueError(f"what was published at {path} is not CSV")
    return export.folder()


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def read_csv_log(
    spark: SparkSession,
    path: str,
    with_file_name: bool = False,
    strict: bool = False,
    check_header: bool = False,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, all files under a directory, or the latest version of an export.

    Fields are mapped by position. Malformed and missing fields become null, and extra fields are ignored.
    ``check_header`` validates the names of the columns being read in every file, and ``strict`` also fails on
    malformed values in those columns. ``only`` limits the read to the given paths from ``list_deliveries``.
    """
    reader = spark.read.schema(CSV_SCHEMA).options(
        header=True, recursiveFileLookup=True, **CSV_DIALECT
    )
    reader = reader.options(enforceSchema=not (strict or check_header))
    if strict:
        reader = reader.options(mode="FAILFAST")
    resolved_path = resolve_csv_path(spark, path)
    if resolved_path != path:
        # Exported keys may contain line breaks. The files are capped in size, so they need not be splittable.
        reader = reader.options(multiLine=True, lineSep="\n")
    return _to_log_columns(
        reader.csv(_escape_glob_paths(only) or resolved_path), with_file_name
    )


def list_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """List the files at or under ``path``, one row per file, without opening them.

    Each row has the delivery's ``file_name`` and ``origin``, and the file's ``path``, ``length`` and
    ``modified`` time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(resolve_csv_path(spark, path)).select(
        source_file_name().alias("file_name"),
        source_file_origin().alias("origin"),
        "path",
        "length",
        F.unix_millis("modificationTime").alias("modified"),
    )


def compute_content_digests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute a ``digest`` of the raw lines for each ``origin`` in the given files."""
    line = F.nullif(F.col("value"), F.lit(CSV_HEADER))
    lines = spark.read.text(_escape_glob_paths(paths))
    return lines.groupBy(source_file_origin().alias("origin")).agg(
        unordered_checksum(line).alias("digest")
    )


def watch_csv_logs(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream rows from the CSV files that arrive under ``input_dir``, with their source file names.

    ``max_files`` limits the number of files per micro-batch.
    """
    reader = spark.readStream.schema(CSV_SCHEMA).options(
        header=True, **CSV_DIALECT, **watch_options(max_files)
    )
    return _to_log_columns(reader.csv(input_dir), with_file_name=True)


def export_csv_log(log_df: DataFrame, path: str) -> str:
    """Publish a log as CSV, replacing any previous export, and return the new data directory.

    All values round-trip through ``read_csv_log(spark, path)``, except that an empty key is read as null.
    """
    export = Output(log_df.sparkSession, path)
    staging_path = export.stage()
    writer = log_df.select(*LOG_COLUMNS).toDF(*CSV_SCHEMA.names).write
    writer.options(
        header=True,
        lineSep="\n",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=EXPORT_FILE_ROWS,
        **CSV_DIALECT,
    ).csv(staging_path)
    export.commit({"all": staging_path}, format="csv")
    return staging_path
