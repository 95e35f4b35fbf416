"""Line-level validation of incoming CSV files, given as (file_name, line_no, line_text).

The permissive loader parses malformed values as nulls, which cleaning then fills with zeros. These checks
use the same parser as the loader but distinguish empty values from unparseable ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import broadcast_if_small
from holdfast.sources.csv_logs import CSV_DIALECT, CSV_HEADER, MAX_FIELDS
from holdfast.sources.schema import LOG_COLUMNS, LOG_SCHEMA

QUOTED_TEXT = r'(^|,)"(?:[^"]++|"")++"'
VISIBLE_CHARACTER = r"[^\x00-\x20]"


def is_header() -> Column:
    """True for a file's first line."""
    return F.col("line_no") == 1


def is_data_row() -> Column:
    """True for non-blank lines after the header, which are the lines the loader parses as rows."""
    return (F.col("line_no") > 1) & F.col("line_text").rlike(VISIBLE_CHARACTER)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields as ``parsed``, its ``field_count`` and a ``has_bad_cell`` flag."""
    text = F.col("line_text")
    # Mask quoted text so that every remaining comma is a field delimiter.
    masked = F.when(
        text.contains('"'), F.regexp_replace(text, QUOTED_TEXT, "$1?")
    ).otherwise(text)
    # Only the leading fields are typed, so truncate the line to stay within the parser's column limit.
    parsed = F.from_csv(
        F.substring_index(text, ",", MAX_FIELDS),
        LOG_SCHEMA.toNullable().toDDL(),
        CSV_DIALECT,
    )
    parse_failures = [
        ~F.get("cells", position).isin("", '""') & F.col("parsed")[name].isNull()
        for position, name in enumerate(LOG_COLUMNS)
    ]
    return lines.withColumns(
        {"cells": F.split(masked, ","), "parsed": parsed}
    ).withColumns(
        {
            "field_count": F.size("cells"),
            "has_bad_cell": reduce(or_, parse_failures[1:]),
        }
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validity and its malformed row counts by error type."""
    error_conditions = {
        "short_rows": F.col("field_count") < len(LOG_COLUMNS),
        "long_rows": F.col("field_count") > len(LOG_COLUMNS),
        "keyless_rows": F.col("parsed.user_id").isNull(),
        "bad_cell_rows": F.col("has_bad_cell"),
    }
    return (
        _parse_lines(lines.withColumn("is_data", is_data_row()))
        .groupBy("file_name")
        .agg(
            F.bool_or(is_header() & (F.col("line_text") == CSV_HEADER)).alias(
                "header_ok"
            ),
            F.count_if("is_data").alias("row_count"),
            *[
                F.count_if(F.col("is_data") & condition).alias(name)
                for name, condition in error_conditions.items()
            ],
        )
    )


def validate_rows(lines: DataFrame) -> DataFrame:
    """Return every data row with its typed fields and first rejection ``reason``, which is null for valid rows."""
    invalid_headers = lines.filter(is_header() & (F.col("line_text") != CSV_HEADER))
    invalid_files = broadcast_if_small(
        invalid_headers.select("file_name", F.lit(True).alias("bad_header")).distinct()
    )
    reason = (
        F.when(F.col("bad_header"), "bad_header")
        .when(F.col("field_count") != len(LOG_COLUMNS), "field_count")
        .when(F.col("parsed.user_id").isNull(), "no_key")
        .when(F.col("has_bad_cell"), "bad_cell")
    )
    rows = _parse_lines(
        lines.filter(is_data_row()).join(invalid_files, "file_name", "left")
    )
    return rows.select(
        "file_name", "line_no", "line_text", reason.alias("reason"), "parsed.*"
    )
