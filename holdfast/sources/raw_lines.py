"""Convert between source files and a table of raw lines (file_name, line_no, line_text)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import integer_divide
from holdfast.runtime import broadcast_if_small, materialize, get_shuffle_partitions
from holdfast.sources.csv_logs import (
    CSV_HEADER,
    SPLIT_FILE_MARKER,
    resolve_csv_path,
    source_file_name,
    source_file_origin,
)

MIN_PIECE_LINES = 10_000
MAX_PIECE_LINES = 2_000_000

# ``monotonically_increasing_id`` starts each task's IDs at a multiple of this value.
IDS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path``, including blank lines, with its line number.

    Line numbers are derived from per-split line counts and offsets to avoid shuffling the text.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(
        resolve_csv_path(spark, path)
    )
    # Materialize the scan, because a second scan could split the files differently.
    lines = materialize(
        text_df.select(
            source_file_name().alias("file_name"),
            F.unhex(F.md5("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    split_keys = ["file", "split_start"]
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    offsets_df = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(*split_keys, (last_line_no - F.col("last_read")).alias("offset"))
    )
    line_no = (F.col("read_order") + F.col("offset")).alias("line_no")
    return lines.join(broadcast_if_small(offsets_df), split_keys).select(
        "file_name", line_no, "line_text"
    )


def read_headers(spark: SparkSession, path: str, known: Sequence[str]) -> DataFrame:
    """Return each delivery's ``file_name`` and ``header``, which is null if its first line is not in ``known``."""
    text_df = spark.read.option("recursiveFileLookup", True).text(
        resolve_csv_path(spark, path)
    )
    # Keep the column name _metadata so that file names can be decoded once per file rather than per line.
    lines = text_df.filter(F.col("_metadata.file_block_start") == 0).select(
        F.struct("_metadata.file_path", "_metadata.file_name").alias("_metadata"),
        F.monotonically_increasing_id().alias("read_order"),
        F.array_position(F.lit(list(known)), F.col("value"))
        .cast("int")
        .alias("position"),
    )
    return (
        lines.groupBy("_metadata")
        .agg(
            F.get(F.lit(list(known)), F.min_by("position", "read_order") - 1).alias(
                "header"
            )
        )
        .select(
            source_file_origin().alias("origin"),
            source_file_name().alias("file_name"),
            "header",
        )
        .distinct()
        .drop("origin")
    )


def pack_lines(lines: DataFrame, folder: str) -> str:
    """Write the data lines to the new directory ``folder``, one CSV file per task, and return its path.

    Intended for jobs that do not need source file lineage. No shuffle is required, and the output files
    are evenly sized regardless of the source file sizes.
    """
    is_first_row = F.monotonically_increasing_id() % IDS_PER_TASK == 0
    text = F.concat(F.when(is_first_row, f"{CSV_HEADER}\n").otherwise(""), "line_text")
    # Disable maxRecordsPerFile, because rolling over would create files without a header.
    lines.filter(F.col("line_no") > 1).select(text).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    return folder


def _split_into_chunks(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Split long files into chunks numbered by ``piece``, several per partition, each with a header."""
    line_count, max_line_no = lines.agg(
        F.count("*"), F.zeroifnull(F.max("line_no"))
    ).first()
    chunk_size = min(
        max(line_count // (4 * num_partitions), MIN_PIECE_LINES), MAX_PIECE_LINES
    )
    chunked_df = lines.withColumn(
        "piece", integer_divide(F.col("line_no") - 1, chunk_size)
    )
    if max_line_no <= chunk_size:
        return chunked_df
    headerless_chunks_df = (
        chunked_df.filter(F.col("line_no") > chunk_size)
        .select("file_name", "piece")
        .distinct()
    )
    return chunked_df.unionByName(
        lines.filter(F.col("line_no") == 1).join(headerless_chunks_df, "file_name")
    )


def restore_files(
    lines: DataFrame, folder: str, subfolders: Mapping[str, Column] | None = None
) -> str:
    """Rebuild the source CSV files from ``lines`` in the new directory ``folder``, and return its path.

    Long files are written in chunks to spread them across tasks; the CSV reader still reports their
    original names. ``subfolders`` adds partition columns, defined as expressions over file_name.
    """
    subfolders = dict(subfolders or {})
    partition_cols = [*subfolders, "piece", SPLIT_FILE_MARKER]
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    encoded_name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    (
        _split_into_chunks(lines, num_partitions)
        .repartition(num_partitions, "file_name", "piece")
        .withColumns({**subfolders, SPLIT_FILE_MARKER: encoded_name})
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder
