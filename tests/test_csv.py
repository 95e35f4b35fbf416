"""Test CSV reading, writing and validation. The malformed lines are synthetic test data."""

import gzip
import logging
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from holdfast.operators.csv_checks import audit_files
from holdfast.plans import ingest, user_tables
from holdfast.queries import loading_sql
from holdfast.sources import raw_lines, warehouse
from holdfast.sources.csv_logs import (
    CSV_HEADER,
    export_csv_log,
    list_deliveries,
    read_csv_log,
)
from holdfast.sources.logs import read_log
from holdfast.sources.published import Table
from holdfast.sources.raw_lines import pack_lines, read_lines, restore_files
from holdfast.sources.schema import LOG_COLUMNS
from tests.helpers import assert_matches_sql, assert_rows, event, final_plan, make_log


def write_csv_file(directory: Path, *lines: str, name: str = "log.csv") -> str:
    (directory / name).write_text("\n".join(lines) + "\n")
    return str(directory / name)


def test_permissive_reader_nulls_only_malformed_fields(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "any,names,will,do,for,these",
        "A,2024-01-01 10:00:00.123456,NaN,Inf,1.0,1",
        "",
        '"",soon,"3,5",2,1,0,extra',
        " ,2024-01-01T10:00:00",
        CSV_HEADER,
    )
    assert_rows(
        read_csv_log(spark, path),
        [
            ("A", datetime(2024, 1, 1, 10, 0, 0, 123456), math.nan, math.inf, None, 1),
            (None, None, None, 2.0, 1, 0),
            (" ", datetime(2024, 1, 1, 10), None, None, None, None),
            ("user_id", None, None, None, None, None),
        ],
    )


def test_records_without_newlines_parse_as_single_row(spark, tmp_path):
    path = write_csv_file(tmp_path, CSV_HEADER, '"A",,1,2,0,1,' * 10_000, "B")
    assert_rows(
        read_csv_log(spark, path), [("A", None, 1.0, 2.0, 0, 1), ("B", *[None] * 5)]
    )
    assert_rows(
        audit_files(read_lines(spark, path)), [("log.csv", True, 2, 1, 1, 0, 0)]
    )


def test_oversized_line_is_audited_and_quarantined(spark, tmp_path_factory):
    path = write_csv_file(
        tmp_path_factory.mktemp("inbox"),
        CSV_HEADER,
        '"A,a",,1,2,0,1,' * 50_000,
        "B,,,,,",
    )
    lines_df = read_lines(spark, path)
    assert_rows(audit_files(lines_df), [("log.csv", True, 2, 0, 1, 0, 0)])
    accepted_df, quarantine_df = ingest.load_strictly(
        lines_df, str(tmp_path_factory.mktemp("table"))
    )
    assert_rows(accepted_df.select("user_id"), [("B",)])
    assert_rows(
        quarantine_df.selectExpr("reason", "length(line_text)"),
        [("field_count", 750_000)],
    )


@pytest.mark.parametrize(
    "lines", [("a,b,c,d,e,f", "A,,1,1,0,0"), (CSV_HEADER, "A,,one,1,0,0")]
)
def test_strict_reader_fails_on_invalid_header_or_field(spark, tmp_path, lines):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_log(spark, write_csv_file(tmp_path, *lines), strict=True).collect()


def test_strict_reader_accepts_valid_file(spark, tmp_path):
    path = write_csv_file(tmp_path, CSV_HEADER, "A,,1,,0,0")
    assert_rows(read_csv_log(spark, path, strict=True), [("A", None, 1.0, None, 0, 0)])


@pytest.mark.parametrize("name", ["plain.csv", "a+b.csv", "a+b 100%.csv"])
def test_rows_include_source_file_name(spark, tmp_path, name):
    write_csv_file(tmp_path, CSV_HEADER, "A", name=name)
    assert (
        read_csv_log(spark, str(tmp_path), with_file_name=True).first().file_name
        == name
    )
    assert_rows(list_deliveries(spark, str(tmp_path)).select("file_name"), [(name,)])


def test_export_round_trip_preserves_all_values(spark, tmp_path):
    keys = [" a ", "\t", 'q"', '"', '""', "a,b", "#a", "a\\", '\\"', "null"]
    keys += ["two\nlines", "a\r\nb", "a\rb", "\ufeffa"]
    floats = [0.1, 1e-45, 3.4e38, math.nan, math.inf, -math.inf, None]
    times = [
        "0001-01-01",
        "1582-10-10",
        "2024-03-10 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    rows = [event(key) for key in keys]
    rows += [event(time=time, minutes=value) for time in times for value in floats]
    log_df = make_log(spark, *rows, *[event(*[None] * 6)] * 2).select(*LOG_COLUMNS)
    export_csv_log(log_df, str(tmp_path))
    loaded_df = read_csv_log(spark, str(tmp_path))
    assert (
        loaded_df.exceptAll(log_df).isEmpty() and log_df.exceptAll(loaded_df).isEmpty()
    )


def test_export_replaces_previous_export_and_writes_header_to_each_file(
    spark, tmp_path
):
    path = str(tmp_path / "not" / "there" / "yet")
    export_csv_log(make_log(spark, event("old")), path)
    output_dir = export_csv_log(
        make_log(spark, event("B"), event("C")).repartitionByRange(2, "user_id"), path
    )
    assert_rows(read_csv_log(spark, path).select("user_id"), [("B",), ("C",)])
    assert [
        file.read_text().splitlines()[0] for file in Path(output_dir).glob("*.csv")
    ] == [CSV_HEADER] * 2


def test_restore_splits_large_files_without_losing_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_lines, "MAX_PIECE_LINES", 50)
    output_dir = restore_files(
        warehouse.log_lines(spark, awkward_dir), str(tmp_path / "files")
    )
    assert (
        max(
            len(file.read_bytes().splitlines())
            for file in Path(output_dir).rglob("*.txt")
        )
        == 51
    )
    assert_matches_sql(
        read_csv_log(spark, output_dir, with_file_name=True),
        awkward_dir,
        loading_sql.CSV_TO_TYPED_ARCHIVE,
    )


@pytest.mark.parametrize("write_files", [pack_lines, restore_files])
def test_output_files_have_headers_regardless_of_max_records_per_file(
    spark, awkward_dir, tmp_path, configure, write_files
):
    configure("spark.sql.files.maxRecordsPerFile", "20")
    lines_df = warehouse.log_lines(spark, awkward_dir).repartition(5, "line_no")
    output_dir = write_files(lines_df, str(tmp_path / "files"))
    assert_matches_sql(
        read_csv_log(spark, output_dir), awkward_dir, loading_sql.CSV_SCAN
    )


def test_read_log_supports_all_storage_formats(spark, tmp_path):
    log_df = make_log(spark, event(label=None)).select(*LOG_COLUMNS)
    log_df.write.parquet(str(tmp_path / "parquet"))
    Table(spark, str(tmp_path / "table")).replace(log_df)
    export_csv_log(log_df, str(tmp_path / "export"))
    (tmp_path / "zipped" / "day").mkdir(parents=True)
    unlabelled_path = write_csv_file(tmp_path, "a,b,c,d,e", "A,,1,1,0")
    (tmp_path / "zipped" / "day" / "log.csv.gz").write_bytes(
        gzip.compress(Path(unlabelled_path).read_bytes())
    )
    for name in ("parquet", "table", "export", "log.csv", "*.csv", "zipped"):
        assert_rows(read_log(spark, str(tmp_path / name)), log_df)


def test_csv_reader_rejects_published_table(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(make_log(spark, event()))
    with pytest.raises(ValueError, match="is not CSV"):
        read_csv_log(spark, str(tmp_path))


def test_line_numbering_avoids_shuffle(spark, tmp_path):
    plan = final_plan(read_lines(spark, write_csv_file(tmp_path, CSV_HEADER, "A")))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, small_blocks, configure
):
    lines = [CSV_HEADER] + [f"user {i}" if i % 7 else "" for i in range(300)]
    write_csv_file(tmp_path, *lines)
    configure("spark.sql.files.maxPartitionBytes", "200")
    assert_rows(
        read_lines(spark, str(tmp_path)),
        [("log.csv", *line) for line in enumerate(lines, start=1)],
    )


def test_strict_load_accepts_valid_rows_and_quarantines_invalid_rows_with_first_error(
    spark, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    write_csv_file(
        input_dir,
        CSV_HEADER,
        '"a,b",,NaN,,-1,9',
        "",
        ",soon",
        ",soon,,,,",
        "A,,,,1.0,",
        "A,,,,,,",
    )
    write_csv_file(input_dir, "id,time", "A,,,,,", name="renamed.csv")
    accepted_df, quarantine_df = ingest.load_strictly(
        read_lines(spark, str(input_dir)), str(tmp_path_factory.mktemp("table"))
    )
    assert_rows(accepted_df, [("log.csv", 2, "a,b", None, math.nan, None, -1, 9)])
    assert_rows(
        quarantine_df.select("line_no", "reason"),
        [
            (4, "field_count"),
            (5, "no_key"),
            (6, "bad_cell"),
            (7, "field_count"),
            (2, "bad_header"),
        ],
    )


def test_cleaning_job_logs_row_count_schema_and_five_sample_rows(
    spark, tmp_path, caplog
):
    path = write_csv_file(tmp_path, CSV_HEADER, ",,,,,", *["SEEN,,,,,"] * 8)
    with caplog.at_level(logging.INFO, "holdfast"):
        assert ingest.run_cleaning(spark, path).count() == 8
    assert (
        "Read 9 raw rows" in caplog.text and "call_duration_mins: float" in caplog.text
    )
    assert caplog.text.count("SEEN") == 5


def test_feature_job_counts_null_key_rows_but_excludes_them_from_features(
    spark, tmp_path, caplog
):
    path = write_csv_file(tmp_path, CSV_HEADER, ",,9,9,1,1", "A,,1,,,", "A,,2,4,1,")
    with caplog.at_level(logging.INFO, "holdfast"):
        features_df = user_tables.run_features(spark, path)
    assert "Read 3 raw rows" in caplog.text and "features: vector" in caplog.text
    assert_rows(features_df.drop("features"), [("A", 3.0, 2.0, 1, 0)])


def test_cleaning_job_fails_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.run_cleaning(spark, str(tmp_path / "absent"))
