"""Tests for line deduplication against a sequential reference that tracks every window of lines."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries, queries_sql
from holdfast.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from tests.helpers import assert_matches_sql, assert_rows, sample_dir
from tests.llm.corpus import (
    make_docs,
    ids_and_texts,
    sorted_distinct_docs,
    edge_case_rows,
)


def brute_force(spark, rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(spark, rows):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + width))
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(lines)), duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        results[doc_id, text] = (
            deduped_text,
            len(lines),
            [(run[0], run[-1] + 1) for run in runs],
        )
    return [
        (doc_id, *(results[doc_id, text] if text else (text, 0, [])))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(spark, small_blocks, width):
    rng = random.Random(1)
    lines = ["a", "b", "c", "ab", "", " ", "b\r"]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(120)
    ] + edge_case_rows()
    assert_rows(
        find_repeated_lines(make_docs(spark, rows), width),
        brute_force(spark, rows, width),
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "new\na\nb\nc\nd\nx\ny\nz\nend"),
        (4, "a\nb"),
    ]
    result_df = find_repeated_lines(make_docs(spark, rows)).filter("doc_id > 2")
    assert_rows(result_df, [(3, "new\nend", 9, [(1, 8)]), (4, "a\nb", 2, [])])


def test_preserves_columns_and_updates_length_of_modified_text(spark):
    docs = make_docs(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\néé"), (3, "a\nb\nc"), (4, None)]
    )
    assert_rows(
        ids_and_texts(remove_repeated_lines(docs)),
        [(1, "a\nb\nc"), (2, "éé"), (3, ""), (4, None)],
    )
    result_df = remove_repeated_lines(
        docs.withColumn("size", F.lit(-1)), length_column="size"
    )
    assert_rows(result_df.select("doc_id", "size"), [(1, -1), (2, 2), (3, 0), (4, -1)])


def test_query_matches_reference_sql_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), data_dir, queries_sql.LINE_DEDUP
    )
