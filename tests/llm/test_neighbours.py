"""Tests for the permutation index against exact inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import neighbours, queries
from holdfast.llm.neighbours import (
    footrule_distance,
    measure_recall,
    find_nearest_neighbours,
)
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import sample_rows


def make_embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, vector string, order string, score string"
    return local_frame(
        spark, [(*row, "clashing", "names", None) for row in rows], schema
    ).repartition(3)


def exact_neighbours(rows, query_stride, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        results += [
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual, expected):
    """Assert that each query has all its ranks in order, then return recall counting only exact score matches."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    orders = np.array([rng.permutation(12)[:5] for _ in range(30)])
    ranks = np.array(
        [
            [list(order).index(p) if p in order else 5 for p in range(12)]
            for order in orders
        ]
    )
    assert np.array_equal(
        footrule_distance(orders, orders[:7]),
        np.abs(ranks[:, None] - ranks[:7]).sum(axis=2),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, scale):
    expected = exact_neighbours(
        sample_rows(scale, "embeddings", ["vec_id", "embedding"]), 20, 20
    )
    assert (
        compute_recall(queries.neighbours(spark, sample_dir(scale)).collect(), expected)
        >= 0.95
    )


def test_recall_beyond_tuning_sample_with_skewed_norms_and_split_posting_lists(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors[:1000] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = make_embeddings(spark, rows)
    is_query = F.col("vec_id") % 3 == 0
    result_df = find_nearest_neighbours(embeddings, is_query, 10).checkpoint()
    recall = compute_recall(result_df.collect(), exact_neighbours(rows, 3, 10))
    assert recall >= 0.9 and measure_recall(
        result_df, embeddings, is_query, 10
    ) == pytest.approx(recall, abs=0.03)


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0, 1e-3]),
        (-4, [1e-100, 0.0]),
        (5, [7.0, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (8, []),
        (10, [0.0, -0.0]),
        (12, [1.0, None]),
        (14, [math.nan, 1.0]),
        (16, [math.inf, 1.0]),
    ]
    rows = [
        *valid_rows[:-1],
        (5, [7.0]),
        valid_rows[0],
        (3, [9.0, 9.0]),
        (None, [5.0, 5.0]),
        *invalid_rows,
    ]
    assert_rows(
        find_nearest_neighbours(
            make_embeddings(spark, rows), F.col("vec_id") % 2 == 0, 20
        ),
        exact_neighbours(valid_rows, 2, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        make_embeddings(spark, rows), F.col("vec_id") % 2 == 0, 5
    )
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
