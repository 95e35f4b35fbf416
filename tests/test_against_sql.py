"""Test each query against its reference SQL statement, where one exists."""

from contextlib import nullcontext

import pytest

from holdfast.queries import (
    evaluation_sql,
    features_sql,
    insights_sql,
    loading_sql,
    scoring_sql,
    streams_sql,
)
from holdfast.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, as_if_huge, running_ahead, sample_dir

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in all_queries()
    for module in (
        evaluation_sql,
        features_sql,
        insights_sql,
        loading_sql,
        scoring_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, awkward_dir):
    """Run the comparisons on the sample warehouse, and on the edge-case warehouse with small blocks."""
    is_sample = request.param == "sample"
    data_dir = sample_dir("sf0.01") if is_sample else awkward_dir

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            all_queries()[name](spark, data_dir), data_dir, STATEMENTS[name]
        )

    with nullcontext() if is_sample else as_if_huge(spark), running_ahead(
        request, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
