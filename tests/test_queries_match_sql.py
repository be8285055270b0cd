"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import sys

import pytest

from tests.support import assert_same_rows, run_sql
from weekwave.queries.catalog import all_queries


def get_reference_sql(query):
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


@pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, any_dir, query):
    expected = run_sql(get_reference_sql(query), any_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, any_dir).toArrow(), expected)
