"""Test each built-in query against its equivalent SQL on realistic, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from tillscope.queries.index import get_all_queries, get_equivalent_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), get_equivalent_sql(QUERIES[name]), tables_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
