"""Test that every named query with a SQL definition returns the same result as that SQL."""

import pytest

from tests.support import assert_matches_sql
from tripmill.catalog import get_all_queries, get_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql_definition(spark, any_data, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, any_data), any_data, get_sql_definition(query))
