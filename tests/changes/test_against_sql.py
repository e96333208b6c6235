import pytest

from ordermill.changes import queries, sql
from tests.support import assert_matches_sql, make_sql_test_cases


@pytest.mark.parametrize(("query", "expected"), make_sql_test_cases(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)
