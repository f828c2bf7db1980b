"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from shelfspark.queries import all_queries, find_sql_files, load_sql
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name in find_sql_files()]
)
def test_query_matches_sql_reference(name, spark, data_dir, sql):
    assert_same_rows(all_queries()[name](spark, data_dir), sql(load_sql(name)))
