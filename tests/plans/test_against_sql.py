import pytest

from adweir.plans import catalog, sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", sql.load_sql_statements())
def test_query_matches_reference_sql(spark, tables, name):
    result = catalog.discover_runs()[name](spark, tables.folder)
    assert_same_rows(result, tables.sql(sql.load_sql_statements()[name]))
