"""Tests that every query expressible in SQL matches its reference SQL."""

import pytest

from cotally.cli import get_named_queries
from tests.definitions import REFERENCE_SQL
from tests.support import TIGHT_LIMITS, assert_same_table, configured, data_dir, run_sql

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql_on_sample_tables(spark, query):
    folder = data_dir("sf0.001")
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(REFERENCE_SQL[query], folder)
    )


@parametrize_queries
def test_large_scale_plan_matches_reference_sql_on_edge_cases(
    spark, awkward_dir, query
):
    with configured(spark, TIGHT_LIMITS):
        actual = query(spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(REFERENCE_SQL[query], awkward_dir))


@pytest.mark.parametrize(
    "name",
    [name for name, query in get_named_queries().items() if query not in REFERENCE_SQL],
)
def test_query_without_reference_sql_returns_rows_with_no_nulls(spark, name):
    rows = get_named_queries()[name](spark, data_dir("sf0.001")).collect()
    assert rows and all(None not in tuple(row) for row in rows)
