"""Compare the rows and column types of every query that has a SQL equivalent against DuckDB."""

import pytest

from tests.support import assert_matches_sql, queries_with_sql

JOBS = queries_with_sql(
    "publishing",
    "messaging",
    "history",
    "viewing",
    "traffic",
    "movement",
    "streams",
    "operations",
)
STAGES = queries_with_sql("stages")
JOIN_QUERIES = [
    "answer_viewer_searches",
    "box_visits",
    "expire_history",
    "lookup_aircraft",
    "lookup_as_of",
    "nearest_aircraft",
    "takeoffs_landings",
]


def assert_query_matches_sql(spark, data_dir, name):
    query, sql = (JOBS | STAGES)[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", JOBS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", JOBS | STAGES)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_dir, without_broadcasts, name
):
    assert_query_matches_sql(spark, awkward_dir, name)
