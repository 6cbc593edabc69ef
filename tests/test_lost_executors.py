"""Results must not change when completed shuffle output is repeatedly lost, as happens on executor failure."""

import pytest

from tests.support import assert_matches_sql, queries_with_sql

QUERIES = queries_with_sql("publishing", "viewing", "movement", "streams")


@pytest.mark.parametrize(
    "name",
    ["replay_history", "list_rows", "lookup_as_of", "flight_segments", "stream_latest"],
)
def test_query_matches_sql_after_shuffle_output_loss(
    spark, awkward_dir, without_broadcasts, losing_shuffle_output, name
):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
