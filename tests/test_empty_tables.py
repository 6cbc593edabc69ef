"""Every job must run on empty tables, since that is the initial state of a new installation."""

import pytest

from wakeline.cli import QUERIES
from wakeline.plans import stages

EXPECTED_TOTALS = {
    "count_aircraft": [(None, 0, 0, 0)],
    "approx_distinct_aircraft": [(None, None, 0, 0)],
    "publish_latest": [
        (n, None, 0, None, 30, "history unavailable" if n == 3 else None)
        for n in range(5)
    ],
}


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ != stages.__name__],
)
def test_queries_on_empty_tables_return_no_rows_except_totals(spark, empty_dir, name):
    assert [
        tuple(row) for row in QUERIES[name](spark, empty_dir).collect()
    ] == EXPECTED_TOTALS.get(name, [])
