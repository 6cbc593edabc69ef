"""Results must not change when completed shuffle output is repeatedly lost, as happens on executor failure."""

import pytest

from tests.support import collect_sorted_rows
from wakeline.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.training_shards, queries.near_duplicate_groups, queries.packed_sequences],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, request, query
):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    request.getfixturevalue("without_broadcasts")
    request.getfixturevalue("losing_shuffle_output")
    assert collect_sorted_rows(query(spark, data_dir)) == expected
