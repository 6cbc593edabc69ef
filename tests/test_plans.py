"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from wakeline.cli import QUERIES
from wakeline.session import session_settings


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def get_final_plan(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            result_df = QUERIES[name](spark, sample_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_latest_view_uses_pruned_scan_partial_aggregation_and_one_shuffle(plan):
    plan_text = plan("visible_aircraft")
    assert (
        plan_text.count("Exchange") == 1
        and "partial_max" in plan_text
        and "Python" not in plan_text
    )
    assert (
        "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan_text
        and "sensors" not in plan_text
    )


def test_snapshots_are_parsed_filtered_and_limited_in_one_pass_without_shuffle(plan):
    plan_text = plan("assign_batches")
    assert (
        "Exchange" not in plan_text
        and sum("from_json" in line for line in plan_text.splitlines()) == 1
    )


@pytest.mark.parametrize(
    "name", ["position_jumps", "traffic_tiles", "replay_visible_changes", "ingest_lag"]
)
def test_chunk_summaries_reuse_exchange_instead_of_rescanning(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1 and "ReusedExchange" in plan_text


@pytest.mark.parametrize(
    "name", ["resample_tracks", "box_visits", "holding_patterns", "fill_identity"]
)
def test_windows_are_not_partitioned_by_icao24_alone(plan, name):
    assert not re.search(r"hashpartitioning\(icao24#\d+, \d+\)", plan(name))


@pytest.mark.parametrize(
    "name",
    ["box_traffic", "nearest_aircraft", "close_approaches", "answer_viewer_searches"],
)
def test_searches_are_equi_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))
