"""Sketches and samples must stay within their stated error bounds of the exact result."""

import bisect
import math

from tests.support import make_history_df, report, collect_sorted_rows, fetch_sql_rows
from wakeline.operators.fleet import sample_by_aircraft
from wakeline.plans import history, traffic
from wakeline.plans.common_sql import AIRBORNE, CONTACTS


def test_approx_distinct_aircraft_is_within_five_percent_at_every_cube_level(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    sql = f"""SELECT day_start, country, count(*), count(DISTINCT icao24)
        FROM (SELECT *, last_contact // 86400 * 86400 AS day_start, coalesce(origin_country, '') AS country
              FROM {CONTACTS})
        GROUP BY CUBE (day_start, country)"""
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, sql)}
    for day_start, country, report_count, aircraft_count in collect_sorted_rows(
        traffic.approx_distinct_aircraft(spark, data_dir)
    ):
        exact_reports, exact_aircraft = exact_counts.pop((day_start, country))
        assert report_count == exact_reports and abs(
            aircraft_count - exact_aircraft
        ) <= max(2, 0.05 * exact_aircraft)
    assert not exact_counts


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, sample_dir
):
    sql = f"""SELECT category, measure, list(reading ORDER BY reading)
        FROM (UNPIVOT state_history ON baro_altitude, velocity, vertical_rate INTO NAME measure VALUE reading)
        WHERE {AIRBORNE} AND isfinite(reading) GROUP BY ALL"""
    values_by_group = {row[:2]: row[2] for row in fetch_sql_rows(sample_dir, sql)}
    for category, measure, reading_count, *estimates in collect_sorted_rows(
        traffic.approx_measure_quantiles(spark, sample_dir)
    ):
        values = values_by_group.pop((category, measure))
        assert reading_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * reading_count) <= 0.01 * reading_count + 1
                for rank in ranks
            )
    assert not values_by_group


def test_sample_contains_ten_percent_of_aircraft_with_all_their_reports(
    spark, sample_dir
):
    sql = """SELECT icao24, count(*), min(last_contact), max(last_contact) FROM state_history
        WHERE icao24 <> '' GROUP BY 1"""
    population = set(fetch_sql_rows(sample_dir, sql))
    sample = set(collect_sorted_rows(history.sample_aircraft(spark, sample_dir)))
    assert sample <= population
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.5 * math.sqrt(
        len(population)
    )


def test_sampling_depends_only_on_address_and_seed(spark):
    def sample_addresses(addresses, seed):
        history_df = make_history_df(
            spark, [report(address, 1) for address in addresses]
        )
        return {
            address
            for (address,) in collect_sorted_rows(
                sample_by_aircraft(history_df, 0.5, seed), "icao24"
            )
        }

    addresses = [f"{i:06x}" for i in range(200)]
    assert sample_addresses(addresses[:100], 1) == sample_addresses(
        [None, "", *addresses[::-1] * 2], 1
    ) - set(addresses[100:])
    assert sample_addresses(addresses, 1) != sample_addresses(addresses, 2)
