import math
import random
import time
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tests.support import INF, NAN, at, make_df
from wakeline.functions import clock, display, geo, numbers
from wakeline.functions.documents import try_cast_json_value, is_json, parse_json_strict
from wakeline.functions.text import WHITE_SPACE, strip
from wakeline.schema import DOUBLE, FLAG, INT, LONG, TEXT, TIMESTAMP, build_schema

X = "x"


def evaluate(spark, data_type, values, expression) -> list:
    df = make_df(spark, build_schema(x=data_type), ({X: value} for value in values))
    return df.select(expression).toArrow().column(0).to_pylist()


def values_near_ties(digits: int) -> list[float]:
    rng = random.Random(digits)
    magnitudes = [10**power for power in (2, 4, 7, 11, 15)]
    ties = [
        (rng.randrange(-magnitude, magnitude) + 0.5) / 10**digits
        for magnitude in magnitudes
        for _ in range(600)
    ]
    return [
        value
        for tie in ties
        for value in (math.nextafter(tie, -INF), tie, math.nextafter(tie, INF))
    ]


def test_round_to_hundredths_uses_exact_binary_value(spark):
    values = values_near_ties(2)
    assert evaluate(spark, DOUBLE, values, numbers.round_to_hundredths(X)) == [
        round(value, 2) for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=200
    )
)
def test_round_to_hundredths_matches_python_for_any_finite_double(spark, values):
    assert evaluate(spark, DOUBLE, values, numbers.round_to_hundredths(X)) == [
        round(value, 2) for value in values
    ]


def test_round_to_hundredths_nulls_non_finite_values_and_normalises_negative_zero(
    spark,
):
    as_string = numbers.round_to_hundredths(X).cast("string")
    assert (
        evaluate(spark, DOUBLE, [NAN, INF, -INF, None, -0.0, -0.001], as_string)
        == [None] * 4 + ["0.0"] * 2
    )


@pytest.mark.parametrize("digits", [1, 4])
def test_format_fixed_decimals_rounds_exact_ties_away_from_zero(spark, digits):
    values = values_near_ties(digits)
    expected = [
        f"{Decimal(value).quantize(Decimal(10) ** -digits, ROUND_HALF_UP):f}"
        for value in values
    ]
    assert (
        evaluate(spark, DOUBLE, values, numbers.format_fixed_decimals(X, digits))
        == expected
    )


def test_display_applies_second_rounding_to_served_values(spark):
    cases = {
        2.675: (3, 5, "2.7"),
        0.25: (0, 0, "0.3"),
        -0.25: (0, 0, "-0.3"),
        1.45: (1, 3, "1.4"),
        -2.5: (-2, -5, "-2.5"),
        -0.04: (0, 0, "-0.0"),
        -0.001: (0, 0, "0.0"),
        100.499: (101, 195, "100.5"),
        128.86: (129, 251, "128.9"),
        NAN: (None, None, None),
    }
    served_values = evaluate(spark, DOUBLE, cases, numbers.round_to_hundredths(X))
    display_columns = (
        numbers.round_to_long(X),
        numbers.round_to_long(display.to_knots(X)),
        numbers.format_fixed_decimals(X, 1),
    )
    assert list(
        zip(
            *(
                evaluate(spark, DOUBLE, served_values, column)
                for column in display_columns
            )
        )
    ) == list(cases.values())


def test_values_that_overflow_long_round_to_null_but_can_be_formatted(spark):
    assert evaluate(
        spark, DOUBLE, [1e19, 0.49999999999999994], numbers.round_to_long(X)
    ) == [None, 0]
    assert evaluate(
        spark, DOUBLE, [1e19, INF], display.format_integer_with_unit(X, "m")
    ) == [f"{10**19}m", "—"]


def test_truncation(spark):
    assert evaluate(
        spark, DOUBLE, [1.9, -1.9, NAN, INF, 1e30], numbers.truncate_to_long(X)
    ) == [1, -1, None, None, None]
    assert evaluate(
        spark, TEXT, [str(2**62 + 1), "7.5", "soon"], numbers.truncate_to_long(X)
    ) == [2**62 + 1, 7, None]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    base_texts = ["A 1", "É\tÉ", "", "\N{ZERO WIDTH SPACE}A", "\x00"]
    texts = [
        text
        for space in WHITE_SPACE
        for base in base_texts
        for text in (space + base, " " + base + space)
    ]
    assert evaluate(spark, TEXT, texts, strip(X)) == [
        text.strip(WHITE_SPACE) for text in texts
    ]


def test_timestamp_conversions_ignore_session_time_zone_and_round_down(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 4, 278000)
    timestamps = [dst_gap_timestamp, at(-0.001), at(0)]
    assert evaluate(spark, TIMESTAMP, timestamps, clock.epoch_seconds(X)) == [
        1741487404,
        -1,
        0,
    ]
    assert (
        evaluate(
            spark, TIMESTAMP, timestamps, clock.from_epoch_micros(clock.epoch_micros(X))
        )
        == timestamps
    )
    iso_strings = [
        timestamp.isoformat(timespec="microseconds") + "+00:00"
        for timestamp in timestamps
    ]
    assert evaluate(
        spark, TIMESTAMP, [*timestamps, None], clock.format_iso_timestamp(X)
    ) == [*iso_strings, None]


def test_processing_time_is_utc_with_millisecond_precision(spark):
    before = at(time.time() - 0.001)
    (now,) = evaluate(spark, LONG, [0], clock.processing_time())
    assert before <= now <= at(time.time()) and now.microsecond % 1000 == 0


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            LONG,
            {
                "12": 12,
                "-7": -7,
                "1.5": None,
                "12.0": None,
                "true": None,
                str(2**63): None,
                "": None,
            },
        ),
        (INT, {"4": 4, "99999999999": None}),
        (
            DOUBLE,
            {
                "1e3": 1000.0,
                "37": 37.0,
                "NaN": None,
                "inf": None,
                "1d": None,
                "1f ": None,
                "north": None,
            },
        ),
        (FLAG, {"true": True, "false": False, "yes": None, "1": None}),
    ],
)
def test_try_cast_json_value_accepts_only_values_of_target_type(spark, kind, cases):
    assert evaluate(spark, TEXT, cases, try_cast_json_value(col(X), kind)) == list(
        cases.values()
    )


def test_json_parsing_requires_exactly_one_complete_value(spark):
    # The malformed documents are synthetic.
    cases = {
        "[1,null]": [1, None],
        " [] ": [],
        "[1] x": None,
        "[1],[2]": None,
        "[1]]} x": None,
        "[1,": None,
    }
    cases['[7]],"x":[1'] = None
    assert evaluate(spark, TEXT, cases, parse_json_strict(X, ArrayType(LONG))) == list(
        cases.values()
    )
    validity_cases = {
        "null": True,
        "42": True,
        '"a"': True,
        "": False,
        "NaN": False,
        "{'a':1}": False,
        "[1,,2]": False,
    }
    assert evaluate(spark, TEXT, validity_cases, is_json(col(X))) == list(
        validity_cases.values()
    )


def test_distance_bearing_and_destination_round_trip(spark):
    routes = [(37.0, 127.0, 35.5, 129.0), (-17.0, 179.9, -17.2, -179.8)]
    routes += [(89.9, 0.0, 89.9, 179.0), (0.0, 0.0, 0.0, 90.0)]
    routes_df = spark.createDataFrame(routes, "a double, b double, c double, d double")
    km = geo.distance_km("a", "b", "c", "d")
    results = routes_df.select(
        km,
        *geo.destination_point("a", "b", geo.initial_bearing("a", "b", "c", "d"), km),
    ).collect()
    assert [row[1:] for row in results] == [
        pytest.approx(route[2:], abs=1e-7) for route in routes
    ]
    assert results[-1][0] == pytest.approx(math.pi / 2 * 6371)


def test_bounding_box_is_set_requires_all_four_bounds_and_accepts_zero():
    assert geo.Box(0, 0, 0, 0).is_set
    assert not geo.Box(36, None, 38, 128.5).is_set
