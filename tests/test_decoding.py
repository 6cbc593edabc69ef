"""Fuzz tests: decoding randomly corrupted JSON must agree with Python's strict parser and never fail a job.

All documents are synthetic and deliberately corrupted.
"""

import json
import random
from collections import Counter

import pytest

from tests.support import make_fetch_row, make_df, make_messages_df, collect_sorted_rows
from wakeline.operators.messages import (
    decode_messages,
    profile_payload_fields,
    validate_messages,
)
from wakeline.operators.snapshots import parse_snapshots, snapshot_sizes
from wakeline.schema import SNAPSHOTS

PAYLOAD = '{"icao24":"a\\"b","last_contact":12,"on_ground":true,"sensors":[1,[2]],"x":{"icao24":null},"velocity":-1.5}'
BODY = '{"time":7,"states":[["a",1,[2,3],null],[],{"b":[4]},"[5]",[true]],"x":[[1]]}'
INSERTIONS = [
    *'{}[]":,\\ \n-0.e',
    "null",
    "é",
    '"icao24":',
    '"states":[[1]],',
    "NaN",
    '],"z":[',
]
# Payloads that close an enclosing array and continue as if inside an outer object.
INJECTION_PAYLOADS = [
    '{"icao24":"y"}],"z":[1',
    '{"icao24":"x"}],"complete":true}',
    '{"a":1} ] ,\n"values":[{"icao24":"other"}',
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
INVALID = object()
NUM_DOCUMENTS = 4000


def generate_corrupted_json(text: str) -> list[str]:
    rng = random.Random(len(text))

    def mutate(document: str) -> str:
        start = rng.randrange(len(document) + 1)
        end = start + rng.choice([0, 0, 1, 1, 3, 10, 60])
        mutated = (
            document[:start] + rng.choice(["", rng.choice(INSERTIONS)]) + document[end:]
        )
        return mutate(mutated) if rng.random() < 0.4 else mutated

    return [mutate(text) for _ in range(NUM_DOCUMENTS)] + INJECTION_PAYLOADS


def parsed(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    return generate_corrupted_json(PAYLOAD)


def test_decodes_payload_iff_it_is_a_json_object(spark, payloads):
    decoded = dict(
        collect_sorted_rows(
            decode_messages(
                make_messages_df(spark, payloads),
                ["last_contact"],
                keep=["sequence_no"],
            )
        )
    )
    objects = {
        seq_no: value
        for seq_no, value in enumerate(map(parsed, payloads))
        if isinstance(value, dict)
    }
    assert decoded.keys() == objects.keys() and 0 < len(objects) < len(payloads)
    for seq_no, value in objects.items():
        if not isinstance(last_contact := value.get("last_contact"), str):
            assert decoded[seq_no] == (
                last_contact if type(last_contact) is int else None
            )


def test_distinguishes_invalid_json_from_other_validation_errors(spark, payloads):
    for seq_no, reason in collect_sorted_rows(
        validate_messages(make_messages_df(spark, payloads)), "sequence_no", "reason"
    ):
        assert (reason in ("blank", "invalid_json")) == (
            parsed(payloads[seq_no]) is INVALID
        ), payloads[seq_no]


def test_payload_profile_counts_every_top_level_field(spark, payloads):
    objects = [value for value in map(parsed, payloads) if isinstance(value, dict)]
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "object"))
        for obj in objects
        for name, value in obj.items()
    )
    profile = collect_sorted_rows(
        profile_payload_fields(make_messages_df(spark, payloads)),
        "field_name",
        "json_type",
        "messages",
    )
    assert {row[:2]: row[2] for row in profile} == expected


@pytest.mark.parametrize("other", ["1", '"1"'])
def test_casts_only_finite_decimal_numbers_regardless_of_other_fields(spark, other):
    cases = {
        '"NaN\\t"': None,
        '"1d\\n"': None,
        '"0x1p3"': None,
        '"2\\n"': None,
        "1e999": None,
        '"-1e999"': None,
    }
    cases |= {"1e308": 1e308, '"-.5E1"': -5.0}
    payloads = [
        f'{{"icao24":"a","velocity":{literal},"category":{other}}}' for literal in cases
    ]
    rows = collect_sorted_rows(
        validate_messages(make_messages_df(spark, payloads)),
        "sequence_no",
        "velocity",
        "bad_fields",
    )
    assert [row[1:] for row in sorted(rows)] == [
        (value, None if value else "velocity") for value in cases.values()
    ]


def test_duplicate_key_counts_once_and_decodes_to_last_value(spark):
    messages_df = make_messages_df(
        spark, ['{"icao24":"a","x":{"y":1,"y":2},"icao24":"b"}']
    )
    assert collect_sorted_rows(
        profile_payload_fields(messages_df), "field_name", "messages"
    ) == [("icao24", 1), ("x", 1)]
    assert collect_sorted_rows(decode_messages(messages_df), "icao24") == [("b",)]


def test_extracts_state_vectors_from_any_parseable_snapshot(spark):
    bodies = [
        *generate_corrupted_json(BODY),
        '{"states":[[1],{"a":1,"a":2},[{"b":1,"b":2}]]}',
    ]
    snapshots_df = make_df(
        spark, SNAPSHOTS, (make_fetch_row(i, body) for i, body in enumerate(bodies))
    )
    for snapshot_id, _, time, vector_count, *_ in collect_sorted_rows(
        snapshot_sizes(parse_snapshots(snapshots_df))
    ):
        expected = (None, None)
        if isinstance(document := parsed(bodies[snapshot_id]), dict):
            raw_time, states = document.get("time", 1000 + snapshot_id), document.get(
                "states"
            )
            array_count = (
                sum(isinstance(item, list) for item in states)
                if isinstance(states, list)
                else 0
            )
            expected = (raw_time if type(raw_time) is int else None, array_count)
        assert (time, vector_count) == expected, bodies[snapshot_id]
