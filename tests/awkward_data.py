"""A small dataset of edge cases: thresholds, chunk boundaries, coordinate wraparound, ties and invalid values.

All rows, including the corrupted payloads and bodies, are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    INF,
    NAN,
    TABLE_SCHEMAS,
    make_arrow_table,
    at,
    make_fetch_row,
    message,
    vector,
)

HOT_ADDRESS = "000000"
ADDRESSES = [
    HOT_ADDRESS,
    "71aa01",
    "71AA01",
    "71aa02",
    "e0e0e3",
    "abcdef",
    "~é",
    "",
    None,
]
CALLSIGNS = [
    "KAL1    ",
    "kal1",
    "\tAAR2\N{NO-BREAK SPACE}",
    "ÉW1 ESE",
    "        ",
    "",
    None,
    "LONG" * 30 + "TAIL",
]
COUNTRIES = [
    "Dravonne",
    "Ixmara/Tolu",
    "Ulmeria, Federation of",
    "누리벨",
    "a=b%20",
    "007",
    "",
    None,
]
SQUAWKS = ["7700", "7700", "7500", "7600", "2000", "0123", "7700 ", "78A9", "", None]
ON_GROUND_VALUES = [True, False, False, None]
SENSORS = [
    None,
    None,
    "[1,2]",
    "[2]",
    "[2, 2,null]",
    "[]",
    "[1.5]",
    '["1"]',
    "[3,",
    "[4] x",
    f"[{2**63}]",
    "",
]
MEASUREMENTS = [
    2.675,
    0.125,
    0.25,
    -0.25,
    1.45,
    -2.5,
    -0.04,
    -0.001,
    -0.0,
    1.0,
    -1.0,
    100.499,
    NAN,
    INF,
    -INF,
    None,
]
POSITIONS = [
    (37.0, 127.0),
    (36.0, 126.0),
    (38.0, 128.5),
    (37.03125, 127.5),
    (0.0, 0.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
]
POSITIONS += [(-17.0, 180.0), (89.99, 10.0), (89.99, -170.0), (85.05, -180.0)]
INVALID_POSITIONS = [
    (None, None),
    (None, 127.0),
    (NAN, 127.0),
    (37.0, NAN),
    (91.0, 127.0),
    (37.0, -181.0),
    (INF, 0.0),
]
GAPS = [
    0,
    0,
    1,
    9,
    10,
    11,
    29,
    30,
    60,
    60,
    60,
    119,
    120,
    121,
    299,
    300,
    301,
    599,
    600,
    601,
    899,
    900,
    901,
]
LONG_GAPS = [21599, 21600, 21601, 200_000]

BOUNDING_BOXES = [
    (36.0, 126.0, 38.0, 128.5),
    (36.0, 126.0, 38.0, 128.5),
    (37.0, 127.0, 37.0, 127.0),
    (0.0, 0.0, 52.0, 6.0),
    (-20.0, 179.0, -10.0, 180.0),
    (-20.0, 179.0, -10.0, -179.0),
    (-1000.0, -1000.0, 1000.0, 1000.0),
    (-INF, 100.0, INF, INF),
    (36.0, None, 38.0, 128.5),
    (40.0, None, 30.0, NAN),
    (0.0, 0.0, NAN, 130.0),
    (89.0, -180.0, 90.0, 180.0),
    (-80.0, 10.0, -79.0, 11.0),
]
MALFORMED_PAYLOADS = [
    "",
    "  ",
    "\N{IDEOGRAPHIC SPACE}",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"icao24":"a"}]',
    "{}",
    "ping",
]
MALFORMED_PAYLOADS += [
    '{"icao24":"a"',
    '{"icao24":"a"} x',
    '{"icao24":"a"}{"icao24":"b"}',
    "{'icao24':'a'}",
    "{},{}",
]
MISTYPED_VALUES = {
    "time_position": ["12", 1.5, "soon", True, 10**20],
    "last_contact": ["-7", [1]],
    "latitude": ["36.5", "north", "", 37, "1d"],
    "on_ground": ["true", "false", "yes", 1],
    "category": [99999999999, "4"],
    "icao24": [123456, {"a": [1, 2]}],
}


def _generate_track(
    rng: random.Random, address: str | None, num_reports: int
) -> list[dict]:
    """Generate reports that start just before the Unix epoch, so timestamps cross zero and chunk boundaries."""
    time = rng.choice([-1200, -610, -30])
    position = rng.choice(POSITIONS)
    heading = 0
    state_choices = {
        "callsign": CALLSIGNS,
        "origin_country": COUNTRIES,
        "squawk": SQUAWKS,
        "on_ground": ON_GROUND_VALUES,
    }
    state = {name: rng.choice(values) for name, values in state_choices.items()}
    rows = []
    for _ in range(num_reports):
        time += (
            rng.choice(LONG_GAPS)
            if rng.random() < 0.04
            else rng.choice(GAPS[:11] if rng.random() < 0.6 else GAPS)
        )
        if rng.random() < 0.03:
            time += 21600 - time % 21600 - rng.choice([1, 60, 120, 300])
        if rng.random() < 0.25:
            position = rng.choice(POSITIONS)
        state |= {
            name: rng.choice(values)
            for name, values in state_choices.items()
            if rng.random() < 0.2
        }
        heading = (heading + rng.choice([90, 90, 179, 180, 45])) % 360
        lat, lon = rng.choice(INVALID_POSITIONS) if rng.random() < 0.1 else position
        rows.append(
            {
                **state,
                "icao24": address,
                "time_position": rng.choice([time] * 9 + [None]),
                "last_contact": rng.choice([time] * 8 + [time + 61, time - 1, None]),
                "latitude": lat,
                "longitude": lon,
                "baro_altitude": rng.choice(
                    [900.0, 1199.99, 1200.0, 1500.0] * 4 + MEASUREMENTS
                ),
                "geo_altitude": rng.choice(MEASUREMENTS),
                "velocity": rng.choice(MEASUREMENTS),
                "true_track": rng.choice(
                    [heading + 0.5] * 20 + [359.6, 360.0, 361.0, NAN, None]
                ),
                "vertical_rate": rng.choice(MEASUREMENTS),
                "sensors": rng.choice(SENSORS),
                "spi": rng.choice([False, None]),
                "position_source": rng.choice([0, 3, None]),
                "category": rng.choice([0, 2, 4, None]),
                "ingest_ts": at(
                    time + rng.choice([0, 0.001, 30, 60.999, 61, 5000, -2])
                ),
            }
        )
    return rows


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [
        row
        for address in ADDRESSES
        for row in _generate_track(rng, address, 400 if address == HOT_ADDRESS else 90)
    ]
    rows += [row for i in range(40) for row in _generate_track(rng, f"{i:06x}", 3)]
    rows += [
        {"ingest_ts": at(5)},
        {
            "icao24": "untimed",
            "latitude": 37.0,
            "longitude": 127.0,
            "ingest_ts": at(-90000),
        },
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _to_noisy_payload(rng: random.Random, row: dict) -> dict:
    payload = {
        name: value
        for name, value in row.items()
        if name != "ingest_ts" and value not in (NAN, INF, -INF)
    }
    if payload.get("sensors") == "[1,2]":
        payload["sensors"] = [1, 2]
    return payload | {
        name: rng.choice(values)
        for name, values in MISTYPED_VALUES.items()
        if rng.random() < 0.04
    }


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    reports = sorted(rng.sample(history, 400), key=lambda row: row["ingest_ts"])
    payloads = [_to_noisy_payload(rng, row) for row in reports]
    edge_cases = [
        *MALFORMED_PAYLOADS,
        '{"Callsign":"x\\":","debug":{"icao24":"f"},"k\\"":"[1]"}',
        ' {"icao24" : "a"}\n',
    ]
    for payload in edge_cases + rng.choices(payloads + edge_cases, k=80):
        payloads.insert(rng.randrange(len(payloads)), payload)
    return [
        message(
            i * 10**9 - 5,
            payload,
            publish_id=rng.choice([1, 1, 2, 3, 4]),
            arrived_at=at(3400 + i * 0.75),
        )
        for i, payload in enumerate(payloads)
    ]


def _receipts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "publish_id": publish_id,
            "batch_no": batch_no,
            "request_time": rng.choice([None, 7]),
            "sent_at": at(3300 + rng.randrange(40) * 12.5),
            "batch_size": rng.choice([1, 3, 500]),
            "failed_count": rng.choice([None, 0, 1, 4]),
        }
        for publish_id in (1, 2, 3, 9)
        for batch_no in rng.sample([0, 1, 2, 3, 5, 16383, 16384, 16385, 10**12], 7)
    ]
    return rows + rng.choices(rows, k=6)


def _generate_snapshots(rng: random.Random, history: list[dict]) -> list[dict]:
    def sample_states(count: int) -> list:
        padded_vectors = (
            vector(_to_noisy_payload(rng, row)) + [0]
            for row in rng.sample(history, count)
        )
        return [
            fields[: rng.choice([0, 5, 17, 18, 18, 18, 19])]
            for fields in padded_vectors
        ]

    bodies = [
        {"time": 100 + i, "states": sample_states(rng.choice([1, 8, 30]))}
        for i in range(14)
    ]
    bodies += [
        {"time": 5, "states": sample_states(300)},
        {"states": sample_states(9)},
        {"time": None, "states": sample_states(9)},
    ]
    bodies += [
        {"time": 1.5, "states": [5, None, "[1]", {"a": 1}, *sample_states(9)]},
        json.dumps(bodies[0], indent=2),
    ]
    bodies += [
        {"time": 1, "states": value} for value in (None, [], 5, "[[1]]", {"a": [1]})
    ] + [None, *MALFORMED_PAYLOADS]
    rng.shuffle(bodies)
    bodies += [{"time": 9, "states": sample_states(4)}] * 6
    rows = [
        make_fetch_row(
            i, body, feed_id=rng.choice([1, 1, 2]), fetched_at=at(i // 2 * 100.5 - 150)
        )
        for i, body in enumerate(bodies)
    ]
    return rows + [
        make_fetch_row(900, bodies[-1], http_status=503),
        make_fetch_row(901, bodies[-1], http_status=None),
    ]


def _generate_requests(rng: random.Random, history: list[dict]) -> list[dict]:
    search_texts = [
        None,
        "",
        " ",
        "E",
        "kal",
        "KAL1 ",
        "71AA",
        "0",
        "00000",
        "é",
        "%",
        ".*",
    ]
    search_texts += ["glonglongl", "longlongtail", "x" * 200]
    return [
        {
            "request_id": request_id,
            "requested_at": row["ingest_ts"],
            "search_text": rng.choice(search_texts),
            "hide_ground": rng.choice([None, True, False]),
            "selected_icao24": rng.choice(
                [row.get("icao24"), rng.choice(ADDRESSES), "untimed", "unknown"]
            ),
        }
        for request_id, row in enumerate(rng.choices(history, k=120))
    ]


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _generate_history(rng)
    return {
        "state_history": history,
        "state_messages": _generate_messages(rng, history),
        "state_snapshots": _generate_snapshots(rng, history),
        "send_receipts": _receipts(rng),
        "viewer_requests": _generate_requests(rng, history),
        "watch_boxes": [
            {
                "box_id": box_id,
                **dict(zip(("lamin", "lomin", "lamax", "lomax"), bounds)),
            }
            for box_id, bounds in enumerate(BOUNDING_BOXES)
        ],
    }
