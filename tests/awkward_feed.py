"""Generate a small test dataset made up mostly of edge cases.

All data is synthetic, including the corrupt payloads and response bodies. Gaps, delays and readings use
boundary values at and around every threshold, flights cross midnight, the date line and the pole, and one
skewed ICAO address accounts for a third of all states.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightloom.functions.clock import DAY, HOUR
from flightloom.schemas import STATE
from flightloom.sources.inputs import INPUT_SCHEMAS, input_path
from tests.support import MIDNIGHT, arrival_fields, utc

ADDRESSES = ["000000"] * 4 + [
    "abc123",
    "ABC123",
    "abc123 ",
    "",
    "4d4ce4",
    "00ff01",
    "e1e1e1",
    "abc12\n",
]
CALLSIGNS = [
    "TST1",
    "TST1",
    "TST1",
    "tst1  ",
    "",
    "  ",
    'Q",\\1',
    "A\r\nB",
    "\rC",
    "\\N",
    "NULL",
    "#1",
    "ß" * 3000,
]
COUNTRIES = [
    "Testland",
    "testland",
    "",
    "Îles d'Elthandia",
    "Isles, The",
    "Страна",
    "\U0001f6e9",
    "Ａ",
    *"ABCDEF",
]
COORDINATES = [
    (50.0, 10.0),
    (50.01, 10.01),
    (-0.01, 179.99),
    (0.0, -180.0),
    (0.004, 180.0),
    (89.99, 40.0),
    (-33.5, -70.5),
]
GAPS = [
    0,
    1,
    9,
    10,
    11,
    *[60, 120] * 8,
    180,
    181,
    300,
    301,
    600,
    601,
    1200,
    1201,
    1800,
    1801,
    7200,
]
DELAYS = [0, 1, *[5] * 10, 300, 599, 600, 600, 601, -1, DAY + 5]
START_TIMES = [
    MIDNIGHT + day * DAY + hour * HOUR
    for day, hour in ((-5, 5), (-4, 11), (-1, 23), (0, 23), (2, 23))
]

BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"[]",
    b"null",
    b"7",
    b"not json",
    b"{}",
    b'{"test": "connection"}',
    b'{"test": "connection", "icao24": "abc123"}',
    b'{"icao24": "abc123", "velocity": 999',
    b'{"icao24": "abc123"} and more',
    b'[{"icao24": "abc123"}]',
    b"{'icao24': 'abc123'}",
    b'{"icao24": "\xff\xfe"}',
    b'{"ICAO24": "abc123", "inner": {"icao24": "abc123"}}',
]
INVALID_FIELD_VALUES = [
    {"icao24": 28964},
    {"last_contact": 1709683200.5},
    {"latitude": "12.5"},
    {"on_ground": "no"},
    {"velocity": 400},
    {"sensors": [1, "x"]},
    {"category": [1]},
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    '{"time": 1}',
    '{"states": null}',
    '{"states": []}',
    '{"states": {"a": 1}}',
]
BAD_ELEMENTS = [
    None,
    [],
    7,
    "text",
    '["abc123"]',
    {"icao24": "abc123"},
    [None],
    ["abc123", " X Y \t"],
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            input_path(folder, name),
        )
    return str(folder)


def write_edge_case_feed(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = [event for _ in range(90) for event in _generate_flight(rng)]
    states = events + rng.choices(events, k=100) + [events[3]] * 50
    rng.shuffle(states)
    return write_tables(
        folder,
        flight_states=states,
        flight_messages=_generate_messages(rng, states),
        api_snapshots=[_generate_snapshot(rng, index, events) for index in range(80)],
        staged_flights=[
            _generate_delivery_line(rng, line_id, events[:150])
            for line_id in range(300)
        ],
        anomaly_reviews=[
            _generate_review(rng, review_id, events) for review_id in range(600)
        ],
        batch_runs=[_generate_run(rng, run_id, events) for run_id in range(60)],
    )


def _generate_flight(rng: random.Random) -> list[dict]:
    choice = rng.choice
    address = choice(ADDRESSES)
    callsign = choice(CALLSIGNS)
    country = choice(COUNTRIES)
    (latitude, longitude), contact_time = choice(COORDINATES), choice(
        START_TIMES
    ) + choice([0, 1800, 3000])
    on_ground = True
    heading = 0.0
    turn = choice([0, 19, 20, 90, -100, 180])
    altitude = 1000.0
    events = []
    for _ in range(rng.randrange(1, 40)):
        contact_time += choice(GAPS)
        on_ground ^= rng.random() < (0.3 if on_ground else 0.08)
        max_step_deg = 0.008 if on_ground else choice([0.01, 0.01, 0.05, 2.0])
        latitude = min(latitude + rng.uniform(-max_step_deg, max_step_deg), 90.0)
        longitude = (
            longitude + rng.uniform(-max_step_deg, max_step_deg) + 180
        ) % 360 - 180
        heading = (heading + turn + rng.random()) % 360
        altitude = choice(
            [altitude] * 8
            + [999.9, 1000.0, 1299.9, 1300.0, 15000.0, 15000.1, -500.0, -501.0, 40000.0]
        )
        fields = {
            "icao24": address,
            "callsign": callsign,
            "origin_country": country,
            "time_position": contact_time - choice([0, 0, 0, 1]),
            "last_contact": choice([contact_time] * 50 + [0, contact_time + 3 * DAY]),
            "longitude": choice([longitude] * 30 + [180.0, -180.0, 0.0, 180.1]),
            "latitude": choice([latitude] * 40 + [-90.0, 90.1]),
            "baro_altitude": altitude,
            "on_ground": on_ground,
            "velocity": choice([rng.uniform(0, 300)] * 5 + [340.0, 340.1, -1.0, 1e-7]),
            "true_track": choice([heading] * 30 + [360.0, 361.0]),
            "vertical_rate": choice(
                [0.0, 0.0, 0.0, 2.5, -2.5, 2.6, -2.6, 9.0, -7.0, 30.0, -30.1]
            ),
            "sensors": choice(
                [None, [], [None], [1], [1, 1], [1, None], [2, 1, 3], list(range(200))]
            ),
            "geo_altitude": altitude + rng.uniform(0, 50),
            "squawk": choice(["0020"] * 6 + ["7500", "7600", "7700", "7700 ", "0080"]),
            "spi": False,
            "position_source": choice([0, 0, 3, 4]),
        }
        null_rate = choice([0.02] * 30 + [1])
        masked_fields = {
            name: None if rng.random() < null_rate else value
            for name, value in fields.items()
        }
        events.append(
            {
                "event_id": f"{rng.getrandbits(64):016x}",
                **masked_fields,
                **arrival_fields(contact_time + choice(DELAYS)),
            }
        )
    return events


def _generate_messages(rng: random.Random, states: list[dict]) -> list[dict]:
    offsets, messages = [2**32 - 50, 0, 10**15], []
    for message_id, event in enumerate(states):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 100_000])
        fields = {name: event[name] for name in STATE.names if rng.random() > 0.01}
        if rng.random() < 0.05:
            fields |= rng.choice(INVALID_FIELD_VALUES)
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        messages.append(
            {
                "message_id": message_id,
                "topic_partition": partition,
                "msg_offset": offsets[partition],
                "broker_time": utc(
                    event["ingestion_timestamp"] + rng.choice([0, 0, 0.5, 0.999])
                ),
                "payload": rng.choice(BAD_PAYLOADS) if rng.random() < 0.06 else payload,
            }
        )
    return messages


def _generate_snapshot(rng: random.Random, index: int, events: list[dict]) -> dict:
    elements = []
    for event in rng.choices(events[:400:20], k=rng.randrange(1, 12)):
        values = [rng.choice([event[name]] * 40 + ["n/a"]) for name in STATE.names]
        elements.append([*values, "extra"][: rng.choice([17] * 6 + [1, 9, 18])])
    if rng.random() < 0.4:
        elements.insert(1, rng.choice(BAD_ELEMENTS))
    body = json.dumps({"time": 1, "states": elements})
    return {
        "snapshot_id": 1000 - index,
        "poller_id": rng.choice([2**33, 2**33, 5]),
        "fetched_at": utc(
            rng.choice(START_TIMES) + rng.choice([0, 120, 240, 3599.999, 3600])
        ),
        "http_status": rng.choice([200] * 8 + [304, 399, 400, None]),
        "body": rng.choice([body] * 30 + [body[:-1], body + "]", *BAD_BODIES]),
    }


def _generate_delivery_line(
    rng: random.Random, line_id: int, events: list[dict]
) -> dict:
    overrides = [
        {},
        {},
        {"callsign": None},
        {"velocity": 1.5, "origin_country": "Newland"},
        {"icao24": None},
    ]
    overrides += [
        {"event_id": None},
        {"event_id": f"new{line_id % 20}"},
        arrival_fields(MIDNIGHT - 2 * DAY),
    ]
    line = rng.choice(events) | rng.choice(overrides)
    return line | {
        "line_id": line_id,
        "ingestion_date": date.fromisoformat(line["ingestion_date"]),
    }


def _generate_review(rng: random.Random, review_id: int, events: list[dict]) -> dict:
    event = rng.choice(events[::3])
    return {
        "review_id": review_id,
        "event_id": rng.choice([event["event_id"]] * 9 + ["unknown"]),
        "reviewed_at": utc(MIDNIGHT + rng.randrange(3) * DAY),
        "is_fault": rng.choice([event["baro_altitude"] == 40000] * 8 + [True, None]),
    }


def _generate_run(rng: random.Random, run_id: int, events: list[dict]) -> dict:
    ingestion_time = rng.choice(events)["ingestion_timestamp"]
    start = ingestion_time + rng.choice([0, 0, -0.001, DAY, 2 * DAY, 9 * DAY, -9 * DAY])
    day = utc(ingestion_time - rng.choice([0, 0, 0, DAY])).date()
    return {
        "run_id": run_id,
        "processing_date": day,
        "started_at": utc(start),
        "run_type": "manual",
    }
