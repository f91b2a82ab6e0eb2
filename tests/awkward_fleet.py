"""Synthetic edge-case data for a small device fleet. The malformed messages are synthetic too.

Timestamps fall on a coarse grid, so ties and exact boundaries are common. Values are sampled from
short lists around the jobs' thresholds. One hot key holds at least a third of the rows, every
nullable column contains some nulls, and the dates span a month boundary and the start of DST.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.builders import (
    envelope,
    make_feed_message,
    logged,
    make_message,
    make_reading,
)

START_TIME = datetime(2024, 3, 30, 20, tzinfo=UTC)
METERS = ["001", "001", "001", "01", "002", "", None]
ROOMS = ["hall", "hall", "hall", "Hall", "salle d'été/1", "garden", "roof", "unlisted"]
TOPICS = [
    *[f"zigbee2mqtt/temp_{room}.json" for room in ROOMS],
    *["zigbee2mqtt/linky"] * 8,
    "zigbee2mqtt/linky_garage.json",
    "zigbee2mqtt/temp_no_dot",
    "zigbee2mqtt/Temp_hall.json",
    "zigbee2mqtt/bridge/state",
    "",
]
DEVICE_TIMESTAMPS = [
    "1711836000000",
    "0",
    " 1",
    "2024-03-31T04:00:00.25+02:00",
    "2024-02-30T00:00:00Z",
    "2024-03-31 04:00:00Z",
    "12\n",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[{}]",
    "{'a':1}",
    '{"a":',
    "{} {}",
    "{}x",
    "5",
]
MISTYPED_FIELDS = [
    {"linkquality": "full", "apparentPower": "n/a"},
    {"linkquality": True, "powerConsumedWh": [1]},
    {"device": "unknown", "currentSummDeliveredWh": 2**63},
    {"device": {"model": {"name": "x"}}},
    {"battery": 2**31, "rms_current": 2**31},
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "telemetry": list(_generate_telemetry(rng)),
        "meter_readings": list(_generate_meter_readings(rng)),
        "temperature_log": list(_generate_temperature_log(rng)),
        "meter_feed": _feed(rng, METERS),
        "temperature_feed": _feed(rng, [*ROOMS, None]),
        "power_feed": _feed(rng, METERS),
        "power_log": [
            {
                "observed_at": ts,
                "series_key": rng.choice(METERS[:-1]),
                "current_summ_delivered": rng.choice([5, 6]),
                "power_consumed": rng.choice([0, 1]),
                "apparent_power": rng.choice([1.5, 2.0]),
            }
            for _, ts in _generate_arrivals(rng, 200)
        ],
        "rooms": [
            {"room": room, "meter_serial_number": meter, "outdoor": outdoor}
            for room, meter, outdoor in [
                ("hall", "001", False),
                ("Hall", "001", None),
                ("salle d'été/1", None, False),
                ("garden", "001", True),
                ("roof", "001", True),
                ("silent", "002", True),
            ]
        ],
        "tariff_prices": [
            {
                "price_id": price_id,
                "tariff": rng.choice(["BASE", "PEAK", "unknown"]),
                "valid_from": START_TIME + timedelta(hours=rng.choice([2, 12, 30])),
                "price_per_kwh": Decimal(rng.randrange(1, 10**8)).scaleb(-4),
            }
            for price_id in range(12)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_arrivals(
    rng: random.Random, count: int
) -> Iterator[tuple[int, datetime]]:
    seq, minutes = -50, 0
    for _ in range(count):
        seq += rng.choice([1, 1, 7, 10**9])
        minutes += rng.choices([0, 5, 10, 30, 120], [50, 35, 10, 4, 1])[0]
        skew_minutes = rng.choices([0, -5, -10, -70, 20], [80, 8, 6, 4, 2])[0]
        jitter_ms = rng.choices([0, -1, 1], [80, 10, 10])[0]
        yield seq, START_TIME + timedelta(
            minutes=minutes + skew_minutes, milliseconds=jitter_ms
        )


def _random_body(rng: random.Random) -> dict | str | None:
    """Generate a message body usable on any route, since each ignores the others' fields."""
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_JSON)
    choices = {
        "battery": [87, 87.9, "-3.5", None],
        "humidity": [0, 45.5, "70"],
        "temperature": [-40, 21.25, 80, 327.67],
        "linkquality": [0, 120, "7"],
        "last_seen": [1711836000123, "2024-03-31T01:00:00.5+01:00", None],
        "meter_serial_number": [*METERS, 2],
        "current_summ_delivered": [1, 1, 1.0001, 0.5005, -0.0625, "NaN", None],
        "apparent_power": [0, 100, 250.5, None],
        "update_available": [True, "false", '{"a": 1}'],
        "update": [None, {}, {"state": "idle", "installed_version": 3}],
        "device": [
            None,
            {},
            {"ieeeAddr": rng.choice(["", *"abcdefgh"]), "zclVersion": 3.7},
        ],
        "currentSummDeliveredWh": [5, "6", 2**53 + 1],
        "powerConsumedWh": [0, 1.9],
        "apparentPower": [1.5, 2],
        "Battery": [[1], False],
    }
    body = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.85
    }
    return body | (rng.choice(MISTYPED_FIELDS) if rng.random() < 0.05 else {})


def _generate_telemetry(rng: random.Random) -> Iterator[dict]:
    previous_row = None
    for seq, ts in _generate_arrivals(rng, 500):
        row = make_message(seq, ts, rng.choice(TOPICS), _random_body(rng))
        if rng.random() < 0.05:
            malformed = rng.choice(
                [*MALFORMED_JSON, envelope(7), envelope({}), json.dumps({})]
            )
            row[rng.choice(["msg_key", "msg_value"])] = malformed
        if previous_row and rng.random() < 0.1:
            row = previous_row | {"seq": seq}
        previous_row = row
        yield row


def _feed(rng: random.Random, keys: list[str | None]) -> list[dict]:
    arrivals = _generate_arrivals(rng, 300)
    return [
        make_feed_message(seq, ts, rng.choice(keys), _random_body(rng))
        for seq, ts in arrivals
    ]


def _generate_meter_readings(rng: random.Random) -> Iterator[dict]:
    wh_by_meter = dict.fromkeys(METERS, 5_000_000)
    deltas_wh = [0, 0, 7, 30, -2, 100_000, 100_001, -100_000, -100_001]
    for seq, ts in _generate_arrivals(rng, 900):
        meter = rng.choice(METERS)
        wh_by_meter[meter] += rng.choices(deltas_wh, [20, 20, 20, 20, 5, 1, 1, 1, 1])[0]
        kwh = wh_by_meter[meter] / 1000
        edge_case_kwh = [
            None,
            0.0,
            -0.0,
            -0.0625,
            float("nan"),
            kwh + 500,
            kwh + 0.0001,
        ]
        firmware = {
            "installed_version": rng.choices([1.0, 2.0, None], [8, 1, 1])[0],
            "state": rng.choices(["idle", None], [9, 1])[0],
        }
        yield make_reading(
            seq,
            ts,
            rng.choice(edge_case_kwh) if rng.random() < 0.15 else kwh,
            rng.choice([None, 0.0, 100.0, 100.0, 250.5, 3000.0]),
            meter,
            rms_current=rng.choice([None, 29, 30, 31, 40]),
            available_power=rng.choices([30.0, 0.0, None], [8, 1, 1])[0],
            current_tarif=rng.choice(["BASE", "PEAK", "peak", "PEAK ", None]),
            linkquality=rng.choice([None, 10.0, 200.0]),
            last_seen=rng.choice(DEVICE_TIMESTAMPS),
            update_info=firmware if rng.random() < 0.9 else None,
        )


def _generate_temperature_log(rng: random.Random) -> Iterator[dict]:
    state_by_room = {
        room: logged(START_TIME, 10.0, room, humidity=70.0) for room in ROOMS
    }
    for i, (_, ts) in enumerate(_generate_arrivals(rng, 1200)):
        row = state_by_room[rng.choice(ROOMS)]
        if i // 150 % 2:
            row["temperature"] += rng.choice(
                [-2.0, -1.99, -0.5, -0.49, 0.01, 0.49, 0.5, 2.0, 2.0]
            )
            row["humidity"] = rng.choice([69.9, 70.0, 85.0])
            row["battery"] = (
                row["battery"] + rng.choices([-1, 19, 20], [30, 1, 1])[0]
            ) % 101
        glitch = rng.choices(
            [{}, {"humidity": 0.0}, {"temperature": 327.67}], [92, 4, 4]
        )[0]
        yield from [row | glitch | {"observed_at": ts}] * rng.choices([1, 2], [9, 1])[0]
