"""Test each report's boundary conditions and tie-breaking against hand-calculated results."""

from datetime import date
from decimal import Decimal
from math import nan

import pytest

from tests.builders import (
    KITCHEN_TOPIC,
    WINDOW_BOUNDARY_READINGS,
    at,
    envelope,
    logged,
    make_reading,
    collect_sorted_rows,
)
from wattloom import jobs

METER_ID = "001"
JUST_BEFORE_10 = at(10, milliseconds=-1)
JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))
GARDEN = {"room": "garden", "meter_serial_number": METER_ID, "outdoor": True}


@pytest.fixture
def report(spark, tables):
    """Return a function that runs a job on the given rows and rounds floats to nine decimals."""

    def run_job(job_name, **rows_by_table):
        result_rows = collect_sorted_rows(
            getattr(jobs, job_name)(spark, tables(**rows_by_table))
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in result_rows
        ]

    return run_job


def make_ordered_readings(*rows):
    """Build readings in arrival order from (timestamp[, kWh[, VA[, meter]]]) tuples."""
    return [make_reading(seq, *row) for seq, row in enumerate(rows, start=1)]


def test_topic_routing_census(report):
    messages = [
        (at(5), envelope(KITCHEN_TOPIC), "é"),
        (at(1), '{"payload":"zigbee2mqtt\\/temp_kitchen.json"}', None),
        (at(2), envelope("zigbee2mqtt/temperature"), "abc"),
        (at(3), envelope("zigbee2mqtt/linky2"), ""),
        (at(4), envelope("Zigbee2mqtt/linky"), "x"),
        (at(9), "{}", "no topic"),
    ]
    telemetry = [
        {"seq": seq, "ts": ts, "msg_key": key, "msg_value": value}
        for seq, (ts, key, value) in enumerate(messages)
    ]
    assert report("topic_routing_census", telemetry=telemetry) == [
        ("Zigbee2mqtt/linky", "unrouted", None, 1, 1, at(4), at(4)),
        ("zigbee2mqtt/linky2", "meter", "linky", 1, 0, at(3), at(3)),
        (KITCHEN_TOPIC, "temperature", "kitchen", 2, 2, at(1), at(5)),
        ("zigbee2mqtt/temperature", "temperature", None, 1, 3, at(2), at(2)),
    ]


def test_window_samples(report):
    assert report("window_samples", meter_readings=WINDOW_BOUNDARY_READINGS[::-1]) == [
        (
            METER_ID,
            at(0),
            [100000, 100020, 100050, 100010],
            [400, 600, 800, 200],
            50,
            500,
        ),
        (METER_ID, at(10), [100060], [1000], 0, 1000),
        (METER_ID, at(30), [100200, 0], [300, 500], 100200, 400),
        (METER_ID, at(40), [100300], [700], 0, 700),
    ]


def test_window_running_updates(report):
    assert report(
        "window_running_updates", meter_readings=WINDOW_BOUNDARY_READINGS
    ) == [
        (0, METER_ID, at(0), 1, at(0), 100000, 0, 400),
        (1, METER_ID, at(0), 2, at(4), 100020, 20, 500),
        (2, METER_ID, at(0), 3, JUST_BEFORE_10, 100050, 50, 600),
        (3, METER_ID, at(0), 4, JUST_BEFORE_10, 100050, 50, 500),
        (4, METER_ID, at(10), 1, at(10), 100060, 0, 1000),
        (6, METER_ID, at(30), 1, at(31), 100200, 0, 300),
        (7, METER_ID, at(30), 2, at(32), 100200, 100200, 400),
        (8, METER_ID, at(40), 1, at(40), 100300, 0, 700),
    ]


def test_late_readings(report):
    extra_readings = [
        make_reading(9, at(5)),
        make_reading(10, at(0), meter="002"),
        make_reading(11, at(0), meter=None),
    ]
    assert report(
        "late_readings", meter_readings=WINDOW_BOUNDARY_READINGS + extra_readings
    ) == [
        (5, METER_ID, at(5), at(10), at(10), 0),
        (9, METER_ID, at(5), at(10), at(40), 1_800_000),
    ]


def test_open_windows(report):
    readings = make_ordered_readings(
        (at(12), 2.0, None),
        (at(19), 1.0, 300.0),
        (at(3), 9.0),
        (at(25), 5.0, 50.0, "002"),
        (at(99), 1.0, 1.0, None),
    )
    assert report("open_windows", meter_readings=readings) == [
        (METER_ID, at(10), 2, at(19), 2000, 1000, 150, 300_000),
        ("002", at(20), 1, at(25), 5000, 0, 50, 0),
    ]


def test_power_after_dedup(report):
    """The fourth reading is a duplicate and does not close the window, so the fifth is not late."""
    readings = make_ordered_readings(
        (at(0), 1.0, 100.0),
        (at(1), 1.0, 900.0),
        (at(2), 2.0, 200.0),
        (at(11), 2.0),
        (at(3), 1.0, 600.0),
        (at(12), nan, 50.0),
        (at(13), nan),
        (at(20), 3.0),
    )
    assert report("power_after_dedup", meter_readings=readings) == [
        (METER_ID, at(0), 3, at(3), 2000, 1000, 300),
        (METER_ID, at(10), 1, at(12), 0, 0, 50),
    ]


def test_grace_period_tradeoff(report):
    readings = make_ordered_readings(*[(at(minute),) for minute in (0, 15, 1, 90, 25)])
    assert report("grace_period_tradeoff", meter_readings=readings) == [
        (0, 5, 2, 4, 2, 1),
        (1, 5, 2, 4, 2, 1),
        (5, 5, 2, 4, 2, 1),
        (10, 5, 1, 4, 1, 1),
        (60, 5, 1, 4, 1, 1),
        (1440, 5, 0, 4, 0, 0),
    ]


def test_last_seen_lag(report):
    last_seen_values = [
        *["1704067259000", "2024-01-01T01:01:00.500+01:00"],
        *["2024-01-01T00:00:00Z", "2024-01-01T00:00:58Z"],
        *[" 1704067259000", "2024-02-30T00:00:00Z", "2024-01-01T00:00Z", None],
    ]
    readings = [
        make_reading(seq, at(1), last_seen=value)
        for seq, value in enumerate(last_seen_values)
    ]
    assert report(
        "last_seen_lag", meter_readings=[*readings, make_reading(9, at(), meter="002")]
    ) == [
        (METER_ID, 8, 4, -500, 1000, 60_000),
        ("002", 1, 0, None, None, None),
    ]


def test_energy_reconciliation(report):
    readings = make_ordered_readings(
        (at(0), 1.0),
        (at(5), 1.1),
        (at(10), 1.3),
        (at(7), 1.15),
        (at(12), 500.0),
        (at(20), 500.2),
    )
    assert report("energy_reconciliation", meter_readings=readings) == [
        (METER_ID, 498800, 500, 350, 498300)
    ]


def test_daily_energy_local(report):
    readings = make_ordered_readings(
        (at(hours=22), 1.0),
        (at(hours=23, milliseconds=-1), 1.5),
        (at(hours=23), 101.5),
        (at(hours=24), 201.501),
        (at(hours=25), 201.401),
        (at(days=90, hours=22), 201.501),
    )
    assert report("daily_energy_local", meter_readings=readings) == [
        (METER_ID, JAN_1, 500, 1, 0, 500),
        (METER_ID, JAN_2, 99_900, 2, 1, 100_400),
        (METER_ID, date(2024, 4, 1), 100, 1, 0, 100),
    ]


def test_energy_cost_by_tariff(report):
    prices = [
        {
            "price_id": n,
            "tariff": "HP",
            "valid_from": at(minute),
            "price_per_kwh": Decimal(price),
        }
        for n, (minute, price) in enumerate([(10, "0.1"), (10, "0.2"), (30, "0.5")])
    ]
    samples = [
        (0, 1.0, "HP"),
        (9, 2.0, "HP"),
        (10, 4.0, "HP"),
        (30, 3.9, "HP"),
        (31, 4.9, "hp"),
    ]
    readings = [
        make_reading(n, at(n), kwh, current_tarif=tariff)
        for n, kwh, tariff in [*samples, (32, 5.0, None)]
    ]
    assert report(
        "energy_cost_by_tariff", meter_readings=readings, tariff_prices=prices
    ) == [
        (METER_ID, JAN_1, "HP", 2900, 1000, Decimal("0.35")),
        (METER_ID, JAN_1, "hp", 1000, 1000, 0),
        (METER_ID, JAN_1, "unknown", 100, 100, 0),
    ]


def test_counter_faults(report):
    counters = [200.0, None, 400.0, 200.1, 200.0, 300.0, 400.001, 400.002, 1.0]
    readings = make_ordered_readings(
        *[(at(n), kwh) for n, kwh in enumerate(counters, start=1)], (at(2), 0.0)
    )
    assert report("counter_faults", meter_readings=readings) == [
        (2, METER_ID, at(2), "missing", 0, None),
        (3, METER_ID, at(3), "spike", 400_000, None),
        (5, METER_ID, at(5), "backstep", 200_000, 200_100),
        (7, METER_ID, at(7), "jump", 400_001, 300_000),
        (9, METER_ID, at(9), "reset", 1000, 400_002),
    ]


def test_interval_energy_interpolated(report):
    readings = make_ordered_readings(
        (at(70), 1.7), (at(20), 1.2), (at(20), 1.0), (at(40), 0.0), (at(90), 900.0)
    )
    assert report("interval_energy_interpolated", meter_readings=readings) == [
        (METER_ID, at(0), 100, 600_000),
        (METER_ID, at(30), 300, 1_800_000),
        (METER_ID, at(60), 100, 1_800_000),
    ]


def test_time_weighted_power(report):
    loads = [(50, 999.0), (105, 50.0), (50, 100.0), (55, 400.0), (56, None)]
    readings = make_ordered_readings(*[(at(minute), 1.0, va) for minute, va in loads])
    assert report("time_weighted_power", meter_readings=readings) == [
        (METER_ID, at(0), 250, 600_000),
        (METER_ID, at(60), 190, 1_500_000),
    ]


def test_fleet_load_curve(report):
    loads = [
        (0, 100.0, "10"),
        (1, 300.0, "10"),
        (2, 200.0, "9"),
        (9, 50.0, "8"),
        (10, 70.0, "8"),
    ]
    readings = make_ordered_readings(
        *[(at(minute), 1.0, va, meter) for minute, va, meter in loads]
    )
    assert report("fleet_load_curve", meter_readings=readings) == [
        (at(0), 3, 450, "10", 200),
        (at(10), 1, 70, "8", 70),
    ]


def test_peak_demand(report):
    noon_loads = enumerate([100.0, 300.0, 300.0, 200.0])
    samples = [
        (at(minute, days=day, hours=12), 1.0, va)
        for day, va in noon_loads
        for minute in (0, 5)
    ]
    assert report(
        "peak_demand",
        meter_readings=make_ordered_readings(*samples, (at(hours=18), 1.0, 9000.0)),
    ) == [
        (METER_ID, 1, at(40, days=1, hours=11), 300, 2),
        (METER_ID, 2, at(40, days=2, hours=11), 300, 2),
        (METER_ID, 3, at(40, days=3, hours=11), 200, 2),
    ]


def test_standby_load(report):
    minutes_by_meter = {
        "a": range(1, 11),
        "b": range(1, 12),
        "c": range(11),
        "d": range(10),
    }
    readings = make_ordered_readings(
        *[
            (at(n), 1.0, 10.0 * n, meter)
            for meter in minutes_by_meter
            for n in minutes_by_meter[meter]
        ]
    )
    assert report("standby_load", meter_readings=readings) == [
        ("a", JAN_1, 10, 10, 55, 0),
        ("b", JAN_1, 11, 20, 60, 0.666666667),
        ("c", JAN_1, 10, 10, 55, 0),
    ]


def test_meter_availability(report):
    readings = [
        make_reading(1, at(0), linkquality=10.0),
        make_reading(2, JUST_BEFORE_10),
        make_reading(3, at(hours=12), linkquality=30.0),
        make_reading(4, at(-10, days=3)),
    ]
    assert report("meter_availability", meter_readings=readings) == [
        (METER_ID, JAN_1, 3, 142, 71, 20),
        (METER_ID, JAN_2, 0, 144, 144, None),
        (METER_ID, JAN_3, 1, 143, 143, None),
    ]


def test_power_with_outdoor_temperature(report):
    log = [
        logged(at(0), 5.0, "yard"),
        logged(at(0), 3.0, "garden"),
        logged(at(0), 4.0, "garden"),
    ]
    log += [logged(at(1), 21.0), logged(at(2), -100.0, "garden")]
    rooms = [
        GARDEN,
        GARDEN | {"room": "yard"},
        GARDEN | {"room": "kitchen", "outdoor": False},
    ]
    early_ts = at(milliseconds=-1)
    stale_ts = at(120, milliseconds=1)
    readings = make_ordered_readings(
        (early_ts,), (at(0),), (at(120),), (stale_ts,), (at(0), 1.0, None, None)
    )
    actual = report(
        "power_with_outdoor_temperature",
        meter_readings=readings,
        temperature_log=log,
        rooms=rooms,
    )
    assert actual == [
        (1, early_ts, METER_ID, 100, None, None, None),
        (2, at(0), METER_ID, 100, "garden", at(0), 4),
        (3, at(120), METER_ID, 100, "garden", at(0), 4),
        (4, stale_ts, METER_ID, 100, None, None, None),
        (5, at(0), None, None, None, None, None),
    ]


def test_heating_signature(report):
    """The second meter has 23 hours of data, one below the required minimum."""
    log = [
        logged(at(hours=h), 20.0 - h, room)
        for h in range(24)
        for room in ("garden", "yard")
    ]
    loads = [(at(hours=h), 1.0, 300.0 + 100 * max(0, h - 5)) for h in range(24)]
    readings = make_ordered_readings(*loads, *[(*load, "002") for load in loads[1:]])
    rooms = [GARDEN, GARDEN | {"room": "yard", "meter_serial_number": "002"}]
    actual = report(
        "heating_signature", meter_readings=readings, temperature_log=log, rooms=rooms
    )
    assert actual == [(METER_ID, 24, 100, 300, 1)]


def test_room_climate_rollup(report):
    log = [logged(at(0), 10.0), logged(at(0), 10.0), logged(at(0), 10.0, voltage=1)]
    log += [logged(at(60), 40.0, humidity=80.0), logged(at(1), 0.0, humidity=0.0)]
    assert report("room_climate_rollup", temperature_log=log) == [
        ("kitchen", "day", at(0), 3, 10, 40, 20, 60, 80),
        ("kitchen", "hour", at(0), 2, 10, 10, 10, 50, 50),
        ("kitchen", "hour", at(60), 1, 40, 40, 40, 80, 80),
        ("kitchen", "month", at(0), 3, 10, 40, 20, 60, 80),
    ]


def test_temperature_resample(report):
    samples = [(5, 19.0), (10, 20.0), (10, 21.0), (150, 25.0)]
    log = [logged(at(minute), celsius) for minute, celsius in samples]
    log += [logged(at(1), room="hall"), logged(at(9), room="hall")]
    assert report("temperature_resample", temperature_log=log) == [
        *[("kitchen", at(10 + age), 21, age * 60_000) for age in range(0, 121, 10)],
        ("kitchen", at(140), None, 7_800_000),
        ("kitchen", at(150), 25, 0),
    ]


def test_temperature_deadband(report):
    log = [
        logged(at(n), celsius)
        for n, celsius in enumerate([20.004, 20.3, 20.49, 20.5, 20.01, 20])
    ]
    assert report(
        "temperature_deadband", temperature_log=[*log, logged(at(0), 5.0)]
    ) == [
        ("kitchen", at(0), 20.004, 3),
        ("kitchen", at(3), 20.5, 2),
        ("kitchen", at(5), 20, 1),
    ]


def test_damp_episodes(report):
    samples = [
        (0, 70),
        (120, 75),
        (180, 72),
        (180, 60),
        (240, 69.9),
        (300, 80),
        (421, 80),
        (540, 80),
    ]
    log = [
        logged(at(minute), room=room, humidity=humidity)
        for minute, humidity in samples
        for room in ("kitchen", "garden")
    ]
    actual = report("damp_episodes", temperature_log=log, rooms=[GARDEN])
    assert actual == [("kitchen", at(0), at(180), 3, 75)]


def test_rapid_temperature_drops(report):
    samples = [(0, 21.004), (30, 19.0), (30.5, 18.0), (40, 17.01), (41, 17.0)]
    log = [
        logged(at(m), celsius, room)
        for m, celsius in samples
        for room in ("kitchen", "garden")
    ]
    assert report("rapid_temperature_drops", temperature_log=log, rooms=[GARDEN]) == [
        ("kitchen", at(30), 19, 21.004),
        ("kitchen", at(41), 17, 19),
    ]


def test_stuck_sensors(report):
    hours_by_temp = {
        20: [0, 1, 2, 3, 6],
        327.67: [2.5],
        21: [7, 8, 9, 10, 11],
        22: [12, 13, 14, 15, 30],
    }
    log = [
        logged(at(hours=hour), celsius)
        for celsius in hours_by_temp
        for hour in hours_by_temp[celsius]
    ]
    assert report("stuck_sensors", temperature_log=log) == [
        ("kitchen", at(hours=0), at(hours=6), 5, 20, 50, False),
        ("kitchen", at(hours=12), at(hours=30), 5, 22, 50, True),
    ]


def test_temperature_outliers(report):
    temperatures = [20, 20, 20, 20, 20.1, 20.2, 20.2, 21.1, 21.11, 327.67]
    log = [logged(at(n), celsius) for n, celsius in enumerate(temperatures)]
    below_min_samples = [
        logged(at(n), celsius, "hall") for n, celsius in enumerate(temperatures[1:])
    ]
    assert report(
        "temperature_outliers",
        temperature_log=log + below_min_samples + below_min_samples,
    ) == [
        ("kitchen", at(8), 21.11, 2010, 10),
        ("kitchen", at(9), 327.67, 2010, 10),
    ]


def test_battery_depletion(report):
    levels_by_room = {
        "kitchen": [50, 40, 60, 58, 56, 0],
        "hall": [50, 69],
        "attic": [80],
    }
    log = [
        logged(at(days=day), room=room, battery=level)
        for room in levels_by_room
        for day, level in enumerate(levels_by_room[room])
    ]
    assert report("battery_depletion", temperature_log=log) == [
        ("attic", at(0), 1, 80, None, None),
        ("hall", at(0), 2, 69, -19, None),
        ("kitchen", at(days=2), 3, 56, 2, 28),
    ]
