"""Tests for envelope parsing, routing and typed body decoding. All malformed JSON is synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    KITCHEN_TOPIC,
    METER_TOPIC,
    at,
    envelope,
    make_feed_message,
    make_dataframe,
    make_message,
    collect_sorted_rows,
)
from wattloom.functions.topics import Routing
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed, decode_telemetry
from wattloom.schemas import METER_BODY, POWER_BODY, TEMPERATURE_BODY


def decode(spark, messages):
    sequenced_messages = [
        {"ts": at(), **row, "seq": seq} for seq, row in enumerate(messages)
    ]
    decoded_df = decode_telemetry(
        make_dataframe(spark, "telemetry", sequenced_messages)
    )
    return sorted(decoded_df.toArrow().to_pylist(), key=lambda row: row["seq"])


def decode_bodies(spark, topic, bodies):
    return decode(spark, [make_message(0, at(), topic, body) for body in bodies])


def test_topic_determines_route_and_key(spark):
    expected = {
        "zigbee2mqtt/temp_kitchen.json": ("temperature", "kitchen", None),
        "zigbee2mqtt/temp_living_room.a.b": ("temperature", "living_room", None),
        "zigbee2mqtt/temp_ Séjour /2.x": ("temperature", " Séjour /2", None),
        "zigbee2mqtt/temp.zigbee2mqtt/temp_attic.": ("temperature", "attic", None),
        "zigbee2mqtt/temp_kitchen": ("temperature", None, "no_room"),
        "zigbee2mqtt/temperature.x": ("temperature", None, "no_room"),
        "zigbee2mqtt/temp_.x": ("temperature", None, "no_room"),
        "zigbee2mqtt/linky": ("meter", "linky", None),
        "zigbee2mqtt/linky_garage.json": ("meter", "linky", None),
        "zigbee2mqtt/Temp_kitchen.json": ("unrouted", None, None),
        "old/zigbee2mqtt/temp_kitchen.json": ("unrouted", None, None),
        "": ("unrouted", None, None),
    }
    decoded = decode(spark, [make_message(0, at(), topic, {}) for topic in expected])
    assert {
        r["topic"]: (r["route"], r["feed_key"], r["reason"]) for r in decoded
    } == expected


def test_supports_custom_topic_routing(spark):
    routing = Routing("home/climate/", "home/meter", r"climate/(\w+)", "main")
    messages = [
        make_message(1, at(), "home/climate/attic", {}),
        make_message(2, at(), "home/meter", {}),
    ]
    decoded_df = decode_telemetry(make_dataframe(spark, "telemetry", messages), routing)
    assert collect_sorted_rows(decoded_df, "route", "feed_key") == [
        ("meter", "main"),
        ("temperature", "attic"),
    ]


INVALID_JSON_OBJECTS = [
    *[None, "", " ", "null", "5", '"x"', "[]", '[{"payload":"x"}]', '{"payload":"x"'],
    *[
        "{'payload':'x'}",
        '{"payload":"x",}',
        '{payload:"x"}',
        '{"payload":"x","n":NaN}',
    ],
    *[
        '{"payload":"x"} tail',
        '{"payload":"x"}{}',
        '{"payload":"x"},{}',
        '{"payload":"x"}]}',
    ],
    *[
        '{"payload":"x"}],"x":[1',
        '{"payload":"x"}],"complete":true} junk',
        '1],"items":[{}',
    ],
    *[
        '{"battery":tru,"payload":"x"}',
        '{"payload":"\\x","battery":1}',
        '{"device":{"model"}}',
    ],
]


def test_key_requires_string_payload(spark):
    keys = [
        *INVALID_JSON_OBJECTS,
        "{}",
        *map(envelope, [None, 7, True, {}, [KITCHEN_TOPIC]]),
    ]
    decoded = decode(spark, [{"msg_key": key, "msg_value": None} for key in keys])
    assert [(row["reason"], row["topic"]) for row in decoded] == [
        ("bad_key", None)
    ] * len(keys)


@pytest.mark.parametrize(
    "topic", [KITCHEN_TOPIC, "zigbee2mqtt/temp_no_room", "elsewhere"]
)
def test_value_must_be_json_object_on_any_topic(spark, topic):
    messages = [
        {"msg_key": envelope(topic), "msg_value": value}
        for value in INVALID_JSON_OBJECTS
    ]
    assert {row["reason"] for row in decode(spark, messages)} == {"bad_envelope"}


def test_body_must_be_single_serialized_json_object_unless_unrouted(spark):
    values = ["{}", envelope({"battery": 1}), *map(envelope, INVALID_JSON_OBJECTS)]
    for topic, reason in [
        (KITCHEN_TOPIC, "bad_body"),
        (METER_TOPIC, "bad_body"),
        ("elsewhere", None),
    ]:
        messages = [
            {"msg_key": envelope(topic), "msg_value": value} for value in values
        ]
        assert [row["reason"] for row in decode(spark, messages)] == [reason] * len(
            values
        )


def mutate_text(text, count):
    """Yield copies of the text with a few characters randomly inserted, replaced or removed."""
    rng = random.Random(1)
    fragments = [
        *"{}[]\",:\\ 0-.eE\n'/",
        "",
        "",
        "null",
        "true",
        "]}",
        '],"x":[',
        "},{",
    ]
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:position]
                + rng.choice(fragments)
                + mutated[position + rng.randint(0, 2) :]
            )
        yield mutated


def is_single_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_object_validation_matches_stdlib_parser(spark):
    body = '{"battery":87,"device":{"model":"a\\n","zclVersion":1},"more":[1.5,{}],"humidity":4e1}'
    bodies = list(mutate_text(body, 6000))
    reasons = [row["reason"] for row in decode_bodies(spark, KITCHEN_TOPIC, bodies)]
    pairs = zip(bodies, reasons, strict=True)
    assert [
        text
        for text, reason in pairs
        if (reason != "bad_body") != is_single_json_object(text)
    ] == []

    values = list(
        mutate_text('{"schema":{"type":[null]},"payload":"{\\"a\\":1}","n":-1}', 6000)
    )
    decoded = decode(
        spark, [{"msg_key": envelope("other"), "msg_value": v} for v in values]
    )
    assert [
        row
        for row in decoded
        if bool(row["reason"]) == is_single_json_object(row["msg_value"])
    ] == []


def test_envelope_formatting_and_schema_do_not_affect_decoding(spark):
    key = ' { "payload" : "zigbee2mqtt\\/temp_s\\u00e9jour.json", "schema": {"type": "string"} }\n'
    [row] = decode(spark, [{"msg_key": key, "msg_value": envelope(' {"battery": 1} ')}])
    assert (row["feed_key"], row["reason"]) == ("séjour", None)
    assert row["temperature_body"]["battery"] == 1


def test_fields_are_coerced_to_schema_types(spark):
    cases = [
        ("battery", "null", 0),
        ("battery", "87.9", 87),
        ("battery", "-87.9", -87),
        ("battery", '"87"', 87),
        ("battery", "1e2", 100),
        ("battery", "1e-400", 0),
        ("battery", "2.99999999999999999", 2),
        ("battery", '"-2.99999999999999999999999"', -2),
        ("battery", "2147483647.5", 2147483647),
        ("battery", "-2147483648", -2147483648),
        ("battery", '1,"battery":2', 2),
        ("battery", 'null,"Battery":5,"pressure":[1]', 0),
        ("humidity", '"45.5"', 45.5),
        ("humidity", "1.0E-7", 1e-7),
        ("last_seen", "null", None),
        ("last_seen", "1704067200001", at(milliseconds=1)),
        ("last_seen", '"1704067200000"', at()),
        ("last_seen", '"2024-01-01T01:00:00+01:00"', at()),
        ("last_seen", '"2024-01-01T01:30+0130"', at()),
        ("last_seen", '"2024-01-01T00:00:00.123999Z"', at(milliseconds=123)),
    ]
    decoded = decode_bodies(
        spark, KITCHEN_TOPIC, [f'{{"{name}":{text}}}' for name, text, _ in cases]
    )
    for row, (name, text, expected) in zip(decoded, cases, strict=True):
        assert (row["reason"], row["temperature_body"][name]) == (None, expected), text


def test_string_fields_accept_any_scalar(spark):
    cases = {
        "false": "false",
        "12": "12",
        "1.0": "1.0",
        " -1.50": "-1.50",
        "1e3": "1e3",
        "-0": "-0",
        "0": "0",
        "1e400": "1e400",
        "1712232000000.0": "1712232000000.0",
        '"2.5"': "2.5",
        '"007"': "007",
        '""': "",
        "null": None,
        '"[on]"': "[on]",
        '"{\\"a\\":1}"': '{"a":1}',
    }
    decoded = decode_bodies(
        spark, METER_TOPIC, [f'{{"last_seen":{text}}}' for text in cases]
    )
    assert [(row["reason"], row["meter_body"]["last_seen"]) for row in decoded] == [
        (None, value) for value in cases.values()
    ]


def test_preserving_decimal_formatting_does_not_affect_other_fields(spark):
    escaped_text = json.dumps('say "state":1.50')
    body = f'{{"update":{{"state":2.50}},"rms_current":3.50,"mot_d_etat":{escaped_text},"state":1.0}}'
    [row] = decode_bodies(spark, METER_TOPIC, [body])
    meter = row["meter_body"]
    assert (row["reason"], meter["update"]["state"], meter["rms_current"]) == (
        None,
        "2.50",
        3,
    )
    assert meter["mot_d_etat"] == 'say "state":1.50'


def test_rejects_messages_with_invalid_field_values(spark):
    invalid_values = {
        "battery": [
            "full",
            "",
            " 87",
            "87d",
            "0x10",
            "NaN",
            True,
            [1],
            {},
            2**31,
            -(2**31) - 1,
        ],
        "humidity": ["n/a", "nan", "Infinity", "1,5", "1\n", False],
        "last_seen": [
            "yesterday",
            "2024-01-01T00:00:00",
            "2024-02-30T00:00:00Z",
            10**17,
            True,
        ],
        "device": [
            "x",
            "",
            0,
            [],
            [{}],
            {"zclVersion": "x"},
            {"model": {}},
            {"model": ["a"]},
        ],
    }
    bodies = [
        {name: value} for name, values in invalid_values.items() for value in values
    ]
    decoded = decode_bodies(spark, KITCHEN_TOPIC, bodies)
    assert [
        b
        for b, row in zip(bodies, decoded, strict=True)
        if row["reason"] != "bad_field"
    ] == []


def test_missing_numbers_default_to_zero_only_when_parent_object_exists(spark):
    input_body = {
        "update": {},
        "current_summ_delivered": "NaN",
        "MOTDETAT": "a",
        "mot_d_etat": "b",
    }
    empty_body, populated_body = (
        row["meter_body"] for row in decode_bodies(spark, METER_TOPIC, [{}, input_body])
    )
    assert (
        empty_body["apparent_power"],
        empty_body["update"],
        empty_body["device"],
    ) == (0.0, None, None)
    assert populated_body["update"] == {
        "latest_version": 0.0,
        "installed_version": 0.0,
        "state": None,
    }
    assert (populated_body["MOTDETAT"], populated_body["mot_d_etat"]) == ("a", "b")
    assert math.isnan(populated_body["current_summ_delivered"])


def test_decode_feed_preserves_large_integers_and_optionally_requires_key(spark):
    messages = [
        make_feed_message(1, at(), "a", {"currentSummDeliveredWh": 2**63 - 1}),
        make_feed_message(2, at(), "a", {"currentSummDeliveredWh": 2**63}),
        make_feed_message(3, at(), None, {"currentSummDeliveredWh": -1.9}),
    ]
    feed_df = make_dataframe(spark, "power_feed", messages)
    decoded_df = decode_feed(feed_df, POWER_BODY)
    assert collect_sorted_rows(decoded_df, "seq", "reason") == [
        (1, None),
        (2, "bad_field"),
        (3, "no_key"),
    ]
    optional_key_df = decode_feed(feed_df, POWER_BODY, needs_key=False).where(
        "reason IS NULL"
    )
    assert collect_sorted_rows(
        optional_key_df, "power_body.currentSummDeliveredWh"
    ) == [(-1,), (2**63 - 1,)]


@pytest.mark.parametrize(
    ("topic", "body"), [(KITCHEN_TOPIC, TEMPERATURE_BODY), (METER_TOPIC, METER_BODY)]
)
def test_published_bodies_contain_exactly_the_schema_fields(slicing, topic, body):
    input_body = {
        "last_seen": 1704067200001,
        "device": {"model": 'é"\n'},
        "humidity": "NaN",
        "extra": 1,
    }
    decoded_df = decode_telemetry(
        make_dataframe(
            slicing, "telemetry", [make_message(5, at(1), topic, input_body)]
        )
    )
    published_df = decoded_df.select(shapes.feed_message_columns(body.column))
    published_body = json.loads(published_df.first().msg_value)
    assert list(published_body) == body.fields.fieldNames()
    assert list(published_body["device"]) == body.fields["device"].dataType.fieldNames()
    assert published_body["last_seen"] in (
        "2024-01-01T00:00:00.001+00:00",
        "1704067200001",
    )
    columns = ["seq", "ts", "feed_key", col(body.column).cast("string")]
    assert (
        decode_feed(published_df, body).select(columns).first()
        == decoded_df.select(columns).first()
    )
