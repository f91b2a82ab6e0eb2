"""Projections from decoded messages to table rows and feed messages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, unix_millis
from pyspark.sql.types import StructType

from wattloom.functions.json_text import serialise_body
from wattloom.schemas import (
    FIRMWARE,
    METER_BODY,
    METER_DEVICE,
    POWER_BODY,
    STORED_METER_FIELDS,
    TEMPERATURE_BODY,
    THERMOMETER_DEVICE,
)

QUARANTINE_COLUMNS = ("seq", "ts", "topic", "reason", "msg_key", "msg_value")

# Maps power table columns to their field names in a power message.
_POWER_WIRE_NAMES = {
    "current_summ_delivered": "currentSummDeliveredWh",
    "power_consumed": "powerConsumedWh",
    "apparent_power": "apparentPower",
}


def temperature_columns() -> list[Column]:
    """Return the temperatures table columns. `observed_at` is event time, never device time."""
    body = col(TEMPERATURE_BODY.column)
    return [
        col("seq"),
        col("ts").alias("observed_at"),
        col("feed_key").alias("room"),
        body["battery"].alias("battery"),
        body["humidity"].alias("humidity"),
        body["temperature"].alias("temperature"),
        body["linkquality"].alias("link_quality"),
        body["voltage"].alias("voltage"),
    ]


def thermometer_columns() -> list[Column]:
    """Return all columns of a typed temperature reading, with the room as its feed key."""
    fields = col(f"{TEMPERATURE_BODY.column}.*")
    return [col("seq"), col("ts"), col("feed_key").alias("msg_key"), fields]


def meter_columns(*field_names: str) -> list[Column]:
    """Return typed meter columns with the feed key: all sixteen fields, or only `field_names`."""
    body = col(METER_BODY.column)
    return [
        col("seq"),
        col("ts"),
        col("feed_key").alias("msg_key"),
        *[
            body[source.name].cast(target.dataType).alias(target.name)
            for source, target in zip(
                METER_BODY.fields, STORED_METER_FIELDS, strict=True
            )
            if not field_names or target.name in field_names
        ],
    ]


def coalesce_device_field(path: str) -> Column:
    """Return a field common to thermometers and meters, from whichever body the message has."""
    return coalesce(f"{METER_BODY.column}.{path}", f"{TEMPERATURE_BODY.column}.{path}")


def power_columns() -> list[Column]:
    """Return the power table columns from a decoded power message."""
    body = col(POWER_BODY.column)
    return [
        col("seq"),
        col("ts").alias("observed_at"),
        *[body[wire].alias(name) for name, wire in _POWER_WIRE_NAMES.items()],
    ]


def power_body() -> Column:
    """Build the body of a power message from the power table columns."""
    return struct(*[col(name).alias(wire) for name, wire in _POWER_WIRE_NAMES.items()])


def feed_message_columns(
    body: Column | str, key: str = "feed_key", ts: str = "ts", seq: str = "seq"
) -> list[Column]:
    """Return the columns of a keyed JSON message, preserving event time and arrival order."""
    return [
        col(seq).alias("seq"),
        unix_millis(ts).alias("ts_ms"),
        col(key).alias("msg_key"),
        serialise_body(body).alias("msg_value"),
    ]


def flatten_block(
    df: DataFrame, column: str, schema: StructType, prefix: str = ""
) -> DataFrame:
    """Flatten a struct into one snake-case column per field; a null struct gives nulls."""
    struct_col = col(column).cast(schema)
    flat_cols = {
        prefix + _to_snake_case(name): struct_col[name] for name in schema.fieldNames()
    }
    return df.withColumns(flat_cols).drop(column)


def flatten_thermometer_rows(readings: DataFrame) -> DataFrame:
    return flatten_block(readings, "device", THERMOMETER_DEVICE, "device_")


def flatten_meter_rows(readings: DataFrame) -> DataFrame:
    with_firmware = flatten_block(readings, "update_info", FIRMWARE, "update_")
    return flatten_block(with_firmware, "device", METER_DEVICE, "device_")


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
