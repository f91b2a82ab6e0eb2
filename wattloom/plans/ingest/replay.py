"""Repair known format errors in quarantined messages and write the recovered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, to_json, when

from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE
from wattloom.operators import shapes
from wattloom.operators.decode import decode_unwrapped, unwrap_envelopes
from wattloom.operators.power_windows import SAMPLED_FIELDS
from wattloom.plans.ingest.recovery import (
    exclude_existing_rows,
    read_quarantined_messages,
)
from wattloom.schemas import METER
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.workspace import cached, resolve_output_folder

_TOPIC_PREFIX = "zigbee2mqtt/"
_ROOM_WITHOUT_SUFFIX = r"\Azigbee2mqtt/temp_[^.]+\z"
_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"


def decode_repaired(messages: DataFrame) -> DataFrame:
    """Repair quarantined messages and decode them again.

    Any combination of three repairs may apply: a bare topic key is wrapped in an envelope, a
    thermometer topic ending in the room name gets a trailing dot so the room can be parsed, and a
    body that is a single-object array is unwrapped. The original message is kept in `original`.
    """
    key = col("msg_key")
    topic = when(key.startswith(_TOPIC_PREFIX), key).otherwise(col("topic"))
    repaired_topic = regexp_replace(topic, _ROOM_WITHOUT_SUFFIX, "$0.")
    enveloped = messages.select(
        "seq",
        "ts",
        to_json(struct(repaired_topic.alias("payload"))).alias("msg_key"),
        "msg_value",
        struct("reason", "msg_key", "msg_value").alias("original"),
    )
    repaired_body = regexp_replace("body", _JSON_ARRAY_PATTERN, "$1")
    return decode_unwrapped(
        unwrap_envelopes(enveloped).withColumn("body", repaired_body)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and replay all quarantined messages, and report the outcome of each.

    Reads the quarantine in `output_dir`, populating it first if it does not exist. Readings are
    written to `replayed_temperatures` and `replayed_meters`, then each original message is recorded
    in `replay_outcomes`. The job is idempotent: no table gets a duplicate `seq`, even when rerun
    after a partial failure.
    """
    folder = resolve_output_folder(spark, "quarantine_replay", output_dir)
    temperature_sink, meter_sink, outcome_sink = (
        FolderSink(f"{folder}/{name}")
        for name in ("replayed_temperatures", "replayed_meters", "replay_outcomes")
    )
    pending = exclude_existing_rows(
        outcome_sink, read_quarantined_messages(spark, folder, data_dir)
    )
    load = resolve_load_name()
    outcome = when(col("reason").isNull(), col("route")).otherwise("rejected")
    route_targets = [
        (TEMPERATURE_ROUTE, shapes.temperature_columns(), temperature_sink),
        (METER_ROUTE, shapes.meter_columns(), meter_sink),
    ]
    with cached(decode_repaired(pending)) as decoded:
        for route, columns, sink in route_targets:
            sink.append(
                exclude_existing_rows(
                    sink, decoded.where(outcome == route).select(columns)
                ),
                load,
            )
        outcomes = decoded.select(
            "seq",
            "ts",
            col("original.reason").alias("original_reason"),
            col("reason").alias("remaining_reason"),
            outcome.alias("outcome"),
            "original.msg_key",
            "original.msg_value",
        )
        outcome_sink.append(outcomes, load)
    return (
        outcome_sink.read(spark)
        .drop("msg_key", "msg_value")
        .join(temperature_sink.read(spark).drop("observed_at"), "seq", "left")
        .join(
            meter_sink.read(spark).select("seq", METER, *SAMPLED_FIELDS), "seq", "left"
        )
    )
