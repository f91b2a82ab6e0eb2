"""Stateless streaming jobs that move messages between the raw topic, the feeds and the tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE
from wattloom.operators import shapes
from wattloom.operators.decode import ROUTE_BODIES, decode_feed, decode_route
from wattloom.schemas import POWER_BODY, TEMPERATURE_BODY
from wattloom.sinks import Table
from wattloom.streaming.replay import Replay
from wattloom.streaming.steps import start_screened_append
from wattloom.workspace import resolve_output_folder


def stream_temperature_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Incrementally load the temperatures table from the raw stream."""
    folder = resolve_output_folder(spark, "stream_temperature_history", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    decoded = decode_route(replay.stream(), TEMPERATURE_ROUTE)
    table = target or replay.table("temperatures")
    return _replay_into_table(replay, decoded, shapes.temperature_columns(), table)


def stream_temperature_feed_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish full temperature readings as JSON keyed by room and return the decoded feed."""
    folder = resolve_output_folder(spark, "stream_temperature_feed_publish", output_dir)
    decoded_feed = _publish(
        Replay(spark, data_dir, "telemetry", folder), TEMPERATURE_ROUTE
    )
    return shapes.flatten_thermometer_rows(
        decoded_feed.select(shapes.thermometer_columns())
    )


def stream_meter_feed_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish normalised meter readings as JSON under a single key and return the decoded feed."""
    folder = resolve_output_folder(spark, "stream_meter_feed_publish", output_dir)
    decoded_feed = _publish(Replay(spark, data_dir, "telemetry", folder), METER_ROUTE)
    return shapes.flatten_meter_rows(decoded_feed.select(shapes.meter_columns()))


def stream_temperature_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Append each message of the temperature feed to `target`, a folder or a database table."""
    folder = resolve_output_folder(spark, "stream_temperature_feed_load", output_dir)
    replay = Replay(spark, data_dir, "temperature_feed", folder)
    decoded = decode_feed(replay.stream(), TEMPERATURE_BODY)
    table = target or replay.table("temperatures")
    return _replay_into_table(replay, decoded, shapes.temperature_columns(), table)


def stream_power_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Append each message of the power feed to `target`, a folder or a database table."""
    folder = resolve_output_folder(spark, "stream_power_feed_load", output_dir)
    replay = Replay(spark, data_dir, "power_feed", folder)
    decoded = decode_feed(replay.stream(), POWER_BODY, needs_key=False)
    return _replay_into_table(
        replay, decoded, shapes.power_columns(), target or replay.table("power")
    )


def _publish(replay: Replay, route: str) -> DataFrame:
    body = ROUTE_BODIES[route]
    decoded = decode_route(replay.stream(), route)
    feed = replay.table(f"{route}_feed")
    return decode_feed(
        _replay_into_table(
            replay, decoded, shapes.feed_message_columns(body.column), feed
        ),
        body,
    )


def _replay_into_table(
    replay: Replay, decoded: DataFrame, columns: Sequence[Column], table: Table
) -> DataFrame:
    quarantine = replay.table("quarantine")
    replay.run(
        lambda: start_screened_append(
            decoded, columns, table, quarantine, replay.runner
        )
    )
    return table.read(decoded.sparkSession)
