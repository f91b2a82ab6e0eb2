"""Quarantine invalid messages from the raw topic, and replay them once a rule is fixed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.topics import DEFAULT_ROUTING, TEMPERATURE_ROUTE
from wattloom.operators import shapes
from wattloom.operators.decode import decode_route, decode_telemetry
from wattloom.schemas import TELEMETRY
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.quarantine import append_with_quarantine
from wattloom.sources.tables import read_messages
from wattloom.workspace import resolve_output_folder

ROOM_WITH_OPTIONAL_SUFFIX = r"zigbee2mqtt/temp_([^.]+)"


def quarantine_invalid_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Validate the raw topic and store each invalid message, unchanged, with its rejection reason."""
    folder = resolve_output_folder(spark, "quarantine_invalid_messages", output_dir)
    invalid = decode_telemetry(read_messages(spark, data_dir)).where(
        col("reason").isNotNull()
    )
    quarantine = FolderSink(f"{folder}/quarantine")
    quarantine.append(
        invalid.select(*shapes.QUARANTINE_COLUMNS), resolve_load_name(load)
    )
    return quarantine.read(spark)


def quarantine_room_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    room_pattern: str = ROOM_WITH_OPTIONAL_SUFFIX,
) -> DataFrame:
    """Replay messages rejected as `no_room` with a broader room pattern to recover their readings.

    Reads the quarantine in `output_dir`, populating it first if it does not exist. Each `seq` is
    retried once, even if several jobs quarantined it, and is written to `recovered_temperatures`
    or, with its new rejection reason, to `unrecovered`.
    """
    folder = resolve_output_folder(spark, "quarantine_room_recovery", output_dir)
    recovered_sink, unrecovered_sink = (
        FolderSink(f"{folder}/{name}")
        for name in ("recovered_temperatures", "unrecovered")
    )
    no_room_messages = read_quarantined_messages(spark, folder, data_dir).where(
        col("reason") == "no_room"
    )
    pending = exclude_existing_rows(
        recovered_sink, exclude_existing_rows(unrecovered_sink, no_room_messages)
    )
    routing = replace(DEFAULT_ROUTING, room_pattern=room_pattern)
    decoded = decode_route(
        pending.select(TELEMETRY.fieldNames()), TEMPERATURE_ROUTE, routing
    )
    append_with_quarantine(
        decoded,
        shapes.temperature_columns(),
        recovered_sink,
        unrecovered_sink,
        resolve_load_name(),
    )
    return recovered_sink.read(spark)


def read_quarantined_messages(
    spark: SparkSession, folder: str, data_dir: str
) -> DataFrame:
    """Read the quarantine in `folder`, deduplicated by `seq`, populating it first if missing."""
    quarantine = FolderSink(f"{folder}/quarantine")
    if not quarantine.loads(spark):
        quarantine_invalid_messages(spark, data_dir, folder)
    return quarantine.read(spark).dropDuplicates(["seq"])


def exclude_existing_rows(sink: FolderSink, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return df.join(sink.read(spark), "seq", "left_anti") if sink.loads(spark) else df
