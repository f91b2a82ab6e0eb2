"""Streaming jobs that append each power window once, when it is final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.topics import METER_ROUTE
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed, decode_route
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    merge_summaries,
    power_measure_columns,
    single_sample_summary,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.schemas import METER, METER_BODY, POWER_BODY
from wattloom.sinks import Sink, Table
from wattloom.streaming.replay import Replay
from wattloom.streaming.runner import MicroBatch, Runner
from wattloom.streaming.service import Service
from wattloom.streaming.settings import ServiceSettings
from wattloom.streaming.steps import (
    Step,
    close_windows,
    to_power_messages,
    start_screened_append,
)
from wattloom.workspace import resolve_output_folder

DEFAULT_GRACE_MINUTES = 60
_READING_COLUMNS = ("seq", "ts", METER, *SAMPLED_FIELDS)


def start_windows_by_meter(
    readings: DataFrame,
    sink: Sink,
    runner: Runner,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> StreamingQuery:
    """Append closed windows of typed readings, using per-meter event time and no grace period."""

    def write_batch(batch: MicroBatch) -> None:
        windows = close_windows(batch.cache(batch.rows), batch, METER, window_minutes)
        sink.append(
            windows.select(METER, "window_start", *power_measure_columns()), batch.load
        )

    return runner.start(
        select_known_meter_readings(readings, *SAMPLED_FIELDS), write_batch
    )


def windows_with_grace(
    readings: DataFrame,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
) -> DataFrame:
    """Aggregate readings into windows for an append-mode query, with one watermark for all meters.

    Readings within the grace period are always included. Later readings are included if they
    arrive before the watermark advances, which happens only between batches.
    """
    samples = (
        select_known_meter_readings(readings, *SAMPLED_FIELDS)
        .withColumns(single_sample_summary(window_minutes))
        .withWatermark("ts", f"{grace_minutes} minutes")
    )
    windows = merge_summaries(samples, METER, window("ts", f"{window_minutes} minutes"))
    return windows.select(
        METER,
        col("window.start").alias("window_start"),
        "samples",
        *power_measure_columns(),
    )


def stream_power_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    target: Table | None = None,
) -> DataFrame:
    """Incrementally load the power table from the raw stream, treating all meters as one series."""
    folder = resolve_output_folder(spark, "stream_power_history", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)

    def roll_up(readings: DataFrame, batch: MicroBatch) -> DataFrame:
        return close_windows(readings, batch, "msg_key", window_minutes).select(
            power_measure_columns()
        )

    decoded = decode_route(replay.stream(), METER_ROUTE)
    return _roll_up_messages(replay, decoded, target or replay.table("power"), roll_up)


def stream_power_feed_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Publish one message per key and closed window of the meter feed; return them decoded."""
    folder = resolve_output_folder(spark, "stream_power_feed_publish", output_dir)
    replay = Replay(spark, data_dir, "meter_feed", folder)

    def roll_up(readings: DataFrame, batch: MicroBatch) -> DataFrame:
        return to_power_messages(
            close_windows(readings, batch, "msg_key", window_minutes), "msg_key"
        )

    decoded = decode_feed(replay.stream(), METER_BODY)
    published = _roll_up_messages(replay, decoded, replay.table("power_feed"), roll_up)
    decoded_power = decode_feed(published, POWER_BODY).select(
        "msg_key", "ts_ms", POWER_BODY.column
    )
    return shapes.flatten_block(decoded_power, POWER_BODY.column, POWER_BODY.fields)


def stream_power_by_meter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Aggregate readings into final windows, using per-meter event time and no grace period."""
    folder = resolve_output_folder(spark, "stream_power_by_meter", output_dir)
    replay = Replay(spark, data_dir, "meter_readings", folder, _READING_COLUMNS)
    readings = replay.stream()
    table = replay.table("power")
    replay.run(
        lambda: start_windows_by_meter(readings, table, replay.runner, window_minutes)
    )
    return table.read(spark)


def stream_power_with_grace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
) -> DataFrame:
    """Aggregate readings into per-meter windows, allowing late data under a global watermark."""
    folder = resolve_output_folder(spark, "stream_power_with_grace", output_dir)
    replay = Replay(spark, data_dir, "meter_readings", folder, _READING_COLUMNS)
    windows = windows_with_grace(replay.stream(), window_minutes, grace_minutes)
    replay.run(lambda: replay.runner.start_files(windows, f"{folder}/power"))
    return spark.read.schema(windows.schema).parquet(f"{folder}/power")


def stream_whole_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Run the full service on the raw stream and union both output tables, labelled by `target`."""
    folder = resolve_output_folder(spark, "stream_whole_service", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    settings = ServiceSettings.in_folder(
        replay.source, folder, window_minutes=window_minutes
    )
    for _ in replay.deliveries():
        Service(spark, settings).run()
    temperatures, power = (
        replay.table(name)
        .read(spark)
        .select(lit(name).alias("target"), "*")
        .drop("seq")
        for name in ("temperatures", "power")
    )
    return temperatures.unionByName(power, allowMissingColumns=True)


def _roll_up_messages(
    replay: Replay, decoded: DataFrame, table: Table, roll_up: Step
) -> DataFrame:
    columns = shapes.meter_columns(*SAMPLED_FIELDS)
    quarantine = replay.table("quarantine")
    replay.run(
        lambda: start_screened_append(
            decoded, columns, table, quarantine, replay.runner, roll_up
        )
    )
    return table.read(decoded.sparkSession)
