"""Incrementally maintained summary tables. Each batch upserts only the rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import HOUR_MS, floor_time
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed, decode_telemetry, filter_valid
from wattloom.operators.readings import is_plausible_climate
from wattloom.schemas import METER, METER_BODY, TEMPERATURE_BODY
from wattloom.sinks.layered_table import LayeredTable
from wattloom.sources.tables import read_table
from wattloom.streaming.replay import Replay
from wattloom.streaming.runner import MicroBatch, Runner
from wattloom.streaming.steps import tolerating
from wattloom.workspace import resolve_output_folder


class DeviceRegistry:
    """One row per hardware address, with attributes from its latest message by event time."""

    _MERGES = {"latest": F.max, "first_ts": F.min, "messages": F.sum}
    _DETAILS = {
        "friendly_name": "device.friendlyName",
        "manufacturer_name": "device.manufacturerName",
        "model": "device.model",
        "linkquality": "linkquality",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = LayeredTable(
            spark,
            path,
            "ieee_addr STRING, latest STRUCT<ts TIMESTAMP, seq BIGINT, topic STRING, route STRING, "
            "friendly_name STRING, manufacturer_name STRING, model STRING, linkquality DOUBLE>, "
            "first_ts TIMESTAMP, messages BIGINT",
            keys=["ieee_addr"],
            merges=self._MERGES,
        )

    def start(self, decoded: DataFrame, runner: Runner) -> StreamingQuery:
        details = [
            shapes.coalesce_device_field(path).alias(name)
            for name, path in self._DETAILS.items()
        ]
        device_updates = filter_valid(decoded).select(
            shapes.coalesce_device_field("device.ieeeAddr").alias("ieee_addr"),
            struct("ts", "seq", "topic", "route", *details).alias("latest"),
            col("ts").alias("first_ts"),
            lit(1).alias("messages"),
        )
        return runner.start(
            device_updates.where(col("ieee_addr").isNotNull()),
            lambda batch: self._table.upsert(batch.rows, batch.number),
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "ieee_addr",
            *[f"latest.{name}" for name in ("topic", "route", *self._DETAILS)],
            "first_ts",
            col("latest.ts").alias("last_ts"),
            "messages",
        )


class HomeHours:
    """Electrical load and indoor temperature per home and UTC hour.

    Meter and temperature readings are merged into the same row independently. This avoids the
    buffering, late-data cutoff and pairwise matching of a stream-stream join.
    """

    _MERGES = {
        "power_samples": F.sum,
        "total_va": F.sum,
        "temperature_samples": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
    }

    def __init__(self, spark: SparkSession, path: str, rooms: DataFrame):
        self._homes = rooms.where(~col("outdoor")).select(
            "room", col(METER).alias("home")
        )
        self._table = LayeredTable(
            spark,
            path,
            f"{METER} STRING, hour_start TIMESTAMP, power_samples BIGINT, total_va DOUBLE, "
            "temperature_samples BIGINT, min_temperature DOUBLE, max_temperature DOUBLE",
            keys=[METER, "hour_start"],
            merges=self._MERGES,
        )

    def start(self, decoded: DataFrame, runner: Runner) -> StreamingQuery:
        is_thermometer = col(TEMPERATURE_BODY.column).isNotNull()
        readings = filter_valid(decoded).select(
            floor_time("ts", HOUR_MS).alias("hour_start"),
            when(is_thermometer, col("feed_key")).alias("room"),
            *[
                f"{TEMPERATURE_BODY.column}.{name}"
                for name in ("temperature", "humidity")
            ],
            *[f"{METER_BODY.column}.{name}" for name in (METER, "apparent_power")],
        )
        valid_readings = readings.where(
            is_plausible_climate() | (col("apparent_power") > 0)
        )
        return runner.start(valid_readings, self._add)

    def read(self) -> DataFrame:
        return self._table.read().select(
            *self._table.keys,
            "power_samples",
            try_divide("total_va", "power_samples").alias("mean_va"),
            "temperature_samples",
            "min_temperature",
            "max_temperature",
        )

    def _add(self, batch: MicroBatch) -> None:
        """Pre-aggregate by device and hour, then join to the room lookup and upsert."""
        device_stats = batch.cache(
            batch.rows.groupBy(METER, "room", "hour_start").agg(
                count("apparent_power").alias("power_samples"),
                F.sum("apparent_power").alias("total_va"),
                count("temperature").alias("temperature_samples"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
            )
        )
        indoor_stats = (
            device_stats.join(self._homes, "room")
            .withColumn(METER, col("home"))
            .drop("home")
        )
        updates = (
            device_stats.unionByName(indoor_stats)
            .where(col(METER).isNotNull())
            .drop("room")
        )
        self._table.upsert(updates, batch.number)


class SlidingWindowClimate:
    """Room climate in one-hour windows that slide every ten minutes, updated by late readings."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = LayeredTable(
            spark,
            path,
            "room STRING, window_start TIMESTAMP, samples BIGINT, "
            "min_temperature DOUBLE, max_temperature DOUBLE, mean_humidity DOUBLE",
            keys=["room", "window_start"],
        )

    def start(
        self, decoded: DataFrame, runner: Runner, max_delay_hours: int = 48
    ) -> StreamingQuery:
        """Start the query in update mode, so each batch emits only the windows it changed."""
        windows = (
            filter_valid(decoded)
            .select("ts", *shapes.temperature_columns())
            .where(is_plausible_climate())
            .transform(tolerating, max_delay_hours)
            .groupBy("room", window("ts", "60 minutes", "10 minutes"))
            .agg(
                count("*").alias("samples"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                avg("humidity").alias("mean_humidity"),
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        # Rewrite a retried batch instead of skipping it, since running it rebuilds Spark's state.
        return runner.start(
            windows, lambda batch: self._table.upsert(batch.rows), "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()


def stream_device_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each device's latest topic, model and link quality into the device registry."""
    folder = resolve_output_folder(spark, "stream_device_registry_upsert", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    registry = DeviceRegistry(spark, f"{folder}/devices")
    decoded = decode_telemetry(replay.stream())
    replay.run(lambda: registry.start(decoded, replay.runner))
    return registry.read()


def stream_power_temperature_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine meter and temperature readings into an hourly summary per home."""
    folder = resolve_output_folder(spark, "stream_power_temperature_join", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    hourly_view = HomeHours(
        spark, f"{folder}/home_hours", read_table(spark, data_dir, "rooms")
    )
    decoded = decode_telemetry(replay.stream())
    replay.run(lambda: hourly_view.start(decoded, replay.runner))
    return hourly_view.read()


def stream_room_climate_sliding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a one-hour sliding-window climate summary per room from the temperature feed."""
    folder = resolve_output_folder(spark, "stream_room_climate_sliding", output_dir)
    replay = Replay(spark, data_dir, "temperature_feed", folder)
    climate_view = SlidingWindowClimate(spark, f"{folder}/moving_climate")
    decoded = decode_feed(replay.stream(), TEMPERATURE_BODY)
    replay.run(lambda: climate_view.start(decoded, replay.runner))
    return climate_view.read()
