"""Rollups, resampling and deadband downsampling of the temperature history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

from wattloom.functions.clock import HOUR_MS, day_start, floor_ms, floor_time, utc_day
from wattloom.functions.units import to_centidegrees, snap_to_zero
from wattloom.operators.deadband import apply_deadband
from wattloom.operators.power_windows import DEFAULT_WINDOW_MINUTES, window_length_ms
from wattloom.operators.readings import is_plausible_climate, build_room_series
from wattloom.sources.tables import read_table


def roll_up_climate(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity per room at hourly, daily and monthly grain.

    Days and months are rolled up from hourly sums, so their means stay weighted by sample count.
    """
    hourly_stats = (
        readings.where(is_plausible_climate())
        .distinct()
        .groupBy("room", floor_time("observed_at", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("samples"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.sum("temperature").alias("total_temperature"),
            F.sum("humidity").alias("total_humidity"),
            F.max("humidity").alias("max_humidity"),
        )
    )
    day = utc_day("hour")
    period_starts = create_map(
        *(lit("hour"), col("hour")),
        *(lit("day"), day_start(day)),
        *(lit("month"), day_start(trunc(day, "month"))),
    )
    return (
        hourly_stats.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("room", "grain", "period_start")
        .agg(
            F.sum("samples").alias("samples"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            snap_to_zero(F.sum("total_temperature") / F.sum("samples")).alias(
                "mean_temperature"
            ),
            snap_to_zero(F.sum("total_humidity") / F.sum("samples")).alias(
                "mean_humidity"
            ),
            F.max("max_humidity").alias("max_humidity"),
        )
    )


def resample(
    readings: DataFrame,
    step_minutes: int = DEFAULT_WINDOW_MINUTES,
    max_age_hours: int = 2,
) -> DataFrame:
    """Forward-fill each room's temperature onto a regular time grid.

    Only the latest sample at or before each grid point is needed. Aggregating first leaves at most
    one row per room and grid point, regardless of sample rate, and only those rows are sorted.
    """
    step_ms = window_length_ms(step_minutes)
    sampled_ms = unix_millis("observed_at")
    latest_samples = (
        readings.where(is_plausible_climate())
        .groupBy(
            "room", floor_ms(sampled_ms + (step_ms - 1), step_ms).alias("first_ms")
        )
        .agg(F.max(struct(sampled_ms.alias("ms"), "temperature")).alias("sample"))
    )
    next_first_ms = lead("first_ms").over(
        Window.partitionBy("room").orderBy("first_ms")
    )
    grid_points = sequence("first_ms", "last_ms", lit(step_ms).cast("long"))
    age_ms = col("grid_ms") - col("sample.ms")
    filled_temperature = when(
        age_ms <= max_age_hours * HOUR_MS, col("sample.temperature")
    )
    return (
        latest_samples.withColumn(
            "last_ms", coalesce(next_first_ms - step_ms, "sample.ms")
        )
        .where(col("first_ms") <= col("last_ms"))
        .withColumn("grid_ms", explode(grid_points))
        .select(
            "room",
            timestamp_millis("grid_ms").alias("grid_at"),
            filled_temperature.alias("temperature"),
            age_ms.alias("age_ms"),
        )
    )


def downsample_with_deadband(
    readings: DataFrame, deadband_centidegrees: int = 50
) -> DataFrame:
    """Keep samples at least one deadband from the last retained sample, preserving slow drift."""
    samples = build_room_series(
        readings.where(is_plausible_climate()),
        F.max("temperature").alias("temperature"),
    ).with_columns(level=to_centidegrees("temperature"), at=unix_micros("observed_at"))
    return apply_deadband(samples, deadband_centidegrees).select(
        "room", timestamp_micros("at").alias("observed_at"), "temperature", "represents"
    )


def room_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature and humidity per room by hour, day and month."""
    return roll_up_climate(read_table(spark, data_dir, "temperature_log"))


def temperature_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each room's irregular readings to the time grid of the power table."""
    return resample(read_table(spark, data_dir, "temperature_log"))


def temperature_deadband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the temperature history for long-term storage with a half-degree deadband."""
    return downsample_with_deadband(read_table(spark, data_dir, "temperature_log"))
