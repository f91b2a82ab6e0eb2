"""Thermometer health checks: stuck values, outliers and battery depletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    max_by,
    regr_slope,
    struct,
    when,
)

from wattloom.functions.clock import DAY_MS, HOUR_MS, elapsed_ms, utc_day
from wattloom.functions.units import to_centidegrees, snap_to_zero
from wattloom.operators.ranks import value_at_quantile, build_cumulative_histogram
from wattloom.operators.readings import is_plausible_climate, build_room_series
from wattloom.operators.runs import number_runs
from wattloom.operators.series import series_max, lag
from wattloom.operators.skew import join_lookup
from wattloom.sources.tables import read_table
from wattloom.workspace import cut_lineage

_DAILY_DRAIN_TOLERANCE = 0.0001
_MIN_DRAIN_TO_PROJECT = 0.01


def find_flatline_runs(
    readings: DataFrame, min_samples: int = 5, min_hours: int = 6
) -> DataFrame:
    """Find long runs of unchanged temperature and humidity, regardless of gaps between samples."""
    samples = build_room_series(
        readings.where(is_plausible_climate()),
        F.max(struct("temperature", "humidity")).alias("value"),
    )
    return (
        number_runs(samples, "value", last_heard=series_max("observed_at"))
        .rows.groupBy("room", "run")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("samples"),
            F.max("value.temperature").alias("temperature"),
            F.max("value.humidity").alias("humidity"),
            (F.max("observed_at") == F.max("last_heard")).alias("ongoing"),
        )
        .where(col("samples") >= min_samples)
        .where(elapsed_ms("started_at", "ended_at") >= min_hours * HOUR_MS)
        .drop("run")
    )


def find_mad_outliers(
    readings: DataFrame,
    min_readings: int = 10,
    min_centidegrees: int = 100,
    mad_multiplier: int = 6,
) -> DataFrame:
    """Find temperature outliers per room and UTC day using the median absolute deviation (MAD).

    The median and the MAD are both exact, computed from a histogram of the day's values.
    """
    group_keys = ["room", "day"]
    valid_readings = readings.where(col("humidity") > 0).select(
        "room",
        "observed_at",
        "temperature",
        utc_day("observed_at").alias("day"),
        to_centidegrees("temperature").alias("level"),
    )
    abs_deviation = F.abs(col("level") - col("median_hundredths"))
    deviations = cut_lineage(
        build_cumulative_histogram(
            valid_readings.distinct(), group_keys, "level", like=valid_readings
        )
        .where(col("group_size") >= min_readings)
        .scan(median_hundredths=series_max(value_at_quantile("level", one_in=2)))
        .rows.select(
            *group_keys, "median_hundredths", abs_deviation.alias("distance"), "copies"
        )
    )
    daily_stats = cut_lineage(
        build_cumulative_histogram(
            deviations, [*group_keys, "median_hundredths"], "distance", weight="copies"
        )
        .rows.withColumn("mad_hundredths", value_at_quantile("distance", one_in=2))
        .where(col("mad_hundredths").isNotNull())
        .select(*group_keys, "median_hundredths", "mad_hundredths")
    )
    return (
        join_lookup(valid_readings, daily_stats, group_keys)
        .where(
            abs_deviation
            > greatest(lit(min_centidegrees), mad_multiplier * col("mad_hundredths"))
        )
        .select(
            "room", "observed_at", "temperature", "median_hundredths", "mad_hundredths"
        )
        .distinct()
    )


def fit_battery_trends(readings: DataFrame, new_battery_rise: int = 20) -> DataFrame:
    """Fit a least-squares line to each room's battery levels since the last battery replacement."""
    battery = col("battery")
    is_new_battery = col("before").isNull() | (
        battery - col("before") >= new_battery_rise
    )
    samples = (
        build_room_series(readings.where(battery > 0), F.max(battery).alias("battery"))
        .scan(before=lag(battery))
        .scan(since=series_max(when(is_new_battery, col("observed_at"))))
    )
    slope = regr_slope(battery, elapsed_ms("since", "observed_at") / DAY_MS)
    daily_drain = col("drain_per_day")
    return (
        samples.rows.where(col("observed_at") >= col("since"))
        .groupBy("room", "since")
        .agg(
            count("*").alias("samples"),
            max_by(battery, "observed_at").alias("battery"),
            snap_to_zero(-slope, _DAILY_DRAIN_TOLERANCE).alias("drain_per_day"),
        )
        .withColumn(
            "days_left",
            when(daily_drain > _MIN_DRAIN_TO_PROJECT, battery / daily_drain),
        )
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thermometers that kept reporting exactly the same values for hours."""
    return find_flatline_runs(read_table(spark, data_dir, "temperature_log"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the readings that are far from the median temperature for their room and day."""
    return find_mad_outliers(read_table(spark, data_dir, "temperature_log"))


def battery_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how fast each thermometer's battery drains and how many days it has left."""
    return fit_battery_trends(read_table(spark, data_dir, "temperature_log"))
