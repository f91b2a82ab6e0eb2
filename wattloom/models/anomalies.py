"""Detect hourly load anomalies that a home's daily profile and the weather do not explain.

Each home gets its own model: a baseline load for every hour of the day, plus a linear term in
heating degrees. The baseline is a median and the scale a quantile, so outliers cannot skew the
model enough to go undetected.

Every hour is scored. One or two days are too few for a median, so in that case the fleet's daily
profile, scaled to the home's level, acts as a prior worth one more day, and the scale is inflated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    percentile,
    row_number,
    sqrt,
    try_divide,
    when,
)

from wattloom.functions.clock import hour_of_day
from wattloom.functions.units import heating_degrees, coalesce_zero
from wattloom.operators.readings import hourly_loads, hourly_outdoor_temperatures
from wattloom.schemas import METER
from wattloom.sources.tables import read_tables
from wattloom.workspace import materialize_for_join, cut_lineage

_MIN_DAYS_FOR_MEDIAN = 3
# Cap each hour's contribution to the fleet profile at this multiple of the home's mean load.
_MAX_RELATIVE_LOAD = 4.0
# High enough to treat everyday appliance use as normal; equals 1.645 sigma for Gaussian residuals.
_SPREAD_QUANTILE = 0.9
_Z_SCORE_AT_QUANTILE = 1.645
# Lower bounds on the scale, so low-variance homes do not alert on small loads such as a lamp.
_MIN_SPREAD_VA = 50.0
_MIN_SPREAD_SHARE = 0.05
# In squared degrees; shrinks the slope toward 0 when the temperature has barely varied.
_SLOPE_REGULARIZATION = 10.0


def score_hourly_anomalies(
    readings: DataFrame, temperature_log: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Compute each hour's expected load and its signed anomaly `score` in standard deviations.

    Window functions run over one row per meter and hour, regardless of reporting frequency.
    """
    meter_window = Window.partitionBy(METER)
    hour_window = Window.partitionBy(METER, "hour")
    load = col("mean_va")
    degrees = col("cold")
    expected = col("expected_va")
    centred_degrees = col("extra_cold")
    centred_load = col("extra_load")

    slope = F.sum(centred_degrees * centred_load).over(meter_window) / (
        F.sum(centred_degrees**2).over(meter_window) + _SLOPE_REGULARIZATION
    )
    scale = greatest(
        percentile(F.abs(load - expected), _SPREAD_QUANTILE).over(meter_window)
        / _Z_SCORE_AT_QUANTILE,
        _MIN_SPREAD_SHARE * expected,
        lit(_MIN_SPREAD_VA),
    )
    num_days = col("days")
    adjusted_load = load - col("weather_va")
    fleet_profile = col("fleet_shape")
    scale_inflation = sqrt(greatest(_MIN_DAYS_FOR_MEDIAN / num_days, lit(1.0)))
    prior = median(adjusted_load / fleet_profile).over(meter_window) * fleet_profile
    min_load = F.min(adjusted_load).over(hour_window)
    max_load = F.max(adjusted_load).over(hour_window)
    predicted = col("weather_va") + (
        when(num_days >= _MIN_DAYS_FOR_MEDIAN, median(adjusted_load).over(hour_window))
        .when(num_days > 1, greatest(min_load, least(prior, max_load)))
        .otherwise(prior)
    )
    hourly = _with_fleet_profile(hourly_loads(readings))
    return (
        _with_weather(hourly, hourly_outdoor_temperatures(temperature_log, rooms))
        .repartition(METER)
        .withColumn("cold", heating_degrees("outdoor_temperature"))
        .withColumns(
            {
                "days": count("*").over(hour_window),
                "extra_cold": coalesce_zero(degrees - avg(degrees).over(hour_window)),
                "extra_load": load - avg(load).over(hour_window),
            }
        )
        .withColumn("weather_va", greatest(slope, lit(0.0)) * centred_degrees)
        .withColumn("expected_va", greatest(predicted, lit(0.0)))
        .select(
            METER,
            "hour_start",
            "outdoor_temperature",
            load.alias("actual_va"),
            expected,
            F.round((load - expected) / (scale * scale_inflation), 6).alias("score"),
        )
    )


def consumption_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Rank each home's anomalous hours by absolute score, given the time of day and weather."""
    tables = read_tables(spark, data_dir, "meter_readings", "temperature_log", "rooms")
    rank_window = Window.partitionBy(METER).orderBy(F.abs("score").desc(), "hour_start")
    return (
        score_hourly_anomalies(*tables)
        .where(F.abs("score") >= min_score)
        .withColumn("anomaly_rank", row_number().over(rank_window))
    )


def _with_fleet_profile(hourly: DataFrame) -> DataFrame:
    """Add `fleet_shape`: other homes' relative load at that hour of day, or 1 if there are none."""
    relative_load = try_divide(
        "mean_va", avg("mean_va").over(Window.partitionBy(METER))
    )
    clipped = least(greatest(relative_load, lit(0.0)), lit(_MAX_RELATIVE_LOAD))
    hourly = cut_lineage(
        hourly.withColumns({"hour": hour_of_day("hour_start"), "relative": clipped})
    )
    fleet_totals = hourly.groupBy("hour").agg(
        F.sum("relative").alias("sum"), count("*").alias("count")
    )
    hour_window = Window.partitionBy(METER, "hour")
    profile = (col("sum") - F.sum("relative").over(hour_window) + 1) / (
        col("count") - count("*").over(hour_window) + 1
    )
    return hourly.join(materialize_for_join(fleet_totals), "hour").withColumn(
        "fleet_shape", profile
    )


def _with_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Join outdoor temperatures, falling back to the fleet's hourly mean where a home has none."""
    weather = cut_lineage(weather)
    fleet_means = weather.groupBy("hour_start").agg(
        avg("outdoor_temperature").alias("fleet_mean")
    )
    return (
        hourly.join(weather, [METER, "hour_start"], "left")
        .join(materialize_for_join(fleet_means), "hour_start", "left")
        .withColumn(
            "outdoor_temperature", coalesce("outdoor_temperature", "fleet_mean")
        )
    )
