"""Relate each home's electrical load to its outdoor temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from wattloom.functions.clock import HOUR_MS, elapsed_ms
from wattloom.functions.units import heating_degrees
from wattloom.operators.intervals import as_of_join
from wattloom.operators.readings import (
    hourly_loads,
    hourly_outdoor_temperatures,
    is_plausible_climate,
    select_outdoor_rooms,
)
from wattloom.operators.skew import join_lookup
from wattloom.schemas import METER
from wattloom.sources.tables import read_tables
from wattloom.workspace import cut_lineage

_TABLES = ("meter_readings", "temperature_log", "rooms")


def attach_outdoor_temperature(
    readings: DataFrame,
    temperature_log: DataFrame,
    rooms: DataFrame,
    max_age_hours: int = 2,
) -> DataFrame:
    """As-of join each reading to its home's latest outdoor temperature within `max_age_hours`.

    No reading is dropped or duplicated. Ties are broken by lowest room, then highest temperature.
    """
    outdoor_temperatures = cut_lineage(
        join_lookup(
            temperature_log.where(is_plausible_climate()),
            select_outdoor_rooms(rooms),
            ["room"],
        )
        .groupBy(METER, "observed_at")
        .agg(F.min(struct("room", -col("temperature"), "temperature")).alias("chosen"))
        .select(METER, "chosen.room", "observed_at", "chosen.temperature")
    )
    events = readings.select("seq", "ts", METER, "apparent_power")
    is_fresh = elapsed_ms("outdoor.observed_at", "ts") <= max_age_hours * HOUR_MS
    return (
        as_of_join(events, outdoor_temperatures, METER, "observed_at", "outdoor")
        .withColumn("outdoor", when(is_fresh, col("outdoor")))
        .select(*events.columns, "outdoor.*")
    )


def fit_heating_lines(
    readings: DataFrame,
    temperature_log: DataFrame,
    rooms: DataFrame,
    min_hours: int = 24,
) -> DataFrame:
    """Fit a least-squares regression of hourly load on heating degrees for each home.

    Homes with fewer than `min_hours` hours or too little variation in either value are excluded.
    """
    load = col("mean_va")
    degrees = heating_degrees("outdoor_temperature")
    has_variation = (F.max(degrees) - F.min(degrees) > 1) & (
        F.max(load) - F.min(load) > 1
    )
    return (
        hourly_loads(readings)
        .join(
            hourly_outdoor_temperatures(temperature_log, rooms), [METER, "hour_start"]
        )
        .groupBy(METER)
        .agg(
            count("*").alias("hours"),
            regr_slope(load, degrees).alias("va_per_degree"),
            regr_intercept(load, degrees).alias("base_va"),
            regr_r2(load, degrees).alias("r_squared"),
            has_variation.alias("varies"),
        )
        .where(col("varies") & (col("hours") >= min_hours))
        .drop("varies")
    )


def power_with_outdoor_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each meter reading with the outdoor temperature last measured at its home."""
    return attach_outdoor_temperature(*read_tables(spark, data_dir, *_TABLES))


def heating_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each home's load on heating degrees to separate base load from heating load."""
    return fit_heating_lines(*read_tables(spark, data_dir, *_TABLES))
