"""Shared filters and aggregations for meter readings and temperature rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wattloom.functions.clock import HOUR_MS, floor_time
from wattloom.operators.series import Series
from wattloom.schemas import METER

MIN_CELSIUS = -40.0
MAX_CELSIUS = 80.0


def select_known_meter_readings(
    readings: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `seq`, `ts`, the meter ID and `columns` from readings with a non-null meter ID."""
    return readings.where(col(METER).isNotNull()).select("seq", "ts", METER, *columns)


def loads(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null meter ID and apparent power."""
    return select_known_meter_readings(readings, "apparent_power").where(
        col("apparent_power").isNotNull()
    )


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Return the unweighted mean load `mean_va` and `samples` per meter and UTC `hour_start`."""
    return (
        loads(readings)
        .groupBy(METER, floor_time("ts", HOUR_MS).alias("hour_start"))
        .agg(avg("apparent_power").alias("mean_va"), count("*").alias("samples"))
    )


def is_plausible_climate() -> Column:
    """Return a predicate that rejects sensor glitches and zero placeholders for missing values."""
    return (col("humidity") > 0) & col("temperature").between(MIN_CELSIUS, MAX_CELSIUS)


def build_room_series(df: DataFrame, *aggregates: Column) -> Series:
    """Build a time series per room, merging rows with the same timestamp using `aggregates`."""
    samples = df.groupBy("room", "observed_at").agg(*aggregates)
    return Series.of(samples, ["room"], ["observed_at"], like=df)


def select_outdoor_rooms(rooms: DataFrame) -> DataFrame:
    return rooms.where("outdoor").select("room", METER)


def exclude_outdoor_rooms(df: DataFrame, rooms: DataFrame) -> DataFrame:
    """Filter out the rooms that are listed as outdoor; unlisted rooms are kept."""
    return df.join(select_outdoor_rooms(rooms), "room", "left_anti")


def hourly_outdoor_temperatures(temperatures: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the unweighted mean `outdoor_temperature` per meter and UTC `hour_start`.

    The rooms table grows with the fleet, so rows are pre-aggregated by hour before the join.
    """
    return (
        temperatures.where(is_plausible_climate())
        .groupBy("room", floor_time("observed_at", HOUR_MS).alias("hour_start"))
        .agg(F.sum("temperature").alias("total"), count("*").alias("samples"))
        .join(select_outdoor_rooms(rooms), "room")
        .groupBy(METER, "hour_start")
        .agg((F.sum("total") / F.sum("samples")).alias("outdoor_temperature"))
    )
