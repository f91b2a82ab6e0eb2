"""Indoor climate events: periods of high humidity and sudden temperature drops.

Outdoor rooms are filtered out last, from the small result set. Filtering them first would join the
full history by room with a lookup table that is too large to broadcast for a large fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    unix_millis,
    when,
)

from wattloom.functions.clock import HOUR_MS, MINUTE_MS, elapsed_ms, floor_ms
from wattloom.functions.units import to_centidegrees
from wattloom.operators.readings import (
    exclude_outdoor_rooms,
    is_plausible_climate,
    build_room_series,
)
from wattloom.operators.runs import number_runs
from wattloom.sources.tables import read_table


def find_humid_periods(
    readings: DataFrame,
    min_humidity: float = 70.0,
    max_gap_hours: int = 2,
    min_hours: int = 3,
) -> DataFrame:
    """Find runs of humid samples per room. A sample below the threshold or a long gap ends a run."""

    def continues_humid_run(previous: Column, current: Column) -> Column:
        gap_ms = elapsed_ms(previous["observed_at"], current["observed_at"])
        return (previous["humidity"] >= min_humidity) & (
            gap_ms <= max_gap_hours * HOUR_MS
        )

    samples = build_room_series(
        readings.where(col("humidity") > 0), F.max("humidity").alias("humidity")
    )
    return (
        number_runs(samples, "observed_at", "humidity", continues=continues_humid_run)
        .rows.where(col("humidity") >= min_humidity)
        .groupBy("room", "run")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("samples"),
            F.max("humidity").alias("max_humidity"),
        )
        .where(elapsed_ms("started_at", "ended_at") >= min_hours * HOUR_MS)
        .drop("run")
    )


def find_sudden_drops(
    readings: DataFrame, lookback_minutes: int = 30, min_drop_centidegrees: int = 200
) -> DataFrame:
    """Find samples far below their room's maximum temperature over the lookback period.

    A sliding window frame would be quadratic in a room's sample rate. Instead, time is bucketed
    into blocks of the lookback length, and each sample gets a copy shifted one block later. The
    lookback maximum then combines two running maxima within a block: one over earlier samples and
    one over later shifted copies. A block holds at most one sample and one copy per millisecond.
    """
    lookback_ms = lookback_minutes * MINUTE_MS
    temperature = col("temperature")
    is_shifted = col("delay_ms") > 0
    timeline = (
        readings.where(is_plausible_climate())
        .groupBy("room", "observed_at")
        .agg(F.max(temperature).alias("temperature"))
        .withColumn("delay_ms", explode(lit([0, lookback_ms])))
        .withColumn("at", unix_millis("observed_at") + col("delay_ms"))
        .withColumn("block", floor_ms(col("at"), lookback_ms))
    )
    block_window = Window.partitionBy("room", "block")
    preceding_window = block_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    descending_window = block_window.orderBy(desc("at"))
    recent_max = greatest(
        F.max(when(~is_shifted, temperature)).over(preceding_window),
        F.max(when(is_shifted, temperature)).over(descending_window),
    )
    return (
        timeline.withColumn("recent_max", recent_max)
        .where(
            ~is_shifted
            & (
                to_centidegrees("recent_max") - to_centidegrees("temperature")
                >= min_drop_centidegrees
            )
        )
        .select("room", "observed_at", "temperature", "recent_max")
    )


def damp_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an indoor room stayed humid long enough to risk mould."""
    humid_periods = find_humid_periods(read_table(spark, data_dir, "temperature_log"))
    return exclude_outdoor_rooms(humid_periods, read_table(spark, data_dir, "rooms"))


def rapid_temperature_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect open windows: indoor readings at least two degrees below the prior 30-minute maximum."""
    drops = find_sudden_drops(read_table(spark, data_dir, "temperature_log"))
    return exclude_outdoor_rooms(drops, read_table(spark, data_dir, "rooms"))
