"""Measure the late data dropped when windows close, with and without a grace period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from wattloom.functions.clock import MINUTE_MS, elapsed_ms, floor_time, shift
from wattloom.functions.units import coalesce_zero
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    order_by_arrival,
    window_length_ms,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.series import highest_before
from wattloom.schemas import METER
from wattloom.sources.tables import read_table

CANDIDATE_GRACE_MINUTES = (0, 1, 5, 10, 60, 1440)


def with_lateness(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Compute each reading's lateness: the meter's stream time on arrival minus the window end.

    `late_ms` is negative for on-time readings, and null for a meter's first reading.
    """
    window_ms = window_length_ms(window_minutes)
    series = order_by_arrival(select_known_meter_readings(readings), [METER])
    window_end = shift(floor_time("ts", window_ms), window_ms)
    return series.scan(stream_time=highest_before("ts")).rows.select(
        "seq",
        METER,
        "ts",
        window_end.alias("window_end"),
        "stream_time",
        elapsed_ms(window_end, "stream_time").alias("late_ms"),
    )


def count_dropped_by_grace_period(
    readings: DataFrame, grace_minutes: Sequence[int] = CANDIDATE_GRACE_MINUTES
) -> DataFrame:
    """Count dropped readings and affected windows for each candidate grace period.

    All candidates are aggregated as separate columns in one pass to avoid duplicating readings.
    """
    dropped_columns = {grace: f"dropped_{grace}" for grace in grace_minutes}
    window_counts = (
        with_lateness(readings)
        .groupBy(METER, "window_end")
        .agg(
            count("*").alias("readings"),
            *[
                count_if(col("late_ms") >= grace * MINUTE_MS).alias(name)
                for grace, name in dropped_columns.items()
            ],
        )
    )
    grace_period_stats = [
        struct(
            lit(grace).alias("grace_minutes"),
            coalesce_zero(F.sum("readings")).alias("readings"),
            coalesce_zero(F.sum(name)).alias("dropped_readings"),
            count("*").alias("windows"),
            count_if(col(name) > 0).alias("damaged_windows"),
            count_if(col(name) == col("readings")).alias("lost_windows"),
        )
        for grace, name in dropped_columns.items()
    ]
    return window_counts.agg(array(*grace_period_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that arrived after their window had closed, and how late each was."""
    return with_lateness(read_table(spark, data_dir, "meter_readings")).where(
        "late_ms >= 0"
    )


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows that would be dropped under each candidate grace period."""
    return count_dropped_by_grace_period(read_table(spark, data_dir, "meter_readings"))
