"""Backfill the power history from all readings, including late arrivals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from wattloom.functions.clock import MINUTE_MS, floor_time, utc_day
from wattloom.operators.power_windows import (
    SAMPLED_FIELDS,
    merge_summaries,
    power_measure_columns,
    single_sample_summary,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.schemas import METER
from wattloom.sinks.folder import replace_partitions
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_output_folder

RESOLUTION_MINUTES = (10, 60, 1440)


def windows_at_resolutions(
    readings: DataFrame, resolution_minutes: Sequence[int] = RESOLUTION_MINUTES
) -> DataFrame:
    """Aggregate the readings once at the GCD of the resolutions, then roll up to each one."""
    samples = select_known_meter_readings(readings, *SAMPLED_FIELDS).withColumns(
        single_sample_summary(math.gcd(*resolution_minutes))
    )
    base_windows = merge_summaries(samples, METER, "window_start")
    exploded_windows = base_windows.withColumn(
        "window_minutes", explode(lit(list(resolution_minutes)))
    ).withColumn(
        "window_start",
        floor_time("window_start", col("window_minutes").cast("long") * MINUTE_MS),
    )
    group_keys = ["window_minutes", METER, "window_start"]
    return merge_summaries(exploded_windows, *group_keys).select(
        *group_keys, "samples", *power_measure_columns()
    )


def power_backfill_resolutions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 10-minute, hourly and daily windows, partitioned by window length and day.

    A rerun overwrites the partitions it covers.
    """
    path = f"{resolve_output_folder(spark, 'power_backfill_resolutions', output_dir)}/power_windows"
    windows = windows_at_resolutions(read_table(spark, data_dir, "meter_readings"))
    windows_with_day = windows.withColumn("day", utc_day("window_start"))
    replace_partitions(windows_with_day, path, "window_minutes", "day")
    return (
        spark.read.schema(windows_with_day.schema)
        .parquet(path)
        .select(*windows.columns)
    )
