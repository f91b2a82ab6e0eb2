"""Detect persistent level shifts in a home's consumption by binary segmentation of hourly load."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from wattloom.functions.aggregates import array_sum
from wattloom.operators.readings import hourly_loads
from wattloom.schemas import METER
from wattloom.sources.tables import read_table

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MIN_HOURS = 24
_MIN_GAIN_SHARE = 0.1
_MIN_GAIN = 1.0
_TIE_TOLERANCE = 1e-12


def segment_by_load_level(
    readings: DataFrame, min_hours: int = DEFAULT_MIN_HOURS
) -> DataFrame:
    """Segment each meter's load. Hourly pre-aggregation caps a series at 8,784 values per year."""

    @pandas_udf("array<int>")
    def find_bounds_udf(series: pd.Series) -> pd.Series:
        return series.map(lambda values: _find_segment_bounds(values, min_hours))

    def summarize_segment(start: Column, index: Column) -> Column:
        length = col("bounds")[index + 1] - start
        segment = F.slice("series", start + 1, length)
        return struct(
            array_min(segment["hour_start"]).alias("first_hour"),
            array_max(segment["hour_start"]).alias("last_hour"),
            length.cast("long").alias("hours"),
            (array_sum(segment["mean_va"]) / length).alias("mean_va"),
        )

    return (
        hourly_loads(readings)
        .groupBy(METER)
        .agg(sort_array(collect_list(struct("hour_start", "mean_va"))).alias("series"))
        .withColumn("bounds", find_bounds_udf("series.mean_va"))
        .select(
            METER,
            inline(
                transform(F.slice("bounds", 1, F.size("bounds") - 1), summarize_segment)
            ),
        )
    )


def load_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's history at persistent level shifts in consumption."""
    return segment_by_load_level(read_table(spark, data_dir, "meter_readings"))


def _find_segment_bounds(values: np.ndarray, min_size: int) -> list[int]:
    """Return the start index of each segment, followed by the length of the series."""
    bounds = {0, len(values)}
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(values[start:end], min_size):
            bounds.add(start + split)
            pending += [(start, start + split), (start + split, end)]
    return sorted(bounds)


def _find_best_split(values: np.ndarray, min_size: int) -> int | None:
    """Return the earliest split that minimizes squared error, or None if the gain is too small."""
    size = len(values)
    splits = np.arange(min_size, size - min_size + 1)
    if not splits.size:
        return None
    centred = values - values.mean()
    gains = np.cumsum(centred)[splits - 1] ** 2 * size / (splits * (size - splits))
    best_gain = gains.max()
    if best_gain <= max(_MIN_GAIN, _MIN_GAIN_SHARE * (centred**2).sum()):
        return None
    return int(splits[np.argmax(gains >= best_gain * (1 - _TIE_TOLERANCE))])
