"""Disaggregate each home's load into components, using only its own meter readings.

- `always_on`: the baseload, which the load almost never falls below.
- `appliance_<n>`: rising edges of a recurring magnitude, each matched to a similar falling edge at
  any later time. This is the edge matching of Hart, "Nonintrusive appliance load monitoring"
  (1992).
- `heating`: occupant activity is daily or short-lived, while weather persists. Heating is therefore
  the excess over the mildest days' load that is sustained for at least half a day. Nights are
  colder than afternoons by about as much as cold days differ from mild ones, so up to the same
  amount of the daily cycle is also attributed to heating. Continuous heating counts as always on.
- `other`: the residual, so that the components sum to the total.

Readings are first aggregated by minute, so a home's series grows only with elapsed time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wattloom.functions.aggregates import array_sum
from wattloom.functions.clock import MINUTE_MS, periods_since_epoch
from wattloom.functions.units import coalesce_zero
from wattloom.operators.readings import loads
from wattloom.schemas import METER
from wattloom.sources.tables import read_table
from wattloom.workspace import stored

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_HOLD_MINUTES = 30
_BASELOAD_QUANTILE = 0.02
_MIN_EDGE_VA = 300.0
# Noise grows with the load, so an edge must also be at least this fraction of the lower level.
_MIN_EDGE_SHARE = 0.15
_SIZE_TOLERANCE = 0.25
_SIZE_CLASS_RATIO = 1.1
_MIN_ACTIVATIONS = 3
_SPELL_HOURS = 13
# Weather varies daily, whereas a household change is a one-off level shift, so cap the sustained
# heating load at this multiple of the median day-over-day change.
_DAYS_OF_DRIFT = 6
_HOME_SCHEMA = (
    f"{METER} STRING, total_vah DOUBLE, hours DOUBLE, floor_va DOUBLE, weather_vah DOUBLE, "
    "runs ARRAY<STRUCT<va DOUBLE, hours DOUBLE>>"
)


def disaggregate(readings: DataFrame) -> DataFrame:
    """Return the apparent energy in VAh and share of the total for each meter and component."""
    minute_loads = (
        loads(readings)
        .where(col("apparent_power") >= 0)
        .groupBy(METER, periods_since_epoch("ts", MINUTE_MS).alias("minute"))
        .agg(avg("apparent_power").alias("va"))
    )
    homes = stored(
        minute_loads.groupBy(METER).applyInPandas(_analyse_home, _HOME_SCHEMA), "homes"
    )
    appliances = _find_recurring_appliances(homes.select(METER, inline("runs")))
    return _allocate_energy(homes.drop("runs").join(appliances, METER, "left"))


def appliance_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's load into always-on devices, appliances, heating and a residual."""
    return disaggregate(read_table(spark, data_dir, "meter_readings"))


def _analyse_home(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("minute")
    minutes = series["minute"].to_numpy()
    va = series["va"].to_numpy()
    duration_hours = (
        np.diff(minutes, append=minutes[-1] + 1).clip(max=_MAX_HOLD_MINUTES) / 60
    )
    baseload = np.quantile(va, _BASELOAD_QUANTILE)
    activations, background = [], va.copy()
    for start, stop, magnitude in _find_activations(va):
        activations.append({"va": magnitude, "hours": duration_hours[start:stop].sum()})
        background[start:stop] -= magnitude
    heating = _estimate_heating_energy(
        minutes // 60, (background - baseload).clip(0), duration_hours
    )
    row = (
        series[METER].iloc[0],
        (va * duration_hours).sum(),
        duration_hours.sum(),
        baseload,
        heating,
        activations,
    )
    return pd.DataFrame([row])


@dataclass
class _RisingEdge:
    at: int
    size: float
    base: float
    """The background load, excluding this edge's contribution."""


def _find_activations(va: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Yield (start, stop, magnitude) for each matched pair of rising and falling edges.

    A falling edge matches the most recent open rising edge of similar magnitude. A rising edge
    stays open while the load is high enough to still include it.
    """
    deltas = np.diff(va)
    thresholds = np.maximum(_MIN_EDGE_VA, _MIN_EDGE_SHARE * np.minimum(va[1:], va[:-1]))
    edges = np.flatnonzero(np.abs(deltas) >= thresholds) + 1
    open_edges: list[_RisingEdge] = []
    for position, segment_min in zip(
        edges, np.minimum.reduceat(va, edges), strict=True
    ):
        delta = deltas[position - 1]
        matches = [
            i
            for i, edge in enumerate(open_edges)
            if abs(1 + delta / edge.size) <= _SIZE_TOLERANCE
        ]
        if delta > 0:
            open_edges.append(_RisingEdge(position, delta, va[position - 1]))
        elif matches:
            edge = open_edges.pop(matches[-1])
            yield edge.at, position, (edge.size - delta) / 2
            for later_edge in open_edges[matches[-1] :]:
                later_edge.base += delta
        open_edges = [
            edge for edge in open_edges if segment_min >= edge.base + edge.size / 2
        ]


def _estimate_heating_energy(
    hour: np.ndarray, above_baseload: np.ndarray, duration_hours: np.ndarray
) -> float:
    hourly_load = pd.Series(above_baseload).groupby(hour).median()
    min_profile = hourly_load.groupby(hourly_load.index % 24).transform("min")
    # Morphological opening (rolling min, then max) removes peaks shorter than the window.
    eroded = (hourly_load - min_profile).rolling(_SPELL_HOURS, center=True).min()
    sustained = (
        eroded.rolling(_SPELL_HOURS, center=True, min_periods=1).max().fillna(0.0)
    )
    daily_change = (hourly_load - hourly_load.set_axis(hourly_load.index + 24)).dropna()
    drift = daily_change.rolling(_SPELL_HOURS, center=True, min_periods=1).median()
    sustained = sustained.clip(
        upper=_DAYS_OF_DRIFT * drift.abs().median() if len(drift) else 0.0
    )
    heating = sustained + min_profile.clip(upper=sustained.max())
    return float((heating * pd.Series(duration_hours).groupby(hour).sum()).sum())


def _find_recurring_appliances(activations: DataFrame) -> DataFrame:
    """Find appliances as modes of each meter's magnitude histogram, split at gaps and valleys."""
    bin_window = Window.partitionBy(METER).orderBy("size_class")
    activation_count = col("activations")
    min_adjacent_count = least(
        lag(activation_count, 1, 0).over(bin_window),
        lead(activation_count, 1, 0).over(bin_window),
    )
    is_valley = 2 * activation_count < min_adjacent_count
    is_same_mode = (
        lag("size_class").over(bin_window) == col("size_class") - 1
    ) & ~is_valley
    sums = [F.sum(name).alias(name) for name in ("activations", "hours", "vah")]
    appliance = struct((col("vah") / col("hours")).alias("va"), "activations", "vah")
    return (
        activations.withColumns(
            {"activations": lit(1), "vah": col("va") * col("hours")}
        )
        .groupBy(METER, floor(log(_SIZE_CLASS_RATIO, col("va"))).alias("size_class"))
        .agg(*sums)
        .withColumn("starts", when(is_same_mode, 0).otherwise(1))
        .withColumn("hill", F.sum("starts").over(bin_window))
        .groupBy(METER, "hill")
        .agg(*sums)
        .where(activation_count >= _MIN_ACTIVATIONS)
        .groupBy(METER)
        .agg(sort_array(collect_list(appliance)).alias("appliances"))
    )


def _allocate_energy(homes: DataFrame) -> DataFrame:
    """Allocate energy in order of confidence, so no component is negative or double-counted."""
    total = col("total_vah")
    hours = col("hours")
    null_count = lit(None).cast("long")
    always_on = least(col("floor_va") * hours, total)
    detected_vah = coalesce_zero(array_sum("appliances.vah"))
    appliance_vah = least(detected_vah, total - always_on)
    heating = least(coalesce_zero("weather_vah"), total - always_on - appliance_vah)
    other = total - always_on - appliance_vah - heating

    def build_component(
        name: Column | str, va: Column, activations: Column, vah: Column
    ) -> Column:
        return struct(
            lit(name).alias("component"),
            va.alias("typical_va"),
            activations.alias("activations"),
            vah.alias("energy_vah"),
            coalesce_zero(try_divide(vah, total)).alias("share"),
        )

    def build_appliance_component(appliance: Column, index: Column) -> Column:
        name = format_string("appliance_%d", index + 1)
        vah = appliance["vah"] * appliance_vah / detected_vah
        return build_component(name, appliance["va"], appliance["activations"], vah)

    base_components = array(
        build_component("always_on", col("floor_va"), null_count, always_on),
        build_component("heating", heating / hours, null_count, heating),
        build_component("other", other / hours, null_count, other),
    )
    components = coalesce(
        concat(base_components, transform("appliances", build_appliance_component)),
        base_components,
    )
    return homes.select(METER, inline(components))
