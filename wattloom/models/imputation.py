"""Impute missing hourly temperature readings.

Each estimate starts from linear interpolation across the gap, then applies three corrections: the
room's daily seasonality, concurrent deviations in the home's other rooms, and the curvature around
the gap. Their weights are learned by masking each observed hour, once alone and once in the middle
of a longer gap. Every tenth hour is held out from both features and training, and is used to
measure the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from wattloom.functions.clock import HOUR_MS, periods_since_epoch
from wattloom.functions.units import coalesce_zero, snap_to_zero
from wattloom.models.regression import fit_ridge, report_errors, weighted_sum
from wattloom.operators.readings import MAX_CELSIUS, MIN_CELSIUS, is_plausible_climate
from wattloom.schemas import METER
from wattloom.sources.tables import read_tables
from wattloom.workspace import cut_lineage, resolve_output_folder

HOLDOUT_INTERVAL_HOURS = 10
_FAR_HOURS = 4
_FEATURES = (
    "rhythm_if_short",
    "rhythm_if_long",
    "home_if_short",
    "home_if_long",
    "curve",
)


def impute_hours(
    temperature_log: DataFrame, rooms: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return estimates for held-out and missing hours between observations, and model weights."""
    hourly = cut_lineage(_with_home(_build_hourly_grid(temperature_log), rooms))
    examples = cut_lineage(_with_neighbour_features(_with_other_room_deviation(hourly)))
    known = col("known")
    weights = fit_ridge(
        examples.where(known.isNotNull()), _FEATURES, known - col("line")
    )
    estimate = col("line") + weighted_sum(weights)
    estimates = examples.where(known.isNull()).select(
        "room",
        timestamp_millis(col("hour") * HOUR_MS).alias("hour_start"),
        least(greatest(estimate, lit(MIN_CELSIUS)), lit(MAX_CELSIUS)).alias("estimate"),
        snap_to_zero(col("hidden")).alias("actual"),
        snap_to_zero(col("baseline")).alias("baseline"),
    )
    return estimates, weights


def temperature_gap_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each room's missing hours and record the model and room-mean baseline errors."""
    path = f"{resolve_output_folder(spark, 'temperature_gap_imputation', output_dir)}/imputation_errors"
    estimates, weights = impute_hours(
        *read_tables(spark, data_dir, "temperature_log", "rooms")
    )
    report_errors(estimates, "actual", "estimate", "baseline", weights, path)
    return estimates


def _build_hourly_grid(temperature_log: DataFrame) -> DataFrame:
    """Build one row per room and hour, with its `known` or held-out (`hidden`) value.

    `rhythm` is the daily seasonality: that hour's average deviation from the 24-hour moving mean
    on all other days.
    """
    hour, known = col("hour"), col("known")
    gap_end = (
        lead("measured_hour").over(Window.partitionBy("room").orderBy("measured_hour"))
        - 1
    )
    value = when(hour == col("measured_hour"), col("value"))
    is_holdout = pmod(hour, lit(HOLDOUT_INTERVAL_HOURS)) == 0
    hour_window = Window.partitionBy("room", pmod(hour, lit(24)))
    detrended = col("above_day")
    rolling_window = Window.partitionBy("room").orderBy(hour).rowsBetween(-12, 11)
    total = F.sum(detrended).over(hour_window)
    num_days = F.count(detrended).over(hour_window)
    return (
        temperature_log.where(is_plausible_climate())
        .groupBy(
            "room", periods_since_epoch("observed_at", HOUR_MS).alias("measured_hour")
        )
        .agg(avg("temperature").alias("value"))
        .withColumn("until", coalesce(gap_end, "measured_hour"))
        .withColumn("hour", explode(sequence("measured_hour", "until")))
        .select(
            "room",
            hour,
            when(~is_holdout, value).alias("known"),
            when(is_holdout, value).alias("hidden"),
        )
        .withColumn("baseline", avg(known).over(Window.partitionBy("room")))
        .withColumn("above_day", known - avg(known).over(rolling_window))
        .withColumn(
            "rhythm", coalesce_zero(_leave_one_out_mean(detrended, total, num_days))
        )
    )


def _with_home(hourly: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add a `home` grouping key of meter and outdoor flag; unmetered rooms each get their own."""
    home_key = struct(
        METER, "outdoor", when(col(METER).isNull(), col("room")).alias("alone")
    )
    return hourly.join(rooms, "room", "left").select(
        *hourly.columns, home_key.alias("home")
    )


def _with_other_room_deviation(hourly: DataFrame) -> DataFrame:
    """Add `others`: the mean deviation of the home's other rooms from their seasonal baselines."""
    deviation = col("known") - col("baseline") - col("rhythm")
    home_totals = hourly.groupBy("home", "hour").agg(
        F.sum(deviation).alias("departures"), F.count(deviation).alias("rooms")
    )
    other_room_deviation = _leave_one_out_mean(
        deviation, col("departures"), col("rooms")
    )
    return hourly.join(home_totals, ["home", "hour"]).withColumn(
        "others", other_room_deviation
    )


def _with_neighbour_features(hourly: DataFrame) -> DataFrame:
    """Add features from the nearest observations on both sides, plus distant ones for training."""
    observation = when(
        col("known").isNotNull(), struct("hour", "known", "rhythm", "others")
    )

    def find_endpoints(min_distance: int) -> Column:
        room_window = Window.partitionBy("room").rowsBetween(
            Window.unboundedPreceding, -min_distance
        )
        last_observation = last(observation, ignorenulls=True)
        return struct(
            last_observation.over(room_window.orderBy(asc("hour"))).alias("before"),
            last_observation.over(room_window.orderBy(desc("hour"))).alias("after"),
        )

    near_features = _build_features(
        "near",
        curve=coalesce_zero(
            _interpolate_linear("near", "known") - _interpolate_linear("far", "known")
        ),
    )
    far_features = when(
        col("known").isNotNull(), _build_features("far", curve=lit(0.0))
    )
    return (
        hourly.withColumns(
            {"near": find_endpoints(1), "far": find_endpoints(_FAR_HOURS)}
        )
        .select(
            "room",
            "hour",
            "known",
            "hidden",
            "baseline",
            inline(array(near_features, far_features)),
        )
        .where(col("line").isNotNull())
    )


def _build_features(endpoints_col: str, curve: Column) -> Column:
    """Build the feature struct, with separate terms for short and long gaps.

    A correction that is mostly noise across a one-hour gap can apply in full across a long one.
    """
    short_gap_weight = 2 / (
        col(f"{endpoints_col}.after.hour") - col(f"{endpoints_col}.before.hour")
    )
    seasonal_correction = col("rhythm") - _interpolate_linear(endpoints_col, "rhythm")
    home_correction = coalesce_zero(
        col("others") - _interpolate_linear(endpoints_col, "others")
    )
    return struct(
        _interpolate_linear(endpoints_col, "known").alias("line"),
        (seasonal_correction * short_gap_weight).alias("rhythm_if_short"),
        (seasonal_correction * (1 - short_gap_weight)).alias("rhythm_if_long"),
        (home_correction * short_gap_weight).alias("home_if_short"),
        (home_correction * (1 - short_gap_weight)).alias("home_if_long"),
        (curve * short_gap_weight).alias("curve"),
    )


def _interpolate_linear(endpoints_col: str, field: str) -> Column:
    """Linearly interpolate `field` at the current hour between the two endpoints."""
    before = col(f"{endpoints_col}.before")
    after = col(f"{endpoints_col}.after")
    fraction = (col("hour") - before["hour"]) / (after["hour"] - before["hour"])
    return before[field] + (after[field] - before[field]) * fraction


def _leave_one_out_mean(value: Column, total: Column, count: Column) -> Column:
    """Compute the group mean excluding `value`, given the full group's sum and count."""
    return try_divide(
        total - coalesce_zero(value), count - value.isNotNull().cast("int")
    )
