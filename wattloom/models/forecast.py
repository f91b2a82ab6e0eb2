"""Day-ahead forecasts of each meter's hourly load.

Each forecast starts from the meter's typical load at that hour. A single fleet-wide regression
then learns how much of the previous day's residual carries over. Every past day of every meter is
a training example, with features computed only from earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_millis,
    try_element_at,
    when,
)

from wattloom.functions.clock import DAY_MS, HOUR_MS, hour_of_day, periods_since_epoch
from wattloom.functions.units import coalesce_zero
from wattloom.models.regression import fit_ridge, report_errors, weighted_sum
from wattloom.operators.readings import hourly_loads, loads
from wattloom.schemas import METER
from wattloom.sources.tables import read_table
from wattloom.workspace import cut_lineage, resolve_output_folder

_FEATURES = ("same_hour_excess", "day_excess", "evening_excess")
_EVENING_FROM_HOUR = 21
_EVENING_FADE_HOURS = 12
# Prior weight, in days, that shrinks sparsely observed hours toward the meter's overall mean.
_LEVEL_WEIGHT = 0.25


def forecast_last_day(readings: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Train on earlier days only; return forecasts for the last UTC day and the model weights."""
    test_day = (
        loads(readings).agg(periods_since_epoch(F.max("ts"), DAY_MS)).first()[0] or 0
    )
    examples = cut_lineage(
        _with_lag_features(_build_hourly_grid(hourly_loads(readings), test_day))
    )
    weights = fit_ridge(
        examples.where((col("day") < test_day) & col("actual_va").isNotNull()),
        _FEATURES,
        label=col("actual_va") - col("typical_va"),
        weight=1 / greatest("baseline_va", lit(1.0)),
    )
    predicted = greatest(col("typical_va") + weighted_sum(weights), lit(0.0))
    forecasts = examples.where(col("day") == test_day).select(
        METER,
        timestamp_millis(col("day") * DAY_MS + col("hour") * HOUR_MS).alias(
            "hour_start"
        ),
        predicted.alias("predicted_va"),
        "actual_va",
        "baseline_va",
    )
    return forecasts, weights


def load_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last day's hourly loads and record the model and mean-baseline errors."""
    path = (
        f"{resolve_output_folder(spark, 'load_forecast', output_dir)}/forecast_errors"
    )
    forecasts, weights = forecast_last_day(
        read_table(spark, data_dir, "meter_readings")
    )
    report_errors(forecasts, "actual_va", "predicted_va", "baseline_va", weights, path)
    return forecasts


def _build_hourly_grid(hourly: DataFrame, test_day: int) -> DataFrame:
    """Build 24 hourly rows per meter for the test day and for each day with readings."""
    hour_entry = struct(hour_of_day("hour_start"), struct("mean_va", "samples"))
    reading_day = periods_since_epoch("hour_start", DAY_MS)
    reading = try_element_at("hours", col("hour"))
    return (
        hourly.repartition(METER)
        .withColumn("day", explode(array_distinct(array(reading_day, lit(test_day)))))
        .groupBy(METER, "day")
        .agg(collect_list(when(col("day") == reading_day, hour_entry)).alias("hours"))
        .withColumn("hours", map_from_entries("hours"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            METER,
            "day",
            "hour",
            reading["mean_va"].alias("actual_va"),
            reading["samples"].alias("samples"),
        )
    )


def _with_lag_features(hourly: DataFrame) -> DataFrame:
    """Add lag features. Windows see at most 24 rows per meter and day at any reporting rate."""
    actual = col("actual_va")
    hour = col("hour")
    excess = col("excess")
    history_window = (
        Window.partitionBy(METER)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    hour_window = Window.partitionBy(METER, "hour").orderBy("day")
    hour_history_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    day_window = Window.partitionBy(METER, "day")

    baseline = F.sum(actual * col("samples")).over(history_window) / F.sum(
        "samples"
    ).over(history_window)
    typical = (
        coalesce_zero(F.sum(actual).over(hour_history_window))
        + _LEVEL_WEIGHT * col("baseline_va")
    ) / (count(actual).over(hour_history_window) + _LEVEL_WEIGHT)
    previous_day_load = when(
        lag("day").over(hour_window) == col("day") - 1, lag(actual).over(hour_window)
    )
    evening_excess = avg(when(hour >= _EVENING_FROM_HOUR, excess)).over(day_window)
    return (
        hourly.withColumn("baseline_va", baseline)
        .withColumns({"typical_va": typical, "excess": previous_day_load - typical})
        .withColumns(
            {
                "same_hour_excess": coalesce_zero(excess),
                "day_excess": coalesce_zero(avg(excess).over(day_window)),
                "evening_excess": coalesce_zero(evening_excess)
                * exp(-hour / _EVENING_FADE_HOURS),
            }
        )
        .where(col("baseline_va").isNotNull())
        .drop("samples", "excess")
    )
