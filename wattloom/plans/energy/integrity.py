"""Data quality checks for meter counters and the energy totals derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.functions.clock import floor_time
from wattloom.functions.units import coalesce_zero
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    aggregate_accepted_windows,
    build_marked_samples,
    order_by_arrival,
    window_length_ms,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.series import Series, lead, latest_before, lag
from wattloom.plans.energy.steps import (
    MAX_STEP_WH,
    compute_counter_deltas,
    select_counter_readings,
)
from wattloom.schemas import METER
from wattloom.sources.tables import read_table


def classify_faults(readings: DataFrame) -> DataFrame:
    """Return faulty counter readings, labelled with their fault type.

    Missing values are identified first, then spikes. Each remaining reading is compared with the
    latest earlier reading that is neither missing nor a spike.
    """
    wh = col("wh")
    counter_readings = select_counter_readings(readings)
    deduplicated = counter_readings.groupBy(METER, "ts", "wh").agg(
        F.min("seq").alias("seq")
    )
    missing = deduplicated.where(wh <= 0).withColumn("fault", lit("missing"))

    is_spike = (wh - col("before") > MAX_STEP_WH) & (wh - col("after") > MAX_STEP_WH)
    delta_wh = wh - col("sound_wh")
    fault = (
        when(col("spike"), "spike")
        .when(delta_wh < -MAX_STEP_WH, "reset")
        .when(delta_wh < 0, "backstep")
        .when(delta_wh > MAX_STEP_WH, "jump")
    )
    classified = (
        Series.of(
            deduplicated.where(wh > 0), [METER], ["ts", "seq"], like=counter_readings
        )
        .scan(before=lag(wh), after=lead(wh))
        .with_columns(spike=coalesce(is_spike, lit(False)))
        .scan(sound_wh=latest_before(when(~col("spike"), wh)))
        .with_columns(fault=fault, previous_wh=when(~col("spike"), col("sound_wh")))
    )
    return (
        classified.rows.where(col("fault").isNotNull())
        .unionByName(missing, allowMissingColumns=True)
        .select("seq", METER, "ts", "fault", "wh", "previous_wh")
    )


def reconcile(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Compare windowed energy with counter deltas per meter, using a union to avoid a join."""
    arrival_series = order_by_arrival(
        select_known_meter_readings(readings, *SAMPLED_FIELDS), [METER]
    )
    windows = aggregate_accepted_windows(
        build_marked_samples(arrival_series, window_minutes)
    ).select(
        METER, when(col("closed"), col("max_wh") - col("min_wh")).alias("reported_wh")
    )
    crosses_window_boundary = col("previous_ts") < floor_time(
        "ts", window_length_ms(window_minutes)
    )
    deltas = compute_counter_deltas(readings).select(
        METER,
        col("step_wh").alias("counter_wh"),
        when(crosses_window_boundary, col("step_wh")).alias("between_windows_wh"),
    )
    sum_columns = ("reported_wh", "counter_wh", "between_windows_wh")
    return (
        windows.unionByName(deltas, allowMissingColumns=True)
        .groupBy(METER)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in sum_columns])
        .withColumn("difference_wh", col("reported_wh") - col("counter_wh"))
    )


def counter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing counters, spikes, resets, jumps and small decreases."""
    return classify_faults(read_table(spark, data_dir, "meter_readings"))


def energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the energy reported by power windows with each counter's actual increase."""
    return reconcile(read_table(spark, data_dir, "meter_readings"))
