"""Reports on each meter's power windows: samples, running aggregates and open windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from wattloom.functions.clock import elapsed_ms
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    SUMMARY_AGGREGATES,
    build_marked_samples,
    aggregate_closed_windows,
    merge_summaries,
    order_by_arrival,
    power_measure_columns,
    single_sample_summary,
    window_length_ms,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.runs import drop_unchanged
from wattloom.operators.series import Series, highest_before, sum_before
from wattloom.schemas import METER
from wattloom.sources.tables import read_table


def filter_changed_readings(readings: DataFrame) -> DataFrame:
    """Return readings whose counter differs from the meter's previous arrival, with all columns."""
    return drop_unchanged(order_by_arrival(readings, [METER])).rows


def aggregate_changed_readings(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Aggregate closed windows, excluding unchanged readings from both samples and stream time."""
    series = order_by_arrival(
        select_known_meter_readings(readings, *SAMPLED_FIELDS), [METER]
    )
    windows = aggregate_closed_windows(drop_unchanged(series), window_minutes)
    return windows.select(METER, "window_start", "samples", *power_measure_columns())


def collect_window_samples(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Collect all accepted samples of each window into arrays in arrival order.

    Each row holds an entire window. Use `compute_running_results` for one row per sample.
    """
    sample = struct("seq", col("max_wh").alias("wh"), col("total_va").alias("va"))
    return (
        _accepted_samples(readings, window_minutes)
        .rows.groupBy(METER, "window_start")
        .agg(
            sort_array(collect_list(sample)).alias("listed"),
            (F.max("max_wh") - F.min("min_wh")).alias("power_consumed"),
            avg("total_va").alias("apparent_power"),
        )
        .select(
            METER,
            "window_start",
            col("listed.wh").alias("wh_values"),
            col("listed.va").alias("power_values"),
            "power_consumed",
            "apparent_power",
        )
    )


def compute_running_results(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Compute each window's running aggregates after every accepted reading."""
    windows = _accepted_samples(readings, window_minutes).subdivide("window_start")
    running_aggregates = windows.scan(
        samples_before=sum_before("samples"),
        va_before=sum_before("total_va"),
        latest_before=highest_before("observed_at"),
        max_before=highest_before("max_wh"),
        negated_min_before=highest_before(-col("min_wh")),
    ).with_columns(
        samples=col("samples_before") + col("samples"),
        total_va=col("va_before") + col("total_va"),
        observed_at=greatest("latest_before", "observed_at"),
        max_wh=greatest("max_before", "max_wh"),
        min_wh=least(-col("negated_min_before"), "min_wh"),
    )
    return running_aggregates.rows.select(
        "seq", METER, "window_start", "samples", *power_measure_columns()
    )


def aggregate_open_windows(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Aggregate each meter's latest window. Its readings cannot be late, so no sort is needed."""
    known_readings = select_known_meter_readings(readings, *SAMPLED_FIELDS)
    windows = merge_summaries(
        known_readings.withColumns(single_sample_summary(window_minutes)),
        METER,
        "window_start",
    )
    latest_windows = windows.groupBy(METER).agg(
        F.max(struct("window_start", *SUMMARY_AGGREGATES)).alias("last")
    )
    max_event_time = known_readings.agg(F.max("ts")).scalar()
    overdue_ms = elapsed_ms("window_start", max_event_time) - window_length_ms(
        window_minutes
    )
    return latest_windows.select(METER, "last.*").select(
        METER,
        "window_start",
        "samples",
        *power_measure_columns(),
        greatest(overdue_ms, lit(0)).alias("waiting_ms"),
    )


def dedup_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the readings whose counter has not changed since the meter's previous reading."""
    readings = read_table(spark, data_dir, "meter_readings")
    return filter_changed_readings(readings.select("seq", "ts", METER, *SAMPLED_FIELDS))


def power_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's closed windows after dropping readings with an unchanged counter."""
    return aggregate_changed_readings(read_table(spark, data_dir, "meter_readings"))


def window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counter and load samples in each window, for debugging suspicious results."""
    return collect_window_samples(read_table(spark, data_dir, "meter_readings"))


def window_running_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each window's result changed with every accepted reading."""
    return compute_running_results(read_table(spark, data_dir, "meter_readings"))


def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's open window and how long it has stayed open past its end."""
    return aggregate_open_windows(read_table(spark, data_dir, "meter_readings"))


def _accepted_samples(readings: DataFrame, window_minutes: int) -> Series:
    series = order_by_arrival(
        select_known_meter_readings(readings, *SAMPLED_FIELDS), [METER]
    )
    return build_marked_samples(series, window_minutes).where(~col("late"))
