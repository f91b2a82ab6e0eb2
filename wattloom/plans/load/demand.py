"""Electrical demand metrics: hourly means, peaks, standby load, quantiles and fleet totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    window,
)

from wattloom.functions.clock import HOUR_MS, MINUTE_MS, floor_time, shift, utc_day
from wattloom.operators.intervals import split_spans
from wattloom.operators.power_windows import DEFAULT_WINDOW_MINUTES, window_length_ms
from wattloom.operators.ranks import value_at_quantile, build_cumulative_histogram
from wattloom.operators.readings import loads
from wattloom.operators.series import Series, lead
from wattloom.schemas import METER
from wattloom.sources.tables import read_table
from wattloom.workspace import materialize_for_join, cut_lineage

_QUANTILES = {"p50_va": 0.5, "p90_va": 0.9, "p99_va": 0.99}


def compute_time_weighted_hourly_load(
    readings: DataFrame, max_hold_minutes: int = 15
) -> DataFrame:
    """Compute the time-weighted mean load per meter and hour.

    Each value is held until the meter's next reading, for at most `max_hold_minutes`. Among
    readings with the same timestamp, all but the last get zero weight, which deduplicates them.
    """
    series = Series.of(loads(readings), [METER], ["ts", "seq"]).scan(next_ts=lead("ts"))
    valid_until = least("next_ts", shift("ts", max_hold_minutes * MINUTE_MS))
    overlap_ms = col("overlap_ms")
    return (
        split_spans(series.rows, "ts", valid_until, HOUR_MS)
        .groupBy(METER, col("period_start").alias("hour_start"))
        .agg(
            (F.sum(col("apparent_power") * overlap_ms) / F.sum(overlap_ms)).alias(
                "mean_va"
            ),
            F.sum(overlap_ms).alias("covered_ms"),
        )
    )


def compute_fleet_totals(
    readings: DataFrame, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Sum per-meter mean loads in each window, so that reporting rate does not bias the total."""
    window_start = floor_time("ts", window_length_ms(window_minutes)).alias(
        "window_start"
    )
    return (
        loads(readings)
        .groupBy(window_start, METER)
        .agg(avg("apparent_power").alias("va"))
        .groupBy("window_start")
        .agg(
            count("*").alias("meters"),
            F.sum("va").alias("total_va"),
            F.min(struct(-col("va"), METER))[METER].alias("top_meter"),
            F.max("va").alias("top_va"),
        )
    )


def find_top_daily_peaks(
    readings: DataFrame, top_n: int = 3, min_samples: int = 2
) -> DataFrame:
    """Find each meter's `top_n` highest daily demand peaks.

    Readings are pre-aggregated into 10-minute buckets before fan-out to sliding 30-minute windows.
    """
    buckets = (
        loads(readings)
        .groupBy(METER, floor_time("ts", 10 * MINUTE_MS).alias("cell"))
        .agg(F.sum("apparent_power").alias("total_va"), count("*").alias("samples"))
    )
    windows = buckets.groupBy(METER, window("cell", "30 minutes", "10 minutes")).agg(
        (F.sum("total_va") / F.sum("samples")).alias("demand_va"),
        F.sum("samples").alias("samples"),
    )
    peak_sort_key = struct(
        -col("demand_va"),
        col("window.start").alias("window_start"),
        "demand_va",
        "samples",
    )
    return (
        windows.where(col("samples") >= min_samples)
        .groupBy(METER, utc_day("window.start"))
        .agg(F.min(peak_sort_key).alias("peak"))
        .withColumn(
            "peak_rank", row_number().over(Window.partitionBy(METER).orderBy("peak"))
        )
        .where(col("peak_rank") <= top_n)
        .select(
            METER, "peak_rank", "peak.window_start", "peak.demand_va", "peak.samples"
        )
    )


def compute_daily_standby(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute each meter's exact daily 10th-percentile load and its fleet percentile rank that day."""
    positive_loads = (
        loads(readings)
        .where(col("apparent_power") > 0)
        .withColumn("day", utc_day("ts"))
    )
    value_count = col("copies")
    daily_stats = cut_lineage(
        build_cumulative_histogram(positive_loads, [METER, "day"], "apparent_power")
        .rows.groupBy(METER, "day")
        .agg(
            F.sum(value_count).alias("samples"),
            F.max(value_at_quantile("apparent_power", one_in=10)).alias("standby_va"),
            (F.sum(col("apparent_power") * value_count) / F.sum(value_count)).alias(
                "mean_va"
            ),
        )
        .where(col("samples") >= min_samples)
    )
    percentile_ranks = build_cumulative_histogram(
        daily_stats, ["day"], "standby_va"
    ).rows.select(
        "day",
        "standby_va",
        (col("below") / col("group_size")).alias("fleet_share_below"),
    )
    ranked = daily_stats.join(
        materialize_for_join(percentile_ranks), ["day", "standby_va"]
    )
    return ranked.select(*daily_stats.columns, "fleet_share_below")


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate daily load quantiles per meter and for the fleet in a single pass."""
    estimates = percentile_approx(
        "apparent_power", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        loads(readings)
        .withColumn("day", utc_day("ts"))
        .groupingSets([["day", METER], ["day"]], "day", METER)
        .agg(count("*").alias("samples"), estimates.alias("estimates"))
        .select(
            "day",
            when(col(METER).isNull(), "fleet").otherwise("meter").alias("scope"),
            coalesce(METER, lit("")).alias(METER),
            "samples",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def time_weighted_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's hourly mean load, time-weighted to avoid bias from bursts and duplicates."""
    return compute_time_weighted_hourly_load(
        read_table(spark, data_dir, "meter_readings")
    )


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the load of all meters per window and identify the largest contributor."""
    return compute_fleet_totals(read_table(spark, data_dir, "meter_readings"))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's three highest daily peaks over sliding 30-minute windows."""
    return find_top_daily_peaks(read_table(spark, data_dir, "meter_readings"))


def standby_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home's always-on load per day and compare it with the fleet."""
    return compute_daily_standby(read_table(spark, data_dir, "meter_readings"))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 load per day, for each meter and for the whole fleet."""
    return estimate_daily_quantiles(read_table(spark, data_dir, "meter_readings"))
