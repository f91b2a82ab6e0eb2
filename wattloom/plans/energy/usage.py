"""Energy consumption per half hour, per local day and per tariff."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    trunc,
    when,
)

from wattloom.functions.clock import MINUTE_MS, elapsed_ms, local_day, utc_day
from wattloom.functions.units import coalesce_zero
from wattloom.operators.intervals import as_of_join, split_spans
from wattloom.operators.series import Series, lag
from wattloom.plans.energy.steps import (
    compute_counter_deltas,
    select_counter_readings,
    null_if_implausible,
)
from wattloom.schemas import METER
from wattloom.sources.tables import read_table, read_tables

DEFAULT_ZONE = "Europe/Paris"


def energy_per_day(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sum energy per meter and local day, assigning each whole delta to the later reading's day."""
    daily_energy = (
        compute_counter_deltas(readings)
        .groupBy(METER, local_day("ts", zone).alias("day"))
        .agg(
            coalesce_zero(F.sum("step_wh")).alias("energy_wh"),
            count("step_wh").alias("counted_steps"),
            count_if(col("step_wh").isNull()).alias("skipped_steps"),
        )
    )
    month_to_date_window = Window.partitionBy(METER, trunc("day", "month")).orderBy(
        "day"
    )
    return daily_energy.withColumn(
        "month_to_date_wh", F.sum("energy_wh").over(month_to_date_window)
    )


def monthly_cost(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute energy and cost per meter, month and tariff, without rounding.

    Each delta uses the price in effect for its reported tariff at the time of the reading.
    """
    deduplicated_prices = prices.groupBy("tariff", "valid_from").agg(
        max_by("price_per_kwh", "price_id").alias("per_kwh")
    )
    deltas = (
        compute_counter_deltas(readings, "current_tarif")
        .where(col("step_wh").isNotNull())
        .withColumn("tariff", coalesce("current_tarif", lit("unknown")))
        .select("seq", "ts", METER, "tariff", "step_wh")
    )
    delta_wh = col("step_wh")
    price = col("price.per_kwh")
    cost = delta_wh.cast("decimal(9, 0)") * price * lit(Decimal("0.001"))
    return (
        as_of_join(deltas, deduplicated_prices, "tariff", "valid_from", "price")
        .groupBy(METER, trunc(utc_day("ts"), "month").alias("month"), "tariff")
        .agg(
            F.sum(delta_wh).alias("energy_wh"),
            F.sum(when(price.isNull(), delta_wh).otherwise(0)).alias("unpriced_wh"),
            coalesce_zero(F.sum(cost)).cast("decimal(24, 7)").alias("cost"),
        )
    )


def energy_per_interval(readings: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Prorate each delta across the intervals it overlaps, so that outages leave no gaps."""
    valid_readings = select_counter_readings(readings).where(col("wh") > 0)
    deduplicated = valid_readings.groupBy(METER, "ts").agg(F.max("wh").alias("wh"))
    spans = Series.of(deduplicated, [METER], ["ts"], like=valid_readings).scan(
        since=lag("ts"), previous_wh=lag("wh")
    )
    delta_wh = coalesce_zero(null_if_implausible(col("wh") - col("previous_wh")))
    prorated_wh = (
        delta_wh.cast("double") * col("overlap_ms") / elapsed_ms("since", "ts")
    )
    return (
        split_spans(spans.rows, "since", "ts", interval_minutes * MINUTE_MS)
        .groupBy(METER, col("period_start").alias("interval_start"))
        .agg(
            F.sum(prorated_wh).alias("energy_wh"),
            F.sum("overlap_ms").alias("covered_ms"),
        )
    )


def daily_energy_local(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Report each meter's energy per local day and month to date, skipping resets and spikes."""
    return energy_per_day(read_table(spark, data_dir, "meter_readings"), zone)


def energy_cost_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's energy and its cost per month and tariff."""
    return monthly_cost(
        *read_tables(spark, data_dir, "meter_readings", "tariff_prices")
    )


def interval_energy_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a gap-free half-hourly energy series that sums to each counter's increase."""
    return energy_per_interval(read_table(spark, data_dir, "meter_readings"))
