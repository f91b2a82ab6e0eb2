"""Maintain stored power windows: upsert feed results and apply late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wattloom.functions.clock import floor_time, utc_day
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    SUMMARY_AGGREGATES,
    SUMMARY_SCHEMA,
    build_marked_samples,
    merge_summaries,
    order_by_arrival,
    power_measure_columns,
    window_length_ms,
)
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.skew import join_lookup
from wattloom.schemas import METER, POWER_BODY
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.keyed_table import KeyedTable
from wattloom.sinks.quarantine import screened
from wattloom.sources.tables import read_table
from wattloom.workspace import cut_lineage, resolve_output_folder


class PowerResultTable:
    """One result per series and window, keeping the entire row with the latest `observed_at`.

    Ties prefer feed messages over log rows, then the later message. Conflicts are resolved by
    taking a maximum, so merges are idempotent and independent of batching and order.
    """

    _PRECEDENCE = (
        "observed_at",
        "feed_seq",
        "current_summ_delivered",
        "power_consumed",
        "apparent_power",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = DEFAULT_WINDOW_MINUTES,
    ):
        self._window_start = floor_time("observed_at", window_length_ms(window_minutes))
        self._table = KeyedTable(
            spark,
            path,
            "series_key STRING, window_start TIMESTAMP, observed_at TIMESTAMP, "
            "current_summ_delivered BIGINT, power_consumed BIGINT, apparent_power DOUBLE, "
            "feed_seq BIGINT",
            keys=["series_key", "window_start"],
            partition=utc_day("window_start").alias("day"),
        )

    def merge(self, results: DataFrame) -> None:
        """Upsert log or feed results. Feed results are identified by having a `seq`."""
        windowed_results = results.withColumn("window_start", self._window_start)
        self._table.merge(
            windowed_results.withColumnRenamed("seq", "feed_seq"), self._resolve
        )

    def read(self) -> DataFrame:
        origin = when(col("feed_seq").isNull(), "stored").otherwise("feed")
        return self._table.read().withColumn("origin", origin).drop("feed_seq")

    def _resolve(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            existing.unionByName(changes, allowMissingColumns=True)
            .groupBy(*self._table.keys)
            .agg(F.max(struct(*self._PRECEDENCE)).alias("winner"))
            .select(*self._table.keys, "winner.*")
        )


class CorrectableWindows:
    """Closed windows per meter, stored as summaries so that late readings can be merged in."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            f"{METER} STRING, window_start TIMESTAMP, {SUMMARY_SCHEMA}, late_samples BIGINT",
            keys=[METER, "window_start"],
            partition=utc_day("window_start").alias("day"),
        )

    def store(self, windows: DataFrame) -> None:
        """Insert windows with their values at closing time, skipping any that already exist."""
        self._table.insert(windows.withColumn("late_samples", lit(0)))

    def correct(self, late_samples: DataFrame) -> None:
        """Merge late readings, given as single-sample summaries in successive `seq` ranges."""
        self._table.merge(
            late_samples.withColumn("late_samples", col("samples")), self._fold_in
        )

    def read(self) -> DataFrame:
        late_count = col("late_samples")
        outcome = (
            when(late_count == 0, "unchanged")
            .when(late_count == col("samples"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            *self._table.keys,
            *power_measure_columns(),
            "samples",
            late_count,
            outcome.alias("outcome"),
        )

    def _fold_in(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge only samples above each window's stored `last_seq`, to avoid double counting."""
        keys = self._table.keys
        high_water_marks = existing.select(*keys, col("last_seq").alias("held_seq"))
        is_new = col("held_seq").isNull() | (col("last_seq") > col("held_seq"))
        new_samples = (
            join_lookup(changes, high_water_marks, keys, "left")
            .where(is_new)
            .select(*existing.columns)
        )
        return merge_summaries(
            existing.unionByName(new_samples), *keys, late_samples=F.sum
        )


def power_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Upsert the power feed into the stored windows, keeping each one's most complete version."""
    folder = resolve_output_folder(spark, "power_feed_upsert", output_dir)
    table = PowerResultTable(spark, f"{folder}/merged_power")
    table.merge(read_table(spark, data_dir, "power_log"))
    decoded = decode_feed(read_table(spark, data_dir, "power_feed"), POWER_BODY)
    columns = [col("feed_key").alias("series_key"), *shapes.power_columns()]
    quarantine = FolderSink(f"{folder}/power_feed_quarantine")
    with screened(decoded, columns, quarantine, resolve_load_name(load)) as results:
        table.merge(results)
    return table.read()


def power_late_correction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store windows closed with no grace period, then correct those affected by late readings."""
    folder = resolve_output_folder(spark, "power_late_correction_upsert", output_dir)
    readings = select_known_meter_readings(
        read_table(spark, data_dir, "meter_readings"), *SAMPLED_FIELDS
    )
    samples = cut_lineage(
        build_marked_samples(order_by_arrival(readings, [METER]))
        .rows.where("closed")
        .select(METER, "window_start", "late", *SUMMARY_AGGREGATES)
    )
    table = CorrectableWindows(spark, f"{folder}/corrected_power")
    table.store(merge_summaries(samples.where(~col("late")), METER, "window_start"))
    table.correct(samples.where("late"))
    return table.read()
