"""Maintain the temperature history: feed upserts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from wattloom.functions.clock import utc_day
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed
from wattloom.schemas import TEMPERATURE_BODY
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink, replace_partitions
from wattloom.sinks.keyed_table import KeyedTable
from wattloom.sinks.quarantine import screened
from wattloom.sources.tables import read_messages, read_table
from wattloom.workspace import resolve_output_folder

# Listed in tie-break order for log rows with the same room and timestamp.
_VALUE_COLUMNS = ("temperature", "humidity", "battery", "link_quality", "voltage")
_VALUE_SCHEMA = (
    "temperature DOUBLE, humidity DOUBLE, battery INT, link_quality INT, voltage INT"
)


class TemperatureTable:
    """One row per room and timestamp. Feed messages override log rows and earlier messages.

    Each row stores the `seq` of its source message and the log values it replaced, so merges are
    idempotent and independent of batching and order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            f"observed_at TIMESTAMP, room STRING, {_VALUE_SCHEMA}, "
            f"feed_seq BIGINT, replaced STRUCT<{_VALUE_SCHEMA}>",
            keys=["room", "observed_at"],
            partition=utc_day("observed_at").alias("day"),
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert log or feed rows. Feed rows are identified by having a `seq`."""
        self._table.merge(readings.withColumnRenamed("seq", "feed_seq"), self._resolve)

    def read(self) -> DataFrame:
        """Return all rows with the feed upsert's `outcome`: inserted, updated or unchanged."""
        outcome = (
            when(col("feed_seq").isNull(), "unchanged")
            .when(col("replaced").isNull(), "inserted")
            .when(col("replaced") == struct(*_VALUE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        return self._table.read().select(
            *("observed_at", "room", "battery", "humidity", "temperature"),
            *("link_quality", "voltage", outcome.alias("outcome")),
        )

    def _resolve(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        log_values = when(col("feed_seq").isNull(), struct(*_VALUE_COLUMNS)).otherwise(
            col("replaced")
        )
        replaced_values = when(col("winner.feed_seq").isNotNull(), col("logged"))
        return (
            existing.unionByName(changes, allowMissingColumns=True)
            .groupBy(*self._table.keys)
            .agg(
                F.max(struct("feed_seq", *_VALUE_COLUMNS)).alias("winner"),
                F.max(log_values).alias("logged"),
            )
            .select(*self._table.keys, "winner.*", replaced_values.alias("replaced"))
        )


def temperature_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Upsert the temperature feed into the history, keeping one row per room and timestamp."""
    folder = resolve_output_folder(spark, "temperature_feed_upsert", output_dir)
    table = TemperatureTable(spark, f"{folder}/merged_temperatures")
    table.merge(read_table(spark, data_dir, "temperature_log"))
    decoded = decode_feed(
        read_messages(spark, data_dir, "temperature_feed"), TEMPERATURE_BODY
    )
    quarantine = FolderSink(f"{folder}/temperature_feed_quarantine")
    with screened(
        decoded, shapes.temperature_columns(), quarantine, resolve_load_name(load)
    ) as readings:
        table.merge(readings)
    return table.read()


def compact(temperature_log: DataFrame, path: str) -> DataFrame:
    """Deduplicate the log, overwrite the day partitions it covers and return the full table."""
    deduplicated = temperature_log.distinct().withColumn("day", utc_day("observed_at"))
    replace_partitions(deduplicated, path, "day")
    return temperature_log.sparkSession.read.schema(deduplicated.schema).parquet(path)


def temperature_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the temperature log into daily partitions and report stats per day and room."""
    folder = resolve_output_folder(spark, "temperature_log_compaction", output_dir)
    temperature_log = read_table(spark, data_dir, "temperature_log")
    input_counts = temperature_log.groupBy(
        utc_day("observed_at").alias("day"), "room"
    ).agg(count("*").alias("rows_in"))
    output_stats = (
        compact(temperature_log, f"{folder}/compacted_temperatures")
        .groupBy("day", "room", "observed_at")
        .agg(count("*").alias("versions"))
        .groupBy("day", "room")
        .agg(
            F.sum("versions").alias("rows_kept"),
            count_if(col("versions") > 1).alias("conflicting_instants"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )
    return input_counts.join(output_stats, ["day", "room"])
