"""Core batch ingestion jobs over a stored copy of the raw topic.

Each job parses every message once, writes invalid messages to `<output_dir>/quarantine` and
appends the rest to its table. Passing a `load` name makes reruns idempotent. The temperature and
meter tables use the names the reports expect, so `output_dir` can serve as their `data_dir`. The
history jobs can append to a `target` instead, such as a database table.

Batch runs share no state, so the last window of each series is never closed. For a growing input,
the streaming jobs carry that window over to their next run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE
from wattloom.operators import shapes
from wattloom.operators.decode import decode_route
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    aggregate_closed_windows,
    order_by_arrival,
    power_measure_columns,
)
from wattloom.schemas import METER
from wattloom.sinks import Table, resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.quarantine import append_with_quarantine, screened
from wattloom.sources.tables import read_messages, table_path
from wattloom.workspace import resolve_output_folder


def temperature_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Append each valid thermometer message to the temperatures table, labelled with its room."""
    folder = resolve_output_folder(spark, "temperature_history", output_dir)
    decoded = decode_route(read_messages(spark, data_dir), TEMPERATURE_ROUTE)
    return _ingest(
        decoded, shapes.temperature_columns(), folder, target or "temperature_log", load
    )


def temperature_normalisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append each valid thermometer message to a table with all fields, including the device struct.

    The table keeps that struct nested; the returned DataFrame flattens it.
    """
    folder = resolve_output_folder(spark, "temperature_normalisation", output_dir)
    decoded = decode_route(read_messages(spark, data_dir), TEMPERATURE_ROUTE)
    readings = _ingest(
        decoded, shapes.thermometer_columns(), folder, "thermometer_readings", load
    )
    return shapes.flatten_thermometer_rows(readings)


def meter_normalisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append each valid meter message to the meter table, with all sixteen fields typed.

    The table keeps the firmware and device structs nested; the returned DataFrame flattens them.
    """
    folder = resolve_output_folder(spark, "meter_normalisation", output_dir)
    decoded = decode_route(read_messages(spark, data_dir), METER_ROUTE)
    readings = _ingest(decoded, shapes.meter_columns(), folder, "meter_readings", load)
    return shapes.flatten_meter_rows(readings)


def power_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    target: Table | None = None,
) -> DataFrame:
    """Append each closed window to the power table, treating all meter messages as one series."""
    folder = resolve_output_folder(spark, "power_history", output_dir)
    decoded = decode_route(read_messages(spark, data_dir), METER_ROUTE)

    def aggregate_windows(readings: DataFrame) -> DataFrame:
        windows = aggregate_closed_windows(
            order_by_arrival(readings, ["msg_key"]), window_minutes
        )
        return windows.select(*power_measure_columns())

    columns = shapes.meter_columns(*SAMPLED_FIELDS)
    return _ingest(decoded, columns, folder, target or "power", load, aggregate_windows)


def power_history_by_meter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    target: Table | None = None,
) -> DataFrame:
    """Append each closed window to the power table, with one series per meter serial number."""
    folder = resolve_output_folder(spark, "power_history_by_meter", output_dir)
    decoded = decode_route(read_messages(spark, data_dir), METER_ROUTE)

    def aggregate_windows(readings: DataFrame) -> DataFrame:
        series = order_by_arrival(readings.where(col(METER).isNotNull()), [METER])
        return aggregate_closed_windows(series, window_minutes).select(
            METER, "window_start", *power_measure_columns()
        )

    columns = shapes.meter_columns(METER, *SAMPLED_FIELDS)
    return _ingest(
        decoded, columns, folder, target or "power_by_meter", load, aggregate_windows
    )


def _ingest(
    decoded: DataFrame,
    columns: Sequence[Column],
    folder: str,
    table: Table | str,
    load: str | None,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append valid rows to `table`, a sink or a table name in `folder`, and quarantine the rest."""
    load = resolve_load_name(load)
    quarantine = FolderSink(f"{folder}/quarantine")
    if isinstance(table, str):
        table = FolderSink(table_path(folder, table))
    if aggregate is None:
        append_with_quarantine(decoded, columns, table, quarantine, load)
    else:
        with screened(decoded, columns, quarantine, load) as readings:
            table.append(aggregate(readings), load)
    return table.read(decoded.sparkSession)
