"""Strict (fail-fast) ingestion, which stops at the first invalid message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, timestamp_millis

from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE, UNROUTED
from wattloom.operators import shapes
from wattloom.operators.decode import decode_telemetry, find_stop_point
from wattloom.sinks import resolve_load_name
from wattloom.sinks.folder import FolderSink
from wattloom.sources.tables import read_messages
from wattloom.workspace import cached, resolve_output_folder


def strict_ingest_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Ingest all messages before the first invalid one, and report where and why the job stopped.

    One parallel pass finds the stop point. The second reads only the preceding messages, because
    the filter on `seq` is pushed down to the scan.
    """
    folder = resolve_output_folder(spark, "strict_ingest_stop", output_dir)
    load = resolve_load_name(load)
    decoded = decode_telemetry(read_messages(spark, data_dir)).drop(
        "msg_key", "msg_value"
    )
    stop_point = find_stop_point(decoded)
    route = col("route")
    report_sink = FolderSink(f"{folder}/stops")

    with cached(stop_point.before(decoded)) as accepted:
        temperatures = accepted.where(route == TEMPERATURE_ROUTE).select(
            shapes.temperature_columns()
        )
        FolderSink(f"{folder}/temperatures").append(temperatures, load)
        meters = accepted.where(route == METER_ROUTE).select(shapes.meter_columns())
        FolderSink(f"{folder}/meters").append(meters, load)
        report = accepted.agg(
            lit(stop_point.seq).cast("long").alias("stop_seq"),
            timestamp_millis(lit(stop_point.ts_ms).cast("long")).alias("stop_ts"),
            lit(stop_point.reason).cast("string").alias("reason"),
            count_if(route == TEMPERATURE_ROUTE).alias("temperature_messages"),
            count_if(route == METER_ROUTE).alias("meter_messages"),
            count_if(route == UNROUTED).alias("unrouted_messages"),
            (stop_point.messages - count("*")).alias("unprocessed_messages"),
        )
        report_sink.append(report, load)
    return report_sink.read_load(spark, load)
