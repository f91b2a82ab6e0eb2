"""Streaming jobs that record metrics on processed, dropped and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.aggregates import build_merge_aggregates
from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE
from wattloom.functions.units import coalesce_zero
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed, decode_telemetry
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SAMPLED_FIELDS,
    power_measure_columns,
)
from wattloom.schemas import METER_BODY
from wattloom.sinks import Sink
from wattloom.sinks.quarantine import rejected
from wattloom.streaming.replay import Replay
from wattloom.streaming.runner import MicroBatch, Runner
from wattloom.streaming.steps import (
    WINDOW_COUNTS,
    close_windows_with_counts,
    observe_batch_metrics,
    start_screened_append,
)
from wattloom.workspace import resolve_output_folder

_METRIC_AGGREGATES = {
    "messages": F.sum,
    "value_bytes": F.sum,
    "max_value_bytes": F.max,
    "first_ts": F.min,
    "last_ts": F.max,
}


def start_monitored_ingest(
    decoded: DataFrame, temperatures: Sink, meters: Sink, metrics: Sink, runner: Runner
) -> StreamingQuery:
    """Write temperature and meter readings, plus one metrics row per batch and outcome.

    Metrics are written idempotently by load ID, so a batch retried after a restart counts once.
    """
    outcome = col("outcome")
    size = coalesce_zero(octet_length("msg_value")).cast("long")
    with_metrics = observe_batch_metrics(decoded).withColumns(
        {
            "outcome": coalesce("reason", "route"),
            "messages": lit(1),
            "value_bytes": size,
            "max_value_bytes": size,
            "first_ts": col("ts"),
            "last_ts": col("ts"),
        }
    )
    route_outputs = [
        (TEMPERATURE_ROUTE, shapes.temperature_columns(), temperatures),
        (METER_ROUTE, shapes.meter_columns(), meters),
    ]

    def write_batch(batch: MicroBatch) -> None:
        messages = batch.cache(batch.rows)
        for route, columns, sink in route_outputs:
            sink.append(messages.where(outcome == route).select(columns), batch.load)
        metrics.append(
            aggregate_metrics(messages).withColumn("batch", lit(batch.number)),
            batch.load,
        )

    return runner.start(with_metrics.drop("msg_key", "msg_value", "topic"), write_batch)


def aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("outcome").agg(*build_merge_aggregates(_METRIC_AGGREGATES))


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw stream and return the message count, volume and time range per outcome."""
    folder = resolve_output_folder(spark, "stream_ingest_metrics", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    decoded = decode_telemetry(replay.stream())
    temperatures, meters, metrics = map(
        replay.table, ("temperatures", "meters", "metrics")
    )
    replay.run(
        lambda: start_monitored_ingest(
            decoded, temperatures, meters, metrics, replay.runner
        )
    )
    return aggregate_metrics(metrics.read(spark))


def stream_window_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    drop_unchanged: bool = True,
) -> DataFrame:
    """Aggregate the meter feed into windows and return message outcome counts per key.

    Counts are appended to `metrics` idempotently by load ID, so a retried batch counts once.
    """
    folder = resolve_output_folder(spark, "stream_window_metrics", output_dir)
    replay = Replay(spark, data_dir, "meter_feed", folder)
    power, metrics, quarantine = map(replay.table, ("power", "metrics", "quarantine"))

    def roll_up(readings: DataFrame, batch: MicroBatch) -> DataFrame:
        windows, counts = close_windows_with_counts(
            readings, batch, "msg_key", window_minutes, drop_unchanged
        )
        skipped = (
            rejected(batch.rows).groupBy("msg_key").agg(count("*").alias("skipped"))
        )
        batch_metrics = _aggregate_by_key(
            counts.unionByName(skipped, allowMissingColumns=True)
        )
        metrics.append(batch_metrics.withColumn("batch", lit(batch.number)), batch.load)
        return windows.select("msg_key", "window_start", *power_measure_columns())

    decoded = decode_feed(replay.stream(), METER_BODY)
    columns = shapes.meter_columns(*SAMPLED_FIELDS)
    replay.run(
        lambda: start_screened_append(
            decoded, columns, power, quarantine, replay.runner, roll_up
        )
    )
    return _aggregate_by_key(metrics.read(spark))


def _aggregate_by_key(counts: DataFrame) -> DataFrame:
    totals = {name: coalesce_zero(F.sum(name)) for name in ("skipped", *WINDOW_COUNTS)}
    message_count = sum(
        total for name, total in totals.items() if name != "emitted_windows"
    )
    agg_exprs = [
        total.alias(name)
        for name, total in ({"messages": message_count} | totals).items()
    ]
    return counts.groupBy("msg_key").agg(*agg_exprs)
