"""The end-to-end streaming service: four checkpointed queries linked by three feeds.

raw topic -> route -+-> temperature feed -> load ------------------------> temperatures
                    +-> meter feed -> windows -> power feed -> load -----> power
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.topics import METER_ROUTE, TEMPERATURE_ROUTE
from wattloom.functions.units import coalesce_zero
from wattloom.operators import shapes
from wattloom.operators.decode import decode_feed, decode_telemetry, find_stop_point
from wattloom.operators.power_windows import SAMPLED_FIELDS
from wattloom.schemas import (
    FEED,
    METER,
    METER_BODY,
    POWER_BODY,
    TELEMETRY,
    TEMPERATURE_BODY,
)
from wattloom.sinks import Sink
from wattloom.sinks.folder import REJECTED_SUBFOLDER, are_sibling_folders
from wattloom.sinks.quarantine import (
    append_by_route,
    mark_rejected,
    rejected,
    quarantine_rejected,
)
from wattloom.sources.streams import KafkaSource
from wattloom.streaming import steps
from wattloom.streaming.runner import MicroBatch, Runner
from wattloom.streaming.settings import Feed, ServiceSettings


class InvalidMessageError(RuntimeError):
    """Raised on an invalid raw message when `stop_on_invalid` is enabled."""


def log_counts(batch: int, counts: dict[str, int]) -> None:
    logging.getLogger(__name__).info("Window stage, batch %d: %s", batch, counts)


class Service:
    """Runs all stages at the trigger interval `every` (e.g. "1 minute"), or once if it is unset.

    Each query reports decoding metrics in its progress. The `monitor` callback receives each
    batch's counts of emitted windows and of readings dropped as late or unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ServiceSettings,
        every: str | None = None,
        monitor: Callable[[int, dict[str, int]], None] = log_counts,
    ):
        self._spark = spark
        self._settings = settings
        self._every = every
        self._monitor = monitor

    def run(self) -> None:
        """Block until available data is processed or, with a trigger interval, any stage ends."""
        if self._every is None:
            self._catch_up()
            return
        queries = self.start()
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()

    def start(self) -> list[StreamingQuery]:
        """Start all stages at once and return their queries."""
        return [
            self._route(),
            self._load_temperatures(),
            self._close_windows(),
            self._load_power(),
        ]

    def _catch_up(self) -> None:
        """Process available data, draining the feeds even if an invalid message stops routing."""
        try:
            self._route().awaitTermination()
        finally:
            temperature_query = self._load_temperatures()
            self._close_windows().awaitTermination()
            self._load_power().awaitTermination()
            temperature_query.awaitTermination()

    def _route(self) -> StreamingQuery:
        settings = self._settings
        decoded = decode_telemetry(
            settings.source.stream(self._spark, TELEMETRY), settings.routing
        )
        columns = [
            "seq",
            "ts",
            "route",
            "feed_key",
            TEMPERATURE_BODY.column,
            METER_BODY.column,
        ]
        flagged = mark_rejected(steps.observe_batch_metrics(decoded), columns)
        return self._runner("route").start(flagged, self._route_batch)

    def _route_batch(self, batch: MicroBatch) -> None:
        """Publish valid messages to their feeds and quarantine the rest.

        A batch that stops on an invalid message is split into two loads, so the remaining
        messages can be published after a restart.
        """
        fail_fast = self._settings.stop_on_invalid
        stop_state = batch.state("stops")
        needs_stop_check = fail_fast or stop_state.has(self._spark, batch.number)
        flagged = batch.rows
        if isinstance(self._settings.source, KafkaSource):
            flagged = steps.resequence_across_partitions(
                batch.cache(flagged), batch.number
            )
        if not needs_stop_check and are_sibling_folders(*self._feed_sinks().values()):
            self._publish_in_one_pass(flagged, batch.load)
            return
        flagged = batch.cache(flagged)
        messages = quarantine_rejected(flagged, self._settings.quarantine, batch.load)
        if needs_stop_check:
            stop_point = find_stop_point(rejected(flagged))
            if stop_point.reason:
                stop_state.save(
                    batch.number, rejected(flagged).where(col("seq") == stop_point.seq)
                )
                self._publish(stop_point.before(messages), f"{batch.load}-before-stop")
                if fail_fast:
                    raise InvalidMessageError(
                        f"Message {stop_point.seq} is invalid: {stop_point.reason}"
                    )
                messages = messages.where(col("seq") > stop_point.seq)
        self._publish(messages, batch.load)

    def _publish(self, messages: DataFrame, load_id: str) -> None:
        columns = self._feed_columns()
        for route, sink in self._feed_sinks().items():
            sink.append(
                messages.where(col("route") == route).select(columns[route]), load_id
            )

    def _publish_in_one_pass(self, flagged: DataFrame, load_id: str) -> None:
        """Write both feeds and the quarantine in a single pass, without caching the batch."""
        is_valid = col(REJECTED_SUBFOLDER).isNull()
        route_structs = [
            when(is_valid & (col("route") == route), struct(*columns))
            for route, columns in self._feed_columns().items()
        ]
        messages = flagged.withColumn("sent", coalesce(*route_structs)).select(
            "sent.*", "route", REJECTED_SUBFOLDER
        )
        append_by_route(
            messages, self._feed_sinks(), self._settings.quarantine, load_id
        )

    def _feed_sinks(self) -> dict[str, Sink]:
        return {
            TEMPERATURE_ROUTE: self._settings.temperature_feed.sink,
            METER_ROUTE: self._settings.meter_feed.sink,
        }

    def _feed_columns(self) -> dict[str, list[Column]]:
        settings = self._settings
        meter_key = (
            f"{METER_BODY.column}.{METER}" if settings.series_per_meter else "feed_key"
        )
        return {
            TEMPERATURE_ROUTE: shapes.feed_message_columns(TEMPERATURE_BODY.column),
            METER_ROUTE: shapes.feed_message_columns(METER_BODY.column, meter_key),
        }

    def _load_temperatures(self) -> StreamingQuery:
        settings = self._settings
        return steps.start_screened_append(
            decode_feed(self._read(settings.temperature_feed), TEMPERATURE_BODY),
            shapes.temperature_columns(),
            settings.temperatures,
            settings.quarantine,
            self._runner("load_temperatures"),
        )

    def _close_windows(self) -> StreamingQuery:
        settings = self._settings

        def roll_up(readings: DataFrame, batch: MicroBatch) -> DataFrame:
            windows, counts = steps.close_windows_with_counts(
                readings,
                batch,
                "msg_key",
                settings.window_minutes,
                settings.drop_unchanged,
            )
            totals = counts.agg(
                *[
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in steps.WINDOW_COUNTS
                ]
            )
            self._monitor(batch.number, totals.first().asDict())
            return steps.to_power_messages(windows, "msg_key")

        return steps.start_screened_append(
            decode_feed(self._read(settings.meter_feed), METER_BODY),
            shapes.meter_columns(*SAMPLED_FIELDS),
            settings.power_feed.sink,
            settings.quarantine,
            self._runner("close_windows"),
            roll_up,
        )

    def _load_power(self) -> StreamingQuery:
        settings = self._settings
        key_columns = (
            [col("feed_key").alias("series_key")] if settings.series_per_meter else []
        )
        return steps.start_screened_append(
            decode_feed(self._read(settings.power_feed), POWER_BODY, needs_key=False),
            [*shapes.power_columns(), *key_columns],
            settings.power,
            settings.quarantine,
            self._runner("load_power"),
        )

    def _read(self, feed: Feed) -> DataFrame:
        return feed.source.stream(self._spark, FEED)

    def _runner(self, stage: str) -> Runner:
        return Runner(f"{self._settings.checkpoint_dir}/{stage}", self._every)
