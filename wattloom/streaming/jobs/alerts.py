"""Overload and silence alerts on the live meter stream.

Both use only readings with a later event time than all previous readings from the same meter.
Out-of-order and redelivered readings are ignored because they do not reflect its current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.aggregates import build_merge_aggregates
from wattloom.functions.clock import MINUTE_MS, elapsed_ms, utc_day
from wattloom.operators.power_windows import order_by_arrival
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.series import WindowFunction, Series, series_max, highest_before
from wattloom.schemas import METER
from wattloom.sinks import Sink
from wattloom.sinks.keyed_table import KeyedTable
from wattloom.streaming.replay import Replay
from wattloom.streaming.runner import MicroBatch, Runner
from wattloom.streaming.steps import prepend_state_rows
from wattloom.workspace import resolve_output_folder

DEFAULT_MAX_SILENCE_MINUTES = 30


def start_overload_episodes(
    readings: DataFrame, sink: Sink, runner: Runner
) -> StreamingQuery:
    """Append each episode above the subscribed current once a reading within the limit ends it."""
    current = col("rms_current")
    limit = col("available_power")
    overload_columns = {
        "started_at": col("ts"),
        "samples": lit(1).cast("long"),
        "peak_current": current,
    }
    flagged_readings = select_known_meter_readings(
        readings.where(current.isNotNull() & (limit > 0)),
        *[
            when(current > limit, value).alias(name)
            for name, value in overload_columns.items()
        ],
    )

    def append_closed_episodes(batch: MicroBatch) -> None:
        state = batch.state("overloads")
        previous_state = state.before(batch.number, like=batch.rows.drop("seq"))
        episodes = batch.cache(
            _group_overload_episodes(
                prepend_state_rows(previous_state, batch.cache(batch.rows))
            )
        )
        has_ended = col("ended_at").isNotNull()
        open_episode_columns = [
            when(~has_ended, col(name)).alias(name) for name in overload_columns
        ]
        state.save(
            batch.number,
            episodes.where("is_latest").select("ts", METER, *open_episode_columns),
        )
        closed_episodes = episodes.where(has_ended & col("started_at").isNotNull())
        sink.append(
            closed_episodes.select(
                METER, "started_at", "ended_at", "samples", "peak_current"
            ),
            batch.load,
        )

    return runner.start(flagged_readings, append_closed_episodes)


class SilenceAlerts:
    """A table of alerts whose `status` goes from 'open' to 'closed' or 'withdrawn'.

    An alert opens when the fleet's latest event time is more than `max_silence_minutes` past a
    meter's last heartbeat. The meter's next heartbeat closes the alert, or withdraws it if the
    actual gap was within the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runner: Runner,
        max_silence_minutes: int = DEFAULT_MAX_SILENCE_MINUTES,
    ):
        self._spark = spark
        self._runner = runner
        self._heartbeats = runner.state("heartbeats")
        self._max_silence_ms = max_silence_minutes * MINUTE_MS
        self.table = KeyedTable(
            spark,
            path,
            f"{METER} STRING, silent_since TIMESTAMP, resumed_at TIMESTAMP, status STRING",
            keys=[METER, "silent_since"],
            partition=utc_day("silent_since").alias("day"),
        )

    def start(self, readings: DataFrame) -> StreamingQuery:
        alerted_at = lit(None).cast("timestamp").alias("alerted_at")
        return self._runner.start(
            select_known_meter_readings(readings, alerted_at), self._update
        )

    def read(self) -> DataFrame:
        """Return open and closed alerts. Open ones are measured to the fleet's latest reading."""
        max_event_time = self._heartbeats.latest(self._spark).agg(F.max("ts")).scalar()
        silent_ms = elapsed_ms("silent_since", coalesce("resumed_at", max_event_time))
        alerts = self.table.read().where(col("status") != "withdrawn")
        return alerts.select(
            METER, "silent_since", "resumed_at", silent_ms.alias("silent_ms")
        )

    def _update(self, batch: MicroBatch) -> None:
        """Upsert this batch's alerts and save each meter's state.

        The state is the meter's last heartbeat, plus `alerted_at` if it has an open alert.
        """
        previous_state = self._heartbeats.before(
            batch.number, like=batch.rows.drop("seq")
        )
        rows = prepend_state_rows(previous_state, batch.cache(batch.rows))
        aggregates = build_merge_aggregates({"ts": F.max, "alerted_at": F.max})
        meters = batch.cache(rows.groupBy(METER).agg(*aggregates))
        max_event_time_ms = meters.agg(F.max(unix_millis("ts"))).first()[0]
        is_silent = lit(max_event_time_ms) - unix_millis("ts") > self._max_silence_ms
        new_alerts = meters.where(
            is_silent & ~col("alerted_at").eqNullSafe(col("ts"))
        ).select(METER, col("ts").alias("silent_since"), lit("open").alias("status"))
        self.table.upsert(
            self._settled(rows).unionByName(new_alerts, allowMissingColumns=True)
        )
        next_state = meters.withColumn("alerted_at", when(is_silent, col("ts")))
        self._heartbeats.save(batch.number, next_state)

    def _settled(self, rows: DataFrame) -> DataFrame:
        """Return the alerts closed or withdrawn by this batch's heartbeats."""
        exceeds_threshold = elapsed_ms("clock", "ts") > self._max_silence_ms
        was_alerted = col("alert_since") == col("clock")
        heartbeats = _filter_clock_advances(
            rows, alert_since=highest_before("alerted_at")
        ).rows
        return heartbeats.where(exceeds_threshold | was_alerted).select(
            METER,
            col("clock").alias("silent_since"),
            col("ts").alias("resumed_at"),
            when(exceeds_threshold, "closed").otherwise("withdrawn").alias("status"),
        )


def stream_overload_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each episode in which a home drew more current than its subscription allows."""
    folder = resolve_output_folder(spark, "stream_overload_episodes", output_dir)
    columns = ("seq", "ts", METER, "rms_current", "available_power")
    replay = Replay(spark, data_dir, "meter_readings", folder, columns)
    readings = replay.stream()
    episodes = replay.table("episodes")
    replay.run(lambda: start_overload_episodes(readings, episodes, replay.runner))
    return episodes.read(spark)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_silence_minutes: int = DEFAULT_MAX_SILENCE_MINUTES,
) -> DataFrame:
    """Open an alert when a meter stops reporting, and close it when readings resume."""
    folder = resolve_output_folder(spark, "stream_silence_alerts", output_dir)
    replay = Replay(spark, data_dir, "meter_readings", folder, ("seq", "ts", METER))
    alerts = SilenceAlerts(
        spark, f"{folder}/alerts", replay.runner, max_silence_minutes
    )
    replay.run(lambda: alerts.start(replay.stream()))
    return alerts.read()


def _filter_clock_advances(
    rows: DataFrame, **window_functions: WindowFunction
) -> Series:
    """Keep rows that advance their meter's maximum event time; `clock` is the previous maximum."""
    series = order_by_arrival(rows, [METER]).scan(
        clock=highest_before("ts"), **window_functions
    )
    return series.where(col("clock").isNull() | (col("ts") > col("clock")))


def _group_overload_episodes(flagged_readings: DataFrame) -> DataFrame:
    """Aggregate each run of consecutive overloads with the normal reading that ends it.

    Runs are keyed by the preceding normal reading. A normal reading that follows another is kept
    only if it is the meter's latest, because it carries the maximum event time.
    """
    normal_ts = when(col("started_at").isNull(), col("ts"))
    is_latest = col("ts") == col("latest")
    follows_overload = ~col("clock").eqNullSafe(col("calm_before"))
    return (
        _filter_clock_advances(flagged_readings)
        .scan(calm_before=highest_before(normal_ts), latest=series_max("ts"))
        .rows.where(normal_ts.isNull() | follows_overload | is_latest)
        .groupBy(METER, "calm_before")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max(normal_ts).alias("ended_at"),
            F.sum("samples").alias("samples"),
            F.max("peak_current").alias("peak_current"),
            F.max("ts").alias("ts"),
            F.max(is_latest).alias("is_latest"),
        )
    )
