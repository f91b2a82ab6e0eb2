"""Steps shared by streaming jobs and the service, independent of batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wattloom.operators import shapes
from wattloom.operators.power_windows import (
    DEFAULT_WINDOW_MINUTES,
    SUMMARY_AGGREGATES,
    mark_late_and_closed,
    merge_summaries,
    order_by_arrival,
    power_measure_columns,
    single_sample_summary,
)
from wattloom.operators.runs import drop_unchanged
from wattloom.operators.series import Series, highest_before, sum_before
from wattloom.sinks import Sink
from wattloom.sinks.folder import REJECTED_SUBFOLDER
from wattloom.sinks.quarantine import append_marked, mark_rejected, quarantine_rejected
from wattloom.sources.streams import MAX_KAFKA_PARTITIONS
from wattloom.streaming.runner import MicroBatch, Runner

Step = Callable[[DataFrame, MicroBatch], DataFrame]
WINDOW_COUNTS = ("filtered", "late", "emitted", "waiting", "emitted_windows")
_BATCH_ROW_BITS = 34


def start_screened_append(
    decoded: DataFrame,
    columns: Sequence[Column | str],
    sink: Sink,
    quarantine: Sink,
    runner: Runner,
    step: Step | None = None,
) -> StreamingQuery:
    """Start a query that quarantines invalid messages and appends valid ones to `sink`.

    Valid messages are projected to `columns`, then transformed by `step` if one is given.
    """

    def write_batch(batch: MicroBatch) -> None:
        if step is None:
            append_marked(batch.rows, sink, quarantine, batch.load)
        else:
            valid_df = quarantine_rejected(
                batch.cache(batch.rows), quarantine, batch.load
            )
            sink.append(step(valid_df, batch), batch.load)

    return runner.start(
        mark_rejected(observe_batch_metrics(decoded), columns), write_batch
    )


def observe_batch_metrics(decoded: DataFrame) -> DataFrame:
    """Report each batch's counts and time range as the `decoded` metrics in the query progress."""
    return decoded.observe(
        "decoded",
        count("*").alias("messages"),
        count("reason").alias("invalid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def tolerating(stream: DataFrame, max_delay_hours: int) -> DataFrame:
    """Set a watermark on `ts`, adding 1 ms because Spark drops rows exactly at the watermark."""
    return stream.withWatermark("ts", f"{max_delay_hours} hours 1 millisecond")


def prepend_state_rows(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union state rows with a batch. Their `seq` is null, so they sort before all new rows."""
    return batch_df.unionByName(state_df, allowMissingColumns=True)


def close_windows(
    readings: DataFrame,
    batch: MicroBatch,
    key: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Return summaries of the windows this batch closes, saving each key's open window as state."""
    return _filter_emitted(_advance_windows(readings, batch, key, window_minutes))


def close_windows_with_counts(
    readings: DataFrame,
    batch: MicroBatch,
    key: str,
    window_minutes: int,
    only_changed: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return summaries as in `close_windows`, along with this batch's `WINDOW_COUNTS` per key.

    `waiting` is the net change in the open window's reading count, so it can be negative.
    """
    retained_df = (
        batch.cache(emit_changed_readings(readings, batch, key))
        if only_changed
        else readings
    )
    summaries = _advance_windows(retained_df, batch, key, window_minutes)
    one, sample_count = lit(1), col("samples")
    # Each stage subtracts readings from one count and adds them to the next.
    stage_deltas = [
        (readings, {"filtered": one}),
        (retained_df, {"filtered": -one, "waiting": one}),
        (summaries.where("late"), {"waiting": -sample_count, "late": sample_count}),
        (
            _filter_emitted(summaries),
            {"waiting": -sample_count, "emitted": sample_count, "emitted_windows": one},
        ),
    ]
    delta_dfs = [
        df.select(
            key, *[deltas.get(name, lit(0)).alias(name) for name in WINDOW_COUNTS]
        )
        for df, deltas in stage_deltas
    ]
    totals = [F.sum(name).alias(name) for name in WINDOW_COUNTS]
    return _filter_emitted(summaries), reduce(DataFrame.union, delta_dfs).groupBy(
        key
    ).agg(*totals)


def _filter_emitted(summaries: DataFrame) -> DataFrame:
    return summaries.where(col("closed") & ~col("late")).drop("closed", "late")


def _advance_windows(
    readings: DataFrame, batch: MicroBatch, key: str, window_minutes: int
) -> DataFrame:
    """Merge new readings into the window state and return summaries with `closed` and `late` flags.

    With no grace period, each key has only one open window, which also acts as its watermark.
    """
    samples = readings.withColumns(single_sample_summary(window_minutes)).select(
        "seq", key, "window_start", *SUMMARY_AGGREGATES
    )
    state = batch.state(f"open_windows_{window_minutes}")
    open_windows = state.before(batch.number, like=samples.drop("seq"))
    series = order_by_arrival(prepend_state_rows(open_windows, samples), [key])
    late, closed = col("late"), col("closed")
    summaries = batch.cache(
        merge_summaries(
            mark_late_and_closed(series).rows, key, "window_start", closed, late
        )
    )
    state.save(batch.number, summaries.where(~closed & ~late).drop("closed", "late"))
    return summaries


def emit_changed_readings(
    readings: DataFrame, batch: MicroBatch, key: str
) -> DataFrame:
    """Return readings whose counter differs from the previous reading's.

    The last counter value for each key is saved as state for the next batch.
    """
    counter_col = "current_summ_delivered"
    state = batch.state("last_counters")
    combined_df = prepend_state_rows(
        state.before(batch.number, like=readings.select(key, counter_col)), readings
    )
    state.save(
        batch.number,
        combined_df.groupBy(key).agg(
            max_by(counter_col, struct("seq")).alias(counter_col)
        ),
    )
    return drop_unchanged(order_by_arrival(combined_df, [key])).rows.where(
        col("seq").isNotNull()
    )


def resequence_across_partitions(marked_df: DataFrame, batch_number: int) -> DataFrame:
    """Renumber a batch of Kafka records so that `seq` defines a total order across partitions.

    Offsets are not comparable across partitions, so records are merged by timestamp. Each record
    sorts by its partition's running maximum timestamp, which preserves per-partition offset order.
    """
    positions = marked_df.select(
        "seq", "ts", (col("seq") % MAX_KAFKA_PARTITIONS).alias("partition")
    )
    running_max_df = (
        Series.of(positions, ["partition"], ["seq"])
        .scan(reached=highest_before("ts"))
        .rows
    )
    running_max_df = running_max_df.select(
        "seq", greatest("ts", "reached").alias("ts"), lit(0).alias("topic")
    )
    ranked_df = (
        Series.of(running_max_df, ["topic"], ["ts", "seq"])
        .scan(_rank=sum_before(lit(1)))
        .rows
    )
    seq = col("_rank") + lit(batch_number << _BATCH_ROW_BITS)
    return (
        marked_df.join(ranked_df.select("seq", "_rank"), "seq")
        .withColumns(
            {
                "seq": seq,
                REJECTED_SUBFOLDER: col(REJECTED_SUBFOLDER).withField("seq", seq),
            }
        )
        .select(marked_df.columns)
    )


def to_power_messages(windows: DataFrame, key: str) -> DataFrame:
    """Convert closed windows to feed messages with their last reading's timestamp and `seq`."""
    measures = windows.select(key, "last_seq", *power_measure_columns())
    return measures.select(
        shapes.feed_message_columns(shapes.power_body(), key, "observed_at", "last_seq")
    )
