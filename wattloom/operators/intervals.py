"""Time interval operators: as-of joins and splitting spans at period boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
)

from wattloom.functions.clock import floor_ms
from wattloom.operators.series import Series, latest_before

MAX_BROADCAST_VERSIONS = 500


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, valid_from: str, alias: str
) -> DataFrame:
    """Join each event to the latest version of its key at or before its `ts`, as struct `alias`.

    Events need `ts` and a unique `seq`. Versions must be unique by key and `valid_from`, and are
    read more than once. A small versions table is broadcast to avoid shuffling the events.
    Otherwise both sides are unioned and forward-filled per key, which avoids a many-to-many join.
    """
    version_struct = struct(*[name for name in versions.columns if name != key]).alias(
        alias
    )
    timeline = versions.where(col(key).isNotNull()).select(
        key, col(valid_from).alias("ts"), version_struct
    )
    if timeline.count() <= MAX_BROADCAST_VERSIONS:
        return _broadcast_as_of_join(events, timeline, key)
    # A version has a null `seq`, so it sorts before events with the same timestamp.
    merged = events.unionByName(timeline, allowMissingColumns=True)
    filled = (
        Series.of(merged, [key], ["ts", "seq"]).scan(_version=latest_before(alias)).rows
    )
    return filled.where(col("seq").isNotNull()).select(
        *events.columns, col("_version").alias(alias)
    )


def _broadcast_as_of_join(
    events: DataFrame, timeline: DataFrame, key: str
) -> DataFrame:
    until = lead("ts").over(Window.partitionBy(key).orderBy("ts"))
    periods = timeline.withColumn("_until", until).withColumnsRenamed(
        {key: "_key", "ts": "_from"}
    )
    join_condition = (
        (col(key) == col("_key"))
        & (col("ts") >= col("_from"))
        & (col("_until").isNull() | (col("ts") < col("_until")))
    )
    return events.join(broadcast(periods), join_condition, "left").drop(
        "_key", "_from", "_until"
    )


def split_spans(
    spans: DataFrame, start: Column | str, end: Column | str, step_ms: int
) -> DataFrame:
    """Explode each span into one row per epoch-aligned period with a non-zero overlap.

    Adds `period_start` and `overlap_ms`.
    """
    start_ms = unix_millis(start)
    end_ms = unix_millis(end)
    period = col("_period")
    periods = sequence(
        floor_ms(start_ms, step_ms), end_ms - 1, lit(step_ms).cast("long")
    )
    return (
        spans.where(end_ms > start_ms)
        .withColumn("_period", explode(periods))
        .withColumns(
            {
                "period_start": timestamp_millis(period),
                "overlap_ms": least(end_ms, period + step_ms)
                - greatest(start_ms, period),
            }
        )
        .drop("_period")
    )
