"""Aggregate cumulative meter counters into tumbling event-time windows.

A series' watermark is its maximum event time so far, in arrival order. A window closes when the
watermark reaches its end. There is no grace period: a reading for a closed window is late and
dropped, while out-of-order readings within the open window are accepted.

Windows are stored as mergeable summaries, and a reading is a summary of one sample. The same
aggregation therefore builds windows, rolls them up, merges corrections and resumes a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_subtract

from wattloom.functions.aggregates import build_merge_aggregates
from wattloom.functions.clock import MINUTE_MS, floor_time
from wattloom.functions.units import coalesce_zero, to_watt_hours
from wattloom.operators.series import Series, series_max, highest_before

DEFAULT_WINDOW_MINUTES = 10
SAMPLED_FIELDS = ("current_summ_delivered", "apparent_power")

# The summary columns and the aggregate function that merges each one.
SUMMARY_AGGREGATES = {
    "samples": F.sum,
    "observed_at": F.max,
    "last_seq": F.max,
    "min_wh": F.min,
    "max_wh": F.max,
    "total_va": F.sum,
}
SUMMARY_SCHEMA = (
    "samples BIGINT, observed_at TIMESTAMP, last_seq BIGINT, "
    "min_wh BIGINT, max_wh BIGINT, total_va DOUBLE"
)


def window_length_ms(window_minutes: int) -> int:
    if window_minutes < 1:
        raise ValueError(f"A window lasts at least one minute, not {window_minutes}")
    return window_minutes * MINUTE_MS


def single_sample_summary(
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> dict[str, Column]:
    """Return the columns that convert a meter reading into a single-sample window summary."""
    wh = to_watt_hours("current_summ_delivered")
    return {
        "window_start": floor_time("ts", window_length_ms(window_minutes)),
        "samples": lit(1).cast("long"),
        "observed_at": col("ts"),
        "last_seq": col("seq"),
        "min_wh": wh,
        "max_wh": wh,
        "total_va": coalesce_zero("apparent_power"),
    }


def merge_summaries(
    summaries: DataFrame, *keys: Column | str, **extra_aggs: Callable[[str], Column]
) -> DataFrame:
    """Merge summaries into one per group. `extra_aggs` maps further columns to their aggregates."""
    return summaries.groupBy(*keys).agg(
        *build_merge_aggregates(SUMMARY_AGGREGATES | extra_aggs)
    )


def power_measure_columns() -> list[Column]:
    """Return the power table columns derived from a summary.

    Consumption is the counter's range within the window. A single reading gives 0, a missing
    counter causes a spike, and the increase between two windows is counted in neither.
    """
    return [
        col("observed_at"),
        col("max_wh").alias("current_summ_delivered"),
        try_subtract("max_wh", "min_wh").alias("power_consumed"),
        (col("total_va") / col("samples")).alias("apparent_power"),
    ]


def order_by_arrival(readings: DataFrame, keys: Sequence[str]) -> Series:
    return Series.of(readings, keys, ["seq"])


def mark_late_and_closed(summaries: Series) -> Series:
    """Add `late` (arrived after a later window opened) and `closed` (a later window exists)."""
    start = col("window_start")
    return (
        summaries.scan(_open_then=highest_before(start), _open_now=series_max(start))
        .with_columns(
            late=coalesce(start < col("_open_then"), lit(False)),
            closed=start < col("_open_now"),
        )
        .drop("_open_then", "_open_now")
    )


def build_marked_samples(
    readings: Series, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> Series:
    """Convert readings to single-sample summaries with `late` and `closed` flags."""
    summary_cols = single_sample_summary(window_minutes)
    windowed = readings.with_columns(window_start=summary_cols.pop("window_start"))
    return mark_late_and_closed(windowed).with_columns(**summary_cols)


def aggregate_accepted_windows(marked: Series) -> DataFrame:
    """Return one summary per key and window with its `closed` flag, excluding late rows."""
    return merge_summaries(
        marked.rows.where(~col("late")), *marked.keys, "window_start", "closed"
    )


def aggregate_closed_windows(
    readings: Series, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Return the final summary of each closed window. The last window of a series stays open."""
    windows = aggregate_accepted_windows(build_marked_samples(readings, window_minutes))
    return windows.where("closed").drop("closed")
