"""Example-based tests for the counter, window and deduplication rules."""

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    KITCHEN_TOPIC,
    WINDOW_BOUNDARY_RESULTS,
    WINDOW_BOUNDARY_READINGS,
    at,
    make_dataframe,
    make_message,
    meter_message,
    make_reading,
    collect_sorted_rows,
)
from wattloom import jobs
from wattloom.functions.units import to_watt_hours
from wattloom.operators.power_windows import window_length_ms
from wattloom.plans.power.backfill import windows_at_resolutions
from wattloom.plans.power.windows import filter_changed_readings

NAN = float("nan")


def test_counters_round_to_watt_hours_in_double_precision(spark):
    cases = [
        (1.001, 1001),
        (0.0625, 63),
        (-0.0625, -62),
        (0.5005, 500),
        (NAN, 0),
        (None, 0),
    ]
    df = spark.createDataFrame(cases, "kwh DOUBLE, wh BIGINT")
    assert df.where(~to_watt_hours("kwh").eqNullSafe(col("wh"))).collect() == []


def test_window_boundaries_from_raw_messages(spark, tables):
    """Thermometer messages and invalid meter messages do not advance the meter's watermark."""
    ignored_messages = [
        make_message(-1, at(500), KITCHEN_TOPIC, {}),
        meter_message(make_reading(9, at(500), va="high")),
    ]
    input_dir = tables(
        telemetry=[*map(meter_message, WINDOW_BOUNDARY_READINGS), *ignored_messages]
    )
    assert (
        collect_sorted_rows(jobs.power_history(spark, input_dir))
        == WINDOW_BOUNDARY_RESULTS
    )


def test_window_length_is_configurable(spark, tables):
    input_dir = tables(telemetry=map(meter_message, WINDOW_BOUNDARY_READINGS))
    windows_df = jobs.power_history(spark, input_dir, window_minutes=30)
    assert collect_sorted_rows(windows_df) == [(at(10), 999000, 899000, 2000.0)]
    with pytest.raises(ValueError, match="at least one minute"):
        window_length_ms(0)


def test_window_closing_and_lateness_are_tracked_per_meter(spark, tables):
    readings = [
        make_reading(1, at(0), 5.0, meter="a"),
        make_reading(2, at(60), 900.0, meter="b"),
        make_reading(3, at(1), 5.5, meter="a"),
        make_reading(4, at(10), 6.0, meter="a"),
        make_reading(5, at(90), 1.0, meter=None),
    ]
    windows_df = jobs.power_history_by_meter(
        spark, tables(telemetry=map(meter_message, readings))
    )
    assert collect_sorted_rows(windows_df) == [("a", at(0), at(1), 5500, 500, 100.0)]


def test_backfill_includes_late_readings_and_open_window(spark):
    windows_df = windows_at_resolutions(
        make_dataframe(spark, "meter_readings", WINDOW_BOUNDARY_READINGS), [10]
    )
    assert collect_sorted_rows(windows_df, *windows_df.columns[-4:]) == [
        (at(10, milliseconds=-1), 999000, 899000, 2200.0),
        *WINDOW_BOUNDARY_RESULTS[1:],
        (at(40), 100300, 0, 700.0),
    ]


def test_drops_only_consecutive_duplicates_of_raw_counter(slicing):
    counters = [1.0, 1.0, 2.0, 2.0, 1.0, 1.0001, NAN, NAN, 0.0, None]
    readings = [
        make_reading(seq, at(-seq), kwh, va=float(seq))
        for seq, kwh in enumerate(counters)
    ]
    deduplicated_df = filter_changed_readings(
        make_dataframe(slicing, "meter_readings", readings)
    )
    assert [seq for (seq,) in collect_sorted_rows(deduplicated_df, "seq")] == [
        0,
        2,
        4,
        5,
        6,
        8,
    ]
    assert filter_changed_readings(deduplicated_df).count() == 6
