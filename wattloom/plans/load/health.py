"""Meter health reports: data availability and device clock lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    explode,
    lead,
    length,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    split,
    transform,
    unix_date,
    unix_millis,
    when,
)

from wattloom.functions.clock import DAY_MS, periods_since_epoch, utc_day
from wattloom.operators.ranks import value_at_quantile, build_cumulative_histogram
from wattloom.operators.readings import select_known_meter_readings
from wattloom.schemas import METER
from wattloom.sources.tables import read_table

_WINDOWS_PER_DAY = 144
_BITS_PER_WORD = 48
_EPOCH_MILLIS_PATTERN = r"\A\d{1,13}\z"
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)\z"
)


def compute_daily_availability(readings: DataFrame) -> DataFrame:
    """Return one row per meter and UTC day from its first to last reading, including empty days."""
    gap_lengths = transform(split("heard", "1"), length)
    daily_stats = (
        select_known_meter_readings(readings, "linkquality")
        .groupBy(METER, utc_day("ts").alias("heard_on"))
        .agg(
            count("*").alias("readings"),
            avg("linkquality").alias("mean_linkquality"),
            _window_coverage_bitmap().alias("heard"),
        )
        .withColumns(
            {
                "empty_windows": length(replace("heard", lit("1"))),
                "longest_silence": array_max(gap_lengths),
                "next_day": lead("heard_on").over(
                    Window.partitionBy(METER).orderBy("heard_on")
                ),
            }
        )
    )
    day_numbers = sequence(
        unix_date("heard_on"),
        coalesce(unix_date("next_day") - 1, unix_date("heard_on")),
    )
    empty_day_defaults = {
        "readings": 0,
        "empty_windows": _WINDOWS_PER_DAY,
        "longest_silence": _WINDOWS_PER_DAY,
        "mean_linkquality": None,
    }
    day = date_from_unix_date("day_number")
    return daily_stats.withColumn("day_number", explode(day_numbers)).select(
        METER,
        day.alias("day"),
        *[
            when(day == col("heard_on"), col(name)).otherwise(default).alias(name)
            for name, default in empty_day_defaults.items()
        ],
    )


def compute_clock_lags(readings: DataFrame) -> DataFrame:
    """Compute the min, exact median and max of event time minus `last_seen` for each meter."""
    last_seen = col("last_seen")
    device_ms = when(
        last_seen.rlike(_EPOCH_MILLIS_PATTERN), last_seen.try_cast("long")
    ).when(
        last_seen.rlike(_ISO_INSTANT_PATTERN),
        unix_millis(last_seen.try_cast("timestamp")),
    )
    lags = select_known_meter_readings(
        readings, (unix_millis("ts") - device_ms).alias("lag_ms")
    )
    return (
        build_cumulative_histogram(lags, [METER], "lag_ms")
        .rows.groupBy(METER)
        .agg(
            F.sum("copies").alias("readings"),
            F.max("group_size").alias("readable"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max(value_at_quantile("lag_ms", one_in=2)).alias("median_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def meter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's empty windows, longest reporting gap and link quality per day."""
    return compute_daily_availability(read_table(spark, data_dir, "meter_readings"))


def last_seen_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's own clock with the event time, to find bad clocks and slow gateways."""
    return compute_clock_lags(read_table(spark, data_dir, "meter_readings"))


def _window_coverage_bitmap() -> Column:
    """Aggregate a day into a 144-character bit string: 1 for a window with a reading, else 0.

    The aggregation buffer is three bitmasks, regardless of the number of readings.
    """
    window_index = pmod(
        periods_since_epoch("ts", DAY_MS // _WINDOWS_PER_DAY), lit(_WINDOWS_PER_DAY)
    )
    words = []
    for first in range(0, _WINDOWS_PER_DAY, _BITS_PER_WORD):
        last = first + _BITS_PER_WORD - 1
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (last - window_index).cast("int")
        )
        mask = bit_or(when(window_index.between(first, last), bit).otherwise(0))
        words.append(lpad(F.bin(mask), _BITS_PER_WORD, "0"))
    return concat(*words)
