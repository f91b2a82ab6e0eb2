"""Counter deltas between consecutive readings, in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.functions.units import to_watt_hours
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.series import Series, lag
from wattloom.schemas import METER

# No home uses 100 kWh between two readings; a larger delta indicates a reset or a spike.
MAX_STEP_WH = 100_000


def select_counter_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select readings from known meters with their counter `wh`, which is 0 or less when missing."""
    return select_known_meter_readings(
        readings, to_watt_hours("current_summ_delivered").alias("wh"), *columns
    )


def null_if_implausible(delta_wh: Column) -> Column:
    """Return the delta, or null if its magnitude exceeds `MAX_STEP_WH`.

    The sign is preserved so that small reversals cancel out when summed.
    """
    return when(F.abs(delta_wh) <= MAX_STEP_WH, delta_wh)


def compute_counter_deltas(readings: DataFrame, *columns: str) -> DataFrame:
    """Compute deltas between each meter's consecutive readings, skipping missing counter values.

    Each meter's first reading is dropped. `step_wh` is the delta since `previous_ts`, or null if
    it is implausible.
    """
    valid_readings = select_counter_readings(readings, *columns).where(col("wh") > 0)
    series = Series.of(valid_readings, [METER], ["ts", "seq"])
    return (
        series.scan(previous_wh=lag("wh"), previous_ts=lag("ts"))
        .rows.where(col("previous_wh").isNotNull())
        .withColumn("step_wh", null_if_implausible(col("wh") - col("previous_wh")))
    )
