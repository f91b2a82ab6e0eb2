"""Convert device readings to the integer units that jobs compare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, nanvl, when

HEATING_THRESHOLD_CELSIUS = 15.0


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_watt_hours(kilowatt_hours: Column | str) -> Column:
    """Convert a kWh counter to integer Wh, rounding half up. Null and NaN become 0.

    The arithmetic deliberately uses doubles: 0.5005 kWh is 500 Wh, not 501.
    """
    return floor(nanvl(coalesce_zero(kilowatt_hours), lit(0.0)) * 1000 + 0.5)


def to_centidegrees(temperature_col: str) -> Column:
    """Convert degrees to integer hundredths, so floating-point error cannot affect thresholds."""
    return floor(col(temperature_col) * 100 + 0.5)


def heating_degrees(outdoor_temperature_col: str) -> Column:
    """Return the degrees below the heating threshold, clamped at 0. Nulls are preserved."""
    degrees_below = HEATING_THRESHOLD_CELSIUS - col(outdoor_temperature_col)
    return when(degrees_below < 0, 0.0).otherwise(degrees_below)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of zero with 0, removing floating-point error in sums."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
