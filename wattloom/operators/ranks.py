"""Exact order statistics, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, when

from wattloom.operators.series import Series, total, sum_before


def build_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    like: DataFrame | None = None,
) -> Series:
    """Build a cumulative histogram for each group, in ascending order of `value`.

    `copies` counts the rows with the value, `below` those with a lower one and `group_size` all
    ranked rows of the group. Null values keep their `copies` but are not ranked. `weight` is an
    optional column with the number of rows that each input row represents.
    """
    frequency = F.sum(weight) if weight else count("*")
    histogram = df.groupBy(*keys, value).agg(frequency.alias("copies"))
    non_null_count = when(col(value).isNotNull(), col("copies")).otherwise(0)
    series = Series.of(histogram, keys, [value], like=df if like is None else like)
    return series.scan(
        below=sum_before(non_null_count), group_size=total(non_null_count)
    )


def value_at_quantile(value: str, one_in: int) -> Column:
    """Return `value` on the histogram row at rank `ceil(group_size / one_in)`, otherwise null.

    `one_in=2` gives the median, taking the lower of two middle values.
    """
    rank = ceil(col("group_size") / one_in)
    return when(
        rank.between(col("below") + 1, col("below") + col("copies")), col(value)
    )
