"""Deduplicate consecutive rows and number runs (gaps and islands) within a series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from wattloom.functions.units import coalesce_zero
from wattloom.operators.series import WindowFunction, Series, lag, sum_before


def drop_unchanged(series: Series, counter: str = "current_summ_delivered") -> Series:
    """Keep the first row and each row whose raw counter differs from the previous row.

    Null counts as 0 and NaN equals NaN. Non-consecutive duplicates stay: 1, 2, 1 keeps all three.
    """
    value = coalesce_zero(counter)
    lagged = series.scan(_before=lag(value))
    return lagged.where(~value.eqNullSafe(col("_before"))).drop("_before")


def number_runs(
    series: Series,
    *columns: str,
    continues: Callable[[Column, Column], Column] = lambda previous, current: previous
    == current,
    **folds: WindowFunction,
) -> Series:
    """Add `run`, which starts at 1 in each series and increments with each new run.

    `continues` receives the `columns` of the previous and current rows as structs. By default a
    run continues while they are equal (null-safe). Additional window functions in `folds` are
    evaluated in the first of the two scans.
    """
    current_row = struct(*columns)
    run_start_flag = when(continues(col("_before"), current_row), 0).otherwise(1)
    return (
        series.scan(_before=lag(current_row), **folds)
        .with_columns(_starts=run_start_flag)
        .scan(run=sum_before("_starts"))
        .with_columns(run=col("run") + col("_starts"))
        .drop("_before", "_starts")
    )
