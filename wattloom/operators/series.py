"""Window functions over keyed, ordered series that stay parallel under key skew.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in one task. `Series` gives the
same results without that bottleneck:

1. Skewed keys, which are too large for one task, are split into slices of about equal size.
2. Window functions run within each key and slice. Other keys are a single slice.
3. Each slice of a skewed key is summarised in one row. The same window function over these rows
   gives each slice the contribution of the others. That is computed once, eagerly, and broadcast
   back. The number of summary rows is at most split points plus skewed keys, which `skew` bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wattloom.functions.units import coalesce_zero
from wattloom.operators.skew import find_split_points
from wattloom.workspace import cut_lineage


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and merged across slices."""

    value: Column | str
    summarise: Callable[[Column, Column], Column]
    """Aggregates the values and positions of one slice."""
    over: Callable[[Column, WindowSpec], Column]
    """The window function, applied to both rows and slice summaries."""
    merge: Callable[[Column, Column], Column]
    """Combines the within-slice result with the cross-slice result, which may be null."""

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's value. Wrap nullable values in a struct."""
    return WindowFunction(
        value, max_by, lambda column, window: F.lag(column).over(window), coalesce
    )


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value. Wrap nullable values in a struct."""
    return WindowFunction(
        value, min_by, lambda column, window: F.lead(column).over(window), coalesce
    )


def latest_before(value: Column | str) -> WindowFunction:
    """Return the last non-null value among the preceding rows."""
    return WindowFunction(
        value,
        lambda column, position: max_by(column, when(column.isNotNull(), position)),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def highest_before(value: Column | str) -> WindowFunction:
    """Return the running maximum over the preceding rows."""
    return WindowFunction(
        value,
        lambda column, _: F.max(column),
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        greatest,
    )


def sum_before(value: Column | str) -> WindowFunction:
    """Return the running sum over the preceding rows, or 0 for the first row."""
    return WindowFunction(
        value,
        lambda column, _: F.sum(column),
        lambda column, window: coalesce_zero(
            F.sum(column).over(_preceding_frame(window))
        ),
        lambda within, across: within + coalesce_zero(across),
    )


def series_max(value: Column | str) -> WindowFunction:
    """Return the maximum over the whole series."""
    return WindowFunction(
        value,
        lambda column, _: F.max(column),
        lambda column, window: F.max(column).over(_unbounded_frame(window)),
        greatest,
    )


def total(value: Column | str) -> WindowFunction:
    """Return the sum over the whole series."""
    return WindowFunction(
        value,
        lambda column, _: F.sum(column),
        lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        lambda within, across: coalesce(across, within),
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a key.

    Order columns are numbers or timestamps, and nulls sort first. A null key is a series like any
    other. Successive scans share one shuffle.
    """

    slices: DataFrame
    """The rows with their slice number, `_slice`."""
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _is_split: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Series:
        """Create a series, eagerly reading the key and order columns to plan its slices.

        If `df` is expensive to compute, pass its source table as `like` to sample that instead.
        """
        splits = find_split_points(df if like is None else like, keys, order)
        if splits is None:
            return cls(df.withColumn("_slice", lit(0)), tuple(keys), tuple(order), None)
        return cls(splits.number_slices(df), tuple(keys), tuple(order), splits.is_large)

    @property
    def rows(self) -> DataFrame:
        return self.slices.drop("_slice")

    @property
    def split_slices(self) -> DataFrame | None:
        """The rows of `slices` whose keys were split, or None if no key was split."""
        return None if self._is_split is None else self.slices.where(self._is_split)

    @property
    def slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def subdivide(self, *keys: str) -> Series:
        """Partition each series into the contiguous runs given by `keys`, reusing the slices."""
        return replace(self, keys=(*self.keys, *keys))

    def where(self, condition: Column) -> Series:
        return replace(self, slices=self.slices.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        return replace(self, slices=self.slices.withColumns(columns))

    def drop(self, *names: str) -> Series:
        return replace(self, slices=self.slices.drop(*names))

    def scan(self, **funcs: WindowFunction) -> Series:
        """Add one column for each window function."""
        window = self.slice_window
        within = {name: func.over(func.column, window) for name, func in funcs.items()}
        scanned = self.slices.withColumns(within)
        if self._is_split is None:
            return replace(self, slices=scanned)
        across = {name: f"_across_{name}" for name in funcs}
        joined = self.attach(
            scanned, self._across_slices(funcs).withColumnsRenamed(across)
        )
        merged = {
            name: funcs[name].merge(col(name), col(across[name])) for name in funcs
        }
        return replace(self, slices=joined.withColumns(merged).drop(*across.values()))

    def attach(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left join `df` to a broadcast table with at most one row per slice of a split key."""
        aliases = {name: f"_of_{name}" for name in (*self.keys, "_slice")}
        conditions = [col(key).eqNullSafe(col(aliases[key])) for key in self.keys]
        conditions.append(col("_slice") == col(aliases["_slice"]))
        joined = df.join(
            broadcast(per_slice.withColumnsRenamed(aliases)), conditions, "left"
        )
        return joined.drop(*aliases.values())

    def _across_slices(self, funcs: dict[str, WindowFunction]) -> DataFrame:
        """Evaluate each window function over the slice summaries of every multi-slice series."""
        position = struct(*self.order)
        summaries = self.split_slices.groupBy("_slice", *self.keys).agg(
            *[
                func.summarise(func.column, position).alias(name)
                for name, func in funcs.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        across = [
            func.over(col(name), window).alias(name) for name, func in funcs.items()
        ]
        slice_count = count("*").over(_unbounded_frame(window)).alias("_slices")
        results = summaries.select(*self.keys, "_slice", *across, slice_count)
        return cut_lineage(results.where(col("_slices") > 1).drop("_slices"))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
