"""Detect and handle skewed keys, which are too large for one task.

A small sample identifies the skewed keys and their split points. It affects only partitioning:
every row is processed, and any sample gives the same result. The number of split points depends
on the session's parallelism and never exceeds about `MAX_SLICES`, regardless of input size.
That bounds the data collected or broadcast for skewed keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from wattloom.functions.barrier import optimizer_barrier
from wattloom.schemas import TIMESTAMP

# Splitting a key with fewer rows than this is never worth the extra pass.
LARGE_KEY_ROWS_SETTING = "spark.wattloom.largeKeyRows"
DEFAULT_LARGE_KEY_ROWS = 32_000
MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 4
_MIN_SLICES_PER_LARGE_KEY = 8
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class SplitPoints:
    """The skewed keys of a table, and the sort positions at which a new slice begins."""

    is_large: Column
    _place: list[Column]
    """A row's numeric sort key: a hash of its key, then its order columns."""
    _sorted_cuts: list[tuple]

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`: the number of split points at or before a row of a skewed key, else null.

        This is a binary search that resolves one bit per projection, so that Spark compiles it.
        Each step embeds only the split points that it can reach, which keeps the plan small.
        """
        sort_cols = {f"_place{index}": expr for index, expr in enumerate(self._place)}
        df = rows.withColumns({**sort_cols, "_slice": when(self.is_large, 0)})
        fields = [df.schema[name] for name in sort_cols]
        for bit in reversed(range(len(self._sorted_cuts).bit_length())):
            condition = _at_or_after_split_sql(
                fields, self._sorted_cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            df = df.withColumn("_slice", F.expr(f"2 * _slice + IF({condition}, 1, 0)"))
        return df.select(*rows.columns, optimizer_barrier("_slice"))


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> SplitPoints | None:
    """Eagerly count and sample the key and order columns. Return None if no key is skewed."""
    spark = rows.sparkSession
    large_key_rows = int(
        spark.conf.get(LARGE_KEY_ROWS_SETTING, str(DEFAULT_LARGE_KEY_ROWS))
    )
    row_count = rows.count()
    if row_count <= large_key_rows:
        return None
    slice_rows = 1 + max(
        row_count // _slices(spark), large_key_rows // _MIN_SLICES_PER_LARGE_KEY
    )
    slice_samples = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = slice_samples / slice_rows

    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sort_cols = [F.expr(key_hash), *[_as_number(rows.schema[name]) for name in order]]
    window = Window.partitionBy("key")
    rank = row_number().over(window.orderBy("place")) - 1
    boundaries = (
        rows.sample(fraction=fraction, seed=0)
        .select(sort_cols[0].alias("key"), struct(*sort_cols).alias("place"))
        .withColumns(
            {"slice": floor(rank / slice_samples), "seen": count("*").over(window)}
        )
        .where((col("slice") > 0) & (col("seen") > large_key_rows * fraction))
        .groupBy("key", "slice")
        .agg(F.min("place").alias("place"))
        .collect()
    )
    if not boundaries:
        return None
    splits = sorted(tuple(value or 0 for value in row.place) for row in boundaries)
    skewed_hashes = ", ".join(
        str(key) for key in sorted({row.key for row in boundaries})
    )
    return SplitPoints(F.expr(f"{key_hash} IN ({skewed_hashes})"), sort_cols, splits)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table of any size that has at most one row per key.

    Skewed keys use a broadcast join with their few lookup rows to avoid a shuffle. Spark's own
    skew handling measures compressed bytes, so it misses a key that is skewed by duplicate rows.
    """
    splits = find_split_points(rows, keys)
    if splits is None:
        return rows.join(lookup, keys, how)
    skewed_df = rows.where(splits.is_large).join(
        broadcast(lookup.where(splits.is_large)), keys, how
    )
    return rows.where(~splits.is_large).join(lookup, keys, how).unionByName(skewed_df)


def _as_number(column: StructField) -> Column:
    return (
        unix_micros(column.name) if column.dataType == TIMESTAMP else col(column.name)
    )


def _at_or_after_split_sql(fields: list[StructField], splits: list[tuple]) -> str:
    """Build a SQL check that a row sorts at or after split point `_slice`. Nulls sort first.

    One numeric array per field avoids the per-row struct that a single array would require.
    """
    condition = "true"
    for field, values in reversed(
        list(zip(fields, zip(*splits, strict=True), strict=True))
    ):
        array_sql = f"from_json('{json.dumps(values)}', 'ARRAY<{field.dataType.simpleString()}>')"
        boundary = f"get({array_sql}, _slice)"
        condition = (
            f"IF({field.name} = {boundary}, {condition}, {field.name} > {boundary})"
        )
    return condition


def _slices(spark: SparkSession) -> int:
    """Return the slice count for a key that holds all rows, with several per shuffle partition."""
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(MAX_SLICES, partitions * _SLICES_PER_PARTITION)
