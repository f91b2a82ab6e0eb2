"""Skew-aware grouping and joins on hash keys, where a few hot keys may dominate the rows.

Hot keys are detected by sampling. The sample only affects how the work is distributed: all rows are
processed, and any sample gives the same result. The input should be materialised, since it is
scanned more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, first, lit, struct

from wattloom.llm.corpus import get_shuffle_partitions

MAX_HOT_KEYS = 32_768
_HOT_KEYS_PER_PARTITION = 2
_SAMPLES_PER_HOT_KEY = 32


def is_hot_key(df: DataFrame, key_col: str) -> Column:
    """Flag bigint keys that would fill half a shuffle partition, up to about `MAX_HOT_KEYS`."""
    hot_key_limit = min(
        MAX_HOT_KEYS, get_shuffle_partitions(df.sparkSession) * _HOT_KEYS_PER_PARTITION
    )
    fraction = min(1.0, hot_key_limit * _SAMPLES_PER_HOT_KEY / max(1, df.count()))
    sample_counts_df = (
        df.select(key_col).sample(fraction=fraction, seed=0).groupBy(key_col).count()
    )
    hot_keys = sample_counts_df.where(col("count") >= _SAMPLES_PER_HOT_KEY).collect()
    return (
        expr(f"{key_col} IN ({', '.join(str(row[key_col]) for row in hot_keys)})")
        if hot_keys
        else lit(False)
    )


def with_first_values(
    df: DataFrame, hash_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add `first_<column>` for each of `order_cols`, taken from the first row of each hash group.

    Rows are range-partitioned by hash and sorted by `order_cols` within each group, so a running
    window sees the first occurrence first. Rows with hot keys are not shuffled: their first
    occurrence is computed by partial aggregation and added back with a broadcast join.
    """
    is_hot = is_hot_key(df, hash_cols[0])
    running_window = (
        Window.partitionBy(*hash_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_hot_df = (
        df.where(~is_hot)
        .repartitionByRange(*hash_cols)
        .withColumns(
            {f"first_{name}": first(name).over(running_window) for name in order_cols}
        )
    )
    hot_first_values_df = (
        df.where(is_hot)
        .groupBy(*hash_cols)
        .agg(F.min(struct(*order_cols)).alias("first"))
        .select(
            *hash_cols,
            *[col("first")[name].alias(f"first_{name}") for name in order_cols],
        )
    )
    return non_hot_df.unionByName(
        df.where(is_hot).join(broadcast(hot_first_values_df), hash_cols)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table that is unique on `join_key`, broadcasting only its hot-key rows."""
    hot_joined_df = df.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), join_key, how
    )
    return df.where(~is_hot).join(lookup_df, join_key, how).unionByName(hot_joined_df)
