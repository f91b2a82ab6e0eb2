"""Utilities for half-open intervals [`start`, `end`) within a document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def merge_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Return `key_cols`, `start` and `end`."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opens", merged_start)
        .select(*key_cols, "end", F.max("opens").over(window).alias("start"))
        .groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
    )
