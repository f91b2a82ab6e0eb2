"""Input table readers. Each table is a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from wattloom.schemas import TABLES

_EMPTY_RANGE_NAME = "empty"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with exactly its declared schema, regardless of how it is partitioned."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).to(schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_messages(
    spark: SparkSession, data_dir: str, name: str = "telemetry"
) -> DataFrame:
    """Read a table of JSON messages, repartitioning small scans for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle; larger scans are not shuffled.

    Messages compress about 30x, so a file too small to split can still be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "seq")
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def split_by_seq_range(
    df: DataFrame, num_ranges: int, earlier: Iterable[str] = ()
) -> list[tuple[str, DataFrame]]:
    """Split a table into consecutive `seq` ranges of similar size, each named by its last `seq`.

    `earlier` names the ranges chosen by a previous run; their boundaries are preserved.
    """
    return [
        (name, df.where(predicate))
        for name, predicate in build_range_predicates(df, num_ranges, earlier).items()
    ]


def build_range_predicates(
    df: DataFrame, num_ranges: int, earlier: Iterable[str] = ()
) -> dict[str, Column]:
    """Return the filter predicate for each `split_by_seq_range` range, keyed by name, in order."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    max_seq, split_points = df.agg(
        F.max("seq"), percentile_approx("seq", quantiles, 100 * num_ranges)
    ).first()
    if max_seq is None:
        return {_EMPTY_RANGE_NAME: lit(True)}
    upper_bounds = sorted(int(name) for name in earlier if name != _EMPTY_RANGE_NAME)
    for bound in [*split_points[:-1], max_seq]:
        if not upper_bounds or bound > upper_bounds[-1]:
            upper_bounds.append(bound)
    seq = col("seq")
    predicates = [
        seq <= upper_bounds[0],
        *[(seq > lower) & (seq <= upper) for lower, upper in pairwise(upper_bounds)],
    ]
    return dict(zip(map(str, upper_bounds), predicates, strict=True))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(
        f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row WHERE false"
    ).select("row.*")
