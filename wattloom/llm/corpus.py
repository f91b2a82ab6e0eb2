"""Read corpus tables and join per-document results back to their source rows."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wattloom.paths import SharedPath
from wattloom.sources.tables import table_path

_MIN_BYTES_PER_TASK = 8 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is too small for Spark to split."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) * 2 <= parallelism
    if (
        has_few_files
        and SharedPath(spark, path).size() < parallelism * _MIN_BYTES_PER_TASK
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_as_utf8(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary").alias(column)


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key() -> Column:
    """Build a document's join key. Using a struct makes the join null-safe on `doc_id`."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    docs_df: DataFrame, results_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join `column` of `results_df` to `docs_df`; return the result and the column's name.

    `results_df` must be unique on `doc_id` and `text_hash`. Unmatched documents get null.
    """
    key_col = unique_column_name(docs_df, "document")
    output_col = unique_column_name(docs_df, column)
    lookup_df = results_df.select(
        struct("doc_id", "text_hash").alias(key_col), col(column).alias(output_col)
    )
    return (
        docs_df.join(lookup_df, document_key() == col(key_col), "left").drop(key_col),
        output_col,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
