"""Streaming message sources: a folder that receives files, or a Kafka topic.

Both provide `seq`, the event time, `msg_key` and `msg_value`. Order-dependent jobs require each
key's messages to arrive in `seq` order across batches, but not within a batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from wattloom.paths import SharedPath

# Spark cannot set a Kafka record's timestamp, so these columns are sent as record headers.
PROPAGATED_HEADERS = ("seq", "ts_ms")
MAX_KAFKA_PARTITIONS = 1 << 16


class Source(Protocol):
    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame with the columns of `schema`."""


@dataclass(frozen=True)
class FolderSource:
    """A streaming file source that reads recursively from `path`."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        reader = spark.readStream.format(self.format).schema(schema)
        return reader.options(recursiveFileLookup="true", **self.options).load(
            self.path
        )


@dataclass(frozen=True)
class KafkaSource:
    """A streaming source for a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        records = spark.readStream.format("kafka").options(**options).load()
        return from_kafka_records(records).select(*schema.fieldNames())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Headers override the record's offset and timestamp.

    Without a header, `seq` is derived from the offset and partition. This orders a keyed feed,
    where each series is in a single partition. The service merges the raw topic's partitions.
    """
    fallback_seq = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    event_ms = coalesce(_numeric_header("ts_ms"), unix_millis("timestamp"))
    return records.select(
        coalesce(_numeric_header("seq"), fallback_seq).alias("seq"),
        timestamp_millis(event_ms).alias("ts"),
        event_ms.alias("ts_ms"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def _numeric_header(name: str) -> Column:
    header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
    return header["value"].cast("string").try_cast("long")
