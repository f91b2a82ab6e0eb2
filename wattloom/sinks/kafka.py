"""Publish feed messages to a Kafka topic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from wattloom.sources.streams import PROPAGATED_HEADERS


@dataclass(frozen=True)
class KafkaSink:
    """A sink with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, rows: DataFrame, load: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_records(rows).write.format("kafka").options(**options).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert feed messages to Kafka records, with event time and `seq` in headers.

    Consumers expect each key's messages in arrival order, which requires a single producer per key.
    This limits per-key throughput to that of one Kafka partition; folder feeds have no such limit.
    """
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in PROPAGATED_HEADERS
    ]
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("seq")
        .select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(*headers).alias("headers"),
        )
    )
