"""Traffic per device topic. Only keys are parsed, so messages with invalid values also count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wattloom.functions.aggregates import build_merge_aggregates
from wattloom.functions.clock import HOUR_MS, day_start, floor_time, utc_day
from wattloom.functions.topics import DEFAULT_ROUTING
from wattloom.functions.units import coalesce_zero
from wattloom.operators.decode import with_topic
from wattloom.sinks.folder import replace_partitions
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_output_folder

# 2^14 registers: a standard error of 0.8 percent in at most 16 KB.
_SKETCH_PRECISION = 14
_SKETCH_SCHEMA = (
    "route STRING, hour_start TIMESTAMP, messages BIGINT, topics BINARY, day DATE"
)
_MERGE_GROUPS = 256


def count_messages_by_route(telemetry: DataFrame) -> DataFrame:
    """Return message totals per topic, with the topic's route and feed key.

    Messages are pre-aggregated by raw key, so each distinct key is parsed only once.
    """
    merge_functions = {
        "messages": F.sum,
        "value_bytes": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
    }
    totals_by_key = telemetry.groupBy("msg_key").agg(
        count("*").alias("messages"),
        F.sum(coalesce_zero(octet_length("msg_value"))).alias("value_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        _with_known_topic(totals_by_key)
        .groupBy("topic")
        .agg(*build_merge_aggregates(merge_functions))
        .select(
            "topic",
            DEFAULT_ROUTING.route(col("topic")).alias("route"),
            DEFAULT_ROUTING.feed_key(col("topic")).alias("feed_key"),
            *merge_functions,
        )
    )


def find_frequent_topics(telemetry: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every topic with at least `min_share` of the messages, and none below half of that.

    Uses a frequent-items sketch in a single pass. With k tracked topics, the error is at most
    3.5 / k of the total, which is kept under a quarter of `min_share`. The filter threshold is
    three quarters of `min_share`. Partial sketches are merged in two stages, so no single task
    receives all of them.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = (
        _with_known_topic(telemetry.select("msg_key"))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(topic, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("messages"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("messages").alias("total_messages"),
    )
    top_topics = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        top_topics.alias("topic", "estimated_messages"), "total_messages"
    ).where(col("estimated_messages") >= 0.75 * min_share * col("total_messages"))


def build_hourly_topic_sketches(telemetry: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of the topics per route and UTC hour."""
    # Hash the topics because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("topic"), _SKETCH_PRECISION)
    return (
        _with_known_topic(telemetry.select("ts", "msg_key"))
        .groupBy(
            DEFAULT_ROUTING.route(col("topic")).alias("route"),
            floor_time("ts", HOUR_MS).alias("hour_start"),
        )
        .agg(count("*").alias("messages"), sketch.alias("topics"))
        .withColumn("day", utc_day("hour_start"))
    )


def estimate_active_topics(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and daily distinct topics from stored sketches without rereading messages."""
    hourly = sketches.select(
        "route",
        lit("hour").alias("grain"),
        col("hour_start").alias("period_start"),
        "messages",
        "topics",
    )
    daily = sketches.groupBy(
        "route", lit("day").alias("grain"), day_start("day").alias("period_start")
    ).agg(F.sum("messages").alias("messages"), hll_union_agg("topics").alias("topics"))
    # Union each sketch with itself to make the estimate independent of input order.
    estimate = hll_sketch_estimate(hll_union("topics", "topics"))
    return (
        hourly.unionByName(daily).withColumn("active_topics", estimate).drop("topics")
    )


def topic_routing_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's route, feed key and volume, including dropped traffic."""
    return count_messages_by_route(read_table(spark, data_dir, "telemetry"))


def approx_chatty_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume topics (heavy hitters) in the raw stream."""
    return find_frequent_topics(read_table(spark, data_dir, "telemetry"))


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly topic sketches per route and estimate the active topics per hour and day."""
    path = f"{resolve_output_folder(spark, 'approx_active_devices', output_dir)}/topic_sketches"
    replace_partitions(
        build_hourly_topic_sketches(read_table(spark, data_dir, "telemetry")),
        path,
        "day",
    )
    return estimate_active_topics(spark.read.schema(_SKETCH_SCHEMA).parquet(path))


def _with_known_topic(messages: DataFrame) -> DataFrame:
    return with_topic(messages).where(col("topic").isNotNull())
