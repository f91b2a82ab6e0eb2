"""Identity resolution for topics whose hardware was renamed, moved between rooms or replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from wattloom.operators.components import find_connected_components
from wattloom.operators.decode import decode_telemetry, filter_valid
from wattloom.operators.shapes import coalesce_device_field
from wattloom.operators.skew import join_lookup
from wattloom.sources.tables import read_messages
from wattloom.workspace import cut_lineage


def group_by_shared_address(observations: DataFrame) -> DataFrame:
    """Group topics into connected components by shared address, from (`topic`, `address`) rows.

    Each address links its topics to the lowest one (the anchor) rather than pairwise, so an address
    shared by n topics produces n edges. Topics with no shared address skip the iteration.
    """
    topic_addresses = cut_lineage(observations.select("topic", "address").distinct())
    anchors = topic_addresses.groupBy("address").agg(F.min("topic").alias("anchor"))
    edges = join_lookup(topic_addresses, anchors, ["address"])
    components = find_connected_components(edges, "topic", "anchor").withColumnRenamed(
        "node", "topic"
    )
    # Count each address only at its anchor, so a plain sum gives the group's distinct count.
    members = (
        edges.groupBy("topic")
        .agg(count_if(col("topic") == col("anchor")).alias("addresses"))
        .join(components, "topic", "left")
        .select("topic", coalesce("root", "topic").alias("group_topic"), "addresses")
        .transform(cut_lineage)
    )
    group_sizes = members.groupBy("group_topic").agg(
        count("*").alias("group_topics"), F.sum("addresses").alias("group_addresses")
    )
    return join_lookup(members, group_sizes, ["group_topic"]).select(
        "topic", "group_topic", "group_topics", "group_addresses"
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics that are linked, directly or transitively, by shared hardware addresses."""
    messages = filter_valid(decode_telemetry(read_messages(spark, data_dir)))
    observations = messages.select(
        "topic", coalesce_device_field("device.ieeeAddr").alias("address")
    )
    return group_by_shared_address(observations.where(col("address") != ""))
