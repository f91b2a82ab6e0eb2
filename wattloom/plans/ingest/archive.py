"""A lossless text archive of the raw topic, partitioned by route and day for selective replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2
from pyspark.sql.types import DateType, StructType

from wattloom.functions.clock import utc_day
from wattloom.functions.json_text import WRITE_OPTIONS
from wattloom.functions.topics import DEFAULT_ROUTING
from wattloom.operators.decode import with_topic
from wattloom.schemas import STRING, TELEMETRY, make_struct
from wattloom.sinks.folder import replace_partitions
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_output_folder

_ARCHIVE_SCHEMA = StructType([*TELEMETRY, *make_struct(route=STRING, day=DateType())])


def write_archive(telemetry: DataFrame, path: str, compression: str = "none") -> None:
    """Write JSON Lines partitioned by route and UTC day, overwriting only affected partitions."""
    route = coalesce(DEFAULT_ROUTING.route(col("topic")), lit("no_topic"))
    archive_rows = with_topic(telemetry).select(
        *TELEMETRY.fieldNames(), route.alias("route"), utc_day("ts").alias("day")
    )
    replace_partitions(
        archive_rows,
        path,
        "route",
        "day",
        file_format="json",
        compression=compression,
        **WRITE_OPTIONS,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive, failing on malformed lines. Filters on `route` and `day` prune partitions."""
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .options(mode="FAILFAST", **WRITE_OPTIONS)
        .json(path)
    )


def telemetry_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Archive the raw topic, then read it back and report each message value's size and checksum."""
    path = f"{resolve_output_folder(spark, 'telemetry_archive', output_dir)}/archive"
    write_archive(read_table(spark, data_dir, "telemetry"), path, compression)
    return read_archive(spark, path).select(
        "seq",
        "ts",
        "route",
        "day",
        "msg_key",
        octet_length("msg_value").cast("long").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )
