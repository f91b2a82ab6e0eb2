"""Streaming deduplication of redelivered messages and consecutive unchanged readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, sha2, unhex

from wattloom.operators.decode import decode_feed
from wattloom.operators.power_windows import SAMPLED_FIELDS
from wattloom.schemas import FEED, METER_BODY, TELEMETRY
from wattloom.streaming.replay import Replay
from wattloom.streaming.runner import MicroBatch
from wattloom.streaming.steps import (
    emit_changed_readings,
    start_screened_append,
    tolerating,
)
from wattloom.workspace import resolve_output_folder


def deduplicate_messages(
    telemetry: DataFrame, max_delay_hours: int = 48, num_salts: int = 64
) -> DataFrame:
    """Deduplicate messages by event time, key and value.

    State holds a digest of each message instead of its text, and expires with the watermark.
    Spark cannot deduplicate a stream before the shuffle, so a salted first pass spreads duplicates
    over `num_salts` tasks to limit skew. The final task then receives at most that many copies.
    """
    field_hashes = concat_ws(
        ",",
        *[coalesce(sha2(column, 256), lit("")) for column in ("msg_key", "msg_value")],
    )
    return (
        telemetry.withColumns(
            {
                "digest": unhex(sha2(field_hashes, 256)),
                "salt": pmod(F.hash("seq"), lit(num_salts)),
            }
        )
        .transform(tolerating, max_delay_hours)
        .dropDuplicates(["ts", "digest", "salt"])
        .dropDuplicates(["ts", "digest"])
        .drop("digest", "salt")
    )


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop at-least-once delivery duplicates from the raw stream and list the unique messages."""
    folder = resolve_output_folder(spark, "stream_redelivery_dedup", output_dir)
    replay = Replay(spark, data_dir, "telemetry", folder)
    deduplicated = deduplicate_messages(replay.stream())
    replay.run(lambda: replay.runner.start_files(deduplicated, f"{folder}/forwarded"))
    forwarded = spark.read.schema(TELEMETRY).parquet(f"{folder}/forwarded")
    return forwarded.select(
        "seq", "ts", "msg_key", sha2("msg_value", 256).alias("value_sha256")
    )


def stream_dedup_consecutive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward meter messages unchanged when their counter differs from the key's previous one."""
    folder = resolve_output_folder(spark, "stream_dedup_consecutive", output_dir)
    replay = Replay(spark, data_dir, "meter_feed", folder)
    forwarded = replay.table("forwarded")
    sampled_columns = [f"{METER_BODY.column}.{name}" for name in SAMPLED_FIELDS]

    def filter_changed_readings(messages: DataFrame, batch: MicroBatch) -> DataFrame:
        return emit_changed_readings(messages, batch, "msg_key").select(
            FEED.fieldNames()
        )

    start_query = partial(
        start_screened_append,
        decode_feed(replay.stream(), METER_BODY),
        [*FEED.fieldNames(), *sampled_columns],
        forwarded,
        replay.table("quarantine"),
        replay.runner,
        filter_changed_readings,
    )
    replay.run(start_query)
    decoded = decode_feed(forwarded.read(spark), METER_BODY)
    return decoded.select("seq", "ts_ms", "msg_key", *sampled_columns)
