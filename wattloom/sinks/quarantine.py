"""Quarantine invalid messages, unchanged and with a rejection reason, and forward valid ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from wattloom.operators.shapes import QUARANTINE_COLUMNS
from wattloom.paths import SharedPath
from wattloom.session import temporary_setting
from wattloom.sinks import Sink
from wattloom.sinks.folder import REJECTED_SUBFOLDER, FolderSink
from wattloom.workspace import cached

_REJECTED_ROUTE = "rejected"


def append_with_quarantine(
    decoded: DataFrame,
    columns: Sequence[Column | str],
    sink: Sink,
    quarantine: Sink,
    load: str,
) -> None:
    """Quarantine the invalid messages and append `columns` of the valid ones, in one pass."""
    append_marked(mark_rejected(decoded, columns), sink, quarantine, load)


def append_marked(
    marked_df: DataFrame, sink: Sink, quarantine: Sink, load: str
) -> None:
    """Append valid messages to `sink` and rejected ones to `quarantine`.

    A folder sink splits the messages during the write; other sinks need them cached.
    """
    if isinstance(sink, FolderSink):
        sink.append_apart(marked_df, quarantine, load)
    else:
        with cached(marked_df):
            sink.append(quarantine_rejected(marked_df, quarantine, load), load)


def append_by_route(
    marked_df: DataFrame, sinks: Mapping[str, FolderSink], quarantine: Sink, load: str
) -> None:
    """Quarantine the invalid messages and append the others to the sink of their `route`, if any.

    A single write partitions the messages by route. The partition folders are then moved by
    rename, so the sinks must share a file system.
    """
    spark = marked_df.sparkSession
    pending_sinks = {
        name: sink
        for name, sink in sinks.items()
        if not sink.load_folder(spark, load).exists()
    }
    if not pending_sinks:
        return
    sink_dirs = [
        SharedPath(spark, sink.path).make_folder() for sink in pending_sinks.values()
    ]
    staging_dir = sink_dirs[0] / f"_incoming-{uuid.uuid4().hex}"
    route = when(col(REJECTED_SUBFOLDER).isNull(), col("route")).otherwise(
        _REJECTED_ROUTE
    )
    routed_df = marked_df.withColumn("route", route).where(
        col("route").isin(_REJECTED_ROUTE, *pending_sinks)
    )
    # Allow more concurrent writers than routes so that tasks can skip sorting by route.
    with temporary_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(pending_sinks) + 2)
    ):
        routed_df.write.partitionBy("route").parquet(str(staging_dir))
    empty_df = marked_df.drop("route").where("false")
    rejected_dir = (staging_dir / f"route={_REJECTED_ROUTE}").make_folder()
    quarantine_rejected(
        spark.read.schema(empty_df.schema).parquet(str(rejected_dir)), quarantine, load
    )
    for name, sink in pending_sinks.items():
        if (staging_dir / f"route={name}").exists():
            (staging_dir / f"route={name}").rename(sink.load_folder(spark, load))
        else:
            sink.append(empty_df, load)
    staging_dir.remove()


@contextmanager
def screened(
    decoded: DataFrame, columns: Sequence[Column | str], quarantine: Sink, load: str
) -> Iterator[DataFrame]:
    """Quarantine the invalid messages and yield `columns` of the valid ones.

    Messages are cached for the duration of the `with` block, so they are parsed only once.
    """
    with cached(mark_rejected(decoded, columns)) as marked_df:
        yield quarantine_rejected(marked_df, quarantine, load)


def mark_rejected(decoded: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Select `columns` plus a quarantine struct that is null for valid messages.

    Retaining the raw text of only the invalid messages keeps the result cheap to cache.
    """
    quarantine_record = when(col("reason").isNotNull(), struct(*QUARANTINE_COLUMNS))
    return decoded.select(*columns, quarantine_record.alias(REJECTED_SUBFOLDER))


def rejected(marked_df: DataFrame) -> DataFrame:
    return marked_df.where(col(REJECTED_SUBFOLDER).isNotNull()).select(
        f"{REJECTED_SUBFOLDER}.*"
    )


def quarantine_rejected(marked_df: DataFrame, quarantine: Sink, load: str) -> DataFrame:
    """Write the rejected messages, rebalanced to avoid small files, and return the valid ones."""
    quarantine.append(rejected(marked_df).hint("rebalance"), load)
    return marked_df.where(col(REJECTED_SUBFOLDER).isNull()).drop(REJECTED_SUBFOLDER)
