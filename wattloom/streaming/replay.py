"""Replay a stored table through a streaming job, to backfill or to test checkpoint recovery."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.paths import SharedPath
from wattloom.sinks.folder import FolderSink
from wattloom.sources.streams import FolderSource
from wattloom.sources.tables import (
    repartition_small_scan,
    build_range_predicates,
    read_table,
    table_path,
)
from wattloom.streaming.runner import Runner

DEFAULT_SEGMENTS = 2
SEGMENTS_SETTING = "spark.wattloom.replaySegments"
DEFAULT_SEGMENT_BYTES = 32 << 30
SEGMENT_BYTES_SETTING = "spark.wattloom.replaySegmentBytes"
_MIN_ROWS_PER_FILE = 10_000


class Replay:
    """Copies a table to an inbox folder in consecutive `seq` ranges.

    Row order in files is not guaranteed, so the ranges provide the stream's ordering. Each range
    is one batch, written and read in parallel. Larger tables produce more ranges rather than
    larger ones. Replaying into the same `folder` again copies only the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        folder: str,
        columns: Sequence[str] = (),
    ):
        self._spark = spark
        self._rows = read_table(spark, data_dir, table_name).select(*(columns or ["*"]))
        self._files = SharedPath(spark, table_path(data_dir, table_name))
        self.folder = folder
        self.source = FolderSource(f"{folder}/inbox")
        self.runner = Runner(f"{folder}/checkpoint")

    def stream(self) -> DataFrame:
        return self.source.stream(self._spark, self._rows.schema)

    def table(self, name: str) -> FolderSink:
        return FolderSink(f"{self.folder}/{name}")

    def deliveries(self) -> Iterator[str]:
        """Stage new ranges in one scan, then publish each range to the inbox and yield its name."""
        spark = self._spark
        inbox = FolderSink(self.source.path)
        existing_loads = inbox.loads(spark)
        ranges = build_range_predicates(self._rows, self._segments(), existing_loads)
        staging = SharedPath(spark, f"{self.folder}/_ranges-{uuid.uuid4().hex}")
        range_labels = [
            when(predicate, name)
            for name, predicate in ranges.items()
            if name not in existing_loads
        ]
        if range_labels:
            df = (
                repartition_small_scan(self._rows)
                if "msg_value" in self._rows.columns
                else self._rows
            )
            with_range = df.withColumn("range", coalesce(*range_labels)).dropna(
                subset="range"
            )
            writer = with_range.write.option(
                "maxRecordsPerFile", self._file_rows(len(ranges))
            )
            writer.partitionBy("range").parquet(str(staging))
        SharedPath(spark, inbox.path).make_folder()
        for name in ranges:
            if (staging / f"range={name}").exists():
                (staging / f"range={name}").rename(inbox.load_folder(spark, name))
            else:
                inbox.append(self._rows.where("false"), name)
            yield name
        staging.remove()

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """After publishing each range, start the query from its checkpoint and wait for it to end."""
        for _ in self.deliveries():
            start_query().awaitTermination()

    def _file_rows(self, num_ranges: int) -> int:
        """Return the row limit per file, targeting one file per core in each range.

        When a table is stored in arrival order, only a few tasks hold rows for a given range. A
        row group is read by one task, so writing one file per task would leave other cores idle.
        """
        num_files = num_ranges * self._spark.sparkContext.defaultParallelism
        return max(_MIN_ROWS_PER_FILE, math.ceil(self._rows.count() / num_files))

    def _segments(self) -> int:
        conf = self._spark.conf
        segment_bytes = int(conf.get(SEGMENT_BYTES_SETTING, str(DEFAULT_SEGMENT_BYTES)))
        min_segments = int(conf.get(SEGMENTS_SETTING, str(DEFAULT_SEGMENTS)))
        return max(min_segments, math.ceil(self._files.size() / segment_bytes))
