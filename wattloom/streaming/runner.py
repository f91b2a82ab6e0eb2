"""Start checkpointed queries and persist state between micro-batches.

Jobs whose result depends on arrival order do not use `applyInPandasWithState`: it would pass all
of a key's rows through one Python task, and the main meter series is a single key. They run the
distributed batch operators on each micro-batch instead. Their state is one row per key, stored
alongside the checkpoint and prepended to the next batch's input.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.sinks.folder import FolderSink
from wattloom.workspace import cached


class SnapshotStateStore:
    """Stores one immutable snapshot per batch, so a retried batch starts from the same state."""

    def __init__(self, path: str):
        self._snapshots = FolderSink(path)
        self._written_here: set[int] = set()

    def before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Return the state saved by the previous batch, using the schema of `like`."""
        if batch_id == 0:
            return like.where("false")
        folder = self._snapshots.load_folder(like.sparkSession, str(batch_id - 1))
        if not folder.exists():
            raise FileNotFoundError(
                f"No state in {folder}: the checkpoint is from other settings"
            )
        return like.sparkSession.read.schema(like.schema).parquet(str(folder))

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return self._snapshots.load_folder(spark, str(batch_id)).exists()

    def save(self, batch_id: int, df: DataFrame) -> None:
        """Save a snapshot, and delete one from this run that is no longer needed for recovery."""
        spark = df.sparkSession
        if not self.has(spark, batch_id):
            self._snapshots.append(df, str(batch_id))
            self._written_here.add(batch_id)
        if batch_id - 2 in self._written_here:
            self._snapshots.load_folder(spark, str(batch_id - 2)).remove()
            self._written_here.remove(batch_id - 2)

    def latest(self, spark: SparkSession) -> DataFrame:
        return self._snapshots.read_load(
            spark, max(self._snapshots.loads(spark), key=int)
        )


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a query. After a failure it is retried with the same rows and IDs."""

    rows: DataFrame
    number: int
    load: str
    """Load ID that identifies this query and batch to the sinks."""
    state: Callable[[str], SnapshotStateStore]
    """Looks up one of the query's state stores by name."""
    _cleanup: ExitStack

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` on the executors until the batch ends."""
        return self._cleanup.enter_context(cached(df))


class Runner:
    """Starts a streaming query with a checkpoint location and a trigger.

    If `every` is a trigger interval, such as "1 minute", the query runs until stopped. Otherwise
    it processes the available data and terminates, and the next run resumes from the checkpoint.
    """

    def __init__(self, checkpoint_dir: str, every: str | None = None):
        self._checkpoint_dir = checkpoint_dir
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._states: dict[str, SnapshotStateStore] = {}

    def state(self, name: str) -> SnapshotStateStore:
        return self._states.setdefault(
            name, SnapshotStateStore(f"{self._checkpoint_dir}/carried/{name}")
        )

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(df: DataFrame, batch_id: int) -> None:
            spark = df.sparkSession
            # Affects only the query's cloned session. Lets small batches write fewer files.
            spark.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with ExitStack() as cleanup:
                handler(
                    MicroBatch(
                        df, batch_id, f"{query_id}-{batch_id}", self.state, cleanup
                    )
                )

        return (
            self._writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def start_files(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append a single-output stream to Parquet exactly once, using Spark's file sink."""
        return self._writer(stream).format("parquet").start(path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self._checkpoint_dir)
        return writer.trigger(**self._trigger)
