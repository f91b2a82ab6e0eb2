"""Tables stored as plain folders of files.

Like Spark's own streaming checkpoints, they rely on a file system with atomic renames.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.paths import SharedPath
from wattloom.sinks import Sink

REJECTED_SUBFOLDER = "_rejected"


@dataclass(frozen=True)
class FolderSink:
    """An append-only Parquet table with one subfolder per load.

    Loads are atomic and idempotent, so a stream can safely read the folder.
    """

    path: str

    def append(self, rows: DataFrame, load: str) -> None:
        target_dir = self.load_folder(rows.sparkSession, load)
        if target_dir.exists():
            return
        staging_dir = SharedPath(
            rows.sparkSession, f"{self.path}/_incoming-{uuid.uuid4().hex}"
        )
        rows.write.parquet(str(staging_dir))
        staging_dir.rename(target_dir)

    def append_apart(self, rows: DataFrame, quarantine: Sink, load: str) -> None:
        """Append valid rows and send each non-null `REJECTED_SUBFOLDER` struct to `quarantine`.

        A single partitioned write splits the rows, avoiding both recomputation and caching.
        """
        spark = rows.sparkSession
        target_dir = self.load_folder(spark, load)
        if target_dir.exists():
            return
        staging_dir = SharedPath(spark, f"{self.path}/_incoming-{uuid.uuid4().hex}")
        flagged_df = rows.withColumn("aside", col(REJECTED_SUBFOLDER).isNotNull())
        flagged_df.write.partitionBy("aside").parquet(str(staging_dir))
        rejected_df = spark.read.schema(rows.schema).parquet(
            str((staging_dir / "aside=true").make_folder())
        )
        quarantine.append(
            rejected_df.select(f"{REJECTED_SUBFOLDER}.*").hint("rebalance"), load
        )
        if (staging_dir / "aside=false").exists():
            (staging_dir / "aside=false").rename(target_dir)
        else:
            self.append(rows.where("false"), load)
        staging_dir.remove()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.option("recursiveFileLookup", "true")
            .parquet(self.path)
            .drop(REJECTED_SUBFOLDER)
        )

    def read_load(self, spark: SparkSession, load: str) -> DataFrame:
        return spark.read.parquet(str(self.load_folder(spark, load))).drop(
            REJECTED_SUBFOLDER
        )

    def loads(self, spark: SparkSession) -> set[str]:
        """Return the names of the committed loads."""
        names = SharedPath(spark, self.path).names()
        return {
            unquote(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        }

    def load_folder(self, spark: SparkSession, load: str) -> SharedPath:
        return SharedPath(spark, f"{self.path}/load={quote(load, safe='')}")


def are_sibling_folders(*sinks: Sink) -> bool:
    """Check whether all sinks are folders under one parent, so loads can be moved by rename."""
    if not all(isinstance(sink, FolderSink) for sink in sinks):
        return False
    return len({posixpath.dirname(sink.path.rstrip("/")) for sink in sinks}) == 1


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        rows.hint("rebalance", *partition_by)
        .write.format(file_format)
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*partition_by)
        .save(path)
    )
