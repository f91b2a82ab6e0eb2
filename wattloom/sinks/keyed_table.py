"""Upserts into a partitioned Parquet table, for clusters without a table format that has MERGE."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wattloom.paths import SharedPath
from wattloom.sinks.folder import replace_partitions
from wattloom.sources.tables import create_empty_df
from wattloom.workspace import cached

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A single-writer, copy-on-write table with one row per key.

    `partition` is a named, low-cardinality expression over the key columns, such as a day. A
    merge reads and rewrites only the affected partitions. Their new content is staged first, so
    if a merge is interrupted during the overwrite, the next merge completes it.
    This suits loads that revise whole days; use `LayeredTable` for many small changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._folder = SharedPath(spark, path).make_folder()
        self._staging = self._folder / "_staged"
        self._partition = partition
        self._empty = create_empty_df(spark, schema)
        self._schema = self._empty.select("*", partition).schema
        self._partition_name = self._schema.fieldNames()[-1]

    def read(self) -> DataFrame:
        return self._scan(self._folder).drop(self._partition_name)

    def merge(self, changes: DataFrame, resolver: Resolver) -> None:
        """Overwrite the affected partitions with `resolver(existing rows, changes)`."""
        self._finish_interrupted_merge()
        prefix = f"{self._partition_name}="
        existing_partitions = {
            name for name in self._folder.names() if name.startswith(prefix)
        }
        if not existing_partitions:
            self._publish(self._laid_out(resolver(self._empty, changes)))
            return
        with cached(changes):
            partition_values = changes.select(self._partition).distinct().collect()
            if not partition_values:
                return
            to_rewrite = existing_partitions & {
                f"{prefix}{value}" for (value,) in partition_values
            }
            existing_df = (
                self._scan(self._folder, to_rewrite) if to_rewrite else self._empty
            )
            merged_df = self._laid_out(
                resolver(existing_df.drop(self._partition_name), changes)
            )
            if to_rewrite:
                self._stage_and_publish(merged_df)
            else:
                self._publish(merged_df)

    def insert(self, changes: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table."""

        def insert_unmatched(target: DataFrame, source: DataFrame) -> DataFrame:
            return target.unionByName(source.join(target, self.keys, "left_anti"))

        self.merge(changes, insert_unmatched)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new rows and replace existing rows with matching keys."""

        def upsert_rows(target: DataFrame, source: DataFrame) -> DataFrame:
            return target.join(source, self.keys, "left_anti").unionByName(source)

        self.merge(changes, upsert_rows)

    def _scan(self, folder: SharedPath, partitions: Iterable[str] = ("",)) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option("basePath", str(folder))
        return reader.parquet(*[f"{folder}/{name}" for name in partitions])

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._empty.columns, self._partition).to(self._schema)

    def _publish(self, rows: DataFrame) -> None:
        replace_partitions(rows, str(self._folder), self._partition_name)

    def _stage_and_publish(self, rows: DataFrame) -> None:
        merge_id = uuid.uuid4().hex
        staging_dir = self._staging / merge_id
        ready_marker = self._staging / f"{merge_id}.ready"
        rows.write.parquet(str(staging_dir))
        ready_marker.touch()
        self._publish(self._scan(staging_dir))
        ready_marker.remove()
        staging_dir.remove()

    def _finish_interrupted_merge(self) -> None:
        """Publish data staged by an earlier run. Its files are marked as done and left in place."""
        names = self._staging.names()
        for name in names:
            if f"{name}.ready" in names and f"{name}.done" not in names:
                self._publish(self._scan(self._staging / name))
                (self._staging / f"{name}.done").touch()
