"""Storage for job outputs and intermediate results.

Everything is written under the shared folder configured by `spark.checkpoint.dir`, so
data can always be reread or recomputed after an executor failure.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
_scratch_tables: ContextVar[list[SharedPath] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Return a job's output folder: `chosen` if set, else a unique path in the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/wattloom/{job}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that downstream steps can reuse the result."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, has a known size, and supports column pruning.
    """
    return _write_scratch_table(_scratch_tables.get(), rows, name)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the tables written by `stored` within the block and delete them on exit.

    Yields a function like `stored` for the results that must outlive the block.
    """
    store_in_outer_scope = partial(_write_scratch_table, _scratch_tables.get())
    table_paths = []
    token = _scratch_tables.set(table_paths)
    try:
        yield store_in_outer_scope
    finally:
        _scratch_tables.reset(token)
        for path in table_paths:
            path.remove()


def _write_scratch_table(
    scratch_tables: list[SharedPath] | None, rows: DataFrame, name: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, name)
    rows.write.parquet(folder, compression="zstd")
    if scratch_tables is not None:
        scratch_tables.append(SharedPath(spark, folder))
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Above `MAX_BROADCAST_ROWS`, the hint is omitted so that joins can fall back to a shuffle.
    """
    rows = cut_lineage(rows)
    return rows.hint("broadcast") if rows.count() <= MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors until the block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
