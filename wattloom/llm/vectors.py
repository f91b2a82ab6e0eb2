"""Sum per-task vectors through a shuffle, so that only the total is collected to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import iter_sorted_groups, values

BLOCKS_SCHEMA = "block long, cells binary"
_BLOCK_SIZE = 2048
_CELL_DTYPE = np.dtype([("index", "<u2"), ("value", "<f8")])


def to_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Encode the non-zero entries of a vector as rows of `BLOCKS_SCHEMA`."""
    starts = range(0, len(vector), _BLOCK_SIZE)
    return _rows(
        {start // _BLOCK_SIZE: vector[start : start + _BLOCK_SIZE] for start in starts}
    )


def sum_blocks(blocks: DataFrame, size: int) -> np.ndarray:
    """Return the element-wise sum of block-encoded vectors, each of length `size`."""
    total = np.zeros(size)
    sorted_blocks = blocks.repartition("block").sortWithinPartitions("block")
    for block_id, packed in sorted_blocks.mapInArrow(
        _add_blocks, BLOCKS_SCHEMA
    ).collect():
        cells = np.frombuffer(packed, _CELL_DTYPE)
        total[block_id * _BLOCK_SIZE :][cells["index"]] = cells["value"]
    return total


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for block_id, block_batches in iter_sorted_groups(batches, "block"):
        sums[block_id] = np.zeros(_BLOCK_SIZE)
        for batch in block_batches:
            cells = np.frombuffer(b"".join(values(batch["cells"])), _CELL_DTYPE)
            sums[block_id] += np.bincount(cells["index"], cells["value"], _BLOCK_SIZE)
    yield _rows(sums)


def _rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = {}
    for block_id, block in blocks.items():
        nonzero_indices = np.flatnonzero(block)
        if len(nonzero_indices):
            cells = np.empty(len(nonzero_indices), _CELL_DTYPE)
            cells["index"], cells["value"] = nonzero_indices, block[nonzero_indices]
            packed[block_id] = cells.tobytes()
    return pa.record_batch(
        {
            "block": pa.array(packed, pa.int64()),
            "cells": pa.array(packed.values(), pa.binary()),
        }
    )
