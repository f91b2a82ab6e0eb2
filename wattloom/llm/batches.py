"""Iterate over a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TARGET_BATCH_BYTES = 1 << 20
# Added to each row's text size, so the byte limit also bounds the number of rows per batch.
ROW_OVERHEAD_BYTES = 128


def values(column: pa.Array) -> list:
    """Convert an Arrow string or binary column to a Python list."""
    return column.to_numpy(zero_copy_only=False).tolist()


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is below `limit`."""
    group_ids = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about `target_bytes` each, without splitting any text."""
    return slices(_estimate_row_bytes(texts), target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = TARGET_BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where `column` reaches `target_bytes`."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = np.concatenate(
            [[0], np.cumsum(_estimate_row_bytes(batch[column]))]
        )
        start = 0
        while (
            stop := int(
                np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
            )
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered = []
            remaining_bytes = target_bytes
            start = stop
        if start < len(batch):
            buffered.append(batch.take(np.arange(start, len(batch))))
            remaining_bytes -= byte_offsets[-1] - byte_offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows by the integer column `key_col`. The batches must be sorted by it."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy()
            boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield int(keys[start]), batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_runs(), itemgetter(0))
    )


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
