"""Deadband filtering: keep a sample when it differs from the last kept one by at least `band`.

The last kept sample is the anchor. Every decision depends on it, so this is a sequential fold,
which no window function can express. A large series is still processed in parallel slices:

1. The samples a slice keeps depend only on its initial anchor level. Any level at least `band`
   from its first sample is equivalent to no anchor, which leaves fewer than `2 * band` other
   candidate levels. Each slice computes a transition table from initial level to final anchor.
2. Chaining these small tables in slice order gives the actual initial anchor of each slice.
3. All slices are filtered in parallel.

Both passes stream through sorted batches. NumPy finds where the series exits each sample's band,
so Python iterates only over the kept samples, and only those are returned to the JVM.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, row_number, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from wattloom.operators.series import Series

# Pickle the task functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_ANCHOR = -(1 << 52)
# Band exits within this many rows are precomputed for all samples; later ones only for kept ones.
_NEAR = 16


def apply_deadband(samples: Series, band: int) -> DataFrame:
    """Return the kept rows. `represents` counts each row plus the samples dropped after it.

    Requires two integer columns: `level`, and `at`, which increases along the series and replaces
    its order columns in the result.
    """
    slice_keys = [*samples.keys, "_slice"]
    df = samples.slices.withColumn(
        "_is_first", row_number().over(samples.slice_window) == 1
    )
    if samples.split_slices is None:
        df = df.withColumns({"_anchor_level": lit(_NO_ANCHOR), "_anchor_at": lit(0)})
    else:
        anchors_df = _compute_initial_anchors(samples.split_slices, slice_keys, band)
        df = samples.attach(df, anchors_df).fillna(
            _NO_ANCHOR, ["_anchor_level", "_anchor_at"]
        )

    output_fields = [
        field for field in samples.rows.schema if field.name not in samples.order
    ]
    schema = StructType([*output_fields, StructField("represents", LongType())])
    value_cols = [
        field.name for field in output_fields if field.name not in (*samples.keys, "at")
    ]
    # Samples dropped at the start of a slice or batch are counted towards its initial anchor.
    return (
        df.sortWithinPartitions(*slice_keys, *samples.order)
        .drop("_slice", *samples.order)
        .mapInPandas(
            partial(_apply_deadband_to_batches, band=band),
            schema.add("_kept", "boolean"),
        )
        .groupBy(*samples.keys, "at")
        .agg(
            *[max_by(name, "_kept").alias(name) for name in value_cols],
            F.sum("represents").alias("represents"),
        )
    )


def _compute_initial_anchors(
    split_slices: DataFrame, slice_keys: list[str], band: int
) -> DataFrame:
    """Return one row per slice of a split series, with the anchor left by the preceding slices."""
    key_ddl = split_slices.select(slice_keys).schema.toDDL()

    def build_transitions(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk for batch in batches for chunk in batch.groupby("_part", sort=False)
        )
        for _, group in groupby(chunks, key=itemgetter(0)):
            first = next(group)[1]
            key_values = next(_iter_tuples(first[:1], *slice_keys))
            transitions = _compute_anchor_transitions(
                chain([first], map(itemgetter(1), group)), band
            )
            records = [(*key_values, *transition) for transition in transitions]
            yield pd.DataFrame(
                records, columns=[*slice_keys, "inherited", "level", "at"]
            )

    def propagate_anchors(key: tuple, transitions: pd.DataFrame) -> pd.DataFrame:
        anchor, records = (_NO_ANCHOR, 0), []
        for slice_id, table in transitions.groupby("_slice", sort=True):
            records.append((*key, slice_id, *anchor))
            lookup = {
                row[0]: row[1:]
                for row in _iter_tuples(table, "inherited", "level", "at")
            }
            next_anchor = lookup.get(anchor[0], lookup[_NO_ANCHOR])
            anchor = anchor if next_anchor[0] == _NO_ANCHOR else next_anchor
        return pd.DataFrame(records)

    return (
        split_slices.select(
            *slice_keys, "level", "at", xxhash64(*slice_keys).alias("_part")
        )
        .repartition(*slice_keys)
        .sortWithinPartitions(*slice_keys, "at")
        .mapInPandas(
            build_transitions, f"{key_ddl}, inherited BIGINT, level BIGINT, at BIGINT"
        )
        .groupBy(slice_keys[:-1])
        .applyInPandas(
            propagate_anchors, f"{key_ddl}, _anchor_level BIGINT, _anchor_at BIGINT"
        )
    )


def _compute_anchor_transitions(
    batches: Iterator[pd.DataFrame], band: int
) -> list[tuple[int, int, int]]:
    """Return each candidate initial level with the `level` and `at` of the last kept sample.

    Candidates are grouped by their current anchor. Those that keep the same sample behave
    identically from then on, so no part of a batch is traversed twice.
    """
    candidates_by_anchor: dict[tuple[int, int | None], list[int]] = {}
    for batch in batches:
        levels = batch["level"].to_numpy()
        times = batch["at"].to_numpy()
        if not candidates_by_anchor:
            initial_levels = [
                _NO_ANCHOR,
                *range(levels[0] - band + 1, levels[0] + band),
            ]
            candidates_by_anchor = {(level, None): [level] for level in initial_levels}
        exit_index = _BandExitIndex(levels, band)
        last_kept_cache = {}
        regrouped = defaultdict(list)
        for anchor, candidates in candidates_by_anchor.items():
            path = []
            for row in exit_index.kept(anchor[0], 0, len(levels)):
                path.append(last_kept_cache.get(row, row))
                if row in last_kept_cache:
                    break
            if path:
                last_kept_cache.update(dict.fromkeys(path, path[-1]))
            regrouped[
                (levels[path[-1]], times[path[-1]]) if path else anchor
            ] += candidates
        candidates_by_anchor = regrouped
    return [
        (candidate, _NO_ANCHOR, 0) if at is None else (candidate, level, at)
        for (level, at), candidates in candidates_by_anchor.items()
        for candidate in candidates
    ]


def _apply_deadband_to_batches(
    batches: Iterable[pd.DataFrame], band: int
) -> Iterator[pd.DataFrame]:
    state_cols = ["_is_first", "_anchor_level", "_anchor_at"]
    anchor = _NO_ANCHOR, 0
    for batch in batches:
        levels = batch["level"].to_numpy()
        times = batch["at"].to_numpy(copy=True)
        starts = np.union1d(0, np.flatnonzero(batch["_is_first"])).tolist()
        exit_index = _BandExitIndex(levels, band)
        is_kept = np.ones(len(batch), bool)
        indices = []
        states = _iter_tuples(batch.iloc[starts], *state_cols)
        for (start, stop), state in zip(
            pairwise([*starts, len(batch)]), states, strict=True
        ):
            anchor = state[1:] if state[0] else anchor
            kept_indices = list(exit_index.kept(anchor[0], start, stop))
            if kept_indices[:1] != [start]:
                times[start], is_kept[start] = anchor[1], False
                indices.append(start)
            indices += kept_indices
            anchor = (
                (levels[kept_indices[-1]], times[kept_indices[-1]])
                if kept_indices
                else anchor
            )
        counts = np.diff([*indices, len(batch)])
        output = batch.iloc[indices].drop(columns=state_cols)
        yield output.assign(
            at=times[indices], represents=counts, _kept=is_kept[indices]
        )


class _BandExitIndex:
    """Finds, for any sample in a batch, the next sample whose level differs by at least `band`."""

    def __init__(self, levels: np.ndarray, band: int):
        self._levels, self._band = levels, band
        offsets = np.zeros(len(levels), np.int8)
        for distance in range(_NEAR, 0, -1):
            offsets[:-distance][
                np.abs(levels[distance:] - levels[:-distance]) >= band
            ] = distance
        self._ahead = offsets.tobytes()

    def kept(self, anchor_level: int, start: int, stop: int) -> Iterator[int]:
        row = self._search(anchor_level, start, stop)
        while row < stop:
            yield row
            offset = self._ahead[row]
            row = (
                row + offset
                if offset
                else self._search(self._levels[row], row + _NEAR, stop)
            )

    def _search(self, level: int, start: int, stop: int) -> int:
        chunk_size = 8 * _NEAR
        while start < stop:
            outside_band = (
                np.abs(self._levels[start : start + chunk_size] - level) >= self._band
            )
            if outside_band.any():
                return start + int(outside_band.argmax())
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return stop


def _iter_tuples(batch: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    return zip(*[batch[name].tolist() for name in columns], strict=True)
