"""Build and intersect the posting lists of one shard of a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from wattloom.llm.batches import slices, values
from wattloom.llm.words import Words, split_bytes

_GAP_DTYPE = np.dtype("<u4")
# A posting is packed into one integer: term id in the high bits, position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_PER_BATCH = 1 << 19


def build_posting_lists(words: Words) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return the terms, their frequencies, and their positions, delta-encoded to compress well."""
    term_ids, terms = words.coded()
    frequencies = np.bincount(term_ids, minlength=len(terms))
    offsets = lengths_to_offsets(frequencies)
    postings = term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    postings.sort()
    positions = postings.astype(_GAP_DTYPE)
    gaps = np.diff(positions, prepend=_GAP_DTYPE.type(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return terms, frequencies, split_bytes(gaps, offsets * _GAP_DTYPE.itemsize)


class Postings:
    """A subset of a shard's posting lists, decoded into one sorted array."""

    def __init__(
        self,
        terms: pa.Array,
        frequencies: pa.Array,
        gaps: pa.Array,
        document_lengths: np.ndarray,
    ):
        self.document_bounds = lengths_to_offsets(document_lengths)
        self.size = int(self.document_bounds[-1])
        self._terms = terms
        self._frequencies = frequencies.to_numpy()
        self._bounds = lengths_to_offsets(self._frequencies)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(values(gaps)), _GAP_DTYPE)
        )
        bases = (np.arange(len(terms)) << _POSITION_BITS) - prefix_sums[
            self._bounds[:-1]
        ]
        postings = prefix_sums[1:] + np.repeat(bases, self._frequencies)
        self._postings = np.append(postings, len(terms) << _POSITION_BITS)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_bounds, positions, side="right") - 1

    def find(
        self, phrases: pa.ListArray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (phrase index, start, end, whether the match is exact)."""
        term_ids = pc.index_in(phrases.flatten(), self._terms).fill_null(-1).to_numpy()
        lengths = phrases.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        for length in np.unique(lengths):
            phrase_ids = np.flatnonzero(lengths == length)
            phrase_terms = term_ids[
                offsets[phrase_ids, None] + np.arange(length)
            ].astype(np.int64)
            has_all_terms = (phrase_terms >= 0).all(axis=1)
            phrase_ids = phrase_ids[has_all_terms]
            phrase_terms = phrase_terms[has_all_terms]
            candidate_counts = self._frequencies[phrase_terms].min(axis=1) * (slop + 1)
            for batch_slice in slices(candidate_counts, _CANDIDATES_PER_BATCH):
                rows, starts = self._intersect(phrase_terms[batch_slice], slop)
                rows, starts, ends = self._in_order(
                    phrase_terms[batch_slice], rows, starts, slop
                )
                if len(rows):
                    yield phrase_ids[batch_slice][
                        rows
                    ], starts, ends, ends - starts == length

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after a position (past the shard if none)."""
        bases = terms << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, bases + positions)] - bases
        )

    def _intersect(
        self, phrase_terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, start) pairs where every term is within `slop` of its expected position."""
        rarest_first = np.argsort(
            self._frequencies[phrase_terms], axis=1, kind="stable"
        )
        rarest = phrase_terms[np.arange(len(phrase_terms)), rarest_first[:, 0]]
        rows = offsets_to_parent_indices(lengths_to_offsets(self._frequencies[rarest]))
        postings = self._postings[
            concat_ranges(self._bounds[rarest], self._frequencies[rarest])
        ]
        starts = (postings & _POSITION_MASK) - rarest_first[rows, 0]
        for offsets in rarest_first.T[1:]:
            target = starts + offsets[rows]
            in_range = (
                self._next(phrase_terms[rows, offsets[rows]], target - slop)
                <= target + slop
            )
            rows, starts = rows[in_range], starts[in_range]
        return rows, starts

    def _in_order(
        self, phrase_terms: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates that match in order, in one document, with at most `slop` extra words."""
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        ends = starts
        for offset, term_ids in enumerate(phrase_terms.T):
            positions = self._next(term_ids[rows], ends)
            in_range = positions <= starts + offset + (slop if offset else 0)
            rows = rows[in_range]
            starts = starts[in_range]
            ends = positions[in_range] + 1
        same_document = self.document_at(starts) == self.document_at(ends - 1)
        return rows[same_document], starts[same_document], ends[same_document]
