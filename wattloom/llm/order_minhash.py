"""Order MinHash: sketches whose collision probability increases as edit distance decreases.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A
text is represented as a sequence of word shingles, each labelled with its occurrence number. Each
sketch selects the few labelled shingles with the lowest hashes and combines them in text order.
Unlike plain MinHash, it is therefore sensitive to both repetition and reordering.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wattloom.llm.alignment import is_within_edit_distance
from wattloom.llm.arrays import hash_ngrams, mix64, find_run_offsets

_CELLS_PER_BATCH = 1 << 18
_SELECTED_SENTINEL = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters, sketching and similarity checks for near-duplicate detection."""

    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum similarity of two shingle sequences, defined as `1 - edit distance / max length`."""
    sketches: int = 48
    shingles_per_sketch: int = 2
    miss_rate: float = 0.001
    """Acceptable false negative rate for pairs exactly at the similarity threshold."""

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must lie above 0 and not above 1")

    @cached_property
    def min_agreeing(self) -> int:
        """Minimum number of matching sketches for a pair to be a candidate for alignment."""
        match_prob = (
            self.similarity / (2 - self.similarity)
        ) ** self.shingles_per_sketch
        miss_prob = 0.0
        for matches in range(self.sketches):
            mismatches = self.sketches - matches
            miss_prob += (
                math.comb(self.sketches, matches)
                * match_prob**matches
                * (1 - match_prob) ** mismatches
            )
            if miss_prob > self.miss_rate:
                return max(1, matches)
        return self.sketches

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the shingle hashes of a text, which must contain at least one word.

        A text shorter than `shingle_words` produces a single shingle.
        """
        return hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per sketch, seeded by sketch index to avoid cross-sketch collisions."""
        labelled = label_occurrences(shingles)
        high_bits = (labelled >> 32).astype(np.uint32)
        min_positions = np.empty(
            (self.sketches, min(self.shingles_per_sketch, len(shingles))), np.intp
        )
        batch_size = max(1, _CELLS_PER_BATCH // len(shingles))
        for start in range(0, self.sketches, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * high_bits
            for column in min_positions[start : start + batch_size].T:
                column[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), column] = _SELECTED_SENTINEL
        min_positions.sort(axis=1)
        signature = np.arange(self.sketches, dtype=np.uint64)
        for column in min_positions.T:
            signature = mix64(signature + labelled[column])
        return signature.view(np.int64)

    def are_similar(self, left: ShingledText, right: ShingledText) -> bool:
        max_length = max(len(left.shingles), len(right.shingles))
        min_overlap = math.ceil(round(self.similarity * max_length, 9))
        return left.shared_with(right) >= min_overlap and is_within_edit_distance(
            left.shingles, right.shingles, max_length - min_overlap
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One hash multiplier per sketch. Each is odd so that it permutes the 32-bit integers."""
        return (
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )


class ShingledText:
    """A text's shingle sequence, with its multiset cached for repeated comparisons."""

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles

    @cached_property
    def _bag(self) -> np.ndarray:
        return np.sort(label_occurrences(self.shingles))

    def shared_with(self, other: ShingledText) -> int:
        """Return the multiset intersection size, an upper bound on the matches in any alignment."""
        merged = np.concatenate([self._bag, other._bag])
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its number of prior occurrences."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    run_offsets = find_run_offsets(sorted_shingles)
    prior_counts = np.empty(len(shingles), np.uint64)
    index_in_run = np.arange(len(shingles)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    prior_counts[np.argsort(shingles, kind="stable")] = index_in_run
    return np.where(prior_counts == 0, shingles, mix64(shingles + prior_counts))
