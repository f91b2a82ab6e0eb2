"""Banded edit distance for long sequences.

The columns of the band are bit vectors, as in Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances" (2003). Time complexity is O(length * band width), and
memory use is bounded regardless of the band width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_MARGIN = 12
_MARGIN_GROWTH_FACTOR = 8
_CELLS_PER_BATCH = 1 << 22


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_distance`.

    A narrow band is enough for most similar pairs. It is widened until no alignment outside it
    could be within `max_distance`, so the result is exact.
    """
    shorter, longer = sorted((left, right), key=len)
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margin = min(_INITIAL_MARGIN, max_margin)
    while _banded_edit_distance(shorter, longer, margin, max_distance) > max_distance:
        if margin == max_margin:
            return False
        margin = min(margin * _MARGIN_GROWTH_FACTOR, max_margin)
    return True


def _banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int, max_distance: int
) -> int:
    """Return the minimum alignment cost in the band, or the first cost above `max_distance`."""
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (margin + distance)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_bitmasks(shorter, longer, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_distance:
                break
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return distance


def _iter_match_bitmasks(
    shorter: np.ndarray, longer: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per element of `shorter`, marking its matches in `longer` within the band."""
    padding = np.zeros(margin + 1, longer.dtype)
    bands = sliding_window_view(np.concatenate([padding[1:], longer, padding]), width)
    batch_size = max(1, _CELLS_PER_BATCH // width)
    mask_bytes = (width + 7) // 8
    for start in range(0, len(shorter), batch_size):
        batch = shorter[start : start + batch_size]
        matches = bands[start : start + len(batch)] == batch[:, None]
        for row in range(start, min(margin, start + len(batch))):
            matches[row - start, : margin - row] = False
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for offset in range(0, len(packed), mask_bytes):
            yield int.from_bytes(packed[offset : offset + mask_bytes], "little")
