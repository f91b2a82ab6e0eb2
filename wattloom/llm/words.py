"""Vectorized word tokenization of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from wattloom.llm.arrays import lengths_to_offsets, mix64, offsets_to_parent_indices

_SEPARATOR_BYTE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 8 * _LANE_BYTES


def _build_translation_table(word_bytes: bytes) -> bytes:
    return bytes(byte if byte in word_bytes else _SEPARATOR_BYTE for byte in range(256))


# Each translation table maps word bytes to their normalized form and delimiters to a space.
ALPHANUMERIC = _build_translation_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
).lower()
NON_SPACE = _build_translation_table(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
PUNCTUATION = _build_translation_table(string.punctuation.encode())


class Words:
    """A batch of tokenized texts, stored as word offsets into one space-delimited buffer."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes = ALPHANUMERIC):
        padded = np.frombuffer(
            b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(translation_table),
            np.uint8,
        )
        is_word_byte = padded != _SEPARATOR_BYTE
        self._data = padded[1:]
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning collision-free indices and the vocabulary."""
        words_and_separators = split_bytes(self._data, self._edges)
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lanes = np.ndarray(
            len(self._data) - _LANE_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(lanes[self.starts] & _LANE_MASKS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            bytes_left = lengths[pending] - offset
            lane = lanes[self.starts[pending] + offset] & _LANE_MASKS.take(
                bytes_left, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[bytes_left > _LANE_BYTES]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self._data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    if len(offsets) < 2:
        return pa.array([], pa.large_binary())
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def fold_case(texts: Sequence[bytes]) -> list[bytes]:
    """Apply Unicode case folding. `ALPHANUMERIC` alone only lowercases ASCII letters."""
    return [text.decode(errors="replace").casefold().encode() for text in texts]


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80
