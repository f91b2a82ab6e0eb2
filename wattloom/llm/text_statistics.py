"""Exact text statistics: length, symbol and repetition counts.

A word is a run of characters other than ASCII whitespace. No normalisation is applied.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wattloom.llm.words import NON_SPACE, Words

# Characters are classified by their UTF-8 leading byte.
CHARACTER_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,:;",
    "emphasis": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#*$%&|<>",
    "markup": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented": bytes(range(0xC0, 0xCE)),
    "other_alphabet": bytes(range(0xCE, 0xE2)),
    "sign": bytes([0xE2, *range(0xF0, 0x100)]),
    "east_asian": bytes(range(0xE3, 0xF0)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in members for members in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    np.int64,
)
_SPACE, _SYMBOL = map(list(CHARACTER_CLASSES).index, ["space", "symbol"])
_REPEAT_WINDOW = 3


def count_character_classes(texts: Sequence[bytes]) -> np.ndarray:
    """Count each text's code points in each of `CHARACTER_CLASSES`."""
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    return np.array(byte_counts) @ _BYTE_CLASS_MATRIX


def compute_base_counts(
    texts: Sequence[bytes], class_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count words, their code points, symbols, duplicate lines, and words in repeated trigrams."""
    words = Words(texts, NON_SPACE)
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, _SPACE],
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_trigrams(words: Words) -> np.ndarray:
    word_ids = words.coded()[0]
    row_ids = words.owners().astype(np.int32)
    end_row_ids = row_ids[_REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(row_ids[: len(end_row_ids)] == end_row_ids)
    keys = np.column_stack(
        [row_ids[starts], *[word_ids[starts + i] for i in range(_REPEAT_WINDOW)]]
    )
    key_type = pa.binary(keys.itemsize * keys.shape[1])
    trigrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    trigram_ids = trigrams.dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeat_mask = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        repeat_mask[repeat_starts + offset] = True
    return np.bincount(row_ids[repeat_mask], minlength=len(words.counts))
