"""Encode text to token ids using a `tokenizers` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.batches import values
from wattloom.llm.corpus import share
from wattloom.llm.words import split_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each `encode` call scans the whole cache, so pass about this much text to amortise the cost.
ENCODING_BATCH_BYTES = 4 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_CACHE_BYTES = 24 << 20
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Normalisers and pre-tokenisers known never to read across a boundary from `_find_word_boundaries`.
_WORD_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LOCAL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_WORD_ENDS = " \n.,"
# The second-to-last byte of each multibyte UTF-8 whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_WORD_END = bytes(chr(byte) in _WORD_ENDS for byte in range(256))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an encoder. Each Python worker keeps the tokenizer and its cache in memory."""
    return share(spark, Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Produces the same ids as `tokenizers`, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._cache = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = split_bytes(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        _, id_offsets, ids = encoded.buffers()
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            np.frombuffer(ids[start:stop], TOKEN_ID_DTYPE)
            for start, stop in pairwise(output_offsets)
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Evict the newest entries first, since common words tend to be cached early.
        while self._cache.nbytes > _CACHE_BYTES:
            self._cache = self._cache[: len(self._cache) * 3 // 4]
        word_indices = (
            pc.index_in(self._cache["word"], words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._cache) + np.arange(len(cache_misses))
        new_entries = [
            words.take(cache_misses),
            self._encode_new(values(words.take(cache_misses))),
        ]
        self._cache = pa.concat_batches(
            [self._cache, pa.record_batch(new_entries, schema=_CACHE_SCHEMA)]
        )
        return self._cache["ids"].take(cache_indices[:-1])

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words. A Latin word is one pre-token, so it goes straight to the model."""
        tokenize = self.tokenizer.model.tokenize
        translation_table = self._spelling
        encoded = []
        for word in words:
            text = word.decode(errors="replace")
            if translation_table and _LATIN_WORD.fullmatch(text):
                ids = [
                    token.id for token in tokenize(text.translate(translation_table))
                ]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(struct.pack(f"<{len(ids)}I", *ids))
        return encoded

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from Latin-1 letters and a leading space to their model input form."""

        def preprocess(text: str) -> str:
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return "".join(
                part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        return (
            [preprocess(chr(code) + "a")[:-1] for code in range(256)]
            if self._by_word
            else []
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark byte boundaries that no token can span: ASCII word ends and starts of space runs."""
    raw_bytes = data.tobytes()
    after_letter = np.frombuffer(raw_bytes.translate(_IS_LETTER), bool)[:-1]
    at_word_end = np.frombuffer(raw_bytes.translate(_IS_WORD_END), bool)[1:]
    is_non_space = data > ord(" ")
    multibyte_indices = np.flatnonzero(data >= 0x80)
    is_non_space[multibyte_indices] = ~np.isin(
        data[multibyte_indices - 1], _MULTIBYTE_SPACE_BYTES
    )
    return (after_letter & at_word_end) | (is_non_space[:-1] & (data[1:] == ord(" ")))


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether splitting at `_find_word_boundaries` is guaranteed to preserve token ids."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        step = config[stage]
        return step.get(steps_key, [step]) if step else []

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _WORD_LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            supported.items() <= first_step.items()
            for supported in _WORD_LOCAL_PRE_TOKENIZERS
        )
        and all(_BYTE_MAPPING.items() <= step.items() for step in remaining_steps)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or set(token["content"]) & set(_WORD_ENDS)
            for token in config["added_tokens"]
        )
    )
