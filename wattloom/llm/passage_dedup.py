"""Deduplicate lines, paragraphs and passages across a corpus, keeping the first occurrence.

Each document is split into units: lines, or paragraphs separated by blank lines. Each unit is
normalised to its case-folded words, ignoring whitespace and punctuation, and hashed to a 128-bit
digest. For each digest in the corpus, the occurrence with the smallest `doc_id` and offset is kept.
The others are removed and reported as offsets into the original text. Units shorter than
`min_words` words are kept unless they are part of a duplicate passage or document.

A passage pasted into the middle of a line shares no complete line with its source, so n-grams of
`stretch_words` words are also treated as units. These anchors are selected from the content by
winnowing (Schleimer et al., 2003), so all copies of any `passage_words`-word passage share an
anchor. Near the boundaries of a run of duplicate anchors, passages of `passage_words` words are
compared individually so that the duplicate is removed from its first word to its last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from wattloom.llm.arrays import hash_ngrams
from wattloom.llm.batches import rebatch_by_bytes, values
from wattloom.llm.corpus import attach, text_hash, text_as_utf8
from wattloom.llm.hot_keys import with_first_values
from wattloom.llm.spans import merge_spans
from wattloom.llm.words import Words, fold_case, is_code_point_start
from wattloom.workspace import materialize_for_join, stored

LINE_SEPARATOR = re.compile(rb"\n")
PARAGRAPH_SEPARATOR = re.compile(rb"\n\s*\n")
_ANCHOR_WORDS = 3
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, text_hash long, start int, end int, word int"
)


@dataclass(frozen=True)
class DedupUnits:
    separator: re.Pattern[bytes] = LINE_SEPARATOR
    min_words: int = 8
    """Minimum word count for a line or paragraph to be deduplicated on its own."""
    passage_words: int | None = 50
    """Duplicates of this many words are detected at any offset. If None, only whole units match."""
    stretch_words: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= (self.passage_words or self.min_words):
            raise ValueError("min_words must lie between 1 and passage_words")
        if self.stretch_words < 1:
            raise ValueError("stretch_words must be positive")

    @property
    def stretch(self) -> int:
        """Anchor n-gram size in words, capped at `passage_words`."""
        return min(self.stretch_words, self.passage_words or self.stretch_words)


def find_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DedupUnits()
) -> DataFrame:
    """Return the disjoint code point ranges to remove as (`doc_id`, `text_hash`, `start`, `end`)."""
    texts = docs.select(col("doc_id").cast("long"), text_hash(), text_as_utf8())
    occurrences = stored(
        texts.mapInArrow(partial(_extract_occurrences, units), _OCCURRENCE_SCHEMA),
        "units",
    )
    duplicates = stored(_find_duplicate_occurrences(occurrences), "repeats")
    anchors = (
        occurrences.join(
            materialize_for_join(_find_boundary_anchors(duplicates, units)),
            "high",
            "left_semi",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("word").alias("anchors"))
    )
    anchored_docs, anchors_col = attach(
        docs.select("doc_id", "text"), materialize_for_join(anchors), "anchors"
    )
    anchored_docs = anchored_docs.where(col(anchors_col).isNotNull()).select(
        col("doc_id").cast("long"),
        text_hash(),
        text_as_utf8(),
        col(anchors_col).alias("anchors"),
    )
    passages = stored(
        anchored_docs.mapInArrow(
            partial(_extract_occurrences, units), _OCCURRENCE_SCHEMA
        ),
        "passages",
    )
    return merge_spans(
        duplicates.union(_find_duplicate_occurrences(passages)), _DOCUMENT_KEY
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return every occurrence of each digest except the first."""
    ranked = occurrences.withColumn("no_id", col("doc_id").isNull())
    in_first_document = col("doc_id").eqNullSafe(col("first_doc_id")) & (
        col("text_hash") == col("first_text_hash")
    )
    # A duplicate in the same document can overlap the first occurrence, which must be kept intact.
    start = greatest("start", when(in_first_document, col("first_end")))
    return (
        with_first_values(ranked, ["high", "low"], ["no_id", *_DOCUMENT_KEY, "end"])
        .select(*_DOCUMENT_KEY, start.alias("start"), "end", "high", "word")
        .where(col("start") < col("end"))
    )


def _find_boundary_anchors(duplicates: DataFrame, units: DedupUnits) -> DataFrame:
    """Return the `high` digest bits of anchors whose passages may extend past a run of duplicates."""
    word_idx = col("word")
    ngram_size = units.stretch

    def distance_to_boundary(sort_key: Column) -> Column:
        doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(sort_key)
        continues_run = (
            F.abs(word_idx - lag(word_idx).over(doc_window)) <= ngram_size
        ).eqNullSafe(True)
        return sort_key - F.max(when(~continues_run, sort_key)).over(doc_window)

    return (
        duplicates.where(word_idx.isNotNull())
        .withColumn(
            "inside",
            least(distance_to_boundary(word_idx), distance_to_boundary(-word_idx)),
        )
        .where(col("inside") < (units.passage_words or ngram_size) - ngram_size)
        .select("high")
        .distinct()
    )


def deduplicate_passages(
    docs: DataFrame, units: DedupUnits = DedupUnits()
) -> DataFrame:
    """Return each row's `doc_id`, `removed` spans, `removed_chars` count and deduplicated `text`.

    A span runs from the first word of a duplicate to the start of the word after it. Null text
    becomes an empty string. Identical rows count as one document and are not deduplicated against
    each other. Different texts with the same `doc_id` are ordered by text hash.
    """
    spans = (
        find_duplicate_spans(docs, units)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )
    joined, removed_col = attach(docs.select("doc_id", "text"), spans, "removed")
    removed_spans = coalesce(col(removed_col), array())
    removed_chars = aggregate(
        removed_spans, lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return joined.select(
        "doc_id",
        removed_spans.alias("removed"),
        removed_chars.cast("long").alias("removed_chars"),
        _remove_spans(removed_spans).alias("text"),
    )


def _remove_spans(spans: Column) -> Column:
    """Remove `spans` from the text in one pass. Spark's `substring` would rescan it for each span."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned_texts = []
        for raw_text, span_starts, span_ends in zip(
            texts, starts.to_pylist(), ends.to_pylist(), strict=True
        ):
            text = raw_text.as_py().decode(errors="replace")
            keep_ranges = zip([0, *span_ends], [*span_starts, len(text)], strict=True)
            cleaned_texts.append(
                "".join(text[start:stop] for start, stop in keep_ranges).encode()
            )
        return pa.array(cleaned_texts, pa.string())

    return remove_spans_udf(text_as_utf8(), spans["start"], spans["end"])


def _extract_occurrences(
    units: DedupUnits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and span of each unit, or of each anchored passage if `anchors` is present.

    `word` is the index of an anchor's first word within its document, and null for other rows.
    """
    for batch in rebatch_by_bytes(batches):
        texts = [
            text.decode(errors="replace").encode() for text in values(batch["text"])
        ]
        # Case folding can change a word's byte length, but not how the text splits into words.
        words = Words(texts)
        word_hashes = Words(fold_case(texts)).hashes()
        word_to_doc = words.owners()
        joined_text = b" ".join(texts)
        anchors = _select_anchors(word_hashes, word_to_doc, units)
        if "anchors" in batch.schema.names:
            unit_starts = _find_anchored_passages(batch["anchors"], anchors, words)
            anchor_starts = anchors[:0]
            unit_stops = unit_starts + units.passage_words
        else:
            unit_starts, unit_stops = _find_unit_ranges(joined_text, words, units)
            anchor_starts = np.flatnonzero(np.bincount(anchors[anchors >= 0]))
        non_anchor_mask = np.arange(len(unit_starts) + len(anchor_starts)) < len(
            unit_starts
        )
        unit_starts = np.append(unit_starts, anchor_starts)
        unit_stops = np.append(unit_stops, anchor_starts + units.stretch)

        hash_view = memoryview(word_hashes)
        word_ranges = zip(unit_starts.tolist(), unit_stops.tolist(), strict=True)
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(hash_view[first:stop])
                for first, stop in word_ranges
            ]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T

        doc_indices = word_to_doc[unit_starts]
        text_start = words.text_starts[doc_indices]
        text_end = words.text_starts[doc_indices + 1] - 1
        end = np.minimum(
            np.append(words.starts, len(joined_text))[unit_stops], text_end
        )
        doc_offset, start, end = _to_code_point_offsets(
            joined_text, [text_start, words.starts[unit_starts], end]
        )
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": batch["doc_id"].take(doc_indices),
                "text_hash": batch["text_hash"].take(doc_indices),
                "start": start - doc_offset,
                "end": end - doc_offset,
                "word": pa.array(
                    unit_starts - words.bounds[doc_indices],
                    pa.int32(),
                    mask=non_anchor_mask,
                ),
            }
        )


def _find_unit_ranges(
    joined_text: bytes, words: Words, units: DedupUnits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of lines or paragraphs with at least `min_words` words.

    A non-empty document shorter than `passage_words` is also treated as a unit.
    """
    separator_offsets = [
        separator.start() for separator in units.separator.finditer(joined_text)
    ]
    bounds = np.union1d(words.bounds, np.searchsorted(words.starts, separator_offsets))
    has_min_words = np.diff(bounds) >= units.min_words
    short_docs = np.flatnonzero(
        (words.counts > 0) & (words.counts < (units.passage_words or 0))
    )
    return (
        np.append(bounds[:-1][has_min_words], words.bounds[short_docs]),
        np.append(bounds[1:][has_min_words], words.bounds[short_docs + 1]),
    )


def _select_anchors(
    word_hashes: np.ndarray, word_to_doc: np.ndarray, units: DedupUnits
) -> np.ndarray:
    """Return the anchor position for the passage starting at each word.

    The anchor is the n-gram whose prefix has the lowest hash. Passages that cross a document
    boundary get -1.
    """
    if not units.passage_words or len(word_hashes) < units.passage_words:
        return np.empty(0, np.int64)
    num_passages = len(word_hashes) - units.passage_words + 1
    prefix_hashes = hash_ngrams(word_hashes, min(_ANCHOR_WORDS, units.stretch))
    windows = sliding_window_view(
        prefix_hashes, units.passage_words - units.stretch + 1
    )[:num_passages]
    min_hashes = windows[:, 0].copy()
    min_offsets = np.zeros(num_passages, np.int32)
    for offset, candidate_hashes in enumerate(windows.T):
        np.putmask(min_offsets, candidate_hashes < min_hashes, offset)
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    within_doc = word_to_doc[:num_passages] == word_to_doc[units.passage_words - 1 :]
    return np.where(within_doc, np.arange(num_passages) + min_offsets, -1)


def _find_anchored_passages(
    anchors_by_doc: pa.ListArray, anchors: np.ndarray, words: Words
) -> np.ndarray:
    """Return the starting word index of each passage whose anchor is listed for its document."""
    doc_offsets = np.repeat(
        words.bounds[:-1], anchors_by_doc.value_lengths().to_numpy()
    )
    return np.flatnonzero(
        np.isin(anchors, doc_offsets + anchors_by_doc.flatten().to_numpy())
    )


def _to_code_point_offsets(
    text: bytes, byte_offsets: list[np.ndarray]
) -> list[np.ndarray]:
    continuation_offsets = np.flatnonzero(
        ~is_code_point_start(np.frombuffer(text, np.uint8))
    )
    return [
        (offsets - np.searchsorted(continuation_offsets, offsets)).astype(np.int32)
        for offsets in byte_offsets
    ]
