"""BM25 retrieval using corpus-wide statistics and an inverted index per shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from wattloom.llm.batches import TARGET_BATCH_BYTES, rebatch_by_bytes, slices, values
from wattloom.llm.vectors import BLOCKS_SCHEMA, sum_blocks, to_blocks
from wattloom.llm.words import Words

K1, B = 1.2, 0.75
# A posting is packed into one integer: the term hash, with the document index in the low bits.
_TEXT_BITS = 24
# Document frequencies are counted per hash bucket, which keeps the broadcast size fixed.
_BUCKET_BITS = 21
# Multiples of this step sum exactly, so identical documents tie regardless of summation order.
_SCORE_STEP = 2.0**-30
# A term is common if it matches more than this fraction of all query-document pairs.
_COMMON_SHARE = 1 / 128
# Only the most frequent query terms can be common; the rest are scored from their posting lists.
_FREQUENT_TERMS = 2_048
_QUERIES_PER_BATCH = 256
_MATCHES_PER_BATCH = 1 << 15
# A term's query indices are gathered in rows of this width, which is cheaper than one at a time.
_LANES = 4


@dataclass(frozen=True)
class CorpusStatistics:
    documents: int
    words: int
    text_bytes: int
    frequencies: np.ndarray

    def frequency(self, terms: np.ndarray) -> np.ndarray:
        return self.frequencies[terms >> (64 - _TEXT_BITS - _BUCKET_BITS)]

    def idf(self, frequency: np.ndarray) -> np.ndarray:
        return np.log(
            (self.documents + 1) / (np.minimum(frequency, self.documents) + 0.5)
        )


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Count the documents, words, bytes and document frequencies of a binary `text` column."""
    num_buckets = 1 << _BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 3)
        for batch in rebatch_by_bytes(batches):
            batch_texts = values(batch["text"])
            terms, _, term_freqs = _postings(batch_texts)
            np.add.at(counts, terms >> (64 - _TEXT_BITS - _BUCKET_BITS), 1.0)
            counts[num_buckets:] += (
                len(batch_texts),
                term_freqs.sum(),
                sum(map(len, batch_texts)),
            )
        if counts[num_buckets]:
            yield to_blocks(counts)

    totals = sum_blocks(
        texts.select("text").mapInArrow(count_partition, BLOCKS_SCHEMA), num_buckets + 3
    )
    return CorpusStatistics(
        *map(int, totals[num_buckets:]), totals[:num_buckets].astype(np.float32)
    )


class QueryIndex:
    """An inverted index over a batch of queries, so shards do not have to scan every query term.

    Rows `bounds[i]:bounds[i + 1]` of `lists` hold the indices of the queries containing `terms[i]`.
    Values of `size` and above pad a term's last row. `asks` holds the same mapping as a boolean
    matrix for the `frequent` terms.
    """

    def __init__(self, queries: Sequence[np.ndarray]):
        self.size = len(queries)
        keys = np.concatenate(
            [query << _TEXT_BITS | i for i, query in enumerate(queries)]
        )
        keys = keys.view(np.uint64)
        keys.sort()
        query_indices = _downcast_counts(keys & ((1 << _TEXT_BITS) - 1))
        keys >>= _TEXT_BITS
        run_offsets = find_run_offsets(keys)
        self.terms = keys[run_offsets[:-1]].view(np.int64)
        self.askers = np.diff(run_offsets)
        self.bounds = lengths_to_offsets(-(-self.askers // _LANES))
        self.lists = np.tile(
            _downcast_counts(self.size + np.arange(_LANES)), (self.bounds[-1], 1)
        )
        self.lists.put(
            concat_ranges(self.bounds[:-1] * _LANES, self.askers), query_indices
        )
        self.frequent = np.argsort(-self.askers)[:_FREQUENT_TERMS]
        self.asks = np.zeros((len(self.frequent), self.size + _LANES), bool)
        for query_mask, term_index in zip(
            self.asks, self.frequent.tolist(), strict=True
        ):
            query_mask[
                query_indices[run_offsets[term_index] : run_offsets[term_index + 1]]
            ] = True

    def add_impacts(
        self,
        scores: np.ndarray,
        term_indices: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add each impact to its row of `scores`, for every query that contains its term."""
        starts = self.bounds.take(term_indices)
        counts = self.bounds.take(term_indices + 1) - starts
        row_offsets = rows * scores.shape[1]
        for batch in slices(counts, _MATCHES_PER_BATCH // _LANES):
            match_counts = counts[batch] * _LANES
            flat_indices = row_offsets[batch].repeat(match_counts)
            flat_indices += self.lists.take(
                concat_ranges(starts[batch], counts[batch]), axis=0
            ).ravel()
            np.add.at(scores.ravel(), flat_indices, impacts[batch].repeat(match_counts))


class ShardIndex:
    """An inverted index over a shard's documents, which also serve as queries."""

    def __init__(self, texts: Sequence[bytes], statistics: CorpusStatistics):
        terms, doc_indices, term_freqs = _postings(texts)
        doc_lengths = np.bincount(doc_indices, term_freqs, len(texts))
        self._statistics = statistics
        self._norms = K1 * (
            1 - B + B * doc_lengths * statistics.documents / max(1, statistics.words)
        )
        self._bounds = find_run_offsets(terms)
        self._terms = terms[self._bounds[:-1]]
        self._texts = _downcast_counts(doc_indices)
        self._repeats = _downcast_counts(term_freqs)

    def to_bytes(self) -> bytes:
        lengths = _downcast_counts(np.diff(self._bounds))
        buffer = BytesIO()
        for array in (self._norms, self._terms, self._texts, self._repeats, lengths):
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, statistics: CorpusStatistics) -> ShardIndex:
        index = cls.__new__(cls)
        load = partial(np.load, BytesIO(data))
        index._norms, index._terms, index._texts, index._repeats = (
            load(),
            load(),
            load(),
            load(),
        )
        index._bounds, index._statistics = lengths_to_offsets(load()), statistics
        return index

    def keep_only(self, doc_mask: np.ndarray) -> None:
        """Filter postings to the documents in `doc_mask`, preserving their indices and scores."""
        posting_mask = doc_mask.take(self._texts)
        lengths = np.diff(lengths_to_offsets(posting_mask)[self._bounds])
        self._texts, self._repeats = self._texts[posting_mask], _downcast_counts(
            self._repeats[posting_mask]
        )
        self._terms, self._bounds = self._terms[lengths > 0], lengths_to_offsets(
            lengths[lengths > 0]
        )

    def query(self, text: int) -> np.ndarray:
        """Return the distinct terms of the document at index `text`."""
        postings = np.flatnonzero(self._texts == text)
        return self._terms[np.searchsorted(self._bounds, postings, "right") - 1]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every document for the query terms."""
        _, scores = next(
            self.block_scores(QueryIndex([query]), np.arange(len(self._norms)))
        )
        return scores[0]

    def block_scores(
        self, queries: QueryIndex, texts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block of queries with its scores: a row per query, a column per document.

        Posting weights are computed once for all blocks. Common terms use matrix multiplication.
        """
        term_indices, rows, impacts = self._impacts(queries.terms, texts)
        doc_freqs = np.bincount(term_indices, minlength=len(queries.terms))
        pair_counts = queries.askers[queries.frequent] * doc_freqs[queries.frequent]
        is_common = pair_counts > queries.size * len(texts) * _COMMON_SHARE
        common_terms = queries.frequent[is_common]
        # Rare terms all map to the last row, which is excluded from the matrix multiplication.
        weight_rows = np.full(
            len(queries.terms), len(common_terms), np.min_scalar_type(len(common_terms))
        )
        weight_rows[common_terms] = np.arange(len(common_terms))
        weight_rows = weight_rows.take(term_indices)
        weights = np.zeros((len(common_terms) + 1, len(texts)))
        weights[weight_rows, rows] = impacts
        scores = weights[:-1].T @ queries.asks[is_common].astype(float)

        # Sort by document so that the scores being updated stay in the CPU cache.
        rare_postings = np.flatnonzero(weight_rows == len(common_terms))
        rare_postings = rare_postings.take(
            np.argsort(_downcast_counts(rows.take(rare_postings)), kind="stable")
        )
        queries.add_impacts(
            scores,
            term_indices.take(rare_postings),
            rows.take(rare_postings),
            impacts.take(rare_postings),
        )
        for start in range(0, queries.size, _QUERIES_PER_BATCH):
            block = slice(start, min(start + _QUERIES_PER_BATCH, queries.size))
            yield block, scores[:, block].T

    def _impacts(self, terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each matching posting's index in `terms`, index in `texts` and BM25 impact."""
        term_indices = np.searchsorted(terms, self._terms)
        matched_terms = np.flatnonzero(
            np.append(terms, -1).take(term_indices) == self._terms
        )
        starts = self._bounds.take(matched_terms)
        lengths = self._bounds.take(matched_terms + 1) - starts
        postings = concat_ranges(starts, lengths)
        doc_to_row = np.full(len(self._norms), -1)
        doc_to_row[texts] = np.arange(len(texts))
        rows = doc_to_row.take(self._texts.take(postings))
        selected = np.flatnonzero(rows >= 0)
        match_indices = offsets_to_parent_indices(lengths_to_offsets(lengths)).take(
            selected
        )
        rows = rows.take(selected)
        term_freqs = self._repeats.take(postings.take(selected))
        doc_freqs = self._statistics.frequency(self._terms.take(matched_terms))
        idf = self._statistics.idf(doc_freqs.astype(float)).take(match_indices)
        impacts = (
            idf * term_freqs * (K1 + 1) / (term_freqs + self._norms[texts].take(rows))
        )
        return (
            term_indices.take(matched_terms).take(match_indices),
            rows,
            np.ceil(impacts / _SCORE_STEP) * _SCORE_STEP,
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _postings(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term, document index and term frequency, sorted by term and index."""

    def build_posting_keys(batch: slice) -> np.ndarray:
        words = Words(texts[batch])
        doc_indices = (words.owners() + batch.start).view(np.uint64)
        return words.hashes() >> _TEXT_BITS << _TEXT_BITS | doc_indices

    sizes = np.array([len(text) for text in texts])
    keys = np.concatenate(
        [build_posting_keys(batch) for batch in slices(sizes, TARGET_BATCH_BYTES)]
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    terms = keys >> _TEXT_BITS
    doc_indices = keys & ((1 << _TEXT_BITS) - 1)
    return (
        terms.view(np.int64),
        doc_indices.astype(np.int32),
        np.diff(run_offsets).astype(np.int32),
    )
