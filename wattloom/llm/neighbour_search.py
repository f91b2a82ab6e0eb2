"""Exact BM25 search over all shards of a corpus, using batches of its own documents as queries.

Each input row holds a `shard` ID, its `index` and the token `lengths` of its documents. Every query
is scored against every unused document, so the cost is O(queries * unused documents).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.arrays import concat_ranges, find_run_offsets
from wattloom.llm.batches import TARGET_BATCH_BYTES, iter_sorted_groups, values
from wattloom.llm.bm25 import CorpusStatistics, QueryIndex, ShardIndex
from wattloom.llm.corpus import share
from wattloom.workspace import stored

_TEXTS_PER_BATCH = 2_048
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HIT_DTYPE = np.dtype(
    [("seed", "i4"), ("text", "i8"), ("tokens", "i4"), ("score", "f8")]
)
# Pack each seed's hits into one row. One row per hit would make Spark sort millions of rows per search.
_HITS_SCHEMA = "seed long, hits binary"


@dataclass(frozen=True)
class Ranking:
    seed_tokens: int
    hits: np.ndarray
    """Records with `text`, `tokens` and `score`, sorted by descending score, then by `text` index."""
    complete: bool
    """Whether `hits` is known to include every unused document that shares a term with the seed."""


def search(
    shards: DataFrame,
    firsts: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    seeds: list[int],
    unused: np.ndarray,
    depth: int,
) -> dict[int, Ranking]:
    """Return the top `depth` unused documents in the corpus for each seed.

    `firsts` maps each shard ID to the global index of its first document. It is a dict because a
    joined column would be recomputed and rebroadcast on every pass over the shards.
    """
    extract_queries = partial(_extract_queries, firsts, statistics, np.array(seeds))
    with _use_small_arrow_batches(shards.sparkSession):
        queries = shards.mapInArrow(
            extract_queries, "seed long, tokens long, terms binary"
        ).toArrow()
    query_terms = [np.frombuffer(query, np.int64) for query in values(queries["terms"])]
    request = share(shards.sparkSession, (query_terms, unused))
    search_partition = partial(_search_shards, firsts, statistics, request, depth)
    try:
        partial_hits = (
            shards.mapInArrow(search_partition, _HITS_SCHEMA)
            .repartition("seed")
            .sortWithinPartitions("seed")
        )
        with _use_small_arrow_batches(shards.sparkSession):
            merged_hits = partial_hits.mapInArrow(
                partial(_merge_hits, depth), _HITS_SCHEMA
            ).toArrow()
    finally:
        request.destroy()
    hits_by_query = [np.empty(0, _HIT_DTYPE)] * len(query_terms)
    for query_idx, hits in zip(
        values(merged_hits["seed"]), merged_hits["hits"], strict=True
    ):
        hits_by_query[query_idx] = np.frombuffer(hits.as_buffer(), _HIT_DTYPE)
    rows = zip(
        values(queries["seed"]), values(queries["tokens"]), hits_by_query, strict=True
    )
    return {
        seed: Ranking(tokens, top_hits, len(top_hits) < depth)
        for seed, tokens, top_hits in rows
    }


def prune_index(
    shards: DataFrame,
    firsts: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    needed: np.ndarray,
) -> DataFrame:
    """Materialize a copy of the shards with postings only for documents in the `needed` mask."""
    needed_broadcast = share(shards.sparkSession, needed)
    prune_partition = partial(_prune_shards, firsts, statistics, needed_broadcast)
    try:
        with _use_small_arrow_batches(shards.sparkSession):
            return stored(
                shards.mapInArrow(prune_partition, shards.schema), "pruned_shards"
            )
    finally:
        needed_broadcast.destroy()


@contextmanager
def _use_small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size to send shards to Python one at a time. Large batches double the cost."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None)
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TARGET_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)
        else:
            spark.conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def _iter_shards(
    firsts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, pa.Scalar]]:
    for batch in batches:
        for row_idx, shard_id in enumerate(values(batch["shard"])):
            yield firsts[shard_id], batch["lengths"][row_idx].values.to_numpy(), batch[
                "index"
            ][row_idx]


def _prune_shards(
    firsts: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    needed: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keep_mask = needed.value[firsts[row["shard"]] :][: len(row["lengths"])]
            if keep_mask.any():
                index = ShardIndex.from_bytes(row["index"], statistics.value)
                index.keep_only(keep_mask)
                yield pa.RecordBatch.from_pylist(
                    [row | {"index": index.to_bytes()}], batch.schema
                )


def _extract_queries(
    firsts: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    seeds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_offset, lengths, serialized_index in _iter_shards(firsts, batches):
        local_seeds = (
            seeds[(seeds >= shard_offset) & (seeds < shard_offset + len(lengths))]
            - shard_offset
        )
        if len(local_seeds):
            index = ShardIndex.from_bytes(serialized_index.as_py(), statistics.value)
            terms = [index.query(doc_idx).tobytes() for doc_idx in local_seeds.tolist()]
            yield pa.record_batch(
                {
                    "seed": local_seeds + shard_offset,
                    "tokens": lengths[local_seeds],
                    "terms": terms,
                }
            )


def _search_shards(
    firsts: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    request: Broadcast[tuple[list[np.ndarray], np.ndarray]],
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's top-k candidates from one partition.

    Hits below a seed's score threshold are dropped because `depth` better hits already exist.
    """
    query_terms, unused = request.value
    queries = QueryIndex(query_terms)
    top_scores = np.full((queries.size, depth), np.finfo(float).tiny)
    thresholds, hit_buffer = top_scores[:, 0], [np.empty(0, _HIT_DTYPE)]

    def select_candidates() -> np.ndarray:
        hits = np.concatenate(hit_buffer)
        hits = hits.compress(hits["score"] >= thresholds[hits["seed"]])
        return _top_k_hits(hits, depth) if len(hits) > 1.5 * top_scores.size else hits

    for shard_offset, lengths, serialized_index in _iter_shards(firsts, batches):
        unused_docs = np.flatnonzero(unused[shard_offset : shard_offset + len(lengths)])
        if not len(unused_docs):
            continue
        index = ShardIndex.from_bytes(serialized_index.as_py(), statistics.value)
        for doc_batch in np.array_split(
            unused_docs, math.ceil(len(unused_docs) / _TEXTS_PER_BATCH)
        ):
            for block, scores in index.block_scores(queries, doc_batch):
                rows, columns, hit_scores = _update_top_k_scores(
                    top_scores[block], scores
                )
                hit_docs = doc_batch.take(columns)
                hit_buffer.append(
                    _make_hits(
                        block.start + rows,
                        shard_offset + hit_docs,
                        lengths[hit_docs],
                        hit_scores,
                    )
                )
                if sum(map(len, hit_buffer)) > 2 * top_scores.size:
                    hit_buffer = [select_candidates()]
    hits = select_candidates()
    hits = hits.take(np.argsort(hits["seed"]))
    yield _rows(
        [hits[start:stop] for start, stop in pairwise(find_run_offsets(hits["seed"]))]
    )


def _update_top_k_scores(
    top_scores: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge `scores` into `top_scores` in place; return the row, column and score of new top-k hits.

    The first column of `top_scores` holds each row's threshold. Only the few scores that reach it
    are ranked.
    """
    rows, columns = np.divmod(
        np.flatnonzero(scores >= top_scores[:, :1].copy()), scores.shape[1]
    )
    candidate_scores = scores[rows, columns]
    counts = np.bincount(rows, minlength=len(top_scores))
    max_candidates = counts.max()
    merged = np.hstack([np.zeros((len(top_scores), max_candidates)), top_scores])
    merged.put(
        concat_ranges(np.arange(len(merged)) * merged.shape[1], counts),
        candidate_scores,
    )
    merged.partition(max_candidates)
    top_scores[:] = merged[:, max_candidates:]
    selected = np.flatnonzero(candidate_scores >= top_scores[:, 0].take(rows))
    return rows.take(selected), columns.take(selected), candidate_scores.take(selected)


def _merge_hits(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge per-partition hits into the global top `depth` for each seed."""
    hits_by_query = []
    for _, seed_batches in iter_sorted_groups(batches, "seed"):
        hits = np.frombuffer(
            b"".join(row for batch in seed_batches for row in values(batch["hits"])),
            _HIT_DTYPE,
        )
        threshold = np.sort(hits["score"])[-depth:][0]
        hits_by_query.append(
            _top_k_hits(hits.compress(hits["score"] >= threshold), depth)
        )
    yield _rows(hits_by_query)


def _rows(hits_by_query: list[np.ndarray]) -> pa.RecordBatch:
    seeds = pa.array([hits["seed"][0] for hits in hits_by_query], pa.int64())
    packed_hits = pa.array([hits.tobytes() for hits in hits_by_query], pa.binary())
    return pa.record_batch({"seed": seeds, "hits": packed_hits})


def _make_hits(*columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype=_HIT_DTYPE)).view(_HIT_DTYPE)


def _top_k_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    hits = hits[np.lexsort([hits["text"], -hits["score"], hits["seed"]])]
    return hits[
        np.arange(len(hits)) - np.searchsorted(hits["seed"], hits["seed"]) < depth
    ]
