"""Pack documents into training sequences so that lexically related documents share a sequence.

Each sequence starts with a seed document and is filled with its unused nearest neighbours from the
whole corpus, ranked by BM25 with all of the seed's terms as the query. A neighbour that overflows
the sequence is split, and its remainder seeds the next one. Sequences therefore form chains in
which every sequence except the last is full.

Many chains are built at once so that a single scan of the shards serves a batch of seeds. If other
chains consume a chain's hits, it waits for the next search rather than using lower-ranked documents.
Assignment runs on the driver and needs only one flag per document and the current batch's hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    shiftleft,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.batches import ROW_OVERHEAD_BYTES, rebatch_by_bytes, values
from wattloom.llm.bm25 import CorpusStatistics, ShardIndex, compute_corpus_statistics
from wattloom.llm.corpus import share, text_as_utf8
from wattloom.llm.encoder import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from wattloom.llm.neighbour_search import Ranking, prune_index, search
from wattloom.workspace import materialize_for_join, scratch, stored

_SEQUENCE_BITS = 32
# Longer chains reduce padding but require more searches.
_CHAIN_SEQUENCES = 64
# Size limits for a single search. Unresolved seeds are retried in the next one.
_BLOCK_SEEDS = 2_048
_HITS_PER_BLOCK = 1 << 20
_FIRST_DEPTH = 128
_MAX_BUFFERED_PLACEMENTS = 1 << 18
# Prune placed documents from the index each time this fraction of all tokens has been placed.
_PRUNING_THRESHOLD = 1 / 5
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "documents", "tokens"], pa.int64())
    | dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64()))
    | {"ids": pa.list_(pa.binary()), "index": pa.binary()}
)
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(["text", "chain", "position"], pa.int64()) | {"score": pa.float64()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document chunk.

    Every token, including the trailing `end_id`, belongs to exactly one chunk. A chunk covers
    `length` tokens from `start` in document `doc_id`, which has `doc_tokens` tokens in total, and is
    placed at `offset` in `sequence_id`. `ids` holds its token IDs as little-endian uint32 values.
    `score` is the BM25 score that selected the document for the sequence, or null for a seed.

    Null or empty text is encoded as `end_id` alone. Every row is packed, including duplicates and
    rows with a null ID. Ties are broken by shard, then by position within the shard. Sequence IDs
    are unique but not consecutive, and the output is deterministic across task retries.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
    corpus_stats = compute_corpus_statistics(texts)
    num_partitions = max(
        1,
        math.ceil(
            (corpus_stats.text_bytes + corpus_stats.documents * ROW_OVERHEAD_BYTES)
            / shard_bytes
        ),
    )
    statistics = share(spark, corpus_stats)
    encoder = broadcast_encoder(spark, tokenizer_path)
    build_shards = partial(_build_shards, statistics, encoder, end_id, shard_bytes)
    shards = stored(
        texts.withColumn("route", xxhash64("doc_id", "text"))
        .repartition(num_partitions, "route")
        .sortWithinPartitions("route", "doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA)),
        "shards",
    )
    shard_sizes = (
        shards.select("shard", "documents", "tokens").toArrow().sort_by("shard")
    )
    shard_offsets = lengths_to_offsets(values(shard_sizes["documents"]))
    offset_table = pa.table(
        {"shard": shard_sizes["shard"], "first": shard_offsets[:-1]}
    )
    offset_by_shard = dict(
        zip(values(shard_sizes["shard"]), shard_offsets[:-1].tolist(), strict=True)
    )
    total_tokens = sum(values(shard_sizes["tokens"]))
    num_chains = min(_BLOCK_SEEDS, max(1, total_tokens // (window * _CHAIN_SEQUENCES)))
    packer = _ChainPacker(num_chains, corpus_stats.documents, window)
    indexes = shards.select("shard", "lengths", "index")
    placement_dfs = _compute_placements(
        indexes, offset_by_shard, statistics, packer, total_tokens
    )
    shards = shards.join(broadcast(spark.createDataFrame(offset_table)), "shard")
    return _split_into_pieces(shards, reduce(DataFrame.union, placement_dfs), window)


def _build_shards(
    statistics: Broadcast[CorpusStatistics],
    encoder: Broadcast[Encoder],
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for shard_idx, shard in enumerate(rebatch_by_bytes(batches, shard_bytes)):
        texts = values(shard["text"])
        encoded = [
            ids.tobytes() + end_token_bytes for ids in encoder.value.encode(texts)
        ]
        lengths = [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        row = {
            "shard": shard["partition"][0].as_py() << 32 | shard_idx,
            "documents": len(texts),
            "tokens": sum(lengths),
            "doc_ids": shard["doc_id"].to_pylist(),
            "lengths": lengths,
            "ids": encoded,
            "index": ShardIndex(texts, statistics.value).to_bytes(),
        }
        yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)
        pa.default_memory_pool().release_unused()


@dataclass
class _Chain:
    number: int
    tokens: int = 0
    seed: int | None = None


class _ChainPacker:
    """Assigns documents, identified by global index, to contiguous positions in a set of chains."""

    def __init__(self, count: int, texts: int, window: int):
        self.all = [_Chain(chain_id) for chain_id in range(count)]
        self.unused = np.ones(texts, bool)
        self.places: list[tuple] = []
        self._window = window

    def tokens(self) -> int:
        return sum(chain.tokens for chain in self.all)

    def seeds(self) -> list[int]:
        return [chain.seed for chain in self.all if chain.seed is not None]

    def needed(self) -> np.ndarray:
        """Return a mask of the documents that later searches may return or use as queries."""
        needed = self.unused.copy()
        needed[self.seeds()] = True
        return needed

    def grow(self, rankings: dict[int, Ranking], candidate_seeds: Iterator[int]) -> int:
        """Extend each chain as far as the rankings allow; return how many chains ran out of hits."""
        return sum(
            not self._extend(chain, rankings, candidate_seeds) for chain in self.all
        )

    def take_places(self) -> pa.Table:
        placements, self.places = self.places, []
        columns = list(zip(*placements, strict=True))
        return (
            pa.table(columns, schema=_PLACEMENT_SCHEMA)
            if placements
            else _PLACEMENT_SCHEMA.empty_table()
        )

    def _extend(
        self,
        chain: _Chain,
        rankings: dict[int, Ranking],
        candidate_seeds: Iterator[int],
    ) -> bool:
        while True:
            if chain.seed is None:
                seed = next(
                    (doc_idx for doc_idx in candidate_seeds if self.unused[doc_idx]),
                    None,
                )
                if seed is None:
                    return True
                self._add(chain, seed, rankings[seed].seed_tokens, None)
                self._continue_from(chain, seed)
            elif chain.seed not in rankings:
                return True
            elif not self._fill(chain, rankings[chain.seed]):
                return False

    def _fill(self, chain: _Chain, ranking: Ranking) -> bool:
        """Fill the current sequence with unused hits in rank order; return False if more hits are needed."""
        sequence_end = chain.tokens + self._window - chain.tokens % self._window
        for hit in ranking.hits[self.unused[ranking.hits["text"]]]:
            _, doc_idx, tokens, score = hit.item()
            self._add(chain, doc_idx, tokens, score)
            if chain.tokens >= sequence_end:
                self._continue_from(chain, doc_idx)
                return True
        if ranking.complete:
            chain.seed = None
        return ranking.complete

    def _add(self, chain: _Chain, text: int, tokens: int, score: float | None) -> None:
        self.places.append((text, chain.number, chain.tokens, score))
        self.unused[text] = False
        chain.tokens += tokens

    def _continue_from(self, chain: _Chain, text: int) -> None:
        chain.seed = text if chain.tokens % self._window else None


def _compute_placements(
    shards: DataFrame,
    offset_by_shard: dict[int, int],
    statistics: Broadcast[CorpusStatistics],
    packer: _ChainPacker,
    tokens: int,
) -> list[DataFrame]:
    """Alternate between searching and packing until every document is placed.

    Each search also queries candidate seeds for chains that need a new seed.
    """
    spark, placement_dfs = shards.sparkSession, []
    depth = _FIRST_DEPTH
    num_candidates = len(packer.all)
    while packer.unused.any():
        with scratch() as persist:
            placed_tokens = packer.tokens()
            active_shards = (
                prune_index(shards, offset_by_shard, statistics, packer.needed())
                if placed_tokens
                else shards
            )
            active_shards = active_shards.coalesce(
                spark.sparkContext.defaultParallelism
            )
            next_prune_at = placed_tokens + tokens * _PRUNING_THRESHOLD
            while packer.tokens() < next_prune_at and len(
                unused_docs := np.flatnonzero(packer.unused)
            ):
                candidate_seeds = (
                    unused_docs
                    if len(unused_docs) <= _BLOCK_SEEDS
                    else unused_docs[:num_candidates]
                ).tolist()
                seeds = packer.seeds() + candidate_seeds
                depth = min(depth, _HITS_PER_BLOCK // len(seeds))
                num_exhausted = packer.grow(
                    search(
                        active_shards,
                        offset_by_shard,
                        statistics,
                        seeds,
                        packer.unused,
                        depth,
                    ),
                    iter(candidate_seeds),
                )
                if 4 * num_exhausted > len(packer.all):
                    depth *= 2
                num_candidates = min(
                    _BLOCK_SEEDS,
                    2 * np.count_nonzero(~packer.unused[candidate_seeds]) + 2,
                )
                if len(packer.places) >= _MAX_BUFFERED_PLACEMENTS:
                    placement_dfs.append(
                        persist(spark.createDataFrame(packer.take_places()), "places")
                    )
    return [
        *placement_dfs,
        stored(spark.createDataFrame(packer.take_places()), "places"),
    ]


def _split_into_pieces(
    shards: DataFrame, placements: DataFrame, window: int
) -> DataFrame:
    """Split each document into chunks at its chain's sequence boundaries."""
    docs = shards.select(
        "first", posexplode(arrays_zip("doc_ids", "lengths", "ids"))
    ).select(
        (col("first") + col("pos")).alias("text"),
        col("col.doc_ids").alias("doc_id"),
        col("col.lengths").alias("doc_tokens"),
        "col.ids",
    )
    position = col("position")
    sequence = col("sequence")
    spanned_sequences = expr(
        f"sequence(position div {window}, (position + doc_tokens - 1) div {window})"
    )
    chain_offset = greatest(position, sequence * window)
    doc_offset = chain_offset - position
    length = least(position + col("doc_tokens"), (sequence + 1) * window) - chain_offset
    return (
        docs.join(materialize_for_join(placements), "text")
        .withColumn("sequence", explode(spanned_sequences))
        .select(
            "doc_id",
            doc_offset.alias("start"),
            length.alias("length"),
            "doc_tokens",
            (shiftleft("chain", _SEQUENCE_BITS) + sequence).alias("sequence_id"),
            (chain_offset % window).alias("offset"),
            when(doc_offset == 0, col("score")).alias("score"),
            substring(
                "ids",
                doc_offset * TOKEN_ID_DTYPE.itemsize + 1,
                length * TOKEN_ID_DTYPE.itemsize,
            ).alias("ids"),
        )
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
    )
