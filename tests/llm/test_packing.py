"""Test neighbour selection in document packing against brute-force BM25."""

import math
import tracemalloc
from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    WORD_TOKENIZER,
    documents,
    get_query_plan,
    generate_text,
    split_words,
)
from wattloom.llm import bm25, neighbour_search, packing
from wattloom.llm.bm25 import (
    K1,
    B,
    CorpusStatistics,
    QueryIndex,
    ShardIndex,
    compute_corpus_statistics,
)
from wattloom.llm.corpus import text_as_utf8
from wattloom.llm.packing import pack_documents


def assert_best_neighbours(texts, segments):
    """Assert that each neighbour has the top full-text BM25 score among texts not yet packed."""
    term_freqs = [Counter(split_words(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_score(seed_tf, tf):
        norm = K1 * (1 - B + B * tf.total() / mean_length)
        return (K1 + 1) * sum(
            math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
            * tf[term]
            / (tf[term] + norm)
            for term in seed_tf.keys() & tf.keys()
        )

    remaining, seed_tf = dict(enumerate(term_freqs)), None
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.offset:
            best_score = max(bm25_score(seed_tf, tf) for tf in remaining.values())
            assert bm25_score(seed_tf, term_freqs[segment.doc_id]) == pytest.approx(
                best_score, rel=1e-5
            )
            assert (segment.score or 0) == pytest.approx(best_score, rel=1e-5)
        if segment.score is None:
            seed_tf = term_freqs[segment.doc_id]
        remaining.pop(segment.doc_id, None)
    assert not remaining


def test_scoring_uses_all_terms_of_long_seed(spark):
    texts = [generate_text(150, n) for n in range(20)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 1024
    )
    assert_best_neighbours(texts, packed_df.collect())


def test_finds_best_neighbours_across_shards(spark):
    texts = [generate_text(20 + n, n) for n in range(60)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 512, 4_000
    )
    assert_best_neighbours(texts, packed_df.collect())


def test_searches_again_when_seed_exhausts_its_hits(spark):
    texts = [f"shared w{n % 7}" for n in range(400)] + ["", "alone"]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 1024, 20_000
    )
    assert_best_neighbours(texts, packed_df.collect())


def test_posting_weights_are_computed_once_for_all_seeds(spark, monkeypatch):
    texts = [generate_text(n % 40, n) for n in range(600)]
    statistics = compute_corpus_statistics(
        documents(spark, enumerate(texts)).select(text_as_utf8())
    )
    index = ShardIndex([text.encode() for text in texts], statistics)
    queries = [index.query(n) for n in range(600)]
    candidate_ids = np.arange(0, 600, 3)
    per_query_scores = [index.scores(query)[candidate_ids] for query in queries]

    idf_spy = Mock(wraps=statistics.idf)
    monkeypatch.setattr(type(statistics), "idf", idf_spy)
    blocks = [
        scores for _, scores in index.block_scores(QueryIndex(queries), candidate_ids)
    ]
    assert len(blocks) > idf_spy.call_count == 1
    assert np.array_equal(np.vstack(blocks), per_query_scores)


def test_search_reads_shards_without_shuffle(spark, monkeypatch, capsys):
    search_spy = Mock(wraps=packing.search)
    monkeypatch.setattr(packing, "search", search_spy)
    texts = [generate_text(30, n) for n in range(30)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 512, 2_000
    )
    assert_best_neighbours(texts, packed_df.collect())
    assert "Exchange" not in get_query_plan(search_spy.call_args.args[0], capsys)


def test_hits_are_collected_as_one_row_per_seed(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    seed_counts = []
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        if "seed" in df.columns:
            seed_counts.append(Counter(table["seed"].to_pylist()))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    texts = [generate_text(30, n) for n in range(30)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 512, 2_000
    )
    assert_best_neighbours(texts, packed_df.collect())
    assert {num_rows for counts in seed_counts for num_rows in counts.values()} == {1}


@pytest.mark.parametrize("chosen", [None, "32m"])
def test_arrow_batches_hold_one_shard_and_session_config_is_restored(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(config_key, chosen)
    shards = session.range(4, numPartitions=1).selectExpr(
        "binary(repeat(id, 2000000)) AS index"
    )
    with neighbour_search._use_small_arrow_batches(session):
        assert shards.mapInArrow(get_batch_sizes, "rows long").collect() == [(1,)] * 4
    assert session.conf.get(config_key, None) == chosen


def test_later_searches_skip_postings_of_packed_documents(spark, monkeypatch):
    search = packing.search
    indexed_counts = []
    shard_files = []

    def search_spy(shards, shard_offsets, statistics, *args):
        indexes = [
            (
                ShardIndex.from_bytes(shard["index"], statistics.value),
                len(shard.lengths),
            )
            for shard in shards.collect()
        ]
        indexed_counts.append(
            sum(len(index.query(n)) > 0 for index, size in indexes for n in range(size))
        )
        shard_files.append(Path(urlparse(shards.inputFiles()[0]).path))
        return search(shards, shard_offsets, statistics, *args)

    monkeypatch.setattr(packing, "search", search_spy)
    monkeypatch.setattr(packing, "_BLOCK_SEEDS", 2)
    monkeypatch.setattr(packing, "_FIRST_DEPTH", 2)
    texts = [generate_text(30, n) for n in range(40)] + ["", "alone"]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), WORD_TOKENIZER, 2, 512, 2_000
    )
    assert_best_neighbours(texts, packed_df.collect())
    assert indexed_counts[0] == 41
    assert indexed_counts[-1] < 20
    assert shard_files[0].exists() and not shard_files[-1].exists()


def build_shard_index(texts):
    statistics = CorpusStatistics(1_000, 30_000, 200_000, np.arange(1 << 21) % 500)
    return ShardIndex([text.encode() for text in texts], statistics)


def test_shard_scoring_memory_does_not_scale_with_absent_query_terms():
    index = build_shard_index([generate_text(30, n) for n in range(5)])

    def measure_peak_bytes(num_absent_terms):
        queries = QueryIndex(
            [np.append(index.query(0), np.arange(num_absent_terms))] * 300
        )
        tracemalloc.start()
        try:
            list(index.block_scores(queries, np.arange(5)))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(5_000) - measure_peak_bytes(0) < 300 * 5_000


@pytest.mark.parametrize("seeds", [1, 7, 252, 253, 300])
def test_scores_are_independent_of_common_term_threshold(monkeypatch, seeds):
    index = build_shard_index(["", *(generate_text(1 + n % 40, n) for n in range(299))])
    queries = QueryIndex([index.query(n) for n in range(seeds)])

    def compute_scores(common_term_threshold):
        monkeypatch.setattr(bm25, "_COMMON_SHARE", common_term_threshold)
        return np.vstack(
            [block for _, block in index.block_scores(queries, np.arange(0, 300, 2))]
        )

    assert compute_scores(0).shape == (seeds, 150)
    assert np.array_equal(compute_scores(0), compute_scores(1))
    assert np.array_equal(compute_scores(0), compute_scores(0.01))
