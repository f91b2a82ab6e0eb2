"""Tests comparing token IDs, counts and packing with full-text encoding by the tokenizers library."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from wattloom.llm.bm25 import K1, B, ShardIndex, compute_corpus_statistics
from wattloom.llm.corpus import text_as_utf8
from wattloom.llm.encoder import TOKEN_ID_DTYPE, Encoder
from wattloom.llm.packing import pack_documents
from wattloom.llm.token_counts import count_tokens

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!1aZİΣé\x00\x1c\x85\xa0́    　中😀",
    *["  ", "'ll", "'s", "word", " word", "<|endoftext|>", "<|startoftext|>", "<|end"],
]


@cache
def encoder_of(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


def get_reference_token_ids(path, text):
    return encoder_of(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE_TOKENIZER, WORD_TOKENIZER], ids=["byte", "word"])
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    actual = encoder_of(path).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        get_reference_token_ids(path, text) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    [ids] = Encoder(tokenizer.to_str()).encode([b"one, two.\nthree"])
    assert ids.tolist() == tokenizer.encode("one, two.\nthree").ids


@pytest.mark.parametrize("path", [BYTE_TOKENIZER, WORD_TOKENIZER], ids=["byte", "word"])
def test_chunked_token_counts_match_full_text_counts(spark, path):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(900))))
        for n in range(60)
    ]
    repeated_char_texts = [
        "a" * 3000,
        " " * 2000 + "x",
        "😀" * 70,
        generate_text(300, 1) + "z" * 150 + generate_text(300, 2),
    ]
    rows += [
        *enumerate([*repeated_char_texts, generate_text(50_000, 3)], 100),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = count_tokens(docs_df, path, chunk_chars=64, overlap_chars=40).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (n, len((text or "").encode()), len(get_reference_token_ids(path, text)))
        for n, text, *_ in rows
    )
    chunk_counts = {row.doc_id: row.n_chunks for row in actual}
    assert chunk_counts[100] == 1
    assert 1 < chunk_counts[103] < len(repeated_char_texts[3]) / 64 / 2
    assert chunk_counts[104] > 500


@pytest.mark.parametrize("window", [1, 100, 4096])
def test_every_token_is_packed_exactly_once_without_gaps(spark, window):
    rows = [(n, generate_text(n % 70, n)) for n in range(150)] + [
        (200, generate_text(9000, 0)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs_df, WORD_TOKENIZER, 2, window, shard_bytes=8_000)
    segments = packed_df.coalesce(2).collect()

    sequence_lengths, unpacked = Counter(), []
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            unpacked[-1][0],
            len(unpacked[-1][2]),
        )
        unpacked[-1][2].extend(np.frombuffer(segment.ids, TOKEN_ID_DTYPE).tolist())
    expected = [
        (n, [*get_reference_token_ids(WORD_TOKENIZER, text), 2]) for n, text, *_ in rows
    ]
    assert sort_rows(unpacked) == sort_rows((n, len(ids), ids) for n, ids in expected)
    assert max(sequence_lengths.values()) == window
    assert sum(length < window for length in sequence_lengths.values()) <= 8


def test_packing_groups_documents_by_topic_and_is_deterministic(spark):
    rng = random.Random(3)
    topics = [[f"topic{t}"] * 6 + [f"t{t}w{w}" for w in range(20)] for t in range(20)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 20], k=40)) + " the end")
        for n in range(400)
    ]
    first_run, second_run = (
        pack_documents(
            documents(spark, rows, num_partitions), WORD_TOKENIZER, 2, 512, 40_000
        ).collect()
        for num_partitions in (2, 5)
    )
    assert sort_rows(first_run) == sort_rows(second_run)
    sequences = defaultdict(list)
    for segment in sorted(first_run, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment.doc_id % 20)
    same_topic = [
        a == b for sequence in sequences.values() for a, b in pairwise(sequence)
    ]
    assert np.mean(same_topic) > 0.9


def test_shard_bm25_scores_use_corpus_wide_statistics(spark):
    texts = [generate_text(10 + n, n) for n in range(20)]
    statistics = compute_corpus_statistics(
        documents(spark, enumerate(texts)).select(text_as_utf8())
    )
    index = ShardIndex([text.encode() for text in texts[:8]], statistics)
    doc_term_counts = [Counter(split_words(text)) for text in texts]
    mean_length = np.mean([term_counts.total() for term_counts in doc_term_counts])

    def compute_bm25(term, term_counts):
        doc_freq = sum(term in counts for counts in doc_term_counts)
        idf = math.log(1 + (len(doc_term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        norm = K1 * (1 - B + B * term_counts.total() / mean_length)
        return idf * term_counts[term] * (K1 + 1) / (term_counts[term] + norm)

    expected = [
        sum(compute_bm25(term, term_counts) for term in doc_term_counts[7])
        for term_counts in doc_term_counts[:7]
    ]
    assert index.scores(index.query(7))[:7] == pytest.approx(expected, rel=1e-5)
