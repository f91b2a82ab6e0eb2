import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from wattloom.llm import near_links
from wattloom.llm.alignment import is_within_edit_distance
from wattloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from wattloom.llm.order_minhash import OrderMinHash
from wattloom.llm.words import Words


def edit_distance(left, right):
    offsets = dp_row = np.arange(len(right) + 1)
    for item in left:
        dp_row = np.append(
            dp_row[0] + 1, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (right != item))
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return int(dp_row[-1])


def compute_shingles(text):
    return OrderMinHash().shingles(Words([text.encode()]).hashes())


def brute_force_clusters(texts):
    def hash_shingles(text):
        words = text.lower().replace(".", "").split()
        return np.array(
            [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        )

    sequences = list(map(hash_shingles, texts))
    cluster_ids = np.arange(len(texts))
    shingle_sets = [set(sequence.tolist()) for sequence in sequences]
    for a, b in combinations(range(len(texts)), 2):
        max_len = max(len(sequences[a]), len(sequences[b]))
        if (
            cluster_ids[a] == cluster_ids[b]
            or 2 * len(shingle_sets[a] & shingle_sets[b]) < max_len
        ):
            continue
        if 5 * edit_distance(sequences[a], sequences[b]) <= max_len:
            cluster_ids[cluster_ids == max(cluster_ids[[a, b]])] = min(
                cluster_ids[[a, b]]
            )
    return cluster_ids.tolist()


def test_banded_alignment_matches_full_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(300):
        left = rng.integers(0, rng.choice([2, 50]), rng.integers(0, 150))
        rotated = np.roll(left, rng.choice([0, 1, 40]))
        right = np.append(
            rotated[rng.random(len(left)) > rng.choice([0, 0.2])], left[:3]
        )
        distance = edit_distance(left, right)
        assert is_within_edit_distance(left, right, distance)
        assert not is_within_edit_distance(left, right, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    def estimate_similarity(left, right):
        minhash = OrderMinHash(sketches=400)
        return np.mean(
            minhash.sketch(compute_shingles(left))
            == minhash.sketch(compute_shingles(right))
        )

    a = generate_text(500, 1)
    b = generate_text(500, 2)
    assert estimate_similarity(f"{a} {b}", apply_random_edits(f"{a} {b}", 3, 0)) > 0.85
    assert estimate_similarity(f"{a} {b}", f"{b} {a}") == pytest.approx(0.5, abs=0.1)
    assert estimate_similarity(a, f"{a} {a} {a}") < 0.2


def test_pairs_at_similarity_threshold_become_candidates():
    minhash, is_candidate = OrderMinHash(), []
    for seed in range(500):
        words = generate_text(104, seed).split()
        edited = [
            "other" if pos in (10, 35, 60, 85) else word
            for pos, word in enumerate(words)
        ]
        left, right = (
            minhash.sketch(compute_shingles(" ".join(tokens)))
            for tokens in (words, edited)
        )
        is_candidate.append((left == right).sum() >= minhash.min_agreeing)
    assert np.mean(is_candidate) >= 0.99


@pytest.mark.parametrize("block_texts", [3, 256])
def test_clusters_match_all_pairs_alignment(spark, block_texts):
    rng = random.Random(4)
    banner = generate_text(50, "banner")
    texts = [
        apply_random_edits(generate_text(120, n % 3), rng.randrange(14), n)
        for n in range(120)
    ]
    texts += [
        f"{banner} {apply_random_edits(generate_text(60, f'own{n // 2}'), 4, n)}"
        for n in range(60)
    ]
    for step in range(15):
        texts.append(
            apply_random_edits(texts[-1], 4, step)
            if step
            else generate_text(150, "chain")
        )
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected)) < 150
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert sorted(clusters_df.collect()) == [
        (n, cluster_id, n == cluster_id) for n, cluster_id in enumerate(expected)
    ]


def test_verification_stays_linear_for_large_cluster_and_long_shared_passage(
    spark, monkeypatch
):
    def verify_spy(candidates_df, *args, **kwargs):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args, **kwargs)

    candidate_counts, verify = [], near_links._verify
    monkeypatch.setattr(near_links, "_verify", verify_spy)
    original = generate_text(200, "family")
    passage = generate_text(140, "passage")
    texts = [apply_random_edits(original, n % 5, n) for n in range(2000)]
    texts += [f"{passage} {generate_text(60, n)}" for n in range(2000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=50
    )
    assert [row.class_id for row in sorted(clusters_df.collect())] == [
        *[0] * 2000,
        *range(2000, 4000),
    ]
    assert sum(candidate_counts) < 2000


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = generate_text(60_000, "huge")
    duplicate_text = generate_text(70, "copied")
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, apply_random_edits(long_text, 200, 0)),
        (3, "Two WÖRDS"),
        (4, "two, wörds"),
    ]
    rows += [
        (5, "two other"),
        (None, duplicate_text),
        *[(n, duplicate_text) for n in range(10, 300)],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        (n,) for n in (1, 3, 5, 10, 900, 902, 903, 904, 904, None)
    )


def test_selecting_cluster_representatives_shuffles_text_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (1, generate_text(60, 1)),
        (2, generate_text(60, 1)),
        (3, generate_text(60, 3)),
    ]
    deduped_df = drop_near_duplicates(
        session.createDataFrame(rows, "doc_id long, text string")
    )
    deduped_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
