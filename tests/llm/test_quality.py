"""Tests for the quality rules and classifier. All low-quality text is synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from wattloom.llm.language_references import fit_language_references
from wattloom.llm.quality_classifier import (
    FtrlOptimizer,
    score_quality,
    train_quality_model,
)
from wattloom.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon_divergence,
    evaluate_quality,
)
from wattloom.llm.queries import quality_scores

RARE_LANGUAGE_TEXT = " ".join(
    f"слово{chr(0x430 + n % 30) * (n // 30)}{n}" for n in range(90)
)
TEXT_CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(word for word in text.split() if len(word) > 5),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(20)),
]


def make_clean_rows():
    return [
        (n, generate_text(50 + n, n, lang), lang)
        for n, lang in enumerate(["en", "en", "de"] * 70)
    ]


def compute_base_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_counts_match_brute_force(spark):
    rng, alphabet = random.Random(6), [
        *"aaabbAé😀#|\x00\x1c\xa0 \r\x0b\t\n\n",
        *" " * 9,
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(600)))) for n in range(200)
    ]
    half_repeated = " ".join(map(str, [*range(25), *range(100, 150), *range(25)]))
    rows += [
        *make_edge_case_rows(),
        (300, half_repeated),
        (301, f"0 1 2 {half_repeated}"),
        (302, generate_text(300_000, 0)),
    ]
    actual = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [(doc_id, *compute_base_counts(text or "")) for doc_id, text, *_ in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept for row in actual if row.base_failed)


def test_jensen_shannon_divergence_matches_known_values():
    actual = jensen_shannon_divergence(
        np.array([[3, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_drops_only_low_quality_rows_when_a_third_are_duplicate_spam(spark, capsys):
    clean_rows = [
        *make_clean_rows(),
        (300, generate_text(200, 1, "de"), None),
        (301, RARE_LANGUAGE_TEXT, "rare"),
    ]
    low_quality_rows = [
        (400 + n, TEXT_CORRUPTIONS[n % 4](generate_text(250, f"junk{n}")))
        for n in range(24)
    ]
    low_quality_rows += [
        (500, generate_text(300, 3, "de"), "en"),
        *[(600 + n, low_quality_rows[1][1]) for n in range(120)],
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + low_quality_rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert get_query_plan(filtered_df, capsys).count("Exchange") == get_query_plan(
        docs_df, capsys
    ).count("Exchange")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in clean_rows
    ]


def test_language_references_use_all_rows_regardless_of_partitioning(spark):
    rows = make_clean_rows()
    single_partition_refs, multi_partition_refs = (
        fit_language_references(documents(spark, rows, num_partitions))
        for num_partitions in (1, 7)
    )
    word_counts = Counter(
        re.findall(
            r"\w+", " ".join(text for _, text, lang in rows if lang == "de").lower()
        )
    )
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:32]
    assert [
        word.decode() for word in multi_partition_refs["de"].common_words
    ] == top_words
    assert (
        multi_partition_refs["de"].word_shares[0]
        == word_counts[top_words[0]] / word_counts.total()
    )
    assert list(single_partition_refs["en"].class_shares) == list(
        multi_partition_refs["en"].class_shares
    )


def test_distances_are_null_without_references_or_enough_text(spark):
    docs_df = documents(spark, [(1, generate_text(60, 1).upper()), (2, "too short")])
    result_df = evaluate_quality(docs_df).select(
        "doc_id", "kept", "class_distance", "word_distance"
    )
    assert sorted(result_df.collect()) == [
        (1, True, None, None),
        (2, False, None, None),
    ]


def test_every_language_with_enough_words_gets_a_reference(spark):
    text = generate_text(1_000, 0)
    assert (
        len(
            fit_language_references(
                documents(spark, [(n, text, f"l{n}") for n in range(520)])
            )
        )
        == 520
    )


def test_rare_language_falls_back_to_script_character_distribution(spark):
    # Synthetic low-quality text: all caps and symbol spam with fake language tags.
    texts = [
        generate_text(100, 1),
        TEXT_CORRUPTIONS[0](generate_text(100, 2)),
        TEXT_CORRUPTIONS[1](generate_text(100, 3)),
        RARE_LANGUAGE_TEXT,
    ]
    rows = make_clean_rows() + [
        (300 + n, text, f"rare{n}") for n, text in enumerate(texts)
    ]
    actual = sorted(evaluate_quality(documents(spark, rows)).collect())[-4:]
    assert [row.kept for row in actual] == [True, False, False, True]
    assert [row.class_distance is None for row in actual] == [False, False, False, True]
    assert {row.word_distance for row in actual} == {None}


def test_ftrl_updates_match_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=1.0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), 1.0)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert optimizer.weights(*state) == pytest.approx([0.1, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), 0.0)
    assert state[:, 0] == pytest.approx([-0.020018, 0.525603], abs=1e-6)


def make_labelled_rows(count):
    rows = [(n, generate_text(40 + n % 200, n), int(n % 5 > 0)) for n in range(count)]
    return [
        (n, text if label else TEXT_CORRUPTIONS[n % 4](text), label)
        for n, text, label in rows
    ]


@pytest.mark.parametrize("shard_examples", [100, 4000])
def test_classifier_is_accurate_on_held_out_rows(spark, shard_examples):
    rows = make_labelled_rows(800)
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + make_edge_case_rows())
    )
    edge_case_labels = [(None, 1), (1, None), (2, 0), (900, 0), (904, 1), (5000, 1)]
    labels_df = spark.createDataFrame(
        [row[::2] for row in rows[:500]] + edge_case_labels, "doc_id long, quality int"
    )
    model = train_quality_model(
        docs_df, labels_df, max_examples=400, shard_examples=shard_examples
    )
    actual = score_quality(docs_df, model).collect()
    assert len(actual) == docs_df.count() and all(0 <= row.score <= 1 for row in actual)
    scores = dict(actual)
    assert np.mean([(scores[n] >= 0.5) == label for n, _, label in rows[500:]]) >= 0.97
    assert np.count_nonzero(model.weights) < 5_000


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, results = make_labelled_rows(150), []
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n, _, _ in rows}
    for flip_labels in (False, True):
        labels = [(n, label ^ (flip_labels and held_out[n])) for n, _, label in rows]
        input_dir = f"{tmp_path}/{flip_labels}"
        documents(spark, [row[:2] for row in rows]).write.parquet(
            f"{input_dir}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{input_dir}/labels.parquet"
        )
        results.append(sorted(quality_scores(spark, input_dir).collect()))
    assert results[0] == results[1]
    assert {row.doc_id: row.held_out for row in results[0]} == held_out
    assert all(row.predicted == (row.score >= 0.3) for row in results[0])


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, generate_text(300_000, 0))])
    model = train_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int"), epochs=1
    )
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
