import random

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from wattloom.llm.decontamination import drop_contaminated, find_contamination
from wattloom.llm.positional_index import PositionalIndex


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        lookahead = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in lookahead if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield range(start, positions[-1] + 1)


def brute_force_contamination(rows, items, window, slop):
    phrases = {
        (item_id, tuple(words[pos : pos + window]))
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for pos in range(max(1, len(words) - window + 1))
        if words
    }
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matches = [
            (n, span)
            for n, phrase in phrases
            for span in find_occurrences(words, phrase, slop)
        ]
        matched_positions = {pos for _, span in matches for pos in span}
        yield doc_id, len(words), len(matched_positions), sorted(
            {n for n, _ in matches} - {None}
        )


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (5, 2), (10, 0)])
def test_find_contamination_matches_brute_force(spark, window, slop):
    rng = random.Random(window)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbcéÉ") + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    items = [(n, make_text(rng.choice([3, 6, 14]))) for n in range(12)]
    items += [
        (20, None),
        (21, "..."),
        (22, "absent"),
        (None, "b b b"),
        (2, make_text(7)),
        items[3],
    ]
    rows = [
        (n, make_text(rng.randrange(40)) + rng.choice(items[:12])[1] * (n % 2))
        for n in range(80)
    ]
    rows += [
        *make_edge_case_rows(),
        (100, make_text(20_000)),
        rows[1],
        (None, rows[3][1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(docs, benchmark(spark, items), window, slop).drop(
        "spans"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(rows, items, window, slop)
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    rows = [
        (1, "so the Quick fox"),
        (2, "the quick brown fox"),
        (3, "fox the quick"),
        (4, "fox"),
    ]
    docs = documents(spark, rows, 1).sortWithinPartitions("doc_id")
    PositionalIndex.build(docs, f"{tmp_path}/index", shard_bytes=200)
    index = PositionalIndex(spark.read.parquet(f"{tmp_path}/index"))
    assert index.documents().select("shard").distinct().count() == 2
    items = spark.createDataFrame(
        [("q", "the quick fox")], "item_id string, text string"
    )
    matches = collect_sorted_rows(
        index.search(items, 10, slop=1), "doc_id", "item_id", "start", "end", "exact"
    )
    assert matches == [(1, "q", 1, 4, True), (2, "q", 0, 4, False)]


def test_drops_only_rows_matching_a_full_window(spark):
    item_words = generate_text(30, "item").split()
    overlap_rows = [
        (n, f"{generate_text(9, n)} {' '.join(item_words[5 : 5 + n])} zzz")
        for n in (9, 10)
    ]
    rows = [
        *overlap_rows,
        (10, "clean with the same id"),
        (None, overlap_rows[1][1]),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item_words))]))
    expected = [row for row in docs.collect() if row.text != overlap_rows[1][1]]
    assert sort_rows(clean_df.collect()) == sort_rows(expected)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
