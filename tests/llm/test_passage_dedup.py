import random

from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from wattloom.llm.passage_dedup import (
    PARAGRAPH_SEPARATOR,
    DedupUnits,
    deduplicate_passages,
)


def run_passage_dedup(spark, rows, units=DedupUnits()):
    return deduplicate_passages(
        with_conflicting_columns(documents(spark, rows)), units
    ).collect()


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    lines = [generate_text(rng.randint(1, 8), n) for n in range(300)]
    lines += [line.upper().replace(" ", ",  ") for line in lines[:50]]
    rows = [
        (n, "".join(f"{line}\n" for line in rng.choices(lines, k=n))) for n in range(40)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        deduped_text = ""
        for line in text.splitlines(keepends=True):
            key = tuple(split_words(line.lower()))
            deduped_text += "" if len(key) >= 4 and key in seen else line
            seen.add(key)
        expected.append((doc_id, deduped_text))
    actual = run_passage_dedup(spark, rows, DedupUnits(min_words=4, passage_words=None))
    assert sorted((row.doc_id, row.text) for row in actual) == expected


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [
        (1, "Große Straße ist\nhier\n\nshort"),
        (2, "😀 é\n \nGROSSE\nstrasse ist hier.\n\nshort"),
    ]
    actual = run_passage_dedup(
        spark, rows, DedupUnits(PARAGRAPH_SEPARATOR, min_words=3, passage_words=None)
    )
    assert sorted(actual) == [
        (1, [], 0, rows[0][1]),
        (2, [(6, 32)], 26, "😀 é\n \nshort"),
    ]


def test_detects_every_duplicate_fifty_word_passage_within_a_line(spark):
    def make_row_with_passage(doc_id, passage):
        return (
            doc_id,
            f"{generate_text(doc_id % 37, f'before{doc_id}')} {passage} {generate_text(20, f'after{doc_id}')}",
        )

    passages = [generate_text(50, f"passage{n}") for n in range(100)]
    rows = [make_row_with_passage(n, passages[n % 100]) for n in range(300)]
    rows += [
        make_row_with_passage(n, f"x{n} {generate_text(31, 'too short')} x{n}")
        for n in range(300, 320)
    ]
    for row in run_passage_dedup(spark, rows):
        original = rows[row.doc_id][1]
        if 100 <= row.doc_id < 300:
            [(start, end)] = row.removed
            assert len(original[start:end].split()) >= 32
            assert row.text == original[:start] + original[end:]
            assert (
                " ".join(original[start:end].split()[1:-1])
                in passages[row.doc_id % 100]
            )
        else:
            assert (row.removed, row.text) == ([], original)


def test_dedup_within_a_document_keeps_first_occurrence(spark):
    """The single-line document retains only its first 32 words."""
    long_line = generate_text(20_000, "long")
    actual = {
        row.doc_id: row.text
        for row in run_passage_dedup(
            spark, [(1, "la " * 500), (2, f"{long_line}\n" * 5)]
        )
    }
    assert actual == {1: "la " * 32, 2: f"{long_line}\n"}


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    rows = make_edge_case_rows()
    actual = run_passage_dedup(spark, [*rows, (None, rows[4][1])])
    expected = [(doc_id, text or "") for doc_id, text, *_ in [*rows, (None, "")]]
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(expected)


def test_removes_full_span_of_duplicate_passages(spark):
    rng = random.Random(7)
    source_words = [f"w{n}" for n in range(1_500)]
    rows, seen, expected = [], set(), []
    for n in range(60):
        offset = rng.randrange(1_400)
        words = [
            f"a{n}",
            *source_words[offset : offset + rng.randint(50, 100)],
            f"z{n}",
        ]
        duplicate_words = set()
        for start in range(len(words) - 49):
            passage = tuple(words[start : start + 50])
            duplicate_words.update(passage if passage in seen else ())
            seen.add(passage)
        rows += [
            (n, " ".join(words)),
            (100 + n, " ".join([f"b{n}", *words[1:-1], f"y{n}"])),
        ]
        expected.append(duplicate_words)
    actual = {row.doc_id: row.text for row in run_passage_dedup(spark, rows)}
    for n, duplicate_words in enumerate(expected):
        assert not duplicate_words & set(actual[n].split())
        assert actual[100 + n] == f"b{n} y{n}"


def test_removes_short_duplicate_lines_and_documents(spark):
    line = generate_text(8, "line")
    short_text = "Back soon\nsee you"
    rows = [
        (1, f"one\n{line}\nend"),
        (2, f"two\n{line}\nend"),
        (3, short_text),
        (4, short_text),
    ]
    actual = {row.doc_id: row.text for row in run_passage_dedup(spark, rows)}
    assert actual == {1: rows[0][1], 2: "two\nend", 3: short_text, 4: ""}
