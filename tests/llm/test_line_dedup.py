import random
import re

from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    sort_rows,
    with_conflicting_columns,
)
from wattloom.llm.line_dedup import (
    deduplicate_lines,
    drop_duplicate_lines,
    build_keep_bitmaps,
)


def brute_force_line_dedup(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalise(line), doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalise(line)) < 10 or first_doc_ids[normalise(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_deduplicate_lines_matches_brute_force(spark):
    rng = random.Random(1)
    shared_lines = [
        "Read more here",
        " \tREAD more here\r\x0b",
        "123456789",
        "1234567890",
        "",
        "é" * 9,
    ]
    shared_lines += [
        "Ébauche finale",
        "ébauche finale",
        "ébauche FINALE",
        "\xa0Read more here",
    ]

    def make_text(num_lines, duplicate_rate):
        lines = (
            rng.choice(shared_lines) if rng.random() < duplicate_rate else rng.random()
            for _ in range(num_lines)
        )
        return "\n".join(map(str, lines))

    rows = [
        (
            n - 5,
            make_text(rng.choice([1, 3, 63, 64, 65, 400]), rng.choice([0.005, 0.5, 1])),
        )
        for n in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "Read more here\nonly without an id"),
        (None, "only without an id"),
    ]
    rows += [(70, make_text(100_000, 0.1)), rows[20]]
    result_df = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    ).drop("keep_bitmap")
    assert sort_rows(result_df.collect()) == sort_rows(brute_force_line_dedup(rows))


def test_keep_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(200)]
    docs = documents(spark, [(1, f"{lines[1]}\n{lines[191]}"), (2, "\n".join(lines))])
    [result] = build_keep_bitmaps(docs).collect()
    assert (result.doc_id, result.keep_bitmap) == (2, [(0, ~0b10), (2, 2**63 - 1)])


def test_preserves_other_columns_and_avoids_python_udfs(spark, capsys):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a long footer"), (2, "x\na long footer"), (3, None)])
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.drop("text").exceptAll(docs.drop("text")).isEmpty()
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: "a long footer",
        2: "x",
        3: None,
    }
    assert not {"Python", "Arrow"} & set(
        re.findall("[A-Z][a-z]+", get_query_plan(deduped_df, capsys))
    )
