"""Builders for small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from wattloom.llm.encoder import tokenizer_file

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
COMMON_WORDS = {
    "en": "the of and to in a is that it was for on".split(),
    "de": "der die und in den von zu das mit sich für ist".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "Document copy expanded keep_bitmap text_hash contaminated verdict count a.b".split()
BYTE_TOKENIZER, WORD_TOKENIZER = map(
    tokenizer_file, ["byte_bpe_50k.json", "word_bpe_49k.json"]
)


def generate_text(num_words, seed, lang="en"):
    """Generate one line of sentences in which about a third of the words are stop words."""
    rng, words = random.Random(f"{seed}{lang}"), []
    syllables = "ka lo mi ren tas bu ne dor vi sel ga pün".split()
    for position in range(num_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else rare_word
        words.append((word.capitalize(), word + ".", *[word] * 7)[-position % 9])
    return " ".join(words)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.random():.6f}"[-6:]
        ] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, [*row, "en"], strict=False)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return rows with nulls in each column, empty texts, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, "?!", None),
        (904, generate_text(80, "twice")),
        (904, generate_text(80, "twice")),
        (904, generate_text(80, "same id")),
        (None, generate_text(80, "no id")),
        (None, None, None),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out
