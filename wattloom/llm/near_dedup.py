"""Cluster documents into groups of exact and near duplicates.

Words are case-folded runs of letters, digits and non-ASCII characters. Two texts are near
duplicates if their word shingle sequences are within a small edit distance, as configured by
`OrderMinHash`. Clusters are the connected components of the resulting graph. Texts with identical
words are collapsed into one node up front, so exact duplicates add no further matching cost.

A text shorter than one shingle only matches texts with identical words, and a text with no words
only matches identical text. Null and empty texts form one cluster. The lowest `doc_id` in each
cluster is used as the cluster ID, and that document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)

from wattloom.llm.batches import rebatch_by_bytes, values
from wattloom.llm.corpus import (
    document_key,
    text_hash,
    unique_column_name,
    text_as_utf8,
)
from wattloom.llm.hot_keys import is_hot_key, skew_join, with_first_values
from wattloom.llm.near_links import WORD_HASH_DTYPE, find_candidates, link_candidates
from wattloom.llm.order_minhash import OrderMinHash
from wattloom.llm.words import Words, fold_case
from wattloom.operators.components import find_connected_components
from wattloom.workspace import scratch, stored

BLOCK_TEXTS = 256
BLOCK_WORDS = 1 << 20
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's `doc_id`, cluster ID (`class_id`) and `keep` flag.

    Exactly one row per cluster is kept, even among identical rows. `class_id` is null if every
    `doc_id` in the cluster is null. `block_texts` sets how many texts a task verifies together
    and does not affect the result.
    """
    return _assign_clusters(docs, method, block_texts).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Deduplicate `docs`, keeping one row per cluster."""
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    representatives = _assign_clusters(docs, method, block_texts).where("keep")
    # A string key lets the join and the window share one shuffle; a struct key does not.
    keys = representatives.select(struct(*_DOCUMENT_KEY).cast("string").alias(key_col))
    # Rows with the same ID and text may differ in other columns, so use those to break ties.
    tiebreakers = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreakers)))
    return (
        docs.withColumn(key_col, document_key().cast("string"))
        .join(keys, key_col, "left_semi")
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, block_texts: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_hash(), text_as_utf8())
    with scratch() as store_result:
        members = store_result(
            _find_connected_components(texts, method, block_texts), "classes"
        )
    flagged = members.withColumn("no_id", isnull("doc_id"))
    return with_first_values(
        flagged, ["root"], ["no_id", *_DOCUMENT_KEY, "row"]
    ).select(
        *_DOCUMENT_KEY,
        col("first_doc_id").alias("class_id"),
        (col("row") == col("first_row")).alias("keep"),
    )


def _find_connected_components(
    texts: DataFrame, method: OrderMinHash, block_texts: int
) -> DataFrame:
    """Return each `row` ID and document key with the `root` of its connected component."""
    rows = _assign_node_ids(texts, method)
    nodes = rows.where(col("row") == col("node"))
    candidates = find_candidates(nodes, method).join(
        nodes.select("node", "sketch", *_DOCUMENT_KEY), "node"
    )
    edges = link_candidates(
        _with_word_hashes(candidates, texts), method, block_texts, BLOCK_WORDS
    )
    roots = find_connected_components(edges, "node", "other")
    members = skew_join(
        rows.drop("sketch"), roots, "node", is_hot_key(rows, "node"), "left"
    )
    return members.select(coalesce("root", "node").alias("root"), *_DOCUMENT_KEY, "row")


def _assign_node_ids(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign unique `row` IDs, and set `node` to the lowest ID among rows with identical words."""
    schema = "doc_id long, text_hash long, high long, low long, sketch array<long>"
    sketches = texts.mapInArrow(partial(_compute_sketches, method), schema)
    # Materialise the non-deterministic IDs before use so that a task retry cannot change them.
    with_ids = stored(
        sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )
    rows = with_first_values(with_ids, ["high", "low"], ["row"]).withColumnRenamed(
        "first_row", "node"
    )
    sketch = when(col("row") == col("node"), col("sketch")).alias("sketch")
    return stored(rows.select("row", "node", *_DOCUMENT_KEY, sketch), "nodes")


def _with_word_hashes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the candidates to their texts and materialise the word hashes."""
    keyed = candidates.withColumn("document", struct(*_DOCUMENT_KEY)).drop(
        *_DOCUMENT_KEY
    )
    candidate_texts = (
        texts.select(struct(*_DOCUMENT_KEY).alias("document"), "text")
        .join(stored(keyed, "suspects"), "document")
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("document").orderBy("document")),
        )
        .where(col("copy") == 1)
        .drop("document", "copy")
    )
    schema = (
        candidate_texts.drop("text")
        .schema.add("n_words", "long")
        .add("words", "binary")
    )
    return stored(candidate_texts.mapInArrow(_hash_words, schema), "suspect-words")


def _compute_word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    words = Words(fold_case(texts))
    hashes = words.hashes()
    return [hashes[start:stop] for start, stop in pairwise(words.bounds.tolist())]


def _compute_sketches(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = values(batch["text"])
        digests = []
        sketches = []
        for text, words in zip(texts, _compute_word_hashes(texts), strict=True):
            digests.append(xxhash.xxh3_128_digest(words if len(words) else text))
            sketches.append(
                method.sketch(method.shingles(words)) if len(words) else None
            )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        columns = {
            "high": high,
            "low": low,
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
        }
        yield pa.record_batch({name: batch[name] for name in _DOCUMENT_KEY} | columns)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        hashes = _compute_word_hashes(values(batch["text"]))
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array([len(words) for words in hashes]))
            .append_column(
                "words",
                pa.array([words.astype(WORD_HASH_DTYPE).tobytes() for words in hashes]),
            )
        )
