"""A persisted positional inverted index of a corpus, with phrase and proximity search.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. They are
compared by value, never by hash. The index is partitioned by document: each shard holds a few
megabytes of whole documents with consecutive word positions, and one posting list per term. Building
the index therefore needs no shuffle, and every posting list is bounded by the shard size.

Each phrase is routed only to the shards that contain its rarest term. Within a shard, each term's
positions are shifted back by its offset in the phrase and intersected in ascending frequency order.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.batches import iter_sorted_groups, rebatch_by_bytes, values
from wattloom.llm.corpus import text_hash, text_or_empty, text_as_utf8
from wattloom.llm.postings import Postings, build_posting_lists
from wattloom.llm.words import Words
from wattloom.workspace import materialize_for_join, stored

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHARD_BITS = 32
_DOCUMENT, _POSTINGS, _PHRASE = range(3)
_DOCUMENT_FIELDS = dict.fromkeys(
    ["ordinal", "doc_id", "text_hash", "n_words"], pa.int64()
)
_POSTING_FIELDS = {"term": pa.binary(), "frequency": pa.int64(), "gaps": pa.binary()}
# Document and posting rows are stored in a single write so they stay consistent across task retries.
_INDEX_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.int32()} | _DOCUMENT_FIELDS | _POSTING_FIELDS
)


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by `rows`, the Parquet table written by `build`, which can be reloaded later."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index every word in `docs`, writing to a new `folder` or, by default, the shared workspace."""
        texts = docs.select(col("doc_id").cast("long"), text_hash(), text_as_utf8())
        index_df = texts.mapInArrow(
            partial(_index_shards, shard_bytes), from_arrow_schema(_INDEX_SCHEMA)
        )
        if folder is None:
            return cls(stored(index_df, "positional-index"))
        index_df.write.parquet(folder, compression="zstd")
        return cls(docs.sparkSession.read.parquet(folder))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `n_words` for each indexed row, keyed by `shard` and `ordinal`."""
        return self.rows.where(col("kind") == _DOCUMENT).select(
            "shard", *_DOCUMENT_FIELDS
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Search for every phrase of `window` consecutive words in `items` (`item_id`, `text`).

        Shorter items are searched as a single phrase, and items with no words match nothing. Up to
        `slop` extra words may appear between the words of a phrase.

        Returns the document columns, `item_id`, the word range `start` to `end`, and whether the
        match is `exact`. Overlapping matches for the same item may be merged into one row.
        """
        words = _explode_item_words(items)
        postings = self.rows.where(col("kind") == _POSTINGS).select(
            "shard", *_POSTING_FIELDS
        )
        postings = postings.join(
            materialize_for_join(words.select("term").distinct()), "term"
        )
        frequencies = postings.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        phrases = _build_phrases(words.join(frequencies, "term", "left"), window)
        routed_phrases = phrases.join(
            postings.select(col("term").alias("rarest"), "shard"), "rarest"
        )

        def with_kind(df: DataFrame, kind: int) -> DataFrame:
            return df.withColumn("kind", lit(kind))

        item_id_type = items.schema["item_id"].dataType.simpleString()
        document_ddl = self.documents().schema.toDDL()
        schema = f"{document_ddl}, item_id {item_id_type}, start long, end long, exact boolean"
        return (
            with_kind(self.documents(), _DOCUMENT)
            .unionByName(with_kind(postings, _POSTINGS), allowMissingColumns=True)
            .unionByName(
                with_kind(routed_phrases.drop("rarest"), _PHRASE),
                allowMissingColumns=True,
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "kind", "ordinal", "item_id")
            .mapInArrow(partial(_search_shards, slop), schema)
        )


def extract_words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _explode_item_words(items: DataFrame) -> DataFrame:
    distinct_items = items.select("item_id", "text").distinct()
    return (
        distinct_items.select(
            "item_id", text_hash(), extract_words(text_or_empty()).alias("words")
        )
        .select(
            "*", size("words").alias("length"), posexplode("words").alias("at", "term")
        )
        .select("item_id", "text_hash", "length", "at", col("term").cast("binary"))
    )


def _build_phrases(words: DataFrame, window: int) -> DataFrame:
    """Return (`item_id`, `phrase`, `rarest`) for each sliding window whose words all occur in the corpus."""
    phrase_window = (
        Window.partitionBy("item_id", "text_hash")
        .orderBy("at")
        .rowsBetween(0, window - 1)
    )
    frequency_key = struct(coalesce("frequency", lit(0)).alias("frequency"), "term")
    return (
        words.withColumn("phrase", collect_list("term").over(phrase_window))
        .withColumn("rarest", F.min(frequency_key).over(phrase_window))
        .where(size("phrase") == least("length", lit(window)))
        .where(col("rarest.frequency") > 0)
        .select("item_id", "phrase", col("rarest.term").alias("rarest"))
        .distinct()
    )


def _index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard_id = TaskContext.get().partitionId() << _SHARD_BITS
    for shard_id, batch in enumerate(
        rebatch_by_bytes(batches, shard_bytes), first_shard_id
    ):
        words = Words(values(batch["text"]))
        doc_columns = (
            np.arange(len(batch)),
            batch["doc_id"],
            batch["text_hash"],
            words.counts,
        )
        yield _rows(
            shard_id, _DOCUMENT, dict(zip(_DOCUMENT_FIELDS, doc_columns, strict=True))
        )
        yield _rows(
            shard_id,
            _POSTINGS,
            dict(zip(_POSTING_FIELDS, build_posting_lists(words), strict=True)),
        )


def _rows(shard_id: int, kind: int, columns: dict) -> pa.RecordBatch:
    num_rows = max(map(len, columns.values()))
    columns = columns | {
        "shard": np.full(num_rows, shard_id),
        "kind": np.full(num_rows, kind, np.int32),
    }
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_INDEX_SCHEMA)


def _search_shards(
    slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard's documents and postings at a time, then match its phrases batch by batch."""
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        for kind, kind_batches in iter_sorted_groups(shard_batches, "kind"):
            if kind == _DOCUMENT:
                documents = pa.concat_batches(list(kind_batches)).select(
                    ["shard", *_DOCUMENT_FIELDS]
                )
            elif kind == _POSTINGS:
                posting_lists = pa.concat_batches(list(kind_batches)).select(
                    list(_POSTING_FIELDS)
                )
            else:
                postings = Postings(
                    *posting_lists.columns, documents["n_words"].to_numpy()
                )
                for phrases in kind_batches:
                    yield from _find_matches(postings, documents, phrases, slop)


def _find_matches(
    postings: Postings, documents: pa.RecordBatch, phrases: pa.RecordBatch, slop: int
) -> Iterator[pa.RecordBatch]:
    item_codes = (
        phrases["item_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    for phrase_indices, starts, ends, is_exact in postings.find(
        phrases["phrase"], slop
    ):
        # Shift each (item, exact) group into a disjoint range so spans only merge within a group.
        group_offsets = (
            2 * item_codes[phrase_indices].astype(np.int64) + is_exact
        ) * postings.size
        order = np.argsort(starts + group_offsets)
        running_max_end = np.maximum.accumulate((ends + group_offsets)[order])
        run_starts = np.flatnonzero(
            np.append(True, (starts + group_offsets)[order][1:] >= running_max_end[:-1])
        )
        first_matches = order[run_starts]
        ends = np.maximum.reduceat(ends[order], run_starts)
        doc_indices = postings.document_at(starts[first_matches])
        doc_offsets = postings.document_bounds[doc_indices]
        yield (
            documents.take(doc_indices)
            .append_column(
                "item_id", phrases["item_id"].take(phrase_indices[first_matches])
            )
            .append_column("start", pa.array(starts[first_matches] - doc_offsets))
            .append_column("end", pa.array(ends - doc_offsets))
            .append_column("exact", pa.array(is_exact[first_matches]))
        )
