"""Count tokens exactly, without any task having to encode a huge document in one piece.

A long document is split into overlapping chunks, which are encoded with offsets across executors.
Adjacent chunks are merged where both start a pre-token at the same character, well before the
left chunk ends. Such a boundary is safe: pre-tokenisers scan from left to right, so the left chunk
is correct up to it; the right chunk restarts its scan there, so it is correct from there on; and no
token spans two pre-tokens. If any overlap has no such boundary, the document is retried with
larger overlaps, if necessary until it fits in a single chunk.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    map_keys,
    max_by,
    octet_length,
    sequence,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding

from wattloom.llm.batches import rebatch_by_bytes, values
from wattloom.llm.corpus import text_hash, text_as_utf8
from wattloom.llm.encoder import ENCODING_BATCH_BYTES, Encoder, broadcast_encoder
from wattloom.workspace import stored

_CHUNK_GROWTH_FACTOR = 8
# Maximum lookahead, in characters, that a split pattern may need to find a pre-token boundary.
_LOOKAHEAD = 8
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_bytes"]
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys([*_DOCUMENT_COLUMNS, "start"], pa.int64()) | {"text": pa.string()}
)
_ENCODED_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys([*_DOCUMENT_COLUMNS, "copies", "start", "n_tokens"], pa.int64())
    | dict.fromkeys(["head", "tail"], pa.map_(pa.int64(), pa.int64()))
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_chunks` (chunks encoded) for each row.

    The count matches the `tokenizers` library on the whole text, without adding special tokens. A
    null or empty text has zero tokens. The chunk and overlap sizes never affect the token count.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), text_hash(), text_as_utf8())
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunk_chars
    counts = (
        texts.where(~is_long)
        .select("doc_id", "n_bytes", "text")
        .mapInArrow(
            partial(_count_single_chunk_tokens, encoder),
            "doc_id long, n_bytes long, n_tokens long",
        )
        .withColumn("n_chunks", lit(1).cast("long"))
    )
    pending = texts.where(is_long)
    join_key = struct(*_DOCUMENT_COLUMNS)
    while True:
        merged = stored(
            _merge_chunk_counts(
                _encode_chunks(pending, encoder, chunk_chars, overlap_chars)
            ),
            "splices",
        )
        aligned = merged.where("aligned").select(
            "*", explode(sequence(lit(1), "copies"))
        )
        counts = counts.unionByName(aligned.select(*counts.columns))
        failed_keys = merged.where(~col("aligned")).select(join_key.alias("failed"))
        if failed_keys.isEmpty():
            return counts
        pending = texts.where(is_long).join(
            failed_keys, join_key == col("failed"), "left_semi"
        )
        overlap_chars *= _CHUNK_GROWTH_FACTOR


def _count_single_chunk_tokens(
    encoder: Broadcast[Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens in single-chunk texts, which need no merging and so no offsets or shuffle."""
    for batch in rebatch_by_bytes(batches, ENCODING_BATCH_BYTES):
        counts = [len(ids) for ids in encoder.value.encode(values(batch["text"]))]
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counts, pa.int64())
        )


def _encode_chunks(
    texts: DataFrame, encoder: Broadcast[Encoder], chunk_chars: int, overlap: int
) -> DataFrame:
    """Return a row per chunk. `head` and `tail` map boundaries in its overlaps to token indices."""
    stride = max(chunk_chars, overlap)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            chunks = []
            for row in batch.to_pylist():
                text = row["text"].decode(errors="replace")
                for start in range(0, max(1, len(text) - overlap), stride):
                    chunk = text[start : start + stride + overlap]
                    chunks.append(row | {"start": start, "text": chunk})
            yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder.value.tokenizer
        added_lengths = [
            len(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        safe_chars = overlap - _LOOKAHEAD - max(added_lengths, default=0)
        for batch in rebatch_by_bytes(batches):
            chunks = batch.to_pylist()
            for chunk in chunks:
                encoding = tokenizer.encode(chunk["text"], add_special_tokens=False)
                chunk["n_tokens"] = len(encoding)
                chunk["head"] = _find_pretoken_boundaries(
                    encoding, chunk["start"], 0, safe_chars
                )
                chunk["tail"] = _find_pretoken_boundaries(
                    encoding, chunk["start"], stride, stride + safe_chars
                )
            yield pa.RecordBatch.from_pylist(chunks, _ENCODED_CHUNK_SCHEMA)

    # This shuffle distributes a document's chunks and lets duplicate rows be encoded only once.
    return (
        texts.mapInArrow(split_into_chunks, from_arrow_schema(_CHUNK_SCHEMA))
        .groupBy(*_CHUNK_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .mapInArrow(encode_batches, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))
    )


def _find_pretoken_boundaries(
    encoding: Encoding, chunk_start: int, after: int, before: int
) -> dict[int, int]:
    """Map document offsets to token indices for pre-tokens starting within a range of the chunk."""
    indices = range(len(encoding))
    first_index = bisect_right(
        indices, after, key=lambda index: encoding.token_to_chars(index)[0]
    )
    boundaries: dict[int, int] = {}
    for index in indices[max(first_index, 1) :]:
        offset = encoding.token_to_chars(index)[0]
        if offset >= before:
            break
        # A normaliser can expand a character to several pre-tokens; only the first has its own offset.
        has_own_offset = encoding.token_to_chars(index - 1)[1] <= offset
        if has_own_offset and encoding.token_to_word(index) != encoding.token_to_word(
            index - 1
        ):
            boundaries[chunk_start + offset] = index
    return boundaries


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each document's token count, valid only if all adjacent chunks are `aligned`."""
    left_tail = lag("tail").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("start")
    )
    boundary = array_min(array_intersect(map_keys("left_tail"), map_keys("head")))
    token_shift = try_element_at("left_tail", boundary) - try_element_at(
        "head", boundary
    )
    total_tokens = coalesce(F.sum("shift"), lit(0)) + max_by("n_tokens", "start")
    return (
        chunks.withColumn("left_tail", left_tail)
        .withColumn("shift", token_shift)
        .groupBy(*_DOCUMENT_COLUMNS, "copies")
        .agg(
            total_tokens.alias("n_tokens"),
            count("*").alias("n_chunks"),
            (count("shift") == count("*") - 1).alias("aligned"),
        )
    )
