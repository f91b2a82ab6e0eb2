"""Deduplicate lines across documents to remove boilerplate such as menus, footers and banners.

Texts are split on `\\n`; a null or empty text is one empty line. A line's deduplication key is the
line with ASCII whitespace trimmed and A-Z lowercased. For keys of at least `min_chars` code points,
all occurrences in the lowest `doc_id` are kept and the rest are dropped. Rows that share a `doc_id`
count as one document. Rows with a null `doc_id` also count as one document, which sorts last.

Duplicates are detected on 128-bit hashes and recorded as bitmaps, so detection shuffles no text.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bit_get,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wattloom.llm.corpus import attach, text_hash, text_or_empty, unique_column_name
from wattloom.llm.hot_keys import with_first_values
from wattloom.workspace import stored

MIN_KEY_CHARS = 10
_BITMAP_WORD_BITS = 64


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return (`doc_id`, `text_hash`, `keep_bitmap`) for each document with lines to drop.

    Bit `n % 64` of word `n // 64` is set if line `n` is kept. The bitmap is sparse: it is a sorted
    array of (`word`, `bits`) that omits words with all bits set.
    """
    line_hashes = stored(_hash_lines(docs, min_chars), "line-hashes")
    flagged = line_hashes.withColumn("no_id", col("doc_id").isNull())
    line_index = col("line")
    return (
        with_first_values(flagged, ["high", "low"], ["no_id", "doc_id", "line"])
        .where(~col("doc_id").eqNullSafe(col("first_doc_id")))
        .groupBy(
            "doc_id",
            "text_hash",
            (line_index / _BITMAP_WORD_BITS).cast("int").alias("word"),
        )
        .agg(expr(f"~bit_or(shiftleft(1L, line % {_BITMAP_WORD_BITS}))").alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep_bitmap"))
    )


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return `doc_id`, original `n_lines`, `n_dropped`, `keep_bitmap` and deduplicated `text`."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    joined, bitmap_col = attach(
        texts, build_keep_bitmaps(docs, min_chars), "keep_bitmap"
    )
    with_counts = joined.withColumn("n_lines", size(_split_lines()).cast("long"))
    bitmap = coalesce(col(bitmap_col), array())
    n_dropped = aggregate(
        bitmap, lit(0), lambda acc, x: acc + _BITMAP_WORD_BITS - bit_count(x["bits"])
    )
    return _apply_bitmaps(with_counts, bitmap_col).select(
        "doc_id",
        "n_lines",
        n_dropped.cast("long").alias("n_dropped"),
        bitmap.alias("keep_bitmap"),
        "text",
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all rows and columns of `docs`."""
    joined, bitmap_col = attach(
        docs, build_keep_bitmaps(docs, min_chars), "keep_bitmap"
    )
    return _apply_bitmaps(joined, bitmap_col).drop(bitmap_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(
        col("doc_id").cast("long"), text_hash(), _split_lines().alias("lines")
    )
    stripped = col("stripped")
    n_chars = col("chars")
    # `lower` is much faster than `translate`, but is only equivalent on ASCII text.
    key = when(n_chars == octet_length(stripped), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.select("doc_id", "text_hash", posexplode("lines").alias("line", "raw"))
        .withColumn("stripped", btrim("raw", lit(string.whitespace)))
        .withColumn("chars", length(stripped))
        # Filter with `explode` to avoid predicate pushdown, so each line is stripped only once.
        .withColumn("key", explode(when(n_chars >= min_chars, array(key))))
        .select(
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
            "doc_id",
            "text_hash",
            "line",
        )
    )


def _apply_bitmaps(docs: DataFrame, bitmap_col: str) -> DataFrame:
    """Filter the lines of `text` by its keep bitmap. Rows without a bitmap are unchanged."""
    bitmap = col(bitmap_col)
    all_ones = lit(-1).cast("long")
    dense_col = unique_column_name(docs, "expanded")

    def expand_entry(entry: Column, index: Column) -> Column:
        n_omitted = entry["word"] - coalesce(get(bitmap, index - 1)["word"] + 1, lit(0))
        return concat(array_repeat(all_ones, n_omitted), array(entry["bits"]))

    def is_kept(_: Column, index: Column) -> Column:
        bits = coalesce(
            get(col(dense_col), (index / _BITMAP_WORD_BITS).cast("int")), all_ones
        )
        return bit_get(bits, index % _BITMAP_WORD_BITS) == 1

    filtered = when(
        size(dense_col) > 0, concat_ws("\n", F.filter(_split_lines(), is_kept))
    )
    return (
        docs.withColumn(dense_col, flatten(transform(bitmap, expand_entry)))
        .withColumn("text", coalesce(filtered, col("text")))
        .drop(dense_col)
    )
