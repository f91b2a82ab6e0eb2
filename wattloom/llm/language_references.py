"""Per-language reference distributions of words and character classes, fitted on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.batches import rebatch_by_bytes, values
from wattloom.llm.corpus import text_hash, text_as_utf8
from wattloom.llm.text_statistics import count_character_classes
from wattloom.llm.words import Words
from wattloom.workspace import scratch, stored

# A text whose duplicates exceed this share of the corpus counts once, to avoid biasing the fit.
_HEAVY_DUPLICATE_SHARE = 0.001
_SHARE_BINS = 1_000
_COUNT_BATCH_BYTES = 8 << 20
# Each row holds either a word count or the document count for a (character class, share) bin.
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "word": pa.binary(),
        "class": pa.int64(),
        "share": pa.int64(),
        "count": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageReference:
    class_shares: np.ndarray
    """The normalised median share of each class in `CHARACTER_CLASSES`."""
    common_words: list[bytes]
    """The most common words, in descending order of frequency."""
    word_shares: np.ndarray
    """The share of word occurrences in each bin of `word_rank_bins`."""


def word_rank_bins(common_words: int) -> np.ndarray:
    """Return the bin index for each word rank, followed by a final bin for all other words.

    Bins are logarithmic (ranks 1, 2, 3-4, 5-8 and so on). This gives them similar shares, so even
    a short text populates them.
    """
    bins = [rank.bit_length() for rank in range(common_words)]
    return np.array([*bins, bins[-1] + 1])


def fit_language_references(
    docs: DataFrame, common_words: int = 32, min_words: int = 1_000
) -> dict[str, LanguageReference]:
    """Fit a reference for each `lang` with at least `min_words` words, using all its documents.

    Character class shares are medians across documents, which makes them robust to outliers. Ties
    in word frequency are broken alphabetically. Only the references are collected to the driver:
    a few dozen words and shares per language.
    """
    counts = _weight_texts(docs).mapInArrow(
        _count_frequencies, from_arrow_schema(_COUNTS_SCHEMA)
    )
    with scratch():
        summaries = _summarise_languages(
            stored(counts, "language-counts"), common_words, min_words
        )
        return {row.lang: _row_to_reference(row) for row in sorted(summaries.collect())}


def _summarise_languages(
    counts: DataFrame, common_words: int, min_words: int
) -> DataFrame:
    word_counts = counts.where(col("class").isNull())
    total = F.round(F.sum("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    top_words = (
        word_counts.groupBy("lang", "word")
        .agg(total.alias("uses"))
        .withColumn("rank", rank)
        .where(col("rank") <= common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "uses"))).alias("common"))
    )
    return (
        word_counts.groupBy("lang")
        .agg(total.alias("words"))
        .where(col("words") >= min_words)
        .join(top_words, "lang")
        .join(_compute_median_shares(counts.where(col("class").isNotNull())), "lang")
    )


def _row_to_reference(row: Row) -> LanguageReference:
    counts = [entry.uses for entry in row.common]
    binned = np.bincount(
        word_rank_bins(len(counts)), [*counts, max(0, row.words - sum(counts))]
    )
    return LanguageReference(
        np.array(row.shares) / max(1, sum(row.shares)),
        [bytes(entry.word) for entry in row.common],
        binned / binned.sum(),
    )


def _weight_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("lang").cast("string"), text_hash(), text_as_utf8())
    texts = texts.where(col("lang").isNotNull() & (octet_length("text") > 0))
    counts = texts.groupBy("lang", "text_hash").count()
    # Safe to broadcast: fewer than 1 / _HEAVY_DUPLICATE_SHARE texts can exceed the threshold.
    heavy_duplicates = counts.where(
        col("count") > max(1, docs.count() * _HEAVY_DUPLICATE_SHARE)
    )
    weighted = texts.join(broadcast(heavy_duplicates), ["lang", "text_hash"], "left")
    return weighted.select(
        "lang", "text", (1 / coalesce("count", lit(1))).alias("weight")
    )


def _compute_median_shares(histograms: DataFrame) -> DataFrame:
    class_window = Window.partitionBy("lang", "class")
    cdf = F.sum("count").over(class_window.orderBy("share")) / F.sum("count").over(
        class_window
    )
    return (
        histograms.groupBy("lang", "class", "share")
        .agg(F.sum("count").alias("count"))
        .withColumn("reached", F.round(cdf, 9))
        .where(col("reached") >= 0.5)
        .groupBy("lang", "class")
        .agg(F.min("share").alias("share"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("class", "share")))["share"].alias("shares")
        )
    )


def _count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _COUNT_BATCH_BYTES):
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            texts = values(lang_batch["text"])
            weights = lang_batch["weight"].to_numpy()
            words = Words(texts)
            codes, vocabulary = words.coded()
            word_counts = np.bincount(codes, np.repeat(weights, words.counts))
            yield _rows(lang, word_counts, {"word": vocabulary})

            class_counts = count_character_classes(texts)
            shares = (
                class_counts
                * _SHARE_BINS
                / class_counts.sum(axis=1, keepdims=True).clip(1)
            )
            histograms = np.zeros((class_counts.shape[1], _SHARE_BINS + 1))
            bin_indices = np.arange(class_counts.shape[1]), shares.round().astype(int)
            np.add.at(
                histograms, bin_indices, np.broadcast_to(weights[:, None], shares.shape)
            )
            nonzero = np.nonzero(histograms)
            yield _rows(
                lang, histograms[nonzero], {"class": nonzero[0], "share": nonzero[1]}
            )


def _rows(lang: pa.Scalar, counts: np.ndarray, key_columns: dict) -> pa.RecordBatch:
    columns = {"lang": pa.repeat(lang, len(counts)), "count": counts} | key_columns
    arrays = [
        columns.get(field.name, pa.nulls(len(counts), field.type))
        for field in _COUNTS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_COUNTS_SCHEMA)
