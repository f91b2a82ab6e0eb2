"""Detect and drop training documents that contain benchmark passages.

A window is an n-gram of `window_size` words from a benchmark item, or the whole item if it is
shorter. A document word is a hit if it falls within a match of a window. Null texts have no words,
so such an item matches nothing and such a document is clean. An item with a null `item_id` produces
hits but is not listed, and a duplicate `item_id` is listed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    sort_array,
    struct,
)

from wattloom.llm.corpus import document_key, unique_column_name
from wattloom.llm.positional_index import PositionalIndex
from wattloom.llm.spans import merge_spans
from wattloom.workspace import scratch, stored

WINDOW_WORDS = 10
_ROW_KEY = ["shard", "ordinal"]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and matched word `spans` per row.

    `benchmark_df` has `item_id` and `text`. A match may contain up to `slop` inserted words,
    which also count as hits.
    """
    index = PositionalIndex.build(docs_df)
    matches_df = stored(
        index.search(benchmark_df, window_size, slop), "benchmark-matches"
    )
    item_ids_df = matches_df.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits_df = (
        merge_spans(matches_df, _ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
    return (
        index.documents()
        .join(hits_df.join(item_ids_df, _ROW_KEY), _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of `docs_df` for which `find_contamination` reports no hits."""
    key_col = unique_column_name(docs_df, "contaminated")
    with scratch() as materialise:
        matches_df = PositionalIndex.build(docs_df).search(
            benchmark_df, window_size, slop
        )
        keys_df = matches_df.select(struct("doc_id", "text_hash").alias(key_col))
        contaminated_df = materialise(keys_df.distinct(), "contaminated")
    return docs_df.join(contaminated_df, document_key() == col(key_col), "left_anti")
