"""Test word splitting, batching, vector sums and hot keys against reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import collect_sorted_rows
from tests.llm.samples import split_words
from wattloom.llm.batches import ROW_OVERHEAD_BYTES, rebatch_by_bytes
from wattloom.llm.hot_keys import with_first_values
from wattloom.llm.vectors import sum_blocks, to_blocks
from wattloom.llm.words import NON_SPACE, Words

TEXT_FRAGMENTS = st.sampled_from([*"aB1 \n\x0b\x00.é😀", "abcdefgh", "x" * 70])
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_words_and_hashes_match_regex_tokenization(texts):
    utf8_texts = [text.encode() for text in texts]
    words = Words(utf8_texts)
    expected = [word for text in texts for word in split_words(text)]
    codes, vocabulary = words.coded()
    assert vocabulary.take(codes).to_pylist() == expected
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    assert list(Words(utf8_texts, NON_SPACE).counts) == [
        len(text.split()) for text in utf8_texts
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 900)), st.integers(1, 7))
def test_rebatching_is_size_bounded_and_independent_of_input_batches(sizes, batch_rows):
    table = pa.table({"text": pa.array([b"x" * size for size in sizes], pa.binary())})
    baseline, from_small_batches = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_bytes(table.to_batches(max_rows), 1000)
        ]
        for max_rows in (None, batch_rows)
    )
    assert baseline == from_small_batches
    assert [len(text) for batch in baseline for text in batch] == sizes
    assert all(
        sum(len(text) + ROW_OVERHEAD_BYTES for text in batch[:-1]) < 1000
        for batch in baseline
    )


def test_sum_blocks_matches_numpy_sum(spark):
    vectors = np.random.default_rng(0).integers(-1, 2, (3, 5000)).astype(float)
    blocks = spark.createDataFrame(pa.Table.from_batches(map(to_blocks, vectors)))
    assert list(sum_blocks(blocks, 5000)) == list(vectors.sum(axis=0))


def test_hot_key_gets_first_value_without_collapsing_to_one_partition(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(3, 30_000, numPartitions=6).select(key, "id")
    result_df = with_first_values(df, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert result_df.count() == df.count()
    assert len({row.task for row in result_df.collect() if row.key == -1}) == 6
    expected = collect_sorted_rows(df.groupBy("key").agg(F.min("id").alias("first")))
    assert (
        collect_sorted_rows(result_df.select("key", "first_id").distinct()) == expected
    )
