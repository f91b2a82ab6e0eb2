"""Jobs that run the corpus operators on a directory of tables with production parameters.

`documents` has `doc_id`, `text` and `lang`; `labels` has `doc_id` and `quality`; `benchmark` has
`item_id` and `text`; `pages` has `page_id`, `url` and `html`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from wattloom.llm.corpus import read_corpus_table
from wattloom.llm.decontamination import find_contamination
from wattloom.llm.encoder import tokenizer_file
from wattloom.llm.licenses import scan_licenses
from wattloom.llm.line_dedup import deduplicate_lines
from wattloom.llm.near_dedup import cluster_near_duplicates
from wattloom.llm.packing import pack_documents
from wattloom.llm.passage_dedup import deduplicate_passages
from wattloom.llm.quality_classifier import score_quality, train_quality_model
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.token_counts import count_tokens
from wattloom.llm.warc import read_archives, resolve_revisits, write_archives
from wattloom.workspace import resolve_output_folder

HELD_OUT_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out fold (one of five)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return score_quality(docs, train_quality_model(docs, train_labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicate lines are dropped per document, and the remaining text's digest."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences and return each piece with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_pieces(docs, tokenizer_dir).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack with production settings and return each piece with its token ids and their checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
        "ids",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and return the records read back."""
    archive_dir = resolve_output_folder(spark, "archived_pages", output_dir)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).drop("url", "date", "http_head")
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance from its language reference."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares and the most restrictive category among them."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and select one to keep per cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines and passages that already occur in an earlier document."""
    deduplicated = deduplicate_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        (col("removed_chars") > 0).alias("has_repeats"),
        "removed_chars",
        "removed",
        "text",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _is_held_out() -> Column:
    """Flag rows in the held-out fold. A row with a null id is neither held out nor trained on."""
    return (crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS).eqNullSafe(0)
