"""Read and write web archives (WARC) with deduplicated payloads.

Only headers are shuffled by payload digest, so even a hot key shared by a third of all pages never
sends its payloads to one partition. Each record is a separate gzip member, as archive tools expect.
Files are written through Spark's output committer, so any shared file system works and task retries
leave no duplicate output.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.batches import TARGET_BATCH_BYTES, rebatch_by_bytes
from wattloom.llm.corpus import text_as_utf8
from wattloom.llm.hot_keys import with_first_values
from wattloom.llm.warc_format import DIGEST_LABEL, format_record, parse_records
from wattloom.paths import SharedPath
from wattloom.workspace import scratch, stored

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 64 << 20
_CAPTURE_COLUMNS = ["page_id", "date", "url"]
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_LEVEL = 4
_RECORDS_PER_BATCH = 256
_MAX_CONCURRENT_RENAMES = 16
_RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(["url", "date", "record_type", "stated_digest"], pa.string())
    | dict.fromkeys(["http_head", "payload"], pa.binary())
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write a WARC record for each row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Among pages with identical payloads of at least `min_revisit_bytes`, the first by `page_id`
    (nulls last), then `url`, becomes a response record and the others become revisit records.
    Duplicate rows produce duplicate records. A null `html` becomes an empty payload, and a null
    `url` becomes `about:blank`. `html` may be text or bytes. Files roll over after about
    `file_bytes` of payloads.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_as_utf8("html")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        lit(date).alias("date"),
        _compute_digest(payload),
        format_string(_HTTP_HEADER_TEMPLATE, octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    with scratch():
        _write(captures, output_dir, min_revisit_bytes, file_bytes)


def rewrite_archives(
    records: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Deduplicate records from `read_archives`, e.g. across several crawls, into `output_dir`.

    Each record keeps its URL, date and HTTP headers, and gets new WARC headers. As in
    `write_archives`, the first response per payload by `page_id`, date and URL is retained; the
    others and all revisits then refer to it. A revisit whose response is missing refers to it by
    digest only.
    """
    columns = [*_CAPTURE_COLUMNS, "http_head"]
    is_revisit = col("record_type") == "revisit"
    digest = coalesce(concat(lit(DIGEST_LABEL), "payload_digest"), "stated_digest")
    with scratch():
        parsed = stored(records, "warc-records")
        responses = parsed.where(~is_revisit).select(
            *columns, _compute_digest("payload"), "payload"
        )
        revisits = resolve_revisits(parsed).where(is_revisit)
        revisits = revisits.select(*columns, digest.alias("digest"))
        captures = responses.unionByName(revisits, allowMissingColumns=True)
        _write(captures, output_dir, min_revisit_bytes, file_bytes)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits from a directory's `.warc` and `.warc.gz` files (max 2 GB each).

    Return `page_id`, `url`, `date`, `record_type`, `stated_digest`, `http_head` and, for responses,
    `payload`. Records of other types are skipped.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir)
        .select("content")
        .mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_archives` to its original response on `stated_digest`.

    Replace `payload` with `payload_bytes` and the SHA-256 `payload_digest`, both computed from the
    stored payload, and `refers_to`, the response's page id. All three are null for a revisit whose
    response is missing. `refers_to` is null for a response.
    """
    payload_stats = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    headers = records.withColumns(payload_stats).drop("payload")
    original = when(col("record_type") == "revisit", col("original"))
    return _with_original_capture(
        headers, "stated_digest", ["page_id", *payload_stats]
    ).select(
        *records.drop("payload").columns,
        *[coalesce(col(name), original[name]).alias(name) for name in payload_stats],
        original["page_id"].alias("refers_to"),
    )


def _compute_digest(payload: Column | str) -> Column:
    return concat(lit(DIGEST_LABEL), sha2(payload, 256)).alias("digest")


def _write(
    captures: DataFrame, output_dir: str, min_revisit_bytes: int, file_bytes: int
) -> None:
    """Identify revisits using only the headers, then write all captures."""
    payload_size = col("payload_bytes")
    join_key = struct(*_CAPTURE_COLUMNS, "digest")
    headers = captures.select(
        *_CAPTURE_COLUMNS, "digest", octet_length("payload").alias("payload_bytes")
    )
    eligible = headers.where(
        payload_size.isNull() | (payload_size >= min_revisit_bytes)
    )
    revisits = (
        _with_original_capture(eligible, "digest", _CAPTURE_COLUMNS)
        .where(col("original") != struct(*_CAPTURE_COLUMNS))
        .select(join_key.alias("key"), "original")
        .distinct()
    )
    records = captures.join(
        stored(revisits, "revisits"), join_key == col("key"), "left"
    ).drop("key")
    blocks = records.mapInArrow(_compress_records, "value string")
    blocks.write.option(
        "maxRecordsPerFile", max(1, file_bytes // TARGET_BATCH_BYTES)
    ).text(output_dir, compression="none", lineSep="\0")
    path = SharedPath(captures.sparkSession, output_dir)
    stems = [
        name.removesuffix(".txt") for name in path.names() if name.endswith(".txt")
    ]
    with ThreadPool(_MAX_CONCURRENT_RENAMES) as pool:
        pool.map(
            lambda stem: (path / f"{stem}.txt").rename(path / f"{stem}.warc.gz"), stems
        )


def _with_original_capture(
    headers: DataFrame, digest_col: str, fields: list[str]
) -> DataFrame:
    """Add `original`: the minimum `fields` struct among rows with the same digest and a payload."""
    sort_keys = {
        "unusable": isnull("payload_bytes") | isnull(digest_col),
        "no_id": isnull("page_id"),
    }
    group_keys = {
        "bucket": xxhash64(digest_col),
        "group": coalesce(digest_col, lit("")),
    }
    keyed_headers = stored(headers, "warc-headers").withColumns(group_keys | sort_keys)
    original = struct(*[col(f"first_{name}").alias(name) for name in fields])
    return with_first_values(
        keyed_headers, list(group_keys), [*sort_keys, *fields]
    ).select(*headers.columns, when(~col("first_unusable"), original).alias("original"))


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of gzipped records as rows for Spark's text writer, which writes bytes as is.

    The writer appends a NUL separator to each row. A gzip member ends with the most significant
    byte of its uncompressed length, which is zero below 16 MB, so that byte is omitted and the
    separator takes its place.
    """
    for batch in rebatch_by_bytes(batches, column="payload"):
        records = map(format_record, batch.to_pylist())
        block = b"".join(
            gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records
        )
        if block[-1]:
            block += gzip.compress(b"", mtime=0)
        yield pa.record_batch({"value": pa.array([block[:-1]]).view(pa.string())})


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["content"]:
            for records in batched(parse_records(archive.as_py()), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)
