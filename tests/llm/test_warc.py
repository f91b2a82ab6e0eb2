"""Tests for WARC archives. The pages and the URL containing an injected header are synthetic."""

import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.samples import generate_text, sort_rows, with_conflicting_columns
from wattloom.llm.warc import (
    read_archives,
    resolve_revisits,
    rewrite_archives,
    write_archives,
)
from wattloom.llm.warc_format import parse_records

RESOLVED_COLUMNS = [
    "page_id",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
]
PAGE = "<p>é\r\n\r\nWARC/1.1\r\n\x00" + generate_text(40, 0)


def pages(spark, rows, html_type="string"):
    return spark.createDataFrame(
        rows, f"page_id long, url string, html {html_type}"
    ).repartition(3)


def members(archive_dir):
    """Yield each archive's decompressed gzip members without using the reader under test."""
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    expected = [
        *[
            (n, f"https://example.org/{n}", PAGE, 10 if n > 10 else None)
            for n in range(10, 300)
        ],
        *[(n, None, "x" * 99, None) for n in (1, 2)],
        *[(3, "", "é" * 50, None), (4, "a\r\nWARC-Type: response", "é" * 50, 3)],
        *[(5, "u", None, None), (6, "u", "", None), (None, None, None, None)],
        *[(10, "tie", PAGE, 10), (11, "again", PAGE, 10), (None, "no id", PAGE, 10)],
        *[(11, "same id, twice", "y" * 200, None)] * 2,
    ]
    write_archives(
        with_conflicting_columns(pages(spark, [row[:3] for row in expected])),
        f"{tmp_path}/a",
    )
    result_df = resolve_revisits(read_archives(spark, f"{tmp_path}/a")).select(
        RESOLVED_COLUMNS
    )
    payloads = [
        (n, (html or "").encode(), refers_to) for n, _, html, refers_to in expected
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        (
            n,
            "revisit" if refers_to else "response",
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
        )
        for n, payload, refers_to in payloads
    )


def test_records_are_gzip_members_and_revisits_reference_their_response(
    spark, tmp_path
):
    write_archives(
        pages(spark, [(1, "http://a", PAGE), (2, "http://b", PAGE)]), f"{tmp_path}/a"
    )
    records = {}
    for member in members(tmp_path / "a"):
        header, _, block = member.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode()))
        assert header.startswith(b"WARC/1.1\r\n")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block[:-4]).hexdigest()}"
        )
        assert (PAGE.encode() in block) == (fields["WARC-Type"] == "response")
        records[fields["WARC-Type"]] = fields
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert records["revisit"]["WARC-Refers-To-Target-URI"] == "http://a"


def test_binary_and_large_payloads_round_trip_with_file_size_limit(spark, tmp_path):
    rows = [(n, "u", bytes([n, 255, 0]) * 200_000) for n in range(12)]
    rows.append((12, "u", b"z" * 17_000_000))
    write_archives(
        pages(spark, rows, "binary").coalesce(1), f"{tmp_path}/a", file_bytes=2 << 20
    )
    assert len(list((tmp_path / "a").glob("*.warc.gz"))) >= 3
    actual = (
        read_archives(spark, f"{tmp_path}/a")
        .select("page_id", "url", "payload")
        .collect()
    )
    assert sorted(actual) == rows


def test_revisit_with_missing_response_stays_unresolved(spark, tmp_path):
    write_archives(pages(spark, [(n, "u", PAGE) for n in (1, 2, 3)]), f"{tmp_path}/a")
    result_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/a").where("page_id > 1")
    )
    assert {row[1:] for row in result_df.select(RESOLVED_COLUMNS).collect()} == {
        ("revisit", None, None, None)
    }


def test_rewrite_deduplicates_payloads_across_crawls(spark, tmp_path):
    crawls = {
        2020: [(5, PAGE), (6, PAGE)],
        2021: [(1, PAGE), (8, "x" * 100), (9, "x" * 100)],
    }
    for year, rows in crawls.items():
        crawl_df = pages(spark, [(n, "u", html) for n, html in rows])
        write_archives(
            crawl_df, f"{tmp_path}/{year}", captured_at=datetime(year, 1, 1, tzinfo=UTC)
        )
    rewrite_archives(
        read_archives(spark, f"{tmp_path}/202*").where("page_id <> 8"),
        f"{tmp_path}/all",
    )
    result_df = resolve_revisits(read_archives(spark, f"{tmp_path}/all"))
    assert sorted(
        result_df.select("page_id", "date", "record_type", "refers_to").collect()
    ) == [
        (1, "2021-01-01T00:00:00Z", "response", None),
        (5, "2020-01-01T00:00:00Z", "revisit", 1),
        (6, "2020-01-01T00:00:00Z", "revisit", 1),
        (9, "2021-01-01T00:00:00Z", "revisit", None),
    ]
    assert (
        sum(
            b"WARC-Refers-To-Date: 2021" in record
            for record in members(tmp_path / "all")
        )
        == 2
    )


def test_parser_skips_other_record_types_and_raises_on_corrupt_input():
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert list(parse_records(warcinfo)) == []
    for corrupt_record in (warcinfo[:-1], warcinfo + b"junk"):
        with pytest.raises(ValueError):
            list(parse_records(corrupt_record))
