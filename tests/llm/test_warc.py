"""Test lossless chunked WARC round trips and reading third-party archives. All pages are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pytest

from cindergrid.frames import create_small_dataframe
from cindergrid.llm.tables import CORPUS_SCHEMAS
from cindergrid.llm.warc import (
    pages_to_chunks,
    read_chunks,
    chunks_to_records,
    write_archives,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999
# Pairs of (page, ID of the original page if this one is a revisit).
PAGES = [
    ((1, "http://example.org/é", LARGE), 7),
    ((7, "http://example.org/7", LARGE), None),
    ((7, "http://example.org/7", LARGE), None),
    ((None, None, LARGE), 7),
    ((2, "http://example.org/\r\nWARC-Type: revisit", SMALL), None),
    ((3, "", SMALL), None),
    ((4, None, None), None),
    ((5, "http://example.org/5", ""), None),
    (
        (
            -6,
            "http://example.org/6",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        ),
        None,
    ),
    ((8, "http://example.org/" + "u" * 100_000, "<p>漢字</p>" * 300_000), None),
]


def expected_records() -> list[tuple]:
    payloads = [
        (page[0], (page[2] or "").encode(), original_id) for page, original_id in PAGES
    ]
    return [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for page_id, data, original_id in payloads
    ]


def summary(chunks_df):
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    ]
    return chunks_to_records(chunks_df).select(columns)


def pages(spark):
    pages_df = create_small_dataframe(
        spark, [page for page, _ in PAGES], CORPUS_SCHEMAS["pages"]
    ).coalesce(2)
    return with_conflicting_columns(pages_df, "payload", "original", "count")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    return (
        write_archives(
            pages_to_chunks(pages(spark), NOON, chunk_bytes=65_537),
            str(archive_dir),
            archive_bytes=700,
        ),
        archive_dir,
    )


def test_chunks_respect_size_limit_and_have_cumulative_digests(written):
    chunks_df = read_chunks(written[0], str(written[1]), chunk_bytes=50_000)
    assert_same_rows(summary(chunks_df), expected_records())
    html_by_page_id = {
        page_id: html or ""
        for (page_id, _, html), original_id in PAGES
        if not original_id
    }
    for _, record_chunks in groupby(
        chunks_df.toArrow().to_pylist(), itemgetter("archive", "record_no")
    ):
        payload = b""
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk["data"]
            assert len(chunk["data"]) <= 50_000 and chunk["chunk_no"] == chunk_no
            assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
                len(payload),
                hashlib.sha1(payload).hexdigest(),
            )
        assert chunk["is_last"] and payload.decode() == html_by_page_id.get(
            chunk["page_id"], ""
        )


def test_archives_are_gzipped_and_revisits_reference_original_response(written):
    archives_df, archive_dir = written
    files = [archive_dir / row.archive for row in archives_df.collect()]
    assert sorted(files) == sorted(archive_dir.iterdir()) and len(files) > 2
    for content in (gzip.decompress(file.read_bytes()) for file in files):
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: re") and content.endswith(
            b"\r\n\r\n"
        )
    records = {
        row.page_id: row
        for row in chunks_to_records(
            read_chunks(archives_df, str(archive_dir))
        ).collect()
    }
    assert records[1].refers_to_record == records[7].record_id != records[1].record_id
    assert (records[2].url, records[2].date) == (
        "http://example.org/%0D%0AWARC-Type: revisit",
        "2025-01-02T12:00:00Z",
    )


def test_repacking_archives_preserves_records(written, tmp_path):
    repacked_df = write_archives(
        read_chunks(written[0], str(written[1]), chunk_bytes=999), str(tmp_path)
    )
    assert_same_rows(
        summary(read_chunks(repacked_df, str(tmp_path))), expected_records()
    )


def test_deduplicates_payloads_with_salted_join(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("cindergrid.frames.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("cindergrid.operators.skew.ROWS_PER_SALT", 2)
    archives_df = write_archives(pages_to_chunks(pages(spark), NOON), str(tmp_path))
    assert_same_rows(
        summary(read_chunks(archives_df, str(tmp_path))), expected_records()
    )


def test_write_fails_on_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_archives(
            pages_to_chunks(pages(spark), NOON).filter("chunk_no != 1"), str(tmp_path)
        )


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    # Synthetic test data: a record with a deliberately wrong digest, and a truncated file.
    info_record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n"
    )
    corrupt_record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + b"A" * 32
    )
    corrupt_record += b"\r\nContent-Length: 2\r\n\r\nhi"
    (tmp_path / "whole.warc").write_bytes(info_record + corrupt_record + b"\r\n\r\n")
    (tmp_path / "cut.warc").write_bytes(info_record + corrupt_record[:-1])

    def read_records(filename: str):
        return chunks_to_records(
            read_chunks(
                create_small_dataframe(spark, [(filename,)], "archive string"),
                str(tmp_path),
            )
        )

    records_df = read_records("whole.warc").select(
        "record_type", "payload_bytes", "is_intact"
    )
    assert_same_rows(records_df, [("warcinfo", 4, True), ("resource", 2, False)])
    with pytest.raises(Exception, match="cut off in record 1"):
        read_records("cut.warc").collect()
