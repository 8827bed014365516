"""Tests for WARC round trips and for reading deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tallyfit.llm.warc_format import records
from tallyfit.storage import store
from tests.llm.cases import sort_rows, prose, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_id: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *headers: str) -> bytes:
    return make_warc_record(
        record_id,
        block,
        "WARC-Type: response",
        "Content-Type: application/http",
        *headers,
    )


def make_segmented_records(
    record_id: str,
    total_length: int = len(CHUNKED_HTTP_RESPONSE),
    block: bytes = CHUNKED_HTTP_RESPONSE,
) -> list[bytes]:
    """Split a response into 12 segments, so their numeric and lexicographic orders differ."""
    chunks = [
        block[len(block) * n // 12 : len(block) * (n + 1) // 12] for n in range(12)
    ]
    segments = [response(record_id, chunks[0], "WARC-Segment-Number: 1")]
    for number, chunk in enumerate(chunks[1:], 2):
        headers = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {number}",
        ]
        headers += [f"WARC-Segment-Total-Length: {total_length}"] * (number == 12)
        segments.append(
            make_warc_record(
                f"{record_id}{number}", chunk, "WARC-Type: continuation", *headers
            )
        )
    return segments


def test_round_trip(spark, tmp_path):
    rows = [
        *((n, f"http://a.example/{n}", prose(n, 9 * n)) for n in range(1, 40)),
        *((page_id, "http://b.example/", prose(0, 90)) for page_id in range(40, 80)),
        (
            80,
            "http://c.example/\r\nWARC-Type: x",
            "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00é😀",
        ),
        (81, None, None),
        (82, "", ""),
        *[(83, "twice", prose(83, 200))] * 2,
        (None, None, "é" * 400_000),
    ]
    archive_dir = tmp_path / "archives"
    layout = ArchiveLayout(segment_bytes=300, chunk_bytes=70, min_revisit_bytes=1)
    write_archives(table(spark, rows, PAGE_SCHEMA), str(archive_dir), layout)
    actual = resolve_revisits(store(read_archives(spark, str(archive_dir)))).collect()
    expected = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in rows
    ]
    assert sort_rows((row.page_id, bytes(row.payload)) for row in actual) == sort_rows(
        expected
    )
    assert all(
        row.status == "ok" and row.payload_digest == digest(row.payload)
        for row in actual
    )
    revisits = {
        row.page_id: row.response_page_id
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == {str(page_id): "79" for page_id in range(40, 79)}
    assert max(row.n_segments for row in actual) > 2_000

    compressed = max(
        (path.read_bytes() for path in archive_dir.glob("*.warc.gz")), key=len
    )
    member = zlib.decompressobj(31).decompress(compressed)
    assert member.startswith(b"WARC/1.1\r\n") and member.count(b"WARC-Record-ID") == 1
    assert gzip.decompress(compressed).endswith(b"\r\n\r\n")


def test_reassembles_segments_across_files_and_reports_each_error_status(
    spark, tmp_path
):
    valid_segments = make_segmented_records("sound")
    conflict_segments = make_segmented_records("conflict")
    files = {
        "a.warc": [
            *valid_segments[::-2],
            b"stray\r\nbytes\r\n",
            *make_segmented_records("gap")[::11],
            *conflict_segments,
        ],
        "b.warc": [
            *make_segmented_records("length", 5),
            *make_segmented_records("orphan")[1:],
            *make_segmented_records("open")[:-1],
        ],
        "c.warc": [
            *valid_segments[:-1],
            make_segmented_records("conflict", block=CHUNKED_HTTP_RESPONSE.upper())[3],
            *make_segmented_records(
                "large", 2_419, b"HTTP/1.0 200 OK\r\n\r\n" + b"x" * 2_400
            ),
            make_warc_record(
                "echo", b"", "WARC-Type: revisit", "WARC-Refers-To: large"
            ),
            response("framing", CHUNKED_HTTP_RESPONSE.replace(b"A\r", b"9\r")),
            response(
                "digest",
                CHUNKED_HTTP_RESPONSE,
                f"WARC-Payload-Digest: sha1:{digest(b'')}",
            ),
            response("plain", b"HTTP/1.0 200 OK\r\n\r\nabc0123456789"),
            make_warc_record(
                "lonely", b"", "WARC-Type: revisit", "WARC-Refers-To: nothing"
            ),
            response("cut", CHUNKED_HTTP_RESPONSE)[:-20],
        ],
    }
    for filename, raw_records in files.items():
        (tmp_path / filename).write_bytes(b"".join(raw_records))
    compressed = gzip.compress(response("torn", prose(1, 60_000).encode()))
    (tmp_path / "d.warc.gz").write_bytes(compressed[:-99])
    actual = resolve_revisits(
        store(read_archives(spark, str(tmp_path), 1_000))
    ).collect()
    assert {row.record_id: row.status for row in actual} == {
        "sound": "ok",
        "plain": "ok",
        None: "unreadable",
        "gap": "missing_segment",
        "open": "missing_segment",
        "orphan2": "missing_segment",
        "conflict": "conflicting_segments",
        "length": "wrong_length",
        "large": "ok",
        "echo": "ok",
        "framing": "bad_framing",
        "digest": "wrong_digest",
        "lonely": "missing_response",
        "cut": "truncated",
        "torn": "truncated",
    }
    assert [row.payload for row in actual if row.payload is not None] == [
        b"abc0123456789"
    ] * 2
    large_digests = [
        (row.record_id, row.payload_digest)
        for row in actual
        if row.payload_bytes == 2_400
    ]
    assert dict(large_digests) == dict.fromkeys(["large", "echo"], digest(b"x" * 2_400))


def make_gzip_members(count: int) -> list[bytes]:
    return [
        gzip.compress(make_warc_record(str(n), prose(n, 200).encode()), mtime=0)
        for n in range(count)
    ]


@pytest.mark.parametrize("damaged", [0, 3, 99])
@pytest.mark.parametrize("split_bytes", [10**6, 700])
def test_corrupt_gzip_member_does_not_affect_other_records(damaged, split_bytes):
    members = make_gzip_members(100)
    for offset in (0, 2, 12, 60, 300, len(members[damaged]) - 6):
        compressed = bytearray(b"".join(members))
        compressed[sum(map(len, members[:damaged])) + offset] ^= 0x55
        file, split_starts = io.BytesIO(compressed), range(
            0, len(compressed), split_bytes
        )
        parsed = [
            record
            for start in split_starts
            for record in records(file, start, start + split_bytes)
        ]
        valid_ids = [
            int(record.headers["warc-record-id"])
            for record in parsed
            if record.status == "ok"
        ]
        assert (
            valid_ids == [n for n in range(100) if n != damaged] and len(parsed) == 100
        )


def test_large_files_are_read_in_byte_range_splits(spark, tmp_path):
    (tmp_path / "many members.warc.gz").write_bytes(b"".join(make_gzip_members(100)))
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(b"".join(make_gzip_members(30))))
    )
    (tmp_path / "plain.warc").write_bytes(
        gzip.decompress(b"".join(make_gzip_members(20)))
    )
    (tmp_path / "small.warc.gz").write_bytes(b"".join(make_gzip_members(2)))
    records_df = read_archives(spark, str(tmp_path), split_bytes=5_000)
    expected = [
        (str(n), prose(n, 200).encode())
        for count in (100, 30, 20, 2)
        for n in range(count)
    ]
    assert sorted(records_df.select("record_id", "payload").collect()) == sorted(
        expected
    )
    assert len(records_df.inputFiles()) > 5


def test_round_trip_with_record_larger_than_16_mib(spark, tmp_path):
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "repeat('x', 17000000) AS html"
    )
    write_archives(
        pages_df, str(tmp_path / "large"), ArchiveLayout(segment_bytes=2**25)
    )
    result_df = read_archives(spark, str(tmp_path / "large")).select(
        "status", "payload_bytes"
    )
    assert result_df.collect() == [("ok", 17_000_000)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_archive_round_trip_job(spark, corpus_dir, corpus):
    pages = corpus.sql(
        "SELECT page_id, encode(coalesce(html, '')) AS payload,"
        " nullif(max(page_id) OVER (PARTITION BY payload), page_id) FROM pages"
    ).fetchall()
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            "response" if response_page_id is None else "revisit",
            response_page_id,
        )
        for page_id, payload, response_page_id in pages
    ]
    actual = jobs.archive_round_trip(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
