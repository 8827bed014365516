"""Write web pages to WARC archives and read them back, reassembling segmented records.

File I/O uses Spark's own writer and reader, so any supported file system works and output from
failed tasks is never committed.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.functions.columns import column
from tallyfit.llm.rows import DocumentFields
from tallyfit.llm.warc_format import (
    HttpFramingError,
    WarcRecord,
    build_chunked_response,
    compress_record,
    digest_payload,
    iter_http_payload,
    records,
    chunks_to_stream,
    parse_header_int,
)
from tallyfit.operators.joins import Lookup
from tallyfit.session import resolve_hadoop_path, collect_scalar
from tallyfit.storage import store

PAGE_FIELDS = DocumentFields("page_id", "html")

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**20
_ARROW_FS_PATTERN = "^(file|hdfs|s3a?|gs):"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "content_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "n_segments": pa.int64(),
        "status": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
    ]
)

Row = dict[str, Any]


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for encoding pages as WARC records and files."""

    segment_bytes: int = 2**20
    chunk_bytes: int = 2**14
    min_revisit_bytes: int = 0
    file_megabytes: int = 32
    gzip_level: int = 1
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    fields: DocumentFields = PAGE_FIELDS,
    url_col: str = "url",
) -> None:
    """Write one record per page to ``*.warc.gz`` files in ``output_dir``, which must not exist.

    The payload is the UTF-8 text (empty for null), wrapped in a chunked HTTP response. Responses
    larger than ``segment_bytes`` are split into continuation records. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisit records. Null ids sort first, ties are broken by record id,
    and duplicate rows produce duplicate records. Null ids and URLs are omitted from the headers,
    and whitespace in ids and URLs is percent-encoded.
    """
    payloads_df = pages.select(
        fields.id.alias("id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        coalesce(fields.text, lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    payloads_df = payloads_df.withColumn(
        "name", md5(to_json(struct("id", "url", "digest")))
    )
    duplicates_df = (
        payloads_df.where(octet_length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("id", "name"))["name"].alias("response"),
            count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    joined_df = Lookup(store(duplicates_df.drop("pages")), ["digest"]).attach(
        payloads_df, ["name"]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for page in _rows(batches)
            for member in _encode_page_records(page, layout)
        )
        for group in _batch_by_size(members, len):
            yield pa.record_batch({"value": [_strip_trailing_zero(b"".join(group))]})

    encoded_df = (
        joined_df.drop("digest")
        .mapInArrow(encode_partition, "value binary")
        .selectExpr("string(value)")
    )
    encoded_df.write.option("maxRecordsPerFile", layout.file_megabytes).text(
        output_dir, "none", "\0"
    )
    fs, part_glob = resolve_hadoop_path(pages.sparkSession, f"{output_dir}/part-*.txt")
    for part_path in (entry.getPath() for entry in fs.globStatus(part_glob)):
        name = part_path.getName().removesuffix(".txt")
        if not fs.rename(
            part_path,
            resolve_hadoop_path(pages.sparkSession, f"{output_dir}/{name}.warc.gz")[1],
        ):
            raise OSError(f"could not name the archive {name} in {output_dir}")


def read_archives(
    spark: SparkSession,
    path: str,
    max_payload_bytes: int = 2**28,
    split_bytes: int = 2**26,
) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into one row per record, decoding payloads.

    Each file is parsed once. Segments may appear in any file and in any order. Only segments are
    shuffled: they are grouped by origin, sorted by number, validated against the declared total
    length and streamed through the decoder. ``payload_bytes`` and ``payload_digest`` are therefore
    computed for records of any size, and only ``payload`` is null above ``max_payload_bytes``. An
    unsegmented record must fit in a task's memory.

    Files larger than ``split_bytes`` are split across tasks if Arrow supports their file system
    (local, HDFS, S3 or GCS). Each split starts at its first gzip member that begins with a record,
    so an archive containing other archives uncompressed should not be split. All other files are
    loaded fully into memory.

    No records are dropped. An invalid record has a null payload and a ``status`` other than ``ok``:
    ``unreadable``, ``truncated``, ``missing_segment``, ``conflicting_segments``, ``wrong_length``,
    ``bad_framing`` or ``wrong_digest``. A revisit record has only the declared digest; see
    :func:`resolve_revisits`. Duplicate records are preserved.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_rows = (
            _record_to_row(record)
            for split in _rows(batches)
            for record in _read_split_records(split)
        )
        rows = (
            (
                _decode_payload(row, [row["payload"]], max_payload_bytes)
                if row["number"] is None
                else row
            )
            for row in raw_rows
        )
        return _to_record_batches(rows, _SEGMENT_SCHEMA)

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (group for _, group in groupby(_rows(batches), itemgetter("origin")))
        rows = (
            row
            for group in groups
            for row in _reassemble_segments(group, max_payload_bytes)
        )
        return _to_record_batches(rows, _RECORD_SCHEMA)

    splits_df = _plan_file_splits(
        spark.read.format("binaryFile").load(path), split_bytes
    )
    parsed_df = store(
        splits_df.mapInArrow(parse_partition, from_arrow_schema(_SEGMENT_SCHEMA)),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    segments_df = parsed_df.where("number IS NOT NULL").repartition("origin")
    sorted_df = segments_df.sortWithinPartitions("origin", "number")
    unsegmented_df = parsed_df.where("number IS NULL").select(_RECORD_SCHEMA.names)
    return unsegmented_df.union(
        sorted_df.mapInArrow(reassemble_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(
    records_df: DataFrame,
    inherited_cols: Sequence[str] = ("payload", "payload_bytes", "payload_digest"),
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its response, and add ``response_page_id``.

    ``records_df`` has columns from :func:`read_archives` and is scanned several times, so
    materialise it first. A revisit without a valid response gets the status ``missing_response``.
    """
    referenced_ids_df = (
        records_df.where("record_type = 'revisit'").select("refers_to").distinct()
    )
    responses_df = (
        records_df.where("record_type != 'revisit' AND status = 'ok'")
        .select(
            col("record_id").alias("refers_to"),
            struct("page_id", *inherited_cols).alias("of"),
        )
        .join(referenced_ids_df.hint("merge"), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    joined_df = Lookup(store(responses_df), ["refers_to"]).attach(
        records_df, ["record_id"]
    )
    is_revisit = col("record_type") == "revisit"
    response = col("of")
    updates = {
        name: when(is_revisit, response[name]).otherwise(col(name))
        for name in inherited_cols
    }
    updates["status"] = when(
        is_revisit & response.isNull(), "missing_response"
    ).otherwise(col("status"))
    response_page_id = when(is_revisit, response["page_id"]).alias("response_page_id")
    return joined_df.withColumns(updates).select(*records_df.columns, response_page_id)


def _encode_page_records(page: Row, layout: ArchiveLayout) -> Iterator[bytes]:
    """Yield the gzip-compressed WARC records for one page."""

    def encode_record(
        record_type: str, segment_number: int, headers: Row, block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["name"], segment_number),
            "WARC-Date": layout.captured_at,
            "WARC-Target-URI": page["url"],
        }
        return compress_record(common_headers | headers, block, layout.gzip_level)

    digest, _, _ = digest_payload([page["payload"]])
    page_headers = {"Page-ID": page["id"], "WARC-Payload-Digest": f"sha1:{digest}"}
    if page["response"] not in (None, page["name"]):
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["response"], 1),
        }
        yield encode_record("revisit", 1, page_headers | revisit_headers, b"")
        return
    page_headers["Content-Type"] = "application/http;msgtype=response"
    block = build_chunked_response(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    page_headers["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield encode_record("response", 1, page_headers, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        headers = {
            "WARC-Segment-Origin-ID": _record_id(page["name"], 1),
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(
            "continuation",
            segment_number,
            headers,
            block[offset : offset + segment_bytes],
        )


def _record_id(page_hash: str, segment_number: int) -> str:
    return f"<{uuid.uuid5(uuid.UUID(page_hash), str(segment_number)).urn}>"


def _strip_trailing_zero(members: bytes) -> bytes:
    """Drop the trailing zero byte, which Spark's text writer restores as the row separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. If that byte is nonzero, an empty member is appended to supply the zero.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _plan_file_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per byte range of a large file, and one with ``content`` per unsplit file."""
    should_split = (col("length") > split_bytes) & col("path").rlike(_ARROW_FS_PATTERN)
    whole_files_df = files_df.selectExpr(
        "path", "0L AS start", "length AS end", "content"
    )
    n_splits = collect_scalar(
        files_df.where(should_split), f"sum(ceil(length / {split_bytes}))"
    )
    if not n_splits:
        return whole_files_df
    start_offsets = expr(f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start")
    splits_df = (
        files_df.where(should_split).select("path", start_offsets).repartition(n_splits)
    )
    # Spark pushes down the length filter, so the content of large files is not loaded.
    small_files_df = whole_files_df.where(col("end") <= split_bytes)
    return small_files_df.union(
        splits_df.selectExpr("*", f"start + {split_bytes}", "binary(NULL)")
    )


def _read_split_records(split: Row) -> Iterator[WarcRecord]:
    if split["content"] is not None:
        yield from records(io.BytesIO(split["content"]))
        return
    fs, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", split["path"]), safe="/:@")
    )
    with fs.open_input_file(path) as file:
        yield from records(
            io.BufferedReader(file, _BATCH_BYTES), split["start"], split["end"]
        )


def _record_to_row(record: WarcRecord) -> Row:
    """Convert a record to a ``_SEGMENT_SCHEMA`` row with the undecoded block as its payload."""
    get_header = record.headers.get
    is_continuation = get_header("warc-type") == "continuation"
    segment_number = parse_header_int(get_header("warc-segment-number"))
    algorithm, _, digest = get_header("warc-payload-digest", "").upper().partition(":")
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "content_type": get_header("content-type"),
        "refers_to": get_header("warc-refers-to"),
        "payload": record.block,
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
        "n_segments": 1,
        "status": record.status,
        "origin": (is_continuation and get_header("warc-segment-origin-id"))
        or get_header("warc-record-id"),
        "number": (segment_number or 0) if is_continuation else segment_number,
        "total": parse_header_int(get_header("warc-segment-total-length")),
    }


def _reassemble_segments(segments: Iterator[Row], max_bytes: int) -> Iterator[Row]:
    """Reassemble one origin's sorted segments, yielding the record once per copy of segment 1."""
    first = last = next(segments)
    size, n_segments, n_copies, statuses = (
        len(first["payload"]),
        1,
        1,
        {first["status"]},
    )

    def iter_blocks() -> Iterator[bytes]:
        nonlocal last, size, n_segments, n_copies
        yield first["payload"]
        for segment in segments:
            statuses.add(segment["status"])
            if segment["number"] != last["number"]:
                last, size, n_segments = (
                    segment,
                    size + len(segment["payload"]),
                    n_segments + 1,
                )
                yield segment["payload"]
                continue
            n_copies += segment["number"] == 1
            if segment["payload"] != last["payload"]:
                statuses.add("conflicting_segments")

    record = _decode_payload(first, remaining_blocks := iter_blocks(), max_bytes)
    deque(remaining_blocks, maxlen=0)
    if statuses != {"ok"}:
        record = _mark_invalid(first, min(statuses - {"ok"}))
    elif first["number"] != 1 or last["number"] != n_segments or last["total"] is None:
        record = _mark_invalid(first, "missing_segment")
    elif last["total"] != size:
        record = _mark_invalid(first, "wrong_length")
    yield from [record | {"n_segments": n_segments}] * n_copies


def _decode_payload(row: Row, blocks: Iterable[bytes], max_bytes: int) -> Row:
    """Decode the payload from raw blocks, verify its digest and return the updated row."""
    if row["status"] != "ok" or row["record_type"] == "revisit":
        return row | {"payload": None}
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    chunks = iter_http_payload(chunks_to_stream(blocks)) if is_http else blocks
    try:
        digest, size, payload = digest_payload(chunks, max_bytes)
    except HttpFramingError:
        return _mark_invalid(row, "bad_framing")
    if row["payload_digest"] not in (None, digest):
        return _mark_invalid(row, "wrong_digest")
    return row | {"payload": payload, "payload_bytes": size, "payload_digest": digest}


def _mark_invalid(row: Row, status: str) -> Row:
    return row | {"payload": None, "status": status}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_size(rows, lambda row: 512 + len(row["payload"] or b"")):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _batch_by_size(
    items: Iterable[Any], size_fn: Callable[[Any], int]
) -> Iterator[list[Any]]:
    """Group consecutive items into batches of roughly ``_BATCH_BYTES``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
