"""Remove passages that occur more than once in a corpus, using prefix doubling.

A window can only be repeated if both of its halves are. The search therefore counts all short
windows, joins adjacent repeated ones into candidates of twice the length, counts those, and so on,
until it reaches the target length or runs out of candidates. As in Karp, Miller and Rosenberg
(1972), a window's ID is derived from the IDs of its halves, so only the first level reads text.

Windows are shuffled as packed binary rows. A *slab* is a chunk of a few megabytes of texts with a
shared word numbering; a row holds the ``(start, window ID)`` records of one slab for one hash
*bucket*. Slabs and buckets are bounded in size, and a slab sends each ID to its hash bucket at most
twice, so frequent passages do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
)

from tallyfit.llm.expressions import total_span_length
from tallyfit.llm.rows import (
    DEFAULT_FIELDS,
    ROW_KEY,
    DocumentFields,
    annotate,
    join_findings,
)
from tallyfit.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    to_utf8_bytes,
    to_binary_array,
    combine,
    to_list_array,
    ranges,
    run_offsets,
    chunk_texts,
)
from tallyfit.storage import Workspace, store

SLAB_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20

_BUCKET_SCHEMA = "bucket bigint, slab bigint, records binary"
_SPANS_SCHEMA = (
    "id_hash bigint, text_hash bigint, spans array<struct<start: int, end: int>>"
)
# Rows in negative buckets bypass counting. _DIRECTORY holds a slab's list of texts; _SETTLED and
# below hold windows that are already known to repeat within their slab.
_DIRECTORY, _SETTLED = -1, -2
_ENTRY_DTYPE = np.dtype([("id_hash", "<i8"), ("text_hash", "<i8"), ("first", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    first_level: int = 8,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Remove every word covered by a ``window_words``-word window that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, and repeats within a document or across duplicate rows also count.
    Repeats are detected on the original input. Counting starts at the shortest level of at least
    ``first_level`` words, which affects performance but not the result.

    No rows are dropped. The text column is replaced, preserving its formatting, and ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive) are added. Texts
    that are null, empty or shorter than a window are unchanged. Each text is loaded in full by a
    single task, regardless of length, and needs about twenty times its size in memory.
    """
    spans_df = repeated_spans(docs, window_words, first_level, fields)
    joined_df, findings_col = join_findings(docs, spans_df, fields)
    spans = coalesce(col(findings_col)["spans"], array())

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            fields.text_name: coalesce(result["text"].cast("string"), fields.text),
            "n_words": result["n_words"],
            "n_removed": total_span_length(spans),
            "removed_spans": spans,
        }

    remove_udf = arrow_udf(_remove_spans, "n_words bigint, text binary")
    return annotate(
        joined_df, remove_udf(fields.text, spans), build_output_columns
    ).drop(findings_col)


def repeated_spans(
    docs: DataFrame,
    window_words: int = 35,
    first_level: int = 8,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Return the row key and merged word ``spans`` of each document with a repeated window.

    Windows are compared by hash: 64 bits at the last level, within a bounded-size bucket chosen by
    a second hash. The false positive probability is therefore about 1e-13 at any corpus size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    # Sort so that a retried task produces the same slabs.
    texts = docs.select(*fields.key, fields.text.alias("text")).sortWithinPartitions(
        *ROW_KEY
    )
    lengths = [
        n
        for n in _doubling_lengths(window_words)
        if n >= min(first_level, window_words)
    ]
    with Workspace(spark) as workspace:
        level = _DoublingLevel.sized(texts, "text", lengths.pop(0), window_words)
        rows = workspace.store(
            level.repeated(texts.mapInArrow(level.all_windows, _BUCKET_SCHEMA))
        )
        directory = workspace.store(rows.filter(col("bucket") == _DIRECTORY))
        repeats = rows.filter(col("bucket") != _DIRECTORY)
        while lengths and not repeats.isEmpty():
            next_level = _DoublingLevel.sized(
                repeats, "records", lengths.pop(0), window_words
            )
            repeats = workspace.store(
                next_level.repeated(next_level.extended(repeats, level))
            )
            workspace.release(rows)
            rows, level = repeats, next_level
        by_slab = level.grouped(repeats.union(directory), F.hash("slab"), "slab")
        return store(
            by_slab.applyInArrow(
                lambda rows: level.spans(rows), _SPANS_SCHEMA
            ).distinct()
        )


def _doubling_lengths(length: int) -> list[int]:
    """Return window lengths from 1 to ``length``, each twice the previous one or one less."""
    return [1] if length == 1 else [*_doubling_lengths((length + 1) // 2), length]


@dataclass(frozen=True)
class _DoublingLevel:
    """One prefix doubling step, which generates and counts the windows of a single length."""

    length: int
    buckets: int
    name_bytes: int

    @classmethod
    def sized(
        cls, source: DataFrame, data_col: str, length: int, final_length: int
    ) -> _DoublingLevel:
        """Create a level with its bucket count scaled to the total byte size of ``data_col``.

        Levels before the last use shorter window IDs, since a collision there only adds a candidate.
        """
        total_bytes = source.agg(F.sum(octet_length(data_col))).first()[0] or 0
        num_partitions = int(
            source.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(3 * num_partitions, math.ceil(total_bytes / BUCKET_BYTES))
        return cls(length, num_buckets, 8 if length == final_length else 6)

    def all_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into slabs, and yield each slab's directory row and all of its windows."""
        chunks = (
            batch[part]
            for batch in batches
            for part in chunk_texts(batch["text"], SLAB_BYTES)
        )
        for slab, rows in enumerate(chunks, TaskContext.get().partitionId() << 32):
            words = TokenizedTexts(rows["text"], NON_SPACE)
            # Skip one position between texts so that windows from different texts are never joined.
            gaps = np.arange(len(rows))
            keys = [rows[name].to_numpy() for name in ROW_KEY]
            entries = np.rec.fromarrays(
                [*keys, words.first[:-1] + gaps], _ENTRY_DTYPE
            ).tobytes()
            yield pa.record_batch(
                {"bucket": [_DIRECTORY], "slab": [slab], "records": [entries]}
            )
            window_counts = np.maximum(words.counts - self.length + 1, 0)
            starts = ranges(words.first[:-1], window_counts)
            left, right = _half_window_ids(words.hashes(), self.length)
            yield self._dealt(
                slab,
                starts + np.repeat(gaps, window_counts),
                left[starts],
                right[starts],
            )

    def extended(self, repeats: DataFrame, prev_level: _DoublingLevel) -> DataFrame:
        """Return this level's candidates: windows whose halves both repeat at ``prev_level``."""

        def join_halves(rows: pa.Table) -> pa.Table:
            starts, ids = prev_level._in_order(rows)
            right_starts = starts + self.length - prev_level.length
            right_idx = np.minimum(
                np.searchsorted(starts, right_starts), len(starts) - 1
            )
            matched = starts[right_idx] == right_starts
            slab = rows["slab"][0].as_py()
            return pa.table(
                self._dealt(
                    slab, starts[matched], ids[matched], ids[right_idx[matched]]
                )
            )

        return self.grouped(repeats, F.hash("slab"), "slab").applyInArrow(
            join_halves, _BUCKET_SCHEMA
        )

    def repeated(self, windows: DataFrame) -> DataFrame:
        """Keep the windows whose ID occurs more than once in the corpus."""

        def filter_bucket(rows: pa.Table) -> pa.Table:
            bucket = rows["bucket"][0].as_py()
            if bucket < 0:
                return rows.drop_columns(["group", "task"])
            records, record_counts = self._unpacked(rows)
            window_ids = _extract_window_ids(records)
            order = np.argsort(window_ids)
            id_counts = np.diff(run_offsets(window_ids[order]))
            repeated_idx = np.sort(order[np.repeat(id_counts > 1, id_counts)])
            slab_ids = np.repeat(rows["slab"].to_numpy(), record_counts)[repeated_idx]
            offsets = run_offsets(slab_ids)
            return pa.table(
                _packed(records[repeated_idx], offsets, bucket, slab_ids[offsets[:-1]])
            )

        rows = windows.withColumn("group", expr(f"IF(bucket = {_DIRECTORY}, slab, 0)"))
        task_key = expr(f"IF(bucket = {_DIRECTORY}, hash(slab), bucket)")
        return self.grouped(rows, task_key, "bucket", "group").applyInArrow(
            filter_bucket, _BUCKET_SCHEMA
        )

    def grouped(self, rows: DataFrame, number: Column, *keys: str) -> GroupedData:
        """Partition by ``number`` modulo the task count (one per three buckets), then group by ``keys``."""
        num_tasks = math.ceil(self.buckets / 3)
        assigned_df = rows.withColumn("task", pmod(number, lit(num_tasks)).cast("int"))
        return assigned_df.repartitionById(num_tasks, "task").groupBy("task", *keys)

    def spans(self, rows: pa.Table) -> pa.Table:
        """Merge the overlapping or adjacent windows of one slab into word spans per text."""
        is_directory = rows["bucket"].to_numpy() == _DIRECTORY
        entries = np.frombuffer(
            rows.filter(is_directory)["records"][0].as_py(), _ENTRY_DTYPE
        )
        starts, _ = self._in_order(rows.filter(~is_directory))
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = np.diff(starts) > self.length
        span_starts = starts[is_boundary[:-1]]
        span_ends = starts[is_boundary[1:]] + self.length
        text_idx = np.searchsorted(entries["first"], span_starts, "right") - 1
        bounds = [
            (x - entries["first"][text_idx]).astype(np.int32)
            for x in (span_starts, span_ends)
        ]
        matched, parents = np.unique(text_idx, return_inverse=True)
        spans = to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), parents, len(matched)
        )
        return pa.table(
            {**{name: entries[name][matched] for name in ROW_KEY}, "spans": spans}
        )

    def _dealt(
        self, slab: int, starts: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Compute a slab's window IDs from their halves and hash-partition the windows into buckets."""
        ids = combine(left_ids, right_ids)
        order = np.argsort(ids)
        bucket = (combine(~right_ids, left_ids) % np.uint64(self.buckets)).view(
            np.int64
        )
        sorted_ids = ids[order]
        known_repeats = order[2:][sorted_ids[2:] == sorted_ids[:-2]]
        salt = np.arange(len(known_repeats)) * self.buckets // max(len(ids), 1)
        bucket[known_repeats] = _SETTLED - (bucket.sum() + salt) % self.buckets
        order = np.sort(bucket << 32 | np.arange(len(bucket))) & (2**32 - 1)
        records = np.empty(len(order), [("start", "<u4"), ("name", "<u8")])
        records["start"], records["name"], bucket = (
            starts[order],
            ids[order],
            bucket[order],
        )
        truncated = records.view(np.uint8).reshape(-1, 12)[:, : 4 + self.name_bytes]
        offsets = run_offsets(bucket)
        return _packed(truncated, offsets, bucket[offsets[:-1]], slab)

    def _unpacked(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte matrix with one row per record, and the record count of each input row."""
        blobs = rows["records"].to_pylist()
        record_size = 4 + self.name_bytes
        record_counts = (
            np.fromiter(map(len, blobs), np.int64, len(blobs)) // record_size
        )
        return (
            np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, record_size),
            record_counts,
        )

    def _in_order(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of one slab's windows, sorted by start."""
        records, _ = self._unpacked(rows)
        starts = records[:, :4].copy().view("<u4").ravel().astype(np.int64)
        order = np.argsort(starts)
        return starts[order], _extract_window_ids(records)[order]


def _half_window_ids(ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Given word IDs, return the left and right half IDs of the window at every position."""
    if length == 1:
        return ids, ids
    half = (length + 1) // 2
    ids = ids if half == 1 else combine(*_half_window_ids(ids, half))
    right_ids = ids[length - half :]
    return ids[: len(right_ids)], right_ids


def _extract_window_ids(records: np.ndarray) -> np.ndarray:
    return (
        np.pad(records[:, 4:], [(0, 0), (0, 12 - records.shape[1])]).view("<u8").ravel()
    )


def _packed(
    records: np.ndarray,
    offsets: np.ndarray,
    bucket: np.ndarray | int,
    slab: np.ndarray | int,
) -> pa.RecordBatch:
    """Pack the records between each pair of consecutive ``offsets`` into one binary row."""
    num_rows = len(offsets) - 1
    blobs = to_binary_array(records.tobytes(), offsets * records.shape[1])
    bucket, slab = (np.full(num_rows, values, np.int64) for values in (bucket, slab))
    return pa.record_batch({"bucket": bucket, "slab": slab, "records": blobs})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Count the words in each text, and remove its spans along with their trailing whitespace."""
    word_counts, cleaned_texts = [], []
    for chunk in chunk_texts(texts):
        words = TokenizedTexts(texts[chunk], NON_SPACE)
        word_counts.append(words.counts)
        for i, (text, doc_spans) in enumerate(
            zip(to_utf8_bytes(texts[chunk]), spans[chunk].to_pylist())
        ):
            if not doc_spans:
                cleaned_texts.append(None)
                continue
            starts = (
                words.starts[words.first[i] : words.first[i + 1]] - words.offsets[i]
            )
            bounds = np.append(starts, len(text))[
                [pos for span in doc_spans for pos in span.values()]
            ]
            kept_ranges = zip([0, *bounds[1::2]], [*bounds[0::2], len(text)])
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in kept_ranges)
            )
    columns = [
        pa.array(np.concatenate(word_counts)),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "text"])
