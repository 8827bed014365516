"""Remove byte strings that occur more than once, using a log-structured set of suffix arrays.

Documents are indexed in batches. Each batch gets its own sparse suffix array, which is merge-scanned
against all existing levels to find long matches. It then becomes a new level, and levels of similar
size are compacted (Bentley and Saxe, 1980). Level sizes therefore decrease geometrically, so both
the number of levels and the number of times a suffix is rewritten are logarithmic.

A level is a table of sorted blocks. Entries are hash-partitioned by suffix into *shards* of bounded
size, and a shuffle co-locates the blocks of each shard. The scan resolves the interior of every long
match. Match boundaries are resolved by comparing the bytes of both sides, so the result is byte-exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm.expressions import total_span_length, let
from tallyfit.llm.rows import DEFAULT_FIELDS, ROW_KEY, DocumentFields, attach
from tallyfit.llm.suffix_arrays import (
    PARTLY,
    LOCATION_DTYPES,
    WHOLLY,
    SuffixSampling,
    merge_and_scan,
    find_repeated_windows,
)
from tallyfit.llm.words import to_binary_array, combine, run_offsets, chunk_texts
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.session import compute_num_tasks
from tallyfit.storage import Workspace, store

SHARD_ENTRIES = 125_000
TASK_CONTEXTS = 20_000
# Levels are compacted unless the older one is larger by more than this factor.
LEVEL_RATIO = 1.5

_SKEW_SPLIT_FACTOR = 4
# A row holds either a sorted block of entries or one match.
_INDEX_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        **{name: pa.from_numpy_dtype(dtype) for name, dtype in LOCATION_DTYPES.items()},
        "match": pa.int32(),
    }
)
_BLOCK_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": "false",
}
_RUNS_SCHEMA = "id_hash bigint, text_hash bigint, start int, windows int"


def remove_repeated_strings(
    docs: DataFrame,
    window_bytes: int = 200,
    batches: int = 5,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Remove every byte covered by a ``window_bytes``-byte substring that occurs more than once.

    All occurrences are removed, including the first. Occurrences may overlap or be in duplicate
    rows, but never cross document boundaries. Repeats are detected on the original input.
    ``batches`` sets the number of indexing batches, which affects performance but not the result.

    No rows are dropped. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal zero-based byte
    ranges, end exclusive) and ``kept`` (the remaining bytes). The text column is replaced with the
    remaining bytes, minus any partial UTF-8 characters left by the removal. Texts that are null,
    empty or shorter than the window are unchanged. A text of any length takes linear time and a few
    times its size in memory.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    with Workspace(docs.sparkSession) as workspace:
        index = SuffixIndex(workspace, window_bytes, fields)
        for batch_id in range(batches):
            index.add(docs.where(pmod(xxhash64(fields.id), lit(batches)) == batch_id))
        spans_df = index.repeated_spans(docs)

    def build_output_columns(findings: Column) -> dict[str, Column]:
        spans = coalesce(findings["spans"], array())
        text = coalesce(fields.text, lit(""))
        segments = _slice_around_spans(text, spans)
        return {
            fields.text_name: when(findings.isNull(), fields.text).otherwise(
                array_join(transform(segments, _drop_partial_characters), "")
            ),
            "kept": array_join(segments, "").cast("binary"),
            "n_bytes": octet_length(text).cast("bigint"),
            "n_removed": total_span_length(spans),
            "removed_spans": spans,
        }

    return attach(docs, spans_df, fields, build_output_columns)


class IndexLevel(NamedTuple):
    """A suffix array of ``size`` entries, stored in the rows of ``table`` with a non-null ``block``."""

    table: DataFrame
    size: int


class SuffixIndex:
    """Incremental index of suffix array levels, largest first, and the matches found among them.

    Tables are stored in ``workspace``. Contexts of equal suffixes are compared by a 64-bit digest.
    """

    def __init__(
        self,
        workspace: Workspace,
        window_bytes: int = 200,
        fields: DocumentFields = DEFAULT_FIELDS,
    ):
        if window_bytes < 1:
            raise ValueError("a window needs at least one byte")
        self.levels: list[IndexLevel] = []
        self._workspace = workspace
        self._sampling = SuffixSampling(window_bytes)
        self._fields = fields
        self._matches: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents. Only this batch's texts are read, and no text is shuffled."""
        build_blocks = partial(_build_sorted_blocks, self._sampling, SHARD_ENTRIES)
        new = self._stored(
            self._keyed(batch).mapInArrow(
                build_blocks, from_arrow_schema(_INDEX_SCHEMA)
            )
        )
        levels, n_retained, merged_size = (
            [*self.levels, new],
            len(self.levels),
            new.size,
        )
        while n_retained and levels[n_retained - 1].size <= LEVEL_RATIO * merged_size:
            n_retained -= 1
            merged_size += levels[n_retained].size
        num_tasks = compute_num_tasks(
            batch.sparkSession, sum(level.size for level in levels), SHARD_ENTRIES
        )
        # Round up to a power of two so that each block of an older level maps to only a few shards.
        scanner = _LevelScanner(
            self._sampling, 2 ** math.ceil(math.log2(num_tasks)), n_retained
        )
        sharded_levels = (
            scanner.dealt(level.table, i) for i, level in enumerate(levels)
        )
        merged = self._stored(scanner.merged(reduce(DataFrame.union, sharded_levels)))
        matches = new.table.union(merged.table).drop("block").where("match IS NOT NULL")
        self._matches.append(self._workspace.store(matches))
        self._workspace.release(*(level.table for level in levels[n_retained:]))
        self.levels = [*levels[:n_retained], merged]

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the row key and merged byte ``spans`` of each document with a repeated substring.

        ``docs`` must contain the documents of all batches, as their bytes determine match boundaries.
        """
        matches = reduce(DataFrame.union, self._matches)
        window = self._sampling.window
        contexts = self._contexts(docs, matches.where(col("match") == PARTLY))
        full_matches = matches.where(col("match") == WHOLLY).select(
            *ROW_KEY, "start", "windows"
        )
        with Workspace(docs.sparkSession) as workspace:
            runs = reduce(
                DataFrame.union,
                _compare_contexts(contexts, window, workspace),
                full_matches,
            )
            return store(_merge_runs_into_spans(runs, window))

    def _contexts(self, docs: DataFrame, matches: DataFrame) -> DataFrame:
        """Return each distinct match's context ``bytes`` and ``core``, the blocking key for comparison."""
        location = struct("start", "windows", "lead")
        locations_df = matches.groupBy(*ROW_KEY).agg(
            collect_set(location).alias("places")
        )
        bytes_expr = f"substring(text, at.start + 1, at.windows + {self._sampling.window - 1}) AS bytes"
        contexts = shuffle_join(self._keyed(docs), locations_df, ROW_KEY).selectExpr(
            *ROW_KEY,
            f"inline(transform(places, at -> struct(at.start, at.lead, {bytes_expr})))",
        )
        core_hash = expr(
            f"unhex(md5(substring(bytes, lead + 1, {self._sampling.depth})))"
        )
        return contexts.toDF(*ROW_KEY, "start", "lead", "bytes").withColumn(
            "core", core_hash
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            *self._fields.key, self._fields.text.cast("binary").alias("text")
        )

    def _stored(self, rows: DataFrame) -> IndexLevel:
        observation = Observation()
        total_bytes = zeroifnull(F.sum(octet_length("block"))).alias("bytes")
        table = self._workspace.store(
            rows.observe(observation, total_bytes), **_BLOCK_PARQUET_OPTIONS
        )
        return IndexLevel(
            table, observation.get["bytes"] // self._sampling.entry.itemsize
        )


@dataclass(frozen=True)
class _LevelScanner:
    """Compacts the levels from index ``first_merging`` onward and scans the rest for matches."""

    sampling: SuffixSampling
    shards: int
    first_merging: int

    def dealt(self, level: DataFrame, number: int) -> DataFrame:
        """Split each block of a level into one sorted block per shard."""

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch["block"]):
                entries = np.frombuffer(
                    block.as_buffer(), f"V{self.sampling.entry.itemsize}"
                )
                shard_ids = _suffix_hashes(entries, self.sampling.depth) % np.uint64(
                    self.shards
                )
                order = np.argsort(
                    shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
                )
                offsets = run_offsets(shard_ids[order])
                sub_blocks = to_binary_array(
                    entries[order].tobytes(), offsets * entries.itemsize
                )
                block_shard_ids = shard_ids[order[offsets[:-1]]].astype(np.int32)
                yield pa.record_batch({"shard": block_shard_ids, "block": sub_blocks})

        blocks = (
            level.select("block")
            .dropna()
            .mapInArrow(split_blocks, "shard int, block binary")
        )
        return blocks.withColumn("level", lit(number))

    def merged(self, blocks: DataFrame) -> DataFrame:
        """Return the compacted level's blocks, plus its matches with itself and with older levels."""

        def scan_shard(shard: pa.Table) -> pa.Table:
            arrays = [
                [np.empty(0, self.sampling.entry)]
                for _ in range(self.first_merging + 1)
            ]
            for level, block in zip(shard["level"].to_pylist(), shard["block"]):
                entries = np.frombuffer(block.as_buffer(), self.sampling.entry)
                arrays[min(level, self.first_merging)].append(entries)
            merged, matches = merge_and_scan(arrays.pop())
            return _rows(
                merged,
                matches,
                *(merge_and_scan([merged, *older])[1] for older in arrays),
            )

        by_shard = blocks.repartitionById(self.shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(scan_shard, from_arrow_schema(_INDEX_SCHEMA))


def _build_sorted_blocks(
    sampling: SuffixSampling, block_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size suffix arrays for one partition's texts, and the matches within each."""
    buffer, n_buffered = [], 0
    for texts in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        for entries in sampling.entries(texts):
            buffer.append(entries)
            n_buffered += len(entries)
            if n_buffered >= block_entries:
                yield from _rows(*merge_and_scan(buffer)).to_batches()
                buffer, n_buffered = [], 0
    if n_buffered:
        yield from _rows(*merge_and_scan(buffer)).to_batches()


def _rows(suffix_array: np.ndarray, *matches: pa.Table) -> pa.Table:
    block = pa.table(
        {"block": pa.array([suffix_array.tobytes()][: len(suffix_array)], pa.binary())}
    )
    return pa.concat_tables([block, *matches], promote_options="default")


def _suffix_hashes(entries: np.ndarray, depth: int) -> np.ndarray:
    """Hash the first ``depth`` bytes of each entry."""
    hashes = np.zeros(len(entries), np.uint64)
    for offset in range(0, depth, 8):
        chunks = np.ndarray(len(entries), "<u8", entries, offset, (entries.itemsize,))
        hashes = combine(hashes, chunks << np.uint64(8 * max(offset + 8 - depth, 0)))
    return hashes


def _compare_contexts(
    contexts: DataFrame, window: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield DataFrames of the window runs that occur in multiple contexts with the same ``core``.

    When a core is a hot key with too many contexts for one task, its contexts are split into parts
    with fewer windows, which share a longer core. Once the core covers a whole window, all contexts
    of a hot key are known repeats and need no comparison.
    """

    def find_runs(rows: pa.Table) -> pa.Table:
        row_idx, starts, ends = find_repeated_windows(
            rows["bytes"], rows["lead"].to_numpy(), window
        )
        runs = {
            "start": rows["start"].to_numpy()[row_idx] + starts,
            "windows": ends - starts,
        }
        int32_runs = {name: values.astype(np.int32) for name, values in runs.items()}
        return pa.table(
            {name: rows[name].take(row_idx) for name in ROW_KEY} | int32_runs
        )

    width = window
    while True:
        contexts = workspace.store(contexts)
        core_counts = contexts.groupBy("core").count()
        hot_keys = Lookup(
            workspace.store(core_counts.where(col("count") > TASK_CONTEXTS)), ["core"]
        )
        flagged_df = hot_keys.attach(contexts, [*ROW_KEY, "start"])
        num_tasks = compute_num_tasks(
            contexts.sparkSession, contexts.count(), TASK_CONTEXTS
        )
        task_id = pmod(F.hash("core"), lit(num_tasks))
        cold_df = (
            flagged_df.where("count IS NULL")
            .withColumn("task", task_id)
            .drop("core", "count")
        )
        yield cold_df.repartitionById(num_tasks, "task").groupBy("task").applyInArrow(
            find_runs, _RUNS_SCHEMA
        )
        if not hot_keys.size_in_bytes:
            return
        hot_df = flagged_df.where("count IS NOT NULL")
        if width == 1:
            yield hot_df.selectExpr(*ROW_KEY, "start", "1 AS windows")
            return
        width = _SKEW_SPLIT_FACTOR ** (
            math.ceil(math.log2(width) / math.log2(_SKEW_SPLIT_FACTOR)) - 1
        )
        contexts = _split_contexts(hot_df, width, window)


def _split_contexts(contexts: DataFrame, width: int, window: int) -> DataFrame:
    """Split contexts by binning their windows' anchor offsets (``lead``) into ranges of ``width``."""
    min_lead = f"part * {width}"
    max_lead = f"least(part * {width} + {width - 1}, {window - 1})"
    core_expr = (
        f"substring(bytes, lead - {min_lead} + 1, {window} + {min_lead} - {max_lead})"
    )
    bytes_expr = f"substring(bytes, lead - first + 1, first - greatest({min_lead}, last) + {window})"
    return (
        contexts.selectExpr("*", f"lead + {window} - length(bytes) AS last")
        .selectExpr(
            "*", f"explode(sequence(int(last / {width}), int(lead / {width}))) AS part"
        )
        .selectExpr("*", f"least({max_lead}, lead) AS first")
        .selectExpr(
            *ROW_KEY,
            "start + lead - first AS start",
            "first AS lead",
            f"{bytes_expr} AS bytes",
            f"unhex(md5(concat(binary(concat(part, ':')), {core_expr}))) AS core",
        )
    )


def _merge_runs_into_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent window runs into maximal byte ``spans`` per text."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", col("start") + col("windows") + (window - 1))
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _slice_around_spans(text: Column, spans: Column) -> Column:
    """Return the segments of ``text`` outside the byte ``spans``. They may start or end mid-character."""

    def extract_segments(data: Column) -> Column:
        bounds = array_prepend(spans["end"], 0), array_append(
            spans["start"], length(data)
        )
        return zip_with(
            *bounds, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    return let(text.cast("binary"), extract_segments)


def _drop_partial_characters(piece: Column) -> Column:
    sanitized = trim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return coalesce(try_validate_utf8(piece), sanitized)
