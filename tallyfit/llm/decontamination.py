"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

The patterns are all word n-grams of the benchmark items. For each pattern length:

- the *shift table* maps the hash of a block of words to the distance the search can skip without
  missing the end of a pattern;
- when the shift is zero, the block hash selects a *bucket* of patterns with that suffix, sorted by
  prefix hash to narrow down the candidates;
- each candidate is verified by a byte-for-byte comparison with the document.

The benchmark is split into chunks of bounded, measured size. Each chunk is broadcast for one pass
over the corpus. If there is only one chunk, no documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallyfit.llm.expressions import merge_spans
from tallyfit.llm.rows import (
    DEFAULT_FIELDS,
    ROW_KEY,
    DocumentFields,
    annotate,
    split_for_broadcast,
    unique_column_prefix,
    join_findings,
)
from tallyfit.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    combine,
    to_list_array,
    map_text_chunks,
    run_offsets,
)
from tallyfit.storage import store

ITEM_FIELDS = DocumentFields("item_id", "text")
MAX_CHUNK_BYTES = 4 * 2**20

_BLOCK_WORDS = 3
_CURSOR_WORDS = 128
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, items array<string>"
_LOW_32_MASK = np.uint64(2**32 - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = MAX_CHUNK_BYTES,
    fields: DocumentFields = DEFAULT_FIELDS,
    item_fields: DocumentFields = ITEM_FIELDS,
) -> DataFrame:
    """Flag the words in each document that are part of a matching benchmark n-gram.

    Tokenisation lowercases A-Z and splits on every non-alphanumeric ASCII character. An item
    shorter than ``window_words`` forms a single n-gram; an item with no words is ignored.

    Returns every input row with the added columns ``n_words``, ``n_hit``, ``hit_spans`` (0-based
    word indices, end exclusive), ``items`` (the distinct ids of the matched items, as sorted
    strings) and ``contaminated``. Null and empty texts have no words. An item with a null id still
    matches but is not listed, duplicate items count once, and an empty benchmark matches nothing.
    """
    chunks = _split_benchmark(benchmark, part_bytes, item_fields)
    df, matches, temp_col = _searched(docs, chunks, window_words, fields)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": result["n_words"],
            "n_hit": size(result["hit_words"]).cast("bigint"),
            "hit_spans": merge_spans(sort_array(result["hit_words"]), 1),
            "items": sort_array(result["items"]),
            "contaminated": size(result["hit_words"]) > 0,
        }

    return annotate(df, matches, build_output_columns).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = MAX_CHUNK_BYTES,
    fields: DocumentFields = DEFAULT_FIELDS,
    item_fields: DocumentFields = ITEM_FIELDS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    chunks = _split_benchmark(benchmark, part_bytes, item_fields)
    df, matches, temp_col = _searched(docs, chunks, window_words, fields)
    return df.filter(size(matches["hit_words"]) == 0).drop(temp_col)


def _split_benchmark(
    benchmark: DataFrame, part_bytes: int, fields: DocumentFields
) -> list[DataFrame]:
    """Deduplicate the items on ``(id, text)`` and split them into chunks of bounded size."""
    raw_items = benchmark.select(fields.id.cast("string"), fields.text).toDF(
        "id", "text"
    )
    items = store(raw_items.distinct())
    item_json = to_json(struct("id", "text"))
    chunk_id, n_chunks = split_for_broadcast(
        items, xxhash64(item_json), octet_length(item_json), part_bytes
    )
    return [items.filter(chunk_id == i) for i in range(n_chunks)]


def _searched(
    docs: DataFrame, chunks: list[DataFrame], window_words: int, fields: DocumentFields
) -> tuple[DataFrame, Column, str]:
    """Return the documents, their matches across all chunks, and a temporary column to drop."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    *earlier_chunks, last_chunk = chunks
    hit_dfs = []
    for chunk in earlier_chunks:
        matches_df = docs.select(
            *fields.key, _matches(chunk, window_words, fields.text).alias("found")
        )
        only_hits = F.filter(
            array("found"), lambda result: size(result["hit_words"]) > 0
        )
        hit_dfs.append(store(matches_df.select(*ROW_KEY, inline(only_hits))))
    matches = _matches(last_chunk, window_words, fields.text)
    if not hit_dfs:
        return docs, matches, unique_column_prefix(docs)

    array_fields = ("hit_words", "items")
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in array_fields)
    earlier_hits = reduce(DataFrame.union, hit_dfs).groupBy(*ROW_KEY).agg(*agg_exprs)
    df, temp_col = join_findings(docs, earlier_hits, fields)
    merged_arrays = (
        array_union(matches[name], coalesce(col(temp_col)[name], array())).alias(name)
        for name in array_fields
    )
    return df, struct(matches["n_words"].alias("n_words"), *merged_arrays), temp_col


def _matches(chunk: DataFrame, window_words: int, text: Column) -> Column:
    """Match ``text`` against one benchmark chunk and return a ``_MATCH_SCHEMA`` struct column."""
    items = chunk.toArrow()
    words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC.lower())
    tables = [tuple(table) for table in _PatternTable.for_windows(words, window_words)]
    broadcast = chunk.sparkSession.sparkContext.broadcast(
        (items["id"].combine_chunks(), tables)
    )
    return map_text_chunks(
        lambda texts: _match_patterns(texts, *broadcast.value), text, _MATCH_SCHEMA
    )


def _match_patterns(
    texts: pa.Array, item_ids: pa.Array, tables: list[tuple]
) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC.lower())
    word_hashes = words.hashes()
    hit_mask = np.zeros(len(words), bool)
    items_per_text: list[set[int]] = [set() for _ in range(len(texts))]
    for table in (_PatternTable(*values) for values in tables):
        starts, pattern_indices = table.occurrences(words, word_hashes)
        for offset in range(table.length):
            hit_mask[starts + offset] = True
        for text_index, pattern_index in set(
            zip(words.text_of(starts).tolist(), pattern_indices.tolist())
        ):
            items_per_text[text_index].update(table.items_of(pattern_index))
    positions = np.flatnonzero(hit_mask)
    text_indices = words.text_of(positions)
    hit_words = to_list_array(
        pa.array(positions - words.first[text_indices], pa.int32()),
        text_indices,
        len(texts),
    )
    matched_ids = [
        list({item_ids[i].as_py() for i in item_indices} - {None})
        for item_indices in items_per_text
    ]
    columns = [
        pa.array(words.counts),
        hit_words,
        pa.array(matched_ids, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])


class _PatternTable(NamedTuple):
    """The distinct patterns of one length, sorted by ``keys`` (suffix hash, then prefix hash)."""

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    strings: pa.Array
    item_offsets: np.ndarray
    item_numbers: np.ndarray

    @classmethod
    def for_windows(
        cls, words: TokenizedTexts, window_words: int
    ) -> Iterator[_PatternTable]:
        """Yield one table per pattern length, so that a short item does not limit every shift."""
        word_hashes = words.hashes()
        window_starts, window_ends = words.windows(window_words)
        for length in np.unique(window_ends - window_starts).tolist():
            starts = window_starts[window_ends - window_starts == length]
            starts = starts[np.argsort(_bucket_keys(word_hashes, starts, length))]
            strings = pa.array(
                words.phrases(starts, starts + length), pa.large_binary()
            )
            encoded = strings.dictionary_encode()
            order = np.argsort(encoded.indices.to_numpy())
            offsets = run_offsets(encoded.indices.to_numpy()[order])
            starts = starts[order]
            pattern_starts = starts[offsets[:-1]]
            shifts = _build_shift_table(word_hashes, pattern_starts, length)
            keys = _bucket_keys(word_hashes, pattern_starts, length)
            yield cls(
                length, shifts, keys, encoded.dictionary, offsets, words.text_of(starts)
            )

    def items_of(self, pattern_index: int) -> list[int]:
        """Return the indices of the benchmark items that contain a pattern."""
        start, end = self.item_offsets[pattern_index : pattern_index + 2]
        return self.item_numbers[start:end].tolist()

    def occurrences(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match."""
        starts = self._stops(word_hashes) - self.length + 1
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = _bucket_keys(word_hashes, starts, self.length)
        candidates, bucket_ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        starts, candidates, bucket_ends = (
            values[candidates < bucket_ends]
            for values in (starts, candidates, bucket_ends)
        )
        if not len(starts):
            return starts, candidates
        ngrams = pa.array(
            words.phrases(starts, starts + self.length), pa.large_binary()
        )
        pending = np.arange(len(starts))
        while len(pending):
            is_match = pc.equal(
                ngrams.take(pending), self.strings.take(candidates[pending])
            )
            pending = pending[~is_match.to_numpy(zero_copy_only=False)]
            candidates[pending] += 1
            pending = pending[candidates[pending] < bucket_ends[pending]]
        return starts[candidates < bucket_ends], candidates[candidates < bucket_ends]

    def _stops(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the word indices where a pattern may end, using a vectorised multi-cursor scan."""
        cursors = np.arange(self.length - 1, len(word_hashes), _CURSOR_WORDS)
        limits = np.minimum(cursors + _CURSOR_WORDS, len(word_hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            slots = _block_hashes(word_hashes, cursors, self.length) % np.uint64(
                len(self.shifts)
            )
            shift = self.shifts[slots]
            candidate_ends.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)


def _block_hashes(
    word_hashes: np.ndarray, block_ends: np.ndarray, length: int
) -> np.ndarray:
    """Hash the blocks ending at ``block_ends`` (inclusive), for patterns of the given length."""
    return reduce(
        combine,
        (
            word_hashes[block_ends - offset]
            for offset in range(min(_BLOCK_WORDS, length))
        ),
    )


def _bucket_keys(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    suffix_hash = _block_hashes(word_hashes, starts + length - 1, length)
    prefix_hash = _block_hashes(
        word_hashes, starts + min(_BLOCK_WORDS, length) - 1, length
    )
    return suffix_hash & ~_LOW_32_MASK | prefix_hash & _LOW_32_MASK


def _build_shift_table(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each block hash to the minimum distance from such a block to the end of its pattern."""
    max_shift = length - min(_BLOCK_WORDS, length) + 1
    shifts = np.full(32 * len(starts) + 1, max_shift, np.min_scalar_type(max_shift))
    for distance in reversed(range(max_shift)):
        block_hashes = _block_hashes(
            word_hashes, starts + length - 1 - distance, length
        )
        shifts[block_hashes % np.uint64(len(shifts))] = distance
    return shifts
