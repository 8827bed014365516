"""Deduplicate windows of consecutive lines across a corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyfit.llm.expressions import index_range, total_span_length, let, merge_spans
from tallyfit.llm.rows import (
    DEFAULT_FIELDS,
    ROW_KEY,
    DocumentFields,
    annotate,
    join_findings,
)

_WHITESPACE_CHARS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, fields: DocumentFields = DEFAULT_FIELDS
) -> DataFrame:
    """Remove each window of consecutive lines that occurs earlier in the same or another document.

    Lines are split on line feeds and trimmed before comparison. Windows overlap and skip blank
    lines, which are removed only when they fall inside a removed span. Documents are ordered by id,
    with nulls last and ties broken by a hash of the text. Rows with the same id and text count as
    one document and get the same result. Duplicates are detected on the input, not on the text
    that remains after removal.

    All rows are preserved. The text column is replaced, and ``n_lines``, ``n_removed`` and
    ``removed_spans`` (zero-based line numbers, end exclusive) are added. A null or empty text has
    no lines and is left unchanged, as is any text with fewer lines than a window.

    The global aggregation returns only the first occurrence of each window. Partial aggregation
    runs before the shuffle, so even a window found in a third of all documents causes no skew.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    keyed = docs.select(*fields.key, fields.id.alias("id"), fields.text.alias("text"))
    hashes = posexplode(_window_hashes(col("text"), window_lines)).alias(
        "start", "window"
    )
    windows = keyed.select(*ROW_KEY, "id", hashes)
    sort_key = struct(isnull("id"), "id", *ROW_KEY, "start")
    first_occurrences = windows.groupBy("window.high", "window.low").agg(
        F.min(sort_key).alias("place")
    )
    starts_by_doc = (
        first_occurrences.select("place.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("starts"))
    )

    joined, findings_col = join_findings(docs, starts_by_doc, fields)
    first_seen_starts = coalesce(col(findings_col)["starts"], array())
    deduplicated = let(
        _split_lines(fields.text),
        lambda lines: _remove_duplicate_windows(lines, first_seen_starts, window_lines),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            fields.text_name: coalesce(result["text"], fields.text),
            "n_lines": result["n_lines"],
            "n_removed": total_span_length(result["spans"]),
            "removed_spans": result["spans"],
        }

    return annotate(joined, deduplicated, build_output_columns).drop(findings_col)


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _trim_line(line: Column) -> Column:
    """Trim whitespace only when present, as few lines need it and multi-character trim is slow."""
    boundary_bytes = (
        substring(line.cast("binary"), pos, 1).cast("string") for pos in (1, -1)
    )
    needs_trim = arrays_overlap(array(*boundary_bytes), lit(list(_WHITESPACE_CHARS)))
    return when(needs_trim, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _window_hashes(text: Column, window_size: int) -> Column:
    """Return a 128-bit hash for each window of ``window_size`` non-blank lines."""

    def hash_window(window: Column) -> Column:
        return struct(
            xxhash64(window).alias("high"), xxhash64(lit(1), window).alias("low")
        )

    def hash_all_windows(line_hashes: Column) -> Column:
        starts = index_range(size(line_hashes) - window_size + 1)
        return transform(
            starts,
            lambda start: hash_window(F.slice(line_hashes, start + 1, window_size)),
        )

    non_blank_lines = array_remove(transform(_split_lines(text), _trim_line), "")
    return let(
        transform(non_blank_lines, lambda line: xxhash64(line)), hash_all_windows
    )


def _remove_duplicate_windows(
    lines: Column, first_seen_starts: Column, window_size: int
) -> Column:
    """Return the line count, the spans of duplicate windows and the new text (null if unchanged)."""

    def find_duplicate_spans(non_blank_indices: Column) -> Column:
        duplicate_starts = array_except(
            index_range(size(non_blank_indices) - window_size + 1), first_seen_starts
        )
        # Span ends are inclusive here, so windows merge only if they share a line.
        return transform(
            merge_spans(sort_array(duplicate_starts), window_size - 1),
            lambda span: struct(
                get(non_blank_indices, span["start"]).alias("start"),
                (get(non_blank_indices, span["end"]) + 1).alias("end"),
            ),
        )

    def remove_spans(spans: Column) -> Column:
        removed_indices = flatten(
            transform(spans, lambda s: sequence(s["start"], s["end"] - 1))
        )
        kept_indices = sort_array(
            array_except(index_range(size(lines)), removed_indices)
        )
        text = array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")
        return struct(
            size(lines).cast("bigint").alias("n_lines"),
            spans.alias("spans"),
            when(size(spans) > 0, text).alias("text"),
        )

    line_indices = transform(lines, lambda line, i: when(_trim_line(line) != "", i))
    return let(let(array_compact(line_indices), find_duplicate_spans), remove_spans)
