"""A splittable reader for delimited files with multiline quoted fields.

Whether a line break ends a record depends on all preceding quotes, which a task starting mid-file
has not seen. However, a split has only two possible start states: outside quotes (0) or inside
quotes (1). Each task therefore scans its lines speculatively under both. A prefix scan over the
per-split summaries then determines each split's actual start state and its line and record offsets.

The two scans usually converge at the first closing quote, after which the task merges the lines of
each record locally. Only records before that point, and those that span a batch boundary, need a
shuffle to be reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    regexp_replace,
)

from tallyfit.functions.text import escape_regex
from tallyfit.operators.joins import Lookup
from tallyfit.session import checkpoint_df
from tallyfit.storage import store

_SPLIT_KEY = ("file_path", "split")
# `place` is the 1-based line number within the split. For each start state, `begun_*` counts the
# records started so far in the split, and `quotes_*` is a bitmask of whether a quote is open before
# the line (1), after it (2) or both.
_SCAN_COLUMNS = ("place", "begun_0", "quotes_0", "begun_1", "quotes_1")
_SPLIT_START_SCHEMA = (
    "way bigint, lines_before bigint, records_before bigint, unclosed bigint"
)


def read_records(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Return ``(file_path, record_no, line_no, line)`` per record, with its full text in ``line``.

    Records end at LF or CRLF and are numbered from 0 within each file; blank lines are skipped.
    ``line_no`` is the 1-based line on which a record starts. A quote opens a quoted field only at
    the start of the field, so stray quotes are harmless. An unterminated quote does not escape line
    breaks: the lines after it are returned individually, with the malformed record's ``record_no``.
    """
    sep = escape_regex(separator)
    quoted_prefix = '"(?:[^"]++|"")*+'
    open_quote_pattern = (
        rf'\A(?:(?:(?:{quoted_prefix}"|[^"{sep}])[^{sep}]*+)?+{sep})*+{quoted_prefix}\z'
    )
    split_columns = (
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
    )
    lines = spark.read.text(path, lineSep="\n")
    flagged = lines.select(*split_columns, decode_line(encoding).alias("line")).select(
        "*",
        col("line").rlike(open_quote_pattern).alias("opens"),
        concat(lit('"'), "line").rlike(open_quote_pattern).alias("stays_open"),
    )
    key_schema = "file_path string, split bigint"
    scan_schema = ", ".join(f"{name} bigint" for name in (*_SCAN_COLUMNS, "breaks"))
    scanned = store(
        flagged.mapInArrow(
            _scan_both_quote_states, f"{key_schema}, line string, {scan_schema}"
        )
    )
    last_lines = scanned.groupBy(*_SPLIT_KEY).agg(
        *(max_by(c, "place").alias(c) for c in _SCAN_COLUMNS)
    )
    split_starts = checkpoint_df(
        last_lines.groupBy("file_path").applyInArrow(
            _resolve_split_starts, f"{key_schema}, {_SPLIT_START_SCHEMA}"
        )
    )
    numbered = Lookup(split_starts, _SPLIT_KEY).attach(scanned, ["place"])
    numbered = numbered.selectExpr(
        "file_path",
        "records_before + IF(way = 0, begun_0, begun_1) - 1 AS record_no",
        "lines_before + place - breaks AS line_no",
        "line",
        "IF(way = 0, quotes_0, quotes_1) = 0 OR record_no = unclosed AS is_whole",
    )
    record_text = expr(
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    fragments = numbered.filter("NOT is_whole").groupBy("file_path", "record_no")
    records = (
        numbered.filter("is_whole")
        .drop("is_whole")
        .union(fragments.agg(F.min("line_no"), record_text))
    )
    return records.withColumn("line", regexp_replace("line", r"\r\z", "")).filter(
        "line != ''"
    )


def decode_line(encoding: str) -> Column:
    """Decode the ``value`` column of Spark's text reader using the given encoding."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value")
    return decode(col("value").cast("binary"), encoding)


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    split_key, carry = None, {}
    for batch in batches:
        key_changes = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY)
        )
        for start, end in pairwise([0, *(np.flatnonzero(key_changes) + 1), len(batch)]):
            lines = batch[start:end]
            if split_key != (split_key := lines.select(_SPLIT_KEY)[:1].to_pylist()):
                carry = dict(zip(_SCAN_COLUMNS, (0, 0, 0, 0, 2), strict=True))
            scan = {"place": carry["place"] + np.arange(1, len(lines) + 1)}
            for start_state in "01":
                is_record_start, scan[f"quotes_{start_state}"] = _scan_quote_states(
                    lines, carry[f"quotes_{start_state}"] >= 2
                )
                scan[f"begun_{start_state}"] = carry[
                    f"begun_{start_state}"
                ] + np.cumsum(is_record_start)
            carry = {name: values[-1] for name, values in scan.items()}
            yield _merge_unambiguous_records(lines, scan)


def _merge_unambiguous_records(
    lines: pa.RecordBatch, scan: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Merge each record that starts and ends within ``lines`` under both start states into one row.

    A merged row has the ``place`` of its last line, and ``breaks`` counts its embedded line breaks.
    All other lines remain separate rows.
    """
    quote_flags = scan["quotes_0"] | scan["quotes_1"]
    is_start = quote_flags % 2 == 0
    is_end = quote_flags < 2
    is_unambiguous = (
        np.logical_or.accumulate(is_start)
        & np.logical_or.accumulate(is_end[::-1])[::-1]
    )
    offsets = np.append(np.flatnonzero(is_start | ~is_unambiguous), len(lines))
    last_indices = offsets[1:] - 1
    columns = {name: lines[name][: len(last_indices)] for name in _SPLIT_KEY}
    columns["line"] = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["line"]),
        pa.scalar("\n", lines["line"].type),
    )
    columns |= {name: scan[name][last_indices] for name in _SCAN_COLUMNS}
    for start_state in "01":
        columns[f"quotes_{start_state}"][is_unambiguous[last_indices]] = 0
    return pa.record_batch(columns | {"breaks": np.diff(offsets) - 1})


def _scan_quote_states(
    lines: pa.RecordBatch, starts_in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the lines that start a record, and each line's quote state bitmask.

    A line either preserves the state, toggles it, or resets it to a fixed value. The state after a
    line is therefore the value of the last reset, XORed with the parity of the toggles since then.
    """
    opens, stays_open = (
        np.append(starts_in_quotes, lines[name]) for name in ("opens", "stays_open")
    )
    last_reset = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    toggle_counts = np.cumsum(opens & ~stays_open)
    state = (opens[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2
    is_blank = np.array(pc.is_in(lines["line"], pa.array(["", "\r"])))
    return (state[:-1] == 0) & ~is_blank, state[:-1] + 2 * state[1:]


def _resolve_split_starts(last_lines: pa.Table) -> pa.Table:
    """Compute the start state and offsets of each split of a file from the splits' last lines."""
    split_starts, start_state, line_offset, record_offset = [], 0, 0, 0
    for last_line in last_lines.sort_by("split").to_pylist():
        split_start = {
            "way": start_state,
            "lines_before": line_offset,
            "records_before": record_offset,
        }
        split_starts.append(
            {name: last_line[name] for name in _SPLIT_KEY} | split_start
        )
        line_offset, record_offset = (
            line_offset + last_line["place"],
            record_offset + last_line[f"begun_{start_state}"],
        )
        start_state = last_line[f"quotes_{start_state}"] // 2
    return pa.Table.from_pylist(
        [row | {"unclosed": record_offset - start_state} for row in split_starts]
    )
