"""Test line deduplication against a sequential reference implementation."""

import random
import re

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.lines import remove_repeated_lines
from tests.llm.cases import EDGE_CASE_ROWS, collect_sorted, sort_rows, table

LINES = ["a", "b", " b\r", "c", "", "\t", "é"]
ROWS = [
    *((n, "\n".join(random.Random(n).choices(LINES, k=n % 17))) for n in range(80)),
    *((n, f"top {n}\nmenu\nsearch\nlog in\nbottom {n}") for n in range(100, 160)),
    (None, "menu\nsearch\nlog in"),
    (999, "\n".join(f"{n % 5_000}" for n in range(30_000))),
    *EDGE_CASE_ROWS,
]


def reference_line_dedup(rows, window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.split("\n") if text else []
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed = set()
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            deduped_text if removed else text,
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("size", [3, 1])
def test_keeps_only_first_occurrences(spark, size):
    deduped_df = remove_repeated_lines(table(spark, ROWS), size)
    assert collect_sorted(
        deduped_df, "doc_id", "n_lines", "n_removed", "text"
    ) == reference_line_dedup(ROWS, size)


def test_overlapping_windows_merge_into_one_span(spark):
    docs_df = table(spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny")])
    actual = collect_sorted(remove_repeated_lines(docs_df), "doc_id", "removed_spans")
    assert actual == [(1, []), (2, [{"start": 1, "end": 6}])]


def test_avoids_python_udfs_and_broadcasts_and_handles_empty_input(spark, capsys):
    remove_repeated_lines(table(spark, ROWS[:3])).explain()
    assert not re.search("Python|Arrow|Pandas|Broadcast", capsys.readouterr().out)
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_job_matches_reference(spark, corpus_dir, corpus):
    expected = reference_line_dedup(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), 3
    )
    assert (
        sort_rows(map(tuple, jobs.repeated_lines(spark, corpus_dir).collect()))
        == expected
    )
