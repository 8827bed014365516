"""Tests comparing repeated passage removal with a brute-force count of all word windows."""

from collections import Counter
from hashlib import sha256

import pytest

from tallyfit.llm import jobs, substrings
from tallyfit.llm.substrings import remove_repeated_passages
from tests.llm.cases import (
    EDGE_CASE_ROWS,
    collect_sorted,
    sort_rows,
    prose,
    split,
    table,
)

SHARED_PASSAGE = prose(1, 35)
ROWS = [
    *((n, f"{prose(100 + n, n)}\n{SHARED_PASSAGE}  {prose(n, 9)}") for n in range(30)),
    (30, " ".join(split(SHARED_PASSAGE)[:34])),
    (31, f"{prose(2, 50)} between {prose(2, 50)}"),
    (32, "again " * 35),
    (33, "anew " * 36),
    (34, SHARED_PASSAGE.upper()),
    (35, " ".join(split(prose(3, 40))[:20])),
    (36, " ".join(split(prose(3, 40))[15:])),
    (37, prose(3, 40)),
    *((doc_id, prose(doc_id, 400, vocabulary=2)) for doc_id in range(40, 44)),
    *EDGE_CASE_ROWS,
]


def reference_substring_dedup(rows, window_size: int) -> list[tuple]:
    tokenized = [split(text) for _, text in rows]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, len(words), len(removed), kept_words))
    return sort_rows(results)


@pytest.mark.parametrize(("size", "first_level"), [(35, 8), (9, 3), (1, 8), (150, 70)])
def test_matches_brute_force_reference(spark, monkeypatch, size, first_level):
    monkeypatch.setattr(substrings, "SLAB_BYTES", 2_000)
    deduped_df = remove_repeated_passages(table(spark, ROWS), size, first_level)
    actual = collect_sorted(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows(
        (*counts, split(text)) for *counts, text in actual
    ) == reference_substring_dedup(ROWS, size)
    assert (900, 0, 0, None) in actual


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Ä\tb  x y z\nc\n"), (2, "x y z")]
    actual = collect_sorted(
        remove_repeated_passages(table(spark, rows), 3), "text", "removed_spans"
    )
    assert actual == [
        (" Ä\tb  c\n", [{"start": 2, "end": 5}]),
        ("", [{"start": 0, "end": 3}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_repeated_passages_job(spark, corpus_dir, corpus):
    reference = reference_substring_dedup(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), 35
    )
    expected = [
        (*counts, sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in reference
    ]
    assert (
        sort_rows(map(tuple, jobs.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )
