"""Test Wu-Manber search against a brute-force n-gram search."""

import re
from hashlib import sha256

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.decontamination import (
    MAX_CHUNK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.cases import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_ROWS,
    collect_sorted,
    sort_rows,
    prose,
    table,
)

BENCHMARK_ITEMS = [
    (1, prose(1, 30)),
    (10, prose(1, 14)),
    (2, "Short, ITEM!"),
    (2, "Short, ITEM!"),
    (3, "Wörd777"),
    *((item_id, f"a b c one {item_id} two three x y z") for item_id in range(20, 26)),
    (4, prose(4, 60, vocabulary=2)),
    (None, "an item without any id"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    *(
        (n, f"{prose(n, 3 * n)} -- {prose(1, n).upper()}. {prose(n, 5)}")
        for n in range(2, 90)
    ),
    (100, "this one ends short"),
    (101, "item first, then a short\nitem"),
    (102, "a b c one 23 two three x y z; a b c one 99 two three x y z"),
    (103, prose(5, 3_000, vocabulary=2)),
    (104, "An item without any id"),
    *EDGE_CASE_ROWS,
]


def tokenize_words(text) -> tuple:
    return tuple(
        re.findall(
            r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def reference_overlaps(rows, items, ngram_size: int = 10) -> list[tuple]:
    patterns = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            patterns.setdefault(words[start : start + ngram_size], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, patterns)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in patterns:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= patterns[words[start : start + length]]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return sort_rows(results)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("part_bytes", [MAX_CHUNK_BYTES, 500])
def test_matches_brute_force_search(spark, part_bytes):
    result_df = find_contamination(
        table(spark, ROWS), benchmark(spark), part_bytes=part_bytes
    )
    actual = collect_sorted(
        result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    )
    assert actual == reference_overlaps(ROWS, BENCHMARK_ITEMS)


def test_drops_contaminated_documents(spark):
    actual = collect_sorted(
        drop_contaminated(table(spark, ROWS), benchmark(spark)), "doc_id"
    )
    assert actual == sort_rows(
        (doc_id,)
        for doc_id, *_, contaminated in reference_overlaps(ROWS, BENCHMARK_ITEMS)
        if not contaminated
    )


def test_empty_tables(spark):
    assert find_contamination(table(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(table(spark, ROWS[:1]), benchmark(spark, []))
    assert collect_sorted(result_df, "n_words", "hit_spans", "items") == [(13, [], [])]


def test_job_matches_reference(spark, corpus_dir, corpus):
    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (
            *counts,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, items, contaminated in reference_overlaps(
            rows, corpus.sql("FROM benchmark").fetchall()
        )
    ]
    assert (
        sort_rows(map(tuple, jobs.benchmark_overlap(spark, corpus_dir).collect()))
        == expected
    )
