"""Tests comparing repeated byte string removal with a brute-force count of all byte windows."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import pytest
from pyspark.sql import functions as F

from tallyfit.llm import jobs, suffix_dedup
from tallyfit.llm.suffix_dedup import SuffixIndex, remove_repeated_strings
from tallyfit.storage import Workspace
from tests.llm.cases import EDGE_CASE_ROWS, collect_sorted, sort_rows, prose, table


def random_string(seed: int, length: int, alphabet: str = "abcdefghijklmnop") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


ROWS = [
    # Shared substrings of every length near the window size, each with different surrounding text.
    *(
        (
            n,
            f"{random_string(n, n % 170)}<{random_string(-n, n)}>{random_string(n + 1, 60)}",
        )
        for n in range(190, 260)
    ),
    *(
        (1_000 + n, f"{random_string(n + 500, 90)}({random_string(-n, n)})")
        for n in range(190, 260)
    ),
    # One passage shared by many documents, with matches extending past it by varying lengths.
    *(
        (
            2_000 + n,
            random_string(n, 30, "ab") + prose(1, 50) + random_string(n, 30, "cd"),
        )
        for n in range(60)
    ),
    (1, f"{prose(2, 50)} between {prose(2, 50)}"),
    (2, "y" * 200),
    (3, "z" * 201),
    (4, "period\0" * 40),
    (5, random_string(9_000, 300)[:150]),
    (6, random_string(9_000, 300)[150:]),
    (7, random_string(9_000, 300)),
    *EDGE_CASE_ROWS,
]


def reference_suffix_dedup(rows, window_size: int) -> list[tuple]:
    """Return each row's ID, byte count, removed byte count, removed span count and kept bytes."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        keep_mask, span_end = [], 0
        for i in range(len(data)):
            span_end = (
                i + window_size if counts[data[i : i + window_size]] > 1 else span_end
            )
            keep_mask.append(i >= span_end)
        num_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results.append(
            (
                doc_id,
                len(data),
                keep_mask.count(False),
                num_spans,
                bytes(compress(data, keep_mask)),
            )
        )
    return sort_rows(results)


def collect_results(deduped_df) -> list[tuple]:
    with_span_counts = deduped_df.withColumn("runs", F.size("removed_spans"))
    return collect_sorted(
        with_span_counts, "doc_id", "n_bytes", "n_removed", "runs", "kept"
    )


@pytest.mark.parametrize(("size", "batches"), [(200, 5), (9, 2), (1, 1)])
def test_matches_brute_force_reference(spark, size, batches):
    docs = table(spark, ROWS).selectExpr(
        "*", "0 AS kept", "0 AS start", "'x' AS n_bytes"
    )
    assert collect_results(
        remove_repeated_strings(docs, size, batches)
    ) == reference_suffix_dedup(ROWS, size)


def test_small_shards_and_skewed_suffixes_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_ENTRIES", 40)
    monkeypatch.setattr(suffix_dedup, "TASK_CONTEXTS", 20)
    rows = ROWS[: -len(EDGE_CASE_ROWS)]
    deduped_df = remove_repeated_strings(table(spark, rows), 200, batches=3)
    assert collect_results(deduped_df) == reference_suffix_dedup(rows, 200)


def test_index_merges_equal_levels_and_matches_earlier_batches(spark):
    rows = [(doc_id, prose(doc_id % 6, 4_000)) for doc_id in range(7)]
    with Workspace(spark) as workspace:
        index, level_counts = SuffixIndex(workspace), []
        for row in rows:
            index.add(table(spark, [row]))
            level_counts.append(len(index.levels))
        matches = index.repeated_spans(table(spark, rows)).collect()
    assert level_counts == [1, 1, 2, 1, 2, 2, 3]
    assert [row.spans for row in matches] == [[(0, len(rows[0][1]))]] * 2


def test_drops_partial_utf8_characters_from_text(spark):
    rows = [(1, "Äsharedé!"), (2, "ĄsharedÖ?"), (3, None), (4, "")]
    deduped_df = remove_repeated_strings(table(spark, rows), 8, batches=1)
    assert collect_sorted(deduped_df, "doc_id", "text", "kept") == [
        (1, "!", b"\xc3\xa9!"),
        (2, "?", b"\xc4\x96?"),
        (3, None, b""),
        (4, "", b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(table(spark, []), batches=2).collect() == []


def test_repeated_strings_job(spark, corpus_dir, corpus):
    reference = reference_suffix_dedup(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), 200
    )
    expected = sort_rows(
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in reference
    )
    assert (
        sort_rows(map(tuple, jobs.repeated_strings(spark, corpus_dir).collect()))
        == expected
    )
