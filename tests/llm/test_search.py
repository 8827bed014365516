"""Tests comparing pruned top-k search with exhaustive scoring."""

import math
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tallyfit.llm import jobs, search
from tallyfit.llm.search import SearchIndex
from tallyfit.llm.wand import PostingLists
from tests.llm.cases import EDGE_CASE_ROWS, prose, table


def terms(text) -> Counter:
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def reference_top_k(rows, queries, k: int) -> list[tuple]:
    docs = [(doc_id, terms(text)) for doc_id, text in rows]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in docs) / len(docs)
    results = []
    for query_id, text in sorted(set(queries)):
        query_terms, scored = terms(text).keys(), []
        for doc_id, tf in docs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            term_scores = (
                idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                for term in query_terms & tf
            )
            scored.append((-math.fsum(term_scores), doc_id is None, doc_id))
        top_hits = sorted(hit for hit in scored if hit[0])[:k]
        results += [
            (query_id, rank, doc, -score)
            for rank, (score, _, doc) in enumerate(top_hits, 1)
        ]
    return results


def assert_same_hits(actual, expected) -> None:
    actual = sorted(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], 1e-7, 1e-7
    )


@pytest.mark.parametrize("query_terms", [1, 3, 40])
def test_pruning_is_exact_and_skips_postings(query_terms):
    rng = np.random.default_rng(query_terms)
    term_probs = 0.9 / np.arange(1, 61)[:, None]
    impacts = np.ceil(-np.log(term_probs) * rng.integers(2, 9, (60, 9_001)))
    impacts *= rng.random(impacts.shape) < term_probs
    tie_order = rng.permutation(9_001)
    present = impacts > 0
    postings = PostingLists(
        present.sum(1), present.nonzero()[1], impacts[present], tie_order
    )
    total_postings = 0
    for _ in range(30):
        term_ids = rng.choice(
            60, query_terms, replace=False, p=term_probs.ravel() / term_probs.sum()
        )
        scores = impacts[term_ids].sum(0)
        expected_docs = np.lexsort((tie_order, -scores))[:5]
        for min_score in (0, scores[expected_docs[-1]]):
            top_docs, top_scores = postings.top(term_ids, 5, min_score)
            assert (top_docs.tolist(), top_scores.tolist()) == (
                expected_docs.tolist(),
                scores[expected_docs].tolist(),
            )
            total_postings += np.count_nonzero(impacts[term_ids])
    assert postings.postings_read < 0.7 * total_postings


@pytest.mark.parametrize("query_terms", [1, 3])
def test_skips_blocks_without_top_k_candidates(query_terms):
    docs = np.tile(np.arange(100_000), query_terms)
    impacts = np.where(docs < 10, 1_000.0, 1 + docs % 900)
    postings = PostingLists(
        np.full(query_terms, 100_000), docs, impacts, np.arange(100_000)
    )
    assert postings.top(np.arange(query_terms), 10)[0].tolist() == list(range(10))
    assert postings.postings_read < 0.002 * len(docs)


@pytest.mark.parametrize(("shard_words", "block_terms"), [(10**6, 10**6), (700, 150)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_words, block_terms
):
    rows = [
        *((doc_id, f"The {prose(doc_id, doc_id % 90, 300)}") for doc_id in range(400)),
        *((doc_id, prose(0, 30, 300)) for doc_id in range(400, 600)),
        (None, prose(7, 7, 300) + " the"),
        *EDGE_CASE_ROWS,
    ]
    queries = [
        *rows[7:600:97],
        rows[7],
        (901, ""),
        (902, "unknown"),
        (903, "TWICE, wörd5!"),
    ]
    index = SearchIndex.build(table(spark, rows), shard_words)
    hits_df = index.search(
        table(spark, [*queries, (None, None)]), k=5, block_terms=block_terms
    )
    assert_same_hits(hits_df.collect(), reference_top_k(rows, queries, 5))


def test_duplicate_queries_run_once_and_all_return_hits(
    spark, monkeypatch, large_plans
):
    monkeypatch.setattr(
        search, "_query_block", query_block_spy := Mock(wraps=search._query_block)
    )
    rows = [
        (doc_id, prose(doc_id if doc_id % 3 else 0, 40, 300)) for doc_id in range(360)
    ]
    queries = [*rows[::3], rows[1]]
    hits_df = SearchIndex.build(table(spark, rows)).search(table(spark, queries), k=3)
    assert_same_hits(hits_df.collect(), reference_top_k(rows, queries, 3))
    assert [len(call.args[0]) for call in query_block_spy.call_args_list] == [2]


def test_empty_input_returns_no_hits(spark):
    text_df, null_text_df, empty_df = (
        table(spark, rows) for rows in ([(1, "word")], [(1, None)], [])
    )
    for docs, queries in (
        (text_df, empty_df),
        (empty_df, text_df),
        (null_text_df, text_df),
    ):
        assert SearchIndex.build(docs).search(queries).collect() == []


def test_similar_documents_job(spark, corpus_dir, corpus):
    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = reference_top_k(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert_same_hits(jobs.similar_documents(spark, corpus_dir).collect(), expected)


def test_long_queries_read_only_blocks_with_a_top_k_candidate():
    rng = np.random.default_rng(5)
    impacts = (
        rng.integers(900, 1_000, (700, 2_001)) * (rng.random((700, 2_001)) < 0.1) * 1.0
    )
    impacts[:, 77] = 999
    present, tie_order = impacts > 0, np.arange(2_001)
    postings = PostingLists(
        present.sum(1), present.nonzero()[1], impacts[present], tie_order
    )
    scores = impacts.sum(0)
    expected_docs = np.argsort(-scores, kind="stable")[:5]
    top_docs, top_scores = postings.top(np.arange(700), 5, scores[expected_docs[-1]])
    assert (top_docs.tolist(), top_scores.tolist()) == (
        expected_docs.tolist(),
        scores[expected_docs].tolist(),
    )
    assert postings.postings_read < 0.05 * present.sum()
