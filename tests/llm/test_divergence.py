"""Test the source audit against a dense reference computation over every source and term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyfit.llm import divergence
from tallyfit.llm.divergence import SourceAudit
from tallyfit.session import create_small_df
from tests.llm.cases import ASCII_LOWERCASE_TABLE, EDGE_CASE_ROWS, table

SCHEMA = "doc_id bigint, text string, lang string, source string"
# The last two terms sort in the opposite order in UTF-16 compared with UTF-8.
TERMS = [*(a + b for a in "abcdefgH" for b in "klmÉé"), "￮", "😀"]


def make_synthetic_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        source = rng.choice(["big"] * 9 + [None, "", "Ü", *"abcdef"])
        weights = [1 + (i * len(source or "")) % 7 for i in range(len(TERMS))]
        text = "1_".join(rng.choices(TERMS, weights, k=rng.randrange(12)))
        rows.append((doc_id, text, rng.choice(["en", "en", "de", None]), source))
    return [
        *rows,
        *(
            (400, " ".join(TERMS[20:]), "en", source)
            for source in ("tied", "twin") * 20
        ),
        (401, "12 + 34", "en", "wordless"),
        (402, "rare", "xx", "one"),
        (403, None, "xx", "two"),
        *((*row, "odd", "rows") for row in EDGE_CASE_ROWS),
    ]


def reference_audit(rows, min_docs: int, top_k: int) -> tuple[list[tuple], list[tuple]]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            "[a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    def rank_descending(values: dict[str, int]) -> list[tuple]:
        sorted_keys = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(sorted_keys, 1)]

    distances, distinctive_terms = [], []
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs
        ]
        q = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        p = {
            source: smoothed_distribution(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p_source in p.items():
            others = p.keys() - {source}
            l1_distances = {
                other: sum(abs(p_source[t] - p[other][t]) for t in vocabulary)
                for other in others
            }
            excess = {
                t: p_source[t] - q[t]
                for t in vocabulary
                if sources[source][t] and p_source[t] > q[t]
            }
            distances += [
                (lang, source, *entry) for entry in rank_descending(l1_distances)
            ]
            distinctive_terms += [
                (lang, source, *entry) for entry in rank_descending(excess)[:top_k]
            ]
    return sorted(distances), sorted(distinctive_terms)


def collect_reports(audit: SourceAudit, top_k: int) -> tuple[list[tuple], ...]:
    reports = (audit.distances(), audit.telling_terms(top_k))
    return tuple(sorted(map(tuple, report.collect())) for report in reports)


@pytest.mark.parametrize("large", [False, True])
def test_matches_dense_reference(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("large_plans")
        monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
        monkeypatch.setattr(divergence, "SLAB_BYTES", 500)
    rows = make_synthetic_rows()
    top_k = 6 if large else 50
    docs_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS uses", "3 AS rank"
    )
    assert collect_reports(
        SourceAudit.of(docs_df, min_docs=2), top_k
    ) == reference_audit(rows, 2, top_k)


def test_breaks_ties_at_top_k_cutoff_by_utf8_order(spark):
    rows = [(1, " ".join(TERMS[-6:] * 3), "en", "a"), (2, "other " * 50, "en", "b")]
    terms_df = SourceAudit.of(table(spark, rows, SCHEMA), min_docs=1).telling_terms(5)
    ranked = terms_df.filter("source = 'a'").orderBy("rank").collect()
    assert [row.term for row in ranked] == ["hl", "hm", "hÉ", "hé", "￮"]


def test_distances_are_exact_for_counts_above_ten_billion(spark):
    x, y = 7 * 10**12, 2 * 10**12
    source_totals = [("en", "a", x, x + y, 2, 2), ("en", "b", y, x + y, 2, 2)]
    term_counts = [("en", "x", "a", x, x, 1), ("en", "y", "b", y, y, 1)]
    totals_schema = "total bigint, lang_total bigint, n_sources bigint, n_terms bigint"
    counts_schema = "uses bigint, lang_uses bigint, n_sources bigint"
    audit = SourceAudit(
        create_small_df(
            spark, source_totals, f"lang string, source string, {totals_schema}"
        ),
        create_small_df(
            spark,
            term_counts,
            f"lang string, term string, source string, {counts_schema}",
        ),
        smoothing=5,
    )
    assert {row.distance for row in audit.distances().collect()} == {2 * (10**9 - 1)}


def test_empty_input_returns_empty_reports(spark):
    assert collect_reports(SourceAudit.of(table(spark, [], SCHEMA)), 50) == ([], [])
