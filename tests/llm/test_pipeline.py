"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyfit.llm.jobs import DOMAIN_WEIGHTS
from tallyfit.llm.tables import DOCUMENTS, LABELS
from tallyfit.session import create_small_df
from tallyfit.sources.tables import to_ddl_schema
from tests.llm.cases import EDGE_CASE_ROWS, DUPLICATE_ROW, prose, split, table

SCHEMA = to_ddl_schema(DOCUMENTS.columns)
CONFLICTING_COLUMN_EXPRS = [
    f"'x' AS {name}" for name in ("n_removed", "n_words", "rate", "copies", "domain")
]
BOILERPLATE_MENU = "home\nsearch\nlog in\n"


def test_each_stage_removes_expected_documents(spark, corpus_dir, corpus):
    [(benchmark_text,)] = corpus.sql(
        "SELECT text FROM benchmark WHERE item_id = 0"
    ).fetchall()
    texts = [
        *((doc_id, prose(doc_id, 80)) for doc_id in range(1_000, 1_020)),
        (2_000, BOILERPLATE_MENU + prose(1, 80)),
        (2_001, BOILERPLATE_MENU + prose(2, 80)),
        (2_002, BOILERPLATE_MENU),
        (2_003, prose(1_000, 80).upper()),
        (2_004, f"{prose(4, 80)} {benchmark_text}"),
        (2_005, "12 + 34"),
        (2_006, "xqzj kkwv zzzq qqxj vvbn mmwq"),
        *EDGE_CASE_ROWS,
    ]
    unlabelled_ids = (1_001, 2_001, 2_006)
    rows = [
        (n, text, None if n in unlabelled_ids else "en", None, None)
        for n, text in texts
    ]
    removed_by_stage = {
        "language_id": [2_005, 2_006, 900, 901, 902, None],
        "line_dedup": [2_002],
        "simhash_near_dedup": [2_003, 905],
        "benchmark_decontamination": [2_004],
    }
    expected_ids = [doc_id for doc_id, _ in texts]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stage(spark, table(spark, rows, SCHEMA), corpus_dir)
        assert filtered_df.dtypes == list(DOCUMENTS.columns.items())
        rows = filtered_df.collect()
        for doc_id in removed_by_stage[name]:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            expected_ids, key=str
        ), name
    assert (2_001, prose(2, 80), "en", None, len(prose(2, 80))) in rows
    mixed_rows = mix_stage(spark, table(spark, rows, SCHEMA), corpus_dir).collect()
    # No labelled documents remain, so domain posteriors and sampling rates are uniform.
    [rate] = {round(row.rate, 9) for row in mixed_rows}
    copies = Counter(row[:5] for row in mixed_rows)
    assert set(copies) <= set(rows) and all(abs(copies[row] - rate) < 1 for row in rows)


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("line_dedup", []),
        (
            "simhash_near_dedup",
            [EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], DUPLICATE_ROW, (None, None)],
        ),
        ("benchmark_decontamination", []),
    ],
)
def test_downstream_filters_handle_unfiltered_edge_cases(spark, corpus_dir, name, gone):
    docs = table(spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA)
    stage = dict(corpus_pipeline.STAGES)[name]
    filtered_df = stage(
        spark, docs.selectExpr("*", *CONFLICTING_COLUMN_EXPRS), corpus_dir
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(gone)


def test_mixing_matches_weights_with_rare_domains_and_edge_cases(spark, tmp_path):
    categories = ["prose"] * 1_960 + ["noise"] * 20 + ["toxic"] * 20
    labels = [
        (n, int(category != "noise"), int(category == "toxic"))
        for n, category in enumerate(categories)
    ]
    create_small_df(spark, labels, to_ddl_schema(LABELS.columns)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    word_counts = {"prose": 400, "noise": 10, "toxic": 10}
    texts = [
        (n, prose(n, word_counts[category], 9).replace("w", category))
        for n, category in enumerate(categories)
    ]
    # Exclude the longest edge-case row: a single copy has more tokens than an entire domain.
    edge_cases = [
        (n and 5_000 + n, text)
        for n, text in EDGE_CASE_ROWS
        if len(split(text)) < 1_000
    ]
    docs = table(
        spark, [(*row, None, None, None) for row in texts + edge_cases], SCHEMA
    )
    mixed_df = corpus_pipeline.mix(
        spark, docs.selectExpr("*", *CONFLICTING_COLUMN_EXPRS), str(tmp_path)
    )
    token_counts = Counter()
    for text, domain, copies in mixed_df.groupBy("text", "domain").count().collect():
        assert split(text)
        token_counts[domain] += copies * len(split(text))
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.005)


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], SCHEMA), corpus_dir).collect() == []


def test_pipeline_end_to_end(spark, corpus_dir, corpus):
    result = corpus_pipeline.run(spark, corpus_dir).toArrow().to_pandas()
    first_copies = result[result["copy"] == 0]
    assert first_copies.doc_id.is_unique and first_copies.text.is_unique
    assert len(first_copies) > 0.6 * len(corpus.sql("FROM documents"))
