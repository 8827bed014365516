"""Test the text jobs that can be expressed in SQL against their reference queries."""

import pytest

from tallyfit.definitions import load_query
from tallyfit.llm import jobs
from tests.brute_force import assert_same_rows

REFERENCE_QUERIES = {
    jobs.benchmark_overlap: "benchmark_hits",
    jobs.repeated_lines: "first_seen_lines",
    jobs.repeated_passages: "unrepeated_words",
    jobs.source_divergence: "source_gaps",
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(job, spark, corpus_dir, corpus):
    expected = (
        corpus.sql(load_query(REFERENCE_QUERIES[job])).to_arrow_table().to_pandas()
    )
    assert_same_rows(job(spark, corpus_dir).toArrow().to_pandas(), expected)
