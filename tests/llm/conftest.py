"""Fixtures for the text jobs: the smallest dataset by default, extended with edge-case rows."""

import os
from pathlib import Path

import duckdb
import pytest

EXTRA_ROWS = {
    "documents": "(9000000, NULL, NULL, NULL, NULL), (9000001, '', 'en', 'src0', 0), "
    "(9000002, '12 + 34', NULL, 'src0', 7)",
    "pages": "(9000000, NULL, NULL), (9000001, 'no scheme', ''), "
    "(9000002, 'HTTP://Example.ORG', NULL)",
    "benchmark": "(9000000, NULL), (9000001, '...')",
    "labels": "(9000000, NULL, NULL), (9999999, 1, 0)",
    "embeddings": "(9000000, NULL, NULL), (9000001, [1, NULL], 0), (9000002, ['NaN'::FLOAT], 0), "
    "(9000003, repeat([0.25::FLOAT], 64), 0), (9000004, repeat([0.251::FLOAT], 64), 0)",
}


@pytest.fixture(scope="session")
def corpus_dir(request, tmp_path_factory) -> str:
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / (
        request.config.getoption("--tables") or "sf0.001"
    )
    output_dir = tmp_path_factory.mktemp("corpus")
    for table_name, rows in EXTRA_ROWS.items():
        union_query = (
            f"FROM '{source_dir}/{table_name}.parquet' UNION ALL VALUES {rows}"
        )
        duckdb.sql(f"COPY ({union_query}) TO '{output_dir}/{table_name}.parquet'")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a DuckDB connection with a view over each table in `corpus_dir`."""
    connection = duckdb.connect()
    for table_name in EXTRA_ROWS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{corpus_dir}/{table_name}.parquet'"
        )
    return connection
