"""Shared fixtures. Job tests run on a dirty copy of the smallest dataset, or on ``--tables``."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from tallyfit.definitions import load_query
from tallyfit.operators import joins, ranking, tiling
from tallyfit.session import build_session
from tests.awkward import write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="run the job tests on this folder under TEST_DATA_DIR"
    )
    parser.addoption(
        "--large-plans", action="store_true", help="plan as if all tables were huge"
    )


def force_large_table_plans(patch: pytest.MonkeyPatch) -> None:
    """Force sliced ranking, salted joins and cell-based neighbour search, even on small inputs."""
    patch.setattr(ranking, "WINDOW_ROWS", 0)
    patch.setattr(joins, "BROADCAST_BYTES", 0)
    patch.setattr(joins, "ROWS_PER_TASK", 50)
    patch.setitem(vars(tiling.DEFAULT_LIMITS), "broadcast_queries", 0)
    patch.setitem(vars(tiling.DEFAULT_LIMITS), "cell_donors", 64)


@pytest.fixture(scope="session", autouse=True)
def size_limits(request):
    with pytest.MonkeyPatch.context() as patch:
        if request.config.getoption("--large-plans"):
            force_large_table_plans(patch)
        yield


@pytest.fixture
def large_plans(monkeypatch):
    force_large_table_plans(monkeypatch)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Vancouver",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span tasks, as they do at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    root = Path(os.environ["TEST_DATA_DIR"])
    if dataset_name := request.config.getoption("--tables"):
        return str(root / dataset_name)
    dirty_dir = tmp_path_factory.mktemp("awkward")
    write_dirty_copy(root / "sf0.001", dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query against the test tables."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return lambda query: connection.sql(query).to_arrow_table().to_pandas()


@pytest.fixture(scope="session")
def defined(sql):
    """Return a cached function that runs one of the library's reference SQL queries by name."""
    return cache(lambda name: sql(load_query(name)))


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Return a function that runs a job and caches its result, per job and options, across tests."""

    @cache
    def run_job(job, **options) -> pd.DataFrame:
        return job(spark, data_dir, **options).toArrow().to_pandas()

    return run_job
