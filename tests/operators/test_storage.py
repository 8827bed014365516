"""Tests for the lifecycle and cleanup of intermediate tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyfit import storage
from tallyfit.session import run_concurrently
from tallyfit.storage import Workspace, store, temporary_tables


def stored_file(spark, write=store) -> Path:
    return Path.from_uri(write(spark.range(0, 3, 1, 1)).inputFiles()[0])


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    with temporary_tables(spark), ThreadPoolExecutor() as executor:
        with temporary_tables(spark):
            inner_file = stored_file(spark)
        [outer_file] = run_concurrently(spark, lambda: stored_file(spark))
        unscoped_file = executor.submit(stored_file, spark).result()
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()


def test_failure_cleans_up_tables_without_affecting_later_writes(spark):
    with pytest.raises(KeyError), temporary_tables(spark), Workspace(
        spark
    ) as workspace:
        files = stored_file(spark), stored_file(spark, workspace.store)
        raise KeyError
    assert not any(file.exists() for file in files)
    assert stored_file(spark).parents[1].name == "tables"


def test_overlapping_overrides_restore_session_conf(spark):
    conf_key = storage._SHUFFLE_CLEANUP_CONF
    first, second = (storage._override_conf(spark, conf_key, "true") for _ in range(2))
    for override in (first, second):
        override.__enter__()
    for override in (first, second):
        override.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "false"
