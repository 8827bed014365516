"""Materialize intermediate results as temporary Parquet tables in the shared directory.

Like a checkpoint, a temporary table truncates the lineage and survives executor loss. Unlike a
checkpoint, it is compressed and lets later passes prune columns and row groups. It also resets
Spark's size estimates, which iterative joins would otherwise multiply until query planning hangs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import resolve_hadoop_path, get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TABLE_SCOPE_KEY = "tallyfit.tableScope"


def store(df: DataFrame, **options: str | int) -> DataFrame:
    """Materialize ``df`` as a temporary table.

    The table is deleted when the enclosing :func:`temporary_tables` block exits or, if there is
    none, when the application exits.
    """
    return _write_temp_table(df, options)[0]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored within the block on exit, so long sessions do not fill the disk.

    A job's result may depend on these tables, so write or collect it inside the block. Other
    threads are not affected, except those that the block starts through ``run_concurrently``.
    """
    sc = spark.sparkContext
    scope = f"tables-{uuid.uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, f"{get_shared_dir(spark)}/{scope}")
    outer_scope = sc.getLocalProperty(_TABLE_SCOPE_KEY)
    sc.setLocalProperty(_TABLE_SCOPE_KEY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_TABLE_SCOPE_KEY, outer_scope)
        fs.delete(path, True)


def arrow_batch_size(spark: SparkSession, n_bytes: int) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``n_bytes``."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(n_bytes))


class Workspace:
    """Manages the temporary tables of a multi-pass algorithm so they can be deleted promptly.

    Shuffle files are cleaned up as soon as each table is written, so the disk holds only one pass
    at a time. Use as a context manager, and call the module-level :func:`store` for any result that
    must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, **options: str | int) -> DataFrame:
        """Materialize ``df`` as a new table, passing ``options`` to the Parquet writer."""
        with _override_conf(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            table, table_dir = _write_temp_table(df, options)
        self._folders[table] = table_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, which must have been created by this workspace."""
        for table in tables:
            fs, path = resolve_hadoop_path(self._spark, self._folders.pop(table))
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)


def _write_temp_table(
    df: DataFrame, options: dict[str, str | int]
) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    scope = spark.sparkContext.getLocalProperty(_TABLE_SCOPE_KEY)
    table_dir = f"{get_shared_dir(spark)}/{scope or 'tables'}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(table_dir)
    if not scope:
        fs, path = resolve_hadoop_path(spark, table_dir)
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(table_dir), table_dir


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    Only a block that changed the value restores it, so overlapping blocks do not leak the override.
    """
    if (previous := spark.conf.get(name)) == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
