"""Versioned job outputs that are replaced atomically on each rerun.

Every run writes to a new numbered directory under its location and creates a completion marker
last. Readers use the latest complete run, so they never see a partially written model, an
interrupted run has no effect, and nothing is ever deleted. Paths are resolved through Hadoop, so
any file system that Spark can read is supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfit.functions.columns import Features, normalize_features, quoted
from tallyfit.operators.joins import Lookup
from tallyfit.session import (
    collect_bounded,
    non_finite_to_none,
    resolve_hadoop_path,
    limit,
    get_shared_dir,
)
from tallyfit.sources.delimited import read_csv, write_csv

logger = logging.getLogger("tallyfit")

_COMPLETE = "_COMPLETE"
_RUN_NAME = re.compile(r"run-(\d{9})-[0-9a-f]+")


class Run:
    """Read access to the output files of a single run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table from this run."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{name}")

    def read_lookup(self, name: str) -> Lookup:
        """Read a lookup table from this run, along with its saved join keys and size."""
        metadata = self.read_json(name)
        return Lookup(
            self.read_table(name, metadata["schema"]),
            metadata["on"],
            metadata["size_in_bytes"],
        )

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read CSV files from this run with an explicit schema."""
        return read_csv(self.spark, f"{self.path}/{name}", schema)

    def read_json(self, name: str) -> Any:
        """Read a small JSON document from this run."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}.json")
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


class OpenRun(Run):
    """A run that is still being written. Created by :func:`publish`."""

    def __init__(self, spark: SparkSession, path: str, pool: ThreadPoolExecutor):
        super().__init__(spark, path)
        self._pool = pool
        self._exports: list[Future[None]] = []

    def write_table(self, name: str, df: DataFrame, **options: str | int) -> DataFrame:
        """Write ``df`` as Parquet with the given writer options and return the written table."""
        df.write.options(**options).parquet(f"{self.path}/{name}")
        return self.read_table(name, df.schema)

    def write_lookup(self, name: str, lookup: Lookup) -> None:
        """Write a lookup table along with its join keys and measured size."""
        schema = self.write_table(name, lookup.table).schema.toDDL()
        size = lookup.size_in_bytes
        self.write_json(
            name, {"schema": schema, "on": lookup.on, "size_in_bytes": size}
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return the written rows."""
        write_csv(df, f"{self.path}/{name}")
        return self.read_csv(name, df.schema)

    def export(self, name: str, df: DataFrame, columns: Features | None = None) -> None:
        """Export CSV for external tools in the background. :meth:`complete` waits for it."""
        export_df = df if columns is None else _expand_feature_columns(df, columns)
        write = inheritable_thread_target(self.spark)(write_csv)
        self._exports.append(self._pool.submit(write, export_df, f"{self.path}/{name}"))

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document."""
        write_json(self.spark, f"{self.path}/{name}.json", document)

    def report(self, name: str, content: Any) -> None:
        """Log a small DataFrame or document and save it as JSON."""
        if isinstance(content, DataFrame):
            rows = collect_bounded(
                content, limit(self.spark, "maxReportRows"), f"rows in {name}"
            )
            content = [row.asDict() for row in rows]
        logger.info("%s: %s", name, _to_json_safe(content))
        self.write_json(name, content)

    def complete(self) -> None:
        """Wait for pending exports, then make the run visible to readers."""
        for future in self._exports:
            future.result()
        _create_file(self.spark, f"{self.path}/{_COMPLETE}", b"")
        logger.info("wrote %s", self.path)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small document to a new JSON file."""
    _create_file(
        spark,
        location,
        json.dumps(_to_json_safe(document), indent=2, ensure_ascii=False).encode(),
    )


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for use as a default output location."""
    return f"{get_shared_dir(spark)}/outputs/{uuid.uuid4().hex}"


@contextmanager
def publish(spark: SparkSession, location: str | None = None) -> Iterator[OpenRun]:
    """Open a new run that supersedes earlier runs at ``location`` if the block succeeds."""
    location = location or new_scratch_location(spark)
    run_number = max((number for number, _ in _runs(spark, location)), default=0) + 1
    with ThreadPoolExecutor(4) as pool:
        run = OpenRun(
            spark, f"{location}/run-{run_number:09d}-{uuid.uuid4().hex[:8]}", pool
        )
        yield run
        run.complete()


def get_latest_run(spark: SparkSession, location: str) -> Run:
    """Return the latest complete run at ``location``."""
    for _, name in sorted(_runs(spark, location), reverse=True):
        fs, marker_path = resolve_hadoop_path(spark, f"{location}/{name}/{_COMPLETE}")
        if fs.exists(marker_path):
            return Run(spark, f"{location}/{name}")
    raise FileNotFoundError(f"no complete run under {location}")


def _runs(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    matches = (
        _RUN_NAME.fullmatch(status.getPath().getName())
        for status in fs.listStatus(path)
    )
    return [(int(match[1]), match[0]) for match in matches if match]


def _create_file(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def _expand_feature_columns(df: DataFrame, features: Features) -> DataFrame:
    """Select one column per feature.

    Spark column names are case-insensitive, so colliding names are suffixed with underscores.
    """
    used_names: set[str] = set()
    select_exprs = []
    for name, sql in normalize_features(features).items():
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        select_exprs.append(f"{sql} AS {quoted(name)}")
    return df.selectExpr(*select_exprs)


def _to_json_safe(value: Any) -> Any:
    """Recursively convert a value so that it can be serialized as strict JSON."""
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_safe(item) for item in value]
    return non_finite_to_none(value)
