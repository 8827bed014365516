"""SparkSession setup and execution helpers shared by all operators."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column operation dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse many query plans; evicting their generated code would force the JVM to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Size limits for non-distributed state. Exceeding one raises an error; results are never truncated.
# Override them in the session config, e.g. ``spark.tallyfit.maxLevels``.
DEFAULT_LIMITS = {
    "maxLevels": 2_000,
    "maxCoefficients": 1_000_000,
    "maxClasses": 200,
    "maxStrata": 100,
    "maxReportRows": 10_000,
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("tallyfit")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session in a single process may leave the setting unset; it then gets a temporary
    folder that goes when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = f"file://{tempfile.mkdtemp(prefix='tallyfit-')}"
        sc.setCheckpointDir(temp_dir)
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.deleteOnExit(path)
    return sc.getCheckpointDir()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def compute_num_tasks(
    spark: SparkSession, total_size: float, max_size_per_task: float
) -> int:
    """Return a task count high enough to cap the work per task and use all cores."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_size_per_task)
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_scalar(df: DataFrame, aggregate_sql: str) -> Any:
    """Evaluate one aggregate expression over the whole DataFrame and return its value."""
    return df.selectExpr(aggregate_sql).collect()[0][0]


def spread(
    df: DataFrame,
    reuse: bool = False,
    rows_per_task: int = 4_000,
    most_rows: float = math.inf,
) -> DataFrame:
    """Repartition an input with few partitions to parallelize expensive per-row work.

    With ``reuse``, the repartitioned data is checkpointed for multiple passes. An input that
    already has enough partitions is returned unchanged, unless they average more than
    ``most_rows`` rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    num_rows = df.count() if num_partitions < parallelism or most_rows < math.inf else 0
    target_partitions = max(
        min(parallelism, num_rows // rows_per_task), math.ceil(num_rows / most_rows)
    )
    if target_partitions <= num_partitions:
        return df
    return (
        checkpoint_df(df.repartition(target_partitions))
        if reuse
        else df.repartition(target_partitions)
    )


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to :data:`DEFAULT_LIMITS`."""
    return int(spark.conf.get(f"spark.tallyfit.{name}", str(DEFAULT_LIMITS[name])))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, converting NaN and infinities to null.

    Each row is either a sequence in schema order or a mapping keyed by column name.
    """
    struct, records = StructType.fromDDL(schema), []
    for row in rows:
        row_dict = (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct.names, row, strict=True))
        )
        records.append(
            {name: non_finite_to_none(row_dict[name]) for name in struct.names}
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def non_finite_to_none(value: Any) -> Any:
    """Return ``None`` for a NaN or infinite float, and any other value unchanged."""
    return None if isinstance(value, float) and not math.isfinite(value) else value


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
