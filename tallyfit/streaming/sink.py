"""An exactly-once ``foreachBatch`` sink on plain Parquet, and a streaming query runner."""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import resolve_hadoop_path, create_small_df
from tallyfit.sources.outputs import Run, write_json

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# In append-only tables, parts that reach this size are not worth compacting further.
_TARGET_PART_BYTES = 2**30


class StreamTable:
    """A table that commits each micro-batch exactly once, even if it is replayed after a failure.

    A batch is committed atomically by publishing a versioned manifest of the live parts. A pointer
    file records a recent version, which avoids listing the manifest directory.

    Without ``merge`` the table is append-only. With it the table is keyed and merge-on-read:
    ``merge`` reduces rows to one per key and must be commutative and associative. The cost of an
    update is thus roughly proportional to its own size rather than the table's. Parts with the same
    number of batches are compacted, which keeps the part count logarithmic. A writer deletes only
    the parts that it both wrote and superseded, after giving readers ``retention_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        retention_seconds: float = 3_600,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._merge = merge
        self._retention_seconds = retention_seconds
        self._written: dict[str, str] = {}
        self._superseded: deque[tuple[float, str]] = deque()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, unless it has already been committed."""
        version, manifest = self._newest()
        if batch_id <= manifest["batch_id"]:
            # A replayed batch must still be evaluated, or the state store would miss its rows.
            df.write.format("noop").mode("append").save()
            return
        parts = manifest["parts"]
        compacted_parts = []
        num_batches = 1
        while parts and parts[-1]["batches"] <= num_batches and not parts[-1]["full"]:
            num_batches += parts[-1]["batches"]
            compacted_parts.append(parts.pop())
        df = (
            df.unionByName(self._read_parts(compacted_parts)) if compacted_parts else df
        )
        parts.append(
            self._write_part(self._merge(df) if self._merge else df, num_batches)
        )
        self._commit(version + 1, {"batch_id": batch_id, "parts": parts})
        self._retire(compacted_parts)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._newest()[1]["parts"]
        df = (
            self._read_parts(parts)
            if parts
            else create_small_df(self._spark, [], self._schema)
        )
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _read_parts(self, parts: list[dict[str, Any]]) -> DataFrame:
        paths = [f"{self._location}/parts/{part['name']}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write_part(self, df: DataFrame, num_batches: int) -> dict[str, Any]:
        name = uuid.uuid4().hex
        part_dir = f"{self._location}/parts/{name}"
        df.write.parquet(part_dir)
        self._written[name] = part_dir
        fs, path = resolve_hadoop_path(self._spark, part_dir)
        is_full = (
            not self._merge
            and fs.getContentSummary(path).getLength() >= _TARGET_PART_BYTES
        )
        return {"name": name, "batches": num_batches, "full": is_full}

    def _newest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest. The pointer may lag, but is never ahead."""
        fs, pointer_dir = self._path("pointer")
        pointer_files = fs.listStatus(pointer_dir) if fs.exists(pointer_dir) else []
        version = max(
            (int(status.getPath().getName()) for status in pointer_files), default=0
        )
        while fs.exists(self._path(f"manifests/{version + 1}.json")[1]):
            version += 1
        if not version:
            return 0, {"batch_id": -1, "parts": []}
        return version, Run(self._spark, self._location).read_json(
            f"manifests/{version}"
        )

    def _commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Publish a manifest by renaming it into place, then advance the pointer.

        The pointer is an empty file named after the version.
        """
        temp_name = f"manifests/draft-{uuid.uuid4().hex}.json"
        write_json(self._spark, f"{self._location}/{temp_name}", manifest)
        fs, manifest_path = self._path(f"manifests/{version}.json")
        if fs.exists(manifest_path) or not fs.rename(
            self._path(temp_name)[1], manifest_path
        ):
            raise RuntimeError(f"another writer has added a batch to {self._location}")
        old_pointer, new_pointer = (
            self._path(f"pointer/{v}")[1] for v in (version - 1, version)
        )
        if not (fs.exists(old_pointer) and fs.rename(old_pointer, new_pointer)):
            fs.createNewFile(new_pointer)

    def _retire(self, parts: list[dict[str, Any]]) -> None:
        now = time.monotonic()
        owned_paths = (self._written.pop(part["name"], None) for part in parts)
        self._superseded.extend(
            (now + self._retention_seconds, path) for path in owned_paths if path
        )
        while self._superseded and self._superseded[0][0] <= now:
            fs, path = resolve_hadoop_path(self._spark, self._superseded.popleft()[1])
            fs.delete(path, True)

    def _path(self, name: str) -> tuple[Any, Any]:
        return resolve_hadoop_path(self._spark, f"{self._location}/{name}")


def run_stream(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``location``.

    The query stops once all available files are processed, unless a trigger ``interval`` is given.
    If the session configures no state store provider, RocksDB is used so that state does not have
    to fit in memory.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    configured_provider = conf.get(_STATE_STORE_PROVIDER_CONF, None)
    conf.set(_STATE_STORE_PROVIDER_CONF, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = writer.start(checkpointLocation=f"{location}/checkpoint")
    finally:
        if configured_provider is None:
            conf.unset(_STATE_STORE_PROVIDER_CONF)
    try:
        query.awaitTermination()
    finally:
        query.stop()
