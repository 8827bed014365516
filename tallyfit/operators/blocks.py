"""Aggregation over blocks of rows as NumPy matrices, for wide and iterative models.

Each task aggregates its own blocks and emits one partial result, whose size depends on the feature
count rather than the row count. Large numbers of partial results are merged by tree aggregation.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

from tallyfit.functions.columns import Features, array_sql
from tallyfit.storage import arrow_batch_size

# Maximum number of partial results merged by a single process.
FAN_IN = 64
# Above this total size, partial results are merged on the executors first, a few per task.
MAX_COLLECT_BYTES = 2**19
_LARGE_FAN_IN = 16
# Approximate size of the cached blocks that a Python worker holds in memory at a time.
BATCH_BYTES = 2**22
# Number of rows per chunk when a task expands rows into more columns.
EXPAND_CHUNK_ROWS = 256
# Each cached block is split across these columns. Spark caches batches of 4 MB or more, with one
# array per column. A single array of that size would use up to twice the heap Spark accounts for.
_CHUNK_COLUMNS = [f"piece{i}" for i in range(32)]

SummariseFn = Callable[[np.ndarray], Any]
MergeFn = Callable[[Any, Any], Any]
TransformFn = Callable[[np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with null entries as NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def split_by(table: pa.Table, key: str) -> dict[Any, pa.Table]:
    """Split a table by the distinct values of a low-cardinality column."""
    values = pc.unique(table[key]).to_pylist()
    return {value: table.filter(pc.equal(table[key], value)) for value in values}


def in_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Buffer a task's record batches into tables of approximately ``rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_expanded_chunks(
    block: np.ndarray, expand: TransformFn | None
) -> Iterator[np.ndarray]:
    """Apply ``expand`` to a block in chunks of rows, or yield the whole block if it is ``None``."""
    if expand is None:
        return iter([block])
    return map(
        expand, np.split(block, range(EXPAND_CHUNK_ROWS, len(block), EXPAND_CHUNK_ROWS))
    )


def map_matrix(
    features: Features, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Build an ``array<double>`` column by applying ``function`` to blocks of feature rows.

    ``function`` must return one output row per input row.
    """
    return map_vectors(expr(array_sql(features)), function)


def map_vectors(vector: Column, function: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Like :func:`map_matrix`, but for a single column of equal-length arrays."""

    def apply(vectors: pa.Array) -> pa.Array:
        return to_vectors(function(to_matrix(vectors)))

    return arrow_udf(apply, "array<double>")(vector)


def merge_keyed(left: dict, right: dict) -> dict:
    """Merge two dictionaries, summing the values of matching keys."""
    return left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }


def add_each(left: tuple, right: tuple) -> tuple:
    """Add two tuples element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def aggregate_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Any],
    merge: MergeFn = operator.add,
    num_partitions: int | None = None,
    result_bytes: int = 0,
) -> Any:
    """Merge ``summarise(batch)`` over all Arrow batches in one pass; return ``None`` if empty.

    Pass ``num_partitions`` to avoid looking it up on every pass. For large results, pass a size
    estimate as ``result_bytes`` so that the driver collects one merged result, not one per task.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_to_batch(map(summarise, batches), merge)

    partials_df = df.mapInArrow(summarise_partition, "partial binary")
    num_partitions = num_partitions or partials_df.rdd.getNumPartitions()
    while num_partitions > FAN_IN or (
        num_partitions > 1 and num_partitions * result_bytes > MAX_COLLECT_BYTES
    ):
        num_partitions = math.ceil(num_partitions / _LARGE_FAN_IN)
        partials_df = (
            partials_df.withColumn("source", spark_partition_id())
            .repartitionById(num_partitions, "source")
            .sortWithinPartitions("source")
            .mapInArrow(partial(_merge_partials, merge), "partial binary")
        )
    parts = [cloudpickle.loads(row.partial) for row in partials_df.collect()]
    return reduce(merge, parts) if parts else None


def aggregate_rows(
    df: DataFrame,
    layout: Sequence[str],
    summarise: SummariseFn,
    merge: MergeFn = operator.add,
) -> Any:
    """Run :func:`aggregate_batches` on matrices with one column per SQL expression in ``layout``.

    All values must be finite.
    """
    return aggregate_batches(
        _assemble_vectors(df, layout), lambda batch: summarise(_block(batch)), merge
    )


class CachedBlocks:
    """Feature rows cached as packed matrices, so that repeated passes avoid conversion overhead."""

    def __init__(self, packed_df: DataFrame, transforms: Sequence[TransformFn] = ()):
        self._packed = packed_df
        self._changes = transforms
        self._tasks = packed_df.rdd.getNumPartitions()

    def mapped(self, transform: TransformFn) -> CachedBlocks:
        """Return a view of the same cache that applies ``transform`` to each block on read."""
        return CachedBlocks(self._packed, (*self._changes, transform))

    def aggregate(
        self,
        summarise: SummariseFn,
        merge: MergeFn = operator.add,
        result_bytes: int = 0,
    ) -> Any:
        """Merge ``summarise(block)`` over all blocks in one pass; return ``None`` if empty."""
        packed_df = self._packed
        transforms = self._changes

        def summarise_packed(batch: pa.RecordBatch) -> Any:
            return reduce(merge, map(summarise, _unpacked(batch, transforms)))

        with arrow_batch_size(packed_df.sparkSession, BATCH_BYTES):
            return aggregate_batches(
                packed_df, summarise_packed, merge, self._tasks, result_bytes
            )

    @contextmanager
    def as_table(self, columns: Sequence[str]) -> Iterator[DataFrame]:
        """Expose the rows as a DataFrame of double ``columns``, for grouping in Spark."""
        transforms = self._changes
        schema = ", ".join(f"{name} double" for name in columns)

        def unpack_to_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block for batch in batches for block in _unpacked(batch, transforms)
            )
            return (pa.record_batch(list(block.T.copy()), columns) for block in blocks)

        with arrow_batch_size(self._packed.sparkSession, BATCH_BYTES):
            yield self._packed.mapInArrow(unpack_to_columns, schema)


@contextmanager
def cached_blocks(
    df: DataFrame, layout: Sequence[str] | Column
) -> Iterator[CachedBlocks]:
    """Cache ``df`` as :class:`CachedBlocks` during a fit. Spark recomputes any lost blocks.

    ``layout`` is either one SQL expression per block column or a column of equal-length arrays.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = np.array_split(_block(batch).ravel(), len(_CHUNK_COLUMNS))
            values = [len(batch), *(chunk.tobytes() for chunk in chunks)]
            yield pa.record_batch(
                [[value] for value in values], ["rows", *_CHUNK_COLUMNS]
            )

    schema = ", ".join(["rows bigint", *(f"{name} binary" for name in _CHUNK_COLUMNS)])
    packed_df = _assemble_vectors(df, layout).mapInArrow(pack, schema)
    try:
        yield CachedBlocks(packed_df.persist())
    finally:
        packed_df.unpersist()


def _unpacked(
    batch: pa.RecordBatch, transforms: Sequence[TransformFn]
) -> Iterator[np.ndarray]:
    blocks = (
        np.frombuffer(b"".join(chunk.as_buffer() for chunk in chunks)).reshape(
            num_rows.as_py(), -1
        )
        for num_rows, *chunks in zip(*batch.columns, strict=True)
    )
    for transform in transforms:
        blocks = map(transform, blocks)
    return blocks


def _merge_to_batch(parts: Iterable[Any], merge: MergeFn) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial results into one pickled record; yield nothing if there are none."""
    acc = None
    for part in parts:
        acc = part if acc is None else merge(acc, part)
    if acc is not None:
        yield pa.record_batch({"partial": [cloudpickle.dumps(acc)]})


def _merge_partials(
    merge: MergeFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    payloads = (payload for batch in batches for payload in batch["partial"])
    return _merge_to_batch(
        (cloudpickle.loads(payload.as_py()) for payload in payloads), merge
    )


def _assemble_vectors(df: DataFrame, layout: Sequence[str] | Column) -> DataFrame:
    if isinstance(layout, Column):
        return df.select(layout.cast("array<double>").alias("vector"))
    return df.selectExpr(
        f"array({', '.join(f'double({sql})' for sql in layout)}) AS vector"
    )


def _block(batch: pa.RecordBatch) -> np.ndarray:
    if len(pc.unique(batch["vector"].value_lengths())) > 1:
        raise ValueError("all arrays must have the same length")
    block = to_matrix(batch["vector"])
    if not np.isfinite(block).all():
        raise ValueError("features must be finite; fill or drop missing values first")
    return block
