"""Join operator results back to the input rows, regardless of the input's column names."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from tallyfit.functions.columns import column

ROW_KEY = ("id_hash", "text_hash")

OutputBuilder = Callable[[Column], dict[str, Column]]


@dataclass(frozen=True)
class DocumentFields:
    """The names of the document id and text columns."""

    id_name: str = "doc_id"
    text_name: str = "text"

    @property
    def id(self) -> Column:
        """The id column."""
        return column(self.id_name)

    @property
    def text(self) -> Column:
        """The text column."""
        return column(self.text_name).cast("string")

    @property
    def key(self) -> list[Column]:
        """The :data:`ROW_KEY` columns: non-null hashes that identify a row by its id and text."""
        return [
            xxhash64(col).alias(name)
            for name, col in zip(ROW_KEY, (self.id, self.text))
        ]


DEFAULT_FIELDS = DocumentFields()


def unique_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_found"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def annotate(
    docs: DataFrame, result: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Evaluate ``result`` once per row and add the columns ``build_outputs`` derives from it."""
    result_col = unique_column_prefix(docs)
    return (
        docs.withColumn(result_col, result)
        .withColumns(build_outputs(F.col(result_col)))
        .drop(result_col)
    )


def join_findings(
    docs: DataFrame, results: DataFrame, fields: DocumentFields, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results``, which has one row per :data:`ROW_KEY`, as a single struct column.

    Returns the joined DataFrame and the name of the struct column. Results grow with the corpus,
    so they are never broadcast.
    """
    result_col = unique_column_prefix(docs)
    struct_df = results.select(struct("*").alias(result_col)).hint("merge")
    join_keys = {result_col + key: value for key, value in zip(ROW_KEY, fields.key)}
    join_condition = [
        F.col(result_col + key) == F.col(result_col)[key] for key in ROW_KEY
    ]
    return (
        docs.withColumns(join_keys)
        .join(struct_df, join_condition, how)
        .drop(*join_keys),
        result_col,
    )


def attach(
    docs: DataFrame,
    results: DataFrame,
    fields: DocumentFields,
    build_outputs: OutputBuilder,
) -> DataFrame:
    """Add the columns ``build_outputs`` derives from each row's result, which may be null."""
    joined_df, result_col = join_findings(docs, results, fields)
    return joined_df.withColumns(build_outputs(F.col(result_col))).drop(result_col)


def split_for_broadcast(
    df: DataFrame, row_hash: Column, row_size: Column, max_size: int
) -> tuple[Column, int]:
    """Hash-partition rows so that each partition is small enough to broadcast.

    Returns the partition id expression and the number of partitions. Sizes are measured rather
    than estimated, so no partition exceeds ``max_size`` by more than its largest row.
    """
    n_partitions = 1
    while True:
        partition_id = pmod(row_hash, lit(n_partitions))
        sizes = df.groupBy(partition_id).agg(
            (F.sum(row_size) - F.max(row_size)).alias("size")
        )
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_size:
            return partition_id, n_partitions
        n_partitions = math.ceil(1.2 * n_partitions * largest_size / max_size)
