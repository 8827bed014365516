"""Skew-tolerant joins that choose a join strategy from measured table sizes.

Spark's planner relies on size estimates from compressed files, which can be too low by orders of
magnitude once rows have been exploded or widened.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, first, xxhash64

from tallyfit.functions.columns import column, quoted
from tallyfit.session import checkpoint_df, collect_scalar

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000
MAX_HOT_KEYS = 100_000


class Lookup:
    """A stored or checkpointed lookup table with unique keys, for many-to-one left joins.

    Small tables are broadcast. Otherwise both sides are shuffled, and each hot key is salted in
    proportion to its row count to spread it across tasks.
    """

    def __init__(
        self, lookup_df: DataFrame, on: Sequence[str], size_in_bytes: int | None = None
    ):
        self.table = lookup_df
        self.on = list(on)
        if size_in_bytes is not None:
            self.size_in_bytes = size_in_bytes

    @cached_property
    def size_in_bytes(self) -> int:
        """The table's estimated in-memory size, computed once unless given to the constructor."""
        row_bytes_sql = " + ".join(
            _estimate_bytes_sql(quoted(name), dtype)
            for name, dtype in self.table.dtypes
        )
        return collect_scalar(self.table, f"sum({row_bytes_sql})") or 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_in_bytes <= BROADCAST_BYTES

    def attach(self, df: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Left join the lookup table to ``df``; unmatched rows get nulls.

        Hot keys are salted with a hash of the ``salt_by`` columns, or of all columns by default.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.on, "left")
        key_hash = xxhash64(
            *(column(name).cast(df.schema[name].dataType) for name in self.on)
        )
        fact_df = df.withColumn("_key", key_hash)
        lookup_df = self.table.withColumn("_key", key_hash)
        hot_keys_df = broadcast(_find_hot_keys(fact_df))
        row_hash_sql = f"xxhash64({', '.join(map(quoted, salt_by or df.columns))})"
        salted_df = fact_df.join(hot_keys_df, "_key", "left").selectExpr(
            *map(quoted, df.columns), f"pmod({row_hash_sql}, nvl(_salts, 1)) AS _salt"
        )
        replicated_df = lookup_df.join(hot_keys_df, "_key", "left").selectExpr(
            *map(quoted, self.table.columns),
            "explode(sequence(0, nvl(_salts, 1) - 1)) AS _salt",
        )
        return shuffle_join(salted_df, replicated_df, [*self.on, "_salt"], "left").drop(
            "_salt"
        )


def lookup_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Checkpoint ``lookup_df`` and left join it to ``df`` using :class:`Lookup`."""
    return Lookup(checkpoint_df(lookup_df), on).attach(df)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input and have few rows per key."""
    return left.join(right.hint("merge"), list(on), how)


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, raising ``ValueError`` unless each key occurs exactly once per side."""

    def aggregate_by_key(df: DataFrame, count_column: str) -> DataFrame:
        first_values = (
            first(column(name)).alias(name) for name in df.columns if name != key
        )
        return df.groupBy(column(key)).agg(
            count("*").alias(count_column), *first_values
        )

    joined_df = checkpoint_df(
        shuffle_join(
            aggregate_by_key(left, "_left"),
            aggregate_by_key(right, "_right"),
            [key],
            "full",
        )
    )
    n_invalid_keys = joined_df.filter(
        "_left IS DISTINCT FROM 1 OR _right IS DISTINCT FROM 1"
    ).count()
    if n_invalid_keys:
        raise ValueError(
            f"{n_invalid_keys} values of {key} do not occur exactly once in both tables"
        )
    return joined_df.drop("_left", "_right")


def _find_hot_keys(fact_df: DataFrame) -> DataFrame:
    """Return the hash and salt count of each key with too many rows for one task.

    The threshold scales with the input, so fewer than ``MAX_HOT_KEYS`` keys are returned.
    """
    counts_df = checkpoint_df(fact_df.groupBy("_key").count())
    threshold = max(
        ROWS_PER_TASK, (collect_scalar(counts_df, "sum(count)") or 0) // MAX_HOT_KEYS
    )
    return counts_df.filter(f"count > {threshold}").selectExpr(
        "_key", f"ceil(count / {threshold}) AS _salts"
    )


def _estimate_bytes_sql(name: str, kind: str) -> str:
    if kind in ("string", "binary"):
        return f"16L + nvl(octet_length({name}), 0)"
    if kind in ("array<double>", "array<bigint>"):
        return f"24L + 8 * nvl(array_size({name}), 0)"
    return f"24L + nvl(octet_length(to_json({name})), 0)" if "<" in kind else "8L"
