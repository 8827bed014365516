"""Relational helpers for column selection, schema alignment, sorting and unions.

Use ``select``, ``drop``, ``where``, ``withColumnsRenamed``, ``distinct`` and ``intersect``
directly; these functions cover the cases where Spark's defaults differ from what analysts expect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tallyfit.functions.columns import all_finite, column, quoted
from tallyfit.operators.ranking import with_row_numbers

_TYPE_CATEGORIES = {"number": NumericType, "text": StringType, "boolean": BooleanType}


def get_type_category(data_type: DataType) -> str:
    """Classify a Spark data type as ``'number'``, ``'text'``, ``'boolean'`` or ``'other'``."""
    return next(
        (
            category
            for category, base_type in _TYPE_CATEGORIES.items()
            if isinstance(data_type, base_type)
        ),
        "other",
    )


def get_columns_by_type(df: DataFrame, category: str) -> list[str]:
    """Return the column names in a :func:`get_type_category` category, in schema order."""
    return [
        field.name
        for field in df.schema
        if get_type_category(field.dataType) == category
    ]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, quoting their names to allow special characters."""
    return df.selectExpr(*map(quoted, columns))


def select_by_type(df: DataFrame, category: str) -> DataFrame:
    """Select the columns in a :func:`get_type_category` category."""
    return select_columns(df, get_columns_by_type(df, category))


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    projection = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projection.items())
    )


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the columns from ``first`` to ``last`` inclusive, in schema order."""
    return df.drop(*df.columns[df.columns.index(first) : df.columns.index(last) + 1])


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (default: all columns)."""
    columns = columns or df.columns
    numeric_cols = [
        name for name in get_columns_by_type(df, "number") if name in columns
    ]
    non_null_df = df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    return (
        non_null_df.filter(all_finite(*numeric_cols)) if numeric_cols else non_null_df
    )


def align_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, Any] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns use defaults, unless required."""
    missing_cols = [name for name in required if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the required columns {missing_cols} are absent")
    exprs = {name: lit((defaults or {}).get(name)) for name in schema}
    exprs |= {name: column(name) for name in df.columns}
    return df.select(
        *(
            exprs[name].try_cast(data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def sort_keys(ascending: Mapping[str, bool], reverse: bool = False) -> list[Column]:
    """Build per-column sort keys with nulls last; ``reverse`` flips direction and null ordering."""
    forward_funcs = {True: asc_nulls_last, False: desc_nulls_last}
    reverse_funcs = {True: desc_nulls_first, False: asc_nulls_first}
    sort_funcs = reverse_funcs if reverse else forward_funcs
    return [
        sort_funcs[is_ascending](column(name))
        for name, is_ascending in ascending.items()
    ]


def head(df: DataFrame, ascending: Mapping[str, bool], n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order without a full sort; ``n = 1`` gives the top row."""
    return df.orderBy(*sort_keys(ascending)).limit(n)


def tail(df: DataFrame, ascending: Mapping[str, bool], n: int) -> DataFrame:
    """Return the last ``n`` rows in sort order without a full sort."""
    return (
        df.orderBy(*sort_keys(ascending, reverse=True))
        .limit(n)
        .orderBy(*sort_keys(ascending))
    )


def slice_rows(
    df: DataFrame, ascending: Mapping[str, bool], start: int, stop: int | None = None
) -> DataFrame:
    """Return the rows from zero-based position ``start`` to ``stop`` (exclusive) in sort order."""
    numbered_df = with_row_numbers(df, sort_keys(ascending), name="_place").filter(
        f"_place > {start:d}"
    )
    return (
        numbered_df if stop is None else numbered_df.filter(f"_place <= {stop:d}")
    ).drop("_place")


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, keeping duplicates and adding the table name as ``source_col``."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def set_membership(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct union with a membership flag per table; all true marks the intersection."""
    union_df = union_tables(tables, "_source")
    flags = (bool_or(col("_source") == name).alias(name) for name in tables)
    return union_df.groupBy(*map(column, union_df.columns[1:])).agg(*flags)


def run_sql(
    query: str, tables: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Register tables as temporary views and run ``query``, binding any ``:name`` parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(query, args=parameters)
