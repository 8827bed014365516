"""Helpers for escaping column names and building SQL fragments.

Column names may contain dots, spaces or backticks, and category levels learned from data are
arbitrary, so anything interpolated into SQL goes through :func:`quoted` or :func:`literal`.

Model inputs are *features*: a mapping from feature name to SQL expression. Features need not be
columns, so ``city_NYC`` and ``city_nyc`` can coexist although Spark names are case-insensitive.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

ColumnLike = Column | str
Features = Mapping[str, str] | Sequence[str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | None) -> str:
    """Format a Python value as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Integral):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def column(source: ColumnLike) -> Column:
    """Return the column with this exact name, or ``source`` itself if it is already a Column."""
    return expr(quoted(source)) if isinstance(source, str) else source


def normalize_features(features: Features) -> dict[str, str]:
    """Return features as a name-to-SQL mapping, treating a plain list as column names."""
    if isinstance(features, Mapping):
        return dict(features)
    return {name: quoted(name) for name in features}


def array_sql(features: Features) -> str:
    """Return SQL that assembles the features into one ``array<double>``."""
    return (
        "array("
        + ", ".join(f"double({sql})" for sql in normalize_features(features).values())
        + ")"
    )


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL for a sum, nested as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})"


def is_finite_sql(sql: str) -> str:
    """Return a SQL predicate that is true if the value is neither NaN nor infinite."""
    return f"abs(double({sql})) < double('inf')"


def finite_sql(sql: str) -> str:
    """Return SQL that casts to double and replaces NaN and infinities with null."""
    return f"IF({is_finite_sql(sql)}, double({sql}), NULL)"


def finite(source: ColumnLike) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    if isinstance(source, str):
        return expr(finite_sql(quoted(source)))
    value = source.cast("double")
    return when(F.abs(value) < math.inf, value)


def all_finite(*names: str) -> Column:
    """Return a predicate that is true where all the given columns are finite."""
    return expr(" AND ".join(is_finite_sql(quoted(name)) for name in names))


def nullify_non_finite(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinities with null."""
    return df.withColumns({name: finite(name) for name in names})


def element_at_sql(values: Iterable[str | int | float | None], index_sql: str) -> str:
    """Return SQL that looks up one of the constant ``values`` by zero-based index."""
    return f"array({', '.join(map(literal, values))})[{index_sql}]"


def cells(df: DataFrame, features: Features, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot features to ``(column_no, value)`` rows so that one aggregation covers them all.

    Grouping by index is several times faster than by name; see :func:`with_feature_name`.
    """
    values_sql = ", ".join(normalize_features(features).values())
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (column_no, value)"
    )


def unpivot_numeric(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with :func:`cells`, keeping only finite values."""
    numeric_features = {name: f"double({quoted(name)})" for name in names}
    return cells(df, numeric_features, keep).filter(all_finite("value"))


def with_feature_name(
    df: DataFrame, features: Features, name: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the name of the feature at that index."""
    name_sql = f"{element_at_sql(features, 'column_no')} AS {quoted(name)}"
    return df.selectExpr(
        *(name_sql if c == "column_no" else quoted(c) for c in df.columns)
    )


def unpivot_features(
    df: DataFrame, features: Features, name: str, value: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with :func:`cells`, putting feature names in column ``name`` and values in ``value``."""
    long_df = cells(df, features, keep).withColumnRenamed("value", value)
    return with_feature_name(long_df, features, name)
