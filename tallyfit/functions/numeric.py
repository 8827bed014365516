"""Row-wise arithmetic, indicator flags, binning and static recoding. Undefined results are null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    expr,
    format_string,
    greatest,
    isnan,
    least,
    lit,
    size,
    try_divide,
    when,
)

from tallyfit.functions.columns import ColumnLike, column, literal, quoted

# Single-argument SQL templates for transforms that can linearize a nonlinear relationship.
CURVE_TRANSFORMS = {
    "sqrt": "IF({x} >= 0, sqrt({x}), NULL)",
    "inv": "try_divide(1D, {x})",
    "neg_inv": "try_divide(-1D, {x})",
    "sqr": "{x} * {x}",
    "log": "ln({x})",
    "neg_log": "-ln({x})",
    "exp": "exp({x})",
    "neg_exp": "exp(-{x})",
}
TRANSFORMS = CURVE_TRANSFORMS | {
    "plain": "{x}",
    "log1p": "log1p({x})",
    "expm1": "expm1({x})",
    "abs": "abs({x})",
    "round_half_even": "bround({x})",
}


def transform_sql(transform: str, name: str) -> str:
    """Return SQL that applies one of :data:`TRANSFORMS` to a column; null outside its domain."""
    return "(" + TRANSFORMS[transform].format(x=f"double({quoted(name)})") + ")"


def flag(condition: Column | str) -> Column:
    """Return 1 where a condition (a Column or SQL string) is true, and 0 where it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def clip(
    value: ColumnLike, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to optional lower and upper bounds. Unlike ``least``, this preserves nulls."""
    value = clipped = column(value)
    if low is not None:
        clipped = greatest(clipped, lit(low))
    if high is not None:
        clipped = least(clipped, lit(high))
    return when(value.isNotNull() & ~isnan(value), clipped)


def safe_ratio(
    numerator: ColumnLike, denominator: ColumnLike, offset: float = 0.0
) -> Column:
    """Return ``numerator / (denominator + offset)``, or null on division by zero."""
    return try_divide(column(numerator), column(denominator) + offset)


def row_mean(*values: ColumnLike) -> Column:
    """Return the row-wise mean of the given columns, ignoring nulls."""
    non_null_values = array_compact(
        array(*(column(value).cast("double") for value in values))
    )
    return try_divide(
        aggregate(non_null_values, lit(0.0), Column.__add__), size(non_null_values)
    )


def recode(name: str, mapping: Mapping[str, str | int | float]) -> Column:
    """Map category levels to coarser levels or ordinal scores. Unmapped levels become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return expr(f"CASE {quoted(name)} {cases} END")


def bin_label(
    name: str,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    include_lowest: bool = False,
) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if out of range."""
    bins = list(pairwise(edges))
    labels = labels or [f"({low},{high}]" for low, high in bins]
    value_sql = quoted(name)
    below_range_case = f"WHEN {value_sql} {'<' if include_lowest else '<='} {literal(edges[0])} THEN NULL"
    cases = " ".join(
        f"WHEN {value_sql} <= {literal(high)} THEN {literal(label)}"
        for (_, high), label in zip(bins, labels, strict=True)
    )
    return expr(f"CASE {below_range_case} {cases} END")


def collapse_tail(value: ColumnLike, cutoff: float, label: str) -> Column:
    """Return the integer part as a category level, or ``label`` for nulls and values <= ``cutoff``."""
    value = column(value)
    integer_part = (value - value % 1).cast("double")
    return when(value > cutoff, format_string("%.0f", integer_part)).otherwise(label)


def squares(*names: str) -> dict[str, str]:
    """Build a ``<name>_squared`` feature for each column."""
    return {f"{name}_squared": f"{quoted(name)} * {quoted(name)}" for name in names}


def products(*pairs: tuple[str, str]) -> dict[str, str]:
    """Build ``<a>_x_<b>`` interaction features. A 0/1 factor acts as a mask on the other column."""
    return {f"{a}_x_{b}": f"{quoted(a)} * {quoted(b)}" for a, b in pairs}
