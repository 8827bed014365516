"""Quantiles of finite values, per group or per column.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. The exact
quantiles here are computed from a range-partitioned ECDF, so no group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx

from tallyfit.functions.columns import (
    all_finite,
    column,
    literal,
    unpivot_numeric,
    quoted,
)
from tallyfit.operators.ranking import ecdf

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def quantile_from_ecdf(value_col: str, probability: float) -> Column:
    """Aggregate :func:`ecdf` rows into the quantile interpolated at position ``p * (n - 1)``.

    Interpolating between two equal values returns exactly that value.
    """
    position_sql = f"{literal(float(probability))} * (n_total - 1)"
    lower_sql = (
        f"min(IF(n_up_to > floor({position_sql}), double({quoted(value_col)}), NULL))"
    )
    upper_sql = (
        f"min(IF(n_up_to > ceil({position_sql}), double({quoted(value_col)}), NULL))"
    )
    return expr(f"{lower_sql} + ({upper_sql} - {lower_sql}) * min({position_sql} % 1)")


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    frequency_col: str | None = None,
    max_distinct: int | None = None,
) -> DataFrame:
    """Return each group's value count ``n`` and an exact quantile for each named probability.

    See :func:`ecdf` for ``frequency_col`` and ``max_distinct``.
    """
    quantile_exprs = [
        quantile_from_ecdf(value_col, p).alias(name)
        for name, p in probabilities.items()
    ]
    grouped = ecdf(df, value_col, group_cols, frequency_col, max_distinct).groupBy(
        *map(column, group_cols)
    )
    return grouped.agg(F.sum("n").alias("n"), *quantile_exprs)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of several columns in one scan, omitting those with no finite values."""
    named_probabilities = {f"q{i}": p for i, p in enumerate(probabilities)}
    rows = quantiles(
        unpivot_numeric(df, columns), "value", named_probabilities, ["column_no"]
    ).collect()
    return {columns[column_idx]: values for column_idx, _, *values in rows}


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    group_cols: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return rows of ``pct``, ``n`` and a value with a rank error of at most about ``n / accuracy``.

    Uses a mergeable sketch per group instead of a sort, so only the sketches are shuffled.
    """
    percentile_expr = percentile_approx(
        column(value_col), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        df.filter(all_finite(value_col))
        .groupBy(*map(column, group_cols))
        .agg(count("*").alias("n"), percentile_expr.alias("found"))
        .withColumn("wanted", lit(list(percentiles)))
        .selectExpr(
            "*", f"inline(arrays_zip(wanted, found)) AS (pct, {quoted(value_col)})"
        )
        .selectExpr(*map(quoted, group_cols), "pct", "n", quoted(value_col))
    )
