"""Outlier detection for reporting, removing or clipping extreme values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tallyfit.functions.columns import (
    all_finite,
    literal,
    unpivot_numeric,
    quoted,
    with_feature_name,
)
from tallyfit.functions.numeric import clip
from tallyfit.operators.quantiles import column_quantiles


def zscore_outliers(
    df: DataFrame, key_col: str, columns: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return values over ``threshold`` population standard deviations from their column's mean."""
    unpivoted_df = unpivot_numeric(df, columns, [key_col])
    stats_df = unpivoted_df.groupBy("column_no").agg(
        expr("avg(value) AS mean"),
        expr("IF(min(value) < max(value), stddev_pop(value), NULL) AS deviation"),
    )
    scored_df = unpivoted_df.join(broadcast(stats_df), "column_no").selectExpr(
        quoted(key_col),
        "column_no",
        "value",
        "try_divide(value - mean, deviation) AS z_score",
    )
    return with_feature_name(scored_df.filter(F.abs("z_score") > threshold), columns)


def flag_percentile_outliers(
    df: DataFrame, value_col: str, lower: float, upper: float
) -> DataFrame:
    """Flag each finite value against two exact quantile bounds, and clip it to them.

    The ``verdict`` is ``'low'``, ``'high'``, ``'inside'``, or ``'on_bound'`` if equal to a bound.
    """
    lower_bound, upper_bound = column_quantiles(df, [value_col], [lower, upper]).get(
        value_col, (None, None)
    )
    value_sql = quoted(value_col)
    return (
        df.filter(all_finite(value_col))
        .selectExpr(
            "*",
            f"double({literal(lower_bound)}) AS lower_bound",
            f"double({literal(upper_bound)}) AS upper_bound",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN {value_sql} < lower_bound THEN 'low'
                     WHEN {value_sql} > upper_bound THEN 'high'
                     WHEN {value_sql} IN (lower_bound, upper_bound) THEN 'on_bound'
                     ELSE 'inside' END AS verdict""",
        )
        .withColumn(f"clipped_{value_col}", clip(value_col, lower_bound, upper_bound))
    )
