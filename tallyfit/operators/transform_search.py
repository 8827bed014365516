"""Search for the feature transform that gives the best linear fit to a label.

A transform is rejected entirely if any row falls outside its domain; such rows are never dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyfit.functions.columns import (
    all_finite,
    cells,
    literal,
    unpivot_numeric,
    quoted,
)
from tallyfit.functions.numeric import CURVE_TRANSFORMS, transform_sql
from tallyfit.operators.linear import compute_errors, fit_ols
from tallyfit.operators.ranking import rank_with_tolerance
from tallyfit.operators.selection import train_test_moments
from tallyfit.operators.splits import Split
from tallyfit.operators.trends import fit_lines_by_group
from tallyfit.session import create_small_df

MAX_ABS_VALUE = 1e100


def _is_usable_sql(sql: str) -> str:
    return f"nvl(abs({sql}) <= {literal(MAX_ABS_VALUE)}, false)"


def search_transforms_per_column(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Regress the label on each transform of each column, and rank the fits by RMSE per column."""
    join_keys = ["measure_no", "column_no"]
    fit_cols = ["slope", "intercept", "rmse"]
    transform_exprs = {name: transform_sql(name, "raw") for name in CURVE_TRANSFORMS}
    unpivoted_df = unpivot_numeric(df.filter(all_finite(label)), columns, [label])
    transformed_df = cells(
        unpivoted_df.toDF("y", "measure_no", "raw"),
        transform_exprs,
        ["measure_no", "y"],
    )
    is_usable = _is_usable_sql("value")
    points_df = transformed_df.selectExpr(
        "*", f"{is_usable} AS usable", f"IF({is_usable}, value, 0) AS x"
    )
    candidates_df = create_small_df(
        df.sparkSession,
        [
            (*col, *transform)
            for col in enumerate(columns)
            for transform in enumerate(transform_exprs)
        ],
        "measure_no int, column_name string, column_no int, transform_name string",
    )
    is_valid = "nvl(bool_and(usable) AND count(slope) > 0, false)"
    fits_df = (
        candidates_df.join(
            broadcast(fit_lines_by_group(points_df, "x", "y", [*join_keys, "usable"])),
            join_keys,
            "left",
        )
        .groupBy("column_name", "transform_name")
        .agg(
            expr("nvl(sum(n), 0) AS n"),
            expr(f"{is_valid} AS is_valid"),
            *(
                expr(f"IF({is_valid}, max({name}), NULL) AS {name}")
                for name in fit_cols
            ),
        )
    )
    return rank_with_tolerance(
        fits_df, ["column_name"], "rmse", "transform_name", tolerance=1e-12
    )


def search_transforms_jointly(
    df: DataFrame, columns: Sequence[str], label: str, split: Split
) -> DataFrame:
    """Apply each transform to all regression features and compare the errors, in a single pass."""
    features = {label: quoted(label)}
    transforms = [*CURVE_TRANSFORMS, "plain"]
    for transform in transforms:
        exprs = {
            f"{transform}({name})": transform_sql(transform, name) for name in columns
        }
        features |= {
            name: f"IF({_is_usable_sql(x)}, {x}, 0)" for name, x in exprs.items()
        }
        features[f"{transform} is usable"] = " AND ".join(
            map(_is_usable_sql, exprs.values())
        )
    train, test = train_test_moments(df, features, split)
    rows = []
    for transform in transforms:
        is_valid = bool((train + test).select([f"{transform} is usable"]).low[0] > 0)
        metrics = [math.nan] * 3
        if is_valid and train.n:
            model = fit_ols(train, [f"{transform}({name})" for name in columns], label)
            metrics = [
                compute_errors(model, train).rmse,
                compute_errors(model, test).rmse,
                compute_errors(model, test).r2,
            ]
        rows.append((transform, is_valid, train.n, test.n, *metrics))
    return create_small_df(
        df.sparkSession,
        rows,
        "transform_name string, is_valid boolean, n_train bigint, n_test bigint, train_rmse double,"
        " test_rmse double, test_r2 double",
    )
