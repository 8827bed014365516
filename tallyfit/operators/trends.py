"""Pairwise correlation and simple linear regression, over the rows where both values are finite."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions.columns import (
    all_finite,
    array_sql,
    column,
    unpivot_numeric,
    quoted,
)
from tallyfit.operators.blocks import aggregate_batches, to_matrix
from tallyfit.operators.scores import ranked
from tallyfit.session import create_small_df


def fit_lines_by_group(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the covariance, correlation and least-squares line of y on x for each group.

    Constant columns are detected by min and max, since a computed variance may not be exactly 0.
    """
    points_df = df.filter(all_finite(x, y)).selectExpr(
        *map(quoted, group_cols),
        f"double({quoted(x)}) AS x",
        f"double({quoted(y)}) AS y",
    )
    stats_df = points_df.groupBy(*map(column, group_cols)).agg(
        expr("count(*) AS n"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("IF(min(x) < max(x), stddev_pop(x), 0) AS sd_x"),
        expr("IF(min(y) < max(y), stddev_pop(y), 0) AS sd_y"),
        expr("IF(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), 0) AS together"),
    )
    return stats_df.selectExpr(
        "*",
        "try_divide(together, sd_x * sd_x) AS slope",
        "try_divide(together, sd_x * sd_y) AS r",
    ).selectExpr(
        *map(quoted, group_cols),
        "n",
        "try_divide(together * n, n - 1) AS covariance",
        "IF(abs(r) > 1, sign(r), r) AS correlation",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "IF(slope IS NULL, NULL, sd_y * sqrt(greatest(1 - nvl(r * r, 0), 0))) AS rmse",
    )


class _PairMoments(NamedTuple):
    """Pairwise moments: entry (i, j) describes column j over the rows where i is also finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_block(cls, block: np.ndarray) -> _PairMoments:
        is_finite = np.isfinite(block)
        masked = np.where(is_finite, block, np.nan)
        weights = is_finite.astype(float)
        # Shift each column by one of its own values to avoid catastrophic cancellation in the sums.
        offset = np.nan_to_num(masked[is_finite.argmax(0), np.arange(block.shape[1])])
        shifted = np.nan_to_num(masked - offset)
        n = weights.T @ weights
        shifted_mean = weights.T @ shifted / np.maximum(n, 1)
        mins = np.array(
            [
                np.fmin.reduce(masked[row_mask], initial=np.inf)
                for row_mask in is_finite.T
            ]
        )
        maxs = np.array(
            [
                np.fmax.reduce(masked[row_mask], initial=-np.inf)
                for row_mask in is_finite.T
            ]
        )
        return cls(
            n,
            np.where(mins == maxs, mins, offset + shifted_mean),
            (weights.T @ shifted**2 - n * shifted_mean**2) * (mins < maxs),
            (shifted.T @ shifted - n * shifted_mean * shifted_mean.T)
            * (mins < maxs)
            * (mins < maxs).T,
        )

    def merge(self, other: _PairMoments) -> _PairMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            np.where(self.n > 0, self.mean + delta * other_weight, other.mean),
            self.squares + other.squares + delta * delta * self.n * other_weight,
            self.products + other.products + delta * delta.T * self.n * other_weight,
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the sample covariance and Pearson's r of every ordered column pair in one pass."""
    moments = aggregate_batches(
        df.selectExpr(f"{array_sql(columns)} AS vector"),
        lambda batch: _PairMoments.of_block(to_matrix(batch["vector"])),
        _PairMoments.merge,
    )
    n, _, squares, products = moments or np.zeros((4, len(columns), len(columns)))
    with np.errstate(all="ignore"):
        covariance = np.where(n > 1, products / (n - 1), np.nan)
        correlation = np.clip(products / np.sqrt(squares * squares.T), -1, 1)
    np.fill_diagonal(correlation, np.sign(correlation.diagonal()))
    return create_small_df(
        df.sparkSession,
        [
            (a, b, int(n[i, j]), covariance[i, j], correlation[i, j])
            for (i, a), (j, b) in product(enumerate(columns), repeat=2)
        ],
        "column_a string, column_b string, n bigint, covariance double, correlation double",
    )


def fit_trend_lines(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Regress the target on each feature, and rank the fits by absolute and signed correlation."""
    fits_df = fit_lines_by_group(
        unpivot_numeric(df, features, [target]), "value", target, ["column_no"]
    )
    results_df = fits_df.select("column_no", "n", "correlation", "slope", "intercept")
    fits = dict.fromkeys(features, (0, None, None, None, None))
    for feature_idx, n, r, slope, intercept in results_df.collect():
        fits[features[feature_idx]] = (n, r, slope, intercept, r and r**2)
    correlations = {name: fit[1] for name, fit in fits.items()}
    signed_ranking = ranked(correlations)
    abs_ranking = ranked({name: r and abs(r) for name, r in correlations.items()})
    return create_small_df(
        df.sparkSession,
        [
            (name, *fits[name], i + 1, signed_ranking.index(name) + 1)
            for i, name in enumerate(abs_ranking)
        ],
        "feature string, n bigint, correlation double, slope double, intercept double, r2 double,"
        " place int, signed_place int",
    )
