"""Single-pass counts, means and centred cross-products of feature rows with no missing values.

These are sufficient statistics for scaling, least squares, feature elimination, cross-validation,
variance inflation factors and PCA, so any number of such fits costs a single scan. Partial results
are merged as in Chan, Golub and LeVeque (1983), which is numerically stable for nearly constant
columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.functions.columns import Features, normalize_features
from tallyfit.operators.blocks import aggregate_rows, merge_keyed


@dataclass(frozen=True, eq=False)
class Moments:
    """The moments of ``n`` rows. ``scatter`` holds the sums of centred cross-products."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, names: Sequence[str]) -> Moments:
        """Return the moments of an empty dataset."""
        n_features = len(names)
        inf = np.full(n_features, np.inf)
        return cls(
            tuple(names),
            0,
            np.zeros(n_features),
            np.zeros((n_features, n_features)),
            inf,
            -inf,
        )

    @classmethod
    def of_block(cls, names: Sequence[str], block: np.ndarray) -> Moments:
        """Compute a matrix's moments. Constant columns get an exact mean and exactly zero variance."""
        if not len(block):
            return cls.empty(names)
        col_min, col_max = block.min(0), block.max(0)
        mean = np.clip(block.mean(0), col_min, col_max)
        centred = block - mean
        return cls(
            tuple(names), len(block), mean, centred.T @ centred, col_min, col_max
        )

    def __add__(self, other: Moments) -> Moments:
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.names,
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def without(self, subset: Moments) -> Moments:
        """Return the moments of the rows left after removing a small subset.

        ``low`` and ``high`` are not recomputed, so they are only bounds on the remaining values.
        """
        n = self.n - subset.n
        if not n:
            return Moments.empty(self.names)
        delta = self.mean - subset.mean
        scatter = (
            self.scatter
            - subset.scatter
            - np.outer(delta, delta) * (self.n * subset.n / n)
        )
        # Subtraction leaves rounding error in columns that are constant in the remaining rows.
        has_variance = np.diag(scatter) > 1e-12 * np.diag(self.scatter)
        mean = self.mean + delta * (subset.n / n)
        return Moments(
            self.names,
            n,
            mean,
            scatter * np.outer(has_variance, has_variance),
            self.low,
            self.high,
        )

    def positions(self, names: Iterable[str]) -> list[int]:
        """Return the column indices of the given features."""
        index_by_name = {name: i for i, name in enumerate(self.names)}
        return [index_by_name[name] for name in names]

    def select(self, names: Sequence[str]) -> Moments:
        """Return the moments of the given features, in the given order."""
        indices = self.positions(names)
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(names),
            self.n,
            self.mean[indices],
            scatter,
            self.low[indices],
            self.high[indices],
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / max(self.n, 1))

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix (uncentred sums of cross-products)."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)

    def correlations(self, target: str) -> dict[str, float]:
        """Return Pearson's r between ``target`` and every other feature, or NaN where undefined."""
        target_idx = self.names.index(target)
        norms = np.sqrt(np.diag(self.scatter))
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.clip(self.scatter[target_idx] / (norms * norms[target_idx]), -1, 1)
        return {
            name: float(r[i]) for i, name in enumerate(self.names) if i != target_idx
        }


def merged(partials: Iterable[Moments]) -> Moments:
    """Merge the moments of one or more disjoint sets of rows."""
    first, *rest = partials
    return sum(rest, first)


def moments(df: DataFrame, features: Features) -> Moments:
    """Compute the moments of all rows. Features must have no missing values."""
    return moments_by(df, features, "0")[0]


def moments_by(df: DataFrame, features: Features, group_sql: str) -> dict[int, Moments]:
    """Compute moments grouped by a low-cardinality integer expression, such as a fold number.

    Looking up a group with no rows returns empty moments.
    """
    names = tuple(normalize_features(features))

    def summarise_block(block: np.ndarray) -> dict[int, Moments]:
        groups, values = block[:, 0], block[:, 1:]
        return {
            int(g): Moments.of_block(names, values[groups == g])
            for g in np.unique(groups)
        }

    group_moments = aggregate_rows(
        df,
        [group_sql, *normalize_features(features).values()],
        summarise_block,
        merge_keyed,
    )
    return defaultdict(lambda: Moments.empty(names), group_moments or {})
