"""Standard, min-max and robust scaling, with statistics that can be saved, reused and inverted.

MLlib's scalers use the sample standard deviation and approximate quartiles, and map a constant
column to 0.5. These use the population standard deviation and exact quartiles, and map a constant
column to 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions.columns import (
    Features,
    normalize_features,
    cells,
    finite_sql,
    literal,
    quoted,
    nullify_non_finite,
)
from tallyfit.operators.moments import Moments
from tallyfit.operators.quantiles import QUARTILES, column_quantiles, quantile_from_ecdf
from tallyfit.operators.ranking import with_running_totals
from tallyfit.operators.relational import derive_columns
from tallyfit.session import run_concurrently

SCALERS = ("minmax", "standard", "robust")


@dataclass(frozen=True)
class Scaler:
    """Scales each numeric feature x to ``(x - centre) / scale``."""

    centre: dict[str, float]
    scale: dict[str, float]

    @classmethod
    def of(
        cls, names: Sequence[str], centres: Iterable[float], scales: Iterable[float]
    ) -> Scaler:
        """Create a scaler from per-feature statistics, replacing a scale of 0 with 1."""
        return cls(
            {name: float(centre) for name, centre in zip(names, centres, strict=True)},
            {
                name: float(scale) or 1.0
                for name, scale in zip(names, scales, strict=True)
            },
        )

    @classmethod
    def standard(cls, moments: Moments) -> Scaler:
        """Create a scaler from the mean and population standard deviation."""
        return cls.of(moments.names, moments.mean, moments.deviation)

    @classmethod
    def minmax(cls, moments: Moments) -> Scaler:
        """Create a scaler that maps the observed range to [0, 1]."""
        if not moments.n:
            return IDENTITY_SCALER
        return cls.of(moments.names, moments.low, moments.high - moments.low)

    @classmethod
    def robust(cls, quartiles: Mapping[str, Sequence[float]]) -> Scaler:
        """Create a scaler from the median and interquartile range."""
        medians = [q2 for _, q2, _ in quartiles.values()]
        return cls.of(
            list(quartiles), medians, [q3 - q1 for q1, _, q3 in quartiles.values()]
        )

    def only(self, names: Sequence[str]) -> Scaler:
        """Return a scaler restricted to the given features."""
        return Scaler.of(names, *self.arrays(names))

    def arrays(self, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and scales of the given features; unknown features get 0 and 1."""
        centres = np.array([self.centre.get(name, 0.0) for name in names])
        return centres, np.array([self.scale.get(name, 1.0) for name in names])

    def scaled(self, features: Features) -> dict[str, str]:
        """Return SQL expressions that scale the features."""
        return {
            name: f"((({sql}) - {self._centre_sql(name)}) / {self._scale_sql(name)})"
            for name, sql in normalize_features(features).items()
        }

    def restored(self, features: Features) -> dict[str, str]:
        """Return SQL expressions that convert scaled features back to their original units."""
        return {
            name: f"(({sql}) * {self._scale_sql(name)} + {self._centre_sql(name)})"
            for name, sql in normalize_features(features).items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values; NaN and infinite values become null."""
        finite_exprs = {name: finite_sql(quoted(name)) for name in self.centre}
        return derive_columns(df, self.scaled(finite_exprs))

    def invert(self, df: DataFrame) -> DataFrame:
        """Apply the inverse transform of :meth:`apply`."""
        return derive_columns(df, self.restored(list(self.centre)))

    def _centre_sql(self, name: str) -> str:
        return literal(self.centre.get(name, 0.0))

    def _scale_sql(self, name: str) -> str:
        return literal(self.scale.get(name, 1.0))


IDENTITY_SCALER = Scaler({}, {})


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a robust scaler on the finite values of each column."""
    return Scaler.robust(column_quantiles(df, columns, list(QUARTILES.values()))).only(
        columns
    )


def fit_robust_scalers_by_fold(
    df: DataFrame, features: Features, fold_sql: str, train_moments: Sequence[Moments]
) -> list[Scaler]:
    """Fit one robust scaler per fold, using that fold's training rows.

    ``train_moments[i]`` holds the moments of the rows outside fold i. Quartiles of two-valued
    features are derived from these moments. The other features are aggregated in a single scan,
    into one row per distinct value with its frequency in each fold's training set.
    """
    features, folds = normalize_features(features), range(len(train_moments))
    fold_quartiles = [
        _two_valued_quartiles(train.select(list(features))) for train in train_moments
    ]
    names_to_scan = [
        name for name in features if not all(name in known for known in fold_quartiles)
    ]
    if names_to_scan:
        fold_df = df.selectExpr("*", f"{fold_sql} AS _fold")
        counts_df = (
            cells(
                fold_df,
                {name: f"double({features[name]})" for name in names_to_scan},
                keep=["_fold"],
            )
            .groupBy("column_no", "value")
            .agg(*(expr(f"count_if(_fold != {i}) AS n{i}") for i in folds))
        )
        # Any two training sets together cover every row, so their sizes bound the row count.
        max_rows = (
            train_moments[0].n + train_moments[1].n if len(train_moments) > 1 else None
        )
        totals_df = with_running_totals(
            counts_df, ["value"], [f"n{i}" for i in folds], ["column_no"], max_rows
        )
        fold_structs = ", ".join(
            f"struct(n{i}_up_to AS n_up_to, n{i}_total AS n_total)" for i in folds
        )
        quartiles_df = (
            totals_df.selectExpr(
                "column_no",
                "value",
                f"posexplode(array({fold_structs})) AS (fold, own)",
            )
            .select("*", "own.*")
            .filter("n_total > 0")
            .groupBy("fold", "column_no")
            .agg(*(quantile_from_ecdf("value", p) for p in QUARTILES.values()))
        )
        for fold, column_index, *quartiles in quartiles_df.collect():
            fold_quartiles[fold][names_to_scan[column_index]] = quartiles
    return [Scaler.robust(quartiles) for quartiles in fold_quartiles]


def _two_valued_quartiles(moments: Moments) -> dict[str, Sequence[float]]:
    """Return the quartiles of columns whose variance shows they contain only their min and max."""
    quartiles = {}
    positions = np.array(list(QUARTILES.values())) * (moments.n - 1)
    stats = zip(
        moments.names,
        moments.low,
        moments.mean,
        moments.high,
        moments.deviation**2,
        strict=True,
    )
    for name, low, mean, high, variance in stats:
        if moments.n and np.isclose(
            variance, (high - mean) * (mean - low), rtol=1e-12, atol=0
        ):
            n_low = round(moments.n * (high - mean) / (high - low)) if high > low else 0
            quartiles[name] = low + (high - low) * np.clip(positions - n_low + 1, 0, 1)
    return quartiles


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit every scaler in :data:`SCALERS`, using each column's finite values independently."""
    stats_df = nullify_non_finite(df, columns).selectExpr(
        *(
            f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))"
            for c in map(quoted, columns)
        )
    )
    rows, robust = run_concurrently(
        df.sparkSession, stats_df.collect, lambda: fit_robust_scaler(df, columns)
    )
    mean, stddev, low, high = np.nan_to_num(np.array(list(rows[0]), float)).T
    return {
        "standard": Scaler.of(columns, np.clip(mean, low, high), stddev * (low < high)),
        "minmax": Scaler.of(columns, low, high - low),
        "robust": robust,
    }
