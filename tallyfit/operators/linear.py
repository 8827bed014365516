"""Linear models: least squares fitted from moments, diagnostics, and scoring expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.columns import (
    Features,
    normalize_features,
    element_at_sql,
    literal,
    sum_sql,
)
from tallyfit.operators.moments import Moments
from tallyfit.operators.scaling import IDENTITY_SCALER, Scaler
from tallyfit.session import create_small_df

INTERCEPT = "const"
# Correlation matrix eigenvalues below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-12
MAX_VIF = 1e10


@dataclass(frozen=True)
class LinearModel:
    """The model ``intercept + sum(coefficient * scaled feature)``, keyed by feature name.

    If the scaler includes ``label``, the score is in scaled label units.
    """

    coefficients: dict[str, float]
    intercept: float
    scaler: Scaler = IDENTITY_SCALER
    label: str = "label"

    def score_sql(self, features: Features | None = None) -> str:
        """Return SQL for the linear score. Features not in ``features`` are 0 before scaling."""
        feature_exprs = normalize_features(
            list(self.coefficients) if features is None else features
        )
        centres, scales = self.scaler.arrays(list(self.coefficients))
        terms = [
            f"{literal(slope / scale)} * (({feature_exprs.get(name, 0)}) - {literal(centre)})"
            for (name, slope), centre, scale in zip(
                self.coefficients.items(), centres, scales, strict=True
            )
        ]
        return sum_sql([literal(float(self.intercept)), *terms])

    def prediction(self, features: Features | None = None) -> Column:
        """Return the prediction in the label's original units."""
        return expr(
            self.scaler.restored({self.label: self.score_sql(features)})[self.label]
        )

    def probability(self, features: Features | None = None) -> Column:
        """Return the probability of class 1, treating the score as log-odds."""
        return expr(f"1 / (1 + exp(-{self.score_sql(features)}))")

    def raw_weights(self, names: Sequence[str] | None = None) -> np.ndarray:
        """Return the intercept followed by the slopes for ``names``, in unscaled units."""
        names = list(self.coefficients) if names is None else names
        centres, scales = self.scaler.arrays([*names, self.label])
        slopes = np.array([self.coefficients.get(name, 0.0) for name in names])
        slopes = slopes / scales[:-1] * scales[-1]
        return np.append(
            self.intercept * scales[-1] + centres[-1] - slopes @ centres[:-1], slopes
        )

    def raw_terms(self) -> dict[str, float]:
        """Return :meth:`raw_weights` keyed by term name, for reporting."""
        return dict(
            zip(
                [INTERCEPT, *self.coefficients],
                self.raw_weights().tolist(),
                strict=True,
            )
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its coefficient and its feature's centre and scale."""
        names = list(self.coefficients)
        rows = zip(
            names, self.coefficients.values(), *self.scaler.arrays(names), strict=True
        )
        return create_small_df(
            spark,
            [(INTERCEPT, self.intercept, None, None), *rows],
            "term string, coefficient double, feature_mean double, feature_scale double",
        )

    def to_dict(self) -> dict[str, Any]:
        """Convert the model to a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> LinearModel:
        """Create a model from the output of :meth:`to_dict`."""
        return cls(**data | {"scaler": Scaler(**data["scaler"])})


def grouped_score_sql(
    models: Sequence[LinearModel], features: Features, group_sql: str
) -> str:
    """Return SQL that scores each row with the model at the index given by ``group_sql``."""
    feature_exprs = normalize_features(features)
    weights_by_term = np.array(
        [model.raw_weights(list(feature_exprs)) for model in models]
    ).T
    terms = zip(weights_by_term, ["1", *feature_exprs.values()], strict=True)
    return sum_sql(
        [f"{element_at_sql(weights, group_sql)} * ({sql})" for weights, sql in terms]
    )


class RegressionErrors(NamedTuple):
    """Regression error metrics over ``n`` rows. Undefined metrics are NaN."""

    n: int
    sse: float
    sst: float

    @property
    def mse(self) -> float:
        """The mean squared error."""
        return self.sse / self.n if self.n else math.nan

    @property
    def rmse(self) -> float:
        """The root mean squared error."""
        return math.sqrt(self.mse)

    @property
    def r2(self) -> float:
        """``1 - SSE/SST``, which may be negative on held-out rows."""
        return 1 - self.sse / self.sst if self.sst else math.nan


def fit_ols(
    moments: Moments,
    features: Sequence[str],
    label: str,
    scaler: Scaler | None = None,
    fit_intercept: bool = True,
) -> LinearModel:
    """Fit ordinary least squares, standardising the features unless ``scaler`` is given.

    Collinear features yield the minimum-norm solution in scaled units, so a constant feature gets
    a coefficient of 0. Without an intercept, the fit passes through the unscaled origin.
    """
    model_moments = moments.select([*features, label])
    scaler = scaler or Scaler.standard(moments.select(features))
    centres, scales = scaler.arrays(model_moments.names)
    cross_products = model_moments.scatter if fit_intercept else model_moments.gram
    slopes = solve_min_norm(
        cross_products[:-1, :-1], cross_products[:-1, -1], scales[:-1]
    )
    raw_intercept = (
        model_moments.mean[-1] - slopes @ model_moments.mean[:-1]
        if fit_intercept
        else 0.0
    )
    coefficients = slopes * scales[:-1] / scales[-1]
    intercept = (raw_intercept + slopes @ centres[:-1] - centres[-1]) / scales[-1]
    coefficients_by_name = dict(zip(features, coefficients.tolist(), strict=True))
    return LinearModel(coefficients_by_name, float(intercept), scaler, label)


def compute_errors(
    model: LinearModel, moments: Moments, label: str | None = None
) -> RegressionErrors:
    """Compute the model's error metrics on a dataset using only its moments."""
    model_moments = moments.select([*model.coefficients, label or model.label])
    raw_weights = model.raw_weights()
    weights = np.append(-raw_weights[1:], 1.0)
    sse = (
        weights @ model_moments.scatter @ weights
        + model_moments.n * (weights @ model_moments.mean - raw_weights[0]) ** 2
    )
    return RegressionErrors(
        model_moments.n, max(float(sse), 0.0), float(model_moments.scatter[-1, -1])
    )


def design_rank(moments: Moments, features: Sequence[str]) -> int:
    """Return the rank of the design matrix, including the intercept."""
    return 1 + len(_ScaledEigensystem.of(moments.select(features).scatter).values)


def solve_min_norm(
    cross_products: np.ndarray, rhs: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Solve the normal equations for x, minimising the norm of ``x * scales`` if not unique."""
    eigen = _ScaledEigensystem.of(cross_products)
    nonzero, norms = eigen.live, eigen.norms
    x = eigen.vectors @ (rhs[nonzero] / norms @ eigen.vectors / eigen.values) / norms
    if eigen.null_space.size:
        null_basis = eigen.null_space / norms[:, None]
        x -= (
            null_basis
            @ np.linalg.lstsq(null_basis * scales[nonzero, None], x * scales[nonzero])[
                0
            ]
        )
    solution = np.zeros(len(rhs))
    solution[nonzero] = x
    return solution


def variance_inflation(moments: Moments, centred: bool = False) -> dict[str, float]:
    """Return each feature's variance inflation factor (VIF), ``1 / (1 - R^2)``.

    R^2 comes from regressing the feature on the others. By default those regressions have no
    intercept, so R^2 is uncentred. The VIF is NaN for a perfectly collinear or all-zero feature.
    """
    cross_products = moments.scatter if centred else moments.gram
    vifs = {}
    for i, name in enumerate(moments.names):
        others = np.delete(np.arange(len(cross_products)), i)
        xtx = cross_products[np.ix_(others, others)]
        xty = cross_products[others, i]
        sst = cross_products[i, i]
        sse = sst - xty @ solve_min_norm(xtx, xty, np.sqrt(np.diag(xtx)))
        vifs[name] = max(sst / sse, 1.0) if 0 < sst <= sse * MAX_VIF else math.nan
    return vifs


class _ScaledEigensystem(NamedTuple):
    """The eigendecomposition of a cross-product matrix scaled to a unit diagonal.

    Scaling makes the numerical rank independent of the features' units.
    """

    live: np.ndarray
    norms: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    null_space: np.ndarray

    @classmethod
    def of(cls, cross_products: np.ndarray) -> _ScaledEigensystem:
        nonzero = np.diag(cross_products) > 0
        norms = np.sqrt(np.diag(cross_products)[nonzero])
        values, vectors = np.linalg.eigh(
            cross_products[np.ix_(nonzero, nonzero)] / np.outer(norms, norms)
        )
        above_tolerance = values > RANK_TOLERANCE * values.max(initial=0.0)
        return cls(
            nonzero,
            norms,
            values[above_tolerance],
            vectors[:, above_tolerance],
            vectors[:, ~above_tolerance],
        )
