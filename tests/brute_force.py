"""Brute-force, in-memory reference implementations that share no code with the library."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_GAUSS_LEGENDRE = np.polynomial.legendre.leggauss(400)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)

    def normalize(df: pd.DataFrame) -> pd.DataFrame:
        sortable_df = df.map(
            lambda cell: repr(list(cell)) if isinstance(cell, np.ndarray) else cell
        )
        sort_columns = sorted(
            sortable_df.columns, key=lambda name: sortable_df[name].dtype == float
        )
        return sortable_df.sort_values(sort_columns).reset_index(drop=True)

    pd.testing.assert_frame_equal(
        normalize(actual), normalize(expected), rtol=tolerance, atol=tolerance
    )


def assert_close(actual, expected, tolerance: float = 1e-7) -> None:
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), tolerance, tolerance
    )


def assert_holdout(df: pd.DataFrame, test_fraction: float) -> None:
    assert set(df.side) == {"train", "test"}
    assert (df.side == "test").sum() == math.ceil(round(test_fraction * len(df), 9))


def finite(values):
    return values.astype(float).where(np.isfinite(values.astype(float)))


def mode(values: pd.Series):
    return values.mode().min()


def _compute_scaler_stats(x: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    centre, scale = {
        "none": lambda: (0, 1),
        "standard": lambda: (x.mean(0), x.std(0) * (np.ptp(x, 0) > 0)),
        "minmax": lambda: (x.min(0), np.ptp(x, 0)),
        "robust": lambda: (np.median(x, 0), np.ptp(np.quantile(x, [0.25, 0.75], 0), 0)),
    }[kind]()
    return centre, np.where(scale == 0, 1, scale)


def fit_scaler(x: pd.DataFrame, kind: str = "standard"):
    """Fit a scaler on ``x`` and return a function that applies it to a DataFrame."""
    centre, scale = _compute_scaler_stats(x.to_numpy(float), kind)
    return lambda df: (df[x.columns] - centre) / scale


def slopes(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    """Return the minimum-norm least-squares coefficients, with an unpenalised intercept."""
    design = x.to_numpy(float)
    return pd.Series(
        np.linalg.lstsq(design - design.mean(0), y - y.mean(), 1e-11)[0], x.columns
    )


def predict(
    x: pd.DataFrame, y: pd.Series, query_df: pd.DataFrame, kind: str = "standard"
) -> pd.Series:
    """Fit least squares on scaled ``x`` and return predictions for ``query_df``."""
    x_train = x.to_numpy(float)
    x_query = query_df[x.columns].to_numpy(float)
    _, scale = _compute_scaler_stats(x_train, kind)
    coefficients = slopes(pd.DataFrame(x_train / scale), y).to_numpy() / scale
    return pd.Series(
        (x_query - x_train.mean(0)) @ coefficients + y.mean(), query_df.index
    )


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


def r2(actual, predicted) -> float:
    return 1 - rmse(actual, predicted) ** 2 / np.var(actual)


def logistic(x: pd.DataFrame, y, weight=1.0, free_intercept: bool = False) -> pd.Series:
    """Fit L2 logistic regression with damped Newton steps. The intercept is named ``const``."""
    design, y = np.column_stack([np.ones(len(x)), x]), np.asarray(y, float)
    weight, penalty = np.broadcast_to(weight, len(y)), np.ones(design.shape[1])
    penalty[0] = not free_intercept

    def loss(b):
        return weight @ np.logaddexp(0, (1 - 2 * y) * (design @ b)) + penalty @ b**2 / 2

    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (weight * (p - y)) + penalty * beta
        hessian = (design.T * weight * p * (1 - p)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        while loss(beta - step) > loss(beta) + 1e-9:
            step /= 2
        beta -= step
        if gradient @ step < 1e-16:
            break
    return pd.Series(beta, ["const", *x.columns])


def predict_proba(beta: pd.Series, x: pd.DataFrame) -> pd.Series:
    log_odds = np.c_[np.ones(len(x)), x[beta.index[1:]]] @ beta.to_numpy()
    return pd.Series(1 / (1 + np.exp(-log_odds)), x.index)


def balanced_sample_weights(y: pd.Series, cost: float = 1.0) -> np.ndarray:
    labels = y.to_numpy(int)
    class_counts = np.bincount(labels)
    return (class_counts.max() / class_counts * [1, cost])[labels]


def counts(actual, predicted) -> list[int]:
    """Return the confusion matrix counts as ``[tp, fp, fn, tn]``."""
    actual, predicted = np.asarray(actual) == 1, np.asarray(predicted)
    return [
        int(((actual == a) & (predicted == p)).sum()) for p in (1, 0) for a in (1, 0)
    ]


def f1(actual, predicted) -> float:
    tp, fp, fn, _ = counts(actual, predicted)
    return 2 * tp / max(2 * tp + fp + fn, 1)


def macro_f1(actual, predicted) -> float:
    return (f1(actual, predicted) + f1(1 - actual, ~predicted)) / 2


def rank_by_score(scores: pd.Series) -> list[str]:
    """Return feature names by descending score, with near ties ordered by name and NaNs last."""
    rounded_scores = scores.fillna(-np.inf).map(lambda score: float(f"{score:.9e}"))
    return sorted(scores.index, key=lambda name: (-rounded_scores[name], name))


def eliminate_in_blocks(
    x: pd.DataFrame, fit_fn, keep: int, drop_fraction: float
) -> list[pd.Series]:
    """Run recursive feature elimination in blocks and return the coefficients of each fit.

    Coefficients are sorted by descending magnitude; ties preserve column order.
    """
    weights = fit_fn(x)
    importance = (weights.abs() / weights.abs().max()).round(7)
    weights = weights[(-importance).sort_values(kind="stable").index]
    if len(weights) <= keep:
        return [weights]
    retained = weights.index[
        : max(keep, len(weights) - max(1, int(drop_fraction * len(weights))))
    ]
    return [
        weights,
        *eliminate_in_blocks(
            x.loc[:, x.columns.isin(retained)], fit_fn, keep, drop_fraction
        ),
    ]


def eliminate(x: pd.DataFrame, fit_fn, tie_tolerance: float = 1e-7) -> list[str]:
    """Rank features by recursive feature elimination, from last eliminated to first.

    ``fit_fn`` returns the coefficients for the columns it is given.
    """
    remaining, dropped = list(x.columns), []
    while remaining:
        magnitudes = fit_fn(x[remaining])[remaining].abs()
        dropped.append(
            max(magnitudes.index[magnitudes <= magnitudes.min() + tie_tolerance])
        )
        remaining.remove(dropped[-1])
    return dropped[::-1]


def f_scores(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    r = x.loc[:, x.nunique() > 1].corrwith(y).reindex(x.columns)
    return (len(x) - 2) * r**2 / (1 - r**2)


def chi2_scores(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    observed = x.groupby(y).sum()
    expected = np.outer(y.value_counts(normalize=True)[observed.index], x.sum())
    return ((observed - expected) ** 2 / expected).sum().where(x.nunique() > 1, 0)


def indicators(
    df: pd.DataFrame, train_df: pd.DataFrame, columns, drop_first: bool
) -> pd.DataFrame:
    return pd.DataFrame(
        {
            f"{column}_{level}": (df[column] == level).astype(float)
            for column in columns
            for level in sorted(train_df[column].dropna().unique())[drop_first:]
        }
    )


def mean_squared_distances(point: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the mean squared difference over coordinates present in both points (NaN if none)."""
    squared_diffs = (candidates - point) ** 2
    with np.errstate(invalid="ignore"):
        return np.nansum(squared_diffs, axis=1) / (~np.isnan(squared_diffs)).sum(1)


def knn_impute(df: pd.DataFrame, donors: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    """Impute missing values from the ``k`` nearest donors, breaking ties by donor index."""
    values = df.to_numpy(float)
    donor_values = donors.sort_index().to_numpy(float)
    imputed = values.copy()
    for i, j in zip(*np.nonzero(np.isnan(values)), strict=True):
        candidates = donor_values[~np.isnan(donor_values[:, j])]
        distances = mean_squared_distances(values[i], candidates)
        nearest = np.argsort(distances, kind="stable")[
            : min(k, np.isfinite(distances).sum())
        ]
        imputed[i, j] = (candidates[nearest] if len(nearest) else candidates)[
            :, j
        ].mean()
    return pd.DataFrame(imputed, df.index, df.columns)


def t_tail(t: float, df: float) -> float:
    """Compute P(|T| > |t|) by integrating the density with t = sqrt(df) tan(angle)."""
    nodes, weights = _GAUSS_LEGENDRE
    start = math.atan(abs(t) / math.sqrt(df))
    half_width = (math.pi / 2 - start) / 2
    area = half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (df - 1)
    return (
        2
        * area
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )


def pca_scores(
    x: pd.DataFrame, is_train: pd.Series, variance_ratio: float
) -> pd.DataFrame:
    """Fit PCA on the training rows by SVD and project ``x`` onto the leading components.

    Keeps the fewest components that explain more than ``variance_ratio`` of the variance.
    """
    scaled = fit_scaler(x[is_train])(x)
    _, singular_values, components = np.linalg.svd(
        scaled[is_train], full_matrices=False
    )
    return (
        scaled
        @ components[
            : np.argmax(
                np.cumsum(singular_values**2)
                > variance_ratio * (singular_values**2).sum()
            )
            + 1
        ].T
    )


def softmax_probabilities(x: pd.DataFrame, labels: pd.Series) -> pd.DataFrame:
    """Fit L2 softmax regression on the labelled rows and return class probabilities for all rows.

    The intercepts are not penalised.
    """
    design = np.c_[np.ones(len(x)), x - x.mean()]
    is_labelled = labels.notna().to_numpy()
    targets = pd.get_dummies(labels[is_labelled], dtype=float)
    beta = np.zeros((targets.shape[1], design.shape[1]))
    penalty = np.ones_like(beta) * (np.arange(design.shape[1]) > 0)
    for iteration in range(60):
        exp_logits = np.exp(design @ beta.T)
        probabilities = exp_logits / exp_logits.sum(1, keepdims=True)
        p = probabilities[is_labelled]
        x_train = design[is_labelled]
        gradient = (p - targets.to_numpy()).T @ x_train + penalty * beta
        jacobian = p[:, :, None] * (np.eye(len(beta)) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", jacobian, x_train, x_train, optimize=True
        )
        penalised_hessian = hessian.reshape(beta.size, -1) + np.diag(penalty.ravel())
        newton_step = np.linalg.lstsq(penalised_hessian, gradient.ravel(), rcond=1e-14)[
            0
        ].reshape(beta.shape)
        beta -= newton_step * min(1, 0.1 + iteration / 40)
    return pd.DataFrame(probabilities, x.index, targets.columns)
