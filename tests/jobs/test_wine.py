"""Test the wine regression, classification and clustering jobs against reference implementations."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyfit.plans.wine import regression
from tallyfit.sources.tables import WINE_FEATURES
from tests import brute_force as bf
from tests.brute_force import assert_close

FEATURE_COLUMNS = list(WINE_FEATURES)


@pytest.fixture(scope="module")
def samples(sql):
    rows = sql("SELECT * FROM wine_samples ORDER BY sample_id").set_index("sample_id")
    return rows[bf.finite(rows[FEATURE_COLUMNS]).notna().all(axis=1)]


@pytest.fixture(scope="module")
def rated(samples, run):
    rows = samples.dropna(subset="quality")
    fitted = bf.predict(rows[FEATURE_COLUMNS], rows.quality, rows)
    split_labels = run(regression.wine_quality_model).set_index("sample_id").side
    return rows.assign(fitted=fitted, residual=rows.quality - fitted, side=split_labels)


@pytest.fixture(scope="module")
def points(samples):
    return bf.fit_scaler(samples[FEATURE_COLUMNS], "minmax")(samples)


def test_ols_coefficient_inference(run, rated):
    actual = (
        run(regression.wine_ols_inference)
        .set_index("term")
        .loc[["const", *FEATURE_COLUMNS]]
    )
    pseudoinverse = np.linalg.pinv(np.c_[np.ones(len(rated)), rated[FEATURE_COLUMNS]])
    dof = len(rated) - 12
    std_error = np.sqrt((rated.residual**2).sum() / dof * (pseudoinverse**2).sum(1))
    assert_close(actual.coefficient, pseudoinverse @ rated.quality)
    assert_close(actual.std_error, std_error)
    assert_close(
        actual.p_value, [bf.t_tail(t, dof) for t in actual.coefficient / std_error]
    )
    assert_close(
        [bf.t_tail(t, dof) for t in (actual.ci_high - actual.ci_low) / 2 / std_error],
        [0.05] * 12,
    )


def test_ols_diagnostics(run, rated):
    actual = run(regression.wine_ols_diagnostics).iloc[0]
    e = rated.residual
    n = len(rated)
    r2 = bf.r2(rated.quality, rated.fitted)
    log_likelihood = -n / 2 * (math.log(2 * math.pi * (e**2).mean()) + 1)
    skew, kurtosis = (((e / e.std(ddof=0)) ** k).mean() for k in (3, 4))
    expected = {
        "n": n,
        "adj_r2": 1 - (1 - r2) * (n - 1) / (n - 12),
        "f_stat": r2 / 11 / ((1 - r2) / (n - 12)),
        "aic": 24 - 2 * log_likelihood,
        "bic": 12 * math.log(n) - 2 * log_likelihood,
        "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": reference_omnibus_statistic(skew, kurtosis, n),
        "durbin_watson": (e.diff() ** 2).sum() / (e**2).sum(),
        "condition_number": np.linalg.cond(np.c_[np.ones(n), rated[FEATURE_COLUMNS]]),
    }
    assert_close(actual[list(expected)], list(expected.values()))


def reference_omnibus_statistic(skew, kurtosis, n):
    """Compute K² from skewness and kurtosis, following D'Agostino, Belanger and D'Agostino (1990)."""
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * beta - 2) - 1
    y = skew / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3))) / math.sqrt(2 / (w2 - 1))
    z1 = math.log(y + math.hypot(y, 1)) / math.sqrt(math.log(math.sqrt(w2)))
    x = (kurtosis - 3 + 6 / (n + 1)) * (n + 1)
    x /= math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5)))
    b1 = 216 * (n * n - 5 * n + 2) ** 2 * (n + 3) * (n + 5)
    b1 /= (n + 7) ** 2 * (n + 9) ** 2 * n * (n - 2) * (n - 3)
    a = 6 + 16 / b1 + 8 * math.sqrt(b1 + 4) / b1
    cube = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    return z1**2 + 4.5 * a * (1 - 2 / (9 * a) - np.cbrt(cube)) ** 2


def test_residual_profile(run, rated):
    actual = (
        run(regression.wine_residual_profile).set_index(["axis", "bin_no"]).sort_index()
    )
    for axis, column in {
        "actual": "quality",
        "fitted": "fitted",
        "residual": "residual",
    }.items():
        low, span = rated[column].min(), np.ptp(rated[column])
        bins = rated.residual.groupby(
            (8 * (rated[column] - low) / span).astype(int).clip(upper=7)
        )
        expected = [
            (
                low + i * span / 8,
                low + (i + 1) * span / 8,
                len(e),
                e.mean(),
                bf.rmse(e, 0),
            )
            for i, e in bins
        ]
        assert_close(actual.loc[axis], expected)


def test_qq_points(run, rated):
    actual = run(regression.wine_residual_qq).sort_values("place")
    n = len(rated)
    positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = [NormalDist().inv_cdf(p) for p in positions]
    sorted_residuals = np.sort(rated.residual)
    assert_close(
        actual[["residual", "normal_quantile"]].T, [sorted_residuals, quantiles]
    )
    assert list(actual.normal_quantile) == list(-actual.normal_quantile[::-1])
    assert_close(
        actual.line_value,
        np.polyval(np.polyfit(quantiles, sorted_residuals, 1), quantiles),
    )
    assert_close(
        actual.line_r.unique(), [np.corrcoef(quantiles, sorted_residuals)[0, 1]]
    )


def test_reloaded_quality_model(run, rated):
    actual = run(regression.wine_quality_model).sort_values("sample_id")
    train = rated[rated.side == "train"]
    bf.assert_holdout(actual, 0.2)
    expected = bf.predict(train[list(regression.MODEL_FEATURES)], train.quality, rated)
    assert_close(actual.predicted_quality, expected)


def test_shuffled_cross_validation_and_latest_sample_holdout(run, rated):
    actual = run(regression.wine_cross_validate).set_index("held_out")
    x = rated[list(regression.MODEL_FEATURES)]
    n_train = len(rated) * 4 // 5
    predicted = bf.predict(x[:n_train], rated.quality[:n_train], x[n_train:])
    assert_close(
        actual.loc["test", :"rmse"],
        [n_train, len(predicted), bf.rmse(rated.quality, predicted)],
    )
    fold_sizes = actual.n_eval[actual.index.str.startswith("fold")]
    assert fold_sizes.sum() == len(rated) and np.ptp(fold_sizes) <= 1
    in_sample_rmse = bf.rmse(rated.quality, bf.predict(x, rated.quality, x))
    assert 0.99 < actual.rmse["cv_mean"] / in_sample_rmse < 1.1


def test_pca_regression(run, rated):
    actual = run(regression.wine_pca_regression).sort_values("sample_id")
    is_train = rated.side == "train"
    scores = bf.pca_scores(rated[FEATURE_COLUMNS], is_train, 0.8)
    assert set(actual.n_components) == {scores.shape[1]}
    assert_close(
        actual.predicted_quality,
        bf.predict(scores[is_train], rated.quality[is_train], scores),
    )


def test_multi_feature_transform_search(run, rated):
    actual = run(regression.wine_transform_search_multi).set_index("transform_name")
    x = rated[list(regression.POSITIVE_NONLINEAR_FEATURES)]
    y = rated.quality
    is_train = rated.side == "train"
    candidates = {
        "sqrt": x**0.5,
        "inv": 1 / x,
        "neg_inv": -1 / x,
        "sqr": x**2,
        "plain": x,
    }
    candidates |= {
        "log": np.log(x),
        "neg_log": -np.log(x),
        "exp": np.exp(x),
        "neg_exp": np.exp(-x),
    }
    for name, transformed in candidates.items():
        assert actual.is_valid[name] == (transformed.abs() <= 1e100).all(axis=None)
        expected = [np.nan] * 3
        if actual.is_valid[name]:
            fitted = bf.predict(transformed[is_train], y[is_train], transformed)
            holdout = y[~is_train], fitted[~is_train]
            expected = [
                bf.rmse(y[is_train], fitted[is_train]),
                bf.rmse(*holdout),
                bf.r2(*holdout),
            ]
        assert_close(actual.loc[name, "train_rmse":], expected)


def compute_min_inertia(points, k):
    x = points.to_numpy()
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(8):
        centroids = x[rng.choice(len(x), k, replace=False)]
        for _ in range(25):
            distances = ((x[:, None] - centroids) ** 2).sum(2)
            centroids = points.groupby(distances.argmin(1)).mean().to_numpy()
        inertias.append(distances.min(1).sum())
    return min(inertias)


def reference_agglomerative_labels(points, linkage, metric, k):
    """Return agglomerative cluster labels, computing each linkage distance from its definition."""
    x = points.to_numpy()
    point_dists = np.array(
        [np.linalg.norm(x - row, 2 - (metric == "manhattan"), 1) for row in x]
    )
    labels = np.arange(len(x))
    cluster_dists = point_dists + np.diag(np.full(len(x), np.inf))
    for _ in range(len(x) - k):
        a, b = np.unravel_index(cluster_dists.argmin(), cluster_dists.shape)
        labels[labels == b] = a
        in_cluster = labels == a
        other_sizes = pd.Series(labels).groupby(labels).size().drop(a)
        if linkage == "ward":
            centroid_diffs = (
                pd.DataFrame(x - x[in_cluster].mean(0)).groupby(labels).mean().drop(a)
            )
            new_dists = np.sqrt(
                (centroid_diffs**2).sum(axis=1)
                * 2
                / (1 / other_sizes + 1 / in_cluster.sum())
            )
        else:
            agg_func = {"single": "min", "average": "mean", "complete": "max"}[linkage]
            new_dists = (
                pd.Series(getattr(point_dists[in_cluster], agg_func)(0))
                .groupby(labels)
                .agg(agg_func)
                .drop(a)
            )
        cluster_dists[a, other_sizes.index] = cluster_dists[other_sizes.index, a] = (
            new_dists
        )
        cluster_dists[b] = cluster_dists[:, b] = np.inf
    return pd.Series(labels, points.index)


def compute_cluster_agreement(labels_a, labels_b):
    contingency = pd.crosstab(labels_a, labels_b).to_numpy()
    counts = (contingency.sum(0), contingency.sum(1), contingency[contingency > 0])
    h_a, h_b, h_joint = (-(n / n.sum()) @ np.log(n / n.sum()) for n in counts)
    pairs_a, pairs_b, shared_pairs = (n @ (n - 1) / 2 for n in counts)
    expected_pairs = pairs_a * pairs_b / math.comb(contingency.sum(), 2)
    adjusted_rand = (shared_pairs - expected_pairs) / (
        (pairs_a + pairs_b) / 2 - expected_pairs
    )
    return [contingency.sum(), 2 - 2 * h_joint / (h_a + h_b), adjusted_rand]
