"""Tests for maximum spacing gamma fits, using numerical integration and an independent optimiser."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.operators import spacings
from tallyfit.plans.trials.spend import spend_spacing_fit
from tests.brute_force import assert_close

NODES, WEIGHTS = np.polynomial.legendre.leggauss(6)


def reference_log_spacings(
    values: np.ndarray, shape: float, location: float, scale: float
) -> np.ndarray:
    """Return the log probabilities below, between and above the values, integrating over ln z."""
    edges = np.log((values - location) / scale)
    lower = min(edges[0], -40)
    upper = np.log(max(np.exp(edges[-1]), shape) + 12 * shape**0.5 + 45)
    fine_grid = np.log(np.linspace(0.1, np.exp(upper / 2), 400) ** 2)
    grid = np.unique([*edges, *np.linspace(lower, fine_grid[0], 60), *fine_grid])
    t = (grid[:-1] + grid[1:]) / 2 + np.diff(grid) / 2 * NODES[:, None]
    log_terms = shape * t - np.exp(t) + np.log(WEIGHTS[:, None] * np.diff(grid) / 2)
    log_integrals = np.append(
        shape * lower - math.log(shape), np.logaddexp.reduce(log_terms)
    )
    start_indices = np.append(0, np.searchsorted(grid, edges) + 1)
    return np.logaddexp.reduceat(log_integrals, start_indices) - math.lgamma(shape)


def log_spacings(x: np.ndarray, *params: float) -> float:
    values, counts = np.unique(x, return_counts=True)
    counts = np.append(counts, 1)
    return counts @ (reference_log_spacings(values, *params) - np.log(counts))


def max_log_spacings_sum(x: np.ndarray) -> float:
    """Return the best log-spacings sum found by differential evolution over shape, gap and mean."""
    spread = x.mean() - x.min()
    rng = np.random.default_rng(0)
    lower = np.array(
        [math.log(0.01), math.log(max(np.spacing(abs(x.min())), 1e-40)), -2]
    )
    upper = np.array([math.log(1000), math.log(100 * spread), 2])

    def objective(point: np.ndarray) -> float:
        shape, gap = np.exp(point[:2])
        scale = (gap + spread) * np.exp(point[2] / shape**0.5) / shape
        return np.nan_to_num(log_spacings(x, shape, x.min() - gap, scale), nan=-np.inf)

    population = rng.uniform(lower, upper, (16, 3))
    scores = [*map(objective, population)]
    for i in [*range(16)] * 40:
        a, b = rng.choice(population, 2, replace=False)
        candidate = np.clip(
            (population[i] + population[np.argmax(scores)]) / 2 + 0.7 * (a - b),
            lower,
            upper,
        )
        if (score := objective(candidate)) > scores[i]:
            population[i], scores[i] = candidate, score
    return max(scores)


def assert_best_fit(row, x: np.ndarray) -> None:
    params = row.fit_shape, row.fit_location, row.fit_scale
    assert (
        row.n == len(x) and 0.01 <= row.fit_shape <= 1000 and row.fit_location < x.min()
    )
    assert_close(row.log_spacings, log_spacings(x, *params))
    values, inverse = np.unique(np.sort(x), return_inverse=True)
    cdf = np.cumsum(np.exp(reference_log_spacings(values, *params)))[inverse]
    ecdf = np.arange(len(x)) / len(x)
    assert_close(row.ks_d, np.maximum(ecdf + 1 / len(x) - cdf, cdf - ecdf).max())
    with np.errstate(all="ignore"):
        assert row.log_spacings >= max_log_spacings_sum(x) - 1e-4 * len(x)


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    return {
        "j_shaped": 10 + rng.gamma(0.5, 30, 12_000),
        "steep": 10 + rng.gamma(0.04, 30, 300),
        "humped": rng.gamma(6, 2, 500).round(1) - 40,
        "left_tailed": -rng.gamma(2, 1, 200),
        "mostly_zero": rng.gamma(3, 20, 400).round(2) * (rng.random(400) < 0.15),
        "outlier": np.append(rng.normal(50, 5, 150), 1e6),
        "low_outlier": np.append(rng.gamma(1, 5, 150), -500),
        "two_humps": np.append(rng.normal(0, 1, 40), rng.normal(60, 1, 50)),
        "four": np.array([1.0, 2, 2, 2, 3.5, 9]),
        "three": np.array([1.0, 2, 3, 3, np.nan, np.inf]),
    }


def test_fits_edge_case_samples_with_small_run_length(spark, monkeypatch, samples):
    monkeypatch.setattr(spacings, "RUN_LENGTH", 64)
    names = np.repeat(list(samples), [*map(len, samples.values())])
    df = spark.createDataFrame(
        pa.table({"a.b": names, "x": np.hstack([*samples.values()])})
    )
    fits = {
        row[0]: row for row in spacings.fit_gamma_by_spacings(df, "a.b", "x").collect()
    }
    assert set(samples) - set(fits) == {"three"}
    assert fits["j_shaped"][2:5] == pytest.approx((0.5, 10, 30), rel=0.08)
    for name, row in fits.items():
        assert_best_fit(row, samples[name])
    assert spacings.fit_gamma_by_spacings(df.limit(0), "a.b", "x").collect() == []


def test_spend_spacing_fit_job(run, sql):
    visits = sql("SELECT DISTINCT * FROM trial_visits WHERE isfinite(spend)")
    spend_by_trial = {
        trial: spend
        for trial, spend in visits.groupby("trial_id").spend
        if spend.nunique() >= 4
    }
    actual = run(spend_spacing_fit)
    assert (
        sorted(actual.trial_id) == list(spend_by_trial)
        and (actual.is_j_shaped == (actual.fit_shape < 1)).all()
    )
    for row in actual.itertuples():
        assert_best_fit(row, spend_by_trial[row.trial_id].to_numpy())
