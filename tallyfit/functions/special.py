"""Tail probabilities on NumPy arrays, for statistics that Spark has already aggregated.

The incomplete beta and gamma functions use the series and continued fractions from Abramowitz
and Stegun (6.5.29, 6.5.31, 26.5.8). NaNs propagate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from numpy.typing import ArrayLike

MIN_P_VALUE = 1e-12
_MAX_TERMS = 20_000
# Above this cap, rounding error outweighs the accuracy gained from more degrees of freedom.
_MAX_DEGREES_OF_FREEDOM = 1e9


def _apply_elementwise(func: Callable[[float], float], values: ArrayLike) -> np.ndarray:
    values = np.asarray(values, float)
    results = np.fromiter(map(func, values.ravel().tolist()), float, values.size)
    return results.reshape(values.shape)


def log_gamma(x: ArrayLike) -> np.ndarray:
    """Return ln Γ(x) for positive x."""
    return _apply_elementwise(math.lgamma, np.where(np.greater(x, 0), x, np.nan))


def normal_cdf(z: ArrayLike) -> np.ndarray:
    """Return the standard normal CDF, accurate far into the lower tail."""
    return _apply_elementwise(math.erfc, np.negative(z) / math.sqrt(2)) / 2


def normal_quantile(p: ArrayLike) -> np.ndarray:
    """Return the inverse of :func:`normal_cdf` on (0, 1)."""
    in_range = np.greater(p, 0) & np.less(p, 1)
    return np.where(
        in_range,
        _apply_elementwise(NormalDist().inv_cdf, np.where(in_range, p, 0.5)),
        np.nan,
    )


def log_beta(a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Return ln B(a, b), using Stirling's series to avoid cancellation for large arguments."""
    small, large = np.minimum(a, b), np.maximum(a, b)
    total = small + large
    stirling = (
        small * (1 - np.log(total))
        - (large - 0.5) * np.log1p(small / large)
        + small / (12 * large * total)
    )
    return log_gamma(small) + np.where(
        large > 1e4, stirling, log_gamma(large) - log_gamma(total)
    )


def _continued_fraction(
    b0: np.ndarray, term: Callable[[int], tuple[np.ndarray, ArrayLike]]
) -> np.ndarray:
    """Evaluate ``b0 + a1/(b1 + a2/(b2 + ...))`` by Lentz's method, where ``term(i) = (ai, bi)``."""
    value, c, d = b0, b0, np.zeros_like(b0)
    unconverged = np.ones_like(b0, bool)
    for i in range(1, _MAX_TERMS):
        a, b = term(i)
        d = 1 / (b + a * d + 1e-300)
        c = b + a / c + 1e-300
        value = np.where(unconverged, value * c * d, value)
        unconverged = unconverged & (np.abs(c * d - 1) > 1e-15)
        if not unconverged.any():
            break
    return value


def beta_cdf(odds: ArrayLike, a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Return the regularised incomplete beta function at ``x = odds / (1 + odds)``.

    Parameterising by odds preserves precision in both x and 1 - x.
    """
    odds, a, b = np.broadcast_arrays(
        *(np.asarray(value, float) for value in (odds, a, b))
    )
    with np.errstate(all="ignore"):
        use_symmetry = odds > (a + 1) / (b + 1)
        a, b = np.where(use_symmetry, b, a), np.where(use_symmetry, a, b)
        odds = np.where(use_symmetry, 1 / odds, odds)
        x = odds / (1 + odds)

        def term(i: int) -> tuple[np.ndarray, float]:
            m = i // 2
            numerator = -(a + m) * (a + b + m) if i % 2 else m * (b - m)
            return numerator * x / ((a + i - 1) * (a + i)), 1.0

        prefactor = (
            np.exp(-a * np.log1p(1 / odds) - b * np.log1p(odds) - log_beta(a, b)) / a
        )
        tail = prefactor / _continued_fraction(np.ones_like(x), term)
    return np.where(use_symmetry, 1 - tail, tail)


def gamma_cdf(x: ArrayLike, shape: float) -> np.ndarray:
    """Return the regularised lower incomplete gamma function, or 0 for negative x."""
    x = np.clip(np.asarray(x, float), 0, 1e300)
    with np.errstate(all="ignore"):
        tail = np.exp(shape * np.log(x) - x - math.lgamma(shape)) * _gamma_tail_factor(
            x, shape
        )
    return np.where(x < shape + 1, tail, 1 - tail)


def gamma_log_tails(
    log_x: np.ndarray, shape: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gamma distribution's log CDF and log survival function, avoiding underflow."""
    with np.errstate(all="ignore"):
        x = np.exp(log_x := np.minimum(log_x, 690))
        log_tail = (
            shape * log_x - x - log_gamma(shape) + np.log(_gamma_tail_factor(x, shape))
        )
        log_complement = np.log1p(-np.exp(log_tail))
    return np.where(x < shape + 1, log_tail, log_complement), np.where(
        x < shape + 1, log_complement, log_tail
    )


def _gamma_tail_factor(x: np.ndarray, shape: ArrayLike) -> np.ndarray:
    """Return the gamma tail probability divided by ``x^shape e^-x / Γ(shape)``.

    Uses the lower tail for ``x < shape + 1`` and the upper tail otherwise.
    """
    use_series = x < shape + 1
    series_x = np.where(use_series, x, 0)
    fraction_x = np.where(use_series, 1e300, x)
    series = term = np.ones_like(x) / shape
    for i in range(1, _MAX_TERMS):
        term = term * series_x / (shape + i)
        series = series + term
        if not (term > 1e-16 * series).any():
            break
    fraction = _continued_fraction(
        fraction_x + 1 - shape,
        lambda i: (i * (shape - i), fraction_x + 2 * i + 1 - shape),
    )
    return np.where(use_series, series, 1 / fraction)


def f_survival(f: ArrayLike, df_model: ArrayLike, df_residual: ArrayLike) -> np.ndarray:
    """Return P(F > f) under the F distribution."""
    df_residual = np.minimum(df_residual, _MAX_DEGREES_OF_FREEDOM)
    with np.errstate(all="ignore"):
        odds = df_residual / np.multiply(df_model, f)
    return beta_cdf(odds, df_residual / 2, np.divide(df_model, 2))


def t_two_sided_p_value(t: ArrayLike, df: ArrayLike) -> np.ndarray:
    """Return P(|T| > |t|) under Student's t."""
    return f_survival(np.square(t), 1, df)


def t_log_density(t: ArrayLike, df: ArrayLike) -> np.ndarray:
    """Return the log density of Student's t."""
    return -(df + 1) / 2 * np.log1p(np.square(t) / df) - (
        log_beta(df / 2, 0.5) + np.log(df) / 2
    )


def t_critical(alpha: float, df: ArrayLike) -> np.ndarray:
    """Return the two-sided critical value of Student's t at significance level ``alpha``.

    Uses Newton's method, which converges from below starting at the normal critical value.
    """
    unique_dof, inverse = np.unique(np.asarray(df, float), return_inverse=True)
    t = np.full_like(unique_dof, normal_quantile(1 - alpha / 2))
    with np.errstate(all="ignore"):
        for _ in range(100):
            step = (t_two_sided_p_value(t, unique_dof) - alpha) / (
                2 * np.exp(t_log_density(t, unique_dof))
            )
            t = t + step
            if not (np.abs(step) > 1e-7 * t).any():
                break
    return t[inverse]


def kolmogorov_survival(x: ArrayLike) -> np.ndarray:
    """Return the survival function of the asymptotic Kolmogorov distribution."""
    x = np.maximum(np.asarray(x, float), 0.1)[..., None]
    k = np.arange(1, 61)
    return np.clip(2 * ((-1.0) ** (k - 1) * np.exp(-2 * (k * x) ** 2)).sum(-1), 0, 1)


def zero_small_p_values(p_value: ArrayLike) -> np.ndarray:
    """Replace p-values below :data:`MIN_P_VALUE` with 0 for reporting."""
    return np.where(np.less(p_value, MIN_P_VALUE), 0.0, p_value)


def min_detectable_effect(alpha: float, power: float) -> float:
    """Return the effect, in standard errors, that a two-sided z test detects with ``power``."""
    z_critical = normal_quantile(1 - alpha / 2)
    effect = z_critical + normal_quantile(power)
    for _ in range(50):
        effect = z_critical + normal_quantile(power - normal_cdf(-effect - z_critical))
    return float(effect)


def t_test_power(effect_size: np.ndarray, n: np.ndarray, alpha: float) -> np.ndarray:
    """Return the power of a two-sided, two-sample t test with ``n`` samples per arm.

    The square of a noncentral t is a Poisson mixture of beta variables, whose CDFs are computed
    by recurrence.
    """
    half_dof = (n - 1)[:, None]
    odds = t_critical(alpha, 2 * n - 2)[:, None] ** 2 / (2 * half_dof)
    rate = (effect_size**2 * n / 4)[:, None]
    j = np.arange(300)
    a = j + 0.5
    decrements = (
        np.exp(
            -a * np.log1p(1 / odds) - half_dof * np.log1p(odds) - log_beta(a, half_dof)
        )
        / a
    )
    beta_cdfs = beta_cdf(odds, 0.5, half_dof) - (
        np.cumsum(decrements, axis=1) - decrements
    )
    return 1 - (np.exp(j * np.log(rate) - rate - log_gamma(j + 1)) * beta_cdfs).sum(1)


def t_test_sample_size(
    effect_size: ArrayLike, alpha: float, power: float
) -> np.ndarray:
    """Return the minimum sample size per arm (at least 2) for the t test to reach ``power``."""
    effect_size = np.asarray(effect_size, float)
    with np.errstate(all="ignore"):
        z_test_size = 2 * (min_detectable_effect(alpha, power) / effect_size) ** 2
    # For large n, Guenther's (1981) correction is accurate to a small fraction of an observation.
    needs_search = z_test_size < 1e5
    correction = np.where(needs_search, 0, normal_quantile(alpha / 2) ** 2 / 4)
    n = np.maximum(np.ceil(z_test_size + correction), 2)
    while needs_search.any():
        needs_search[needs_search] = (
            t_test_power(effect_size[needs_search], n[needs_search], alpha) < power
        )
        n[needs_search] += 1
    return n
