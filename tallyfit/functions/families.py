"""Continuous distribution families in standard form, with ``z = (x - location) / scale``.

Names and shape parameters follow common statistical software. Shapes are restricted to ranges
where the density is bounded; otherwise a free location would make the likelihood unbounded.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyfit.functions.special import (
    gamma_cdf,
    log_gamma,
    normal_cdf,
    t_log_density,
    t_two_sided_p_value,
)

LINE = (-np.inf, np.inf)
POSITIVE = (0.0, np.inf)
UNIT = (0.0, 1.0)
_LOG_SQRT_TWO_PI = np.log(2 * np.pi) / 2


class DistributionFamily(NamedTuple):
    """A distribution's log density and CDF, both called as ``f(z, *shapes)``.

    ``shapes`` holds the bounds of each shape parameter and ``starts`` the initial guesses.
    ``typical`` returns a central z, which keeps the optimization well scaled as the shapes change.
    ``is_notched`` marks a density that vanishes at 0, so the likelihood has a local maximum between
    any two observations.
    """

    support: tuple[float, float]
    log_density: Callable[..., np.ndarray]
    cdf: Callable[..., np.ndarray]
    shapes: tuple[tuple[float, float], ...] = ()
    starts: tuple[tuple[float, ...], ...] = ((),)
    typical: Callable[..., np.ndarray] | None = None
    is_notched: bool = False


def _log_normal_cdf(z):
    asymptotic = (
        -(z**2) / 2 - np.log(-z) - _LOG_SQRT_TWO_PI + np.log1p((3 / z**2 - 1) / z**2)
    )
    return np.where(z < -35, asymptotic, np.log(normal_cdf(z)))


def _gamma_logpdf(z, a):
    return (a - 1) * np.log(z) - z - log_gamma(a)


def _gengamma_logpdf(z, a, c):
    constant = np.where(a * c < 1, np.nan, np.log(c) - log_gamma(a))
    return (c * a - 1) * np.log(z) - z**c + constant


def _genlogistic_logpdf(z, c):
    return np.log(c) - z - (c + 1) * (np.log1p(np.exp(-np.abs(z))) - np.minimum(z, 0))


def _genlogistic_cdf(z, c):
    return np.exp(-c * np.logaddexp(0, -z))


def _burr_logpdf(z, c, d):
    return _genlogistic_logpdf(c * np.log(z), d) + np.log(
        np.where(c * d < 1, np.nan, c) / z
    )


def _invgauss_logpdf(z, mu=1.0):
    return -1.5 * np.log(z) - (z - mu) ** 2 / (2 * z * mu**2) - _LOG_SQRT_TWO_PI


def _invgauss_cdf(z, mu=1.0):
    sqrt_z = np.sqrt(z)
    return normal_cdf((z / mu - 1) / sqrt_z) + np.exp(
        2 / mu + _log_normal_cdf(-(z / mu + 1) / sqrt_z)
    )


def _pearson3_as_gamma(z, skew):
    rate = 2 / np.copysign(np.maximum(np.abs(skew), 0.01), skew)
    return rate * (z + rate), rate**2


def _pearson3_logpdf(z, skew):
    x, a = _pearson3_as_gamma(z, skew)
    return _gamma_logpdf(x, a) + np.log(a) / 2


def _pearson3_cdf(z, skew):
    lower_tail = gamma_cdf(*_pearson3_as_gamma(z, skew))
    return 1 - lower_tail if np.signbit(skew) else lower_tail


def _extreme_value_log_rate(z, c):
    c = np.where(c == 0, 1e-200, c)
    return np.log1p(np.maximum(-c * z, -1)) / c


def _genextreme_logpdf(z, c):
    log_rate = _extreme_value_log_rate(z, c)
    return (1 - c) * log_rate - np.exp(log_rate)


def _exponnorm_logpdf(z, k):
    return (0.5 / k - z) / k + _log_normal_cdf(z - 1 / k) - np.log(k)


def _genexpon_cumulative_hazard(z, b, c):
    return z + b * (z + np.expm1(-c * z) / c)


def _crystalball_terms(z, beta, m):
    """Return the unnormalized log density of the power-law tail, its mass, and the total mass."""
    log_tail = -m * np.log1p(-(z + beta) * beta / m) - beta**2 / 2
    tail_mass = m / beta / (m - 1) * np.exp(-(beta**2) / 2)
    return log_tail, tail_mass, tail_mass + np.exp(_LOG_SQRT_TWO_PI) * normal_cdf(beta)


def _crystalball_logpdf(z, beta, m):
    log_tail, _, total_mass = _crystalball_terms(z, beta, m)
    return np.where(z > -beta, -(z**2) / 2, log_tail) - np.log(total_mass)


def _crystalball_cdf(z, beta, m):
    log_tail, tail_mass, total_mass = _crystalball_terms(z, beta, m)
    core = tail_mass + np.exp(_LOG_SQRT_TWO_PI) * (normal_cdf(z) - normal_cdf(-beta))
    return (
        np.where(z > -beta, core, np.exp(log_tail) * (m / beta - beta - z) / (m - 1))
        / total_mass
    )


def _argus_normalizer(chi):
    return normal_cdf(chi) - chi * np.exp(-(chi**2) / 2 - _LOG_SQRT_TWO_PI) - 0.5


def _argus_logpdf(z, chi):
    constant = 3 * np.log(chi) - np.log(_argus_normalizer(chi)) - _LOG_SQRT_TWO_PI
    return np.log(z * np.sqrt(1 - z**2)) - chi**2 * (1 - z**2) / 2 + constant


def _log_bessel_i(order, x):
    """Compute ln I(x) using the power series for small x and Debye's uniform expansion otherwise."""
    half_x_sq = np.minimum(x, 20) ** 2 / 4
    series = 1.0
    for k in range(24, 0, -1):
        series = 1 + series * half_x_sq / (k * (k + order))
    r = np.sqrt(order**2 + x**2)
    p = (order / r) ** 2
    correction = (3 - 5 * p) / (24 * r) + (81 + p * (385 * p - 462)) / (1152 * r**2)
    asymptotic = (
        r
        + order * np.log(x / (order + r))
        + np.log((1 + correction) / np.sqrt(2 * np.pi * r))
    )
    return np.where(
        x < 20,
        order * np.log(x / 2) - log_gamma(order + 1) + np.log(series),
        asymptotic,
    )


def _ncx2_logpdf(z, df, nc):
    log_bessel = _log_bessel_i(df / 2 - 1, np.sqrt(nc * z))
    return (df / 4 - 0.5) * np.log(z / nc) - (z + nc) / 2 + log_bessel - np.log(2)


def _ncx2_cdf(z, df, nc):
    """Compute the CDF as a Poisson mixture of gamma CDFs, using their recurrence relation."""
    j = np.arange(int(nc / 2 + 8 * np.sqrt(nc / 2) + 20))
    poisson_sf = 1 - np.cumsum(np.exp(j * np.log(nc / 2) - nc / 2 - log_gamma(j + 1)))
    return (
        gamma_cdf(z / 2, df / 2)
        - np.exp(_gamma_logpdf(z[:, None] / 2, df / 2 + j + 1)) @ poisson_sf
    )


FAMILIES = {
    "argus": DistributionFamily(
        UNIT,
        _argus_logpdf,
        lambda z, chi: 1
        - _argus_normalizer(chi * np.sqrt(1 - z**2)) / _argus_normalizer(chi),
        shapes=((0.05, 20),),
        starts=((1,),),
    ),
    "bradford": DistributionFamily(
        UNIT,
        lambda z, c: np.log(c / np.log1p(c)) - np.log1p(c * z),
        lambda z, c: np.log1p(c * z) / np.log1p(c),
        shapes=((1e-4, 1e4),),
        starts=((1,),),
    ),
    "burr": DistributionFamily(
        POSITIVE,
        _burr_logpdf,
        lambda z, c, d: _genlogistic_cdf(c * np.log(z), d),
        shapes=((1, 200), (0.01, 100)),
        starts=((2, 0.55), (2, 1), (4, 1), (8, 0.3)),
        typical=lambda c, d: (2 ** (1 / d) - 1) ** (-1 / c),
    ),
    "chi": DistributionFamily(
        POSITIVE,
        lambda z, df: _gamma_logpdf(z**2 / 2, df / 2) + np.log(z),
        lambda z, df: gamma_cdf(z**2 / 2, df / 2),
        shapes=((1, 1000),),
        starts=((1,), (3,)),
        typical=np.sqrt,
    ),
    "chi2": DistributionFamily(
        POSITIVE,
        lambda z, df: _gamma_logpdf(z / 2, df / 2) - np.log(2),
        lambda z, df: gamma_cdf(z / 2, df / 2),
        shapes=((2, 2000),),
        starts=((2,), (4,), (1000,)),
        typical=lambda df: df,
    ),
    # If more than 1/11 of the rows tie at the maximum value, a spike there makes the likelihood
    # unbounded. The fit is then the best non-degenerate local maximum.
    "crystalball": DistributionFamily(
        LINE,
        _crystalball_logpdf,
        _crystalball_cdf,
        shapes=((0.1, 10), (1.1, 100)),
        starts=((2, 5),),
    ),
    "dgamma": DistributionFamily(
        LINE,
        lambda z, a: _gamma_logpdf(np.abs(z) + 1e-300, a) - np.log(2),
        lambda z, a: 0.5 + np.sign(z) * gamma_cdf(np.abs(z), a) / 2,
        shapes=((1, 100),),
        starts=((1,), (1.5,), (4,)),
        is_notched=True,
    ),
    "expon": DistributionFamily(POSITIVE, np.negative, lambda z: -np.expm1(-z)),
    "exponnorm": DistributionFamily(
        LINE,
        _exponnorm_logpdf,
        lambda z, k: normal_cdf(z) - k * np.exp(_exponnorm_logpdf(z, k)),
        shapes=((0.05, 1000),),
        starts=((900,), (1,), (100,)),
        typical=lambda k: k,
    ),
    "exponpow": DistributionFamily(
        POSITIVE,
        lambda z, b: np.log(b) + (b - 1) * np.log(z) + z**b - np.expm1(z**b),
        lambda z, b: -np.expm1(-np.expm1(z**b)),
        shapes=((1, 100),),
        starts=((1,), (1.5,)),
        typical=lambda b: 0.4 ** (1 / b),
    ),
    "gamma": DistributionFamily(
        POSITIVE,
        _gamma_logpdf,
        gamma_cdf,
        shapes=((1, 1000),),
        starts=((1,), (2,), (500,)),
        typical=lambda a: a,
    ),
    # The conventional first shape parameter is redundant with the scale, so it is fixed at 1.
    "genexpon": DistributionFamily(
        POSITIVE,
        lambda z, b, c: np.log1p(-b * np.expm1(-c * z))
        - _genexpon_cumulative_hazard(z, b, c),
        lambda z, b, c: -np.expm1(-_genexpon_cumulative_hazard(z, b, c)),
        shapes=((1e-3, 1e5), (1e-3, 1e5)),
        starts=((1e-3, 1), (10, 5)),
        typical=lambda b, c: 1 / (1 + 1 / (1 / b + 1 / np.sqrt(b * c))),
    ),
    "genextreme": DistributionFamily(
        LINE,
        _genextreme_logpdf,
        lambda z, c: np.exp(-np.exp(_extreme_value_log_rate(z, c))),
        shapes=((-1, 1),),
        starts=((0,),),
    ),
    "gengamma": DistributionFamily(
        POSITIVE,
        _gengamma_logpdf,
        lambda z, a, c: gamma_cdf(z**c, a),
        shapes=((0.05, 1000), (0.1, 20)),
        starts=((1.05, 1), (3, 1)),
        typical=lambda a, c: a ** (1 / c),
    ),
    "genlogistic": DistributionFamily(
        LINE,
        _genlogistic_logpdf,
        _genlogistic_cdf,
        shapes=((0.01, 1000),),
        starts=((0.02,), (0.1,), (1,)),
        typical=np.log,
    ),
    "gennorm": DistributionFamily(
        LINE,
        lambda z, beta: np.log(beta / 2) - log_gamma(1 / beta) - np.abs(z) ** beta,
        lambda z, beta: 0.5 + np.sign(z) * gamma_cdf(np.abs(z) ** beta, 1 / beta) / 2,
        shapes=((0.5, 50),),
        starts=((1.5,),),
    ),
    "invgauss": DistributionFamily(
        POSITIVE,
        _invgauss_logpdf,
        _invgauss_cdf,
        shapes=((1e-4, 100),),
        starts=((0.2,),),
        typical=lambda mu: mu,
    ),
    "ncx2": DistributionFamily(
        POSITIVE,
        _ncx2_logpdf,
        _ncx2_cdf,
        shapes=((2, 1000), (1e-3, 1000)),
        starts=((2.1, 4), (4, 4)),
        typical=lambda df, nc: df + nc,
    ),
    "norm": DistributionFamily(
        LINE, lambda z: -(z**2) / 2 - _LOG_SQRT_TWO_PI, normal_cdf
    ),
    "pearson3": DistributionFamily(
        LINE,
        _pearson3_logpdf,
        _pearson3_cdf,
        shapes=((-2, 2),),
        starts=((0.1,), (-0.1,), (0.7,), (-0.7,)),
    ),
    "t": DistributionFamily(
        LINE,
        t_log_density,
        lambda z, df: 0.5 + np.sign(z) * (1 - t_two_sided_p_value(z, df)) / 2,
        shapes=((1, 1000),),
        starts=((1,), (1.5,), (100,)),
    ),
    "uniform": DistributionFamily(UNIT, np.zeros_like, lambda z: z),
    "wald": DistributionFamily(POSITIVE, _invgauss_logpdf, _invgauss_cdf),
}
