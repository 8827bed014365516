"""Maximum spacing estimation for the gamma distribution, evaluated per sorted run of values.

``frame`` holds a group's minimum and the offset of its mean from that minimum. A search point has
three nearly independent coordinates: the log of the gap between the location and the minimum, the
log of the shape, and the offset of the fitted mean from the group mean in standard deviations.

``climb`` is the trust-region optimizer state packed into one array: the radius (0 once finished),
the next trial point, and the best point so far with its mean log spacing, gradient and Hessian.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from tallyfit.functions.special import gamma_log_tails, log_gamma

SHAPE_BOUNDS = (0.01, 1_000.0)
# The optimizer stops when no step has a predicted per-row improvement above this threshold.
MIN_IMPROVEMENT = 1e-7

_LOG_FLOOR = -1e5
_FINITE_DIFF_STEP = 0.005
# Finite-difference stencil (centre plus offsets along one or two axes) and its single-axis mask.
_STENCIL = np.array([offset for offset in product((0, 1, -1), repeat=3) if 0 in offset])
_AXIAL_MASK = np.abs(_STENCIL).sum(1) == 1
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(3)
_DAMPING_FACTORS = np.append(0, np.logspace(-7, 9, 49))


def frame_of(tops: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Compute ``frame`` from bin maxima and counts. The first bin must hold only the minimum."""
    return np.array([tops[0], (tops - tops[0]) @ (n / n.sum())])


def start(frame: np.ndarray, tops: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Initialize the optimizer at the best binned fit, starting from small, medium and large gaps."""
    run = np.append(-np.inf, tops), n, 0, n.sum()
    midpoints = (tops + np.append(tops[0], tops[:-1])) / 2 - tops[0]
    weights = n / n.sum()
    (min_log_gap, *_), candidates = _parameter_bounds(frame)[0], []
    for grid in (
        np.linspace(-60, -6, 19),
        np.linspace(-5, 0, 11),
        np.linspace(0.5, 4, 8),
    ):
        log_gaps = np.maximum(np.log(frame[1]) + grid, min_log_gap)
        x = np.exp(log_gaps)[:, None] * np.where(midpoints > 0, 1, 0.5) + midpoints
        # Thom's approximation to the maximum likelihood estimate of the shape.
        log_ratio = np.maximum(np.log(x @ weights) - np.log(x) @ weights, 1e-9)
        shapes = np.clip(
            (1 + np.sqrt(1 + 4 * log_ratio / 3)) / (4 * log_ratio), *SHAPE_BOUNDS
        )
        points = np.column_stack([log_gaps, np.log(shapes), np.zeros(len(grid))])
        state = _init_optimizer_state(
            points[_mean_log_spacings(frame, points, *run).argmax()]
        )
        while state[0]:
            state = advance(frame, state, around(frame, state, *run))
        candidates.append((state[7], state[4:7].tolist()))
    return _init_optimizer_state(np.array(max(candidates)[1]))


def around(frame: np.ndarray, climb: np.ndarray, *run: np.ndarray) -> np.ndarray:
    """Evaluate one run's contribution to the mean log spacing on the trial point's stencil."""
    return _mean_log_spacings(frame, climb[1:4] + _FINITE_DIFF_STEP * _STENCIL, *run)


def advance(frame: np.ndarray, climb: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the state after one trust-region step, given :func:`around` summed over all runs."""
    [radius], trial, point, [objective], gradient, hessian = np.split(
        climb, [1, 4, 7, 8, 11]
    )
    if means[0] > objective:
        deltas = means - means[0]
        gradient = (deltas * _AXIAL_MASK) @ _STENCIL / (2 * _FINITE_DIFF_STEP)
        second_diffs = _STENCIL.T * deltas @ _STENCIL / 4
        np.fill_diagonal(second_diffs, (deltas * _AXIAL_MASK) @ _STENCIL**2)
        radius = 2 * radius
        point = trial
        objective = means[0]
        hessian = second_diffs / _FINITE_DIFF_STEP**2
    else:
        radius = np.abs(trial - point).max() / 4
    (low, high), hessian = _parameter_bounds(frame), hessian.reshape(3, 3)
    is_free = np.where(gradient > 0, point < high, point > low)
    eigvals, eigvecs = np.linalg.eigh(-hessian * np.outer(is_free, is_free))
    steps = (
        (gradient * is_free)
        @ eigvecs
        / (np.abs(eigvals) + _DAMPING_FACTORS[:, None] + 1e-12)
        @ eigvecs.T
    )
    steps = np.clip(point + steps * is_free, low, high) - point
    predicted_gains = steps @ gradient + np.sum(steps @ hessian * steps, axis=1) / 2
    best_idx = np.where(
        np.abs(steps).max(1) <= radius, predicted_gains, -np.inf
    ).argmax()
    radius *= predicted_gains[best_idx] > MIN_IMPROVEMENT and radius > 1e-6
    return np.hstack(
        [radius, point + steps[best_idx], point, objective, gradient, hessian.ravel()]
    )


def parameters(frame: np.ndarray, climb: np.ndarray) -> np.ndarray:
    """Return the shape, location and scale at the optimizer's best point."""
    shape, gap, log_scale = np.ravel(_unpacked(frame, climb[None, 4:7]))
    location = min(frame[0] - gap, np.nextafter(frame[0], -np.inf))
    return np.array([np.clip(shape, *SHAPE_BOUNDS), location, np.exp(log_scale)])


def assess(
    fit: np.ndarray, edges: np.ndarray, n: np.ndarray, below: int, total: int
) -> np.ndarray:
    """Return one run's sum of log spacings and Kolmogorov-Smirnov distance under a fit."""
    shape, location, scale = fit.reshape(3, 1, 1)
    all_edges, counts = _append_upper_tail(edges, n, below, total)
    log_spacings = _log_spacings(
        all_edges - location, np.diff(all_edges), shape, np.log(scale)
    )[0]
    fitted_cdf = np.exp(
        gamma_log_tails(np.log(edges[1:] - location) - np.log(scale), shape)[0][0]
    )
    cum_counts = below + np.cumsum(n)
    ks_distance = np.maximum(
        cum_counts / total - fitted_cdf, fitted_cdf - (cum_counts - n) / total
    ).max()
    return np.array([counts @ (log_spacings - np.log(counts)), ks_distance])


def _init_optimizer_state(point: np.ndarray) -> np.ndarray:
    return np.hstack([0.5, point, point, -np.inf, np.zeros(12)])


def _parameter_bounds(frame: np.ndarray) -> np.ndarray:
    """Return the lower and upper search bounds. The gap must be resolvable in double precision."""
    gap_bounds = max(frame[0] - np.nextafter(frame[0], -np.inf), 1e-300), 1e300
    return np.column_stack([np.log(gap_bounds), np.log(SHAPE_BOUNDS), (-30, 30)])


def _unpacked(frame: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert search points to column vectors of shapes, gaps and log scales."""
    log_gap, log_shape, mean_shift = points.T[:, :, None]
    shape, gap = np.exp(log_shape), np.exp(log_gap)
    return shape, gap, np.log(gap + frame[1]) + mean_shift / np.sqrt(shape) - log_shape


def _mean_log_spacings(
    frame: np.ndarray,
    points: np.ndarray,
    edges: np.ndarray,
    n: np.ndarray,
    below: int,
    total: int,
) -> np.ndarray:
    (shape, gap, log_scale), (edges, n) = _unpacked(frame, points), _append_upper_tail(
        edges, n, below, total
    )
    return _log_spacings(edges - frame[0] + gap, np.diff(edges), shape, log_scale) @ (
        n / total
    )


def _append_upper_tail(
    edges: np.ndarray, n: np.ndarray, below: int, total: int
) -> tuple[np.ndarray, ...]:
    """Append the upper-tail spacing if this run contains the group's maximum."""
    return (
        (np.append(edges, np.inf), np.append(n, 1))
        if below + n.sum() == total
        else (edges, n)
    )


def _log_spacings(
    distances: np.ndarray, widths: np.ndarray, shape: np.ndarray, log_scale: np.ndarray
) -> np.ndarray:
    """Return the log probability mass between consecutive edges, for each row of ``distances``.

    ``distances`` are measured from the location. Narrow spacings integrate the density by
    quadrature, because subtracting tail probabilities would cause catastrophic cancellation.
    """
    with np.errstate(all="ignore"):
        log_z = np.log(np.maximum(distances, 0)) - log_scale
        log_left = log_z[:, :-1]
        log_width = np.log1p(widths / distances[:, :-1])
        z = np.exp(log_left)
        offsets = log_width * (_NODES[:, None, None] + 1) / 2
        quadrature = np.tensordot(
            _WEIGHTS / 2, np.exp(shape * offsets - z * np.expm1(offsets)), 1
        )
        log_mass = (
            shape * log_left - z - log_gamma(shape) + np.log(log_width * quadrature)
        )
        is_wide = ~(log_width * (np.abs(shape - z) + np.sqrt(z) + 1) < 0.1)
        endpoints = np.array([log_left[is_wide], log_z[:, 1:][is_wide]])
        log_cdf, log_sf = gamma_log_tails(
            endpoints, np.broadcast_to(shape, is_wide.shape)[is_wide]
        )
        smaller_tail, larger_tail = np.where(
            log_cdf[1] < log_sf[0], log_cdf, log_sf[::-1]
        )
        log_mass[is_wide] = larger_tail + np.log(-np.expm1(smaller_tail - larger_tail))
    return np.fmax(log_mass, _LOG_FLOOR)
