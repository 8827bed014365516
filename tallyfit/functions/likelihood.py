"""Initial estimates for maximum likelihood fitting, computed on a batch of binned samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyfit.functions.families import LINE, UNIT, DistributionFamily

_TOLERANCE = 1e-7
# These limits apply only to initialization; the search on the full data continues from its result.
_MAX_STEPS, _MAX_RESTARTS = 600, 8
# Minimum distance from the extreme values to the support boundary, in mean absolute deviations.
_SUPPORT_MARGIN = 1e-8


def init_search(
    family: DistributionFamily, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a frame, initial point and search directions per row of sorted, weighted values.

    See :func:`decode_parameters` for the definitions of frames and points.
    """
    weights = weights / weights.sum(1, keepdims=True)
    median = _weighted_medians(values, weights)
    mean_abs_dev = (weights * np.abs(values - median)).sum(1, keepdims=True)
    # Standardize values and their (min, mean, max) by the median and mean absolute deviation.
    x = (values - median) / mean_abs_dev
    margin = (
        _SUPPORT_MARGIN + 4 * np.spacing(np.abs(values).max(1)) / mean_abs_dev[:, 0]
    )
    sample_stats = np.column_stack(
        [x[:, 0] - margin, (weights * x).sum(1), x.max(1) + margin]
    )
    sample_ids = np.repeat(np.arange(len(x)), len(family.starts))

    def loss(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        idx = sample_ids[rows]
        location, scale, *shapes = _decode_points(family, points, sample_stats[idx]).T[
            :, :, None
        ]
        log_density = family.log_density((x[idx] - location) / scale, *shapes)
        nll = np.log(scale[:, 0]) - np.einsum("ij,ij->i", weights[idx], log_density)
        return np.where(np.isfinite(nll), nll, np.inf)

    initial_points = np.tile(
        [[0.01, 0.0, *_encode_shapes(family, s)] for s in family.starts], (len(x), 1)
    )
    if family.starts[1:]:
        # A narrow peak on the main cluster, or a support that begins right at the minimum, can be
        # a separate local maximum. With multiple starting points, the first targets that case.
        narrow_scale = np.maximum(
            _weighted_medians(np.abs(x), weights), _SUPPORT_MARGIN
        )
        peak_start = np.hstack([0.01 * narrow_scale, np.log(narrow_scale)])
        edge_start = (np.log(_SUPPORT_MARGIN), 0.0)
        initial_points[:: len(family.starts), :2] = (
            peak_start if family.support == LINE else edge_start
        )
    with np.errstate(all="ignore"):
        points, losses = _nelder_mead(
            loss, initial_points, step=0.5, tolerance=100 * _TOLERANCE
        )
        # A simplex can collapse against a bound, so restart until the loss stops improving.
        for _ in range(_MAX_RESTARTS):
            points = (
                _snap_to_best_midpoints(loss, points, x[sample_ids])
                if family.is_notched
                else points
            )
            prev_losses, (points, losses) = losses, _nelder_mead(
                loss, points, 0.1, _TOLERANCE
            )
            if not (losses < prev_losses - 100 * _TOLERANCE).any():
                break
        best_idx = losses.reshape(len(x), -1).argmin(1) + np.arange(len(x)) * len(
            family.starts
        )
        # The Hessian's eigenvectors are conjugate directions, so steps along them do not interfere.
        steps = 0.01 * np.vstack([np.zeros(points.shape[1]), np.eye(points.shape[1])])
        stencil_losses = np.array(
            [[loss(best_idx, points[best_idx] + a + b) for a in steps] for b in steps]
        )
        hessian = (
            stencil_losses[1:, 1:]
            - stencil_losses[:1, 1:]
            - stencil_losses[1:, :1]
            + stencil_losses[0, 0]
        )
        directions = np.linalg.eigh(np.nan_to_num(hessian.T, posinf=0, neginf=0))[1].mT
    return np.hstack([median, mean_abs_dev, sample_stats]), points[best_idx], directions


def decode_parameters(
    family: DistributionFamily, frame: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Convert unconstrained search points to valid ``(location, scale, *shapes)`` parameters.

    ``frame`` holds a sample's median and mean absolute deviation, followed by its min, mean and
    max standardized by those two.
    """
    params = _decode_points(family, points, frame[2:])
    params[:, :2] *= frame[1]
    params[:, 0] += frame[0]
    return params


def _snap_to_best_midpoints(
    loss: Callable[[np.ndarray, np.ndarray], np.ndarray],
    points: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Move each location to the best midpoint between adjacent values, if that lowers the loss."""
    rows = np.arange(len(points))
    locations = np.column_stack([points[:, 0], (values[:, 1:] + values[:, :-1]) / 2])
    losses = [
        loss(rows, np.column_stack([location, points[:, 1:]]))
        for location in locations.T
    ]
    return np.column_stack([locations[rows, np.argmin(losses, axis=0)], points[:, 1:]])


def _weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=1, weights=weights, method="inverted_cdf")[
        :, None
    ]


def _encode_shapes(
    family: DistributionFamily, shapes: tuple[float, ...]
) -> list[float]:
    """Map shapes to search coordinates, inverting the shape transform in :func:`_decode_points`."""
    fractions = [
        (
            np.log(shape / low) / np.log(high / low)
            if low > 0
            else (shape - low) / (high - low)
        )
        for shape, (low, high) in zip(shapes, family.shapes, strict=True)
    ]
    return [2 * np.arcsin(2 * fraction - 1) for fraction in fractions]


def _decode_points(
    family: DistributionFamily, points: np.ndarray, sample_stats: np.ndarray
) -> np.ndarray:
    """Map unconstrained points to ``(location, scale, *shapes)`` whose support covers all values."""
    raw_location, raw_scale, *angles = points.T
    minimum, mean, maximum = sample_stats.T
    fractions = [(1 + np.sin(angle / 2)) / 2 for angle in angles]
    shapes = [
        np.minimum(
            (
                low * (high / low) ** fraction
                if low > 0
                else low + (high - low) * fraction
            ),
            high,
        )
        for fraction, (low, high) in zip(fractions, family.shapes, strict=True)
    ]
    if family.support == LINE:
        offset = family.typical(*shapes) if family.typical else 0.0
        scale = np.exp(raw_scale) / np.hypot(1, offset)
        location = raw_location - scale * offset
    else:
        location = minimum - np.exp(raw_location)
        if family.support == UNIT:
            scale = maximum + np.exp(raw_scale) - location
        else:
            scale = (mean - location) * np.exp(raw_scale / 2)
            scale = scale / family.typical(*shapes) if family.typical else scale
    return np.column_stack([location, scale, *shapes])


def _nelder_mead(
    loss: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_points: np.ndarray,
    step: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Nelder-Mead (1965), vectorized over rows, and return the best points and their losses."""
    n, n_dims = initial_points.shape
    simplex = initial_points[:, None, :] + step * np.vstack(
        [np.zeros(n_dims), np.eye(n_dims)]
    )
    rows = np.arange(n)
    losses = np.column_stack([loss(rows, simplex[:, i]) for i in range(n_dims + 1)])
    for _ in range(_MAX_STEPS):
        order = (rows[:, None], losses[rows].argsort(1))
        simplex[rows], losses[rows] = simplex[order], losses[order]
        rows = rows[losses[rows, -1] - losses[rows, 0] > tolerance]
        if not len(rows):
            break
        centroid = simplex[rows, :-1].mean(1)
        direction = centroid - simplex[rows, -1]
        reflected_loss = loss(rows, centroid + direction)
        # Expand, reflect or contract, depending on how the reflected point ranks among the vertices.
        coeff = np.select(
            list(reflected_loss < losses[rows][:, [0, -2, -1]].T), [2, 1, 0.5], -0.5
        )
        needs_eval = coeff != 1
        trial_loss = reflected_loss.copy()
        trial_loss[needs_eval] = loss(
            rows[needs_eval], (centroid + coeff[:, None] * direction)[needs_eval]
        )
        shrink_rows = rows[
            (coeff < 1)
            & ~((trial_loss <= reflected_loss) & (trial_loss < losses[rows, -1]))
        ]
        simplex[rows, -1] = (
            centroid
            + np.where(trial_loss <= reflected_loss, coeff, 1)[:, None] * direction
        )
        losses[rows, -1] = np.minimum(trial_loss, reflected_loss)
        if len(shrink_rows):
            simplex[shrink_rows] = (simplex[shrink_rows] + simplex[shrink_rows, :1]) / 2
            shrunk_losses = loss(
                np.repeat(shrink_rows, n_dims + 1),
                simplex[shrink_rows].reshape(-1, n_dims),
            )
            losses[shrink_rows] = shrunk_losses.reshape(len(shrink_rows), -1)
    best_idx = (np.arange(n), losses.argmin(1))
    return simplex[best_idx], losses[best_idx]
