"""Convex optimisation steps that run on the driver between Spark passes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 200
# Convergence threshold for all optimisers: the final step length, in standard errors.
STEP_TOLERANCE = 1e-6
# Conjugate gradient tolerance for a Newton step: the residual norm relative to the gradient norm.
_CG_TOLERANCE = 0.1


class NewtonOptimizer:
    """Damped Newton optimiser that falls back to a BFGS update when a pass provides no Hessian.

    Evaluate the loss at :attr:`trial` and call :meth:`advance` until :attr:`done`; the minimiser
    is then in :attr:`trial`.
    """

    def __init__(self, start: np.ndarray, curvature: np.ndarray | None):
        self.trial = start
        self.curvature = curvature
        self.done = False
        self._point = start
        self._loss = np.inf
        self._gradient = None

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray | None
    ) -> None:
        """Take the next Newton step, or backtrack if the last one increased the loss."""
        if not loss <= self._loss * (1 + 1e-11):
            self.trial = self._point + (self.trial - self._point) / 4
            return
        if hessian is not None:
            self.curvature = hessian
        elif self._gradient is not None:
            self._learn_curvature(self.trial - self._point, gradient - self._gradient)
        self._point, self._loss, self._gradient = self.trial, loss, gradient
        scale = np.sqrt(np.diag(self.curvature))
        step = (
            np.linalg.solve(self.curvature / np.outer(scale, scale), -gradient / scale)
            / scale
        )
        self.trial = self._point + step
        self.done = -gradient @ step <= STEP_TOLERANCE**2

    def _learn_curvature(self, step: np.ndarray, grad_diff: np.ndarray) -> None:
        if step @ grad_diff > 0:
            predicted_diff = self.curvature @ step
            self.curvature = (
                self.curvature
                + np.outer(grad_diff, grad_diff / (step @ grad_diff))
                - np.outer(predicted_diff, predicted_diff / (step @ predicted_diff))
            )


class QuadraticApproximation(NamedTuple):
    """Local quadratic model of a loss, for fits with too many features to materialise a Hessian.

    ``curve`` computes a Hessian-vector product, which costs one pass over the data.
    ``precondition`` applies an approximate inverse Hessian without reading the data.
    """

    loss: float
    gradient: np.ndarray
    curve: Callable[[np.ndarray], np.ndarray]
    precondition: Callable[[np.ndarray], np.ndarray]


def newton_cg(
    start: np.ndarray,
    approximate: Callable[[np.ndarray], QuadraticApproximation],
    step_tolerance: float = STEP_TOLERANCE,
    polish: bool = False,
) -> np.ndarray:
    """Minimise a loss with the truncated Newton-CG method (Dembo and Steihaug, 1983).

    Stops when a step is shorter than ``step_tolerance`` standard errors. With ``polish``, that step
    is solved to a tighter tolerance, so the final gradient is small regardless of rounding in the
    sums.
    """
    point, current = start, approximate(start)
    for _ in range(MAX_PASSES):
        step = _conjugate_gradients(current)
        if -np.sum(current.gradient * step) <= step_tolerance**2:
            return point + (
                _conjugate_gradients(current, _CG_TOLERANCE**2) if polish else step
            )
        while not (candidate := approximate(point + step)).loss <= current.loss * (
            1 + 1e-11
        ):
            step = step / 2
        point, current = point + step, candidate
    raise RuntimeError("the fit did not converge")


def _conjugate_gradients(
    approx: QuadraticApproximation, tolerance: float = _CG_TOLERANCE
) -> np.ndarray:
    step = np.zeros_like(approx.gradient)
    residual = -approx.gradient
    direction = approx.precondition(residual)
    norm_sq = np.sum(residual * direction)
    threshold = tolerance**2 * norm_sq
    while norm_sq > threshold:
        hessian_product = approx.curve(direction)
        step_size = norm_sq / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = approx.precondition(residual)
        norm_sq, prev_norm_sq = np.sum(residual * preconditioned), norm_sq
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return step
