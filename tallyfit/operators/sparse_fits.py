"""Least squares and logistic regression on a sparse design, using one Spark aggregation per step.

For up to ``DENSE_WIDTH`` columns, tasks compute the full Gram matrix, which takes the fewest
passes. Least squares also does this when a single categorical column accounts for the extra width.
Other wide designs use only matrix-vector products. All solvers converge to the same weights.
"""

from __future__ import annotations

import math
from collections import deque
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.operators.blocks import add_each
from tallyfit.operators.descent import (
    MAX_PASSES,
    NewtonOptimizer,
    QuadraticApproximation,
    newton_cg,
)
from tallyfit.operators.linear import RANK_TOLERANCE
from tallyfit.operators.metrics import ConfusionCounts
from tallyfit.operators.sparse import (
    SparseDesign,
    SparseEncoding,
    SparseModel,
    sparse_design,
)

DENSE_WIDTH = 256
MAX_STEPS = 5_000
# Maximum total entries in the basis vectors that LSQR stores for reorthogonalisation.
MAX_STORED_ENTRIES = 2**24


def fit_least_squares_model(
    df: DataFrame, encoding: SparseEncoding, label: str
) -> SparseModel:
    """Run :func:`fit_least_squares` on ``df`` and return a model that can score new data."""
    with sparse_design(df, encoding, label) as design:
        return SparseModel.of(encoding, design.raw_weights(fit_least_squares(design)))


def fit_least_squares(design: SparseDesign) -> np.ndarray:
    """Return standardised least-squares weights, using the minimum-norm solution if not unique."""
    if not design.n:
        return np.zeros(design.width)
    if design.width - len(design.widest_category) > DENSE_WIDTH:
        return _lsqr(design)
    if design.width > DENSE_WIDTH:
        return _fit_fixed_effects(design)
    label_mean = design.label_mean
    sums = design.dense_sums(
        lambda z, labels: z[:, 1:].T @ np.hstack([labels - label_mean, z[:, 1:]])
    )
    return np.append(
        label_mean,
        np.linalg.pinv(sums[:, 1:], RANK_TOLERANCE, hermitian=True) @ sums[:, 0],
    )


def _fit_fixed_effects(design: SparseDesign) -> np.ndarray:
    """Fit with the widest categorical column absorbed as fixed effects (Frisch and Waugh, 1933).

    The other features are fitted within levels, and each level's effect is its mean residual. This
    takes a small, fixed number of passes, and only the last returns a vector with an entry per
    level. Unidentified coefficients, such as the slope of a feature that is constant within every
    level, are chosen to minimise the norm.
    """
    n = design.n
    label_mean = design.label_mean
    level_indices = design.widest_category
    other_indices = np.setdiff1d(np.arange(design.width - 1), level_indices)

    def compute_row_gram(z: np.ndarray, labels: np.ndarray) -> np.ndarray:
        values = np.hstack([labels - label_mean, z[:, 1:]])
        return values.T @ values

    def compute_level_grams(
        has_indicator: np.ndarray, counts: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        """Return Gram matrices weighted by row count, indicator variance and reference-level mask."""
        values = np.column_stack([means, np.ones(len(means))])
        variances = has_indicator * counts / n * (1 - counts / n)
        return np.array(
            [
                values.T * weight @ values
                for weight in (counts, variances, ~has_indicator)
            ]
        )

    total_gram = design.narrowed(other_indices).dense_sums(compute_row_gram)
    between_gram, level_norm, reference_gram = design.level_sums(compute_level_grams)
    within_gram = total_gram - between_gram[:-1, :-1]
    eigvals, eigvecs = np.linalg.eigh(within_gram[1:, 1:])
    is_identified = eigvals > RANK_TOLERANCE * np.trace(total_gram[1:, 1:])
    slopes = eigvecs[:, is_identified] @ (
        within_gram[0, 1:] @ eigvecs[:, is_identified] / eigvals[is_identified]
    )

    # A level's effect is [*means, 1] @ coefs, where coefs = [1, *-slopes, -reference_residual].
    coefs = np.concatenate([[1], -slopes, [0]])
    null_basis = np.pad(eigvecs[:, ~is_identified], [(1, 1), (0, 0)])
    if reference_gram.any():
        coefs[-1], null_basis[-1] = (
            -reference_gram[-1] @ coefs,
            -reference_gram[-1] @ null_basis,
        )
    else:
        null_basis = np.column_stack([null_basis, np.eye(len(coefs))[-1]])
    norm_matrix = level_norm + np.diag(np.pad(np.ones(len(other_indices)), 1))
    coefs -= (
        null_basis
        @ np.linalg.pinv(null_basis.T @ norm_matrix @ null_basis, hermitian=True)
        @ null_basis.T
        @ norm_matrix
        @ coefs
    )

    weights = np.zeros(design.width)
    weights[0], weights[1 + other_indices] = label_mean, -coefs[1:-1]
    [residual_products], _, _ = design.products(
        weights, lambda labels, scores: (labels - scores, 0)
    )
    frequencies = design.shares(level_indices)
    weights[1 + level_indices] = (
        residual_products[1 + level_indices] * (1 - frequencies) / n
    )
    weights[1 + level_indices] += np.sqrt(frequencies * (1 - frequencies)) * coefs[-1]
    return weights


def _lsqr(design: SparseDesign, tolerance: float = 1e-12) -> np.ndarray:
    """Solve with LSQR (Paige and Saunders, 1982), whose updates all lie in the row space.

    The fit converges when every feature's correlation with the residuals, in units of the label's
    standard deviation, is bounded by ``tolerance``.

    LSQR maintains a vector ``u`` with one entry per row. Here each pass recomputes it as
    ``Z @ u_weights + label_coef * label``, so the cached rows are immutable and can be rebuilt at
    any time.
    """
    weights = np.zeros(design.width)
    weights[0] = label_mean = design.label_mean

    def multiply_transpose(
        u_weights: np.ndarray, label_coef: float
    ) -> tuple[np.ndarray, float]:
        """Return the features' products with the normalised ``u``, and the norm of ``u``."""

        def compute_u(
            labels: np.ndarray, scores: np.ndarray
        ) -> tuple[np.ndarray, float]:
            u = scores + label_coef * (labels - label_mean)
            return u, np.square(u).sum()

        [products], squared_norm, _ = design.products(u_weights, compute_u)
        return np.append(0, products[1:]) / (math.sqrt(squared_norm) or 1), math.sqrt(
            squared_norm
        )

    u_weights, label_coef = np.zeros(design.width), 1.0
    v, beta = multiply_transpose(u_weights, label_coef)
    alpha = np.linalg.norm(v)
    threshold = tolerance * math.sqrt(design.n) * beta
    basis: deque[np.ndarray] = deque(maxlen=max(MAX_STORED_ENTRIES // design.width, 1))
    residual_norm = beta
    cosine = -1.0
    sine = 0.0
    direction = np.zeros(design.width)
    for _ in range(MAX_STEPS):
        if residual_norm * alpha * abs(cosine) <= threshold:
            return weights
        basis.append(v := v / alpha)
        rho_bar = -cosine * alpha
        direction = v - sine * alpha * direction
        u_weights, label_coef = v - alpha * u_weights / beta, -alpha * label_coef / beta
        products, beta = multiply_transpose(u_weights, label_coef)
        rho = math.hypot(rho_bar, beta)
        cosine = rho_bar / rho
        sine = beta / rho
        direction = direction / rho
        weights = weights + cosine * residual_norm * direction
        residual_norm = sine * residual_norm
        # Reorthogonalise: rounding would reintroduce earlier directions and double the iterations.
        v = products - beta * v
        for basis_vector in basis:
            v -= (basis_vector @ v) * basis_vector
        alpha = np.linalg.norm(v)
    raise RuntimeError("the least-squares fit did not converge")


def fit_logistic(design: SparseDesign, cost: float = 1.0) -> np.ndarray:
    """Return standardised logistic regression weights, with ``cost`` as the weight of class 1.

    Minimises the weighted sum of log losses plus an L2 penalty of half the squared weights,
    including the intercept. Uses Newton steps because rare levels often separate the classes, and
    quasi-Newton methods cannot track the curvature in that case.
    """

    def compute_loss_terms(
        labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the per-row first and second derivatives of the loss, and the total loss."""
        sign = 1 - 2 * labels
        sample_weight = np.where(labels == 1, cost, 1.0)
        losses = np.logaddexp(0, sign * scores)
        weighted_error = -sample_weight * np.expm1(-losses)
        return (
            sign * weighted_error,
            weighted_error * np.exp(-losses),
            np.sum(sample_weight * losses),
        )

    def scale_by_curvature(
        labels: np.ndarray, scores: np.ndarray, score_deltas: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return compute_loss_terms(labels, scores)[1] * score_deltas, 0

    def approximate_objective(weights: np.ndarray) -> QuadraticApproximation:
        def multiply_hessian(direction: np.ndarray) -> np.ndarray:
            return (
                design.products([weights, direction], scale_by_curvature).with_features[
                    0
                ]
                + direction
            )

        (gradient, _), loss, precondition = design.products(weights, compute_loss_terms)
        return QuadraticApproximation(
            loss + np.sum(weights**2) / 2,
            gradient + weights,
            multiply_hessian,
            precondition,
        )

    def compute_loss_gradient_hessian(
        weights: np.ndarray, z: np.ndarray, labels: np.ndarray
    ) -> tuple:
        row_gradients, curvatures, loss = compute_loss_terms(
            labels.ravel(), z @ weights
        )
        return loss, row_gradients @ z, z.T * curvatures @ z

    optimizer = NewtonOptimizer(np.zeros(design.width), None)
    if design.n and design.width > DENSE_WIDTH:
        return newton_cg(optimizer.trial, approximate_objective, polish=True)
    for _ in range(MAX_PASSES):
        weights = optimizer.trial
        if optimizer.done or not design.n:
            return weights
        loss, gradient, hessian = design.dense_sums(
            partial(compute_loss_gradient_hessian, weights), add_each
        )
        optimizer.advance(
            loss + weights @ weights / 2,
            gradient + weights,
            hessian + np.eye(design.width),
        )
    raise RuntimeError("the logistic regression did not converge")


def confusion_at_cutoff(
    design: SparseDesign, weights: np.ndarray, cutoff: float
) -> ConfusionCounts:
    """Return confusion counts for a logistic model predicting class 1 above probability ``cutoff``."""

    def count_outcomes(
        labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted_negative = scores <= math.log(cutoff / (1 - cutoff))
        return labels, np.bincount(2 * predicted_negative + (labels != 1), minlength=4)

    return (
        ConfusionCounts(*design.products(weights, count_outcomes).extra.tolist())
        if design.n
        else ConfusionCounts()
    )
