"""Tests for batched logistic losses, gradients and Hessians against their analytic formulas."""

import numpy as np
import pytest

from tallyfit.operators import logistic


@pytest.mark.parametrize("flags", [[], [1, 2, 4, 7, 9, 14]])
@pytest.mark.parametrize("scale", [0.5, 200])
def test_models_differing_in_one_feature_share_computation(monkeypatch, scale, flags):
    rng, n = np.random.default_rng(2), 9_000
    x = np.column_stack([np.ones(n), rng.normal(size=(n, 14))])
    x[:, flags] = x[:, flags] > 0.5
    labels, is_train = rng.integers(0, 2, (2, n))
    columns = [
        np.sort([0, 4, 9, extra_column])
        for extra_column in range(15)
        if extra_column not in (0, 4, 9)
    ]
    raw_weights = np.array(
        [np.bincount(indices, rng.normal(0, scale, 4), 15) for indices in columns]
    )
    block = np.column_stack([x, labels, 2 * is_train, np.zeros(n)])
    sqrt_calls, original_sqrt = [], np.sqrt
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda values: sqrt_calls.append(values.size) or original_sqrt(values),
    )
    shared_result = logistic._compute_derivatives(
        block, [logistic._ModelBatch(1, 1, (1, 3), raw_weights, columns)]
    )
    # Only the per-model path, which weights a copy of the rows, calls sqrt on the curvatures.
    assert not sqrt_calls
    per_model_result = logistic._compute_derivatives(
        block, [logistic._ModelBatch(1, 1, (1, 3), raw_weights[:2], columns[:2])]
    )

    sample_weights = is_train * (1 + 2 * labels)
    logits = raw_weights @ x.T
    p_positive, p_negative = (
        np.exp(-np.logaddexp(0, sign * logits)) for sign in (-1, 1)
    )
    for losses, gradients, *hessians in (shared_result, per_model_result):
        assert len(losses) == len(gradients) == len(hessians)
        for i, hessian in enumerate(hessians):
            model_x = x[:, columns[i]]
            row_losses = np.logaddexp(0, (1 - 2 * labels) * logits[i])
            np.testing.assert_allclose(losses[i], row_losses @ sample_weights, 1e-12)
            weighted_residuals = (p_positive[i] - labels) * sample_weights
            np.testing.assert_allclose(
                gradients[i, columns[i]], weighted_residuals @ model_x, 0, 1e-9
            )
            curvature = sample_weights * p_positive[i] * p_negative[i]
            np.testing.assert_allclose(
                hessian, model_x.T * curvature @ model_x, 0, 1e-9
            )
