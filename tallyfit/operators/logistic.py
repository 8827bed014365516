"""L2-regularised logistic regression that trains many models per pass over the data.

Feature selection needs thousands of fits that differ only in their rows, features, scaling or
class weights. Fitting them one by one costs a dozen scans each. Here a single scan of the cached
rows returns the loss and gradient of every unconverged model, so the number of scans depends on the
slowest model to converge rather than on the number of models.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.functions.columns import Features, normalize_features, quoted
from tallyfit.operators.blocks import CachedBlocks, cached_blocks, merge_keyed
from tallyfit.operators.descent import MAX_PASSES, NewtonOptimizer
from tallyfit.operators.linear import LinearModel
from tallyfit.operators.metrics import ConfusionCounts
from tallyfit.operators.moments import Moments
from tallyfit.operators.scaling import IDENTITY_SCALER, Scaler

# Sample membership is a bitmask stored in a double, which limits the number of samples.
MAX_SAMPLES = 52
# If the fits have more Hessian entries than this in total, early passes compute only gradients.
# This affects the cost of a pass, but not the solution.
_HESSIAN_BUDGET = 60_000
_GRADIENT_ONLY_PASSES = 12
# Matrix elements per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 2**15
# Minimum number of models differing in one column before they share work on the common columns.
_MIN_SHARED_MODELS = 8
# Cached row layout: intercept term and features, label, training bitmask, held-out bitmask.
_INPUTS = slice(-3)
_LABEL = -3
_FITTED = -2
_HELD_OUT = -1


class TrainingSamples(NamedTuple):
    """Numbered training sets over one table, each with its own held-out rows.

    The two SQL expressions return bitmasks of the samples that train on a row and that hold it out.
    """

    number: int
    fitted_sql: str
    held_out_sql: str

    @classmethod
    def holdout(cls, is_test_sql: str) -> TrainingSamples:
        """Create a single sample that fits on the training split and holds out the test split."""
        return cls(1, f"int(NOT {is_test_sql})", f"int({is_test_sql})")

    @classmethod
    def cross_validation(cls, fold_sql: str, folds: int) -> TrainingSamples:
        """Create cross-validation samples, where sample i holds out fold i.

        The extra sample at index ``folds`` trains on all folds and holds out fold -1.
        """
        held_out_mask = f"shiftleft(1L, pmod({fold_sql}, {folds + 1}))"
        full_mask = 2 ** (folds + 1) - 1
        return cls(
            folds + 1,
            f"IF({fold_sql} < 0, 0, {full_mask} - {held_out_mask})",
            held_out_mask,
        )


ALL_ROWS = TrainingSamples(1, "1", "1")


@dataclass(frozen=True, eq=False)
class Objective:
    """Weighted log loss summed over a sample, plus half the sum of squared coefficients.

    The L2 penalty applies to the coefficients of the scaled features. Rows whose label equals
    ``positive`` are class 1.
    """

    sample: int = 0
    scaler: Scaler = IDENTITY_SCALER
    class_weights: tuple[float, float] = (1.0, 1.0)
    penalise_intercept: bool = True
    positive: int = 1


@dataclass(frozen=True, eq=False)
class LogisticFit:
    """Coefficients for an objective, intercept first; an initial estimate unless ``converged``."""

    objective: Objective
    features: tuple[str, ...]
    weights: np.ndarray
    curvature: np.ndarray | None = None
    converged: bool = False

    @classmethod
    def from_zero(cls, objective: Objective, features: Sequence[str]) -> LogisticFit:
        """Create an initial fit with all coefficients set to zero."""
        return cls(objective, tuple(features), np.zeros(len(features) + 1))

    def restricted(self, features: Collection[str]) -> LogisticFit:
        """Return a warm start for a feature subset by minimising the quadratic approximation."""
        selected = set(features)
        if selected == set(self.features):
            return self
        indices = np.flatnonzero([True, *(name in selected for name in self.features)])
        curvature = self.curvature[indices[:, None], indices]
        weights = np.linalg.solve(curvature, self.curvature[indices] @ self.weights)
        names = tuple(name for name in self.features if name in selected)
        return LogisticFit(self.objective, names, weights, curvature)

    @property
    def coefficients(self) -> dict[str, float]:
        """Coefficients by feature name, excluding the intercept."""
        return dict(zip(self.features, self.weights[1:].tolist(), strict=True))

    def model(self) -> LinearModel:
        """Convert the fit to a model that can be saved and used for scoring."""
        scaler = self.objective.scaler.only(self.features)
        return LinearModel(self.coefficients, float(self.weights[0]), scaler)


class _ModelBatch(NamedTuple):
    """Data that tasks need to evaluate the models of one objective.

    ``raw`` holds the coefficients for unscaled features, one row per model.
    """

    sample: int
    positive: int
    class_weights: tuple[float, float]
    raw: np.ndarray
    hessian_columns: list[np.ndarray]


class LogisticTrainer:
    """Fits and evaluates models on cached rows. Create one with :func:`logistic_trainer`."""

    def __init__(
        self, blocks: CachedBlocks, features: Sequence[str], label: str, n_samples: int
    ):
        self.features = tuple(features)
        self.label = label
        self._blocks = blocks
        self._n_samples = n_samples
        self._known_columns: dict[tuple[str, ...], np.ndarray] = {}

    @cached_property
    def _class_moments(self) -> dict[tuple[int, int], Moments]:
        names = (*self.features, self.label)
        n_samples = self._n_samples

        def summarise_block(block: np.ndarray) -> dict[tuple[int, int], Moments]:
            values = block[:, 1:_FITTED]
            return {
                (sample, label): Moments.of_block(
                    names,
                    values[
                        _is_in_sample(block[:, _FITTED], sample)
                        & (block[:, _LABEL] == label)
                    ],
                )
                for sample in range(n_samples)
                for label in (0, 1)
            }

        return self._blocks.aggregate(summarise_block, merge_keyed) or {}

    def class_moments(self, sample: int = 0) -> list[Moments]:
        """Return the per-class moments of the features and the binary label in a sample."""
        empty = Moments.empty((*self.features, self.label))
        return [self._class_moments.get((sample, label), empty) for label in (0, 1)]

    def moments(self, sample: int = 0) -> Moments:
        """Return the moments of the features and the binary label in a sample."""
        negatives, positives = self.class_moments(sample)
        return negatives + positives

    def objective(
        self,
        sample: int = 0,
        balanced: bool = False,
        cost: float = 1.0,
        scaler: Scaler | None = None,
    ) -> Objective:
        """Build an objective that weights class 1 by ``cost`` and standardises features by default.

        ``balanced`` also weights the minority class by the ratio of the class sizes.
        """
        class_sizes = [stats.n for stats in self.class_moments(sample)]
        weights = [max(class_sizes) / n if balanced and n else 1.0 for n in class_sizes]
        scaler = scaler or Scaler.standard(self.moments(sample))
        return Objective(sample, scaler, (weights[0], weights[1] * cost))

    def fit(self, objectives: Sequence[Objective]) -> list[LogisticFit]:
        """Minimise each objective using all features."""
        return self.refine(
            [
                LogisticFit.from_zero(objective, self.features)
                for objective in objectives
            ]
        )

    def refine(self, initial_fits: Sequence[LogisticFit]) -> list[LogisticFit]:
        """Optimise all fits to convergence, sharing each pass over the data."""
        optimizers = {
            fit: NewtonOptimizer(fit.weights, fit.curvature)
            for fit in initial_fits
            if not fit.converged
        }
        for iteration in range(MAX_PASSES):
            active = {
                fit: optimizer
                for fit, optimizer in optimizers.items()
                if not optimizer.done
            }
            if not active:
                break
            self._advance(
                active,
                with_hessians=iteration >= _GRADIENT_ONLY_PASSES
                or sum(len(fit.weights) ** 2 for fit in active) <= _HESSIAN_BUDGET
                or any(optimizer.curvature is None for optimizer in active.values()),
            )
        else:
            raise RuntimeError(f"{len(active)} logistic fits did not converge")
        converged_fits = {
            fit: replace(
                fit,
                weights=optimizer.trial,
                curvature=optimizer.curvature,
                converged=True,
            )
            for fit, optimizer in optimizers.items()
        }
        return [converged_fits.get(fit, fit) for fit in initial_fits]

    def confusions(
        self, fits: Sequence[LogisticFit], cutoff: float = 0.5
    ) -> list[ConfusionCounts]:
        """Compute each fit's confusion counts on its sample's held-out rows in a single pass."""
        batches = [
            self._batch(
                objective, [(fit, fit.weights) for fit in group], with_hessians=False
            )
            for objective, group in groupby(fits, lambda fit: fit.objective)
        ]
        log_odds = np.log(cutoff / (1 - cutoff))
        counts = self._blocks.aggregate(
            lambda block: _confusions(block, batches, log_odds)
        )
        if counts is None:
            return [ConfusionCounts()] * len(fits)
        return [ConfusionCounts(*row) for row in counts.tolist()]

    def _columns(self, fit: LogisticFit) -> np.ndarray:
        """Return the column indices of the intercept and a fit's features in a cached row."""
        if fit.features not in self._known_columns:
            positions = [self.features.index(name) + 1 for name in fit.features]
            self._known_columns[fit.features] = np.array([0, *positions])
        return self._known_columns[fit.features]

    def _to_raw(self, objective: Objective) -> np.ndarray:
        """Return the matrix that maps scaled-feature coefficients to raw-feature coefficients."""
        centres, scales = objective.scaler.arrays(self.features)
        matrix = np.diag(np.append(1.0, 1 / scales))
        matrix[0, 1:] = -centres / scales
        return matrix

    def _batch(
        self,
        objective: Objective,
        models: list[tuple[LogisticFit, np.ndarray]],
        with_hessians: bool,
    ) -> _ModelBatch:
        columns = [self._columns(fit) for fit, _ in models]
        scaled = np.zeros((len(models), len(self.features) + 1))
        for row, indices, (_, weights) in zip(scaled, columns, models, strict=True):
            row[indices] = weights
        raw = scaled @ self._to_raw(objective).T
        hessian_columns = columns if with_hessians else []
        return _ModelBatch(
            objective.sample,
            objective.positive,
            objective.class_weights,
            raw,
            hessian_columns,
        )

    def _advance(
        self, active: dict[LogisticFit, NewtonOptimizer], with_hessians: bool
    ) -> None:
        """Scan the rows once and take one optimisation step for every active model."""
        groups = [
            (objective, list(fits))
            for objective, fits in groupby(active, lambda fit: fit.objective)
        ]
        batches = [
            self._batch(
                objective, [(fit, active[fit].trial) for fit in fits], with_hessians
            )
            for objective, fits in groups
        ]
        sums = self._blocks.aggregate(
            lambda block: _compute_derivatives(block, batches), _add_elementwise
        )
        sums = iter(
            sums or _compute_derivatives(np.empty((0, len(self.features) + 4)), batches)
        )
        for objective, fits in groups:
            to_raw = self._to_raw(objective)
            losses = next(sums)
            gradients = next(sums) @ to_raw
            for fit, loss, gradient in zip(fits, losses, gradients, strict=True):
                indices = self._columns(fit)
                weights = active[fit].trial
                # A tiny penalty keeps an unregularised intercept finite when there is only one class.
                penalty = np.ones(len(indices))
                penalty[0] = 1.0 if objective.penalise_intercept else 1e-10
                hessian = None
                if with_hessians:
                    jacobian = to_raw[indices[:, None], indices]
                    hessian = jacobian.T @ next(sums) @ jacobian + np.diag(penalty)
                active[fit].advance(
                    loss + penalty @ weights**2 / 2,
                    gradient[indices] + penalty * weights,
                    hessian,
                )


@contextmanager
def logistic_trainer(
    df: DataFrame, features: Features, label: str, samples: TrainingSamples = ALL_ROWS
) -> Iterator[LogisticTrainer]:
    """Cache the rows and yield a trainer for repeated fits. Features must have no missing values."""
    if samples.number > MAX_SAMPLES:
        raise ValueError(f"one trainer takes {MAX_SAMPLES} samples at most")
    features = normalize_features(features)
    column_exprs = [
        "1",
        *features.values(),
        quoted(label),
        samples.fitted_sql,
        samples.held_out_sql,
    ]
    with cached_blocks(df, column_exprs) as blocks:
        yield LogisticTrainer(blocks, list(features), label, samples.number)


def fit_logistic(
    df: DataFrame, features: Features, label: str, objective: Objective | None = None
) -> LinearModel:
    """Fit one model on all rows, by default with unscaled features and equal class weights."""
    with logistic_trainer(df, features, label) as trainer:
        return trainer.fit([objective or Objective()])[0].model()


def _is_in_sample(bitmasks: np.ndarray, sample: int) -> np.ndarray:
    return (bitmasks.astype(np.int64) >> sample) & 1 == 1


def _add_elementwise(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    return [a + b for a, b in zip(left, right, strict=True)]


class _LossAccumulator:
    """Accumulates a batch's losses, gradients and optional Hessians, one class at a time.

    ``sign`` is -1 for class 1, so every row's loss is ln(1 + e^margin) with margin = sign * score.
    """

    def __init__(self, batch: _ModelBatch):
        self._raw = batch.raw
        self._columns = batch.hessian_columns
        self._losses = np.zeros(len(batch.raw))
        self._gradients = np.zeros_like(batch.raw)
        self._hessians = [
            np.zeros((len(indices), len(indices))) for indices in self._columns
        ]

    def add(
        self, block: np.ndarray, rows: np.ndarray, sign: int, weight: float
    ) -> None:
        # Larger chunks amortise the per-model Hessian loop, even if they exceed the CPU cache.
        chunk_cells = _CELLS_PER_CHUNK * (4 if self._columns else 1)
        signed_coefs = sign * self._raw
        for chunk in _chunk_slices(len(rows), chunk_cells // max(signed_coefs.shape)):
            inputs = block.take(rows[chunk], 0)[:, _INPUTS]
            error_probs, normalisers, excess_loss = _error_probabilities(
                signed_coefs @ inputs.T
            )
            self._losses += weight * (_log_sums(normalisers) + excess_loss.sum(1))
            self._gradients += sign * weight * (error_probs @ inputs)
            if self._columns:
                inputs = inputs.T.copy()
                sqrt_weights = np.sqrt(weight * error_probs / normalisers)
                for hessian, indices, sqrt_weight in zip(
                    self._hessians, self._columns, sqrt_weights, strict=True
                ):
                    weighted_inputs = inputs[indices] * sqrt_weight
                    hessian += weighted_inputs @ weighted_inputs.T

    def result(self) -> list[np.ndarray]:
        return [self._losses, self._gradients, *self._hessians]


class _SharedLossAccumulator:
    """A :class:`_LossAccumulator` for models that each add one column to a common set of columns.

    Derivatives cover only the columns each model uses, and products of the common columns are
    computed once for all models. If a model's extra column is binary, rows with identical common
    values form at most two distinct rows, so each is evaluated once and weighted by its count.
    """

    def __init__(self, raw_coefs: np.ndarray, used: np.ndarray, is_extra: np.ndarray):
        self._raw, self._used = raw_coefs, used
        self._common = used[0, ~is_extra[0]]
        self._own = used[is_extra]
        # The sums store each model's extra column last; map its columns to that order.
        position = np.full(raw_coefs.shape[1], len(self._common))
        position[self._common] = np.arange(len(self._common))
        self._places = position[used]
        self._losses = np.zeros(len(raw_coefs))
        self._gradients = np.zeros(used.shape)
        self._upper = np.zeros((*used.shape, used.shape[1]))

    @classmethod
    def of(cls, batch: _ModelBatch) -> _SharedLossAccumulator | None:
        columns = batch.hessian_columns
        if len(columns) < _MIN_SHARED_MODELS or len(set(map(len, columns))) > 1:
            return None
        indices = np.array(columns)
        is_extra = np.bincount(indices.ravel())[indices] < len(indices)
        return (
            cls(batch.raw, indices, is_extra) if (is_extra.sum(1) == 1).all() else None
        )

    def add(
        self, block: np.ndarray, rows: np.ndarray, sign: int, weight: float
    ) -> None:
        common = block[:, self._common].take(rows, 0)
        order = np.argsort(common @ np.cos(np.arange(common.shape[1])))
        common = common.take(order, 0)
        extra = block.take(rows[order], 0).T[self._own]
        group_starts = np.flatnonzero(
            np.append(True, (common[1:] != common[:-1]).any(1))
        )
        is_aggregated = np.zeros(len(extra), bool)
        if 3 * len(group_starts) < len(rows):
            is_aggregated = ((extra == 0) | (extra == 1)).all(1)
            n_ones = np.add.reduceat(extra, group_starts, 1)[is_aggregated]
            for value, counts in enumerate(
                [np.diff(group_starts, append=len(rows)) - n_ones, n_ones]
            ):
                values = np.full_like(counts, value)
                self._add(
                    is_aggregated, common[group_starts], values, counts, sign, weight
                )
        self._add(~is_aggregated, common, extra[~is_aggregated], None, sign, weight)

    def _add(
        self,
        model_mask: np.ndarray,
        common: np.ndarray,
        extra: np.ndarray,
        counts: np.ndarray | None,
        sign: int,
        weight: float,
    ) -> None:
        if not len(extra):
            return
        signed_coefs, (triu_rows, triu_cols) = sign * self._raw[
            model_mask
        ], np.triu_indices(len(self._common))
        common_coefs = signed_coefs[:, self._common]
        extra_coefs = signed_coefs[range(len(extra)), self._own[model_mask]]
        losses = np.zeros(len(extra))
        common_hessian = np.zeros((len(extra), len(triu_rows)))
        gradients, extra_hessian = np.zeros((2, len(extra), len(self._common) + 1))
        for chunk in _chunk_slices(
            len(common), _CELLS_PER_CHUNK // max(common_hessian.shape)
        ):
            common_chunk = common[chunk].T.copy()
            extra_chunk = extra[:, chunk]
            margins = common_coefs @ common_chunk
            margins += extra_coefs[:, None] * extra_chunk
            error_probs, normalisers, excess_loss = _error_probabilities(margins)
            if counts is None:
                losses += _log_sums(normalisers) + excess_loss.sum(1)
            else:
                losses += np.vecdot(np.log(normalisers) + excess_loss, counts[:, chunk])
                error_probs *= counts[:, chunk]
            curvatures = np.divide(error_probs, normalisers, out=normalisers)
            common_hessian += (
                curvatures @ (common_chunk[triu_rows] * common_chunk[triu_cols]).T
            )
            curvatures *= extra_chunk
            for sums, factors in (
                (gradients, error_probs),
                (extra_hessian, curvatures),
            ):
                sums[:, :-1] += factors @ common_chunk.T
                sums[:, -1] += np.vecdot(factors, extra_chunk)
        self._losses[model_mask] += weight * losses
        self._gradients[model_mask] += sign * weight * gradients
        self._upper[np.flatnonzero(model_mask)[:, None], triu_rows, triu_cols] += (
            weight * common_hessian
        )
        self._upper[model_mask, :, -1] += weight * extra_hessian

    def result(self) -> list[np.ndarray]:
        model_indices = np.arange(len(self._raw))[:, None]
        positions = self._places
        gradients = np.zeros_like(self._raw)
        gradients[model_indices, self._used] = self._gradients[model_indices, positions]
        index_pairs = positions[:, :, None], positions[:, None]
        hessians = self._upper[
            model_indices[:, None], np.minimum(*index_pairs), np.maximum(*index_pairs)
        ]
        return [self._losses, gradients, *hessians]


def _compute_derivatives(
    block: np.ndarray, batches: list[_ModelBatch]
) -> list[np.ndarray]:
    """Return each batch's losses, gradients and optional Hessians, in order, for raw features."""
    results = []
    labels = block[:, _LABEL].copy()
    train_bitmasks = block[:, _FITTED].copy()
    for batch in batches:
        accumulator = _SharedLossAccumulator.of(batch) or _LossAccumulator(batch)
        is_train = _is_in_sample(train_bitmasks, batch.sample)
        is_positive = labels == batch.positive
        for label, weight in enumerate(batch.class_weights):
            rows = np.flatnonzero(is_train & (is_positive == label))
            accumulator.add(block, rows, 1 - 2 * label, weight)
        results += accumulator.result()
    return results


def _chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    chunk_size = max(chunk_size, 64)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _error_probabilities(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the wrong-class probabilities, the normalisers 1 + e^margin, and the excess loss.

    The excess loss is the part removed by clipping margins at 100. Overwrites ``margins``.
    """
    excess_loss = np.zeros((len(margins), 1))
    if not -100 <= margins.min() <= margins.max() <= 100:
        excess_loss = np.maximum(margins - 100, 0)
        margins.clip(-100, 100, out=margins)
    odds = np.exp(margins, out=margins)
    normalisers = odds + 1
    return np.divide(odds, normalisers, out=odds), normalisers, excess_loss


def _log_sums(normalisers: np.ndarray) -> np.ndarray:
    """Sum the logarithms in each row, taking one logarithm per product of six values.

    The products cannot overflow because the margins were clipped.
    """
    n_grouped = normalisers.shape[1] // 6 * 6
    products = (
        normalisers[:, :n_grouped].reshape(len(normalisers), 6, n_grouped // 6).prod(1)
    )
    return np.log(products).sum(1) + np.log(normalisers[:, n_grouped:]).sum(1)


def _confusions(
    block: np.ndarray, batches: list[_ModelBatch], log_odds: float
) -> np.ndarray:
    counts = [np.empty((0, 4), np.int64)]
    for batch in batches:
        rows = block[_is_in_sample(block[:, _HELD_OUT], batch.sample)]
        is_positive = rows[:, _LABEL] == batch.positive
        tp = np.count_nonzero(
            batch.raw @ rows[is_positive, _INPUTS].T > log_odds, axis=1
        )
        fp = np.count_nonzero(
            batch.raw @ rows[~is_positive, _INPUTS].T > log_odds, axis=1
        )
        counts.append(
            np.column_stack([tp, fp, is_positive.sum() - tp, (~is_positive).sum() - fp])
        )
    return np.concatenate(counts)
