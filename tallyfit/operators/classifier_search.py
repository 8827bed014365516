"""Feature selection for logistic regression. All candidates in a step share their data passes."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from functools import cached_property

import numpy as np

from tallyfit.operators.logistic import LogisticFit, LogisticTrainer, Objective
from tallyfit.operators.metrics import ConfusionCounts, mean_metric
from tallyfit.operators.scores import highest, ranked, find_weakest_feature
from tallyfit.operators.selection import chi2_scores, f_scores, rank_by_elimination

COEFFICIENT_TIE_TOLERANCE = 1e-7
CHI2_FLOOR = 1e-6

Scores = dict[str, float]


def elimination_paths(
    trainer: LogisticTrainer, fits: Sequence[LogisticFit], keep: int = 1
) -> list[list[LogisticFit]]:
    """Return the recursive feature elimination (RFE) path of each fit, down to ``keep`` features.

    Each step drops the weakest feature of the previous fit. Refitting step by step would need
    several passes per feature, so the whole path is predicted from quadratic approximations and
    all its models are fitted together. The path is then rebuilt from the exact fits, and further
    models are fitted only where it differs from the prediction.
    """
    fit_cache: dict[tuple[Objective, frozenset[str]], LogisticFit] = {}

    def build_path(fit: LogisticFit) -> list[LogisticFit]:
        path = [fit]
        while len(fit.features) > keep:
            remaining = frozenset(fit.features) - {
                find_weakest_feature(fit.coefficients, COEFFICIENT_TIE_TOLERANCE)
            }
            fit = fit_cache.get((fit.objective, remaining)) or fit.restricted(remaining)
            path.append(fit)
        return path

    while True:
        paths = [build_path(fit) for fit in fits]
        unconverged_fits = [fit for path in paths for fit in path if not fit.converged]
        if not unconverged_fits:
            return paths
        for fit in trainer.refine(unconverged_fits):
            fit_cache[fit.objective, frozenset(fit.features)] = fit


def univariate_scores(
    trainer: LogisticTrainer, objective: Objective
) -> dict[str, Scores]:
    """Compute ``f_score`` and ``chi2`` per feature on the objective's sample; 0 where undefined."""
    f_values = f_scores(
        trainer.moments(objective.sample), trainer.features, trainer.label
    )
    class_moments = trainer.class_moments(objective.sample)
    return {
        "f_score": {
            name: 0.0 if np.isnan(score) else score for name, score in f_values.items()
        },
        "chi2": chi2_scores(
            class_moments, trainer.features, objective.scaler, CHI2_FLOOR
        ),
    }


def selector_scores(trainer: LogisticTrainer, sample: int = 0) -> dict[str, Scores]:
    """Score the standardised features by ``rfe``, ``f_score`` and ``chi2``; higher is better."""
    objective = trainer.objective(sample)
    [path] = elimination_paths(trainer, trainer.fit([objective]))
    rfe_ranking = rank_by_elimination([fit.features for fit in path])
    rfe_scores = {name: -float(rank) for rank, name in enumerate(rfe_ranking)}
    return {"rfe": rfe_scores, **univariate_scores(trainer, objective)}


class CrossValidation:
    """Cross-validates feature sets using a trainer whose samples are ``Samples.cross_validation``.

    Each fit standardises features and balances classes using only its own training rows. Balancing
    uses class weights, because synthetic oversampling would need a new nearest-neighbour search
    for every candidate.
    """

    def __init__(self, trainer: LogisticTrainer, folds: int, cost: float = 1.0):
        self.trainer = trainer
        self.folds = folds
        self.cost = cost

    @cached_property
    def _full_fits(self) -> list[LogisticFit]:
        objectives = [
            self.trainer.objective(sample, balanced=True, cost=self.cost)
            for sample in range(self.folds + 1)
        ]
        return self.trainer.fit(objectives)

    def selector_scores(self) -> dict[str, Scores]:
        """Compute :func:`selector_scores` on all folds combined."""
        return selector_scores(self.trainer, self.folds)

    def assess(
        self, feature_sets: Iterable[Collection[str]]
    ) -> list[list[ConfusionCounts]]:
        """Return the confusion counts of each feature set on each held-out fold."""
        subsets = list(feature_sets)
        counts = self._confusions(self._full_fits[: self.folds], subsets)
        return [counts[i :: len(subsets)] for i in range(len(subsets))]

    def test(self, feature_sets: Iterable[Collection[str]]) -> list[ConfusionCounts]:
        """Fit each feature set on all folds and return its confusion counts on the test set."""
        return self._confusions(self._full_fits[self.folds :], list(feature_sets))

    def eliminate(self, keep: int) -> dict[int, tuple[float, list[str]]]:
        """Run cross-validated recursive feature elimination down to ``keep`` features.

        Map each feature count to the mean held-out F1 of the per-fold eliminations and the
        features selected by the same elimination on all folds combined.
        """
        *fold_paths, full_path = elimination_paths(self.trainer, self._full_fits, keep)
        counts = self.trainer.confusions([fit for path in fold_paths for fit in path])
        return {
            len(fit.features): (
                mean_metric(counts[i :: len(full_path)], "f1"),
                sorted(fit.features),
            )
            for i, fit in enumerate(full_path)
        }

    def select_forward(self, max_features: int, min_gain: float) -> Scores:
        """Run greedy forward selection while mean macro F1 improves by more than ``min_gain``.

        Return the features in selection order, each mapped to the score after it was added.
        """
        selected: Scores = {}
        current_score = 0.0
        while len(selected) < min(max_features, len(self.trainer.features)):
            candidates = [
                name for name in self.trainer.features if name not in selected
            ]
            cv_results = self.assess([*selected, name] for name in candidates)
            scores = {
                name: mean_metric(fold_counts, "macro_f1")
                for name, fold_counts in zip(candidates, cv_results, strict=True)
            }
            best_feature = highest(scores)
            if scores[best_feature] - current_score <= min_gain:
                break
            current_score = selected[best_feature] = scores[best_feature]
        return selected

    def _confusions(
        self, base_fits: Sequence[LogisticFit], subsets: list[Collection[str]]
    ) -> list[ConfusionCounts]:
        warm_starts = [
            fit.restricted(features) for fit in base_fits for features in subsets
        ]
        return self.trainer.confusions(self.trainer.refine(warm_starts))


def rank_features_by_selector(
    trainer: LogisticTrainer, objectives: Sequence[Objective]
) -> list[tuple[LogisticFit, dict[str, list[str]]]]:
    """Return each objective's fit on all features and each selector's ranking, best first.

    The objective's class weights apply only to the fit; the selectors use unweighted classes.
    """
    unweighted = [
        replace(objective, class_weights=(1.0, 1.0)) for objective in objectives
    ]
    full_fits = trainer.fit([*objectives, *unweighted])
    results = []
    for full_fit, path in zip(
        full_fits, elimination_paths(trainer, full_fits[len(objectives) :])
    ):
        rankings = {
            name: ranked(s)
            for name, s in univariate_scores(trainer, full_fit.objective).items()
        }
        results.append(
            (
                full_fit,
                {
                    "rfe": rank_by_elimination([fit.features for fit in path]),
                    **rankings,
                },
            )
        )
    return results


def top_k_confusions(
    trainer: LogisticTrainer,
    ranked_fits: Sequence[tuple[LogisticFit, dict[str, list[str]]]],
) -> list[dict[tuple[str, int], ConfusionCounts]]:
    """Compute held-out confusion counts for each selector's top k features, for every k.

    ``ranked_fits`` is the output of :func:`rank_features_by_selector`. Selection, scaling and
    fitting use only the objective's own training rows.
    """
    candidates = []
    for full_fit, rankings in ranked_fits:
        subsets = {
            (selector, k): frozenset(ranking[:k])
            for selector, ranking in rankings.items()
            for k in range(1, len(ranking) + 1)
        }
        warm_starts = {
            subset: full_fit.restricted(subset) for subset in subsets.values()
        }
        candidates.append({key: warm_starts[subset] for key, subset in subsets.items()})
    unique_fits = list(
        dict.fromkeys(fit for fits_by_key in candidates for fit in fits_by_key.values())
    )
    confusions = trainer.confusions(trainer.refine(unique_fits))
    counts = dict(zip(unique_fits, confusions, strict=True))
    return [
        {key: counts[fit] for key, fit in fits_by_key.items()}
        for fits_by_key in candidates
    ]
