"""Cross-validated selection of the credit model's scaler, feature selector and feature set."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.operators.classifier_search import (
    rank_features_by_selector,
    top_k_confusions,
)
from tallyfit.operators.logistic import (
    LogisticFit,
    LogisticTrainer,
    TrainingSamples,
    logistic_trainer,
)
from tallyfit.operators.metrics import ConfusionCounts, overall_confusion, mean_metric
from tallyfit.operators.scaling import Scaler, fit_robust_scalers_by_fold
from tallyfit.operators.scores import highest
from tallyfit.operators.splits import Split
from tallyfit.plans import job
from tallyfit.plans.credit.model import DECISION_THRESHOLD, CreditModel
from tallyfit.plans.credit.preparation import (
    NUM_FOLDS,
    KEY,
    LABEL,
    PreparedApplications,
    load_encoded_applications,
    prepare_for_feature_search,
    split_applications,
)
from tallyfit.plans.credit.selection import METRICS_SCHEMA, mean_measures
from tallyfit.session import create_small_df
from tallyfit.sources.outputs import publish
from tallyfit.storage import store


class Candidate(NamedTuple):
    """A scaler/selector pair with its selected features and cross-validation metrics."""

    scaler: str
    selector: str
    features: list[str]
    measures: dict[str, float]


class SelectorSweep:
    """Grid search over scalers and feature selectors on every cross-validation fold.

    Sample index ``NUM_FOLDS`` refers to the full training set.
    """

    def __init__(self, trainer: LogisticTrainer, scalers: dict[str, list[Scaler]]):
        self._trainer = trainer
        objectives = {
            (name, sample_index): trainer.objective(
                sample_index, balanced=True, scaler=scaler
            )
            for name, sample_scalers in scalers.items()
            for sample_index, scaler in enumerate(sample_scalers)
        }
        self._ranked = dict(
            zip(
                objectives,
                rank_features_by_selector(trainer, list(objectives.values())),
            )
        )

    def by_size(self) -> dict[tuple[str, str], dict[int, list[ConfusionCounts]]]:
        """Return per-fold confusion counts, keyed by (scaler, selector) and then feature count."""
        fold_rankings = {
            (name, fold): ranking
            for (name, fold), ranking in self._ranked.items()
            if fold < NUM_FOLDS
        }
        results: dict[tuple[str, str], dict[int, list[ConfusionCounts]]] = {}
        for (scaler, _), fold_counts in zip(
            fold_rankings, top_k_confusions(self._trainer, list(fold_rankings.values()))
        ):
            for (selector, k), counts in fold_counts.items():
                results.setdefault((scaler, selector), {}).setdefault(k, []).append(
                    counts
                )
        return results

    def candidates(self) -> list[Candidate]:
        """Return one candidate per scaler/selector pair, using its best feature count.

        The features themselves are selected on the full training set.
        """
        selected_features = {
            (scaler, selector): self._ranked[scaler, NUM_FOLDS][1][selector][
                : select_best_feature_count(counts_by_k)
            ]
            for (scaler, selector), counts_by_k in self.by_size().items()
        }
        initial_fits = [
            self._guess(scaler, fold, features)
            for (scaler, _), features in selected_features.items()
            for fold in range(NUM_FOLDS)
        ]
        counts = self._trainer.confusions(self._trainer.refine(initial_fits))
        return [
            Candidate(
                *params,
                features,
                mean_measures(counts[i * NUM_FOLDS : (i + 1) * NUM_FOLDS]),
            )
            for i, (params, features) in enumerate(selected_features.items())
        ]

    def refit(self, candidate: Candidate) -> LogisticFit:
        """Refit the candidate on the full training set with balanced class weights."""
        return self._trainer.refine(
            [self._guess(candidate.scaler, NUM_FOLDS, candidate.features)]
        )[0]

    def _guess(
        self, scaler: str, sample_index: int, features: list[str]
    ) -> LogisticFit:
        return self._ranked[scaler, sample_index][0].restricted(features)


def select_best_feature_count(counts_by_k: dict[int, list[ConfusionCounts]]) -> int:
    """Return the feature count with the highest mean F1, preferring the smallest on ties."""
    return highest({k: mean_metric(counts, "f1") for k, counts in counts_by_k.items()})


@contextmanager
def _run_selector_sweep(
    prepared: PreparedApplications, split: Split, samples: int
) -> Iterator[SelectorSweep]:
    train_df = split.train(prepared.rows).select("*", split.fold)
    features = prepared.features()
    cv_samples = TrainingSamples.cross_validation("fold", NUM_FOLDS)
    with logistic_trainer(train_df, features, LABEL, cv_samples) as trainer:
        sample_moments = [
            trainer.moments(sample_index) for sample_index in range(samples)
        ]
        scalers = {
            "minmax": list(map(Scaler.minmax, sample_moments)),
            "standard": list(map(Scaler.standard, sample_moments)),
            "robust": fit_robust_scalers_by_fold(
                train_df, features, "fold", sample_moments
            ),
        }
        yield SelectorSweep(trainer, scalers)


@job
def credit_selection_sweep(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Cross-validate every combination of scaler, feature selector and feature count."""
    applications_df = load_encoded_applications(spark, data_dir)
    split = split_applications(applications_df)
    with _run_selector_sweep(
        prepare_for_feature_search(applications_df, split, shortlist), split, NUM_FOLDS
    ) as sweep:
        cv_results = sweep.by_size()
    best_k = {
        params: select_best_feature_count(counts_by_k)
        for params, counts_by_k in cv_results.items()
    }
    return create_small_df(
        spark,
        [
            (*params, k, *mean_measures(counts).values(), k == best_k[params])
            for params, counts_by_k in cv_results.items()
            for k, counts in counts_by_k.items()
        ],
        f"scaler string, selector string, k int, {METRICS_SCHEMA}, is_best boolean",
    )


@job
def credit_champion_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    shortlist: int | None = None,
) -> DataFrame:
    """Train and save the best of the sweep's nine candidates, then score all labelled applications.

    Test rows affect neither model selection nor fitting. Scoring jobs can load the saved model.
    If set, ``shortlist`` limits the search to that many category levels, ranked on the training set.
    """
    applications_df = load_encoded_applications(spark, data_dir)
    split = split_applications(applications_df)
    prepared = prepare_for_feature_search(applications_df, split, shortlist)
    with _run_selector_sweep(prepared, split, NUM_FOLDS + 1) as sweep:
        candidates = sweep.candidates()
        champion = candidates[
            highest(
                {i: candidate.measures["f1"] for i, candidate in enumerate(candidates)}
            )
        ]
        classifier = sweep.refit(champion).model()
    best_params = {
        "scaler": champion.scaler,
        "selector": champion.selector,
        "k": len(champion.features),
    }
    with publish(spark, model_dir) as run:
        run.report("candidates", [candidate._asdict() for candidate in candidates])
        run.report("winner", best_params)
        CreditModel(prepared.preparation, classifier).save(run)
        model = CreditModel.load(run)
        classified_df = model.classify(model.preparation.apply(applications_df, KEY))
        scored_df = store(
            classified_df.select(KEY, LABEL, "probability", "predicted_class")
        )
        run.report(
            "test",
            overall_confusion(
                split.test(scored_df), LABEL, "probability", DECISION_THRESHOLD
            ).summary(),
        )
    param_columns = (lit(value).alias(name) for name, value in best_params.items())
    return scored_df.select(
        KEY, LABEL, split.side, *param_columns, "probability", "predicted_class"
    )
