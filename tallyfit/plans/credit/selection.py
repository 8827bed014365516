"""Feature selection jobs for the credit model. Each job caches its data once and batches its fits.

The searches fit one model per feature. For high-cardinality columns, set ``shortlist`` to limit the
search to that many levels, preselected by block-wise elimination on the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.classifier_search import (
    CrossValidation,
    Scores,
    selector_scores,
)
from tallyfit.operators.logistic import TrainingSamples, logistic_trainer
from tallyfit.operators.metrics import ConfusionCounts, mean_metric
from tallyfit.operators.scores import highest, ranked
from tallyfit.operators.selection import count_votes, fuse_ranks
from tallyfit.plans import job
from tallyfit.plans.credit.model import BAD_LOAN_COST
from tallyfit.plans.credit.preparation import (
    NUM_FOLDS,
    LABEL,
    load_encoded_applications,
    prepare_for_feature_search,
    split_applications,
)
from tallyfit.session import create_small_df
from tallyfit.sources.outputs import publish

FEATURES_PER_SELECTOR = 25
TOP_K_SIZES = range(5, 31)
# Wrapper methods fit far more models, so they merge the ten folds into five.
SEARCH_FOLDS = 5
MIN_FEATURES = 5
FORWARD_MAX_FEATURES = 25
FORWARD_MIN_GAIN = 0.001

_METRICS = ("f1", "precision_score", "recall_score", "accuracy")
METRICS_SCHEMA = ", ".join(f"{name} double" for name in _METRICS)


def _score_features_on_full_dataset(
    spark: SparkSession, data_dir: str, shortlist: int | None
) -> dict[str, Scores]:
    prepared = prepare_for_feature_search(
        load_encoded_applications(spark, data_dir), None, shortlist
    )
    with logistic_trainer(prepared.rows, prepared.features(), LABEL) as trainer:
        return selector_scores(trainer)


@contextmanager
def _open_cross_validation(
    spark: SparkSession,
    data_dir: str,
    shortlist: int | None,
    folds: int,
    cost: float = 1.0,
) -> Iterator[CrossValidation]:
    applications = load_encoded_applications(spark, data_dir)
    split = split_applications(applications)
    prepared = prepare_for_feature_search(applications, split, shortlist)
    df = prepared.rows.selectExpr("*", f"{split.part_sql} % {folds} AS fold")
    samples = TrainingSamples.cross_validation("fold", folds)
    with logistic_trainer(df, prepared.features(), LABEL, samples) as trainer:
        yield CrossValidation(trainer, folds, cost)


def mean_measures(by_fold: Sequence[ConfusionCounts]) -> dict[str, float]:
    """Return F1, precision, recall and accuracy, each averaged across folds."""
    return {name: mean_metric(by_fold, name) for name in _METRICS}


@job
def credit_rank_fusion(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Rank features by recursive elimination (RFE), F-score and chi-square, and average the ranks."""
    scores = _score_features_on_full_dataset(spark, data_dir, shortlist)
    return create_small_df(
        spark,
        [
            (
                name,
                scores["f_score"][name],
                scores["chi2"][name],
                *ranks,
                fmean(ranks),
                position,
            )
            for position, (name, ranks) in enumerate(
                fuse_ranks(scores.values()).items(), 1
            )
        ],
        "feature string, f_score double, chi2 double, rfe_rank int, f_rank int, chi2_rank int,"
        " mean_rank double, place int",
    )


@job
def credit_feature_votes(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Select the top 25 features by each of RFE, F-score and chi-square, and count the votes."""
    rankings = list(
        map(
            ranked, _score_features_on_full_dataset(spark, data_dir, shortlist).values()
        )
    )
    votes = count_votes(rankings, FEATURES_PER_SELECTOR)
    return create_small_df(
        spark,
        [
            (
                name,
                *(name in ranking[:FEATURES_PER_SELECTOR] for ranking in rankings),
                count,
                position,
            )
            for position, (name, count) in enumerate(votes.items(), 1)
        ],
        "feature string, by_rfe boolean, by_f_score boolean, by_chi2 boolean, votes int, place int",
    )


def build_candidate_subsets(rankings: dict[str, list[str]]) -> dict[str, list[str]]:
    """Build feature subsets from the selectors' rankings, skipping overlaps that are too small."""
    votes = count_votes(rankings.values(), FEATURES_PER_SELECTOR)
    selected = {
        selector: set(ranking[:FEATURES_PER_SELECTOR])
        for selector, ranking in rankings.items()
    }
    subsets = {
        "consensus": [name for name, count in votes.items() if count == len(rankings)],
        "two_votes": [name for name, count in votes.items() if count >= 2],
        **{f"top_{k}": list(votes)[:k] for k in (10, 15, 20)},
        **selected,
        "rfe_and_f_score": selected["rfe"] & selected["f_score"],
        "union_20": count_votes(rankings.values(), 20),
    }
    min_sizes = {"consensus": 3, "two_votes": 5, "rfe_and_f_score": 5}
    return {
        name: sorted(features)
        for name, features in subsets.items()
        if len(features) >= min_sizes.get(name, 0)
    }


@job
def credit_subset_tournament(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Build feature subsets from the selectors' votes and rank them by cross-validated F1."""
    with _open_cross_validation(
        spark, data_dir, shortlist, NUM_FOLDS, BAD_LOAN_COST
    ) as cv:
        rankings = {
            name: ranked(scores) for name, scores in cv.selector_scores().items()
        }
        candidates = list(build_candidate_subsets(rankings).items())
        cv_results = cv.assess(features for _, features in candidates)
    f1_scores = {i: mean_metric(by_fold, "f1") for i, by_fold in enumerate(cv_results)}
    return create_small_df(
        spark,
        [
            (*candidates[i], f1_scores[i], position)
            for position, i in enumerate(ranked(f1_scores), 1)
        ],
        "candidate string, features array<string>, f1 double, place int",
    )


@job
def credit_best_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shortlist: int | None = None,
) -> DataFrame:
    """Find the top-k features by fused rank with the best F1, and evaluate them on the test set."""
    with _open_cross_validation(spark, data_dir, shortlist, NUM_FOLDS) as cv:
        ranking = list(fuse_ranks(cv.selector_scores().values()))
        sizes = [k for k in TOP_K_SIZES if k <= len(ranking)]
        cv_results = cv.assess(ranking[:k] for k in sizes)
        metrics_by_size = dict(zip(sizes, map(mean_measures, cv_results), strict=True))
        best_k = highest({k: metrics["f1"] for k, metrics in metrics_by_size.items()})
        [test_counts] = cv.test([ranking[:best_k]])
    with publish(spark, output_dir) as run:
        run.report("test", {"features": ranking[:best_k], **test_counts.summary()})
    return create_small_df(
        spark,
        [
            (k, ranking[:k], *metrics.values(), k == best_k)
            for k, metrics in metrics_by_size.items()
        ],
        f"k int, features array<string>, {METRICS_SCHEMA}, chosen boolean",
    )


@job
def credit_forward_selection(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Add features one at a time until cross-validated macro F1 stops improving."""
    with _open_cross_validation(spark, data_dir, shortlist, SEARCH_FOLDS) as cv:
        step_scores = cv.select_forward(FORWARD_MAX_FEATURES, FORWARD_MIN_GAIN)
    prev_scores = [0.0, *step_scores.values()]
    return create_small_df(
        spark,
        [
            (i + 1, name, score, score - prev_scores[i])
            for i, (name, score) in enumerate(step_scores.items())
        ],
        "round_no int, feature string, macro_f1 double, gain double",
    )


@job
def credit_rfe_cv(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Choose the number of features by cross-validated recursive feature elimination."""
    with _open_cross_validation(spark, data_dir, shortlist, SEARCH_FOLDS) as cv:
        results_by_size = cv.eliminate(MIN_FEATURES)
    best_k = highest({k: f1 for k, (f1, _) in results_by_size.items()})
    return create_small_df(
        spark,
        [
            (k, f1, k == best_k, features)
            for k, (f1, features) in sorted(results_by_size.items())
        ],
        "k int, f1 double, chosen boolean, features array<string>",
    )


@job
def credit_selector_duel(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Compare cross-validated RFE with forward selection, and evaluate both on the test set."""
    with _open_cross_validation(spark, data_dir, shortlist, SEARCH_FOLDS) as cv:
        results_by_size = cv.eliminate(MIN_FEATURES)
        _, rfe_features = results_by_size[
            highest({k: f1 for k, (f1, _) in results_by_size.items()})
        ]
        forward_scores = cv.select_forward(FORWARD_MAX_FEATURES, FORWARD_MIN_GAIN)
        selections = {"rfe_cv": rfe_features, "forward": sorted(forward_scores)}
        cv_results = cv.assess(selections.values())
        test_counts = cv.test(selections.values())
    scores = {
        i: mean_metric(by_fold, "macro_f1") for i, by_fold in enumerate(cv_results)
    }
    return create_small_df(
        spark,
        [
            (
                *selection,
                scores[i],
                i == highest(scores),
                sum(test_counts[i]),
                *test_counts[i],
                test_counts[i].macro_f1,
            )
            for i, selection in enumerate(selections.items())
        ],
        "selector string, features array<string>, cv_macro_f1 double, is_winner boolean,"
        " n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, test_macro_f1 double",
    )
