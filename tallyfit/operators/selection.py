"""Feature selection and cross-validation from precomputed moments, without rescanning the data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, count_if, lit, when

from tallyfit.functions.columns import Features, column
from tallyfit.operators.diagnostics import goodness_of_fit
from tallyfit.operators.linear import LinearModel, compute_errors, fit_ols
from tallyfit.operators.moments import Moments, merged, moments_by
from tallyfit.operators.profile import level_counts
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.scores import (
    RELATIVE_TOLERANCE,
    dense_ranks,
    ranked,
    find_weakest_feature,
)
from tallyfit.operators.splits import Split
from tallyfit.session import create_small_df


class FoldMoments(NamedTuple):
    """Moments of a fold's training set and held-out set."""

    train: Moments
    held_out: Moments


class ValidationResult(NamedTuple):
    """Held-out metrics (RMSE, R2) and training goodness of fit (adjusted R2, AIC, BIC)."""

    rmse: float
    r2: float
    adj_r2: float
    aic: float
    bic: float


def build_cv_folds(subsets: Sequence[Moments]) -> list[FoldMoments]:
    """Build cross-validation folds by holding out each subset in turn."""
    return [
        FoldMoments(merged([*subsets[:i], *subsets[i + 1 :]]), subset)
        for i, subset in enumerate(subsets)
    ]


def train_test_moments(df: DataFrame, features: Features, split: Split) -> FoldMoments:
    """Compute the moments of the training and test sets in a single pass."""
    moments_by_is_test = moments_by(df, features, split.is_test_sql)
    return FoldMoments(
        train=moments_by_is_test[False], held_out=moments_by_is_test[True]
    )


def validate_fold(
    fold: FoldMoments, features: Sequence[str], label: str
) -> ValidationResult:
    """Fit and evaluate an OLS model on one fold. AIC and BIC use the standardised label."""
    if not fold.train.n:
        return ValidationResult(*[math.nan] * len(ValidationResult._fields))
    errors = compute_errors(fit_ols(fold.train, features, label), fold.held_out)
    fit_stats = goodness_of_fit(fold.train, features, label, standardise_label=True)
    return ValidationResult(
        errors.rmse, errors.r2, fit_stats["adj_r2"], fit_stats["aic"], fit_stats["bic"]
    )


def validation_table(
    spark: SparkSession,
    folds: Sequence[FoldMoments],
    test: FoldMoments,
    features: Sequence[str],
    label: str,
) -> DataFrame:
    """Return :func:`validate_fold` metrics for each fold and the test set, plus the CV mean and std."""
    named_folds = {f"fold_{i}": fold for i, fold in enumerate(folds)} | {"test": test}
    results = {
        name: validate_fold(fold, features, label) for name, fold in named_folds.items()
    }
    rows = [
        (name, fold.train.n, fold.held_out.n, *results[name])
        for name, fold in named_folds.items()
    ]
    cv_metrics = np.array(list(results.values())[:-1])
    with np.errstate(invalid="ignore"):
        rows += [
            ("cv_mean", None, None, *cv_metrics.mean(0)),
            ("cv_std", None, None, *cv_metrics.std(0)),
        ]
    metrics_schema = ", ".join(f"{name} double" for name in ValidationResult._fields)
    return create_small_df(
        spark, rows, f"held_out string, n_fit bigint, n_eval bigint, {metrics_schema}"
    )


def f_scores(moments: Moments, features: Sequence[str], label: str) -> dict[str, float]:
    """Compute each feature's univariate F statistic; NaN if r is undefined, |r| = 1 or n < 3."""
    correlations = moments.select([*features, label]).correlations(label)
    return {
        name: (
            (moments.n - 2) * r**2 / (1 - r**2)
            if moments.n > 2 and r**2 < 1 - 1e-14
            else math.nan
        )
        for name, r in correlations.items()
    }


def chi2_scores(
    class_moments: Sequence[Moments],
    features: Sequence[str],
    scaler: Scaler,
    min_value: float = 0.0,
) -> dict[str, float]:
    """Compute the chi-square statistic of each feature's per-class sums against the class proportions.

    Features are scaled and shifted so that their minimum is ``min_value``. Constant features score 0.
    """
    non_empty = [moments.select(features) for moments in class_moments if moments.n]
    if not non_empty:
        return dict.fromkeys(features, 0.0)
    overall, (_, scales) = merged(non_empty), scaler.arrays(features)
    ss_between = sum(
        moments.n * ((moments.mean - overall.mean) / scales) ** 2
        for moments in non_empty
    )
    scaled_mean = (overall.mean - overall.low) / scales + min_value
    scores = np.divide(
        ss_between,
        scaled_mean,
        out=np.zeros(len(features)),
        where=overall.high > overall.low,
    )
    return dict(zip(features, scores.tolist(), strict=True))


def level_chi2_scores(
    df: DataFrame,
    categorical_cols: Sequence[str],
    label: str,
    class_sizes: Mapping[int, int],
) -> DataFrame:
    """Compute :func:`chi2_scores` for every level's one-hot indicator, as ``(feature, chi2)`` rows."""
    total = sum(class_sizes.values())
    class_priors = {value: size / total for value, size in class_sizes.items() if size}
    terms = (
        (count_if(column(label) == value) - prior * count("*")) ** 2
        / (prior * count("*"))
        for value, prior in class_priors.items()
    )
    chi2 = when(count("*") < total, sum(terms, lit(0.0))).otherwise(0.0).alias("chi2")
    feature = concat_ws("_", "column_name", "level_name").alias("feature")
    return level_counts(df, categorical_cols, [label], [chi2]).select(feature, "chi2")


def elimination_path(
    moments: Moments, features: Sequence[str], label: str, scaler: Scaler | None = None
) -> list[LinearModel]:
    """Run recursive feature elimination (RFE) down to one feature and return each step's model."""
    scaler = scaler or Scaler.standard(moments.select(features))
    remaining = list(features)
    path = []
    while remaining:
        path.append(fit_ols(moments, remaining, label, scaler))
        coefs = path[-1].coefficients
        remaining.remove(
            find_weakest_feature(
                coefs, RELATIVE_TOLERANCE * max(map(abs, coefs.values()))
            )
        )
    return path


def rank_by_elimination(feature_sets: Sequence[Iterable[str]]) -> list[str]:
    """Rank features in reverse elimination order, given the features remaining at each RFE step."""
    return list(
        dict.fromkeys(
            name for names in reversed(feature_sets) for name in sorted(names)
        )
    )


def rank_features(
    moments: Moments, features: Sequence[str], label: str, scaler: Scaler | None = None
) -> dict[str, list[str]]:
    """Rank the features, best first, by recursive elimination (``rfe``) and by ``f_score``."""
    path = elimination_path(moments, features, label, scaler)
    return {
        "rfe": rank_by_elimination([model.coefficients for model in path]),
        "f_score": ranked(f_scores(moments, features, label)),
    }


def top_k_models(
    moments: Moments,
    features: Sequence[str],
    label: str,
    scaler: Scaler,
    k_values: Sequence[int],
) -> dict[tuple[str, int], LinearModel]:
    """Fit a model on the top k features for each k and each ranking from :func:`rank_features`."""
    return {
        (selector, k): fit_ols(moments, ranking[:k], label, scaler)
        for selector, ranking in rank_features(moments, features, label, scaler).items()
        for k in k_values
    }


def elimination_errors(
    folds: Sequence[FoldMoments], features: Sequence[str], label: str, scaler: Scaler
) -> dict[int, list[float]]:
    """Run RFE on each fold and return the per-fold held-out MSE, keyed by number of features."""
    mse_by_size: dict[int, list[float]] = {}
    for fold in folds:
        for model in elimination_path(fold.train, features, label, scaler):
            mse_by_size.setdefault(len(model.coefficients), []).append(
                compute_errors(model, fold.held_out).mse
            )
    return mse_by_size


def count_votes(rankings: Iterable[Sequence[str]], k: int) -> dict[str, int]:
    """Count the rankings with each feature in their top k, sorted by descending count, then name."""
    top_features = [name for ranking in rankings for name in ranking[:k]]
    votes = {name: top_features.count(name) for name in top_features}
    return {name: votes[name] for name in ranked(votes)}


def fuse_ranks(score_maps: Iterable[Mapping[str, float]]) -> dict[str, list[int]]:
    """Return each feature's dense rank under every scoring method, sorted by mean rank, then name."""
    rank_maps = [dense_ranks(scores) for scores in score_maps]
    ranks_by_feature = {
        name: [ranks[name] for ranks in rank_maps] for name in rank_maps[0]
    }
    return dict(
        sorted(ranks_by_feature.items(), key=lambda item: (sum(item[1]), item[0]))
    )
