"""Cross-validation of a logistic classifier with SMOTE oversampling inside each fold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallyfit.functions.columns import Features, array_sql, quoted
from tallyfit.operators.linear import grouped_score_sql
from tallyfit.operators.logistic import Objective, TrainingSamples, logistic_trainer
from tallyfit.operators.metrics import ConfusionCounts, roc_auc
from tallyfit.operators.moments import moments_by
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.selection import build_cv_folds
from tallyfit.operators.smote import smote, vector_features
from tallyfit.session import checkpoint_df


def cross_validate_with_smote(
    df: DataFrame,
    key_col: str,
    features: Features,
    label_col: str,
    fold_sql: str,
    n_folds: int,
    positive_weight: float = 1.0,
) -> list[tuple[ConfusionCounts, float]]:
    """Return each fold's confusion counts and ROC AUC (NaN if the fold has only one class).

    Each training set is standardised, balanced with SMOTE and fitted with class 1 weighted by
    ``positive_weight``. All training sets share one neighbour search and the same training passes.
    """
    original_df = checkpoint_df(
        df.selectExpr(
            f"{quoted(key_col)} AS id",
            f"{quoted(label_col)} AS label",
            f"{fold_sql} AS fold",
            f"{array_sql(features)} AS vector",
        )
    )
    input_features = vector_features(features)
    moments_by_fold = moments_by(original_df, input_features, "fold")
    fold_moments = [moments_by_fold[fold] for fold in range(n_folds)]
    scalers = [Scaler.standard(fold.train) for fold in build_cv_folds(fold_moments)]
    objectives = [
        Objective(fold, scaler, (1.0, positive_weight))
        for fold, scaler in enumerate(scalers)
    ]

    oversampled_df = _with_synthetic_rows(original_df, input_features, scalers)
    with logistic_trainer(
        oversampled_df,
        input_features,
        "label",
        TrainingSamples(n_folds, "fitted", "held_out"),
    ) as trainer:
        fits = trainer.fit(objectives)
        confusion_counts = trainer.confusions(fits)

    score_sql = grouped_score_sql([fit.model() for fit in fits], input_features, "fold")
    scored_df = original_df.selectExpr("fold", "label", f"{score_sql} AS score")
    auc_by_fold = dict(roc_auc(scored_df, "label", "score", ["fold"]).collect())
    return [
        (counts, auc_by_fold.get(fold, math.nan))
        for fold, counts in enumerate(confusion_counts)
    ]


def _with_synthetic_rows(
    original_df: DataFrame, features: Features, scalers: list[Scaler]
) -> DataFrame:
    """Append SMOTE rows, each used only in its own training set and never for validation."""
    replicated_df = original_df.selectExpr(
        "*", f"explode(sequence(0, {len(scalers) - 1})) AS left_out"
    )
    synthetic_df = smote(
        replicated_df.filter("fold != left_out"),
        "id",
        features,
        "label",
        scalers,
        "left_out",
    )
    samples = TrainingSamples.cross_validation("fold", len(scalers))
    return (
        original_df.selectExpr(
            "label", "vector", samples.fitted_sql, samples.held_out_sql
        )
        .union(synthetic_df.selectExpr("label", "vector", "shiftleft(1L, group)", "0L"))
        .toDF("label", "vector", "fitted", "held_out")
    )
