"""Credit model evaluation: cross-validation, class weights, thresholds and collinearity."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.linear import variance_inflation
from tallyfit.operators.metrics import summarise_metrics
from tallyfit.operators.moments import moments
from tallyfit.operators.oversampled_validation import cross_validate_with_smote
from tallyfit.operators.scores import ranked
from tallyfit.operators.sparse import SparseDesign, sparse_design
from tallyfit.operators.sparse_fits import confusion_at_cutoff, fit_logistic
from tallyfit.plans import job
from tallyfit.plans.credit.model import BAD_LOAN_COST, MODEL_FEATURES
from tallyfit.plans.credit.preparation import (
    NUM_FOLDS,
    KEY,
    LABEL,
    prepare_full_dataset,
    prepare_train_test,
)
from tallyfit.session import run_concurrently, create_small_df
from tallyfit.sources.outputs import publish

CLASS_WEIGHT_SCHEMES = {"equal": 1.0, "cost": BAD_LOAN_COST}
THRESHOLD_PERCENTS = (40, 50)


def _fit_weighted_models(
    spark: SparkSession, design: SparseDesign
) -> dict[str, np.ndarray]:
    fit_tasks = (
        partial(fit_logistic, design, positive_weight)
        for positive_weight in CLASS_WEIGHT_SCHEMES.values()
    )
    return dict(
        zip(CLASS_WEIGHT_SCHEMES, run_concurrently(spark, *fit_tasks), strict=True)
    )


@job
def credit_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic models on all standardised features with equal and cost-based class weights."""
    prepared = prepare_full_dataset(spark, data_dir, needed=())
    encoding = prepared.sparse_encoding()
    with sparse_design(prepared.rows, encoding, LABEL) as design:
        terms_df = encoding.terms(_fit_weighted_models(spark, design))
    unpivoted_df = terms_df.unpivot(
        "name", list(CLASS_WEIGHT_SCHEMES), "weighting", "coefficient"
    )
    return unpivoted_df.selectExpr("weighting", "name AS term", "coefficient")


@job
def credit_cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each class weighting and decision threshold."""
    prepared = prepare_full_dataset(spark, data_dir, needed=())
    rows = []
    with sparse_design(prepared.rows, prepared.sparse_encoding(), LABEL) as design:
        for weighting, coefficients in _fit_weighted_models(spark, design).items():
            for threshold_pct in THRESHOLD_PERCENTS:
                counts = confusion_at_cutoff(design, coefficients, threshold_pct / 100)
                metrics = counts.summary() | {
                    "n": sum(counts),
                    "n_positive": counts.tp + counts.fn,
                }
                rows.append(
                    {"weighting": weighting, "cutoff_pct": threshold_pct} | metrics
                )
    return create_small_df(
        spark,
        rows,
        "weighting string, cutoff_pct int, n bigint, n_positive bigint, tp bigint, fp bigint,"
        " fn bigint, tn bigint, accuracy double, precision_score double, recall_score double,"
        " f1 double",
    )


@job
def credit_cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 10-fold cross-validation of the credit model, with scaling and SMOTE inside each fold."""
    prepared, split = prepare_train_test(spark, data_dir, MODEL_FEATURES)
    features = prepared.features(MODEL_FEATURES)
    fold_results = cross_validate_with_smote(
        split.train(prepared.rows),
        KEY,
        features,
        LABEL,
        split.part_sql,
        NUM_FOLDS,
        BAD_LOAN_COST,
    )
    fold_metrics = [counts.summary() | {"auc": auc} for counts, auc in fold_results]
    with publish(spark, output_dir) as run:
        run.report("over_folds", summarise_metrics(fold_metrics))
    return create_small_df(
        spark,
        [{"fold": fold, **metrics} for fold, metrics in enumerate(fold_metrics)],
        "fold int, tp bigint, fp bigint, fn bigint, tn bigint, precision_score double,"
        " recall_score double, f1 double, accuracy double, auc double",
    )


@job
def credit_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the credit model's features for collinearity with variance inflation factors."""
    prepared = prepare_full_dataset(spark, data_dir, MODEL_FEATURES)
    vif_by_feature = variance_inflation(
        moments(prepared.rows, prepared.features(MODEL_FEATURES))
    )
    ranked_features = ranked(vif_by_feature, descending=False)
    return create_small_df(
        spark,
        [
            (name, vif_by_feature[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, vif double, place int",
    )
