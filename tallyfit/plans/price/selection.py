"""Feature selection and error stability analysis for the price model.

Each job computes the moments of the preprocessed listings in one scan and fits all its models
from those moments.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, sort_array

from tallyfit.functions import special
from tallyfit.operators.linear import compute_errors, fit_ols
from tallyfit.operators.metrics import summarise_metrics
from tallyfit.operators.moments import Moments, merged, moments, moments_by
from tallyfit.operators.relational import derive_columns
from tallyfit.operators.scaling import Scaler, fit_robust_scalers_by_fold
from tallyfit.operators.scores import find_lowest_scoring, ranked
from tallyfit.operators.selection import (
    FoldMoments,
    elimination_errors,
    elimination_path,
    f_scores,
    build_cv_folds,
    rank_features,
    rank_by_elimination,
    top_k_models,
    validate_fold,
)
from tallyfit.operators.splits import (
    sequential_folds_sql,
    held_out_rows,
    repeated_holdouts,
)
from tallyfit.plans import job
from tallyfit.plans.price.preparation import (
    FEATURES,
    NUM_FOLDS,
    NEIGHBOURHOOD_PRICE_COLUMN,
    SIZE_COLUMNS,
    TEST_FRACTION,
    build_full_dataset_features,
    build_train_test_features,
    compute_fold_moments,
    load_clean_listings,
)
from tallyfit.session import run_concurrently, checkpoint_df, create_small_df
from tallyfit.sources.outputs import publish

SWEEP_SIZES = range(6, 30)

SMALL_MODEL_FEATURES = (
    *SIZE_COLUMNS,
    "cleaning_fee",
    "review_scores_rating",
    NEIGHBOURHOOD_PRICE_COLUMN,
    "private_room",
    "shared_room",
    "elevator",
)
HOLDOUT_RUNS = 100
HOLDOUT_ROWS = 10_000
PRICE_CAP = 1500

_FEATURES_AND_PRICE = (*FEATURES, "price")


@job
def price_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the price features by univariate F-score."""
    full_moments = moments(
        build_full_dataset_features(spark, data_dir), _FEATURES_AND_PRICE
    )
    scores = f_scores(full_moments, FEATURES, "price")
    ranked_features = ranked(scores)
    f_values = [scores[name] for name in ranked_features]
    p_values = special.zero_small_p_values(
        special.f_survival(f_values, 1, full_moments.n - 2)
    )
    return create_small_df(
        spark,
        zip(
            ranked_features,
            f_values,
            p_values,
            range(1, len(ranked_features) + 1),
            strict=True,
        ),
        "feature string, f_score double, p_value double, place int",
    )


@job
def price_rfe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the price features by recursive feature elimination (RFE).

    Each feature's coefficient and R-squared come from the last model that included it.
    """
    full_moments = moments(
        build_full_dataset_features(spark, data_dir), _FEATURES_AND_PRICE
    )
    rfe_models = elimination_path(full_moments, FEATURES, "price")
    ranked_features = rank_by_elimination([model.coefficients for model in rfe_models])
    return create_small_df(
        spark,
        [
            (
                name,
                rank,
                rfe_models[-rank].coefficients[name],
                compute_errors(rfe_models[-rank], full_moments).r2,
            )
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, place int, coefficient double, r2 double",
    )


def _run_rfe_on_id_folds(
    features_df: DataFrame,
) -> tuple[Moments, dict[int, list[float]]]:
    """Run RFE on unshuffled folds; return the overall moments and fold MSEs per feature count."""
    fold_sql = sequential_folds_sql(features_df, "listing_id", NUM_FOLDS)
    moments_by_fold = moments_by(features_df, _FEATURES_AND_PRICE, fold_sql)
    fold_moments = [moments_by_fold[fold] for fold in range(NUM_FOLDS)]
    full_moments = merged(fold_moments)
    if full_moments.n < NUM_FOLDS:
        return full_moments, {}
    scaler = Scaler.standard(full_moments.select(FEATURES))
    return full_moments, elimination_errors(
        build_cv_folds(fold_moments), FEATURES, "price", scaler
    )


@job
def price_rfe_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the number of price features by cross-validated RFE and save the selected features."""
    full_moments, mse_by_k = _run_rfe_on_id_folds(
        build_full_dataset_features(spark, data_dir)
    )
    ranked_features = rank_features(full_moments, FEATURES, "price")["rfe"]
    best_k = find_lowest_scoring({k: np.mean(mse) for k, mse in mse_by_k.items()})
    with publish(spark, output_dir) as run:
        run.report("chosen_features", sorted(ranked_features[: best_k or 0]))
    return create_small_df(
        spark,
        [
            (k, np.mean(mse), np.std(mse), k == best_k, sorted(ranked_features[:k]))
            for k, mse in sorted(mse_by_k.items())
        ],
        "k int, cv_mse double, cv_mse_std double, chosen boolean, features array<string>",
    )


@job
def price_selection_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every combination of scaler, selector and number of price features."""
    features_df, split = build_train_test_features(load_clean_listings(spark, data_dir))
    folds, _ = compute_fold_moments(features_df, _FEATURES_AND_PRICE, split)
    train_moments = [fold.train.select(FEATURES) for fold in folds]

    def cross_validate(scaler_name: str, scalers: Iterable[Scaler]) -> list[tuple]:
        cv_metrics: dict[tuple[str, int], list[tuple[float, float]]] = {}
        for fold, scaler in zip(folds, scalers, strict=True):
            models = top_k_models(fold.train, FEATURES, "price", scaler, SWEEP_SIZES)
            for candidate, model in models.items():
                metrics = compute_errors(model, fold.held_out)
                cv_metrics.setdefault(candidate, []).append((metrics.rmse, metrics.r2))
        return [(scaler_name, *row) for row in build_sweep_rows(cv_metrics)]

    def evaluate_moment_scalers() -> list[tuple]:
        minmax_scalers = map(Scaler.minmax, train_moments)
        standard_scalers = map(Scaler.standard, train_moments)
        return cross_validate("minmax", minmax_scalers) + cross_validate(
            "standard", standard_scalers
        )

    def evaluate_robust_scaler() -> list[tuple]:
        train_df = split.train(features_df)
        return cross_validate(
            "robust",
            fit_robust_scalers_by_fold(
                train_df, FEATURES, split.part_sql, train_moments
            ),
        )

    rows = chain(
        *run_concurrently(spark, evaluate_moment_scalers, evaluate_robust_scaler)
    )
    schema = (
        "scaler string, selector string, k int, rmse double, r2 double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def build_sweep_rows(
    cv_metrics: dict[tuple[str, int], list[tuple[float, float]]],
) -> list[tuple]:
    """Average per-fold ``(rmse, r2)`` pairs into ``(selector, k, rmse, r2, is_best)`` rows."""
    means = {
        candidate: np.mean(fold_metrics, axis=0)
        for candidate, fold_metrics in cv_metrics.items()
    }
    best_k = {
        selector: find_lowest_scoring(
            {k: rmse for (name, k), (rmse, _) in means.items() if name == selector}
        )
        for selector, _ in means
    }
    return [
        (selector, k, *mean, k == best_k[selector])
        for (selector, k), mean in means.items()
    ]


def _build_leaderboard_feature_sets(
    rankings: dict[str, list[str]],
) -> dict[tuple[str, int], Sequence[str]]:
    feature_sets = {
        (selector, k): ranking[:k]
        for selector, ranking in rankings.items()
        for k in range(10, 41, 5)
    }
    for k in range(20, 36, 5):
        f_score_features = set(feature_sets["f_score", k])
        rfe_features = set(feature_sets["rfe", k])
        if len(f_score_features & rfe_features) >= 10:
            feature_sets["intersection", k] = f_score_features & rfe_features
        if len(f_score_features | rfe_features) <= 45:
            feature_sets["union", k] = f_score_features | rfe_features
    return {candidate: sorted(names) for candidate, names in feature_sets.items()}


@job
def price_selector_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the F-score and RFE feature sets, their intersections and their unions by test RMSE."""
    features_df, split = build_train_test_features(load_clean_listings(spark, data_dir))
    (folds, holdout_moments), (_, mse_by_k) = run_concurrently(
        spark,
        lambda: compute_fold_moments(features_df, _FEATURES_AND_PRICE, split),
        lambda: _run_rfe_on_id_folds(split.train(features_df)),
    )
    rankings = rank_features(holdout_moments.train, FEATURES, "price")
    feature_sets = _build_leaderboard_feature_sets(rankings)
    min_features = 10
    if mse_by_k:
        best_k = find_lowest_scoring(
            {k: np.mean(mse) for k, mse in mse_by_k.items() if k >= min_features}
        )
        feature_sets["rfe_cv", min_features] = sorted(rankings["rfe"][:best_k])
    test_metrics = {
        candidate: validate_fold(holdout_moments, names, "price")
        for candidate, names in feature_sets.items()
    }
    ranked_candidates = ranked(
        {candidate: metrics.rmse for candidate, metrics in test_metrics.items()},
        descending=False,
    )
    rows = []
    for rank, candidate in enumerate(ranked_candidates, 1):
        fold_metrics = [
            validate_fold(fold, feature_sets[candidate], "price") for fold in folds
        ]
        cv_means = np.mean(
            [(metrics.rmse, metrics.r2) for metrics in fold_metrics], axis=0
        )
        rows.append(
            (
                *candidate,
                feature_sets[candidate],
                *cv_means,
                *test_metrics[candidate],
                rank,
            )
        )
    leaderboard = create_small_df(
        spark,
        rows,
        "selector string, k int, features array<string>, cv_rmse double, cv_r2 double,"
        " test_rmse double, test_r2 double, adj_r2 double, aic double, bic double, place int",
    )
    with publish(spark, output_dir) as run:
        export_df = leaderboard.withColumn("features", array_join("features", " "))
        run.export("leaderboard", export_df.coalesce(1))
    return leaderboard


def _evaluate_price_cap(
    train_moments: Moments, test_moments: Moments
) -> dict[str, float]:
    """Return test metrics for the small model fitted on uncapped and on capped prices."""
    metrics = {}
    for variant, label in (("plain", "price"), ("capped", "capped")):
        errors = compute_errors(
            fit_ols(train_moments, SMALL_MODEL_FEATURES, label), test_moments, "price"
        )
        metrics |= {f"rmse_{variant}": errors.rmse, f"r2_{variant}": errors.r2}
    return metrics


@job
def price_repeated_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a small price model on 100 holdout splits, with and without capped training prices.

    Each run's training moments are the full dataset's moments minus its test moments, so only the
    test rows (at most 10,000) are processed per run.
    """
    columns = [*SMALL_MODEL_FEATURES, "price", "capped"]
    features_df = derive_columns(
        build_full_dataset_features(spark, data_dir, ["elevator"]),
        {"elevator": "nvl(elevator, 0)", "capped": f"least(price, {PRICE_CAP})"},
    ).select("listing_id", *columns)
    run_numbers = range(1, HOLDOUT_RUNS + 1)
    splits = repeated_holdouts(
        features_df,
        "listing_id",
        TEST_FRACTION,
        run_numbers,
        max_test_rows=HOLDOUT_ROWS,
    )
    test_df = checkpoint_df(
        held_out_rows(features_df, splits).selectExpr("*", "run + 1 AS run_no")
    )
    full_moments, test_moments = run_concurrently(
        spark,
        lambda: moments(features_df, columns),
        lambda: moments_by(test_df, columns, "run_no"),
    )
    moments_by_run = {
        run_no: FoldMoments(
            full_moments.without(test_moments[run_no]), test_moments[run_no]
        )
        for run_no in run_numbers
    }
    metrics_by_run = {
        run_no: _evaluate_price_cap(*holdout_moments)
        for run_no, holdout_moments in moments_by_run.items()
    }
    best_run_no = find_lowest_scoring(
        {run_no: metrics["rmse_capped"] for run_no, metrics in metrics_by_run.items()}
    )
    with publish(spark, output_dir) as run:
        run.report("spread", summarise_metrics(list(metrics_by_run.values())))
        run.report(
            "best_run",
            fit_ols(
                moments_by_run[best_run_no].train, SMALL_MODEL_FEATURES, "capped"
            ).raw_terms(),
        )
    results_df = create_small_df(
        spark,
        [
            (
                run_no,
                train.n,
                test.n,
                *metrics_by_run[run_no].values(),
                run_no == best_run_no,
            )
            for run_no, (train, test) in moments_by_run.items()
        ],
        "run_no int, n_train bigint, n_test bigint, rmse_plain double, r2_plain double,"
        " rmse_capped double, r2_capped double, is_best boolean",
    )
    test_ids_df = test_df.groupBy("run_no").agg(
        sort_array(collect_list("listing_id")).alias("ids")
    )
    return results_df.join(test_ids_df, "run_no", "left").selectExpr(
        "run_no",
        "n_train",
        "n_test",
        "nvl(ids, array()) AS test_ids",
        *metrics_by_run[best_run_no],
        "is_best",
    )
