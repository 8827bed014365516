"""Regression models for wine quality, with diagnostics for their assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tallyfit.functions.columns import (
    all_finite,
    normalize_features,
    unpivot_features,
    nullify_non_finite,
)
from tallyfit.functions.numeric import transform_sql
from tallyfit.operators.diagnostics import (
    coefficient_tests,
    condition_number,
    goodness_of_fit,
    qq_points,
    residual_profile,
    residual_tests,
)
from tallyfit.operators.linear import (
    LinearModel,
    compute_errors,
    fit_ols,
    variance_inflation,
)
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.moments import Moments, merged, moments, moments_by
from tallyfit.operators.pca import Pca
from tallyfit.operators.relational import slice_rows
from tallyfit.operators.scaling import fit_robust_scaler
from tallyfit.operators.selection import (
    FoldMoments,
    build_cv_folds,
    train_test_moments,
    validation_table,
)
from tallyfit.operators.splits import Split, holdout, kfold
from tallyfit.operators.transform_search import (
    search_transforms_per_column,
    search_transforms_jointly,
)
from tallyfit.operators.trends import fit_lines_by_group
from tallyfit.plans import job
from tallyfit.session import run_concurrently, checkpoint_df, create_small_df, spread
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import WINE_FEATURES, WINE_SAMPLES

LABEL = "quality"
MODEL_FEATURES = ("volatile_acidity", "chlorides", "sulphates", "alcohol")
# Features that may be nonlinearly related to quality. Citric acid is separate as it is often 0.
POSITIVE_NONLINEAR_FEATURES = (
    "volatile_acidity",
    "chlorides",
    "total_sulfur_dioxide",
    "sulphates",
    "alcohol",
)
NONLINEAR_FEATURES = (*POSITIVE_NONLINEAR_FEATURES, "citric_acid")
NUM_FOLDS = 5
RESIDUAL_BINS = 8
EXPLAINED_VARIANCE_RATIO = 0.8

_FEATURES_AND_LABEL = (*WINE_FEATURES, LABEL)


def load_rated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the samples whose quality and features are all non-null and finite."""
    samples = WINE_SAMPLES.read(spark, data_dir, ["sample_id", *_FEATURES_AND_LABEL])
    return samples.filter(all_finite(*_FEATURES_AND_LABEL))


def _split_samples(samples: DataFrame) -> Split:
    return holdout(samples, "sample_id", test_share=0.2)


def _compute_residuals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Moments]:
    """Fit OLS on all features; return ``actual``, ``fitted`` and ``residual``, plus the moments."""
    samples = load_rated_samples(spark, data_dir)
    sample_moments = moments(samples, _FEATURES_AND_LABEL)
    fitted_col = (
        fit_ols(sample_moments, WINE_FEATURES, LABEL).prediction().alias("fitted")
    )
    scored = samples.select(
        "sample_id", col(LABEL).cast("double").alias("actual"), fitted_col
    )
    return scored.selectExpr("*", "actual - fitted AS residual"), sample_moments


@job
def wine_ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quality on all features, with a test and confidence interval per coefficient."""
    sample_moments = moments(load_rated_samples(spark, data_dir), _FEATURES_AND_LABEL)
    return coefficient_tests(spark, sample_moments, WINE_FEATURES, LABEL)


@job
def wine_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full OLS model: fit, information criteria, residual tests, condition number."""
    residuals, sample_moments = _compute_residuals(spark, data_dir)
    summary = {
        **goodness_of_fit(sample_moments, WINE_FEATURES, LABEL),
        **residual_tests(residuals, "sample_id"),
        "condition_number": condition_number(sample_moments.select(WINE_FEATURES)),
    }
    schema = "n bigint, " + ", ".join(f"{name} double" for name in summary)
    return create_small_df(spark, [{"n": sample_moments.n, **summary}], schema)


@job
def wine_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full OLS model's residuals, binned by actual, fitted and residual value."""
    residuals, _ = _compute_residuals(spark, data_dir)
    return residual_profile(residuals, RESIDUAL_BINS)


@job
def wine_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the full OLS model's residuals."""
    residuals, _ = _compute_residuals(spark, data_dir)
    return qq_points(residuals, "residual")


@job
def wine_quality_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Regress quality on four robust-scaled features, then save, reload and apply the model."""
    samples = load_rated_samples(spark, data_dir)
    columns = [*MODEL_FEATURES, LABEL]
    split = _split_samples(samples)
    scaler, (train_moments, test_moments) = run_concurrently(
        spark,
        lambda: fit_robust_scaler(split.train(samples), columns),
        lambda: train_test_moments(samples, columns, split),
    )
    model = fit_ols(train_moments, MODEL_FEATURES, LABEL, scaler)
    with publish(spark, model_dir) as run:
        run.write_json("model", model.to_dict())
        reloaded = LinearModel.from_dict(run.read_json("model"))
        rmse = {
            "fitted": compute_errors(model, test_moments).rmse,
            "reloaded": compute_errors(reloaded, test_moments).rmse,
        }
        run.report("test_rmse", rmse)
    prediction_col = reloaded.prediction().alias("predicted_quality")
    return samples.select("sample_id", LABEL, split.side, prediction_col)


@job
def wine_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality model by shuffled 5-fold cross-validation and on the latest 20% of rows.

    A ``'test'`` row that is clearly worse than the folds indicates feature or label drift.
    """
    samples = load_rated_samples(spark, data_dir)
    columns = [*MODEL_FEATURES, LABEL]
    cv_split = kfold(samples, "sample_id", NUM_FOLDS)
    latest_samples = slice_rows(
        samples, {"sample_id": True}, start=cv_split.n_train * 4 // 5
    )
    moments_by_fold = moments_by(samples, columns, cv_split.part_sql)
    test_moments = moments(latest_samples, columns)
    fold_moments = [moments_by_fold[fold] for fold in range(NUM_FOLDS)]
    temporal_holdout = FoldMoments(
        merged(fold_moments).without(test_moments), test_moments
    )
    return validation_table(
        spark, build_cv_folds(fold_moments), temporal_holdout, MODEL_FEATURES, LABEL
    )


@job
def wine_pca_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove collinearity by regressing quality on the leading principal components."""
    samples = load_rated_samples(spark, data_dir)
    split = _split_samples(samples)
    feature_moments = moments(split.train(samples), WINE_FEATURES)
    pca = Pca.fit(feature_moments).covering(EXPLAINED_VARIANCE_RATIO)
    projected = pca.project(samples, WINE_FEATURES)
    components = pca.components()
    train_moments, test_moments = train_test_moments(
        projected, components | normalize_features([LABEL]), split
    )
    model = fit_ols(train_moments, list(components), LABEL)
    with publish(spark, output_dir) as run:
        run.report("measure_vif", variance_inflation(feature_moments))
        run.report(
            "component_vif", variance_inflation(train_moments.select(list(components)))
        )
        run.report(
            "test",
            {
                "rmse": compute_errors(model, test_moments).rmse,
                "r2": compute_errors(model, test_moments).r2,
            },
        )
    return projected.select(
        "sample_id",
        LABEL,
        split.side,
        model.prediction(components).alias("predicted_quality"),
        lit(len(components)).alias("n_components"),
    )


def _evaluate_best_transforms(
    samples: DataFrame, split: Split, best_transforms: Sequence[Sequence[str]]
) -> DataFrame:
    """Refit each feature's best transform on the training set and evaluate it on the test set."""
    transform_exprs = {
        f"{transform}({name})": transform_sql(transform, name)
        for name, transform in best_transforms
    }
    long_df = unpivot_features(
        nullify_non_finite(samples, NONLINEAR_FEATURES),
        transform_exprs,
        "curve",
        "x",
        ["sample_id", LABEL],
    )
    fits = fit_lines_by_group(split.train(long_df), "x", LABEL, ["curve"])
    test_df = split.test(long_df).join(broadcast(fits), "curve")
    predictions = test_df.selectExpr(
        "curve", LABEL, "intercept + slope * x AS predicted"
    )
    return regression_metrics(predictions, LABEL, "predicted", ["curve"])


@job
def wine_transform_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the transform that best linearizes each feature's relationship with quality."""
    samples = WINE_SAMPLES.read(
        spark, data_dir, ["sample_id", *NONLINEAR_FEATURES, LABEL]
    ).dropna(subset=LABEL)
    ranked_fits, split = run_concurrently(
        spark,
        lambda: checkpoint_df(
            search_transforms_per_column(spread(samples), NONLINEAR_FEATURES, LABEL)
        ),
        lambda: holdout(samples, "sample_id", test_share=0.3),
    )
    best_transforms = (
        ranked_fits.filter("place = 1")
        .select("column_name", "transform_name")
        .collect()
    )
    with publish(spark, output_dir) as run:
        run.report(
            "winners_held_out",
            (
                _evaluate_best_transforms(samples, split, best_transforms)
                if best_transforms
                else []
            ),
        )
    return ranked_fits.withColumnRenamed("column_name", "measure_name")


@job
def wine_transform_search_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each transform to all features of one regression and compare the test errors."""
    samples = load_rated_samples(spark, data_dir)
    return search_transforms_jointly(
        samples, POSITIVE_NONLINEAR_FEATURES, LABEL, _split_samples(samples)
    )
