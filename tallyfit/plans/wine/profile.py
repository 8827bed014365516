"""Profile the wine features: distributions, correlations, outliers and scaling."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.columns import literal, nullify_non_finite
from tallyfit.operators.binning import pairwise_histograms
from tallyfit.operators.outliers import zscore_outliers
from tallyfit.operators.scaling import Scaler, fit_scalers
from tallyfit.operators.trends import correlation_matrix
from tallyfit.plans import job
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import WINE_FEATURES, WINE_SAMPLES

DENSITY_BINS = 10
OUTLIER_Z_THRESHOLD = 3.0


@job
def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation across the features and quality."""
    columns = [*WINE_FEATURES, "quality"]
    return correlation_matrix(WINE_SAMPLES.read(spark, data_dir, columns), columns)


@job
def wine_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each feature pair, as an alternative to a scatter matrix."""
    samples = WINE_SAMPLES.read(spark, data_dir, WINE_FEATURES)
    return pairwise_histograms(samples, WINE_FEATURES, DENSITY_BINS)


@job
def wine_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values more than three standard deviations from their feature's mean."""
    samples = WINE_SAMPLES.read(spark, data_dir, ["sample_id", *WINE_FEATURES])
    outliers = zscore_outliers(samples, "sample_id", WINE_FEATURES, OUTLIER_Z_THRESHOLD)
    return outliers.withColumnsRenamed(
        {"column_name": "measure_name", "value": "measure_value"}
    )


@job
def wine_scalers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save three scalers, then reload them and apply each to every feature."""
    samples = WINE_SAMPLES.read(spark, data_dir, ["sample_id", *WINE_FEATURES])
    scalers = fit_scalers(samples, WINE_FEATURES)
    with publish(spark, output_dir) as run:
        run.write_json(
            "scalers", {method: asdict(scaler) for method, scaler in scalers.items()}
        )
    scaled_exprs = {
        method: Scaler(**params).scaled(WINE_FEATURES)
        for method, params in run.read_json("scalers").items()
    }
    structs_sql = ", ".join(
        f"struct({literal(name)} AS measure_name, "
        + ", ".join(
            f"{features[name]} AS {method}_value"
            for method, features in scaled_exprs.items()
        )
        + ")"
        for name in WINE_FEATURES
    )
    return nullify_non_finite(samples, WINE_FEATURES).selectExpr(
        "sample_id", f"inline(array({structs_sql}))"
    )
