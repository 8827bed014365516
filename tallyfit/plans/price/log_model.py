"""Linear regression on log-transformed price, which reduces the right skew of the target."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expm1, expr, log1p

from tallyfit.functions.columns import normalize_features, nullify_non_finite
from tallyfit.functions.numeric import bin_label, clip, flag, safe_ratio
from tallyfit.functions.parsing import tenure_years
from tallyfit.operators.encoding import OneHotEncoding
from tallyfit.operators.imputation import Imputer
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.power_transform import clipped_log_errors
from tallyfit.operators.scaling import IDENTITY_SCALER
from tallyfit.operators.screening import shortlist_levels
from tallyfit.operators.selection import top_k_models
from tallyfit.operators.sparse import SparseEncoding
from tallyfit.operators.sparse_fits import fit_least_squares, fit_least_squares_model
from tallyfit.operators.splits import Split
from tallyfit.plans import job
from tallyfit.plans.price.preparation import (
    CATEGORICAL_COLUMNS,
    HOST_FLAGS,
    RAW_CATEGORICAL_COLUMNS,
    REVIEW_COLUMNS,
    SIZE_COLUMNS,
    compute_fold_moments,
    get_latest_host_timestamp,
    split_listings,
    load_clean_listings,
)
from tallyfit.plans.price.selection import SWEEP_SIZES, build_sweep_rows
from tallyfit.session import run_concurrently, create_small_df
from tallyfit.sources.exchange import export_encoded
from tallyfit.sources.outputs import OpenRun, publish
from tallyfit.sources.tables import AMENITIES
from tallyfit.storage import store

# Predictions are clipped to prices between 0 and 2000.
MAX_LOG_PRICE = math.log1p(2000)
# Bin edges and labels for host tenure, in years.
HOST_STAGE_EDGES = (-math.inf, 1, 3, 6, 10, math.inf)
HOST_STAGE_LABELS = ("new", "early", "mid", "experienced", "veteran")

DERIVED_FEATURES = (
    *SIZE_COLUMNS,
    "host_years",
    *(f"log_{name}" for name in (*SIZE_COLUMNS, "reviews", "host_years")),
    "bedrooms_capped",
    "bathrooms_capped",
    "beds_per_guest",
    "bathrooms_per_bed",
    "rating_centered",
    "rating_strength",
    "is_highly_rated",
)
_SOURCE_COLUMNS = (*SIZE_COLUMNS, *REVIEW_COLUMNS, "host_since", "property_type")
_PASSTHROUGH_COLUMNS = ("host_response_rate", *HOST_FLAGS, *AMENITIES)
_NUMERIC_COLUMNS = (*DERIVED_FEATURES, *_PASSTHROUGH_COLUMNS)
_CATEGORICAL_COLUMNS = (*CATEGORICAL_COLUMNS, "host_stage")


def with_log_features(listings: DataFrame) -> DataFrame:
    """Add ``log_price``, :data:`DERIVED_FEATURES` and ``host_stage`` to cleaned listings."""
    base_df = (
        Imputer(dict.fromkeys(REVIEW_COLUMNS, 0.0))
        .apply(nullify_non_finite(listings, SIZE_COLUMNS))
        .withColumn(
            "host_years",
            tenure_years("host_since", get_latest_host_timestamp(listings)),
        )
    )
    return base_df.withColumns(
        {
            **{
                f"log_{name}": log1p(name)
                for name in ("price", *SIZE_COLUMNS, "host_years")
            },
            "log_reviews": log1p("number_of_reviews"),
            "bedrooms_capped": clip("bedrooms", high=5.0),
            "bathrooms_capped": clip("bathrooms", high=4.0),
            "beds_per_guest": safe_ratio("beds", "accommodates", offset=1),
            "bathrooms_per_bed": safe_ratio("bathrooms", "beds", offset=1),
            "rating_centered": expr("review_scores_rating - 90"),
            "rating_strength": expr("review_scores_rating * log1p(number_of_reviews)"),
            "is_highly_rated": flag("review_scores_rating >= 95"),
            "host_stage": bin_label("host_years", HOST_STAGE_EDGES, HOST_STAGE_LABELS),
        }
    )


def _load_imputed_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Split]:
    """Return the materialized features, imputed with training set statistics, and the split."""
    listings = load_clean_listings(
        spark,
        data_dir,
        [*_SOURCE_COLUMNS, *_PASSTHROUGH_COLUMNS, *RAW_CATEGORICAL_COLUMNS],
    )
    features_df, split = run_concurrently(
        spark, lambda: with_log_features(listings), lambda: split_listings(listings)
    )
    strategies = dict.fromkeys(_NUMERIC_COLUMNS, "median") | dict.fromkeys(
        _CATEGORICAL_COLUMNS, "mode"
    )
    imputer = Imputer.fit(split.train(features_df), strategies, fallback=0.0)
    return (
        store(
            imputer.apply(features_df).select(
                "listing_id", "price", "log_price", *strategies
            )
        ),
        split,
    )


@job
def log_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log-price features: log transforms, capped values, ratios and rating terms."""
    features_df = with_log_features(
        load_clean_listings(spark, data_dir, _SOURCE_COLUMNS)
    )
    return features_df.selectExpr(
        "listing_id", "log_price", *DERIVED_FEATURES, "host_stage"
    )


@job
def log_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit log price on the training set and convert the clipped predictions back to prices.

    ``log1p`` is undefined for prices of -1 or less, so those listings are scored but excluded
    from training.
    """
    features_df, split = _load_imputed_listings(spark, data_dir)
    encoding = SparseEncoding.fit(
        split.train(features_df), _NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS
    )

    def export_split(run: OpenRun, split_name: str, df: DataFrame) -> None:
        run.export(f"{split_name}_labels", df, ["listing_id", "log_price"])
        export_encoded(run, f"{split_name}_features", df, ["listing_id"], encoding)

    def fit_and_predict() -> DataFrame:
        labeled_df = split.train(features_df).dropna(subset="log_price")
        scored_df = fit_least_squares_model(labeled_df, encoding, "log_price").score(
            features_df, "fit"
        )
        clipped_col = clip("fit", 0.0, MAX_LOG_PRICE).alias("predicted_log")
        predictions = scored_df.select(
            "listing_id", "price", split.side, "log_price", clipped_col
        )
        return store(predictions.withColumn("predicted_price", expm1("predicted_log")))

    with publish(spark, output_dir) as run:
        predictions, _, _ = run_concurrently(
            spark,
            fit_and_predict,
            lambda: export_split(run, "train", split.train(features_df)),
            lambda: export_split(run, "test", split.test(features_df)),
        )
        price_metrics = regression_metrics(
            split.test(predictions), "price", "predicted_price"
        ).first()
        log_metrics = regression_metrics(
            split.test(predictions), "log_price", "predicted_log"
        ).first()
        run.report(
            "test_error", {"rmse_price": price_metrics.rmse, "r2_log": log_metrics.r2}
        )
    return predictions.drop("price")


@job
def log_price_sweep(
    spark: SparkSession, data_dir: str, shortlist: int | None = None
) -> DataFrame:
    """Cross-validate the log-price model's feature count, measuring RMSE in price units.

    If ``shortlist`` is set, only that many categorical levels are considered: those that rank
    highest on the training set.
    """
    features_df, split = _load_imputed_listings(spark, data_dir)
    train_df = split.train(features_df)
    levels = shortlist_levels(
        train_df,
        _NUMERIC_COLUMNS,
        _CATEGORICAL_COLUMNS,
        "log_price",
        fit_least_squares,
        shortlist,
    )
    features = (
        normalize_features(_NUMERIC_COLUMNS)
        | OneHotEncoding.of(levels, drop_first=True).features()
    )
    features_and_label = features | normalize_features(["log_price"])
    folds, _ = compute_fold_moments(
        train_df.dropna(subset="log_price"), features_and_label, split
    )
    fold_candidates = [
        top_k_models(
            fold.train, list(features), "log_price", IDENTITY_SCALER, SWEEP_SIZES
        )
        for fold in folds
    ]
    models_by_fold = {
        fold: list(models.values()) for fold, models in enumerate(fold_candidates)
    }
    errors_by_fold = clipped_log_errors(
        train_df, features, "price", split.part_sql, models_by_fold, MAX_LOG_PRICE
    )
    cv_metrics = {
        candidate: [
            (price_metrics.rmse, log_metrics.r2)
            for price_metrics, log_metrics in fold_metrics
        ]
        for candidate, *fold_metrics in zip(
            fold_candidates[0], *errors_by_fold.values(), strict=True
        )
    }
    schema = "selector string, k int, rmse_price double, r2_log double, is_best boolean"
    return create_small_df(spark, build_sweep_rows(cv_metrics), schema)
