"""Training, persistence, batch scoring and prediction reports for the price model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, expr, lit

from tallyfit.functions.columns import all_finite
from tallyfit.functions.numeric import bin_label
from tallyfit.operators.binning import histograms
from tallyfit.operators.joins import Lookup, join_one_to_one
from tallyfit.operators.linear import LinearModel, fit_ols
from tallyfit.operators.metrics import percent_errors, regression_metrics
from tallyfit.operators.moments import moments
from tallyfit.operators.relational import align_schema
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.scores import ranked
from tallyfit.operators.selection import validation_table
from tallyfit.operators.splits import Split
from tallyfit.operators.trends import fit_lines_by_group
from tallyfit.plans import job
from tallyfit.plans.price.preparation import (
    FEATURES,
    RAW_INPUT_COLUMNS,
    PricePreprocessor,
    build_train_test_features,
    compute_fold_moments,
    load_priced_listings,
    property_groups,
    tidy,
    load_clean_listings,
)
from tallyfit.session import run_concurrently, collect_scalar, create_small_df
from tallyfit.sources.exchange import (
    export_train_test,
    read_portable_model,
    write_portable_model,
)
from tallyfit.sources.outputs import OpenRun, Run, get_latest_run, publish
from tallyfit.sources.tables import LISTING_FEED
from tallyfit.storage import store

# Features excluded from the production model.
_EXCLUDED_FEATURES = (
    "host_response_rate",
    "group_house",
    "real_bed",
    "policy_strict",
    "city_chicago",
    "city_chicago_x_neighbourhood_median_price",
    "private_room_x_accommodates",
    "group_house_x_accommodates",
    "strict_guests",
)
MODEL_FEATURES = [name for name in FEATURES if name not in _EXCLUDED_FEATURES]
PORTABLE_FEATURES = [
    name for name in FEATURES if name != "city_chicago_x_neighbourhood_median_price"
]

# Bin edges and labels for grouping the accuracy report by actual price.
PRICE_EDGES = (0, 100, 200, 300, 500, 1000, 5000)
PRICE_RANGE_LABELS = (
    "$0-100",
    "$100-200",
    "$200-300",
    "$300-500",
    "$500-1000",
    "$1000+",
)
NUM_REPORTED_FEATURES = 15
RESIDUAL_BINS = 100


@dataclass(frozen=True)
class PriceModel:
    """The property group lookup, preprocessor and regression needed to score raw listings."""

    groups: Lookup
    preparation: PricePreprocessor
    regression: LinearModel

    @classmethod
    def fit(cls, listings: DataFrame, group_lookup: Lookup) -> PriceModel:
        """Fit the preprocessor and the regression on all the given cleaned listings."""
        preprocessor = PricePreprocessor.fit(listings)
        train_moments = moments(
            preprocessor.apply(listings), [*MODEL_FEATURES, "price"]
        )
        return cls(
            group_lookup, preprocessor, fit_ols(train_moments, MODEL_FEATURES, "price")
        )

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add the features and ``predicted_price`` to raw listings, scoring rows independently.

        Missing input columns are treated as null in every row.
        """
        missing_columns = {
            name: LISTING_FEED.columns[name]
            for name in RAW_INPUT_COLUMNS
            if name not in raw_df.columns
        }
        aligned_df = (
            align_schema(raw_df, dict(raw_df.dtypes) | missing_columns)
            if missing_columns
            else raw_df
        )
        features_df = self.preparation.apply(tidy(aligned_df, self.groups))
        return features_df.withColumn("predicted_price", self.regression.prediction())

    def save(self, run: OpenRun) -> None:
        """Write all model artifacts to ``run``."""
        run.write_json("regression", self.regression.to_dict())
        run_concurrently(
            run.spark,
            lambda: run.write_lookup("property_groups", self.groups),
            lambda: self.preparation.save(run),
        )

    @classmethod
    def load(cls, run: Run) -> PriceModel:
        """Load a model written by :meth:`save`."""
        regression = LinearModel.from_dict(run.read_json("regression"))
        return cls(
            run.read_lookup("property_groups"), PricePreprocessor.load(run), regression
        )


def load_or_train_price_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> PriceModel:
    """Load the model from ``model_dir``, or train and save a new one if no directory is given."""
    if model_dir:
        return PriceModel.load(get_latest_run(spark, model_dir))
    with publish(spark) as run:
        PriceModel.fit(
            load_clean_listings(spark, data_dir), property_groups(spark, data_dir)
        ).save(run)
    return PriceModel.load(run)


def _build_validation_report(features_df: DataFrame, split: Split) -> DataFrame:
    folds, holdout_moments = compute_fold_moments(
        features_df, [*MODEL_FEATURES, "price"], split
    )
    return validation_table(
        features_df.sparkSession, folds, holdout_moments, MODEL_FEATURES, "price"
    )


@job
def price_model_train(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Validate the price model, refit it on all listings, save it and return its coefficients."""
    listings = load_clean_listings(spark, data_dir)
    group_lookup = property_groups(spark, data_dir)

    def evaluate(run: OpenRun) -> None:
        features_df, split = build_train_test_features(listings)
        export_train_test(run, features_df, split, MODEL_FEATURES, "price")
        run.report("validation", _build_validation_report(features_df, split))

    with publish(spark, model_dir) as run:
        run_concurrently(
            spark,
            lambda: evaluate(run),
            lambda: PriceModel.fit(listings, group_lookup).save(run),
        )
    return PriceModel.load(run).regression.terms(spark)


@job
def price_model_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price model with five-fold cross-validation and on a holdout set."""
    return _build_validation_report(
        *build_train_test_features(load_clean_listings(spark, data_dir))
    )


@job
def price_batch_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every feed message with the saved model, then write and return the predictions."""
    model, feed_df = run_concurrently(
        spark,
        lambda: load_or_train_price_model(spark, data_dir, model_dir),
        lambda: store(
            LISTING_FEED.read_once(spark, data_dir, ["listing_id", *RAW_INPUT_COLUMNS])
        ),
    )
    scored_df = model.score(feed_df)
    with publish(spark, output_dir) as run:
        run.export("features", scored_df, ["feed_id", *model.regression.coefficients])
        predictions = scored_df.select("feed_id", "listing_id", "predicted_price")
        return run.write_csv("predictions", predictions)


def _join_predictions_with_actuals(
    spark: SparkSession, data_dir: str, predictions_dir: str | None
) -> DataFrame:
    """Join saved predictions to actual prices on ``feed_id``, keeping only finite prices."""
    if predictions_dir:
        schema = "feed_id bigint, listing_id bigint, predicted_price double"
        predictions = get_latest_run(spark, predictions_dir).read_csv(
            "predictions", schema
        )
    else:
        predictions = price_batch_score(spark, data_dir)
    joined_df = join_one_to_one(
        LISTING_FEED.read_once(spark, data_dir, ["price"]),
        predictions.select("feed_id", "predicted_price").dropna(),
        "feed_id",
    )
    return joined_df.filter(all_finite("price"))


@job
def price_accuracy_report(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare saved predictions with actual prices, overall and per price range.

    ``predictions_dir`` is the output of :func:`price_batch_score`. If omitted, that job runs first.
    """
    joined_df = _join_predictions_with_actuals(spark, data_dir, predictions_dir)
    range_labels = array_compact(
        array(bin_label("price", PRICE_EDGES, PRICE_RANGE_LABELS), lit("all"))
    )
    binned_df = joined_df.withColumn("price_range", explode(range_labels))
    absolute_metrics = regression_metrics(
        binned_df, "price", "predicted_price", ["price_range"]
    )
    relative_metrics = percent_errors(
        binned_df, "price", "predicted_price", (20, 30), ["price_range"]
    )
    with publish(spark, output_dir) as run:
        return run.write_csv(
            "accuracy", absolute_metrics.join(relative_metrics, "price_range", "left")
        )


@job
def price_prediction_line(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Regress predicted on actual price; a slope below 1 indicates shrinkage towards the mean.

    Also returns the mean residual (actual minus predicted) and writes a residual histogram.
    ``predictions_dir`` is the output of :func:`price_batch_score`. If omitted, that job runs first.
    """
    joined_df = _join_predictions_with_actuals(spark, data_dir, predictions_dir)
    residuals = joined_df.selectExpr("price - predicted_price AS residual")
    with publish(spark, output_dir) as run:
        run.write_table(
            "residual_histogram", histograms(residuals, ["residual"], RESIDUAL_BINS)
        )
    mean_residual = (
        lit(collect_scalar(residuals, "avg(residual)"))
        .cast("double")
        .alias("mean_residual")
    )
    return fit_lines_by_group(joined_df, "price", "predicted_price").select(
        "n", "slope", "intercept", mean_residual
    )


@job
def price_feature_impact(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the saved model's top features by absolute coefficient, with price correlations."""
    listings = load_priced_listings(spark, data_dir, RAW_INPUT_COLUMNS)
    if not model_dir:
        # Training starts from the same plan, so persisting it lets Spark deduplicate only once.
        listings.persist(StorageLevel.DISK_ONLY)
    try:
        model = load_or_train_price_model(spark, data_dir, model_dir)
        coefficients = model.regression.coefficients
        ranked_features = ranked(
            {name: abs(coef) for name, coef in coefficients.items()}
        )
        top_features = ranked_features[:NUM_REPORTED_FEATURES]
        correlations = moments(
            model.score(listings), [*top_features, "price"]
        ).correlations("price")
    finally:
        if not model_dir:
            listings.unpersist()
    summary_df = create_small_df(
        spark,
        [
            (name, rank, coefficients[name], np.nan_to_num(correlations[name]))
            for rank, name in enumerate(top_features, 1)
        ],
        "feature string, place int, coefficient double, correlation double",
    )
    with publish(spark, output_dir) as run:
        run.export("feature_impact", summary_df.coalesce(1))
        run.report(
            "strongest_positive",
            [name for name in ranked_features if coefficients[name] > 0][:10],
        )
        run.report(
            "strongest_negative",
            [name for name in ranked_features if coefficients[name] < 0][:10],
        )
    return summary_df


@job
def price_json_model_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a price model as plain JSON files, then reload it and score the feed."""
    listings = load_clean_listings(spark, data_dir)
    preprocessor = PricePreprocessor.fit(listings)
    train_moments = moments(preprocessor.apply(listings), [*PORTABLE_FEATURES, "price"])
    fitted_model = fit_ols(
        train_moments, PORTABLE_FEATURES, "price", Scaler.standard(train_moments)
    )
    feed_df = LISTING_FEED.read_once(spark, data_dir, RAW_INPUT_COLUMNS)
    with publish(spark, output_dir) as run:
        write_portable_model(run, fitted_model)
        model = read_portable_model(run)
        predictions = preprocessor.apply(
            tidy(feed_df, property_groups(spark, data_dir))
        ).select(
            "feed_id",
            expr(model.score_sql(FEATURES)).alias("standard_score"),
            model.prediction(FEATURES).alias("predicted_price"),
        )
        return run.write_csv("predictions", predictions)
