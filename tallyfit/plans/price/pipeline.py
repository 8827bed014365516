"""The price model as a ``pyspark.ml`` pipeline, for platforms that store and serve that format."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyfit.ml.features import (
    ColumnDeriver,
    MissingValueImputer,
    TargetEncoder,
    LookupJoiner,
)
from tallyfit.ml.models import LeastSquaresRegressor
from tallyfit.operators.joins import Lookup
from tallyfit.plans import job
from tallyfit.plans.price.model import MODEL_FEATURES
from tallyfit.plans.price.preparation import (
    IMPUTATION_STRATEGIES,
    FLAG_EXPRESSIONS,
    INTERACTIONS,
    NEIGHBOURHOOD_PRICE_COLUMN,
    RAW_INPUT_COLUMNS,
    load_priced_listings,
    property_groups,
    tidy,
)
from tallyfit.sources.outputs import get_latest_run, publish, new_scratch_location
from tallyfit.sources.tables import LISTING_FEED
from tallyfit.storage import store


class ListingCleaner(LookupJoiner):
    """Transformer that parses raw listing columns and joins the property group lookup."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return tidy(dataset, self.state)


def build_price_pipeline(group_lookup: Lookup) -> Pipeline:
    """Build the pipeline that computes ``predicted_price`` from raw listings."""
    column_params = {"labelCol": "price", "predictionCol": "predicted_price"}
    return Pipeline(
        stages=[
            ListingCleaner().holding(group_lookup),
            TargetEncoder(
                inputCol="neighbourhood",
                labelCol="price",
                outputCol=NEIGHBOURHOOD_PRICE_COLUMN,
            ),
            MissingValueImputer(
                strategies=IMPUTATION_STRATEGIES
                | {NEIGHBOURHOOD_PRICE_COLUMN: "median"}
            ),
            ColumnDeriver(expressions=FLAG_EXPRESSIONS),
            ColumnDeriver(expressions=INTERACTIONS),
            LeastSquaresRegressor(inputCols=MODEL_FEATURES, **column_params),
        ]
    )


@job
def price_pipeline_train(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the pipeline on all listings, save it in Spark ML format and return its coefficients."""
    listings = store(load_priced_listings(spark, data_dir, RAW_INPUT_COLUMNS))
    model = build_price_pipeline(property_groups(spark, data_dir)).fit(listings)
    with publish(spark, model_dir) as run:
        model.save(f"{run.path}/pipeline")
    return model.stages[-1].state.terms.selectExpr("column_name AS term", "coefficient")


@job
def price_pipeline_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every feed message with the saved pipeline."""
    if not model_dir:
        price_pipeline_train(spark, data_dir, model_dir := new_scratch_location(spark))
    model = PipelineModel.load(f"{get_latest_run(spark, model_dir).path}/pipeline")
    feed_df = LISTING_FEED.read_once(
        spark, data_dir, ["listing_id", *RAW_INPUT_COLUMNS]
    )
    return model.transform(feed_df).select("feed_id", "listing_id", "predicted_price")
