"""Price regression model with a fixed effect for each neighbourhood."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tallyfit.operators.imputation import Imputer
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.ranking import with_dense_rank
from tallyfit.operators.scores import RELATIVE_TOLERANCE
from tallyfit.operators.screening import (
    DROP_FRACTION,
    eliminate_in_blocks,
    f_score_table,
    held_out_errors,
    elimination_ranking_table,
)
from tallyfit.operators.sparse import SparseEncoding, SparseModel, sparse_design
from tallyfit.operators.sparse_fits import fit_least_squares, fit_least_squares_model
from tallyfit.plans import job
from tallyfit.plans.price.preparation import (
    REVIEW_COLUMNS,
    SIZE_COLUMNS,
    load_priced_listings,
    split_listings,
)
from tallyfit.session import checkpoint_df, create_small_df
from tallyfit.sources.outputs import (
    OpenRun,
    Run,
    get_latest_run,
    publish,
    new_scratch_location,
)
from tallyfit.sources.tables import LISTING_FEED
from tallyfit.storage import store

NUMERIC_COLUMNS = (*SIZE_COLUMNS, *REVIEW_COLUMNS)
CATEGORICAL_COLUMNS = ("neighbourhood", "city", "room_type", "property_type")
IMPUTATION_STRATEGIES = dict.fromkeys(NUMERIC_COLUMNS, "median") | dict.fromkeys(
    CATEGORICAL_COLUMNS, "mode"
)
NUM_SELECTED_FEATURES = 30


@dataclass(frozen=True)
class LocationModel:
    """The imputer and regression model used to predict the price of a raw listing."""

    fills: Imputer
    regression: SparseModel

    @classmethod
    def fit(cls, listings: DataFrame) -> LocationModel:
        """Fit on priced listings, one-hot encoding each categorical column without its first level."""
        imputer = Imputer.fit(listings, IMPUTATION_STRATEGIES, fallback=0.0)
        encoding = SparseEncoding.fit(listings, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
        return cls(
            imputer, fit_least_squares_model(imputer.apply(listings), encoding, "price")
        )

    def score(self, listings: DataFrame) -> DataFrame:
        """Impute missing values and add ``predicted_price``. Unseen levels encode as all zeros."""
        return self.regression.score(self.fills.apply(listings), "predicted_price")

    def save(self, run: OpenRun) -> None:
        """Save the imputation values and the regression model to a run."""
        run.write_json("fill_values", self.fills.values)
        self.regression.save(run)

    @classmethod
    def load(cls, run: Run) -> LocationModel:
        """Load a model written by :meth:`save`."""
        return cls(Imputer(run.read_json("fill_values")), SparseModel.load(run))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(
        load_priced_listings(spark, data_dir, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    )


@job
def price_location_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a price model with neighbourhood effects, and score the training and test sets."""
    listings = _load_listings(spark, data_dir)
    split = split_listings(listings)
    model = LocationModel.fit(split.train(listings))
    with publish(spark, model_dir) as run:
        model.save(run)
        metrics_df = regression_metrics(
            model.score(split.test(listings)), "price", "predicted_price"
        )
        run.report("test_error", metrics_df.select("n", "rmse", "r2"))
    n_features = lit(model.regression.terms.count() - 1).alias("n_features")
    scored_df = model.score(listings)
    return scored_df.select(
        "listing_id", split.side, "price", "predicted_price", n_features
    )


@job
def price_location_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a price for each feed message using the saved neighbourhood model."""
    if not model_dir:
        price_location_model(spark, data_dir, model_dir := new_scratch_location(spark))
    feed = LISTING_FEED.read_once(
        spark, data_dir, ["listing_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )
    scored_df = LocationModel.load(get_latest_run(spark, model_dir)).score(feed)
    return scored_df.select("feed_id", "listing_id", "predicted_price")


@job
def price_location_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each numeric column and categorical level by its univariate F-score against price.

    The imputer is fitted on all priced listings. Levels are scored as DataFrame rows, so there is no
    limit on cardinality. Tied scores share the same ``f_rank``.
    """
    listings = _load_listings(spark, data_dir)
    imputed_df = Imputer.fit(listings, IMPUTATION_STRATEGIES, fallback=0.0).apply(
        listings
    )
    scores_df = checkpoint_df(
        f_score_table(imputed_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, "price")
    )
    named_df = scores_df.withColumn(
        "feature", concat_ws("_", "column_name", "level_name")
    )
    ranked_df = with_dense_rank(
        named_df, "f_score", "feature", relative=RELATIVE_TOLERANCE, name="f_rank"
    )
    return ranked_df.drop("feature")


@job
def price_location_elimination(
    spark: SparkSession,
    data_dir: str,
    keep: int = NUM_SELECTED_FEATURES,
    share: float = DROP_FRACTION,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank all features of the neighbourhood model by recursive elimination on the training set.

    Each refit drops the weakest fraction (``share``) of features until ``keep`` remain. The job
    reports the test error of every fit and saves the last, which ``price_location_score`` can load.
    """
    listings = _load_listings(spark, data_dir)
    split = split_listings(listings)
    imputer = Imputer.fit(split.train(listings), IMPUTATION_STRATEGIES, fallback=0.0)
    encoding = SparseEncoding.fit(
        split.train(listings), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    )
    with (
        sparse_design(imputer.apply(split.train(listings)), encoding, "price") as train,
        sparse_design(imputer.apply(split.test(listings)), encoding, "price") as test,
    ):
        steps = eliminate_in_blocks(train, fit_least_squares, keep, share)
        test_errors = held_out_errors(train, test, steps)
    final_model = SparseModel.of(
        encoding, train.raw_weights(steps[-1].weights(train.width))
    )
    rmse_by_size = [
        (len(step.slopes), rmse) for step, rmse in zip(steps, test_errors, strict=True)
    ]
    with publish(spark, model_dir) as run:
        LocationModel(imputer, final_model).save(run)
        run.report(
            "test_errors",
            create_small_df(spark, rmse_by_size, "n_features int, rmse double"),
        )
    return elimination_ranking_table(encoding, steps)
