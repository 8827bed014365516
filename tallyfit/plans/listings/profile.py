"""Exploratory profiling of the listings: column statistics and their relationship to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, count, expr

from tallyfit.functions.columns import cells, finite
from tallyfit.functions.numeric import row_mean
from tallyfit.operators.binning import histograms
from tallyfit.operators.metrics import clustering_agreement
from tallyfit.operators.outliers import flag_percentile_outliers
from tallyfit.operators.profile import (
    box_stats,
    column_profile,
    describe_numeric,
    group_stats,
    ranked_levels,
)
from tallyfit.operators.quantiles import approximate_quantiles
from tallyfit.operators.ranking import with_dense_rank, with_row_numbers
from tallyfit.operators.trends import fit_trend_lines
from tallyfit.plans import job
from tallyfit.session import checkpoint_df
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import AMENITIES, LISTINGS

NUMERIC_COLUMNS = (
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "number_of_reviews",
    "review_scores_rating",
)
CATEGORICAL_COLUMNS = (
    "property_type",
    "room_type",
    "bed_type",
    "cancellation_policy",
    "city",
    "neighbourhood",
    "zipcode",
)
HISTOGRAM_BINS = 50
REPORTED_PERCENTILES = (1, 25, 50, 75, 99)
# Prices outside these quantiles are treated as outliers.
PRICE_QUANTILE_BOUNDS = (0.00025, 0.99925)
SCORED_COLUMNS = {
    "price": "price",
    "rating": "review_scores_rating",
    "reviews": "number_of_reviews",
}
MEAN_TIE_TOLERANCE = 1e-9


@job
def listing_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column of the raw listings, including duplicates."""
    columns = ["price", *NUMERIC_COLUMNS, *AMENITIES]
    return describe_numeric(LISTINGS.read(spark, data_dir, columns), columns)


@job
def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the raw listings by missing values and profile the string columns."""
    return column_profile(LISTINGS.read(spark, data_dir))


@job
def listing_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels of each categorical column with their frequency, mean price and ranks."""
    listings = LISTINGS.read_once(spark, data_dir, [*CATEGORICAL_COLUMNS, "price"])
    return ranked_levels(listings, CATEGORICAL_COLUMNS, "price")


@job
def listing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price and the main numeric columns, as counts and densities."""
    columns = ["price", *NUMERIC_COLUMNS]
    return histograms(
        checkpoint_df(LISTINGS.read_once(spark, data_dir, columns)),
        columns,
        HISTOGRAM_BINS,
    )


@job
def neighbourhood_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices per neighbourhood and room type, including the exact median."""
    group_keys = ["neighbourhood", "room_type"]
    listings = LISTINGS.read_once(spark, data_dir, [*group_keys, "price"])
    return group_stats(listings, "price", group_keys).selectExpr(
        *group_keys,
        "n_rows AS n_listings",
        "n AS n_priced",
        "min_value AS min_price",
        "max_value AS max_price",
        "mean_value AS mean_price",
        "q2 AS median_price",
        "std_sample AS std_price",
    )


@job
def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price for each city."""
    listings = LISTINGS.read_once(spark, data_dir, ["city", "price"]).dropna(
        subset="city"
    )
    return box_stats(listings, "price", ["city"])


@job
def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each neighbourhood without sorting the prices."""
    listings = LISTINGS.read_once(spark, data_dir, ["neighbourhood", "price"]).dropna()
    quantiles_df = approximate_quantiles(
        listings, "price", REPORTED_PERCENTILES, ["neighbourhood"]
    )
    return quantiles_df.withColumnRenamed("price", "price_at")


@job
def price_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw numeric columns by correlation with price and fit a trend line for each."""
    columns = [*NUMERIC_COLUMNS, *AMENITIES]
    return fit_trend_lines(
        LISTINGS.read_once(spark, data_dir, ["price", *columns]), columns, "price"
    )


@job
def price_percentile_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag and clip prices outside the percentile bounds; write outliers and inliers separately."""
    prices = checkpoint_df(LISTINGS.read_once(spark, data_dir, ["price"]))
    flagged_df = flag_percentile_outliers(prices, "price", *PRICE_QUANTILE_BOUNDS)
    with publish(spark, output_dir) as run:
        run.export(
            "outliers", flagged_df.filter("verdict IN ('low', 'high')").orderBy("price")
        )
        run.write_table(
            "inside", flagged_df.filter("verdict = 'inside'").select(prices.columns)
        )
    return flagged_df


@job
def area_grouping_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clustering agreement between the listings' neighbourhoods and zip codes."""
    listings = LISTINGS.read_once(spark, data_dir, ["neighbourhood", "zipcode"])
    return clustering_agreement(
        listings, "neighbourhood", "zipcode"
    ).withColumnsRenamed({"n_a": "n_neighbourhoods", "n_b": "n_zipcodes"})


@job
def neighbourhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all neighbourhoods by mean price, rating and reviews, and order them by mean rank.

    If a neighbourhood has no values for a metric, that rank is null and is excluded from its mean.
    """
    listings = LISTINGS.read_once(
        spark, data_dir, ["neighbourhood", *SCORED_COLUMNS.values()]
    )
    mean_exprs = (
        avg(finite(column)).alias(f"mean_{name}")
        for name, column in SCORED_COLUMNS.items()
    )
    grouped = listings.dropna(subset="neighbourhood").groupBy("neighbourhood")
    summary_df = checkpoint_df(grouped.agg(count("*").alias("n_listings"), *mean_exprs))
    unpivoted_df = cells(summary_df, summary_df.columns[2:], keep=summary_df.columns)
    ranked_df = with_dense_rank(
        unpivoted_df,
        "value",
        "neighbourhood",
        ["column_no"],
        absolute=MEAN_TIE_TOLERANCE,
    )
    rank_columns = [f"{name}_rank" for name in SCORED_COLUMNS]
    pivoted_df = ranked_df.groupBy(summary_df.columns).agg(
        *(
            expr(f"max(IF(column_no = {i}, rank, NULL)) {name}")
            for i, name in enumerate(rank_columns)
        )
    )
    scorecard_df = pivoted_df.withColumn("mean_rank", row_mean(*rank_columns))
    return with_row_numbers(
        scorecard_df, [asc_nulls_last("mean_rank"), "neighbourhood"]
    )
