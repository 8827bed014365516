"""Cleaning, price modelling and text extraction jobs for scraped car adverts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.columns import normalize_features
from tallyfit.functions.numeric import collapse_tail
from tallyfit.functions.parsing import parse_amount, parse_count
from tallyfit.functions.text import (
    join_text,
    match_offsets,
    replace_text,
    split_text,
    text_after,
)
from tallyfit.operators.encoding import OneHotEncoding, encode_by_first_seen
from tallyfit.operators.imputation import Imputer, column_means
from tallyfit.operators.linear import LinearModel, compute_errors, fit_ols
from tallyfit.operators.selection import train_test_moments
from tallyfit.operators.splits import holdout
from tallyfit.plans import job
from tallyfit.session import run_concurrently, checkpoint_df
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import CAR_ADVERTS

# Model years up to and including this one share a bin, as they are too rare to model separately.
OLDEST_BIN_MAX_YEAR = 2013
OLDEST_BIN_LABEL = "2013_before"
CODE_COLUMNS = {"transmission": "transmission_code", "fuel_type": "fuel_code"}
YEAR_FEATURES = OneHotEncoding(
    {"year_level": [OLDEST_BIN_LABEL, *map(str, range(2014, 2021))]}
).features()
FEATURES = (
    normalize_features(["engine_size", "model_year", *CODE_COLUMNS.values()])
    | YEAR_FEATURES
)
MODEL_FEATURE_SETS = {
    "basic": ["engine_size", "model_year"],
    "coded": ["engine_size", "model_year", *CODE_COLUMNS.values()],
    "binned": ["engine_size", *CODE_COLUMNS.values(), *YEAR_FEATURES],
}
# The published price formula, in pounds.
PRICE_FORMULA = LinearModel(
    {
        "transmission_code": -1161.9829,
        "fuel_code": -1662.8866,
        "year_level_2013_before": -10370.0,
        "year_level_2014": -3834.0026,
        "year_level_2015": -2768.249,
        "year_level_2017": 3200.5298,
        "year_level_2018": 5645.5256,
        "year_level_2019": 10810.0,
        "year_level_2020": 18510.0,
    },
    intercept=21710.0,
)


@job
def car_advert_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price and mileage, impute missing values, label-encode categories and bin old years."""
    numeric_columns = ["price", "mileage", "model_year", "engine_size"]
    raw_df = CAR_ADVERTS.read_once(spark, data_dir, [*numeric_columns, *CODE_COLUMNS])
    parsed_columns = {"price": parse_amount("price"), "mileage": parse_count("mileage")}
    adverts_df = checkpoint_df(raw_df.withColumns(parsed_columns))
    encoded_df, means = run_concurrently(
        spark,
        lambda: encode_by_first_seen(adverts_df, "advert_id", CODE_COLUMNS),
        lambda: column_means(adverts_df, ["model_year"]),
    )
    _, truncated_mean_year = math.modf(means.get("model_year", 0.0))
    imputed_df = Imputer({"model_year": truncated_mean_year, "engine_size": 0.0}).apply(
        encoded_df
    )
    year_level = collapse_tail(
        "model_year", OLDEST_BIN_MAX_YEAR, OLDEST_BIN_LABEL
    ).alias("year_level")
    return imputed_df.select(
        "advert_id", *numeric_columns, *CODE_COLUMNS.values(), year_level
    )


@job
def car_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three OLS price models on the same train/test split and report their test RMSE."""
    adverts_df = car_advert_clean(spark, data_dir).dropna(subset="price")
    split = holdout(adverts_df, "advert_id", test_share=0.2)
    train_moments, test_moments = train_test_moments(
        adverts_df, FEATURES | normalize_features(["price"]), split
    )
    models = {
        name: fit_ols(train_moments, features, "price")
        for name, features in MODEL_FEATURE_SETS.items()
    }
    with publish(spark, output_dir) as run:
        for name, model in models.items():
            run.report(
                name,
                {
                    "test_rmse": compute_errors(model, test_moments).rmse,
                    **model.raw_terms(),
                },
            )
    prediction_columns = (
        model.prediction(FEATURES).alias(f"predicted_{name}")
        for name, model in models.items()
    )
    return adverts_df.select("advert_id", "price", split.side, *prediction_columns)


@job
def car_formula_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score adverts with the published formula and compute residuals against the asking price."""
    predicted_price = PRICE_FORMULA.prediction(FEATURES).alias("predicted_price")
    scored_df = car_advert_clean(spark, data_dir).select(
        "advert_id", "price", predicted_price
    )
    return scored_df.selectExpr("*", "price - predicted_price AS residual")


@job
def advert_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model variant and apply search, replace, split and join to the description."""
    words = split_text("description", " ")
    return CAR_ADVERTS.read_once(spark, data_dir, ["car_model", "description"]).select(
        "advert_id",
        text_after("car_model", " ").alias("model_variant"),
        match_offsets("description", "sea").alias("sea_offsets"),
        match_offsets("description", "!!").alias("bang_offsets"),
        replace_text("description", "used", "pre-owned").alias("replaced_text"),
        words.alias("word_list"),
        join_text(words, ",").alias("joined_text"),
    )
