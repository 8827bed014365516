"""Streaming price predictions and error metrics for the listing feed.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. No watermark is set,
because late messages must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, row_number

from tallyfit.functions.columns import all_finite
from tallyfit.functions.parsing import to_utc_date
from tallyfit.plans import job
from tallyfit.plans.price.model import load_or_train_price_model
from tallyfit.plans.price.preparation import RAW_INPUT_COLUMNS
from tallyfit.sources.outputs import new_scratch_location
from tallyfit.sources.tables import LISTING_FEED
from tallyfit.streaming.arrivals import deduplicate_stream
from tallyfit.streaming.sink import StreamTable, run_stream

_ERROR_SUM_COLUMNS = ("n", "error", "absolute_error", "squared_error")


def _get_latest_per_listing(predictions: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("listing_id").orderBy(
        desc_nulls_last("updated_at"), desc("feed_id")
    )
    ranked = predictions.withColumn("age_rank", row_number().over(recency_window))
    return ranked.filter("age_rank = 1").drop("age_rank")


def _merge_error_sums(sums: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in _ERROR_SUM_COLUMNS)
    return sums.groupBy("update_day", "city").agg(*agg_exprs)


def get_prediction_table(spark: SparkSession, output_dir: str) -> StreamTable:
    """Return the output table of :func:`price_stream_score`, readable while the job runs."""
    schema = "listing_id bigint, feed_id bigint, updated_at timestamp, predicted_price double"
    return StreamTable(
        spark, f"{output_dir}/predictions", schema, _get_latest_per_listing
    )


def get_error_table(spark: SparkSession, output_dir: str) -> StreamTable:
    """Return the table of error sums maintained by :func:`price_stream_daily_error`."""
    schema = (
        "update_day date, city string, n bigint, error double, absolute_error double,"
        " squared_error double"
    )
    return StreamTable(spark, f"{output_dir}/daily_error", schema, _merge_error_sums)


@job
def price_stream_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the predicted price for the latest message of each listing.

    The upsert is idempotent and independent of arrival order, so the stream can be stateless.
    """
    model = load_or_train_price_model(spark, data_dir, model_dir)
    output_dir = output_dir or new_scratch_location(spark)
    table = get_prediction_table(spark, output_dir)

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.score(batch_df)
        table.add(
            scored.select("listing_id", "feed_id", "updated_at", "predicted_price"),
            batch_id,
        )

    feed = LISTING_FEED.stream(spark, data_dir, files_per_batch)
    messages = feed.select("feed_id", "listing_id", "updated_at", *RAW_INPUT_COLUMNS)
    run_stream(messages, output_dir, upsert_predictions, interval)
    return table.read()


@job
def price_stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the price model's error per day and city over deduplicated messages."""
    model = load_or_train_price_model(spark, data_dir, model_dir)
    output_dir = output_dir or new_scratch_location(spark)
    table = get_error_table(spark, output_dir)

    def accumulate_errors(batch_df: DataFrame, batch_id: int) -> None:
        errors = model.score(batch_df).selectExpr(
            "update_day", "city", "1L AS n", "price - predicted_price AS error"
        )
        error_columns = {
            "absolute_error": F.abs("error"),
            "squared_error": F.pow("error", 2),
        }
        table.add(errors.withColumns(error_columns), batch_id)

    messages = (
        LISTING_FEED.stream(spark, data_dir, files_per_batch)
        .filter(all_finite("price"))
        .dropna(subset=["updated_at", "city"])
        .select(
            "feed_id",
            "price",
            to_utc_date("updated_at").alias("update_day"),
            *RAW_INPUT_COLUMNS,
        )
    )
    run_stream(
        deduplicate_stream(messages, "feed_id"), output_dir, accumulate_errors, interval
    )
    return table.read().selectExpr(
        "update_day",
        "city",
        "n",
        "error / n AS mean_error",
        "absolute_error / n AS mae",
        "sqrt(squared_error / n) AS rmse",
    )
