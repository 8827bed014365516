"""Filter, sort and combine listing tables for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.operators.ranking import with_row_numbers
from tallyfit.operators.relational import (
    union_tables,
    drop_column_range,
    drop_incomplete,
    head,
    select_by_type,
    set_membership,
    sort_keys,
    tail,
)
from tallyfit.plans import job
from tallyfit.session import checkpoint_df
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import LISTING_FEED, LISTINGS

UNUSED_AMENITY_RANGES = (
    ("check_in_24h", "ev_charger"),
    ("elevator_in_building", "stove"),
    ("tv", "wifi"),
)
EXPORT_ORDER = {"accommodates": False, "price": True, "listing_id": True}


@job
def listing_complete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listings as a deduplicated, numeric-only CSV without incomplete rows."""
    numeric_df = select_by_type(LISTINGS.read(spark, data_dir), "number")
    for first_column, last_column in UNUSED_AMENITY_RANGES:
        numeric_df = drop_column_range(numeric_df, first_column, last_column)
    complete_df = checkpoint_df(
        drop_incomplete(numeric_df)
        .distinct()
        .withColumnsRenamed(
            {"accommodates": "guests", "review_scores_rating": "rating"}
        )
    )
    with publish(spark, output_dir) as run:
        run.export("complete_rows", complete_df)
    return complete_df


@job
def listing_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all listings as CSV with row numbers, largest then cheapest first, and read them back."""
    columns = ["accommodates", "price", "property_type", "neighbourhood"]
    listings = LISTINGS.read_once(spark, data_dir, columns)
    numbered_df = with_row_numbers(
        listings.withColumn("price", expr("nanvl(price, NULL)")),
        sort_keys(EXPORT_ORDER),
    ).select("listing_id", "place", *columns)
    with publish(spark, output_dir) as run:
        run.export("listings", numbered_df)
        run.report("first_rows", head(numbered_df, {"place": True}, 2))
        run.report("last_rows", tail(numbered_df, {"place": True}, 2))
    return run.read_csv("listings", numbered_df.schema)


@job
def listing_append_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the listings and the feed by column name, write the result, and return its main columns."""
    tables = {
        table.name: table.read(spark, data_dir) for table in (LISTINGS, LISTING_FEED)
    }
    with publish(spark, output_dir) as run:
        appended_df = run.write_table("appended", union_tables(tables, "source_table"))
    return appended_df.select(
        "source_table",
        "listing_id",
        "feed_id",
        "updated_at",
        "price",
        "city",
        "neighbourhood",
        "ev_charger",
        "elevator",
    )


@job
def neighbourhood_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each (city, neighbourhood) pair occurs in the listings, the feed or both."""
    location_columns = ["city", "neighbourhood"]
    return set_membership(
        {
            "in_listings": LISTINGS.read(spark, data_dir, location_columns).dropna(),
            "in_feed": LISTING_FEED.read(spark, data_dir, location_columns).dropna(),
        }
    )
