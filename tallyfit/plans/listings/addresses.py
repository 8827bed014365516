"""Ingest the listings export that contains multiline address fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import checkpoint_df
from tallyfit.sources.delimited import read_delimited
from tallyfit.sources.outputs import publish

ENCODING = "ISO-8859-1"
COLUMN_TYPES = {
    "listing_id": "bigint",
    "price": "double",
    "accommodates": "bigint",
    "property_type": "string",
    "address": "string",
}


def ingest_address_file(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV file of any size into a typed table that includes each record's source position.

    Only empty fields are treated as null; all other text is preserved verbatim. The positions of
    malformed records are exported alongside the table, each with its rejection reason.
    """
    options = {
        "encoding": ENCODING,
        "multiline": True,
        "positions": True,
        "missing": [""],
    }
    records = checkpoint_df(read_delimited(spark, path, COLUMN_TYPES, **options))
    position_columns, (key_column, *value_columns) = (
        "record_no",
        "line_no",
    ), COLUMN_TYPES
    with publish(spark, output_dir) as run:
        run.export(
            "refused",
            records.filter("status != 'ok'").select(*position_columns, "status"),
        )
        valid_df = records.filter("status = 'ok'").select(
            key_column, *position_columns, *value_columns
        )
        return run.write_table("listings", valid_df)
