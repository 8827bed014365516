"""Input table definitions, with their schemas and validating readers.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.columns import quoted


def to_ddl_schema(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A named Parquet table with declared column types."""

    name: str
    columns: dict[str, str]

    def names_of(self, *dtypes: str) -> list[str]:
        """Return the names of the columns with the given types, in schema order."""
        return [name for name, dtype in self.columns.items() if dtype in dtypes]

    def read(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given columns, or all columns by default.

        Raises ``ValueError`` if a column is missing, since Spark would silently read it as nulls.
        """
        path = self._path(data_dir)
        selected = {name: self.columns[name] for name in columns or self.columns}
        missing = sorted(set(selected) - set(spark.read.parquet(path).columns))
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        return (
            spark.read.schema(to_ddl_schema(selected))
            .parquet(path)
            .selectExpr(*map(quoted, selected))
        )

    def read_once(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str]
    ) -> DataFrame:
        """Read the ID (the first column) and the given columns, removing duplicate rows.

        Rows that share an ID are exact duplicates, so a hash aggregation removes them, mostly
        before the shuffle.
        """
        return self.read(
            spark, data_dir, [next(iter(self.columns)), *columns]
        ).distinct()

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = spark.readStream.schema(to_ddl_schema(self.columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file if its path is a glob pattern.
        escaped_path = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", self._path(data_dir))
        return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")

    def _path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"


AMENITIES = (
    "check_in_24h",
    "air_conditioning",
    "ev_charger",
    "elevator",
    "elevator_in_building",
    "kitchen",
    "stove",
    "tv",
    "wifi",
)
LISTINGS = Table(
    "listings",
    {
        "listing_id": "bigint",
        "price": "double",
        "property_type": "string",
        "room_type": "string",
        "accommodates": "bigint",
        "bathrooms": "double",
        "bed_type": "string",
        "cancellation_policy": "string",
        "cleaning_fee": "boolean",
        "city": "string",
        "first_review": "string",
        "host_has_profile_pic": "string",
        "host_identity_verified": "string",
        "host_response_rate": "string",
        "host_since": "string",
        "instant_bookable": "string",
        "last_review": "string",
        "neighbourhood": "string",
        "number_of_reviews": "bigint",
        "review_scores_rating": "double",
        "zipcode": "string",
        "bedrooms": "double",
        "beds": "double",
        **dict.fromkeys(AMENITIES, "int"),
    },
)
LISTING_FEED = Table(
    "listing_feed",
    {
        "feed_id": "bigint",
        "updated_at": "timestamp",
        "received_at": "timestamp",
        **{
            name: dtype
            for name, dtype in LISTINGS.columns.items()
            if name != "ev_charger"
        },
    },
)
PROPERTY_GROUPS = Table(
    "property_groups", {"property_type": "string", "property_group": "string"}
)

APPLICANT_NUMERIC_COLUMNS = (
    "duration",
    "credit_amount",
    "installment_commitment",
    "existing_credits",
    "age",
)
APPLICANT_CATEGORICAL_COLUMNS = (
    "checking_status",
    "credit_history",
    "purpose",
    "savings_status",
    "personal_status",
    "other_parties",
    "property_magnitude",
    "other_payment_plans",
    "housing",
    "job",
    "own_telephone",
    "foreign_worker",
)
APPLICANT_COLUMNS = {
    **dict.fromkeys(APPLICANT_NUMERIC_COLUMNS, "double"),
    "employment": "string",
    **dict.fromkeys(APPLICANT_CATEGORICAL_COLUMNS, "string"),
}
CREDIT_APPLICATIONS = Table(
    "credit_applications",
    {"application_id": "bigint", **APPLICANT_COLUMNS, "risk_class": "int"},
)
REQUEST_FILES = Table(
    "request_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "body": "string",
    },
)

CAR_ADVERTS = Table(
    "car_adverts",
    {
        "advert_id": "bigint",
        "car_model": "string",
        "model_year": "double",
        "price": "string",
        "transmission": "string",
        "mileage": "string",
        "fuel_type": "string",
        "engine_size": "double",
        "description": "string",
    },
)

_LINE_POSITION_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "int"}
CAMPAIGN_LINES = Table(
    "campaign_lines", {**_LINE_POSITION_COLUMNS, "raw_line": "binary"}
)
BIRTH_LINES = Table("birth_lines", {**_LINE_POSITION_COLUMNS, "raw_line": "string"})

WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
WINE_SAMPLES = Table(
    "wine_samples",
    {
        "sample_id": "bigint",
        **dict.fromkeys(WINE_FEATURES, "double"),
        "quality": "int",
        "cultivar": "string",
    },
)
MILK_SPECTRA = Table(
    "milk_spectra",
    {
        "reading_id": "bigint",
        "read_on": "date",
        "milk_class": "int",
        "absorbance": "array<double>",
    },
)

TRIAL_VISITS = Table(
    "trial_visits",
    {
        "visit_id": "bigint",
        "trial_id": "bigint",
        "arm": "string",
        "channel": "string",
        "visited_at": "timestamp",
        "received_at": "timestamp",
        "spend": "double",
        "converted": "boolean",
    },
)
UNIT_LEDGER = Table(
    "unit_ledger",
    {
        "unit_id": "bigint",
        "ledger_month": "date",
        "revenue": "double",
        "fixed_cost": "double",
        "variable_cost": "double",
    },
)
LINEITEM = Table(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_returnflag": "string",
    },
)
