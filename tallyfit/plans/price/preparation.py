"""Preprocessing that turns raw listings into the 50 numeric features of the price models.

All fitted state lives in :class:`PricePreprocessor`, so held-out rows and incoming messages are
transformed exactly like the training rows, without data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.columns import all_finite
from tallyfit.functions.numeric import bin_label, flag, products, squares
from tallyfit.functions.parsing import parse_datetime, parse_percent, tenure_years
from tallyfit.operators.encoding import indicator_sql, fit_target_encoding
from tallyfit.operators.imputation import Imputer
from tallyfit.operators.joins import Lookup
from tallyfit.operators.moments import merged, moments_by
from tallyfit.operators.quantiles import quantiles
from tallyfit.operators.relational import derive_columns
from tallyfit.operators.selection import FoldMoments, build_cv_folds
from tallyfit.operators.splits import TEST_FOLD, Split, holdout
from tallyfit.plans import job
from tallyfit.session import run_concurrently, checkpoint_df, collect_scalar
from tallyfit.sources.outputs import OpenRun, Run, publish
from tallyfit.sources.tables import LISTINGS, PROPERTY_GROUPS
from tallyfit.storage import store

TEST_FRACTION = 0.2
NUM_FOLDS = 5

NEIGHBOURHOOD_PRICE_COLUMN = "neighbourhood_median_price"
SIZE_COLUMNS = ("accommodates", "bathrooms", "bedrooms", "beds")
REVIEW_COLUMNS = ("number_of_reviews", "review_scores_rating")
HOST_FLAGS = ("host_has_profile_pic", "host_identity_verified", "instant_bookable")
RAW_CATEGORICAL_COLUMNS = ("room_type", "bed_type", "cancellation_policy", "city")
CATEGORICAL_COLUMNS = ("property_group", *RAW_CATEGORICAL_COLUMNS)
_BOOKING_COLUMNS = ("cleaning_fee", "host_identity_verified", "host_response_rate")
RAW_INPUT_COLUMNS = (
    *SIZE_COLUMNS,
    *REVIEW_COLUMNS,
    *_BOOKING_COLUMNS,
    *RAW_CATEGORICAL_COLUMNS,
    "property_type",
    "neighbourhood",
)

# Bin edges and labels for host tenure, in years.
EXPERIENCE_EDGES = (0, 2, 5, 7, 50)
EXPERIENCE_LABELS = ("new", "mid", "experienced", "veteran")

_CITY_INDICATORS = {
    "city_chicago": "Chicago",
    "city_la": "LA",
    "city_nyc": "NYC",
    "city_sf": "SF",
}
INDICATORS = {
    "group_house": ("property_group", "House"),
    "group_other": ("property_group", "Other"),
    "private_room": ("room_type", "Private room"),
    "shared_room": ("room_type", "Shared room"),
    "real_bed": ("bed_type", "Real Bed"),
    "policy_moderate": ("cancellation_policy", "moderate"),
    "policy_strict": ("cancellation_policy", "strict"),
    "policy_super_strict_60": ("cancellation_policy", "super_strict_60"),
    **{name: ("city", city) for name, city in _CITY_INDICATORS.items()},
}
FLAG_EXPRESSIONS = {
    **{name: f"double({name})" for name in _BOOKING_COLUMNS},
    **{name: f"double({indicator_sql(*level)})" for name, level in INDICATORS.items()},
}
IMPUTATION_STRATEGIES = dict.fromkeys(
    (*SIZE_COLUMNS, *REVIEW_COLUMNS), "median"
) | dict.fromkeys(CATEGORICAL_COLUMNS, "mode")
INTERACTIONS = {
    **squares("accommodates", "bedrooms", "bathrooms", "beds"),
    **products(
        ("accommodates", "bedrooms"),
        ("accommodates", "bathrooms"),
        ("bedrooms", "bathrooms"),
        ("accommodates", "beds"),
        *((city, NEIGHBOURHOOD_PRICE_COLUMN) for city in _CITY_INDICATORS),
        *((city, "accommodates") for city in _CITY_INDICATORS),
        ("private_room", "bedrooms"),
        ("private_room", "accommodates"),
        ("shared_room", "accommodates"),
        ("group_house", "bedrooms"),
        ("group_house", "accommodates"),
        ("number_of_reviews", "review_scores_rating"),
        ("host_identity_verified", "host_response_rate"),
    ),
    "reviews_per_guest": "nvl(try_divide(number_of_reviews, accommodates + 1), 0)",
    "cleaning_per_guest": "nvl(try_divide(cleaning_fee, accommodates + 1), 0)",
    "has_reviews": "double(number_of_reviews > 0)",
    "strict_guests": "(policy_strict + policy_super_strict_60) * accommodates",
    "luxury_indicator": f"IF(bedrooms >= 3 AND bathrooms >= 2, {NEIGHBOURHOOD_PRICE_COLUMN}, 0)",
}
FEATURES = (
    *SIZE_COLUMNS,
    *REVIEW_COLUMNS,
    NEIGHBOURHOOD_PRICE_COLUMN,
    *_BOOKING_COLUMNS,
    *INDICATORS,
    *INTERACTIONS,
)


def property_groups(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the lookup table that maps property types to property groups."""
    return Lookup(PROPERTY_GROUPS.read(spark, data_dir), ["property_type"])


def tidy(listings: DataFrame, group_lookup: Lookup) -> DataFrame:
    """Parse the raw columns that are present and map property types to groups. Stateless."""
    parsers = {
        "cleaning_fee": flag,
        "host_response_rate": parse_percent,
        "host_since": parse_datetime,
        **dict.fromkeys(HOST_FLAGS, lambda name: flag(f"{name} = 't'")),
    }
    parsed_columns = {
        name: parser(name)
        for name, parser in parsers.items()
        if name in listings.columns
    }
    return group_lookup.attach(listings.withColumns(parsed_columns)).drop(
        "property_type"
    )


def load_priced_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load the deduplicated listings that have a finite price."""
    return LISTINGS.read_once(spark, data_dir, ["price", *columns]).filter(
        all_finite("price")
    )


def load_clean_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = RAW_INPUT_COLUMNS
) -> DataFrame:
    """Load priced listings, apply :func:`tidy` and materialize them so scans can prune columns."""
    return store(
        tidy(
            load_priced_listings(spark, data_dir, columns),
            property_groups(spark, data_dir),
        )
    )


def get_latest_host_timestamp(listings: DataFrame) -> int | None:
    """Return the latest ``host_since`` in Unix seconds, the reference time for host tenure."""
    return collect_scalar(listings, "max(unix_seconds(host_since))")


def split_listings(listings: DataFrame) -> Split:
    """Return the train/test split and cross-validation folds shared by all price evaluations."""
    return holdout(listings, "listing_id", TEST_FRACTION, NUM_FOLDS)


def compute_fold_moments(
    df: DataFrame, features: dict[str, str] | Sequence[str], split: Split
) -> tuple[list[FoldMoments], FoldMoments]:
    """Compute moments for the cross-validation folds and the train/test split in one pass."""
    moments_by_fold = moments_by(df, features, split.part_sql)
    train_fold_moments = [moments_by_fold[fold] for fold in range(NUM_FOLDS)]
    return build_cv_folds(train_fold_moments), FoldMoments(
        merged(train_fold_moments), moments_by_fold[TEST_FOLD]
    )


def _compute_neighbourhood_medians(
    listings: DataFrame, n_rows: int
) -> tuple[Lookup, float]:
    """Return the median price per neighbourhood and the listing-weighted median of those values."""
    medians = fit_target_encoding(
        listings, "neighbourhood", "price", NEIGHBOURHOOD_PRICE_COLUMN, n_rows=n_rows
    )
    weight_col = f"{NEIGHBOURHOOD_PRICE_COLUMN}_rows"
    overall_median_df = quantiles(
        medians.table,
        NEIGHBOURHOOD_PRICE_COLUMN,
        {"median": 0.5},
        (),
        weight_col,
        n_rows,
    )
    rows, _ = run_concurrently(
        listings.sparkSession, overall_median_df.collect, lambda: medians.size_in_bytes
    )
    return medians, rows[0]["median"] or 0.0


@dataclass(frozen=True)
class PricePreprocessor:
    """Neighbourhood median prices and imputation values fitted on a training set."""

    medians: Lookup
    fills: Imputer

    @classmethod
    def fit(cls, listings: DataFrame, n_rows: int | None = None) -> PricePreprocessor:
        """Fit on cleaned listings. Pass ``n_rows`` to avoid counting them."""
        (medians, overall_median), imputer = run_concurrently(
            listings.sparkSession,
            lambda: _compute_neighbourhood_medians(
                listings, n_rows or listings.count()
            ),
            lambda: Imputer.fit(listings, IMPUTATION_STRATEGIES, fallback=0.0),
        )
        return cls(
            medians,
            Imputer(imputer.values | {NEIGHBOURHOOD_PRICE_COLUMN: overall_median}),
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add all :data:`FEATURES` to cleaned listings as double columns."""
        imputed_df = self.fills.apply(self.medians.attach(listings))
        return derive_columns(
            derive_columns(imputed_df, FLAG_EXPRESSIONS), INTERACTIONS
        )

    def save(self, run: OpenRun) -> None:
        """Write the fitted state to ``run`` for use in scoring."""
        run.write_lookup("neighbourhood_medians", self.medians)
        run.write_json("fill_values", self.fills.values)

    @classmethod
    def load(cls, run: Run) -> PricePreprocessor:
        """Load a preprocessor written by :meth:`save`."""
        return cls(
            run.read_lookup("neighbourhood_medians"),
            Imputer(run.read_json("fill_values")),
        )


def build_full_dataset_features(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build features for all priced listings, fitting the preprocessor on the full dataset."""
    listings = load_clean_listings(
        spark, data_dir, [*RAW_INPUT_COLUMNS, *extra_columns]
    )
    return PricePreprocessor.fit(listings).apply(listings)


def build_train_test_features(listings: DataFrame) -> tuple[DataFrame, Split]:
    """Return the features and split of cleaned listings, fitting on the training set only."""
    split = split_listings(listings)
    return (
        PricePreprocessor.fit(split.train(listings), split.n_train).apply(listings),
        split,
    )


@job
def listing_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rates and flags, and add property group, host tenure and neighbourhood median price."""
    parsed_columns = ["host_response_rate", *HOST_FLAGS, "cleaning_fee"]
    listings = load_clean_listings(
        spark,
        data_dir,
        ["property_type", "neighbourhood", "host_since", *parsed_columns],
    )
    reference_timestamp, medians = run_concurrently(
        spark,
        lambda: get_latest_host_timestamp(listings),
        lambda: fit_target_encoding(
            listings, "neighbourhood", "price", NEIGHBOURHOOD_PRICE_COLUMN
        ),
    )
    experience_label = bin_label(
        "host_years", EXPERIENCE_EDGES, EXPERIENCE_LABELS, include_lowest=True
    )
    cleaned_df = (
        medians.attach(listings)
        .withColumn("host_years", tenure_years("host_since", reference_timestamp))
        .withColumn("host_exp", experience_label)
        .select(
            "listing_id",
            "price",
            "property_group",
            "host_years",
            "host_exp",
            *parsed_columns,
            NEIGHBOURHOOD_PRICE_COLUMN,
        )
    )
    with publish(spark, output_dir) as run:
        run.write_json("latest_host_since", {"unix_seconds": reference_timestamp})
        run.write_table("neighbourhood_medians", medians.table)
        return run.write_table("listings", cleaned_df)


@job
def listing_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values, build the 50 price features and write them as CSV."""
    listings = load_clean_listings(spark, data_dir)
    preprocessor = PricePreprocessor.fit(listings)
    features_df = preprocessor.apply(listings).selectExpr(
        "listing_id", "price", *FEATURES
    )
    with publish(spark, output_dir) as run:
        run.export("features", features_df)
        preprocessor.save(run)
    return features_df


@job
def listing_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split priced listings 80/20 into train and test sets, with five folds in the training set."""
    listings = checkpoint_df(load_priced_listings(spark, data_dir).select("listing_id"))
    split = split_listings(listings)
    with publish(spark, output_dir) as run:
        return run.write_table(
            "split", listings.select("listing_id", split.side, split.fold)
        )
