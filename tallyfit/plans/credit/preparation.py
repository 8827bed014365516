"""Preprocessing of raw loan applications into numeric features.

All fitted state is held in :class:`CreditPreprocessor`, so held-out rows and incoming
requests are transformed exactly like the training rows, without data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.functions.columns import normalize_features, nullify_non_finite
from tallyfit.functions.numeric import bin_label, recode
from tallyfit.operators.encoding import (
    LevelSummary,
    OneHotEncoding,
    active_indicators,
    fit_levels,
)
from tallyfit.operators.imputation import Imputer, KnnImputer
from tallyfit.operators.profile import level_counts
from tallyfit.operators.screening import shortlist_levels
from tallyfit.operators.sparse import SparseEncoding
from tallyfit.operators.sparse_fits import fit_logistic
from tallyfit.operators.splits import Split, holdout
from tallyfit.plans import job
from tallyfit.session import run_concurrently, checkpoint_df, spread
from tallyfit.sources.exchange import export_encoded
from tallyfit.sources.outputs import OpenRun, Run, publish
from tallyfit.sources.tables import (
    APPLICANT_CATEGORICAL_COLUMNS,
    APPLICANT_NUMERIC_COLUMNS,
    CREDIT_APPLICATIONS,
)

KEY = "application_id"
LABEL = "risk_class"
TEST_FRACTION = 0.15
NUM_FOLDS = 10
NUM_NEIGHBOURS = 5

# Ordinal encoding of employment duration.
EMPLOYMENT_CODES = {
    "<1": 0.0,
    "unemployed": 1.0,
    "1<=X<4": 2.0,
    "4<=X<7": 3.0,
    ">=7": 4.0,
}
# Age bin edges in years, and the label of each bin.
AGE_EDGES = (18, 25, 35, 50, 65, 100)
AGE_LABELS = ("18-25", "25-35", "35-50", "50-65", "65+")

NUMERIC_COLUMNS = (*APPLICANT_NUMERIC_COLUMNS, "employment")
NUMERIC_FEATURES = tuple(name for name in NUMERIC_COLUMNS if name != "age")

# The features a job requires, or None for all. The limit on category levels applies only to None.
RequiredFeatures = Sequence[str] | None


def coded(applicants_df: DataFrame) -> DataFrame:
    """Convert :data:`NUMERIC_COLUMNS` to doubles, with null for missing values. Stateless."""
    employment_code = recode("employment", EMPLOYMENT_CODES)
    return nullify_non_finite(applicants_df, APPLICANT_NUMERIC_COLUMNS).withColumn(
        "employment", employment_code
    )


def filter_labelled(applications_df: DataFrame) -> DataFrame:
    """Return the applications labelled 0 or 1."""
    return applications_df.filter(f"{LABEL} IN (0, 1)")


def load_encoded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled applications and encode them with :func:`coded`."""
    return spread(
        coded(filter_labelled(CREDIT_APPLICATIONS.read(spark, data_dir))), reuse=True
    )


def split_applications(applications_df: DataFrame) -> Split:
    """Return the stratified train/test split and folds shared by all credit evaluations."""
    return holdout(applications_df, KEY, TEST_FRACTION, NUM_FOLDS, strata=LABEL)


def build_knn_imputer(donors_df: DataFrame, k: int = NUM_NEIGHBOURS) -> KnnImputer:
    """Build a KNN imputer for the numeric columns, using encoded applications as donors."""
    return KnnImputer(
        donors_df.select(KEY, *NUMERIC_COLUMNS), KEY, NUMERIC_COLUMNS, k, fallback=0.0
    )


def with_age_bin(applicants_df: DataFrame) -> DataFrame:
    """Add ``age_bin``, which is null for ages outside :data:`AGE_EDGES`."""
    return applicants_df.withColumn(
        "age_bin", bin_label("age", AGE_EDGES, AGE_LABELS, include_lowest=True)
    )


@dataclass(frozen=True)
class CategoryVocabulary:
    """Levels of each categorical column in the training data, limited to those a model needs."""

    levels: dict[str, LevelSummary]

    @property
    def modes(self) -> dict[str, str | None]:
        """The most frequent level of each categorical column, preferring the first on ties."""
        return {name: summary.mode for name, summary in self.levels.items()}

    @property
    def dropped(self) -> dict[str, str | None]:
        """The reference (first) level of each column and ``age_bin``, which has no indicator."""
        return {name: summary.first for name, summary in self.levels.items()} | {
            "age_bin": AGE_LABELS[0]
        }

    @property
    def n_features(self) -> int:
        """The total number of features when all levels are included."""
        num_indicators = sum(
            max(summary.size - 1, 0) for summary in self.levels.values()
        )
        return len(NUMERIC_FEATURES) + num_indicators + len(AGE_LABELS) - 1

    def features(self, feature_names: Sequence[str] = ()) -> dict[str, str]:
        """Return SQL expressions for the named features, or all known features by default.

        Indicators missing from the vocabulary evaluate to 0.
        """
        levels = OneHotEncoding.of(self.levels, drop_first=True).levels | {
            "age_bin": AGE_LABELS[1:]
        }
        feature_exprs = (
            normalize_features(NUMERIC_FEATURES) | OneHotEncoding(levels).features()
        )
        return {
            name: feature_exprs.get(name, "0")
            for name in feature_names or feature_exprs
        }


@dataclass(frozen=True)
class CreditPreprocessor:
    """The category vocabulary and KNN imputer fitted on a training set."""

    vocabulary: CategoryVocabulary
    numbers: KnnImputer

    def apply(self, applicants_df: DataFrame, key: str) -> DataFrame:
        """Impute missing values in encoded applicant rows and add ``age_bin``."""
        return self.fill_categories(self.numbers.apply(applicants_df, key))

    def fill_categories(self, applicants_df: DataFrame) -> DataFrame:
        """Impute categorical columns by mode and add ``age_bin``. Run after numeric imputation."""
        return with_age_bin(Imputer(self.vocabulary.modes).apply(applicants_df))

    def save(self, run: OpenRun) -> None:
        """Save the fitted state to a run for later scoring."""
        levels = self.vocabulary.levels
        run.write_json(
            "levels", {name: summary._asdict() for name, summary in levels.items()}
        )
        self.numbers.save(run)

    @classmethod
    def load(cls, run: Run) -> CreditPreprocessor:
        """Load a preprocessor written by :meth:`save`."""
        levels = {
            name: LevelSummary(**fields)
            for name, fields in run.read_json("levels").items()
        }
        return cls(CategoryVocabulary(levels), KnnImputer.load(run))


class PreparedApplications(NamedTuple):
    """Imputed, checkpointed applications and the preprocessor that produced them."""

    rows: DataFrame
    preparation: CreditPreprocessor

    @classmethod
    def of(
        cls,
        applications_df: DataFrame,
        train_df: DataFrame,
        needed: RequiredFeatures = None,
    ) -> PreparedApplications:
        """Fit a preprocessor on the ``train_df`` subset and apply it to all encoded applications."""
        knn_imputer = build_knn_imputer(train_df)
        imputed_df, levels = run_concurrently(
            applications_df.sparkSession,
            lambda: knn_imputer.apply(applications_df, KEY),
            lambda: fit_levels(train_df, APPLICANT_CATEGORICAL_COLUMNS, needed),
        )
        preprocessor = CreditPreprocessor(CategoryVocabulary(levels), knn_imputer)
        return cls(
            checkpoint_df(preprocessor.fill_categories(imputed_df)), preprocessor
        )

    def features(self, feature_names: Sequence[str] = ()) -> dict[str, str]:
        """Return SQL expressions for the named features, or all known features by default."""
        return self.preparation.vocabulary.features(feature_names)

    def sparse_encoding(self) -> SparseEncoding:
        """Fit a sparse encoding of all features on all rows, with no limit on category levels."""
        base_features = CategoryVocabulary({}).features()
        return SparseEncoding.fit(
            self.rows, base_features, APPLICANT_CATEGORICAL_COLUMNS
        )


def prepare_full_dataset(
    spark: SparkSession, data_dir: str, needed: RequiredFeatures = None
) -> PreparedApplications:
    """Preprocess all labelled applications, fitting on the full dataset."""
    applications_df = load_encoded_applications(spark, data_dir)
    return PreparedApplications.of(applications_df, applications_df, needed)


def prepare_train_test(
    spark: SparkSession, data_dir: str, needed: RequiredFeatures = None
) -> tuple[PreparedApplications, Split]:
    """Return all labelled applications and their split, fitting on the training set only."""
    applications_df = load_encoded_applications(spark, data_dir)
    split = split_applications(applications_df)
    return (
        PreparedApplications.of(applications_df, split.train(applications_df), needed),
        split,
    )


def prepare_for_feature_search(
    applications_df: DataFrame, split: Split | None, shortlist: int | None
) -> PreparedApplications:
    """Preprocess encoded applications, keeping all category levels or only the top ``shortlist``.

    All state is fitted on the training set, or on all rows if ``split`` is None.
    """
    filter_train = split.train if split else lambda df: df
    if shortlist is None:
        return PreparedApplications.of(applications_df, filter_train(applications_df))
    prepared_df, preprocessor = PreparedApplications.of(
        applications_df, filter_train(applications_df), needed=()
    )
    base_features = CategoryVocabulary({}).features()
    levels = shortlist_levels(
        filter_train(prepared_df),
        base_features,
        APPLICANT_CATEGORICAL_COLUMNS,
        LABEL,
        fit_logistic,
        shortlist,
    )
    return PreparedApplications(
        prepared_df,
        CreditPreprocessor(CategoryVocabulary(levels), preprocessor.numbers),
    )


@job
def credit_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode employment, impute categorical columns by mode and numeric ones by KNN, and bin age."""
    prepared_df, preprocessor = prepare_full_dataset(spark, data_dir, needed=())
    with publish(spark, output_dir) as run:
        run.write_json("fill_values", preprocessor.vocabulary.modes)
        run.write_table("donors", preprocessor.numbers.donors)
    return prepared_df.selectExpr(
        KEY, LABEL, *NUMERIC_COLUMNS, "age_bin", *APPLICANT_CATEGORICAL_COLUMNS
    )


@job
def credit_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the prepared applications, returning sparse rows and exporting a dense CSV."""
    prepared_df, preprocessor = prepared = prepare_full_dataset(
        spark, data_dir, needed=()
    )
    vocabulary = preprocessor.vocabulary
    encoded_df = prepared_df.withColumn(
        "indicators", active_indicators(vocabulary.dropped)
    )
    with publish(spark, output_dir) as run:
        export_encoded(
            run, "features", prepared_df, [KEY, LABEL], prepared.sparse_encoding()
        )
        run.write_table(
            "vocabulary", level_counts(prepared_df, APPLICANT_CATEGORICAL_COLUMNS)
        )
        run.write_json("dropped_levels", vocabulary.dropped)
    n_features = lit(vocabulary.n_features).alias("n_features")
    return encoded_df.select(KEY, LABEL, *NUMERIC_FEATURES, "indicators", n_features)


@job
def credit_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign labelled applications to a stratified 85/15 train/test split and ten training folds."""
    applications_df = filter_labelled(
        CREDIT_APPLICATIONS.read(spark, data_dir, [KEY, LABEL])
    )
    split = split_applications(applications_df)
    with publish(spark, output_dir) as run:
        return run.write_table(
            "split", applications_df.select("*", split.side, split.fold)
        )
