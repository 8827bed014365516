"""Parse raw campaign files and train models that predict subscription."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode, expr

from tallyfit.functions.columns import normalize_features, unpivot_features
from tallyfit.operators.classifier_search import elimination_paths
from tallyfit.operators.encoding import OneHotEncoding
from tallyfit.operators.logistic import Objective, TrainingSamples, logistic_trainer
from tallyfit.operators.metrics import roc_curves
from tallyfit.operators.moments import Moments, merged, moments_by
from tallyfit.operators.ranking import with_dense_rank, with_row_numbers
from tallyfit.operators.relational import union_tables
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.scores import RELATIVE_TOLERANCE, ranked
from tallyfit.operators.screening import shortlist_levels
from tallyfit.operators.selection import chi2_scores, level_chi2_scores
from tallyfit.operators.smote import as_vectors, smote, vector_features
from tallyfit.operators.sparse_fits import fit_logistic
from tallyfit.operators.splits import holdout
from tallyfit.plans import job
from tallyfit.session import checkpoint_df, create_small_df, spread
from tallyfit.sources.delimited import split_quoted, cast_fields
from tallyfit.sources.exchange import write_valid_and_rejected
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import CAMPAIGN_LINES

ENCODING = "ISO-8859-1"
SEPARATOR = ";"
LABEL = "subscribed"
# Schema of an input line, in field order.
COLUMN_TYPES = {
    "age": "double",
    "job": "string",
    "marital": "string",
    "education": "string",
    "in_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_month": "string",
    "day_of_week": "string",
    "duration": "double",
    "campaign": "double",
    "pdays": "double",
    "previous_calls": "double",
    "poutcome": "string",
    "emp_var_rate": "double",
    "cons_price_idx": "double",
    "cons_conf_idx": "double",
    "euribor3m": "double",
    "nr_employed": "double",
    LABEL: "string",
}
NUMBERS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "double"]
CATEGORIES = [name for name in COLUMN_TYPES if name not in (*NUMBERS, LABEL)]
OVERSAMPLING_FEATURES = ["age", "duration", "campaign", "previous_calls", "euribor3m"]

TEST_FRACTION = 0.25
NUM_SELECTED_FEATURES = 15
# Approximate chi-square critical value at the 5% significance level, with one degree of freedom.
CHI2_CRITICAL_VALUE = 3.8


def parse_campaign_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into typed columns plus a ``status``, skipping headers and empty lines."""
    lines_df = spread(CAMPAIGN_LINES.read(spark, data_dir))
    records_df = lines_df.filter("line_no != 1 AND length(raw_line) > 0")
    decoded_df = records_df.withColumn("raw_line", decode("raw_line", ENCODING))
    typed_df = cast_fields(
        decoded_df.withColumn("fields", split_quoted("raw_line", SEPARATOR)),
        COLUMN_TYPES,
    )
    return typed_df.withColumn(
        LABEL, expr(f"IF(status = 'ok', int({LABEL} <=> 'yes'), NULL)")
    )


def _load_valid_calls(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the valid records that have no missing values in the requested numeric columns."""
    parsed_df = checkpoint_df(
        parse_campaign_lines(spark, data_dir).select("line_id", LABEL, *columns)
    )
    return parsed_df.dropna(subset=[name for name in columns if name in NUMBERS])


def _compute_chi2_scores(
    class_moments: Sequence[Moments], features: Sequence[str]
) -> dict[str, float]:
    return chi2_scores(class_moments, features, Scaler.minmax(merged(class_moments)))


@job
def campaign_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the campaign files into a typed table and quarantine malformed lines."""
    with publish(spark, output_dir) as run:
        return write_valid_and_rejected(
            run, parse_campaign_lines(spark, data_dir), "calls"
        )


@job
def campaign_chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features and category levels by chi-square with the label; flag the top ones.

    Levels are scored as DataFrame rows, so their cardinality is not limited.
    """
    calls_df = _load_valid_calls(spark, data_dir, [*NUMBERS, *CATEGORIES])
    class_moments = moments_by(calls_df, NUMBERS, LABEL)
    numeric_scores = _compute_chi2_scores(
        [class_moments[0], class_moments[1]], NUMBERS
    ).items()
    level_scores_df = level_chi2_scores(
        calls_df, CATEGORIES, LABEL, {c: class_moments[c].n for c in (0, 1)}
    )
    scores_df = checkpoint_df(
        create_small_df(spark, numeric_scores, "feature string, chi2 double").union(
            level_scores_df
        )
    )
    ranked_df = with_dense_rank(
        scores_df, "chi2", "feature", relative=RELATIVE_TOLERANCE
    )
    return with_row_numbers(ranked_df, ["rank", "feature"]).selectExpr(
        "feature",
        "chi2",
        "int(place) AS place",
        f"place <= {NUM_SELECTED_FEATURES} AS selected",
        f"chi2 >= {CHI2_CRITICAL_VALUE}D AS significant",
    )


@job
def campaign_response_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shortlist: int | None = None,
) -> DataFrame:
    """Fit response models using chi-square and recursive feature elimination; compare by ROC.

    If ``shortlist`` is set, only that many category levels are used: the top ones on the train set.
    """
    calls_df = _load_valid_calls(spark, data_dir, [*NUMBERS, *CATEGORIES])
    split = holdout(calls_df, "line_id", TEST_FRACTION)
    train_df = split.train(calls_df)
    levels = shortlist_levels(
        train_df, NUMBERS, CATEGORIES, LABEL, fit_logistic, shortlist
    )
    features = normalize_features(NUMBERS) | OneHotEncoding.of(levels).features()
    with logistic_trainer(
        calls_df, features, LABEL, TrainingSamples.holdout(split.is_test_sql)
    ) as trainer:
        chi2_features = ranked(
            _compute_chi2_scores(trainer.class_moments(), trainer.features)
        )[:NUM_SELECTED_FEATURES]
        [rfe_path] = elimination_paths(
            trainer, trainer.fit([Objective()]), keep=NUM_SELECTED_FEATURES
        )
        fits = {
            "chi2": trainer.refine([rfe_path[0].restricted(chi2_features)])[0],
            "rfe": rfe_path[-1],
        }
        confusion_matrices = dict(
            zip(fits, trainer.confusions(list(fits.values())), strict=True)
        )
    output_names = {name: f"probability_{name}" for name in fits}
    probability_cols = (
        fit.model().probability(features).alias(output_names[name])
        for name, fit in fits.items()
    )
    scored_df = calls_df.select("line_id", LABEL, split.side, *probability_cols)
    with publish(spark, output_dir) as run:
        test_df = unpivot_features(
            split.test(scored_df), output_names, "selector", "probability", [LABEL]
        )
        roc_df = run.write_table(
            "roc_curves", roc_curves(test_df, LABEL, "probability", ["selector"])
        )
        auc_by_selector = dict(
            roc_df.filter("point_no = 0").select("selector", "auc").collect()
        )
        for name, fit in fits.items():
            summary = {
                "features": fit.features,
                "auc": auc_by_selector.get(name),
                **confusion_matrices[name].summary(),
            }
            run.report(name, summary)
    return scored_df


@job
def campaign_smote_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare response models fitted before and after SMOTE oversampling of the minority class."""
    calls_df = _load_valid_calls(spark, data_dir, OVERSAMPLING_FEATURES)
    split = holdout(calls_df, "line_id", TEST_FRACTION)
    # Sample 0 trains on the real train rows; sample 1 adds the synthetic ones. The test set is shared.
    combined_df = union_tables(
        {
            "train": as_vectors(split.train(calls_df), OVERSAMPLING_FEATURES, LABEL),
            "test": as_vectors(split.test(calls_df), OVERSAMPLING_FEATURES, LABEL),
            "synthetic": smote(
                split.train(calls_df), "line_id", OVERSAMPLING_FEATURES, LABEL
            ),
        },
        "origin",
    )
    train_mask_sql = (
        "CASE origin WHEN 'train' THEN 3 WHEN 'synthetic' THEN 2 ELSE 0 END"
    )
    samples = TrainingSamples(2, train_mask_sql, "IF(origin = 'test', 3, 0)")
    stages = ("before", "after")
    with (
        logistic_trainer(
            combined_df, vector_features(OVERSAMPLING_FEATURES), LABEL, samples
        ) as trainer,
        publish(spark, output_dir) as run,
    ):
        fits = trainer.fit(
            [Objective(sample, penalise_intercept=False) for sample in (0, 1)]
        )
        for sample, confusion_matrix in enumerate(trainer.confusions(fits)):
            class_sizes = [moments.n for moments in trainer.class_moments(sample)]
            run.report(
                stages[sample],
                {"class_sizes": class_sizes, **confusion_matrix.summary()},
            )
    probability_cols = (
        fit.model().probability().alias(f"probability_{stage}")
        for stage, fit in zip(stages, fits, strict=True)
    )
    return calls_df.select("line_id", LABEL, split.side, *probability_cols)
