"""Exploratory analysis of how raw application features relate to credit risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.functions.columns import (
    all_finite,
    literal,
    unpivot_numeric,
    unpivot_features,
    with_feature_name,
    nullify_non_finite,
)
from tallyfit.functions.numeric import flag, safe_ratio, recode
from tallyfit.operators.imputation import column_medians
from tallyfit.operators.kmeans import nearest_centroid
from tallyfit.operators.metrics import roc_curves
from tallyfit.operators.profile import box_stats, crosstab, level_counts
from tallyfit.operators.relational import union_tables, derive_columns
from tallyfit.operators.smote import smote, vector_features
from tallyfit.plans import job
from tallyfit.plans.credit.preparation import KEY, LABEL, filter_labelled
from tallyfit.session import run_concurrently, checkpoint_df, spread
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import APPLICANT_NUMERIC_COLUMNS, CREDIT_APPLICATIONS

# Ordinal scores for financial status; higher means lower risk.
ACCOUNT_STATUS_SCORES = {
    "checking_status": {"no checking": -2, "<0": -1, "0<=X<200": 1, ">=200": 2},
    "savings_status": {
        "no known savings": -2,
        "<100": 1,
        "100<=X<500": 2,
        "500<=X<1000": 3,
        ">=1000": 4,
    },
    "employment": {"unemployed": -1, "<1": 1, "1<=X<4": 2, "4<=X<7": 3, ">=7": 4},
}
# Centroids of the three customer segments, as (age, duration).
SEGMENT_CENTROIDS = ((55.1, 46.1), (43.2, 16.7), (29.6, 66.8))
SIMPLE_RISK_SCORES = {
    "duration": "duration",
    "credit_amount": "credit_amount",
    "credit_density": "duration * credit_amount",
}


@job
def credit_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans for each level of each categorical column."""
    categorical_columns = CREDIT_APPLICATIONS.names_of("string")
    applications_df = filter_labelled(
        CREDIT_APPLICATIONS.read(spark, data_dir, [*categorical_columns, LABEL])
    )
    return level_counts(
        applications_df, categorical_columns, [LABEL], [F.sum(LABEL).alias("bad")]
    ).selectExpr(
        "column_name",
        "level_name",
        "n - bad AS n_class_0",
        "bad AS n_class_1",
        "bad / n AS class_1_rate",
    )


@job
def credit_standing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate all applications by savings status and checking status.

    Each known checking status gets a column; the rest are counted as ``other`` or ``missing``.
    """
    applications_df = CREDIT_APPLICATIONS.read(
        spark, data_dir, ["savings_status", "checking_status"]
    )
    levels = list(ACCOUNT_STATUS_SCORES["checking_status"])
    crosstab_df = crosstab(applications_df, "savings_status", "checking_status", levels)
    output_columns = ("no_account", "overdrawn", "under_200", "from_200")
    return crosstab_df.withColumnsRenamed(
        dict(zip(levels, output_columns, strict=True))
    )


@job
def credit_class_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric applicant column by risk class."""
    applications_df = filter_labelled(
        CREDIT_APPLICATIONS.read(spark, data_dir, [LABEL, *APPLICANT_NUMERIC_COLUMNS])
    )
    unpivoted_df = unpivot_numeric(applications_df, APPLICANT_NUMERIC_COLUMNS, [LABEL])
    return with_feature_name(
        box_stats(unpivoted_df, "value", ["column_no", LABEL]),
        APPLICANT_NUMERIC_COLUMNS,
    )


@job
def credit_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive financial health scores, payment ratios and compound risk flags per application."""
    columns = [KEY, *APPLICANT_NUMERIC_COLUMNS, *ACCOUNT_STATUS_SCORES]
    scored_df = (
        nullify_non_finite(
            CREDIT_APPLICATIONS.read(spark, data_dir, columns),
            APPLICANT_NUMERIC_COLUMNS,
        )
        .withColumns(
            {
                name: recode(name, level_scores)
                for name, level_scores in ACCOUNT_STATUS_SCORES.items()
            }
        )
        .withColumn(
            "financial_health", expr(f"int({' + '.join(ACCOUNT_STATUS_SCORES)})")
        )
    )
    medians, [(max_health_score,)] = run_concurrently(
        spark,
        lambda: column_medians(scored_df, ["credit_amount"]),
        scored_df.agg(F.max("financial_health")).collect,
    )
    above_median_sql = f"credit_amount > {literal(medians.get('credit_amount'))}"
    return scored_df.select(
        KEY,
        "financial_health",
        safe_ratio("credit_amount", "duration", 1e-10).alias("monthly_payment"),
        safe_ratio("installment_commitment", "credit_amount", 1e-6).alias(
            "debt_pressure"
        ),
        safe_ratio("credit_amount", "financial_health", max_health_score or 0).alias(
            "payment_burden"
        ),
        safe_ratio("credit_amount", "checking_status").alias("credit_risk_score"),
        expr("age * employment").alias("career_stability"),
        flag(f"{above_median_sql} AND financial_health <= 2").alias("high_risk_flag"),
        flag("savings_status <= 1 AND duration > 24").alias("low_savings_flag"),
        flag("employment <= 1 AND installment_commitment >= 3").alias(
            "unstable_employment_flag"
        ),
    )


@job
def credit_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and exact AUC for three simple risk scores."""
    applications_df = CREDIT_APPLICATIONS.read(
        spark, data_dir, ["duration", "credit_amount", LABEL]
    )
    scores_df = unpivot_features(
        filter_labelled(applications_df),
        SIMPLE_RISK_SCORES,
        "score_name",
        "score",
        [LABEL],
    )
    return roc_curves(scores_df, LABEL, "score", ["score_name"])


@job
def credit_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to the nearest of three fixed centroids by Manhattan distance."""
    feature_columns = ["age", "duration"]
    applications_df = CREDIT_APPLICATIONS.read(spark, data_dir, [KEY, *feature_columns])
    return nearest_centroid(applications_df, feature_columns, SEGMENT_CENTROIDS).drop(
        *feature_columns
    )


@job
def credit_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample with SMOTE, write the balanced table and return the synthetic rows."""
    applications_df = CREDIT_APPLICATIONS.read(
        spark, data_dir, [KEY, LABEL, *APPLICANT_NUMERIC_COLUMNS]
    )
    real_df = filter_labelled(applications_df).filter(
        all_finite(*APPLICANT_NUMERIC_COLUMNS)
    )
    smote_df = smote(spread(real_df), KEY, APPLICANT_NUMERIC_COLUMNS, LABEL)
    unpacked_df = derive_columns(smote_df, vector_features(APPLICANT_NUMERIC_COLUMNS))
    synthetic_df = checkpoint_df(unpacked_df.drop("group", "vector"))
    with publish(spark, output_dir) as run:
        run.write_table(
            "balanced",
            union_tables({"real": real_df, "synthetic": synthetic_df}, "origin"),
        )
    return synthetic_df
