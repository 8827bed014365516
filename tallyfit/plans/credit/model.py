"""Training, persistence and scoring for the credit risk model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.functions.columns import normalize_features
from tallyfit.operators.linear import LinearModel
from tallyfit.operators.logistic import Objective, fit_logistic
from tallyfit.operators.metrics import overall_confusion
from tallyfit.operators.moments import moments
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.smote import balance_with_smote, vector_features
from tallyfit.plans import job
from tallyfit.plans.credit.preparation import (
    KEY,
    LABEL,
    CreditPreprocessor,
    PreparedApplications,
    coded,
    prepare_full_dataset,
    prepare_train_test,
)
from tallyfit.plans.credit.uploads import read_requests, refused, filter_valid_requests
from tallyfit.session import run_concurrently
from tallyfit.sources.exchange import export_train_test
from tallyfit.sources.outputs import OpenRun, Run, get_latest_run, logger, publish

# Features used by the production model.
MODEL_FEATURES = (
    "credit_amount",
    "employment",
    "age_bin_35-50",
    "checking_status_<0",
    "checking_status_no checking",
    "credit_history_critical/other existing credit",
    "credit_history_no credits/all paid",
    "housing_rent",
    "property_magnitude_no known property",
    "purpose_new car",
    "savings_status_<100",
    "savings_status_no known savings",
)
# Cost of a false negative (approving a bad loan) relative to a false positive (rejecting a good one).
BAD_LOAN_COST = 3.0
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class CreditModel:
    """The fitted preprocessor and classifier needed to score raw requests."""

    preparation: CreditPreprocessor
    classifier: LinearModel

    @classmethod
    def fit(
        cls,
        train_data: PreparedApplications,
        feature_names: Sequence[str] = MODEL_FEATURES,
    ) -> CreditModel:
        """Standardise, oversample the minority class and fit a cost-weighted logistic regression.

        Bad loans are weighted by :data:`BAD_LOAN_COST`. Synthetic rows are used only for this fit.
        """
        features = train_data.features(feature_names)
        scaler = Scaler.standard(moments(train_data.rows, features))
        balanced_df = balance_with_smote(train_data.rows, KEY, features, LABEL, scaler)
        objective = Objective(scaler=scaler, class_weights=(1.0, BAD_LOAN_COST))
        classifier = fit_logistic(
            balanced_df, vector_features(features), LABEL, objective
        )
        return cls(train_data.preparation, classifier)

    def classify(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a bad loan and the ``predicted_class``."""
        features = self.preparation.vocabulary.features()
        scored_df = prepared_df.withColumn(
            "probability", self.classifier.probability(features)
        )
        return scored_df.withColumn(
            "predicted_class", (col("probability") > DECISION_THRESHOLD).cast("int")
        )

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Return the prediction for each valid request, along with its imputed input values."""
        return self.classify(
            self.preparation.apply(
                coded(filter_valid_requests(requests_df)), "request_no"
            )
        ).select(
            "file_id",
            "line_no",
            "credit_amount",
            "employment",
            "age",
            "probability",
            "predicted_class",
        )

    def save(self, run: OpenRun) -> None:
        """Save the classifier and preprocessor to a run."""
        run.write_json("classifier", self.classifier.to_dict())
        self.preparation.save(run)

    @classmethod
    def train(cls, train_data: PreparedApplications, run: OpenRun) -> None:
        """Fit and save a model, indexing the KNN donor rows concurrently with the classifier fit."""
        run_concurrently(
            run.spark,
            lambda: run.write_json(
                "classifier", cls.fit(train_data).classifier.to_dict()
            ),
            lambda: train_data.preparation.save(run),
        )

    @classmethod
    def load(cls, run: Run) -> CreditModel:
        """Load a model written by :meth:`save`."""
        return cls(
            CreditPreprocessor.load(run),
            LinearModel.from_dict(run.read_json("classifier")),
        )


def load_or_train_credit_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> CreditModel:
    """Load the latest model from ``model_dir``, or train and save one if no directory is given."""
    if model_dir:
        return CreditModel.load(get_latest_run(spark, model_dir))
    with publish(spark) as run:
        CreditModel.train(prepare_full_dataset(spark, data_dir, MODEL_FEATURES), run)
    return CreditModel.load(run)


@job
def credit_model_train(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the credit model on all labelled applications, save it and return its coefficients."""
    prepared = prepare_full_dataset(spark, data_dir, MODEL_FEATURES)
    export_columns = normalize_features([KEY, LABEL]) | prepared.features(
        MODEL_FEATURES
    )
    with publish(spark, model_dir) as run:
        run.export("features", prepared.rows, export_columns)
        CreditModel.train(prepared, run)
    return CreditModel.load(run).classifier.terms(spark)


@job
def credit_batch_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score valid uploaded requests with the saved model, then write and return the predictions."""
    model, requests_df = run_concurrently(
        spark,
        lambda: load_or_train_credit_model(spark, data_dir, model_dir),
        lambda: read_requests(spark, data_dir),
    )
    num_files_missing_age = (
        requests_df.filter("status = 'no_age'").select("file_id").distinct().count()
    )
    if num_files_missing_age:
        logger.warning(
            "refused %d files that lack the column age", num_files_missing_age
        )
    with publish(spark, output_dir) as run:
        run.export("refused", refused(requests_df))
        return run.write_csv("predictions", model.score(requests_df))


@job
def credit_holdout_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the credit model on the training set, score both splits and report test metrics."""
    prepared, split = prepare_train_test(spark, data_dir, MODEL_FEATURES)
    with publish(spark, output_dir) as run:
        export_train_test(
            run, prepared.rows, split, prepared.features(MODEL_FEATURES), LABEL
        )
        model = CreditModel.fit(prepared._replace(rows=split.train(prepared.rows)))
        scored_df = model.classify(prepared.rows)
        run.report(
            "test",
            overall_confusion(
                split.test(scored_df), LABEL, "probability", DECISION_THRESHOLD
            ).summary(),
        )
    return scored_df.select(KEY, LABEL, split.side, "probability", "predicted_class")
