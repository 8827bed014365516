"""Pipeline stages for linear models on numeric and categorical features of any cardinality."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from tallyfit.functions.columns import column
from tallyfit.ml.base import PersistableStage, TableBackedModel, param
from tallyfit.operators.sparse import SparseEncoding, SparseModel, sparse_design
from tallyfit.operators.sparse_fits import fit_logistic, fit_least_squares_model
from tallyfit.sources.outputs import OpenRun, Run


class _LinearEstimator(
    PersistableStage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol
):
    categoryCols = param(
        "categoryCols", "text columns whose levels but the first are indicators"
    )
    defaults = {"inputCols": [], "categoryCols": []}

    def _encoding(self, dataset: DataFrame) -> SparseEncoding:
        return SparseEncoding.fit(dataset, self["inputCols"], self["categoryCols"])


class LeastSquaresRegressor(_LinearEstimator):
    """Least squares regression with an intercept; collinear features get minimum-norm weights."""

    def _fit(self, dataset: DataFrame) -> LinearScorer:
        model = fit_least_squares_model(
            dataset, self._encoding(dataset), self["labelCol"]
        )
        return self._copyValues(LinearScorer()).holding(model)


class LinearScorer(TableBackedModel, HasPredictionCol):
    """Adds the linear prediction of the :class:`SparseModel` stored in ``state``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.score(dataset, self["predictionCol"])

    def save_state(self, run: OpenRun) -> None:
        """Save the coefficients."""
        self.state.save(run)

    def load_state(self, run: Run) -> SparseModel:
        """Load the coefficients."""
        return SparseModel.load(run)


class LogisticClassifier(_LinearEstimator, HasProbabilityCol, HasThreshold):
    """Regularised logistic regression for a 0/1 label, fitted on standardised features."""

    cost = param("cost", "the weight of a row of class 1")
    defaults = _LinearEstimator.defaults | {"cost": 1.0}

    def _fit(self, dataset: DataFrame) -> LogisticScorer:
        encoding = self._encoding(dataset)
        with sparse_design(dataset, encoding, self["labelCol"]) as design:
            weights = design.raw_weights(fit_logistic(design, self["cost"]))
        return self._copyValues(LogisticScorer()).holding(
            SparseModel.of(encoding, weights)
        )


class LogisticScorer(LinearScorer, HasProbabilityCol, HasThreshold):
    """Adds the positive-class probability and the predicted label (1 above the threshold)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = 1 / (1 + exp(-column(self["predictionCol"])))
        scored_df = (
            super()._transform(dataset).withColumn(self["probabilityCol"], probability)
        )
        return scored_df.withColumn(
            self["predictionCol"], (probability > self["threshold"]).cast("double")
        )
