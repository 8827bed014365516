"""Pipeline stages for feature engineering."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.sql import DataFrame

from tallyfit.ml.base import PersistableStage, TableBackedModel, param
from tallyfit.operators.encoding import fit_target_encoding
from tallyfit.operators.imputation import Imputer
from tallyfit.operators.joins import Lookup
from tallyfit.operators.moments import moments
from tallyfit.operators.relational import derive_columns
from tallyfit.operators.scaling import Scaler, fit_robust_scaler
from tallyfit.sources.outputs import OpenRun, Run


class ColumnDeriver(PersistableStage, Transformer):
    """Adds or replaces columns using SQL expressions."""

    expressions = param("expressions", "the SQL for each column, by name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_columns(dataset, self["expressions"])


class MissingValueImputer(PersistableStage, Estimator):
    """Computes exact imputation values for numeric and string columns."""

    strategies = param("strategies", "mean, median or mode for each column, by name")
    fallback = param("fallback", "the fill for a numeric column without any value")
    defaults = {"fallback": 0.0}

    def _fit(self, dataset: DataFrame) -> MissingValueImputerModel:
        imputer = Imputer.fit(dataset, self["strategies"], self["fallback"])
        return MissingValueImputerModel(fills=imputer.values)


class MissingValueImputerModel(PersistableStage, Model):
    """Imputes null, NaN and infinite values in place."""

    fills = param("fills", "the fill value of each column, by name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Imputer(self["fills"]).apply(dataset)


class ColumnScaler(PersistableStage, Estimator, HasInputCols):
    """Fits a centre and a scale for each column. Missing values must be imputed first."""

    kind = param("kind", "standard, minmax or robust")
    defaults = {"kind": "standard"}

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        if self["kind"] == "robust":
            return ColumnScalerModel(
                **asdict(fit_robust_scaler(dataset, self["inputCols"]))
            )
        build_scaler = {"standard": Scaler.standard, "minmax": Scaler.minmax}[
            self["kind"]
        ]
        return ColumnScalerModel(
            **asdict(build_scaler(moments(dataset, self["inputCols"])))
        )


class ColumnScalerModel(PersistableStage, Model):
    """Scales columns in place."""

    centre = param("centre", "what is taken off each column, by name")
    scale = param("scale", "what each column is then divided by, by name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Scaler(self["centre"], self["scale"]).apply(dataset)


class LookupJoiner(TableBackedModel):
    """Left-joins the :class:`Lookup` stored in ``state``; unmatched rows get nulls."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.attach(dataset)

    def save_state(self, run: OpenRun) -> None:
        """Save the lookup table."""
        run.write_lookup("lookup", self.state)

    def load_state(self, run: Run) -> Lookup:
        """Load the lookup table."""
        return run.read_lookup("lookup")


class TargetEncoder(
    PersistableStage, Estimator, HasInputCol, HasLabelCol, HasOutputCol
):
    """Computes the exact median or the mean of the label per category, at any cardinality."""

    statistic = param("statistic", "median or mean")
    defaults = {"statistic": "median"}

    def _fit(self, dataset: DataFrame) -> LookupJoiner:
        args = (
            self[name] for name in ("inputCol", "labelCol", "outputCol", "statistic")
        )
        return LookupJoiner().holding(fit_target_encoding(dataset, *args))
