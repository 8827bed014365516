"""Parse raw birth register files, impute missing values and model birth weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.numeric import bin_label, flag
from tallyfit.operators.imputation import Imputer, KnnImputer
from tallyfit.operators.linear import compute_errors, fit_ols
from tallyfit.operators.selection import train_test_moments
from tallyfit.operators.splits import holdout
from tallyfit.plans import job
from tallyfit.session import checkpoint_df, spread
from tallyfit.sources.delimited import split_whitespace, cast_fields
from tallyfit.sources.exchange import write_valid_and_rejected
from tallyfit.sources.outputs import publish
from tallyfit.sources.tables import BIRTH_LINES

# Schema of an input line, in field order.
COLUMN_TYPES = {
    "mom_age": "double",
    "dad_age": "double",
    "mom_educ": "double",
    "mom_marital": "double",
    "num_live": "double",
    "birth_month": "double",
    "gestation": "double",
    "sex": "string",
    "weight": "double",
    "prenatal_start": "double",
    "preemie": "boolean",
}
NUMERIC_COLUMNS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "double"]
FILL_STRATEGIES = {"dad_age": "mode", "mom_educ": "mean", "prenatal_start": "median"}
IMPUTATION_COLUMNS = [
    f"{prefix}_{name}" for name in FILL_STRATEGIES for prefix in ("m", "imp")
]
# Bin edges for the parents' ages, in years.
AGE_BIN_EDGES = {"dad_age": (17, 27, 37, 48), "mom_age": (13, 23, 33, 42)}


def read_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into typed columns plus a ``status``, skipping headers and blank lines."""
    lines_df = spread(BIRTH_LINES.read(spark, data_dir))
    records_df = lines_df.filter("line_no != 1").filter(lines_df.raw_line.rlike(r"\S"))
    return cast_fields(
        records_df.withColumn("fields", split_whitespace("raw_line")), COLUMN_TYPES
    )


def _read_valid_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the valid records, checkpointed so that parsing runs once."""
    parsed_df = checkpoint_df(
        read_typed_lines(spark, data_dir).select("line_id", "status", *columns)
    )
    return parsed_df.filter("status = 'ok'").drop("status")


@job
def birth_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the register files into a typed table and quarantine malformed lines."""
    with publish(spark, output_dir) as run:
        return write_valid_and_rejected(
            run, read_typed_lines(spark, data_dir), "births"
        )


@job
def birth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute by mode, mean and median, add missing-value indicators, and bin the parents' ages."""
    records_df = _read_valid_records(
        spark, data_dir, [*FILL_STRATEGIES, "mom_age", "sex", "preemie"]
    )
    imputed_df = Imputer.fit(records_df, FILL_STRATEGIES).with_indicators(records_df)
    return imputed_df.select(
        "line_id",
        *IMPUTATION_COLUMNS,
        *(
            bin_label(name, edges).alias(f"{name}_bin")
            for name, edges in AGE_BIN_EDGES.items()
        ),
        flag("sex = 'F'").alias("is_female"),
        flag("preemie").alias("is_preemie"),
    )


@job
def birth_weight_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress birth weight on gestation, the imputed values and their missing-value indicators."""
    required_cols = ["weight", "gestation"]
    features = ["gestation", *IMPUTATION_COLUMNS]
    records_df = _read_valid_records(
        spark, data_dir, [*required_cols, *FILL_STRATEGIES]
    ).dropna(subset=required_cols)
    split = holdout(records_df, "line_id", test_share=0.2)
    imputer = Imputer.fit(split.train(records_df), FILL_STRATEGIES, fallback=0.0)
    imputed_df = imputer.with_indicators(records_df)
    train, test = train_test_moments(imputed_df, [*features, "weight"], split)
    model = fit_ols(train, features, "weight")
    with publish(spark, output_dir) as run:
        run.report(
            "model",
            {"test_rmse": compute_errors(model, test).rmse, **model.raw_terms()},
        )
    prediction_col = model.prediction().alias("predicted_weight")
    return imputed_df.select("line_id", "weight", split.side, prediction_col)


@job
def birth_knn_impute_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric columns from five nearest neighbours; write the table and return the fills.

    Approximate neighbours would suffice, but the spatially partitioned search is exact at any scale.
    """
    records_df = _read_valid_records(spark, data_dir, list(COLUMN_TYPES))
    imputer = KnnImputer(records_df, "line_id", NUMERIC_COLUMNS)
    fills_df = checkpoint_df(imputer.fills(records_df, "line_id"))
    with publish(spark, output_dir) as run:
        run.write_table("births", imputer.apply(records_df, "line_id", fills_df))
    return fills_df
