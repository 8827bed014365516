"""Exports for other teams and tools: ingested lines, train and test sets, and portable models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, struct

from tallyfit.functions.columns import Features, normalize_features
from tallyfit.operators.linear import INTERCEPT, LinearModel
from tallyfit.operators.scaling import Scaler
from tallyfit.operators.sparse import SparseEncoding
from tallyfit.operators.splits import Split
from tallyfit.session import checkpoint_df, collect_scalar
from tallyfit.sources.delimited import csv_field, write_lines
from tallyfit.sources.outputs import OpenRun, Run


def write_valid_and_rejected(
    run: OpenRun, parsed_df: DataFrame, name: str
) -> DataFrame:
    """Write valid lines as a table, and export rejected lines with their source and reason.

    Returns all lines without the lineage columns.
    """
    lines = checkpoint_df(parsed_df)
    lineage_cols = ["file_name", "line_no", "raw_line"]
    run.export(
        "refused",
        lines.filter("status != 'ok'").selectExpr("status AS reason", *lineage_cols),
    )
    run.write_table(name, lines.filter("status = 'ok'").drop("status", *lineage_cols))
    return lines.drop(*lineage_cols)


def export_train_test(
    run: OpenRun, df: DataFrame, split: Split, features: Features, label: str
) -> None:
    """Export the train and test features and labels separately, each with the join key."""
    for split_name, split_df in (("train", split.train(df)), ("test", split.test(df))):
        run.export(
            f"{split_name}_features",
            split_df,
            normalize_features([split.key]) | normalize_features(features),
        )
        run.export(f"{split_name}_labels", split_df, [split.key, label])


def export_encoded(
    run: OpenRun,
    name: str,
    df: DataFrame,
    passthrough_cols: Sequence[str],
    encoding: SparseEncoding,
) -> None:
    """Export a dense CSV with ``passthrough_cols`` and one named column per encoded feature.

    Each line is built as a string from the runs of zeros between its one-hot indicators, so the
    query plan stays narrow regardless of the number of features.
    """
    names_df = encoding.features.select(
        struct("feature_no", csv_field("name").alias("field"))
    )
    feature_names = collect_scalar(
        names_df.toDF("named"), "sort_array(collect_list(named)).field"
    )
    fields = [
        *map(csv_field, passthrough_cols),
        *(expr(f"string({x})") for x in encoding.numbers.values()),
    ]
    prev_indices = f"array_prepend(ones, {len(encoding.numbers) - 1}L)"
    next_indices = f"array_append(ones, {encoding.n_features}L)"
    zero_runs = f"zip_with({prev_indices}, {next_indices}, (a, b) -> repeat(',0', int(b - a - 1)))"
    lines = (
        encoding.apply(df)
        .select(
            concat_ws(",", *fields).alias("head"),
            expr("array_compact(feature_nos) ones"),
        )
        .selectExpr(f"concat(head, array_join({zero_runs}, ',1'))")
    )
    write_lines(
        lines, ",".join([*passthrough_cols, *feature_names]), f"{run.path}/{name}"
    )


def write_portable_model(run: OpenRun, model: LinearModel) -> None:
    """Write coefficients, scaler statistics and feature order as three JSON files keyed by name."""
    run.write_json("coefficients", {INTERCEPT: model.intercept, **model.coefficients})
    run.write_json("scaler", {"label": model.label, **asdict(model.scaler)})
    run.write_json("features", list(model.coefficients))


def read_portable_model(run: Run) -> LinearModel:
    """Load a model saved by :func:`write_portable_model`."""
    coefficients = run.read_json("coefficients")
    scaler_params = run.read_json("scaler")
    return LinearModel(
        {name: coefficients[name] for name in run.read_json("features")},
        coefficients[INTERCEPT],
        Scaler(scaler_params["centre"], scaler_params["scale"]),
        scaler_params["label"],
    )
