"""Tests for one-hot encoded models, on the standard tables and with up to 20,000 levels."""

import csv
import math
import os
import shutil
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from tallyfit.operators import sparse_fits
from tallyfit.plans.campaign import response
from tallyfit.plans.credit import champion, evaluation, preparation, selection
from tallyfit.plans.price import location, log_model
from tallyfit.plans.price.preparation import listing_split
from tallyfit.sources.outputs import get_latest_run
from tallyfit.sources.tables import APPLICANT_NUMERIC_COLUMNS
from tests import brute_force as bf
from tests.brute_force import assert_close

NUMBERS = list(location.NUMERIC_COLUMNS)
TEXTS = list(location.CATEGORICAL_COLUMNS)


def write_derived_table(data_path: Path, scale: str, table: str, query: str) -> str:
    """Write the result of ``query`` as ``table`` and return the data directory.

    The query reads the source table through the ``given`` CTE.
    """
    source_path = f"{os.environ['TEST_DATA_DIR']}/{scale}/{table}.parquet"
    duckdb.sql(
        f"COPY (WITH given AS (FROM '{source_path}') {query}) TO '{data_path}/{table}.parquet'"
    )
    shutil.copy(Path(source_path).with_stem("property_groups"), data_path)
    return str(data_path)


def read_csv_output(path: str) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV part files and their combined data rows."""
    files = [
        list(csv.reader(part.open(newline=""))) for part in Path(path).glob("part-*")
    ]
    [header] = {tuple(rows[0]) for rows in files if rows}
    return list(header), [row for rows in files for row in rows[1:]]


def location_features(train: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
    categorical = some[TEXTS].fillna(train[TEXTS].apply(bf.mode))
    numeric = bf.finite(some[NUMBERS]).fillna(bf.finite(train[NUMBERS]).median())
    return numeric.join(bf.indicators(categorical, train, TEXTS, drop_first=True))


@pytest.mark.parametrize("dense_width", [0, 10_000])
def test_location_model_matches_minimum_norm_least_squares(
    spark, data_dir, sql, monkeypatch, tmp_path, dense_width
):
    monkeypatch.setattr(sparse_fits, "DENSE_WIDTH", dense_width)
    actual = location.price_location_model(spark, data_dir, str(tmp_path)).toPandas()
    rows = actual.merge(
        sql("SELECT DISTINCT * EXCLUDE (price) FROM listings"), validate="1:1"
    )
    train = rows[rows.side == "train"]
    build_features = partial(location_features, train)
    x = build_features(train)
    assert set(actual.n_features) == {x.shape[1]}
    assert_close(
        rows.predicted_price, bf.predict(x, train.price, build_features(rows)), 1e-6
    )
    [report], test = (
        get_latest_run(spark, str(tmp_path)).read_json("test_error"),
        actual[actual.side == "test"],
    )
    assert_close(report["rmse"], bf.rmse(test.price, test.predicted_price))

    scored = location.price_location_score(spark, data_dir, str(tmp_path)).toPandas()
    feed = sql("SELECT DISTINCT * FROM listing_feed").merge(
        scored, "left", validate="1:1"
    )
    assert_close(
        feed.predicted_price, bf.predict(x, train.price, build_features(feed)), 1e-6
    )


def test_logistic_fit_with_twenty_thousand_levels(spark, tmp_path):
    finite_filter = " AND ".join(
        f"isfinite({name})" for name in APPLICANT_NUMERIC_COLUMNS
    )
    purpose_expr = (
        "'p' || (row_number() OVER (ORDER BY application_id) % 20000) AS purpose"
    )
    query = f"SELECT * REPLACE ({purpose_expr}, '<1' AS employment) FROM given WHERE {finite_filter}"
    input_dir = write_derived_table(tmp_path, "sf0.1", "credit_applications", query)
    terms = evaluation.credit_logistic_fit(spark, input_dir).toPandas()
    rows = preparation.prepare_full_dataset(spark, input_dir, needed=()).rows.toPandas()
    assert terms.term.nunique() > 20_000

    # The loss is 1-strongly convex, so the gradient norm bounds the error of every coefficient.
    for weighting, cost in evaluation.CLASS_WEIGHT_SCHEMES.items():
        beta = terms[terms.weighting == weighting].set_index("term").coefficient
        x = bf.fit_scaler(rows[list(preparation.NUMERIC_FEATURES)])(rows).assign(
            const=1.0
        )
        indicators = (
            rows.select_dtypes(object)
            .apply(lambda levels: f"{levels.name}_" + levels)
            .stack()
        )
        indicators = indicators[indicators.isin(beta.index)].droplevel(1)
        freq = indicators.value_counts() / len(rows)
        unscaled_beta = beta[freq.index] / np.sqrt(freq * (1 - freq))
        effects = (
            indicators.map(unscaled_beta)
            .groupby(level=0)
            .sum()
            .reindex(rows.index, fill_value=0)
        )
        probability = 1 / (
            1 + np.exp(-(x @ beta[x.columns] + effects - unscaled_beta @ freq))
        )
        residuals = (probability - rows.risk_class) * np.where(
            rows.risk_class == 1, cost, 1
        )
        by_level = (
            residuals[indicators.index].groupby(indicators.to_numpy()).sum()
            - freq * residuals.sum()
        )
        gradient = (
            pd.concat([residuals @ x, by_level / np.sqrt(freq * (1 - freq))]) + beta
        )
        assert np.linalg.norm(gradient) < 1e-6


def test_feature_files_have_one_named_column_per_level_at_high_cardinality(
    spark, tmp_path
):
    purpose_expr = "'say \"' || application_id || '\",' || chr(10) AS purpose"
    query = f"SELECT * REPLACE ({purpose_expr}) FROM given LIMIT 2300"
    input_dir = write_derived_table(tmp_path, "sf0.01", "credit_applications", query)
    output_dir = f"{tmp_path}/out"
    actual = (
        preparation.credit_features(spark, input_dir, output_dir)
        .toPandas()
        .set_index("application_id")
    )
    header, rows = read_csv_output(f"{get_latest_run(spark, output_dir).path}/features")
    written = pd.DataFrame(np.array(rows, float), columns=header).set_index(
        "application_id"
    )
    written = written.loc[actual.index]
    assert set(actual.n_features) == {len(header) - 2} and len(header) > 2_300
    assert_close(written.iloc[:, :6], actual.iloc[:, :6])
    one_hot = written.iloc[:, 6:]
    assert [sorted(one_hot.columns[row == 1]) for row in one_hot.values] == [
        *map(list, actual.indicators)
    ]


def test_log_price_model_with_thousands_of_collinear_levels(spark, tmp_path):
    bucket_expr = "(hash(listing_id) % 1200)::INT"
    synthetic_columns = f"'c' || {bucket_expr} AS city, 'b' || {bucket_expr} AS bed_type, 9e0 + {bucket_expr} AS price"
    query = f"SELECT * REPLACE ({synthetic_columns}) FROM given"
    input_dir = write_derived_table(tmp_path, "sf0.01", "listings", query)
    output_dir = f"{tmp_path}/out"
    actual = log_model.log_price_model(spark, input_dir, output_dir).toPandas()
    seen_in_train = actual[
        actual.log_price.isin(actual.log_price[actual.side == "train"])
    ]
    assert_close(
        seen_in_train.predicted_log, seen_in_train.log_price.clip(0, math.log(2001))
    )
    header, rows = read_csv_output(
        f"{get_latest_run(spark, output_dir).path}/test_features"
    )
    assert (
        len(header) > 2_400
        and [*map(len, rows)] == [len(header)] * (actual.side == "test").sum()
    )


def test_location_elimination(spark, data_dir, sql, run, tmp_path):
    actual = location.price_location_elimination(
        spark, data_dir, 8, 0.5, str(tmp_path)
    ).toPandas()
    listings = sql("SELECT DISTINCT * FROM listings")
    rows = run(listing_split)[["listing_id", "side"]].merge(listings, validate="1:1")
    train, test = (rows[rows.side == side] for side in ("train", "test"))
    build_features = partial(location_features, train)
    x = build_features(train)
    fits = bf.eliminate_in_blocks(
        bf.fit_scaler(x)(x), lambda z: bf.slopes(z, train.price), 8, 0.5
    )

    last_weights = pd.concat(
        fit.to_frame("weight").assign(n=len(fit)) for fit in reversed(fits)
    )
    last_weights = last_weights[~last_weights.index.duplicated()]
    actual = actual.sort_values("place")
    assert list(actual.column_name + ("_" + actual.level_name).fillna("")) == list(
        last_weights.index
    )
    assert list(actual.place) == list(range(1, len(last_weights) + 1))
    assert_close(actual[["last_weight", "last_model_size"]], last_weights, 1e-6)

    predictions = (
        bf.predict(x[fit.index], train.price, build_features(test)) for fit in fits
    )
    errors = [
        (len(fit), bf.rmse(test.price, predicted))
        for fit, predicted in zip(fits, predictions)
    ]
    assert_close(
        pd.DataFrame(get_latest_run(spark, str(tmp_path)).read_json("test_errors")),
        errors,
        1e-6,
    )
    scored = location.price_location_score(spark, data_dir, str(tmp_path)).toPandas()
    feed = sql("SELECT DISTINCT * FROM listing_feed").merge(
        scored, "left", validate="1:1"
    )
    expected = bf.predict(x[fits[-1].index], train.price, build_features(feed))
    assert_close(feed.predicted_price, expected, 1e-6)


def test_location_rankings_on_empty_table(spark, tmp_path):
    input_dir = write_derived_table(
        tmp_path, "sf0.001", "listings", "FROM given LIMIT 0"
    )
    scores = location.price_location_f_scores(spark, input_dir).toPandas()
    ranking = location.price_location_elimination(spark, input_dir, keep=2).toPandas()
    assert sorted(scores.column_name) == sorted(NUMBERS) and scores.f_rank.isna().all()
    assert list(ranking.sort_values("place").column_name) == NUMBERS


def test_shortlist_finds_predictive_level_at_high_cardinality(spark, tmp_path):
    is_predictive = "risk_class = 1 AND hash(application_id) % 3 = 0"
    purpose_expr = f"if({is_predictive}, 'telling', 'p' || application_id) AS purpose"
    query = f"SELECT * REPLACE ({purpose_expr}) FROM given LIMIT 2400"
    input_dir = write_derived_table(tmp_path, "sf0.01", "credit_applications", query)
    with pytest.raises(ValueError, match="shortlist"):
        selection.credit_rank_fusion(spark, input_dir)
    actual = selection.credit_rank_fusion(spark, input_dir, shortlist=40).toPandas()
    assert len(actual) == 40 + len(preparation.CategoryVocabulary({}).features())
    assert actual.set_index("place").feature[1] == "purpose_telling"


def test_champion_model_is_selected_and_saved_with_shortlist(spark, data_dir, tmp_path):
    actual = champion.credit_champion_model(
        spark, data_dir, str(tmp_path), shortlist=4
    ).toPandas()
    levels = get_latest_run(spark, str(tmp_path)).read_json("levels").values()
    assert (
        sum(
            len(set(column_levels["listed"]) - {column_levels["first"]})
            for column_levels in levels
        )
        == 4
    )
    assert actual.probability.between(0, 1).all() and actual.probability.nunique() > 1


@pytest.mark.parametrize(
    "job", [log_model.log_price_sweep, response.campaign_response_models]
)
def test_shortlist_covering_all_levels_does_not_change_results(run, job):
    bf.assert_same_rows(run(job, shortlist=500), run(job))
