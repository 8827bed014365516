"""Compare the car, birth, campaign and spectra models with in-memory reference fits."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tallyfit.definitions import load_query
from tallyfit.operators.tiling import DEFAULT_LIMITS
from tallyfit.plans.births import records
from tallyfit.plans.campaign import response
from tallyfit.plans.cars import adverts
from tallyfit.sources.outputs import get_latest_run
from tests import brute_force as bf
from tests.brute_force import assert_close


def test_car_price_models(run, defined):
    actual = run(adverts.car_price_model).set_index("advert_id").sort_index()
    cars = defined("cleaned_adverts").set_index("advert_id").sort_index().dropna()
    bf.assert_holdout(actual, 0.2)
    year_columns = ["2013_before", *map(str, range(2014, 2021))]
    cars = cars.join(
        pd.get_dummies(cars.year_level, dtype=float).reindex(columns=year_columns)
    ).fillna(0)
    code_columns = ["transmission_code", "fuel_code"]
    train = cars[actual.side == "train"]
    for name, features in {
        "basic": ["engine_size", "model_year"],
        "coded": ["engine_size", "model_year", *code_columns],
        "binned": ["engine_size", *code_columns, *year_columns],
    }.items():
        assert_close(
            actual[f"predicted_{name}"], bf.predict(train[features], train.price, cars)
        )


@pytest.fixture(scope="module")
def births(defined):
    return (
        defined("parsed_births")
        .query("status == 'ok'")
        .set_index("line_id")
        .sort_index()
    )


def test_birth_weight_model(run, births):
    actual = run(records.birth_weight_model).set_index("line_id").sort_index()
    rows = births.dropna(subset=["weight", "gestation"])
    train = actual.side == "train"
    bf.assert_holdout(actual, 0.2)
    fill_values = {
        "dad_age": bf.mode(rows.dad_age[train]),
        "mom_educ": rows.mom_educ[train].mean(),
        "prenatal_start": rows.prenatal_start[train].median(),
    }
    missing_indicators = rows[list(fill_values)].isna().astype(float).add_prefix("m_")
    x = rows[["gestation", *fill_values]].fillna(fill_values).join(missing_indicators)
    assert_close(actual.predicted_weight, bf.predict(x[train], rows.weight[train], x))


def test_missing_birth_values_are_imputed_from_nearest_neighbours(
    spark, run, births, tmp_path
):
    actual = run(records.birth_knn_impute_approx, output_dir=str(tmp_path))
    numeric = births[records.NUMERIC_COLUMNS]
    is_nearest = []
    assert len(actual) == numeric.isna().to_numpy().sum()
    for line_id, column, value, donors in actual.itertuples(index=False):
        candidates = numeric.dropna(subset=column)
        distances = bf.mean_squared_distances(
            numeric.loc[line_id].to_numpy(), candidates.to_numpy()
        )
        distances = pd.Series(distances, candidates.index).dropna()
        assert list(donors) == sorted(set(donors)) and len(donors) == min(
            5, len(distances)
        )
        assert_close(
            value,
            (candidates.loc[donors] if len(donors) else candidates)[column].mean(),
        )
        is_nearest += list(distances[donors] <= distances.nsmallest(5).max())
    assert all(is_nearest)
    imputed = (
        get_latest_run(spark, str(tmp_path))
        .read_table("births")
        .toPandas()
        .set_index("line_id")
    )
    fill_values = actual.pivot(
        index="line_id", columns="column_name", values="imputed_value"
    )
    assert_close(
        imputed.sort_index()[records.NUMERIC_COLUMNS], numeric.fillna(fill_values)
    )


def test_broadcast_and_partitioned_knn_impute_same_values(
    spark, run, data_dir, monkeypatch
):
    broadcast_result = run(records.birth_knn_impute_approx)
    monkeypatch.setitem(vars(DEFAULT_LIMITS), "broadcast_queries", 0)
    monkeypatch.setitem(vars(DEFAULT_LIMITS), "cell_donors", 64)
    partitioned_result = (
        records.birth_knn_impute_approx(spark, data_dir).toArrow().to_pandas()
    )
    bf.assert_same_rows(partitioned_result, broadcast_result)


def test_chi2_scores_with_thousands_of_levels(spark, tmp_path):
    template = '30;"job {}";"s";"n";"no";"no";"no";"p";"may";"mon";{};1;999;0;"";1;93;-4;1;5e3;"{}"'
    lines = [
        template.format(n % 2_300, n % 9, "no" if n % 7 else "yes").encode()
        for n in range(3_000)
    ]
    line_numbers = np.arange(2, 3_002, dtype="int32")
    table = {
        "line_id": range(3_000),
        "file_name": "a",
        "line_no": line_numbers,
        "raw_line": lines,
    }
    pd.DataFrame(table).to_parquet(tmp_path / "campaign_lines.parquet")
    connection = duckdb.connect()
    connection.register("campaign_lines", pd.DataFrame(table))
    actual = response.campaign_chi2_scores(spark, str(tmp_path)).toArrow().to_pandas()
    bf.assert_same_rows(actual, connection.sql(load_query("chi2_scores")).df())
    assert len(actual) > 2_300


@pytest.fixture(scope="module")
def calls(defined):
    return defined("parsed_calls").set_index("line_id").sort_index()


def test_rejected_lines_keep_source_metadata(spark, run, calls, tmp_path):
    run(response.campaign_ingest, output_dir=str(tmp_path))
    latest_run = get_latest_run(spark, str(tmp_path))
    schema = "reason string, file_name string, line_no int, raw_line string"
    reasons = latest_run.read_csv("refused", schema).dropna().toPandas().reason
    assert sorted(reasons) == sorted(calls.status[calls.status != "ok"])
    assert latest_run.read_table("calls").count() == (calls.status == "ok").sum()


def test_response_models(run, calls):
    actual = run(response.campaign_response_models).set_index("line_id").sort_index()
    rows = calls.dropna(subset=response.NUMBERS)
    train = actual.side == "train"
    bf.assert_holdout(actual, 0.25)
    one_hot = bf.indicators(rows, rows[train], response.CATEGORIES, drop_first=False)
    x = rows[response.NUMBERS].join(one_hot)
    y = rows.subscribed[train]
    rankings = {
        "chi2": bf.rank_by_score(
            bf.chi2_scores(bf.fit_scaler(x[train], "minmax")(x[train]), y)
        ),
        "rfe": bf.eliminate(x[train], lambda x_subset: bf.logistic(x_subset, y)),
    }
    for name, ranking in rankings.items():
        expected = bf.predict_proba(bf.logistic(x.loc[train, ranking[:15]], y), x)
        assert_close(actual[f"probability_{name}"], expected, 1e-6)


def test_oversampling_approximates_balanced_class_weights(run, calls):
    actual = run(response.campaign_smote_compare).set_index("line_id").sort_index()
    x = calls[response.OVERSAMPLING_FEATURES].dropna()
    train = actual.side == "train"
    y = actual.subscribed[train]
    unweighted_fit = bf.logistic(x[train], y, free_intercept=True)
    weighted_fit = bf.logistic(
        x[train], y, bf.balanced_sample_weights(y), free_intercept=True
    )
    assert_close(actual.probability_before, bf.predict_proba(unweighted_fit, x), 1e-6)
    assert (
        actual.probability_after - bf.predict_proba(weighted_fit, x)
    ).abs().mean() < 0.1


@pytest.fixture(scope="module")
def spectra(sql):
    rows = sql(
        "SELECT * FROM milk_spectra WHERE len(absorbance) = 64 ORDER BY reading_id"
    )
    return bf.finite(pd.DataFrame(np.stack(rows.absorbance), rows.reading_id)).dropna()
