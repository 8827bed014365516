"""Tests for column selection and fitted preprocessing: imputation, encoding and scaling."""

import math

import numpy as np
import pytest

from tallyfit.operators import encoding, relational
from tallyfit.operators.binning import histograms
from tallyfit.operators.imputation import Imputer
from tallyfit.operators.outliers import flag_percentile_outliers, zscore_outliers
from tallyfit.operators.power_transform import BoxCox
from tallyfit.operators.profile import crosstab, describe_numeric
from tallyfit.operators.scaling import fit_scalers
from tallyfit.operators.trends import correlation_matrix
from tests.brute_force import assert_close

NUMERIC_COLUMNS = ["Avg. Size", "same", "empty"]


@pytest.fixture(scope="module")
def table(spark):
    sizes = [1.0, 2.0, 2.0, 9.0, None, math.nan, math.inf]
    levels = ["b", "B", "b", "B", None, "a'", None]
    rows = [
        (10 - i, *values, 0.1, None, True)
        for i, values in enumerate(zip(sizes, levels))
    ]
    schema = "id bigint, `Avg. Size` double, `x.y` string, same double, empty double, on boolean"
    return spark.createDataFrame(rows, schema)


def test_column_selection_and_schema_alignment(table):
    assert relational.select_by_type(table, "number").columns == [
        "id",
        *NUMERIC_COLUMNS,
    ]
    assert relational.drop_column_range(table, "Avg. Size", "empty").columns == [
        "id",
        "on",
    ]
    assert relational.drop_incomplete(table.drop("empty")).count() == 4
    target_schema = {"new": "int", "Avg. Size": "string", "other": "string"}
    assert relational.align_schema(table, target_schema, {"new": 0}).first() == (
        0,
        "1.0",
        None,
    )
    with pytest.raises(ValueError, match="new"):
        relational.align_schema(table, target_schema, required=["new"])


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 3.5), ("median", 2.0), ("mode", 2.0)]
)
def test_imputer_fills_and_flags_missing_values(table, strategy, fill):
    strategies = {"Avg. Size": strategy, "empty": strategy, "x.y": "mode"}
    imputer = Imputer.fit(table, strategies, fallback=0.0)
    assert imputer.values == {"Avg. Size": fill, "empty": 0.0, "x.y": "B"}
    imputed = imputer.with_indicators(table).toPandas()
    assert list(imputed["m_Avg. Size"]) == [0] * 4 + [1] * 3
    assert list(imputed["imp_Avg. Size"]) == [1, 2, 2, 9, fill, fill, fill]


def test_one_hot_is_case_sensitive_and_ignores_unseen_levels(table):
    one_hot = encoding.OneHotEncoding.fit(table.where("id > 5"), ["x.y"])
    assert list(one_hot.features()) == ["x.y_B", "x.y_b"]
    indicators = table.selectExpr(*one_hot.features().values()).collect()
    assert indicators == [(0, 1), (1, 0), (0, 1), (1, 0), (0, 0), (0, 0), (0, 0)]


def test_one_hot_raises_above_max_levels_instead_of_truncating(spark):
    session = spark.newSession()
    names_df = session.range(2_001).selectExpr("string(id) AS name")
    with pytest.raises(ValueError, match="levels"):
        encoding.OneHotEncoding.fit(names_df, ["name"])
    assert encoding.fit_levels(names_df, ["name"], ["name_7"]) == {
        "name": (2_001, "0", "0", ["7"])
    }
    session.conf.set("spark.tallyfit.maxLevels", 3_000)
    assert len(encoding.OneHotEncoding.fit(names_df, ["name"]).features()) == 2_001


def test_target_and_first_seen_encodings(table):
    target_encoding = encoding.fit_target_encoding(
        table, "x.y", "Avg. Size", "mean", statistic="mean"
    )
    encoded_df = encoding.encode_by_first_seen(
        target_encoding.attach(table), "id", {"x.y": "code"}
    )
    actual = (
        encoded_df.select("`x.y`", "mean", "code").distinct().orderBy("code").collect()
    )
    assert actual == [(None, None, 0), ("a'", None, 1), ("B", 5.5, 2), ("b", 1.5, 3)]


def test_crosstab(table):
    actual = crosstab(table, "x.y", "Avg. Size", [2.0, 9.0])
    expected = {
        ("B", 1, 1, 0, 0),
        ("a'", 0, 0, 1, 0),
        ("b", 1, 0, 1, 0),
        (None, 0, 0, 1, 1),
    }
    assert (
        set(actual.collect()) == expected
        and sum(sum(row[1:]) for row in expected) == table.count()
    )


def test_scalers_round_trip_and_map_constants_to_zero(table):
    x = np.array([1, 2, 2, 9])
    expected = {
        "standard": (x - 3.5) / x.std(),
        "minmax": (x - 1) / 8,
        "robust": (x - 2) / 2,
    }
    for method, scaler in fit_scalers(table, NUMERIC_COLUMNS).items():
        scaled_df = scaler.apply(table)
        assert_close(
            scaled_df.toPandas()["Avg. Size"], [*expected[method], *[np.nan] * 3]
        )
        assert set(scaled_df.toPandas().same) == {0}
        assert_close(scaler.invert(scaled_df).toPandas()["Avg. Size"][:4], x)


def test_profiling_handles_constant_and_all_null_columns(table):
    stats = {
        row.column_name: row
        for row in describe_numeric(table, NUMERIC_COLUMNS).collect()
    }
    assert stats["same"].std_sample == 0 and stats["empty"][1:] == (0, *[None] * 10)
    bins = histograms(table, ["same", "empty"], 2).orderBy("bin_no").collect()
    assert_close([row[2:] for row in bins], [(-0.4, 0.1, 0, 0), (0.1, 0.6, 7, 2)])
    pairs = {
        row[:2]: row[2:] for row in correlation_matrix(table, NUMERIC_COLUMNS).collect()
    }
    assert pairs["same", "Avg. Size"] == (4, 0, None) and pairs["empty", "same"] == (
        0,
        None,
        None,
    )
    assert pairs["Avg. Size", "Avg. Size"] == (4, pytest.approx(41 / 3), 1)


def test_zscore_and_percentile_outliers(table):
    assert [
        row[:3] for row in zscore_outliers(table, "id", NUMERIC_COLUMNS, 1).collect()
    ] == [(7, "Avg. Size", 9.0)]
    flagged = flag_percentile_outliers(table, "Avg. Size", 0.4, 0.9).toPandas()
    assert list(flagged.verdict) == ["low", "on_bound", "on_bound", "high"]
    assert_close(flagged["clipped_Avg. Size"], [2, 2, 2, 6.9])


@pytest.mark.parametrize("power", [-0.7, 0.0, 9.0])
def test_box_cox_recovers_power_and_round_trips(spark, power):
    normal = np.random.default_rng(0).normal(0, 0.25 / max(abs(power), 0.3), 20_000)
    base = 1 + power * normal
    skewed = base[base > 0] ** (1 / power) if power else np.exp(normal)
    df = spark.createDataFrame([(y,) for y in skewed.tolist()], "y double")
    transform = BoxCox.fit(df, "y")
    assert transform.shift == 0 and transform.power == pytest.approx(
        power, rel=0.05, abs=0.03
    )
    restored_df = df.selectExpr(transform.inverse_sql(transform.forward_sql("y")))
    assert_close(restored_df.toPandas().squeeze(), skewed)


def test_box_cox_round_trips_with_large_negative_power(spark):
    prices = 100 + np.random.default_rng(0).exponential(10, 1_400)
    df = spark.createDataFrame([(y,) for y in prices.tolist()], "y double")
    transform = BoxCox.fit(df, "y")
    restored_df = df.selectExpr(transform.inverse_sql(transform.forward_sql("y")))
    assert transform.power < -6
    assert_close(restored_df.toPandas().squeeze(), prices, 1e-12)


def test_box_cox_handles_constant_input_and_out_of_range_inverse(table):
    assert BoxCox.fit(table.selectExpr("-same AS y"), "y") == BoxCox(-0.1 - 1e-6, 1.0)
    assert table.selectExpr(BoxCox(0.0, 0.5).inverse_sql("-3")).first() == (None,)
