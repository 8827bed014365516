"""Tests for model fits on collinear, separable and tiny inputs, and for partition invariance."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyfit.operators import blocks, distributions, logistic, metrics
from tallyfit.operators.classifier_search import CrossValidation, elimination_paths
from tallyfit.operators.diagnostics import coefficient_tests, qq_points
from tallyfit.operators.distributions import GroupedSample
from tallyfit.operators.linear import (
    LinearModel,
    compute_errors,
    fit_ols,
    variance_inflation,
)
from tallyfit.operators.logistic import (
    Objective,
    TrainingSamples,
    fit_logistic,
    logistic_trainer,
)
from tallyfit.operators.moments import Moments, moments
from tallyfit.operators.scaling import IDENTITY_SCALER
from tallyfit.operators.selection import rank_by_elimination
from tallyfit.session import checkpoint_df
from tests import brute_force as bf
from tests.brute_force import assert_close

FEATURES = ["a", "b", "c", "twice_a", "sum", "same"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    x = pd.DataFrame(
        rng.integers(0, [9, 900, 2], (300, 3)).astype(float), columns=list("abc")
    )
    y = x.a - x.b / 200 + rng.normal(size=300)
    return x.assign(
        twice_a=2 * x.a, sum=x.a + x.b, same=0.1, y=y, label=1 * (y > 3), id=x.index
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows).coalesce(2)


@pytest.fixture(scope="module")
def summary(table):
    return moments(table, [*FEATURES, "y"])


def test_moments_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = (
        spark.range(0, 1000, 1, 10)
        .where("id >= 300")
        .selectExpr("id + 1e12 AS x", "0.1D c")
    )
    actual = moments(df, ["x", "c"])
    assert actual.n == 700 and actual.mean[1] == 0.1 and actual.deviation[1] == 0
    assert_close(actual.deviation[0], np.arange(700).std())


def test_fit_recovers_from_cache_eviction(spark, table):
    with logistic_trainer(table, FEATURES, "label") as trainer:
        [before] = trainer.fit([Objective()])
        [cached_rdd] = spark.sparkContext._jsc.getPersistentRDDs().values()
        cached_rdd.unpersist(True)
        [after] = trainer.fit([Objective()])
    assert list(after.weights) == list(before.weights)


def test_null_features_raise_error(table):
    with pytest.raises(Exception, match="must be finite"):
        moments(table, {"x": "nullif(a, 3)"})


def test_subtracting_subset_moments_matches_remaining_rows():
    block = np.random.default_rng(0).normal(size=(50, 2))
    block[10:, 1] = 0.3
    total, removed, remaining = (
        Moments.of_block("xy", subset) for subset in (block, block[:10], block[10:])
    )
    assert_close(total.without(removed).scatter, remaining.scatter)
    assert total.without(removed).deviation[1] == 0


def test_collinear_fits_return_minimum_norm_solution(spark, summary, rows):
    x = rows[FEATURES]
    standardised = fit_ols(summary, FEATURES, "y")
    assert_close(
        list(standardised.coefficients.values()), bf.slopes(bf.fit_scaler(x)(x), rows.y)
    )
    assert_close(
        compute_errors(standardised, summary).rmse,
        bf.rmse(rows.y, bf.predict(x, rows.y, x)),
    )
    unscaled = fit_ols(summary, FEATURES, "y", IDENTITY_SCALER)
    assert_close(list(unscaled.coefficients.values()), bf.slopes(x, rows.y))
    no_intercept = fit_ols(
        summary, FEATURES[:4], "y", IDENTITY_SCALER, fit_intercept=False
    )
    assert_close(
        no_intercept.raw_weights(), [0, *np.linalg.lstsq(x.iloc[:, :4], rows.y)[0]]
    )
    coefficient_stats = coefficient_tests(spark, summary, FEATURES, "y").toPandas()
    assert_close(
        coefficient_stats.coefficient,
        np.linalg.pinv(np.c_[np.ones(len(x)), x], 1e-12) @ rows.y,
    )
    assert coefficient_stats.iloc[:, 2:].isna().all(axis=None)


def test_vif_is_nan_for_perfectly_collinear_features(summary):
    vifs = variance_inflation(summary.select(["a", "c", "twice_a"]), centred=True)
    assert math.isnan(vifs["a"]) and 1 <= vifs["c"] < 1.05


def test_missing_feature_is_scored_as_unscaled_zero(summary, table):
    model = LinearModel.from_dict(fit_ols(summary, ["a", "b"], "y").to_dict())
    predictions_df = table.select(
        model.prediction(["a"]), model.prediction({"a": "a", "b": "0"})
    )
    assert_close(*np.array(predictions_df.collect()).T)


@pytest.mark.parametrize(
    "label", ["label", "int(a > 4)", "1"], ids=["noisy", "separable", "one"]
)
def test_logistic_fit_minimises_penalised_loss(table, label):
    labelled_df = table.selectExpr(*FEATURES, f"{label} AS target")
    model = fit_logistic(
        labelled_df, FEATURES, "target", Objective(class_weights=(1.0, 3.0))
    )
    rows = labelled_df.toPandas()
    expected = bf.logistic(rows[FEATURES], rows.target, 1 + 2 * rows.target.to_numpy())
    assert_close(model.raw_weights(), expected, 1e-6)


def test_feature_elimination_is_exact_with_gradients_only(table, rows, monkeypatch):
    monkeypatch.setattr(logistic, "_HESSIAN_BUDGET", 0)
    with logistic_trainer(table, FEATURES, "label") as trainer:
        [path] = elimination_paths(trainer, trainer.fit([trainer.objective()]))
    x = bf.fit_scaler(rows[FEATURES])(rows)
    ranking = rank_by_elimination([fit.features for fit in path])
    assert ranking == bf.eliminate(x, lambda subset: bf.logistic(subset, rows.label))
    for fit in path:
        assert_close(fit.weights, bf.logistic(x[list(fit.features)], rows.label))


def test_feature_selection_is_independent_of_hessian_budget(table, monkeypatch):
    results = []
    with logistic_trainer(
        table, FEATURES, "label", TrainingSamples.cross_validation("id % 3", 3)
    ) as trainer:
        for budget in (0, 10**9):
            monkeypatch.setattr(logistic, "_HESSIAN_BUDGET", budget)
            results.append(CrossValidation(trainer, 3).eliminate(keep=1))
    assert results[0] == results[1]


def test_roc_auc_counts_ties_as_half(table, rows):
    positives = rows.a[rows.label == 1].to_numpy()
    negatives = rows.a[rows.label == 0].to_numpy()
    expected = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert_close(metrics.roc_auc(table, "label", "a").first().auc, expected)
    assert metrics.roc_curves(table.where("label = 1"), "label", "a", ["c"]).isEmpty()


@pytest.mark.parametrize(
    ("a", "b", "wanted"),
    [
        ("id % 3", "-(id % 3)", (1, 1)),
        ("0", "0", (1, 1)),
        ("id", "id", (1, 1)),
        ("0", "id", (0, 0)),
        ("0", "int(NULL)", (np.nan, np.nan)),
    ],
)
def test_clustering_agreement_edge_cases(spark, a, b, wanted):
    df = spark.range(12).selectExpr(f"{a} AS a", f"{b} AS b")
    assert_close(metrics.clustering_agreement(df, "a", "b").first()[-2:], wanted)


def test_median_qq_point_is_exactly_zero(spark):
    for n in (1, 5):
        points_df = qq_points(
            spark.range(n).selectExpr("double(id) AS x"), "x"
        ).orderBy("place")
        assert points_df.collect()[n // 2].normal_quantile == 0


def test_unbounded_likelihoods_are_reported(spark):
    base_values = [1.0, 2.0, 9.0]
    groups = {
        "few": base_values,
        "fine": [*base_values, 4.0],
        "heaped": base_values + [5.0] * 9,
    }
    rows = [
        (name, x) for name, values in groups.items() for x in [*values, None, math.inf]
    ]
    sample = GroupedSample(spark.createDataFrame(rows, "g string, x double"), "g", "x")
    fits = (
        sample.fit(["gamma", "t"], min_distinct=4).toPandas().set_index(["g", "family"])
    )
    assert list(fits.index[~fits.converged]) == [("heaped", "t")] and len(fits) == 4
    assert fits.loc[("heaped", "t"), "fit_shapes":"p_value"].isna().all()
    assert (
        fits.outcome["heaped", "t"] == "no_maximum"
        and fits.outcome["fine", "gamma"] == "on_bound"
    )


def test_fits_handle_narrow_peak_and_large_offset(spark):
    low_cluster = [-1.2, -0.5, 0.0, 0.1, 0.4, 0.9, 1.5]
    high_cluster = [99.0, 99.5, 100.0, 100.3, 101.0]
    rows = [("peaks", x) for x in low_cluster + high_cluster] + [
        ("offset", 1e9 + x) for x in (0, 0.1, 0.5, 3)
    ]
    sample = GroupedSample(spark.createDataFrame(rows, "g string, x double"), "g", "x")
    fits = (
        sample.fit(["gamma", "t"], min_distinct=4).toPandas().set_index(["g", "family"])
    )
    assert fits.fit_scale["peaks", "t"] < 5 and np.isfinite(fits.log_likelihood).all()


def test_large_group_fit_recovers_true_parameters(spark):
    x = 10 + 2 * np.random.default_rng(0).gamma(3, size=40_000)
    sample = GroupedSample(
        spark.createDataFrame(pd.DataFrame({"g": 1, "x": x})), "g", "x"
    )
    fits_df = checkpoint_df(sample.fit(["gamma", "norm"], min_distinct=4))
    best_fit = fits_df.where("place = 1").first()
    assert best_fit.family == "gamma" and best_fit.p_value > 0.05
    assert_close(
        [*best_fit.fit_shapes, best_fit.fit_location, best_fit.fit_scale],
        [3, 10, 2],
        0.02,
    )
    curve = sample.densities(fits_df, 80).where("family = 'gamma'").toPandas()
    assert (
        curve.n.sum() == len(x)
        and (curve.density - curve.fitted_density).abs().max() < 0.01
    )


def test_very_large_group_converges_on_raw_values_despite_poor_initial_estimate(
    spark, monkeypatch
):
    x = 3 * np.random.default_rng(0).standard_t(4, size=150_000)
    sample = GroupedSample(
        spark.createDataFrame(pa.table({"g": [1] * len(x), "x": x})), "g", "x"
    )
    monkeypatch.setattr(distributions, "BINS_PER_LOGIT", 0.5)
    fit = sample.fit(["t"], min_distinct=4).first()
    true_log_likelihood = np.sum(math.log(3 / 8 / 3) - 2.5 * np.log1p((x / 3) ** 2 / 4))
    assert (
        fit.outcome == "maximum"
        and fit.log_likelihood > true_log_likelihood - 2e-5 * len(x)
    )
    assert_close([*fit.fit_shapes, fit.fit_scale], [4, 3], 0.03)


def test_small_groups_converge_without_a_data_pass_per_iteration(spark, monkeypatch):
    x = 3 * np.random.default_rng(0).standard_t(4, size=3_000)
    sample = GroupedSample(
        spark.createDataFrame(pa.table({"g": [1] * len(x), "x": x})), "g", "x"
    )
    monkeypatch.setattr(distributions, "BINS_PER_LOGIT", 0.5)
    monkeypatch.setattr(
        distributions, "_step", lambda *_: pytest.fail("a pass for one step")
    )
    fit = sample.fit(["t"], min_distinct=4).first()
    true_log_likelihood = np.sum(math.log(3 / 8 / 3) - 2.5 * np.log1p((x / 3) ** 2 / 4))
    assert fit.outcome == "maximum" and fit.log_likelihood > true_log_likelihood
