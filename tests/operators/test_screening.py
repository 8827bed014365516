"""Tests for high-cardinality feature selection, checked against fits on dense one-hot features."""

import numpy as np
import pandas as pd
import pytest

from tallyfit.operators import screening, sparse_fits
from tallyfit.operators.encoding import fit_levels
from tallyfit.operators.sparse import SparseEncoding, sparse_design
from tallyfit.operators.sparse_fits import fit_least_squares, fit_logistic
from tallyfit.session import create_small_df
from tests import brute_force as bf
from tests.brute_force import assert_close

NUMBERS = ["size", "noise"]
TEXTS = ["place", "kind"]
SCHEMA = (
    "size double, noise double, place string, kind string, price double, is_dear int"
)


@pytest.fixture(scope="module")
def homes() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(600, 2)), columns=NUMBERS)
    pdf["place"] = [f"p{code:02}" for code in rng.integers(0, 14, 600)]
    pdf["kind"] = rng.choice(np.array(["flat", "Flat", "loft", None]), 600)
    effects = pdf.place.map({"p03": 4, "p11": -5}).fillna(0) + 3 * (pdf.kind == "loft")
    pdf["price"] = 2 * pdf["size"] + effects + rng.normal(size=600)
    return pdf.assign(is_dear=(pdf.price > 1).astype(int))


def table(spark, pdf: pd.DataFrame):
    return create_small_df(
        spark, pdf.replace({np.nan: None}).to_dict("records"), SCHEMA
    ).coalesce(2)


def standardise_features(pdf: pd.DataFrame) -> pd.DataFrame:
    features = pdf[NUMBERS].join(bf.indicators(pdf, pdf, TEXTS, drop_first=True))
    return bf.fit_scaler(features)(features)


@pytest.mark.parametrize(
    ("label", "fit", "direct", "share", "keep", "dense_width"),
    [
        ("price", fit_least_squares, bf.slopes, 0, 14, 99),
        ("price", fit_least_squares, bf.slopes, 0.6, 3, 5),
        ("is_dear", fit_logistic, lambda x, y: bf.logistic(x, y)[1:], 0.6, 3, 99),
    ],
)
def test_each_elimination_step_refits_on_top_features_of_previous_step(
    spark, homes, monkeypatch, label, fit, direct, share, keep, dense_width
):
    monkeypatch.setattr(sparse_fits, "DENSE_WIDTH", dense_width)
    df = table(spark, homes)
    features = standardise_features(homes)
    with sparse_design(df, SparseEncoding.fit(df, NUMBERS, TEXTS), label) as design:
        steps = screening.eliminate_in_blocks(design, fit, keep, share)
    expected = bf.eliminate_in_blocks(
        features, lambda x: direct(x, homes[label]), keep, share
    )
    for step, weights in zip(steps, expected, strict=True):
        assert list(features.columns[step.feature_nos]) == list(weights.index)
        assert_close(step.slopes, weights, 1e-6)


def test_shortlist_contains_predictive_and_reference_levels(spark, homes):
    def get_shortlist(count: int) -> dict[str, list[str]]:
        shortlist = screening.shortlist_levels(
            df, NUMBERS, TEXTS, "price", fit_least_squares, count
        )
        return {name: levels.listed for name, levels in shortlist.items()}

    df = table(spark, homes.assign(price=homes.price.mask(homes.index < 9)))
    assert get_shortlist(3) == {
        "place": ["p00", "p03", "p11"],
        "kind": ["Flat", "loft"],
    }
    assert get_shortlist(15) == {
        name: levels.listed for name, levels in fit_levels(df, TEXTS).items()
    }
    with pytest.raises(ValueError, match="between 0 and 2000"):
        get_shortlist(2_001)


def test_later_duplicate_feature_is_eliminated_first(spark, homes):
    df = table(spark, homes.assign(noise=homes["size"]))
    with sparse_design(df, SparseEncoding.fit(df, NUMBERS, []), "price") as design:
        steps = screening.eliminate_in_blocks(design, fit_least_squares, keep=0)
    assert [step.feature_nos.tolist() for step in steps] == [[0, 1], [0], []]
    assert_close(steps[-1].intercept, homes.price.mean())


def test_f_score_is_null_for_constant_and_perfectly_correlated_features(spark):
    rows = [
        (1.0, n / 3, "all", kind, 5.0 * (kind == "a"), 0)
        for n, kind in enumerate("aabc")
    ]
    scores_df = screening.f_score_table(
        create_small_df(spark, rows, SCHEMA), NUMBERS, TEXTS, "price"
    )
    actual = {
        row.level_name or row.column_name: tuple(row[2:]) for row in scores_df.collect()
    }
    assert actual["size"] == actual["all"] == (4, None, None) and actual["a"] == (
        2,
        1,
        None,
    )
    assert_close(
        [actual["b"], actual["noise"]], [(1, -(3**-0.5), 1), (4, -(0.8**0.5), 8)]
    )
