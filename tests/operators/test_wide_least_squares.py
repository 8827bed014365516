"""Tests for least squares with one high-cardinality column, against the dense design matrix."""

import numpy as np
import pandas as pd
import pytest

from tallyfit.operators.sparse import SparseDesign, SparseEncoding, sparse_design
from tallyfit.operators.sparse_fits import DENSE_WIDTH, fit_least_squares


@pytest.fixture
def vector_passes(monkeypatch) -> list[int]:
    """Record the design width of each pass that collects a per-feature vector to the driver."""
    widths = []
    original_products = SparseDesign.products

    def products_spy(design, *args):
        widths.append(design.width)
        return original_products(design, *args)

    monkeypatch.setattr(SparseDesign, "products", products_spy)
    return widths


@pytest.mark.parametrize("kept", ["true", "place NOT IN ('p0', 'p7') AND town != 't3'"])
def test_finds_minimum_norm_solution_in_one_vector_pass(spark, vector_passes, kept):
    rng = np.random.default_rng(4)
    place = np.concatenate(
        [np.arange(300), rng.integers(0, 300, 900), np.full(400, 11)]
    )
    pdf = pd.DataFrame(
        {"size": rng.normal(1e4, 3, len(place)), "altitude": place % 17 * 0.1}
    )
    pdf = pdf.assign(twice=2 * pdf["size"], constant=5.0)
    codes = {"town": place % 5, "place": place, "kind": rng.integers(0, 4, len(place))}
    categoricals = {
        name: [f"{name[0]}{code}" for code in values] for name, values in codes.items()
    }
    price = pdf["size"] + place % 23 + codes["kind"] + rng.normal(size=len(place))
    df = spark.createDataFrame(pdf.assign(**categoricals, price=price))
    encoding = SparseEncoding.fit(df, list(pdf), list(categoricals))
    with sparse_design(df.where(kept), encoding, "price") as full_design:
        for design in (
            full_design,
            full_design.narrowed(full_design.widest_category[5:]),
        ):
            weights = fit_least_squares(design)
            dense_matrix = np.vstack(
                design.dense_sums(lambda z, labels: [np.hstack([labels, z])])
            )
            expected = np.linalg.lstsq(dense_matrix[:, 1:], dense_matrix[:, 0], 1e-9)[0]
            assert design.width > DENSE_WIDTH and vector_passes.count(design.width) == 1
            np.testing.assert_allclose(weights, expected, 0, 1e-8)
