"""Tests for whitening, checked against NumPy's symmetric eigensolver and exact integer math."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import jobs
from tallyfit.llm.whitening import Whitening, orthogonalize_columns, pivoted_cholesky
from tallyfit.sources.outputs import get_latest_run
from tests.llm.cases import collect_sorted, table

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1, None, 2],
    [math.nan, 0, 0],
    [0, math.inf, 0],
    [0, 0, -math.inf],
    [1.0],
]


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 40), st.integers(1, 33), st.integers(0, 10**6))
def test_orthogonalized_cholesky_factor_yields_eigenpairs_for_any_rank(n, n_dims, seed):
    points = np.random.default_rng(seed).integers(-99, 99, (n, n_dims))
    centred = points - points.mean(0)
    scatter = centred.T @ centred
    factor = orthogonalize_columns(pivoted_cholesky(scatter))
    eigenvalues = np.square(factor).sum(0)
    assert len(eigenvalues) == np.linalg.matrix_rank(centred, 1e-6)
    np.testing.assert_allclose(
        np.sort(eigenvalues), np.linalg.eigvalsh(scatter)[n_dims - len(eigenvalues) :]
    )
    np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-7)
    eigenvectors = factor / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_whitens_dimensions_with_very_different_scales(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * np.logspace(-3, 3, 9)
    df = table(spark, enumerate((points + 1e3 * points.std(0)).tolist()), SCHEMA)
    whitening = Whitening.fit(df)
    assert len(whitening.eigenvalues) == 9 and whitening.identity_error(df) < 1e-7


def test_invalid_vectors_yield_null_and_duplicates_are_counted(spark):
    points = np.array([[1, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5]] * 2, float)
    df = table(spark, enumerate([*points.tolist(), *INVALID_EMBEDDINGS]), SCHEMA)
    df = df.selectExpr("*", "'taken' AS vector", "'replaced' AS whitened")
    whitening = Whitening.fit(df)
    assert whitening.n == 8 and whitening.explained.tolist() == pytest.approx(
        [0.5, 0.5]
    )
    actual = dict(collect_sorted(whitening.apply(df), "vec_id", "whitened"))
    assert [actual[vec_id] for vec_id in range(8, len(actual))] == [None] * len(
        INVALID_EMBEDDINGS
    )
    whitened = np.array([actual[vec_id] for vec_id in range(8)])
    np.testing.assert_allclose(whitened.T @ whitened / 8, np.eye(2), atol=1e-12)
    assert whitening.identity_error(df) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[2.0, 3.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, enumerate(vectors), SCHEMA)
    whitening = Whitening.from_dict(
        json.loads(json.dumps(vars(Whitening.fit(df)), default=list))
    )
    actual = [
        whitened
        for _, whitened in collect_sorted(whitening.apply(df), "vec_id", "whitened")
    ]
    assert (
        actual == [vector and [] for vector in vectors]
        and whitening.identity_error(df) == 0
    )


def test_whitened_embeddings_job(spark, corpus_dir, corpus, tmp_path):
    input_rows = corpus.sql(
        "SELECT vec_id, embedding FROM embeddings ORDER BY 1"
    ).fetchall()
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector in input_rows
        if vector
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    x = np.array(list(quantized.values()))
    distinct = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (x - distinct.mean(0)) @ eigenvectors[:, :-5:-1] / np.sqrt(eigenvalues[:-5:-1])
    )

    result_df = jobs.whitened_embeddings(spark, corpus_dir, str(tmp_path))
    actual = result_df.toPandas().pivot(index="vec_id", columns="component")
    assert list(actual.index) == list(quantized) and list(actual.n.columns) == [
        1,
        2,
        3,
        4,
    ]
    assert (actual.n == len(distinct)).all(axis=None) and len(distinct) < len(x)
    assert (
        actual.deviation[3] == np.square(len(distinct) * x - distinct.sum(0)).sum(1)
    ).all()
    signs = np.sign((actual.whitened.to_numpy() * expected).sum(0))
    np.testing.assert_allclose(actual.whitened * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        actual.explained.iloc[0], eigenvalues[:-5:-1] / eigenvalues.sum()
    )
    assert (actual.identity_error < 1e-12).all(axis=None)
    saved_model = Whitening.from_dict(
        get_latest_run(spark, str(tmp_path)).read_json("whitening")
    )
    np.testing.assert_allclose(saved_model.eigenvalues, eigenvalues[:-5:-1])


def test_whitened_embeddings_job_with_empty_table(spark, corpus, tmp_path):
    corpus.sql(f"COPY (FROM embeddings LIMIT 0) TO '{tmp_path}/embeddings.parquet'")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
