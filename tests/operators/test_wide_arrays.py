"""Tests for PCA, softmax fits and nearest neighbours on wide arrays, against in-memory NumPy."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tallyfit.operators.blocks import CachedBlocks, to_vectors
from tallyfit.operators.lsh import approximate_neighbours
from tallyfit.operators.moments import moments
from tests.brute_force import assert_close


def table(spark, x: np.ndarray, **columns):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "x": to_vectors(x), **columns})
    )


@pytest.fixture
def result_bytes(monkeypatch) -> list[int]:
    """Record the serialised size of each ``CachedBlocks.aggregate`` result."""
    sizes = []
    original_aggregate = CachedBlocks.aggregate

    def aggregate_spy(*args):
        result = original_aggregate(*args)
        sizes.append(len(cloudpickle.dumps(result)))
        return result

    monkeypatch.setattr(CachedBlocks, "aggregate", aggregate_spy)
    return sizes


@pytest.mark.parametrize("options", [{}, {"recall": 1}, {"max_tables": 1}])
def test_splits_bucket_of_duplicates_and_preserves_exact_search(spark, options):
    x = (
        np.random.default_rng(3).normal(size=(600, 4))
        * (np.arange(600) % 3 > 0)[:, None]
    )
    neighbours = approximate_neighbours(
        table(spark, x), "id", "x", 3, bucket_rows=60, **options
    )
    actual = (
        neighbours.rows.toPandas()
        .pivot(index="id", columns="place")
        .distance.to_numpy()
    )
    expected = np.sort([np.linalg.norm(x - row, axis=1) for row in x])[:, 1:4]
    assert not actual[::3].any() and neighbours.recall >= (1 if options else 0.95)
    assert_close(np.mean(actual <= expected[:, -1:] + 1e-12), neighbours.recall)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_rows_when_fewer_than_k(spark, count):
    neighbours = approximate_neighbours(table(spark, np.eye(3)[:count]), "id", "x", 5)
    assert neighbours.rows.count() == count * (count - 1)


def test_many_buckets_need_few_hash_tables_regardless_of_row_order(spark):
    x = np.random.default_rng(5).normal(size=(4_000, 5))
    df = table(spark, x)
    baseline, repartitioned = (
        approximate_neighbours(input_df, "id", "x", 3, bucket_rows=40)
        for input_df in (df, df.repartition(3))
    )
    actual = sorted(baseline.rows.collect())
    assert actual == sorted(repartitioned.rows.collect()) and baseline.n_tables <= 3
    kth_distances = [np.partition(np.linalg.norm(x - row, axis=1), 3)[3] for row in x]
    assert (
        np.mean([row.distance for row in actual] <= np.repeat(kth_distances, 3) + 1e-12)
        > 0.93
    )
