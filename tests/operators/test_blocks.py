"""Tests that aggregating cached rows bounds the data sent to the driver and to each task."""

import os

import numpy as np

from tallyfit.operators import sparse
from tallyfit.operators.blocks import aggregate_batches, cached_blocks
from tallyfit.session import spread


def test_large_partial_results_are_merged_on_executors(spark):
    driver_pid, n_bins = os.getpid(), 100_000

    def count_ids(block):
        return np.bincount(block[:, 0].astype(int), minlength=n_bins)

    def merge(left, right):
        if os.getpid() == driver_pid:
            raise MemoryError
        return left + right

    with cached_blocks(
        spark.range(0, n_bins, 1, 20).filter("id >= 9000"), ["id"]
    ) as blocks:
        counts = blocks.aggregate(count_ids, merge, 8 * n_bins)
    assert (counts == (np.arange(n_bins) >= 9_000)).all()


def test_partition_count_scales_with_row_count_when_row_limit_is_set(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 300 * cores, 1, cores)
    assert spread(df) is df and spread(df, most_rows=300) is df
    repartitioned_df = spread(df, most_rows=100)
    assert (
        repartitioned_df.rdd.getNumPartitions() == 3 * cores
        and repartitioned_df.count() == 300 * cores
    )


def test_python_worker_batch_size_is_bounded(spark, monkeypatch):
    def get_max_batch_bytes(df, *_):
        return aggregate_batches(df, lambda batch: batch.nbytes, max)

    monkeypatch.setattr(
        "tallyfit.operators.blocks.aggregate_batches", get_max_batch_bytes
    )
    with cached_blocks(spark.range(0, 100_000, 1, 1), ["id"] * 40) as blocks:
        assert blocks.aggregate(len) < 10 * 2**20


def test_design_matrix_partitions_respect_task_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(sparse, "TASK_BYTES", 16 * 500)
    df = spark.range(0, 5_000, 1, 1).selectExpr(
        "double(id) AS x", "double(id % 7) AS y"
    )
    with sparse.sparse_design(
        df, sparse.SparseEncoding.fit(df, ["x"], []), "y"
    ) as design:
        assert design.dense_sums(lambda z, _: [len(z)]) == [500] * 10


def test_tree_aggregation_reuses_python_worker_pool(spark, monkeypatch):
    driver_pid = os.getpid()

    def collect_daemon_pids(*partials):
        return set().union(
            *partials, [os.getppid()] if os.getpid() != driver_pid else []
        )

    monkeypatch.setattr("tallyfit.operators.blocks.FAN_IN", 3)
    assert (
        len(
            aggregate_batches(
                spark.range(0, 20, 1, 20),
                lambda _: collect_daemon_pids(),
                collect_daemon_pids,
            )
        )
        == 1
    )


def test_blocks_are_cached_in_small_buffers_and_reassembled(spark):
    column_exprs = [f"11 * id + {i}" for i in range(11)]
    with cached_blocks(spark.range(0, 60_001, 1, 1), column_exprs) as blocks:
        collected_blocks = blocks.aggregate(lambda block: [block])
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        buffer_sizes = [
            len(buffer) for buffer in cached_rdds[max(cached_rdds)].first().buffers()
        ]
    # The JVM may give arrays of 512 KiB or more dedicated heap regions (G1 humongous allocations).
    assert sum(buffer_sizes) > 2**22 and max(buffer_sizes) < 2**19
    assert list(map(len, collected_blocks)) == [10_000] * 6 + [1]
    assert (np.vstack(collected_blocks).ravel() == np.arange(11 * 60_001)).all()
