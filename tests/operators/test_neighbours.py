"""Tests for the broadcast and cell-partitioned KNN joins, checked against brute-force search."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, udf

from tallyfit.operators.imputation import KnnImputer
from tallyfit.operators.kdtree import find_nearest
from tallyfit.operators.neighbours import knn_join
from tallyfit.operators.smote import smote
from tallyfit.operators.tiling import SearchLimits, Tiling, get_tile_space
from tallyfit.sources.outputs import publish
from tests import brute_force as bf

BROADCAST_LIMITS = SearchLimits(task_donors=200)
# Low enough that a few hundred rows need projections, multiple tiles per cell and tile replication.
CELL_PARTITION_LIMITS = SearchLimits(
    broadcast_queries=0, cell_donors=64, task_donors=40, task_queries=30
)


def make_edge_case_points(n: int, n_dims: int, seed: int) -> np.ndarray:
    """Generate points with many ties and NaNs; a third of the rows start as copies of one point."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, [400, 30, 4, 3][:n_dims], (n, n_dims)).astype(float)
    points[::3] = points[0]
    points[rng.random(points.shape) < 0.15] = np.nan
    return points


def as_table(spark, points, n_groups=1):
    rows = [
        (i % n_groups, 2**40 + i, [None if np.isnan(x) else x for x in point])
        for i, point in enumerate(points.tolist())
    ]
    return spark.createDataFrame(
        rows, "group int, id bigint, point array<double>"
    ).repartition(3)


def brute_force_knn(point, donors, k):
    distances = bf.mean_squared_distances(point, donors)
    return [
        i
        for i in np.argsort(distances, kind="stable")[:k]
        if not np.isnan(distances[i])
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 900), st.integers(1, 4), st.integers(1, 30), st.integers(0, 10**6)
)
def test_kdtree_search_matches_brute_force(n, n_dims, k, seed):
    donors = make_edge_case_points(n, n_dims, seed)
    queries = make_edge_case_points(40, n_dims, seed + 1)
    hits = find_nearest(donors, queries, k, np.full(len(queries), np.inf))
    for i, point in enumerate(queries):
        assert list(hits.point[hits.query == i]) == brute_force_knn(point, donors, k)


@pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, CELL_PARTITION_LIMITS], ids=["in_place", "by_cell"]
)
def test_knn_join_matches_brute_force_within_groups(spark, limits):
    donors = make_edge_case_points(1500, 4, 1)
    queries = make_edge_case_points(1500, 4, 2)
    # The third group of queries has no donors.
    joined_df = knn_join(
        as_table(spark, queries, 3), as_table(spark, donors, 2), 5, limits=limits
    )
    actual = (
        joined_df.toPandas().sort_values("place").groupby("id").neighbour_id.agg(list)
    )
    for i, point in enumerate(queries):
        expected_indices = (
            brute_force_knn(point, donors[i % 3 :: 2], 5) if i % 3 < 2 else []
        )
        assert actual.get(2**40 + i, []) == [
            2**40 + i % 3 + 2 * j for j in expected_indices
        ]


def test_projection_is_built_only_for_nulls_in_high_variance_dimension(spark):
    points = np.random.default_rng(0).random((3000, 2)) * [1e6, 1]
    queries = np.vstack([points * [np.nan, 1], points * [1, np.nan]])
    tiling = Tiling.of(
        as_table(spark, queries), as_table(spark, points), 5, CELL_PARTITION_LIMITS
    )
    assert [list(space.axes) for space in tiling.spaces] == [
        [True, True],
        [False, True],
    ]


def test_nulls_in_low_variance_dimensions_do_not_increase_tile_visits(spark):
    rng = np.random.default_rng(0)
    limits = SearchLimits(cell_donors=500)
    donors, queries = (rng.random((n, 4)) * [1e6, 1, 1, 1] for n in (4000, 200))
    donors[:, 1:][rng.random((4000, 3)) < 0.1] = np.nan
    queries_df = as_table(spark, queries).withColumn("radius", lit(1e6))
    tiling = Tiling.of(queries_df, as_table(spark, donors), 5, limits)
    home_visits_df = tiling.home_visits(queries_df, limits).withColumnRenamed(
        "tile", "home"
    )
    assert tiling.farther_visits(home_visits_df, limits).count() < 30


def test_partitioned_join_matches_broadcast_on_all_null_points_and_duplicate_ids(spark):
    donors = make_edge_case_points(400, 4, 3)
    queries = make_edge_case_points(60, 4, 4)
    donors[1::50] = queries[1::20] = np.nan
    duplicated_donors_df = as_table(spark, donors).union(as_table(spark, donors[:100]))
    broadcast_rows, partitioned_rows = (
        sorted(
            knn_join(as_table(spark, queries), duplicated_donors_df, 5, limits)
            .drop("value")
            .collect()
        )
        for limits in (
            BROADCAST_LIMITS,
            SearchLimits(broadcast_queries=0, cell_donors=64),
        )
    )
    assert partitioned_rows == broadcast_rows
    assert len(partitioned_rows) == 5 * (~np.isnan(queries)).any(1).sum()


def test_tile_size_is_bounded_when_cell_limit_is_reached(spark):
    limits = SearchLimits(cell_donors=100, task_donors=300, cells=2)
    for n in (1_000, 12_000):
        tiling = Tiling.of(
            None, as_table(spark, make_edge_case_points(n, 2, 5)), 5, limits
        )
        tile_sizes_df = tiling.tiles.groupBy("tile").agg(
            expr("sum(length(ids)) / 8 AS n")
        )
        assert max(row.n for row in tile_sizes_df.collect()) <= limits.task_donors


def test_saved_imputer_reads_only_donors_near_incomplete_rows(spark, tmp_path):
    def to_keyed_df(pdf):
        return spark.createDataFrame(pdf.rename_axis("key").reset_index())

    rows = pd.DataFrame(
        np.random.default_rng(0).random((3_000, 2)) * [1e6, 1], columns=["a", "b"]
    )
    with publish(spark, str(tmp_path)) as run:
        KnnImputer(
            to_keyed_df(rows), "key", ["a", "b"], limits=SearchLimits(cell_donors=64)
        ).save(run)
    imputer = KnnImputer.load(run)
    tiling = imputer.donors.tiling
    donors_read = spark.sparkContext.accumulator(0)

    @udf("binary")
    def count_reads(ids):
        donors_read.add(len(ids) // 8)
        return ids

    instrumented_tiling = replace(
        tiling, tiles=tiling.tiles.withColumn("ids", count_reads("ids"))
    )
    imputer = replace(
        imputer, donors=imputer.donors._replace(tiling=instrumented_tiling)
    )
    assert (
        imputer.apply(to_keyed_df(rows[:3]), "key").count() == 3
        and donors_read.value == 0
    )
    # A null in the high-variance column is searched via a projection that excludes that column,
    # but the projection must still return the column's value for imputation.
    incomplete_rows = pd.DataFrame(
        {"a": [5e5, np.nan, np.nan], "b": [np.nan, 0.5, np.nan]}
    )
    imputed = (
        imputer.apply(to_keyed_df(incomplete_rows), "key").toPandas().sort_values("key")
    )
    bf.assert_close(imputed[["a", "b"]], bf.knn_impute(incomplete_rows, rows))
    assert len(tiling.spaces) == 2 and 0 < donors_read.value < len(rows) / 5


@pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, CELL_PARTITION_LIMITS], ids=["in_place", "by_cell"]
)
def test_imputer_uses_donors_with_non_null_target_column(spark, limits):
    columns = ["a.b", "c d", "e`f", "g"]
    rows = pd.DataFrame(make_edge_case_points(900, 4, 4), columns=columns)
    rows.iloc[5] = np.nan
    df = spark.createDataFrame(rows.rename_axis("key").reset_index())
    imputed_df = KnnImputer(df, "key", columns, limits=limits).apply(df, "key")
    bf.assert_close(
        imputed_df.toPandas().sort_values("key")[columns], bf.knn_impute(rows, rows)
    )


@pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, CELL_PARTITION_LIMITS], ids=["in_place", "by_cell"]
)
def test_imputer_without_donors_uses_fallback(spark, limits):
    df = spark.createDataFrame([(1, None, 2.0)], "key bigint, a double, b double")
    imputer = KnnImputer(
        df.where("false"), "key", ["a", "b"], fallback=-1.0, limits=limits
    )
    assert imputer.apply(df, "key").collect() == [(1, -1.0, 2.0)]


def test_smote_is_deterministic_and_requires_two_minority_rows(spark, monkeypatch):
    df = spark.range(60).selectExpr("id", "double(id * id) AS x", "int(id >= 3) AS y")
    synthetic_rows = sorted(smote(df, "id", ["x"], "y").collect())
    monkeypatch.setattr("tallyfit.operators.smote._LAPS_PER_ROW", 4)
    assert synthetic_rows == sorted(
        smote(df.repartition(5), "id", ["x"], "y").collect()
    )
    assert len(synthetic_rows) == 54 and {row.y for row in synthetic_rows} == {0}
    assert len({(row.base_id, row.neighbour_id) for row in synthetic_rows}) == 6
    assert smote(df.where("id >= 2"), "id", ["x"], "y").count() == 0


def test_projection_is_used_for_queries_with_additional_nulls(spark):
    donors = np.random.default_rng(0).random((3_000, 3)) * [1e6, 1, 1]
    queries = donors[:20] * [np.nan, 1, np.nan]
    limits = SearchLimits(cell_donors=64)
    queries_df = as_table(spark, queries)
    tiling = Tiling.of(None, as_table(spark, donors), 5, limits)
    visits = tiling.home_visits(queries_df, limits).toArrow()
    assert not any(
        get_tile_space(tiling.spaces, visits[row:]).axes[0] for row in range(20)
    )
    actual = (
        knn_join(queries_df, tiling, 5, limits).toPandas().sort_values(["id", "place"])
    )
    expected = [
        2**40 + i for point in queries for i in brute_force_knn(point, donors, 5)
    ]
    assert actual.neighbour_id.tolist() == expected


def test_memory_is_bounded_when_queries_scan_every_leaf():
    donors = np.random.default_rng(0).random((60_000, 3)) * [1e9, 1, 1]
    queries = np.vstack([donors[:1], donors[:300] * [np.nan, 1, np.nan]])
    tracemalloc.start()
    try:
        hits = find_nearest(donors, queries, 5, np.full(len(queries), np.inf))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * 2**20
    for i in range(0, len(queries), 30):
        assert list(hits.point[hits.query == i]) == brute_force_knn(
            queries[i], donors, 5
        )


def test_batch_size_is_bounded_when_queries_visit_every_cell(spark, monkeypatch):
    points = np.random.default_rng(0).random((4_000, 2))
    limits = SearchLimits(cell_donors=64)
    points_df = as_table(spark, points)
    tiling = Tiling.of(points_df, points_df, 5, limits)
    home_visits_df = tiling.home_visits(points_df, limits).withColumnRenamed(
        "tile", "home"
    )
    queries_df = home_visits_df.withColumn("radius", lit(np.inf))
    captured_funcs = []
    original_map_in_arrow = type(points_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(points_df), "mapInArrow", spy_map_in_arrow)
    visits_df = tiling.farther_visits(queries_df, limits)
    n_cells = (tiling.spaces[0].tree.left < 0).sum()
    batch_sizes = [
        len(batch)
        for batch in captured_funcs[0](
            queries_df.toArrow().combine_chunks().to_batches()
        )
    ]
    assert visits_df.select("id", "tile").distinct().count() == len(points) * (
        n_cells - 1
    )
    assert (
        sum(batch_sizes) == len(points) * (n_cells - 1) > 2**18
        and max(batch_sizes) <= 2**16
    )


def test_donors_are_packed_in_bounded_batches(spark):
    point_expr = "array(double(id), double(id % 7), 0D, 1D) AS point"
    donors_df = spark.range(0, 150_000, 1, 1).selectExpr("0 AS group", "id", point_expr)
    tiles_df = Tiling.of(
        donors_df, donors_df, 5, SearchLimits(cell_donors=200_000)
    ).tiles
    batch_sizes = [n for [n] in tiles_df.selectExpr("length(ids) DIV 8").collect()]
    assert sum(batch_sizes) == 150_000 and max(batch_sizes) <= 50_000


def test_projection_is_built_for_rare_nulls_before_visits_exceed_donor_count(spark):
    donors = np.random.default_rng(0).random((3_000, 2)) * [1e6, 1]
    queries_df = as_table(spark, donors[:20] * [np.nan, 1])
    tiling = Tiling.of(
        queries_df, as_table(spark, donors), 5, SearchLimits(cell_donors=64)
    )
    assert [list(space.axes) for space in tiling.spaces] == [
        [True, True],
        [False, True],
    ]
