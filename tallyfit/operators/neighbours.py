"""Exact k-nearest-neighbour join that avoids a cross join.

A small query set is broadcast, so the donors are not shuffled. Otherwise the space is partitioned
into cells and both sides are shuffled by cell: a query first searches its own cell to get an upper
bound on its k-th neighbour distance, then searches only the cells within that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tallyfit.operators.blocks import in_chunks, split_by, to_matrix
from tallyfit.operators.kdtree import find_nearest
from tallyfit.operators.tiling import (
    DEFAULT_LIMITS,
    SearchLimits,
    Tiling,
    cogroup_by_tile,
    unpack_tile,
)
from tallyfit.session import checkpoint_df
from tallyfit.sources.tables import to_ddl_schema

_QUERY_COLUMNS = ("group", "id", "need")
_DONOR_COLUMNS = ("group", "id", "point")
_MATCHES_SCHEMA = (
    "group int, id bigint, need int, neighbour_id bigint, mean_square double, n_shared int,"
    " value double"
)


def knn_join(
    queries: DataFrame,
    donors: DataFrame | Tiling,
    k: int,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each query's ``k`` nearest donors in the same group, breaking ties by lowest id.

    Both inputs have ``group`` (a low-cardinality int), a bigint ``id`` that is unique within its
    group, and ``point`` (an array of finite doubles or nulls). Both are read several times, so they
    should be cheap to compute. A query may also have ``need``, the index of a missing coordinate:
    only donors that have this coordinate are then considered, and it is returned as ``value``.

    The result has ``group``, ``id``, ``need``, ``place``, ``neighbour_id``, ``value``, ``n_shared``
    and ``mean_square``, the mean squared difference over the shared coordinates. Points with no
    shared coordinates are never matched.

    For repeated searches over the same donors, pass their saved :class:`Tiling` as ``donors``.
    """
    need_sql = "need" if "need" in queries.columns else "-1 AS need"
    queries = queries.selectExpr(
        "group", "id", need_sql, "point", "double('inf') AS radius"
    )
    if isinstance(donors, Tiling):
        matches_df = _search_by_cell(queries, donors, k, limits)
    elif (n_queries := queries.count()) <= limits.broadcast_queries:
        candidates_df = donors.select(*_DONOR_COLUMNS).filter(lit(n_queries > 0))
        matches_df = _search_by_broadcast(queries, candidates_df, k, limits)
    else:
        tiling = Tiling.of(queries, donors.select(*_DONOR_COLUMNS), k, limits)
        matches_df = _search_by_cell(queries, tiling, k, limits)
    # Putting id first in the partition keys avoids an extra sort when joining back to the queries.
    rank_window = Window.partitionBy("id", "group", "need").orderBy(
        "mean_square", "neighbour_id"
    )
    return matches_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def _search_by_broadcast(
    queries: DataFrame, donors: DataFrame, k: int, limits: SearchLimits
) -> DataFrame:
    """Broadcast a small query set and search each donor partition locally."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        split_by(queries.toArrow(), "group")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, limits.task_donors):
            for group, group_donors in split_by(chunk, "group").items():
                if group in broadcast_queries.value:
                    ids = group_donors["id"].to_numpy()
                    points = to_matrix(group_donors["point"])
                    matches, _ = _find_nearest_rows(
                        broadcast_queries.value[group], ids, points, k
                    )
                    yield from matches.to_batches()

    return donors.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _search_by_cell(
    queries: DataFrame, tiling: Tiling, k: int, limits: SearchLimits
) -> DataFrame:
    if k > tiling.k:
        raise ValueError(
            f"these donors were laid out for {tiling.k} neighbours at most"
        )

    def search_tile(tile_queries: pa.Table, tile: pa.Table) -> pa.Table:
        matches, _ = _find_nearest_rows(tile_queries, *unpack_tile(tile), k)
        return matches

    def search_home_tile(tile_queries: pa.Table, tile: pa.Table) -> pa.Table:
        """Return the home tile's matches, plus each query with its updated search radius."""
        matches, radius = _find_nearest_rows(tile_queries, *unpack_tile(tile), k)
        bounded_queries = tile_queries.select(
            [*_QUERY_COLUMNS, "point", "tile"]
        ).rename_columns({"tile": "home"})
        bounded_queries = bounded_queries.append_column("radius", [radius])
        return pa.concat_tables([matches, bounded_queries], promote_options="default")

    routing_columns = {"point": "array<double>", "home": "bigint", "radius": "double"}
    visits_df = tiling.home_visits(queries, limits)
    schema = f"{_MATCHES_SCHEMA}, {to_ddl_schema(routing_columns)}"
    first_pass_df = checkpoint_df(
        cogroup_by_tile(
            visits_df, tiling.tiles, search_home_tile, schema, limits.task_queries
        )
    )
    bounded_queries_df = first_pass_df.filter("home IS NOT NULL").select(
        *_QUERY_COLUMNS, *routing_columns
    )
    visits_df = tiling.farther_visits(bounded_queries_df, limits)
    second_pass_df = cogroup_by_tile(
        visits_df, tiling.tiles, search_tile, _MATCHES_SCHEMA, limits.task_queries
    )
    # Repartition by id so that the ranking and a join back to the queries share one shuffle.
    return (
        first_pass_df.filter("home IS NULL")
        .drop(*routing_columns)
        .union(second_pass_df)
        .repartition("id")
    )


def _find_nearest_rows(
    queries: pa.Table, ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the matches among one task's donors and each query's k-th distance so far."""
    query_points = to_matrix(queries["point"])
    missing_dims = queries["need"].to_numpy()
    id_order = np.argsort(ids)
    radius = queries["radius"].to_numpy().copy()
    match_tables = []
    for dim in np.unique(missing_dims):
        query_rows = np.flatnonzero(missing_dims == dim)
        donor_rows = id_order if dim < 0 else id_order[~np.isnan(points[id_order, dim])]
        matches = find_nearest(
            points[donor_rows], query_points[query_rows], k, radius[query_rows]
        )
        query_idx, donor_idx = query_rows[matches.query], donor_rows[matches.point]
        # Once a query has k matches, shrink its search radius to the k-th distance.
        radius[np.bincount(query_idx, minlength=len(radius)) == k] = 0
        np.maximum.at(radius, query_idx, matches.mean_square)
        columns = {
            **{name: queries[name].take(query_idx) for name in _QUERY_COLUMNS},
            "neighbour_id": ids[donor_idx],
            "mean_square": matches.mean_square,
            "n_shared": matches.n_shared.astype(np.int32),
            "value": pa.array(
                points[donor_idx, dim], mask=np.full(len(donor_idx), dim < 0)
            ),
        }
        match_tables.append(pa.table(columns))
    return pa.concat_tables(match_tables), radius
