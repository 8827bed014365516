"""Approximate nearest neighbour search using locality-sensitive hashing (LSH), with measured recall.

In high dimensions an exact search must visit most cells. Here each hash *table* assigns every point
a code recording which side of each random hyperplane it lies on (Charikar, 2002). Nearby points
share long prefixes, so the codes are range-partitioned into *regions* of about equal size: dense
clusters, even of duplicates, are simply split into more regions (Bawa et al., 2005). Each table
shuffles the points once, by region. A task then splits its region into buckets in the same way,
under several orderings, and runs an exact search within each bucket.

The true neighbours of a sample of *probes* are computed in one pass over all rows. Tables are added
until recall on the probes reaches the target, so the target applies whatever the size and
distribution of the data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import arrow_udf, col, expr, lit, row_number

from tallyfit.functions.columns import column
from tallyfit.functions.draws import DEFAULT_SEED, uniform
from tallyfit.operators.blocks import aggregate_batches, to_matrix
from tallyfit.operators.neighbours import knn_join
from tallyfit.session import checkpoint_df, compute_num_tasks

RECALL_PROBES = 1_000
_NUM_HYPERPLANES = 256
_HASH_CODE_DTYPE = np.dtype(
    [("sides", f"S{_NUM_HYPERPLANES // 8}"), ("along", float), ("id", np.int64)]
)
_BUCKETS_PER_REGION = 32
_SAMPLE_PER_REGION = 32
_REGIONS_PER_TASK = 2
# With multiple regions, each is bucketed this many times to need fewer tables and thus shuffles.
_NUM_ORDERINGS = 4
_QUERY_BATCH_SIZE = 256
# Candidate selection is prone to rounding error, so compute exact distances for a few extra.
_EXTRA_CANDIDATES = 3
_MATCHES_SCHEMA = "id bigint, neighbour_id bigint, distance double"


class NeighbourSearchResult(NamedTuple):
    """Rows of ``(id, place, neighbour_id, distance)``, with search statistics.

    ``recall`` is the fraction of the neighbours returned for the probes that are no farther away
    than the probe's true k-th nearest neighbour.
    """

    rows: DataFrame
    recall: float
    n_tables: int


def approximate_neighbours(
    df: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    recall: float = 0.95,
    bucket_rows: int = 1_024,
    max_tables: int = 40,
    seed: int = DEFAULT_SEED,
) -> NeighbourSearchResult:
    """Find each row's approximate ``k`` nearest neighbours, ranked by Euclidean distance, then id.

    ``key`` must be a unique bigint column and ``vector_col`` a column of equal-length arrays of
    finite doubles. Distances are exact, and every row gets ``k`` neighbours, excluding itself, if
    there are enough rows. Falls back to the exact :func:`knn_join` if ``recall`` is 1 or is not
    reached within ``max_tables`` hash tables.
    """
    points = checkpoint_df(
        df.select(column(key).alias("id"), column(vector_col).alias("point"))
    )
    n = points.count()
    if recall >= 1 or n <= k + 1:
        return NeighbourSearchResult(_exact_neighbours(points, k), 1.0, 0)
    is_probe = uniform("id", seed=f"{seed}/probes") < RECALL_PROBES / n
    probes = points.filter(is_probe).toArrow().sort_by("id")
    kth_distances = _kth_distances(points, probes, k)
    top_k = None
    bucket_rows = max(bucket_rows, 2 * (k + 1))
    region_rows = _BUCKETS_PER_REGION * bucket_rows
    n_orderings = _NUM_ORDERINGS if n > region_rows else 1
    for table_idx in range(max_tables):
        planes = _RandomHyperplanes.between(
            to_matrix(probes["point"]), np.random.default_rng([seed, table_idx])
        )
        regions = _partition_into_regions(points, planes, k, region_rows, seed)
        matches = _search_buckets(
            regions, planes, k, bucket_rows, n_orderings, [seed, table_idx, 1]
        )
        top_k = checkpoint_df(
            _ranked(matches if top_k is None else matches.union(top_k.drop("place")), k)
        )
        probe_matches = top_k.filter(is_probe).toArrow()
        max_distances = kth_distances[
            np.searchsorted(probes["id"].to_numpy(), probe_matches["id"].to_numpy())
        ]
        measured_recall = float(
            np.mean(probe_matches["distance"].to_numpy() <= max_distances)
        )
        if measured_recall >= recall:
            return NeighbourSearchResult(top_k, measured_recall, table_idx + 1)
    return NeighbourSearchResult(_exact_neighbours(points, k), 1.0, max_tables)


class _RandomHyperplanes(NamedTuple):
    """Hyperplanes bisecting random pairs of points, plus a projection direction to break ties."""

    normals: np.ndarray
    offsets: np.ndarray
    direction: np.ndarray

    @classmethod
    def between(
        cls, sample: np.ndarray, rng: np.random.Generator
    ) -> _RandomHyperplanes:
        a, b = sample[rng.integers(len(sample), size=(2, _NUM_HYPERPLANES))]
        return cls(
            a - b, np.sum((a - b) * (a + b), axis=1) / 2, rng.normal(size=a.shape[1])
        )

    def codes(self, ids: pa.Array, vectors: pa.Array) -> np.ndarray:
        points = to_matrix(vectors)
        codes = np.empty(len(ids), _HASH_CODE_DTYPE)
        sign_bits = np.packbits(points @ self.normals.T > self.offsets, axis=1)
        codes["sides"], codes["id"] = (
            sign_bits.view(_HASH_CODE_DTYPE["sides"]).ravel(),
            ids.to_numpy(),
        )
        codes["along"] = np.sum(points * self.direction, axis=1)
        return codes


def _partition_into_regions(
    points: DataFrame, planes: _RandomHyperplanes, k: int, region_rows: int, seed: int
) -> GroupedData:
    """Range-partition points by hash code, using boundaries from a hash-based sample.

    Each region has about ``region_rows`` rows, and always more than ``k``.
    """
    step = max(_SAMPLE_PER_REGION, k + 1)
    sample_df = points.filter(
        uniform("id", seed=f"{seed}/regions") < step / region_rows
    )
    sample_codes = aggregate_batches(
        sample_df, lambda batch: [planes.codes(*batch.columns)]
    )
    boundaries = np.sort(
        np.concatenate(sample_codes or [np.empty(0, _HASH_CODE_DTYPE)])
    )[step:-step:step]

    def assign_region(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, planes.codes(ids, vectors)), pa.int32()
        )

    n_tasks = min(
        len(boundaries) + 1,
        compute_num_tasks(points.sparkSession, len(boundaries) + 1, _REGIONS_PER_TASK),
    )
    assigned_df = points.withColumn(
        "region", arrow_udf(assign_region, "int")("id", "point")
    )
    return assigned_df.repartitionById(n_tasks, "region").groupBy("region")


def _search_buckets(
    regions: GroupedData,
    planes: _RandomHyperplanes,
    k: int,
    bucket_rows: int,
    n_orderings: int,
    seed: list[int],
) -> DataFrame:
    """Split each region into buckets ``n_orderings`` times and find neighbours within each bucket.

    The first ordering uses the hash table's ``planes``; the others use hyperplanes sampled from the
    region's own rows.
    """

    def search_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("id")
        rng = np.random.default_rng(seed)
        ids = region["id"].to_numpy()
        shape = (len(region), n_orderings, k)
        neighbours = np.empty(shape, np.int64)
        distances = np.empty(shape)
        bucket_ids = (
            np.arange(len(ids)) / len(ids) * -(-len(ids) // bucket_rows)
        ).astype(int)
        batches = region.select(["id", "point"]).to_batches(bucket_rows)
        for ordering in range(n_orderings):
            ordering_planes = (
                _RandomHyperplanes.between(to_matrix(region["point"]), rng)
                if ordering
                else planes
            )
            code_order = np.concatenate(
                [ordering_planes.codes(*batch.columns) for batch in batches]
            ).argsort()
            for indices in map(
                np.sort, np.split(code_order, 1 + np.flatnonzero(np.diff(bucket_ids)))
            ):
                bucket = region.take(indices)
                neighbours[indices, ordering], distances[indices, ordering] = (
                    _find_nearest(bucket, bucket, k)
                )
        candidates = [
            values.reshape(len(ids), -1) for values in (neighbours, distances)
        ]
        distance_order = np.lexsort(candidates)
        ranked_ids = np.take_along_axis(candidates[0], distance_order, 1)
        is_duplicate = np.pad(ranked_ids[:, 1:] == ranked_ids[:, :-1], [(0, 0), (1, 0)])
        top_k_indices = np.take_along_axis(
            distance_order, is_duplicate.argsort(kind="stable")[:, :k], 1
        )
        columns = (
            np.take_along_axis(values, top_k_indices, 1).ravel()
            for values in candidates
        )
        return pa.table(
            [np.repeat(ids, k), *columns], ["id", "neighbour_id", "distance"]
        )

    return regions.applyInArrow(search_region, _MATCHES_SCHEMA)


def _kth_distances(points: DataFrame, probes: pa.Table, k: int) -> np.ndarray:
    def merge_top_k(*partials: np.ndarray) -> np.ndarray:
        return np.sort(np.hstack(partials))[:, :k]

    return aggregate_batches(
        points, lambda batch: _find_nearest(probes, batch, k)[1], merge_top_k
    )[:, -1]


def _find_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest ids and their distances; self-matches get infinite distance."""
    ids = candidates["id"].to_numpy()
    points = to_matrix(candidates["point"])
    results = []
    centred = points - (centre := np.median(points, axis=0))
    half_sq_norms = np.square(centred).sum(1) / 2
    n_nearest = min(k + 1 + _EXTRA_CANDIDATES, len(ids))
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_points = to_matrix(batch["point"])
        nearest = np.argpartition(
            half_sq_norms - (query_points - centre) @ centred.T, n_nearest - 1
        )[:, :n_nearest]
        distances = np.linalg.norm(points[nearest] - query_points[:, None], axis=2)
        distances[is_self := ids[nearest] == batch["id"].to_numpy()[:, None]] = np.inf
        order = np.lexsort((ids[nearest], distances, is_self))[:, :k]
        results.append(
            [
                np.take_along_axis(values, order, 1)
                for values in (ids[nearest], distances)
            ]
        )
    return tuple(map(np.vstack, zip(*results, strict=True)))


def _exact_neighbours(points: DataFrame, k: int) -> DataFrame:
    grouped = points.withColumn("group", lit(0))
    matches = knn_join(grouped, grouped, k + 1).filter("id != neighbour_id")
    return _ranked(
        matches.withColumn("distance", expr("sqrt(mean_square * n_shared)")), k
    )


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    deduplicated_df = matches.repartition("id").dropDuplicates(["id", "neighbour_id"])
    ranked_df = deduplicated_df.select(
        "id", rank.alias("place"), "neighbour_id", "distance"
    )
    return ranked_df.filter(col("place") <= k)
