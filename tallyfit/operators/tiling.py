"""Spatial partitioning of points, so that nearby points are processed by the same task.

A *space* is the donors of one group, projected onto a subset of their coordinates. A k-d tree built
on a bounded sample splits it into *cells*, whose exact bounds are then computed from all donors. A
cell is stored as one *tile*. If it is too large for one task, the executors split it into tiles
with its own subtree; subtrees are stored in a table, so tile size is bounded for any donor count.

Donors with missing values share the cell of their complete neighbours unless they lack a split
coordinate. A separate cell per missing-value pattern would have to be visited by nearly every query.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from tallyfit.functions.draws import uniform
from tallyfit.operators.blocks import in_chunks, split_by, to_matrix, to_vectors
from tallyfit.operators.joins import Lookup
from tallyfit.operators.kdtree import KdTree
from tallyfit.session import run_concurrently, checkpoint_df, compute_num_tasks
from tallyfit.sources.outputs import OpenRun, Run

_SAMPLE_PER_CELL = 64
# A tile ID packs the space, the cell and the index within the cell, using this many bits for each.
_TILE_ID_BITS = 20
# Maximum number of tile IDs in an IN filter that is pushed down to the scan.
_MAX_LISTED_TILES = 1_000
# When queries are unknown, the assumed count missing each coordinate, as a fraction of the donors.
_LIKELY_MISSING_RATE = 0.1
# Cost of sending a query to an extra cell and searching it, relative to copying one donor.
_VISIT_COST = 8
# Approximate number of coordinates that a task packs per batch.
_PACK_BATCH_SIZE = 2**17
# With many cells the batch grows, so that a packed row holds at least about this many donors.
_PACKED_PER_CELL = 32
_BOUND_AGGREGATES = {"low": "min", "high": "max", "known": "max"}
_TILES_SCHEMA = "tile bigint, ids binary, points binary"
_TREES_SCHEMA = "tile bigint, tree binary"
_PACKED_SCHEMA = f"{_TILES_SCHEMA}, n bigint, low array<double>, high array<double>, known array<boolean>"


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for tuning a neighbour search. They do not affect its result."""

    broadcast_queries: int = 30_000
    cell_donors: int = 50_000
    task_donors: int = 300_000
    task_queries: int = 20_000
    cells: int = 4_096
    projections: int = 64


DEFAULT_LIMITS = SearchLimits()


@dataclass(frozen=True, eq=False)
class SearchSpace:
    """The cells of one group; ``axes`` is a boolean mask of the coordinates in use."""

    number: int
    group: int
    axes: np.ndarray
    tree: KdTree

    def cells(self, leaves: np.ndarray) -> np.ndarray:
        """Return the tile IDs of the given tree leaves."""
        return (self.number << _TILE_ID_BITS | leaves) << _TILE_ID_BITS

    def seen(self, points: np.ndarray) -> np.ndarray:
        """Project the points onto this space by setting unused coordinates to NaN."""
        return np.where(self.axes, points, np.nan)


@dataclass(frozen=True, eq=False)
class Tiling:
    """Donors partitioned into tiles, with a spatial index, for searches of up to ``k`` neighbours.

    The full space of a group precedes its projections.
    """

    spaces: list[SearchSpace]
    tiles: DataFrame
    subtrees: DataFrame | None
    k: int

    @classmethod
    def of(
        cls, queries: DataFrame | None, donors: DataFrame, k: int, limits: SearchLimits
    ) -> Tiling:
        """Build a tiling optimised for ``queries``, or for arbitrary queries if it is None."""
        spaces = _choose_spaces(queries, donors, limits)
        n_dims = max((len(space.axes) for space in spaces), default=1)
        n_cells = max(
            (np.count_nonzero(space.tree.left < 0) for space in spaces), default=1
        )
        chunk_size = min(
            max(_PACK_BATCH_SIZE // n_dims, _PACKED_PER_CELL * n_cells),
            limits.task_donors,
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in in_chunks(batches, chunk_size):
                for group, group_rows in split_by(chunk, "group").items():
                    ids = group_rows["id"].to_numpy()
                    points = to_matrix(group_rows["point"])
                    for space in (space for space in spaces if space.group == group):
                        leaves = space.tree.leaf_of(space.seen(points), as_member=True)
                        yield _pack_tiles(space, space.cells(leaves), ids, points, k)

        packed_df = checkpoint_df(donors.mapInArrow(pack_batches, _PACKED_SCHEMA))
        cell_stats = _compute_tile_stats(packed_df, spaces).toArrow()
        tile_ids = cell_stats["tile"].to_numpy()
        for i, space in enumerate(spaces):
            space_stats = cell_stats.filter(tile_ids >> 2 * _TILE_ID_BITS == i)
            spaces[i] = replace(
                space, tree=_with_tile_bounds(space.tree, space_stats, _TILE_ID_BITS)
            )
        oversized_ids = tile_ids[
            cell_stats["n"].to_numpy() > limits.task_donors
        ].tolist()
        subtrees = None
        if oversized_ids:
            is_oversized = col("tile").isin(oversized_ids)
            split_df, subtrees = _split_cells(
                packed_df.filter(is_oversized), spaces, k, limits
            )
            packed_df = packed_df.filter(~is_oversized).union(split_df)
        return cls(spaces, packed_df.select("tile", "ids", "points"), subtrees, k)

    def save(self, run: OpenRun, name: str) -> None:
        """Write the tiles sorted and in small row groups, so that searches can skip unneeded ones."""
        sorted_df = self.tiles.repartitionByRange("tile").sortWithinPartitions("tile")
        parquet_options = {
            "parquet.block.size": 2**22,
            "parquet.page.size.row.check.min": 1,
        }
        run.write_table(f"{name}_tiles", sorted_df, **parquet_options)
        if self.subtrees is not None:
            run.write_table(f"{name}_subtrees", self.subtrees)
        spaces = [
            (space.group, space.axes, base64.b64encode(space.tree.to_bytes()).decode())
            for space in self.spaces
        ]
        run.write_json(
            name, {"k": self.k, "split": self.subtrees is not None, "spaces": spaces}
        )

    @classmethod
    def load(cls, run: Run, name: str) -> Tiling:
        """Load a tiling written by :meth:`save`."""
        metadata = run.read_json(name)
        spaces = [
            SearchSpace(
                space_id,
                group,
                np.array(axes),
                KdTree.from_bytes(base64.b64decode(tree)),
            )
            for space_id, (group, axes, tree) in enumerate(metadata["spaces"])
        ]
        subtrees = (
            run.read_table(f"{name}_subtrees", _TREES_SCHEMA)
            if metadata["split"]
            else None
        )
        return cls(
            spaces,
            run.read_table(f"{name}_tiles", _TILES_SCHEMA),
            subtrees,
            metadata["k"],
        )

    def home_visits(self, queries: DataFrame, limits: SearchLimits) -> DataFrame:
        """Assign each query its enclosing ``tile``, in the best space for its missing values.

        Any space that has all of a query's coordinates can serve it. The best prunes the most cells.
        """
        full_trees = {
            space.group: space.tree for space in self.spaces if space.axes.all()
        }
        spaces = sorted(
            self.spaces,
            key=lambda s: (full_trees[s.group].fan_out(s.axes), -s.axes.sum()),
        )

        def route_to_home_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["point"])
                groups = batch["group"].to_numpy()
                home_ids = np.full(len(batch), -1)
                for space in spaces:
                    is_covered = (np.isnan(points) | space.axes).all(1)
                    indices = np.flatnonzero((groups == space.group) & is_covered)
                    home_ids[indices] = space.cells(space.tree.leaf_of(points[indices]))
                yield batch.append_column("tile", pa.array(home_ids)).filter(
                    home_ids >= 0
                )

        def route_to_leaves(visits: pa.Table, tree: KdTree) -> pa.Table:
            return _remap_visits(visits, tree.leaf_of(to_matrix(visits["point"])))

        routed_df = queries.mapInArrow(
            route_to_home_cells, f"{queries.schema.toDDL()}, tile bigint"
        )
        return self._through_subtrees(checkpoint_df(routed_df), route_to_leaves, limits)

    def farther_visits(self, queries: DataFrame, limits: SearchLimits) -> DataFrame:
        """Replicate each query to every ``tile`` within its ``radius``, except its ``home`` tile.

        A query may reach every cell, so each task emits the copies in batches of bounded size.
        """
        spaces = self.spaces

        def fan_out_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home_ids = batch["home"].to_numpy()
                radius = batch["radius"].to_numpy()
                points, space_ids = (
                    to_matrix(batch["point"]),
                    home_ids >> 2 * _TILE_ID_BITS,
                )
                for space in (spaces[space_id] for space_id in np.unique(space_ids)):
                    indices = np.flatnonzero(space_ids == space.number)
                    for query_idx, leaves, _ in space.tree.portions_within(
                        points[indices], radius[indices]
                    ):
                        cell_ids = space.cells(leaves)
                        row_idx = indices[query_idx]
                        not_home = cell_ids != home_ids[row_idx]
                        yield batch.take(row_idx[not_home]).append_column(
                            "tile", pa.array(cell_ids[not_home])
                        )

        def fan_out_to_leaves(visits: pa.Table, tree: KdTree) -> pa.Table:
            query_idx, leaves, _ = tree.leaves_within(
                to_matrix(visits["point"]), visits["radius"].to_numpy()
            )
            remapped = _remap_visits(visits.take(query_idx), leaves)
            return remapped.filter(
                remapped["tile"].to_numpy() != remapped["home"].to_numpy()
            )

        visits_df = queries.mapInArrow(
            fan_out_to_cells, f"{queries.schema.toDDL()}, tile bigint"
        )
        return self._through_subtrees(
            checkpoint_df(visits_df), fan_out_to_leaves, limits
        )

    def _through_subtrees(
        self,
        visits_df: DataFrame,
        route_fn: Callable[[pa.Table, KdTree], pa.Table],
        limits: SearchLimits,
    ) -> DataFrame:
        def route(visits: pa.Table, subtree: pa.Table) -> pa.Table:
            return (
                route_fn(visits, _deserialise_tree(subtree)) if len(subtree) else visits
            )

        if self.subtrees is None:
            return visits_df
        return checkpoint_df(
            cogroup_by_tile(
                visits_df,
                self.subtrees,
                route,
                visits_df.schema.toDDL(),
                limits.task_queries,
            )
        )


def get_tile_space(
    spaces: list[SearchSpace], rows: pa.Table | pa.RecordBatch
) -> SearchSpace:
    """Return the space that contains the first row's tile."""
    return spaces[rows["tile"][0].as_py() >> 2 * _TILE_ID_BITS]


def unpack_tile(tile: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the IDs and points from a tile's packed rows."""
    ids, points = (b"".join(tile[name].to_pylist()) for name in ("ids", "points"))
    return np.frombuffer(ids, np.int64), np.frombuffer(points).reshape(
        len(ids) // 8, -1
    )


def cogroup_by_tile(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_task: int,
    weight_sql: str = "1",
    salt_key: str = "id",
) -> DataFrame:
    """Cogroup the checkpointed ``left_df`` with ``right_df`` by tile and apply ``func``.

    Tiles with more than ``rows_per_task`` left rows are salted by ``salt_key``, and their right
    rows are replicated for each salt value. Right rows of tiles with no left rows are not shuffled,
    and often not read.
    """
    salt_count = expr(f"ceil(sum({weight_sql}) / {rows_per_task}) AS copies")
    salt_counts_df = checkpoint_df(left_df.groupBy("tile").agg(salt_count))
    n_tiles, n_groups = salt_counts_df.selectExpr(
        "count(*)", "nvl(sum(copies), 0)"
    ).first()
    if n_tiles <= _MAX_LISTED_TILES:
        right_df = right_df.filter(
            col("tile").isin([row.tile for row in salt_counts_df.collect()])
        )
    salt_lookup = Lookup(salt_counts_df, ["tile"], size_in_bytes=16 * n_tiles)
    salted_left = salt_lookup.attach(left_df, [salt_key]).selectExpr(
        *left_df.columns, f"pmod(xxhash64({salt_key}), copies) AS share"
    )
    salted_right = salt_lookup.attach(right_df).selectExpr(
        *right_df.columns, "explode(sequence(0L, copies - 1)) AS share"
    )

    def apply_without_salt(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left.drop_columns("share"), right) if len(left) else pa.table({})

    # An explicit count stops Spark from coalescing partitions that are small but compute-heavy.
    n_partitions = max(
        1, min(n_groups**2, 2 * compute_num_tasks(left_df.sparkSession, n_groups, 8))
    )
    salted_left, salted_right = (
        side.repartition(n_partitions, "tile", "share").groupBy("tile", "share")
        for side in (salted_left, salted_right)
    )
    return salted_left.cogroup(salted_right).applyInArrow(apply_without_salt, schema)


def _choose_spaces(
    queries: DataFrame | None, donors: DataFrame, limits: SearchLimits
) -> list[SearchSpace]:
    """Build each group's full space, plus projections for missing-value patterns that justify one.

    A query must search both sides of every split on a coordinate that it lacks. If these visits by
    the queries with one pattern would cost more than a copy of the donors, the donors are instead
    copied once and split on the remaining coordinates only.
    """

    def collect_top_patterns() -> list[tuple]:
        by_pattern = queries.groupBy(
            "group", expr("transform(point, x -> x IS NOT NULL) AS has")
        )
        ranked_df = by_pattern.count().orderBy(desc("count"), "group", "has")
        return ranked_df.limit(limits.projections).collect()

    top_patterns, group_counts = run_concurrently(
        donors.sparkSession,
        list if queries is None else collect_top_patterns,
        donors.groupBy("group").count().collect,
    )
    group_sizes = dict(group_counts)
    cell_size = max(
        limits.cell_donors, sum(group_sizes.values()) // limits.cells, _SAMPLE_PER_CELL
    )
    sample_rates = (
        f"{group}, {_SAMPLE_PER_CELL} / {min(cell_size, n)}"
        for group, n in group_sizes.items()
    )
    is_sampled = uniform("id", seed="cuts") < expr(
        f"double(map({', '.join(sample_rates)})[group])"
    )
    samples = (
        split_by(donors.filter(is_sampled).toArrow(), "group") if group_sizes else {}
    )
    spaces: list[SearchSpace] = []

    def add_space(group: int, axes: np.ndarray | None = None) -> SearchSpace:
        points = to_matrix(samples[group].sort_by("id")["point"])
        axes = np.ones(points.shape[1], bool) if axes is None else axes
        leaf_size = _SAMPLE_PER_CELL if group_sizes[group] > cell_size else len(points)
        tree = KdTree.build(np.where(axes, points, np.nan), leaf_size, gaps_first=False)
        spaces.append(SearchSpace(len(spaces), group, axes, tree))
        return spaces[-1]

    full_spaces = {group: add_space(group) for group in sorted(samples)}
    for group, space in full_spaces.items() if queries is None else ():
        one_missing_masks = ~np.eye(len(space.axes), dtype=bool)
        top_patterns += [
            (group, mask, _LIKELY_MISSING_RATE * group_sizes[group])
            for mask in one_missing_masks
        ]
    # Visits by assumed queries get a lower weight, since a saved copy uses disk space permanently.
    visit_cost = 1 if queries is None else _VISIT_COST
    for group, mask, n in top_patterns[: limits.projections]:
        extra_visits = (
            n * (full_spaces[group].tree.fan_out(np.array(mask)) - 1)
            if group in full_spaces
            else 0
        )
        if visit_cost * extra_visits > group_sizes.get(group, 0):
            add_space(group, np.array(mask))
    return spaces


def _pack_tiles(
    space: SearchSpace,
    tile_ids: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Pack the donors into one row per tile, keeping at most ``k`` duplicates of a point.

    Among donors with the same projected coordinates and missing-value pattern, only the first ``k``
    by ID can be selected as neighbours. Points keep the coordinates that the space does not use,
    because queries may request them.
    """
    dedup_keys = np.where(space.axes, points, np.isnan(points))
    _, key_ids = np.unique(
        dedup_keys.view(f"V{dedup_keys[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, key_ids, tile_ids))
    is_redundant = np.zeros(len(order), bool)
    is_redundant[k:] = key_ids[order[k:]] == key_ids[order[:-k]]
    order = order[~is_redundant]
    ids, points = ids[order], points[order]
    unique_tile_ids, offsets, sizes = np.unique(
        tile_ids[order], return_index=True, return_counts=True
    )
    is_missing = np.isnan(space.seen(points))
    return pa.record_batch(
        {
            "tile": unique_tile_ids,
            "ids": [part.tobytes() for part in np.split(ids, offsets[1:])],
            "points": [part.tobytes() for part in np.split(points, offsets[1:])],
            "n": sizes,
            "low": to_vectors(
                np.minimum.reduceat(np.where(is_missing, -np.inf, points), offsets)
            ),
            "high": to_vectors(
                np.maximum.reduceat(np.where(is_missing, np.inf, points), offsets)
            ),
            "known": to_vectors(np.logical_or.reduceat(~is_missing, offsets)),
        }
    )


def _compute_tile_stats(packed_df: DataFrame, spaces: list[SearchSpace]) -> DataFrame:
    """Compute the donor count and bounding box of each tile."""
    n_dims = max((len(space.axes) for space in spaces), default=1)
    return packed_df.groupBy("tile").agg(
        F.sum("n").alias("n"),
        *(
            array(*(expr(f"{agg_func}({name}[{i}])") for i in range(n_dims))).alias(
                name
            )
            for name, agg_func in _BOUND_AGGREGATES.items()
        ),
    )


def _split_cells(
    packed_df: DataFrame, spaces: list[SearchSpace], k: int, limits: SearchLimits
) -> tuple[DataFrame, DataFrame]:
    """Split each cell with a subtree built on a sample of its donors; return tiles and subtrees."""
    tile_size = min(limits.cell_donors, limits.task_donors)
    samples_per_tile = min(tile_size, _SAMPLE_PER_CELL)

    def sample_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled = []
            for ids, points in (
                unpack_tile(batch[row : row + 1]) for row in range(len(batch))
            ):
                draws = np.random.default_rng(ids[:1].view(np.uint64)).random(len(ids))
                sampled.append(points[draws < samples_per_tile / tile_size].tobytes())
            yield pa.record_batch({"tile": batch["tile"], "points": sampled})

    def build_subtree(sample: pa.Table) -> pa.Table:
        space = get_tile_space(spaces, sample)
        data = b"".join(sorted(sample["points"].to_pylist()))
        tree = KdTree.build(
            space.seen(np.frombuffer(data).reshape(-1, len(space.axes))),
            samples_per_tile,
        )
        return pa.table({"tile": sample["tile"][:1], "tree": [tree.to_bytes()]})

    def repack(rows: pa.Table, subtree: pa.Table) -> pa.Table:
        space, (ids, points) = get_tile_space(spaces, rows), unpack_tile(rows)
        leaves = _deserialise_tree(subtree).leaf_of(space.seen(points), as_member=True)
        return pa.table(
            _pack_tiles(space, rows["tile"][0].as_py() + leaves, ids, points, k)
        )

    def attach_bounds(tile_stats: pa.Table, subtree: pa.Table) -> pa.Table:
        tree = _with_tile_bounds(_deserialise_tree(subtree), tile_stats, 0)
        return pa.table({"tile": subtree["tile"], "tree": [tree.to_bytes()]})

    samples_df = packed_df.mapInArrow(sample_points, "tile bigint, points binary")
    trees_df = checkpoint_df(
        samples_df.groupBy("tile").applyInArrow(build_subtree, _TREES_SCHEMA)
    )
    split_df = checkpoint_df(
        cogroup_by_tile(
            packed_df, trees_df, repack, _PACKED_SCHEMA, limits.task_donors, "n", "ids"
        )
    )
    bounds_df = _compute_tile_stats(split_df, spaces).withColumn(
        "cell", expr(f"tile & {-(2**_TILE_ID_BITS)}")
    )
    subtrees_df = (
        bounds_df.groupBy("cell")
        .cogroup(trees_df.groupBy("tile"))
        .applyInArrow(attach_bounds, _TREES_SCHEMA)
    )
    return split_df, checkpoint_df(subtrees_df)


def _with_tile_bounds(tree: KdTree, tile_stats: pa.Table, bit_shift: int) -> KdTree:
    """Return the tree with each leaf's bounding box set to the computed bounds of its tile."""
    leaves = tile_stats["tile"].to_numpy() >> bit_shift & (2**_TILE_ID_BITS - 1)
    return tree.with_boxes(
        leaves, *(to_matrix(tile_stats[name]) for name in _BOUND_AGGREGATES)
    )


def _deserialise_tree(subtree: pa.Table) -> KdTree:
    return KdTree.from_bytes(subtree["tree"][0].as_py())


def _remap_visits(visits: pa.Table, leaves: np.ndarray) -> pa.Table:
    """Remap the visits of one cell to the tiles of the given subtree leaves."""
    tile_ids = pa.array(visits["tile"].to_numpy() + leaves)
    return visits.set_column(visits.column_names.index("tile"), "tile", tile_ids)
