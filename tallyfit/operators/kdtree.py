"""A k-d tree with vectorised batch search over points that may have missing coordinates.

The tree defines the spatial cells used for Spark partitioning and runs the nearest-neighbour search
within each task. Distance is the mean squared difference over the coordinates observed in both
points. Within a task, points are first split by missingness pattern, since that determines which
coordinates contribute to the distance.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 24
_QUERY_BATCH_SIZE = 512
_LEAF_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 2**15


class NeighbourMatches(NamedTuple):
    """Matched (query index, point index) pairs with distances and shared coordinate counts."""

    query: np.ndarray
    point: np.ndarray
    mean_square: np.ndarray
    n_shared: np.ndarray


_EMPTY_MATCHES = NeighbourMatches(
    np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0)
)


@dataclass(frozen=True, eq=False)
class KdTree:
    """An array-backed k-d tree with nodes stored in level order.

    A node contains the points ``order[start : start + size]``, and ``left`` is -1 for a leaf.
    ``low`` and ``high`` form its bounding box and are NaN where any of its points is missing the
    coordinate. ``known`` is true where at least one of its points has the coordinate.
    """

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    known: np.ndarray
    order: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, gaps_first: bool = True
    ) -> KdTree:
        """Build the tree level by level, splitting each node at the mean of its widest axis.

        With ``gaps_first``, nodes are split on missingness first. Otherwise, points missing a
        coordinate are separated only when it is the next split axis. That gives looser bounds, but
        a point's neighbours span fewer leaves.
        """
        coordinates = np.ascontiguousarray(points.T)
        order = np.arange(len(points))
        start = np.array([0])
        size = np.array([len(points)])
        levels, n_nodes = [], 1
        while len(size):
            positions, offsets, nodes = (
                ranges(start, size),
                np.cumsum(size) - size,
                np.arange(len(size)),
            )
            point_node, level_coords = np.repeat(nodes, size), coordinates.take(
                order[positions], axis=1
            )
            low = np.minimum.reduceat(level_coords, offsets, axis=1).T
            high = np.maximum.reduceat(level_coords, offsets, axis=1).T
            n_missing = np.add.reduceat(np.isnan(level_coords), offsets, axis=1).T
            known = n_missing < size[:, None]
            n_separable = n_missing * known
            width = np.nan_to_num(high - low)
            if not gaps_first:
                nan_min, nan_max = (
                    f.reduceat(level_coords, offsets, axis=1).T
                    for f in (np.fmin, np.fmax)
                )
                width = np.nan_to_num(nan_max - nan_min)
                n_separable *= width == width.max(1, keepdims=True)
            split_on_missing = n_separable.any(1)
            axis = np.where(split_on_missing, n_separable.argmax(1), width.argmax(1))
            values = level_coords[axis[point_node], np.arange(len(positions))]
            mean = np.add.reduceat(values / size[point_node], offsets)
            clipped_mean = np.clip(
                mean, low[nodes, axis], np.nextafter(high[nodes, axis], -np.inf)
            )
            threshold = np.where(split_on_missing, np.inf, clipped_mean)
            should_split = (size > leaf_size) & (split_on_missing | width.any(1))
            goes_right = should_split[point_node] & ~(values <= threshold[point_node])
            order[positions] = order[positions][
                np.argsort(2 * point_node + goes_right, kind="stable")
            ]
            left = np.where(
                should_split, n_nodes + 2 * (np.cumsum(should_split) - 1), -1
            )
            levels.append((axis, threshold, left, start, size, low, high, known))
            n_left = size - np.add.reduceat(goes_right, offsets)
            start = np.column_stack([start, start + n_left])[should_split].ravel()
            size = np.column_stack([n_left, size - n_left])[should_split].ravel()
            n_nodes += len(size)
        return cls(*map(np.ascontiguousarray, _concat_fields(levels)), order, leaf_size)

    def to_bytes(self) -> bytes:
        """Serialise the tree as a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        """Deserialise a tree from the output of :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def with_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, known: np.ndarray
    ) -> KdTree:
        """Return a tree with the same splits and the given leaf bounds propagated to the root."""
        boxes = {
            "low": self.low.copy(),
            "high": self.high.copy(),
            "known": self.known.copy(),
        }
        tree = replace(self, order=self.order[:0], **boxes)
        tree.low[leaves], tree.high[leaves], tree.known[leaves] = low, high, known
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            tree.low[node], tree.high[node] = tree.low[children].min(0), tree.high[
                children
            ].max(0)
            tree.known[node] = tree.known[children].any(0)
        return tree

    def fan_out(self, observed: np.ndarray) -> float:
        """Estimate how many leaves a query reaches if it has only the ``observed`` coordinates."""
        n_leaves = np.ones(len(self.left))
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            weights = (
                self.size[children] / self.size[node]
                if observed[self.axis[node]]
                else (1, 1)
            )
            n_leaves[node] = n_leaves[children] @ weights
        return n_leaves[0]

    def leaf_of(self, points: np.ndarray, as_member: bool = False) -> np.ndarray:
        """Return a leaf near each point or, with ``as_member``, the leaf that would store it."""
        node = np.zeros(len(points), np.int64)
        active = np.flatnonzero(self.left[node] >= 0)
        while len(active):
            current = node[active]
            value = points[active, self.axis[current]]
            goes_right = (value > self.threshold[current]) | (
                as_member & np.isnan(value)
            )
            node[active] = self.left[current] + goes_right
            active = active[self.left[node[active]] >= 0]
        return node

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, norm_order: int = 2
    ) -> list[np.ndarray]:
        """Return point indices, leaves and distance lower bounds for leaves within each radius.

        With ``norm_order`` 1, distance is the mean absolute difference instead.
        """
        return _concat_fields(list(self.portions_within(points, radius, norm_order)))

    def portions_within(
        self, points: np.ndarray, radius: np.ndarray, norm_order: int = 2
    ) -> Iterator[list[np.ndarray]]:
        """Yield the results of :meth:`leaves_within` in batches of bounded size.

        The caller may shrink ``radius`` in place between batches.
        """
        observed = ~np.isnan(points)
        batch = []
        n_buffered = 0
        stack = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
        while stack:
            query, node = stack.pop()
            if len(query) > _PAIR_BATCH_SIZE:
                stack.append((query[_PAIR_BATCH_SIZE:], node[_PAIR_BATCH_SIZE:]))
                query = query[:_PAIR_BATCH_SIZE]
                node = node[:_PAIR_BATCH_SIZE]
            coords = points.take(query, 0)
            delta = np.fmax(
                np.maximum(
                    self.low.take(node, 0) - coords, coords - self.high.take(node, 0)
                ),
                0,
            )
            n_shared = _count_true(observed.take(query, 0) & self.known.take(node, 0))
            with np.errstate(all="ignore"):
                total = (
                    np.einsum("ij,ij->i", delta, delta)
                    if norm_order == 2
                    else delta.sum(1)
                )
                lower_bound = total * (1 - 1e-12) / n_shared
            in_radius = lower_bound <= radius[query]
            left = self.left[node]
            emit = in_radius & (left < 0)
            descend = in_radius & (left >= 0)
            batch.append((query[emit], node[emit], lower_bound[emit]))
            if descend.any():
                stack.append(
                    (
                        np.repeat(query[descend], 2),
                        (left[descend, None] + [0, 1]).ravel(),
                    )
                )
            if (n_buffered := n_buffered + emit.sum()) >= _PAIR_BATCH_SIZE or not stack:
                yield _concat_fields(batch)
                batch, n_buffered = [], 0


def find_nearest(
    points: np.ndarray, queries: np.ndarray, k: int, radius: np.ndarray
) -> NeighbourMatches:
    """Find each query's exact ``k`` nearest points within its radius; lower indices win ties."""
    observed = ~np.isnan(queries)
    bitmasks = np.packbits(observed, axis=1)
    _, pattern, counts = np.unique(
        bitmasks.view(f"V{bitmasks.shape[1]}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    # Splits on an axis cannot prune for queries missing it, so frequent missingness patterns get
    # their own tree.
    pattern[
        (counts[pattern] < _QUERY_BATCH_SIZE) | (observed == observed.any(0)).all(1)
    ] = -1
    results = [_EMPTY_MATCHES]
    for group in (np.flatnonzero(pattern == value) for value in np.unique(pattern)):
        axes = observed[group].any(0)
        if not (len(points) and axes.any()):
            continue
        tree = KdTree.build(points[:, axes], max(_LEAF_SIZE, k))
        ordered_points = points[np.ix_(tree.order, axes)]
        for batch in np.array_split(group, -(-len(group) // _QUERY_BATCH_SIZE)):
            matches = _search(
                tree, ordered_points, queries[np.ix_(batch, axes)], k, radius[batch]
            )
            results.append(matches._replace(query=batch[matches.query]))
    return NeighbourMatches(*_concat_fields(results))


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate the half-open index ranges ``[start[i], start[i] + size[i])``."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _search(
    tree: KdTree,
    ordered_points: np.ndarray,
    queries: np.ndarray,
    k: int,
    radius: np.ndarray,
) -> NeighbourMatches:
    """Tighten each radius using points near the query's leaf, then scan leaves nearest first."""
    window_size = min(2 * tree.leaf_size, len(ordered_points))
    radius = radius.copy()
    if window_size >= k:
        window_start = np.clip(
            tree.start[tree.leaf_of(queries)] - window_size // 3,
            0,
            len(ordered_points) - window_size,
        )
        window_points = ordered_points.take(
            (window_start[:, None] + np.arange(window_size)).ravel(), 0
        )
        distances = _mean_squared_distance(
            np.repeat(queries, window_size, 0), window_points
        )[0].reshape(-1, window_size)
        radius = np.fmin(radius, np.partition(distances, k - 1)[:, k - 1])
    best = _EMPTY_MATCHES
    for query, leaf in _iter_candidate_leaves(tree, queries, radius):
        # An oversized leaf holds duplicates of one point, so only its first entries can be top k.
        counts = np.minimum(tree.size[leaf], tree.leaf_size)
        query_idx = np.repeat(query, counts)
        positions = ranges(tree.start[leaf], counts)
        distance, n_shared = _mean_squared_distance(
            queries.take(query_idx, 0), ordered_points.take(positions, 0)
        )
        in_radius = np.flatnonzero(distance <= radius[query_idx])
        matches = NeighbourMatches(
            query_idx[in_radius],
            tree.order[positions[in_radius]],
            distance[in_radius],
            n_shared[in_radius],
        )
        candidates = NeighbourMatches(*_concat_fields([best, matches]))
        sort_idx = np.lexsort(
            (candidates.point, candidates.mean_square, candidates.query)
        )
        rank = np.arange(len(sort_idx)) - np.searchsorted(
            candidates.query[sort_idx], candidates.query[sort_idx]
        )
        best = NeighbourMatches(*(values[sort_idx[rank < k]] for values in candidates))
        kth_idx = sort_idx[rank == k - 1]
        radius[candidates.query[kth_idx]] = candidates.mean_square[kth_idx]
    return best


def _iter_candidate_leaves(
    tree: KdTree, queries: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of in-radius (query, leaf) pairs, pruning as the caller shrinks ``radius``."""
    for query, leaf, lower_bound in tree.portions_within(queries, radius):
        with np.errstate(all="ignore"):
            pending = np.argsort(np.nan_to_num(lower_bound / radius[query]))
        while len(pending):
            batch = pending[:_LEAF_BATCH_SIZE]
            pending = pending[_LEAF_BATCH_SIZE:]
            yield query[batch], leaf[batch]
            pending = pending[lower_bound[pending] <= radius[query[pending]]]


def _mean_squared_distance(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise distances (NaN if no coordinate is shared) and shared coordinate counts."""
    with np.errstate(all="ignore"):
        squares = np.square(a - b)
        n_shared = _count_true(squares >= 0)
        return np.einsum("ij->i", np.fmax(squares, 0, out=squares)) / n_shared, n_shared


def _count_true(mask: np.ndarray) -> np.ndarray:
    """Sum each row of a narrow boolean matrix; a matmul is several times faster than ``sum``."""
    return mask.astype(np.float32) @ np.ones(mask.shape[1], np.float32)


def _concat_fields(batches: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(field) for field in zip(*batches, strict=True)]
