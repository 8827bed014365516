"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The centred scatter matrix is computed in a single pass; each task emits one partial aggregate
regardless of its row count. The matrix is factored as ``L @ L.T`` by pivoted Cholesky
decomposition, which also reveals its rank. One-sided Jacobi rotations then orthogonalize the
columns of ``L`` (Veselic and Hari, 1989). Their squared norms are the eigenvalues and their
directions are the components. Small eigenvalues keep their relative accuracy, which matters
because whitening divides by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, size

from tallyfit.functions.columns import quoted
from tallyfit.llm.words import lengths_to_offsets
from tallyfit.operators.blocks import aggregate_batches, to_matrix
from tallyfit.operators.moments import Moments

_EPSILON = np.finfo(float).eps
# A dimension is linearly dependent on earlier pivots once its residual variance ratio is this low.
_RANK_TOLERANCE = 1e-11
_MAX_SWEEPS = 60


@dataclass(frozen=True, eq=False)
class Whitening:
    """PCA whitening fitted on ``n`` vectors, with one unit-norm ``components`` row per eigenvalue.

    Eigenvalues are those of the population covariance (divisor ``n``), in descending order.
    Zero-variance directions cannot be whitened and are dropped. ``total_variance`` is the trace.
    """

    n: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector_col: str = "embedding",
        n_components: int | None = None,
    ) -> Whitening:
        """Fit up to ``n_components`` principal components, or all of them by default.

        Each component is signed so that its largest-magnitude entry is positive. Duplicate rows
        are included. A vector is skipped if it is null, is empty, has a null or non-finite entry,
        or does not have the most common length (ties go to the longest). Fewer than two distinct
        vectors yield no components. Repeated eigenvalues get an arbitrary orthogonal basis of
        their eigenspace. Memory usage is quadratic in the vector length.
        """
        vectors_df = df.selectExpr(
            f"{finite_vector_sql(vector_col)} AS vector"
        ).dropna()
        length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
        dim = (
            length_counts_df.selectExpr("max(struct(count, length)).length").first()[0]
            or 0
        )
        stats = _compute_moments(vectors_df.filter(size("vector") == dim), dim)
        columns = orthogonalize_columns(pivoted_cholesky(stats.scatter))
        norms = np.linalg.norm(columns, axis=0)
        order = np.argsort(-norms, kind="stable")[:n_components]
        axes = (columns / norms).T[order]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
        variances = norms[order] ** 2 / stats.n
        total_var = float(np.sum(stats.deviation**2))
        return cls(
            stats.n, stats.mean, variances, axes * np.reshape(signs, (-1, 1)), total_var
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def apply(
        self, df: DataFrame, vector_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add a whitened vector column with one entry per component.

        Preserves all rows and needs no shuffle. The output is null for vectors that :meth:`fit`
        would skip.
        """
        weights = self.components.T / np.sqrt(self.eigenvalues)
        mean = self.mean
        vector_sql = finite_vector_sql(vector_col)

        def whiten(vectors: pa.Array) -> pa.Array:
            values = (
                to_matrix(vectors.drop_null()).reshape(-1, len(mean) or 1) - mean
            ) @ weights
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            offsets = pa.array(
                lengths_to_offsets(is_valid * weights.shape[1]), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        valid_vector = expr(
            f"IF(size({quoted(vector_col)}) = {len(mean)}, {vector_sql}, NULL)"
        )
        return df.withColumn(
            output_col, arrow_udf(whiten, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Rounding error alone is about 1e-16 times the square root of the condition number.
        """
        whitened_df = self.apply(df, vector_col, "vector").select("vector")
        stats = _compute_moments(whitened_df, len(self.eigenvalues))
        errors = stats.scatter / max(stats.n, 1) - np.eye(len(self.eigenvalues))
        return float(np.abs(errors).max(initial=0))

    def to_dict(self) -> dict[str, Any]:
        """Convert the model to a dictionary for JSON serialization."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Whitening:
        """Restore a model from the output of :meth:`to_dict`."""
        mean, eigenvalues = (
            np.array(data[name], float) for name in ("mean", "eigenvalues")
        )
        components = np.reshape(data["components"], (len(eigenvalues), len(mean)))
        return cls(data["n"], mean, eigenvalues, components, data["total_variance"])


def finite_vector_sql(col_name: str) -> str:
    """Build SQL that casts an array column to doubles.

    The result is null if the array is empty or has a null or non-finite entry.
    """
    vector = f"CAST({quoted(col_name)} AS array<double>)"
    # NaN sorts above infinity, and array_contains returns null on a miss if the array has a null.
    bounded_above = f"array_max({vector}) < double('inf')"
    return f"IF({bounded_above} AND NOT array_contains({vector}, double('-inf')), {vector}, NULL)"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Compute the pivoted Cholesky factor ``L`` such that ``L @ L.T = matrix``.

    ``L`` has as many columns as the rank of the matrix and is triangular in pivot order.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("the entries are too large for their squares to be summed")
    factor = np.zeros_like(matrix)
    residual = np.diag(matrix).copy()
    pivots = []
    for rank in range(len(matrix)):
        residual[residual <= _RANK_TOLERANCE * np.diag(matrix)] = 0
        if not residual.any():
            return factor[:, :rank]
        pivot = residual.argmax()
        column = (matrix[pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual[pivot]
        )
        column[pivots] = 0
        factor[:, rank], residual = column, residual - column**2
        pivots.append(pivot)
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize columns by one-sided Jacobi rotations, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = _EPSILON * np.sqrt(len(factor))
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left, right in _round_robin_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa, bb, ab = (
                np.einsum("ij,ij->i", *pair) for pair in ((a, a), (b, b), (a, b))
            )
            to_rotate = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
            converged &= not to_rotate.any()
            # Use the smaller of the two rotation angles that make the pair orthogonal.
            ratio = ((bb - aa)[to_rotate] / (2 * ab[to_rotate]))[:, None]
            tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = 1 / np.hypot(1, tangent)
            columns[left[to_rotate]] = cosine * (a[to_rotate] - tangent * b[to_rotate])
            columns[right[to_rotate]] = cosine * (b[to_rotate] + tangent * a[to_rotate])
        if converged:
            return columns.T
    raise RuntimeError("the rotations did not settle")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of ``count`` indices in round-robin order, with disjoint pairs per round."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left, right) < count
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _compute_moments(vectors_df: DataFrame, dim: int) -> Moments:
    """Compute the moments of the ``vector`` column, ignoring nulls."""
    names = [str(i) for i in range(dim)]

    def summarise(batch: pa.RecordBatch) -> Moments:
        return Moments.of_block(names, to_matrix(batch["vector"].drop_null()))

    return aggregate_batches(vectors_df, summarise) or Moments.empty(names)
