"""Sparse one-hot encoding and design matrices for high-cardinality categorical columns.

Levels are stored in a vocabulary table, and each row holds only the index of the active indicator
for each categorical column. Models access the standardised design matrix through matrix-vector
products, so nothing is quadratic in the feature count and no query plan has a column per level.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, concat_ws, expr, lit

from tallyfit.functions.columns import (
    Features,
    normalize_features,
    column,
    literal,
    sum_sql,
)
from tallyfit.operators.blocks import (
    CachedBlocks,
    MergeFn,
    add_each,
    aggregate_rows,
    cached_blocks,
)
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.operators.linear import INTERCEPT, LinearModel
from tallyfit.operators.moments import Moments
from tallyfit.operators.profile import level_counts
from tallyfit.operators.ranking import with_row_numbers
from tallyfit.session import limit, checkpoint_df, create_small_df, spread
from tallyfit.sources.outputs import OpenRun, Run
from tallyfit.storage import store

# Maximum bytes of the design matrix that one task reads per pass.
TASK_BYTES = 2**27

_LEVEL_KEYS = ("column_name", "level_name")
_VOCABULARY_SCHEMA = "column_name string, level_name string, feature_no bigint"
_TERMS_SCHEMA = "column_name string, level_name string, coefficient double"

# Maps a block's labels and scores to per-row response vectors, followed by one extra aggregate.
ResponseFn = Callable[..., tuple]


class DesignProducts(NamedTuple):
    """The product ``Z.T @ r`` for each response vector ``r``, plus the extra aggregate.

    ``precondition`` applies an approximate inverse of ``I + Z.T @ diag(r) @ Z`` to a vector,
    where ``r`` is the last response.
    """

    with_features: np.ndarray
    extra: Any
    precondition: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SparseEncoding:
    """A sparse one-hot encoding that drops the first level of each categorical column.

    Features are indexed from 0: the numeric features in ``numbers``, then the indicators.
    ``vocabulary`` maps each ``(column_name, level_name)`` to its ``feature_no``, and ``categories``
    maps each column to its size in the vocabulary, in bytes. Levels are matched exactly and sorted
    by code point.
    """

    numbers: dict[str, str]
    categories: dict[str, int]
    vocabulary: DataFrame
    n_indicators: list[int]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_features: Features, categories: Sequence[str]
    ) -> SparseEncoding:
        """Build the vocabulary from the string columns named in ``categories``."""
        if not categories:
            return cls(
                normalize_features(numeric_features),
                {},
                create_small_df(df.sparkSession, [], _VOCABULARY_SCHEMA),
                [],
            )
        counts_df = checkpoint_df(level_counts(df, categories))
        numeric_features = normalize_features(numeric_features)
        agg_exprs = (
            "min(level_name)",
            "count(*) - 1",
            "sum(32 + octet_length(level_name))",
        )
        column_stats = (
            counts_df.groupBy("column_name").agg(*map(expr, agg_exprs)).collect()
        )
        for name, reference_level, *_ in column_stats:
            counts_df = counts_df.filter(
                (col("column_name") != name) | (col("level_name") != reference_level)
            )
        column_order = array_position(lit(list(categories)), col("column_name"))
        indexed_df = with_row_numbers(counts_df, [column_order, "level_name"])
        vocabulary = indexed_df.selectExpr(
            *_LEVEL_KEYS, f"place + {len(numeric_features) - 1} AS feature_no"
        )
        sizes = dict.fromkeys(categories, (0, 0)) | {
            name: stats for name, _, *stats in column_stats
        }
        byte_sizes = {name: size for name, (_, size) in sizes.items()}
        return cls(
            numeric_features,
            byte_sizes,
            checkpoint_df(vocabulary),
            [count for count, _ in sizes.values()],
        )

    @property
    def n_features(self) -> int:
        """The total number of numeric and indicator features."""
        return len(self.numbers) + sum(self.n_indicators)

    @property
    def features(self) -> DataFrame:
        """One row per feature, with its ``name``. Numeric features have a null level."""
        numeric_rows = [(name, None, index) for index, name in enumerate(self.numbers)]
        numeric_df = create_small_df(
            self.vocabulary.sparkSession, numeric_rows, _VOCABULARY_SCHEMA
        )
        return numeric_df.union(self.vocabulary).withColumn(
            "name", concat_ws("_", *_LEVEL_KEYS)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``feature_nos``: the active indicator's index per categorical column, or null."""
        return _with_category_lookups(
            df, self.categories, self.vocabulary, "feature_no", "feature_nos"
        )

    def terms(self, weights: Mapping[str, np.ndarray]) -> DataFrame:
        """Return the :attr:`features` and the intercept, with one column per named weight vector.

        The first element of each vector is the intercept.
        """
        spark = self.vocabulary.sparkSession
        weights_table = pa.table(
            {"feature_no": np.arange(-1, self.n_features), **weights}
        )
        terms_df = shuffle_join(
            spark.createDataFrame(weights_table), self.features, ["feature_no"], "left"
        )
        return terms_df.fillna(INTERCEPT, ["column_name", "name"])


@dataclass(frozen=True)
class SparseModel:
    """A linear model on unscaled features. ``terms`` has a ``coefficient`` per column and level."""

    terms: DataFrame
    numeric: LinearModel
    categories: dict[str, int]

    @classmethod
    def of(cls, encoding: SparseEncoding, weights: np.ndarray) -> SparseModel:
        """Build a model from ``weights``, which holds the intercept followed by the slopes."""
        terms = checkpoint_df(
            encoding.terms({"coefficient": weights}).select(*_LEVEL_KEYS, "coefficient")
        )
        intercept, *slopes = weights[: 1 + len(encoding.numbers)].tolist()
        numeric_model = LinearModel(
            dict(zip(encoding.numbers, slopes, strict=True)), intercept
        )
        return cls(terms, numeric_model, encoding.categories)

    def score(
        self, df: DataFrame, name: str, numeric_features: Features | None = None
    ) -> DataFrame:
        """Add the linear predictor as column ``name``. Null and unseen levels contribute zero."""
        effect_exprs = (f"nvl(_effects[{i}], 0D)" for i in range(len(self.categories)))
        score_col = expr(
            sum_sql([self.numeric.score_sql(numeric_features), *effect_exprs])
        )
        effects_df = _with_category_lookups(
            df, self.categories, self.terms, "coefficient", "_effects"
        )
        return effects_df.withColumn(name, score_col).drop("_effects")

    def save(self, run: OpenRun) -> None:
        """Write the coefficients as a table and the remaining scoring metadata as JSON."""
        run.write_table("coefficients", self.terms)
        run.write_json(
            "model", {"numeric": self.numeric.to_dict(), "categories": self.categories}
        )

    @classmethod
    def load(cls, run: Run) -> SparseModel:
        """Load a model written by :meth:`save`."""
        metadata = run.read_json("model")
        terms = run.read_table("coefficients", _TERMS_SCHEMA)
        return cls(
            terms, LinearModel.from_dict(metadata["numeric"]), metadata["categories"]
        )


class SparseDesign:
    """A cached design matrix ``Z``: an intercept column of ones, then the standardised features.

    Constant features become all-zero columns. Create instances with :func:`sparse_design`.
    """

    def __init__(
        self, blocks: CachedBlocks, n_numeric: int, n_indicators: Sequence[int]
    ):
        dense_cols = [str(i) for i in range(1 + n_numeric)]
        n_features = n_numeric + sum(n_indicators)
        self._category = np.repeat(np.arange(len(n_indicators)), n_indicators)

        def compute_block_stats(block: np.ndarray) -> tuple[Moments, np.ndarray]:
            dense, indices = np.split(block, [len(dense_cols)], axis=1)
            counts = np.bincount(
                indices.astype(np.intp).ravel(), minlength=n_features + 1
            )
            return Moments.of_block(dense_cols, dense), counts[n_numeric:-1]

        empty_stats = Moments.empty(dense_cols), np.zeros(n_features - n_numeric)
        moments, counts = (
            blocks.aggregate(compute_block_stats, add_each, 8 * n_features)
            or empty_stats
        )
        frequencies = counts / max(moments.n, 1)
        stddev = np.append(
            moments.deviation[1:], np.sqrt(frequencies * (1 - frequencies))
        )
        self.n = moments.n
        self.width = 1 + n_features
        self.label_mean = float(moments.mean[0])
        self._blocks = blocks
        self._number_means = moments.mean[1:]
        self._shares = frequencies
        self._per_unit = np.append(1, (stddev > 0) / np.where(stddev > 0, stddev, 1))
        # Centre numeric features per row, but indicators only in aggregates to preserve sparsity.
        self._offsets = np.append(np.zeros(1 + n_numeric), frequencies)

    def raw_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert standardised weights to the equivalent unscaled intercept and slopes."""
        unscaled_weights = weights * self._per_unit
        unscaled_weights[0] -= unscaled_weights[1:] @ np.append(
            self._number_means, self._shares
        )
        return unscaled_weights

    def standardised_weights(self, unscaled_weights: np.ndarray) -> np.ndarray:
        """Convert an unscaled intercept and slopes to weights with the same scores on this data."""
        weights = np.divide(
            unscaled_weights,
            self._per_unit,
            out=np.zeros(self.width),
            where=self._per_unit > 0,
        )
        weights[0] += unscaled_weights[1:] @ np.append(self._number_means, self._shares)
        return weights

    def narrowed(self, kept: np.ndarray) -> SparseDesign:
        """Select the features at the ascending indices in ``kept``, without copying rows."""
        n_numeric = len(self._number_means)
        numeric_indices, indicator_indices = np.split(
            kept, [np.searchsorted(kept, n_numeric)]
        )

        def reindex_block(block: np.ndarray) -> np.ndarray:
            old_indices = block[:, 1 + n_numeric :].astype(np.intp)
            new_indices = np.searchsorted(kept, old_indices)
            new_indices[np.append(kept, -1)[new_indices] != old_indices] = len(kept)
            return np.hstack([block[:, np.append(0, 1 + numeric_indices)], new_indices])

        n_indicators = np.bincount(
            self._category[indicator_indices - n_numeric], minlength=1
        ).tolist()
        return SparseDesign(
            self._blocks.mapped(reindex_block), len(numeric_indices), n_indicators
        )

    @property
    def widest_category(self) -> np.ndarray:
        """The feature indices of the categorical column with the most indicators."""
        category_index = np.bincount(self._category, minlength=1).argmax()
        return len(self._number_means) + np.flatnonzero(
            self._category == category_index
        )

    def shares(self, indicators: np.ndarray) -> np.ndarray:
        """Return the fraction of rows in which each indicator, given by feature index, is 1."""
        return self._shares[indicators - len(self._number_means)]

    def level_sums(
        self, summary_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], Any]
    ) -> Any:
        """Group rows by level of the :attr:`widest_category` and sum the ``summary_fn`` results.

        For each batch of levels, ``summary_fn`` receives a mask of the levels that have an
        indicator, their row counts, and their means of the centred label and of all other
        standardised features.
        """
        group_indices = self.widest_category
        n_numeric = len(self._number_means)
        means = np.append(self.label_mean, self._number_means).tolist()
        dense_cols = [f"x{i}" for i in range(len(means))]
        index_cols = [f"place{i}" for i in range(self._category.max() + 1)]
        group_col = index_cols[self._category[group_indices[0] - n_numeric]]
        other_indices = np.setdiff1d(np.arange(self.width), group_indices + 1)
        count_exprs = (
            f"IF({index_cols[self._category[feature_index - n_numeric]]} = {feature_index}, n, 0)"
            for feature_index in other_indices[len(dense_cols) :] - 1
        )
        totals = [
            expr(f"sum({sql}) AS total{i}")
            for i, sql in enumerate([*dense_cols, *count_exprs])
        ]
        select_exprs = [
            f"{group_col} < {self.width - 1}",
            "n",
            *(f"total{i} / n" for i in range(len(other_indices))),
        ]
        offsets = self._offsets[other_indices]
        scales = self._per_unit[other_indices]
        input_cols = [*dense_cols, *index_cols]

        def summarise_block(block: np.ndarray) -> Any:
            return summary_fn(
                block[:, 0] == 1, block[:, 1], (block[:, 2:] - offsets) * scales
            )

        with self._blocks.mapped(lambda block: block[:, : len(input_cols)]).as_table(
            input_cols
        ) as design_df:
            centred_sums = (
                F.sum(col(name) - mean).alias(name)
                for name, mean in zip(dense_cols, means, strict=True)
            )
            # Expand to one column per indicator only after both shuffles to keep their rows narrow.
            partial_agg_df = (
                design_df.groupBy(index_cols)
                .agg(F.count("*").alias("n"), *centred_sums)
                .repartition(group_col)
            )
            level_totals_df = partial_agg_df.groupBy(group_col).agg(
                F.sum("n").alias("n"), *totals
            )
            return aggregate_rows(level_totals_df, select_exprs, summarise_block)

    def products(self, weights: np.ndarray, response_fn: ResponseFn) -> DesignProducts:
        """Compute ``Z.T @ r`` in a single pass for each response ``r`` from ``response_fn``.

        ``response_fn`` receives the labels, then ``Z @ w`` for each row ``w`` of ``weights``.
        """
        means, width = self._number_means, self.width
        # Pad with a trailing zero weight for categorical columns with no active indicator.
        unscaled_weights = np.pad(
            np.atleast_2d(weights) * self._per_unit, [(0, 0), (0, 1)]
        )
        unscaled_weights[:, 0] -= (unscaled_weights[:, :-1] * self._offsets).sum(1)

        def compute_block_products(block: np.ndarray) -> tuple[np.ndarray, ...]:
            dense = np.vstack(
                [np.ones(len(block)), (block[:, 1 : 1 + len(means)] - means).T]
            )
            indices = block[:, len(dense) :].T.astype(np.intp, order="C") + 1
            scores = (
                w[: len(dense)] @ dense + w.take(indices).sum(0)
                for w in unscaled_weights
            )
            *responses, extra = response_fn(block[:, 0], *scores)
            tiled_responses = (
                np.tile(response, len(indices)) for response in responses
            )
            sums = np.array(
                [
                    np.bincount(indices.ravel(), r, width + 1)[:-1]
                    for r in tiled_responses
                ]
            )
            sums[:, : len(dense)] = responses @ dense.T
            return sums, np.square(dense) @ responses[-1], extra

        sums, dense_sum_squares, extra = self._blocks.aggregate(
            compute_block_products, add_each, 8 * width
        )
        feature_products = (sums - sums[:, :1] * self._offsets) * self._per_unit
        return DesignProducts(
            feature_products,
            extra,
            partial(self._precondition, sums[-1], dense_sum_squares),
        )

    def _precondition(
        self, sums: np.ndarray, dense_sum_squares: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        """Apply a diagonal (Jacobi) preconditioner with a rank-one correction per category.

        The correction divides by the curvature along the category's nearly flat direction:
        shifting all of its coefficients equally is equivalent to changing only the rows of the
        dropped reference level.
        """
        total_weight = sums[0]
        n_dense = len(dense_sum_squares)

        def centred_sum_squares(
            weight: np.ndarray, frequency: np.ndarray
        ) -> np.ndarray:
            return (
                weight * (1 - frequency) ** 2 + (total_weight - weight) * frequency**2
            )

        diagonal = (
            np.append(
                dense_sum_squares, centred_sum_squares(sums[n_dense:], self._shares)
            )
            * self._per_unit**2
        )
        result = vector / (1 + diagonal)
        stddev = np.sqrt(self._shares * (1 - self._shares))
        weight, frequency, squared_norm, projection = (
            np.bincount(self._category, values)
            for values in (
                sums[n_dense:],
                self._shares,
                stddev**2,
                stddev * vector[n_dense:],
            )
        )
        curvature = np.where(
            squared_norm > 0, squared_norm + centred_sum_squares(weight, frequency), 1
        )
        result[n_dense:] += (
            stddev * projection[self._category] / curvature[self._category]
        )
        return result

    def dense_sums(
        self,
        summary_fn: Callable[[np.ndarray, np.ndarray], Any],
        merge_fn: MergeFn = operator.add,
    ) -> Any:
        """Aggregate ``summary_fn(rows of Z, labels)`` over all blocks in a single pass.

        Each block is converted to a dense matrix, so this only suits designs with few features.
        """
        means = self._number_means
        offsets = self._offsets
        scales = self._per_unit

        def summarise_dense_block(block: np.ndarray) -> Any:
            labels, numeric_values, indices = np.split(
                block, [1, 1 + len(means)], axis=1
            )
            dense = np.zeros((len(block), len(offsets) + 1))
            dense[:, 0], dense[:, 1 : 1 + len(means)] = 1, numeric_values - means
            np.put_along_axis(dense, indices.astype(np.intp) + 1, 1, axis=1)
            return summary_fn((dense[:, :-1] - offsets) * scales, labels)

        return self._blocks.aggregate(summarise_dense_block, merge_fn)


@contextmanager
def sparse_design(
    df: DataFrame, encoding: SparseEncoding, label: str
) -> Iterator[SparseDesign]:
    """Encode and cache ``df`` as a design matrix. The label and numeric features must be finite.

    Each pass sends a few vectors with one entry per feature to every task and back, so the feature
    count is limited by ``spark.tallyfit.maxCoefficients``.
    """
    if encoding.n_features > (
        max_coefficients := limit(df.sparkSession, "maxCoefficients")
    ):
        raise ValueError(f"more than {max_coefficients} coefficients")
    n_features = encoding.n_features
    numeric_features = encoding.numbers
    index_exprs = (
        f"nvl(feature_nos[{i}], {n_features})" for i in range(len(encoding.categories))
    )
    select_exprs = [
        *normalize_features([label]).values(),
        *numeric_features.values(),
        *index_exprs,
    ]
    aliased_exprs = (f"{sql} AS c{i}" for i, sql in enumerate(select_exprs))
    encoded_df = store(encoding.apply(df).selectExpr(*aliased_exprs))
    rows_per_task = TASK_BYTES // (8 * len(select_exprs))
    encoded_df = spread(
        encoded_df, rows_per_task=rows_per_task, most_rows=rows_per_task
    )
    with cached_blocks(encoded_df, encoded_df.columns) as blocks:
        yield SparseDesign(blocks, len(numeric_features), encoding.n_indicators)


def _with_category_lookups(
    df: DataFrame,
    categories: Mapping[str, int],
    lookup_df: DataFrame,
    value: str,
    name: str,
) -> DataFrame:
    """Add array column ``name`` with the ``value`` in ``lookup_df`` for each category's level."""
    value_cols: list[Column] = []
    for category, size_bytes in categories.items():
        category_df = lookup_df.filter(f"column_name = {literal(category)}")
        temp_col = f"_found_{len(value_cols)}"
        lookup = Lookup(
            category_df.select("level_name", value).toDF("_level", temp_col),
            ["_level"],
            size_bytes,
        )
        df = lookup.attach(df.withColumn("_level", column(category))).drop("_level")
        df = df if lookup.is_small else store(df)
        value_cols.append(col(temp_col))
    return df.withColumn(name, array(*value_cols)).drop(*value_cols)
