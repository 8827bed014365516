"""Feature selection for high-cardinality categories, where one refit per feature is too expensive.

Standard recursive feature elimination (RFE) refits once per dropped feature. Here each refit drops
a fraction of the remaining features (Guyon et al., 2002), so the number of fits is logarithmic in
the number of levels. All fits share the same cached sparse rows, which are reindexed on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, when

from tallyfit.functions.columns import Features, column
from tallyfit.operators.encoding import LevelSummary, fit_levels
from tallyfit.operators.moments import moments
from tallyfit.operators.profile import level_counts
from tallyfit.operators.selection import f_scores
from tallyfit.operators.sparse import SparseDesign, SparseEncoding, sparse_design
from tallyfit.session import limit, create_small_df

DROP_FRACTION = 0.5
# Weights are tied if their magnitudes differ by less than this fraction of the largest.
_WEIGHT_TIE_TOLERANCE = 1e-7
_SCORES_SCHEMA = "column_name string, level_name string, n bigint, correlation double, f_score double"

FitFn = Callable[[SparseDesign], np.ndarray]


class EliminationStep(NamedTuple):
    """One RFE fit: its feature indices and weights, in descending order of importance."""

    feature_nos: np.ndarray
    slopes: np.ndarray
    intercept: float

    def weights(self, width: int) -> np.ndarray:
        """Return the standardised weights for the full design matrix, with 0 for dropped features."""
        weights = np.zeros(width)
        weights[0], weights[1 + self.feature_nos] = self.intercept, self.slopes
        return weights


def f_score_table(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
) -> DataFrame:
    """Compute the label correlation and F score of each numeric column and categorical level.

    For a level, ``n`` is its row count. For a numeric column, ``n`` is the total row count and
    ``level_name`` is null. The label and numeric columns must be finite, and a null category sets
    no indicator. Both metrics are null for a constant feature; the F score is also null for a
    perfect correlation or fewer than three rows.
    """
    stats = moments(df, [*numeric_cols, label])
    correlations = stats.correlations(label)
    scores = f_scores(stats, numeric_cols, label)
    numeric_rows = [
        (name, None, stats.n, correlations[name], scores[name]) for name in numeric_cols
    ]
    centred_label_sum = F.sum(column(label) - float(stats.mean[-1]))
    scatter_product = (
        count("*") * (1 - count("*") / stats.n) * float(stats.scatter[-1, -1])
    )
    correlation = try_divide(centred_label_sum, sqrt(scatter_product)).alias(
        "correlation"
    )
    r_squared = col("correlation") ** 2
    is_defined = (r_squared < 1 - 1e-14) & lit(stats.n > 2)
    level_scores_df = level_counts(
        df, categorical_cols, [label], [correlation]
    ).withColumn(
        "f_score", when(is_defined, (stats.n - 2) * r_squared / (1 - r_squared))
    )
    return create_small_df(df.sparkSession, numeric_rows, _SCORES_SCHEMA).unionByName(
        level_scores_df
    )


def eliminate_in_blocks(
    design: SparseDesign,
    fit_fn: FitFn,
    keep: int,
    drop_fraction: float = DROP_FRACTION,
    protected: int = 0,
) -> list[EliminationStep]:
    """Run RFE down to ``keep`` features and return the fit from each step.

    Each step drops the weakest ``drop_fraction`` of the remaining features, and always at least
    one, so a fraction of 0 is standard RFE. When weights are tied, the feature with the highest
    index is dropped first. The first ``protected`` features are never dropped and are not counted.
    """
    if keep < 0 or not 0 <= drop_fraction <= 1:
        raise ValueError(
            "keep must not be negative, and the share must lie between 0 and 1"
        )
    remaining, steps = np.arange(design.width - 1), []
    while True:
        weights = fit_fn(design.narrowed(remaining) if steps else design)
        order = np.append(
            np.arange(protected),
            protected + _argsort_by_magnitude(weights[1 + protected :]),
        )
        steps.append(
            EliminationStep(remaining[order], weights[1:][order], float(weights[0]))
        )
        if (n_candidates := len(remaining) - protected) <= keep:
            return steps
        n_retained = protected + max(
            keep, n_candidates - max(1, int(drop_fraction * n_candidates))
        )
        remaining = np.sort(steps[-1].feature_nos[:n_retained])


def elimination_ranking_table(
    encoding: SparseEncoding, steps: Sequence[EliminationStep]
) -> DataFrame:
    """Return each feature's RFE rank as ``place``, with the first feature dropped ranked last.

    Each row also has the size of the last model that included the feature and the feature's
    standardised weight in that model.
    """
    width = 1 + encoding.n_features
    ranks = np.zeros(width, np.int32)
    model_sizes = np.zeros(width, np.int32)
    weights = np.zeros(width)
    for step in steps:
        idx = 1 + step.feature_nos
        ranks[idx], model_sizes[idx], weights[idx] = (
            1 + np.arange(len(idx)),
            len(idx),
            step.slopes,
        )
    metrics = {"place": ranks, "last_model_size": model_sizes, "last_weight": weights}
    features_df = encoding.terms(metrics).filter("feature_no >= 0")
    return features_df.select("column_name", "level_name", *metrics)


def held_out_errors(
    train: SparseDesign, test: SparseDesign, steps: Sequence[EliminationStep]
) -> list[float]:
    """Compute each step's test RMSE in a single pass. Both designs must use the same encoding."""
    if not test.n:
        return [np.nan] * len(steps)

    def sum_squared_errors(
        labels: np.ndarray, *predictions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return labels, np.square(np.subtract(predictions, labels)).sum(1)

    raw_weights = (train.raw_weights(step.weights(train.width)) for step in steps)
    sse = test.products(
        np.array([*map(test.standardised_weights, raw_weights)]), sum_squared_errors
    ).extra
    return np.sqrt(sse / test.n).tolist()


def shortlist_levels(
    df: DataFrame,
    numeric_features: Features,
    categorical_cols: Sequence[str],
    label: str,
    fit_fn: FitFn,
    n_levels: int | None,
) -> dict[str, LevelSummary]:
    """Run :func:`fit_levels` for a dense search, listing only the top ``n_levels`` levels by RFE.

    Numeric features are included in every fit, and each categorical column's first (reference)
    level is listed in addition. If ``n_levels`` is None or large enough, all levels are listed.

    Selection uses every labelled row, so cross-validation on those rows is optimistically biased
    for the selected levels. Evaluate the result on held-out data.
    """
    if n_levels is None:
        return fit_levels(df, categorical_cols)
    if not 0 <= n_levels <= (max_levels := limit(df.sparkSession, "maxLevels")):
        raise ValueError(f"a shortlist must have between 0 and {max_levels} levels")
    encoding = SparseEncoding.fit(df, numeric_features, categorical_cols)
    selected_df = encoding.vocabulary
    n_numeric = len(encoding.numbers)
    if sum(encoding.n_indicators) > n_levels:
        with sparse_design(
            df.filter(column(label).isNotNull()), encoding, label
        ) as design:
            final_step = eliminate_in_blocks(
                design, fit_fn, n_levels, protected=n_numeric
            )[-1]
        selected_df = selected_df.filter(
            col("feature_no").isin(final_step.feature_nos.tolist())
        )
    selected_rows = selected_df.collect()
    summaries = {}
    for name, summary in fit_levels(df, categorical_cols, indicators=()).items():
        levels = {row.level_name for row in selected_rows if row.column_name == name}
        summaries[name] = summary._replace(
            listed=sorted(levels | {summary.first} - {None})
        )
    return summaries


def _argsort_by_magnitude(weights: np.ndarray) -> np.ndarray:
    """Return indices sorted by descending absolute weight; ties keep their original order."""
    magnitudes = np.abs(weights)
    order = np.argsort(-magnitudes)
    largest = magnitudes.max(initial=0)
    tie_groups = np.cumsum(
        -np.diff(magnitudes[order], prepend=largest) > _WEIGHT_TIE_TOLERANCE * largest
    )
    return order[np.lexsort((order, tie_groups))]
