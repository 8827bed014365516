"""Log and Box-Cox transforms of a target, with exact inverses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.functions.columns import (
    Features,
    all_finite,
    normalize_features,
    literal,
    quoted,
)
from tallyfit.operators.blocks import (
    CachedBlocks,
    aggregate_rows,
    cached_blocks,
    merge_keyed,
)
from tallyfit.operators.linear import RegressionErrors, LinearModel
from tallyfit.operators.moments import Moments

# A non-positive minimum is shifted to this distance above zero.
SHIFT_MARGIN = 1e-6
_GRID = np.linspace(-1, 1, 33)
_MIN_GRID_STEP = 1e-3


@dataclass(frozen=True)
class BoxCox:
    """Box-Cox transform ``(r^power - 1) / power`` of ``r = (y - shift) / unit``; ``ln r`` at power 0.

    Fitting sets ``unit`` to the geometric mean. This changes the result only by a linear map, but
    avoids the loss of precision that a strongly negative power would otherwise cause.
    """

    shift: float
    power: float
    unit: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame, value_col: str) -> BoxCox:
        """Fit a shift that makes all finite values positive, and the maximum-likelihood power."""
        finite_df = df.filter(all_finite(value_col))
        value_sql = quoted(value_col)
        min_value, max_value = finite_df.selectExpr(
            f"double(min({value_sql}))", f"double(max({value_sql}))"
        ).collect()[0]
        log_transform = cls(
            (
                min_value - SHIFT_MARGIN
                if min_value is not None and min_value <= 0
                else 0.0
            ),
            0.0,
        )
        if min_value == max_value:
            return cls(log_transform.shift, 1.0)
        with cached_blocks(
            finite_df, [log_transform.forward_sql(value_sql)]
        ) as log_blocks:
            n, log_sum = log_blocks.aggregate(
                lambda block: np.array([len(block), block.sum()])
            )
            return cls(
                log_transform.shift,
                _find_best_power(log_blocks, n, log_sum),
                float(np.exp(log_sum / n)),
            )

    @property
    def logarithm(self) -> BoxCox:
        """The log transform with the same shift."""
        return BoxCox(self.shift, 0.0)

    @property
    def textbook(self) -> BoxCox:
        """The standard Box-Cox transform: the same shift and power, without rescaling."""
        return BoxCox(self.shift, self.power)

    def forward_sql(self, sql: str) -> str:
        """Return the SQL expression for the transformed value."""
        log_sql = f"ln(({sql} - {literal(self.shift)}) / {literal(self.unit)})"
        power_sql = literal(self.power)
        return (
            f"(expm1({power_sql} * {log_sql}) / {power_sql})" if self.power else log_sql
        )

    def inverse_sql(self, sql: str) -> str:
        """Return the SQL expression for the inverse, which is null outside the transform's range."""
        power_sql = literal(self.power)
        log_sql = f"log1p({power_sql} * ({sql})) / {power_sql}" if self.power else sql
        return f"(exp({log_sql}) * {literal(self.unit)} + {literal(self.shift)})"


def clipped_log_errors(
    df: DataFrame,
    features: Features,
    target_col: str,
    group_sql: str,
    models: Mapping[int, Sequence[LinearModel]],
    max_log_prediction: float,
) -> dict[int, list[tuple[RegressionErrors, RegressionErrors]]]:
    """Compute original-scale and log-scale errors of ``ln(1 + target)`` models in a single pass.

    Each group of rows is scored by its own models, and predictions are clipped to
    ``[0, max_log_prediction]``. These errors are nonlinear, so they cannot be derived from moments.
    """
    feature_names = list(normalize_features(features))
    weights_by_group = {
        group: np.array([model.raw_weights(feature_names) for model in group_models]).T
        for group, group_models in models.items()
    }

    def summarise_block(
        block: np.ndarray,
    ) -> dict[tuple[int, str, str], np.ndarray | Moments]:
        block_stats = {}
        for group, weights in weights_by_group.items():
            rows = block[block[:, 0] == group]
            y, in_log_domain = rows[:, 1:2], rows[:, 1] > -1
            log_predictions = np.clip(rows[:, 2:] @ weights, 0, max_log_prediction)
            pairs_by_scale = {
                "original": (y, np.expm1(log_predictions)),
                "log": (np.log1p(y[in_log_domain]), log_predictions[in_log_domain]),
            }
            for scale, (actual, predicted) in pairs_by_scale.items():
                block_stats[group, scale, "sse"] = np.square(actual - predicted).sum(0)
                block_stats[group, scale, "actual"] = Moments.of_block(
                    [target_col], actual
                )
        return block_stats

    select_exprs = [
        group_sql,
        quoted(target_col),
        "1",
        *normalize_features(features).values(),
    ]
    totals = aggregate_rows(df, select_exprs, summarise_block, merge_keyed)
    totals = totals or summarise_block(np.empty((0, len(select_exprs))))

    def get_errors(group: int, scale: str) -> list[RegressionErrors]:
        moments = totals[group, scale, "actual"]
        return [
            RegressionErrors(moments.n, sse, moments.scatter[0, 0])
            for sse in totals[group, scale, "sse"]
        ]

    return {
        group: list(
            zip(get_errors(group, "original"), get_errors(group, "log"), strict=True)
        )
        for group in models
    }


def _find_best_power(log_blocks: CachedBlocks, n: float, log_sum: float) -> float:
    """Find the maximum-likelihood power by grid search, refining the grid on each pass.

    The problem is convex. Once values are divided by their geometric mean, maximising the
    likelihood is equivalent to minimising the variance of the transformed values.
    """
    centre, half_width = 0.0, 4.0
    while True:
        powers = centre + half_width * _GRID
        sums = log_blocks.aggregate(
            lambda block, grid=powers: _power_sums(block - log_sum / n, grid)
        )
        with np.errstate(all="ignore"):
            variances = np.nan_to_num(
                sums[1] / n - (sums[0] / n) ** 2, nan=np.inf, posinf=np.inf
            )
        best_idx = int(variances.argmin())
        step = powers[1] - powers[0]
        if not variances[best_idx] < variances[len(powers) // 2]:
            best_idx = len(powers) // 2
        centre = float(powers[best_idx])
        if best_idx in (0, len(powers) - 1):
            half_width *= 8
        elif step > _MIN_GRID_STEP:
            half_width = step
        else:
            left, mid, right = variances[best_idx - 1 : best_idx + 2]
            curvature = left - 2 * mid + right
            return (
                centre + float(step * (left - right) / (2 * curvature))
                if curvature > 0
                else centre
            )


def _power_sums(log_values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        transformed = np.where(
            powers == 0, log_values, np.expm1(log_values * powers) / powers
        )
        return np.array([transformed.sum(0), (transformed**2).sum(0)])
