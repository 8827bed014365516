"""A/B test statistics for any number of segments at once.

Each statistic is a single aggregation with map-side combining, so a large segment costs no more to
shuffle than a small one. The control arm is ``'A'`` and the treatment arm is ``'B'``; other rows
are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from tallyfit.functions import probability
from tallyfit.functions.columns import all_finite, column, finite_sql, literal, quoted
from tallyfit.functions.special import min_detectable_effect

ARMS = {"a": "A", "b": "B"}
MIN_EFFECT_SIZE = 1e-6


def filter_to_arms(df: DataFrame, arm: str) -> DataFrame:
    """Keep only rows in the control or treatment arm."""
    return df.filter(column(arm).isin(*ARMS.values()))


def _summary_aggregates(value_sql: str, suffix: str) -> list[Column]:
    """Return count, mean and sample variance aggregates.

    For constant input, the mean is exactly that value and the variance is exactly 0.
    """
    is_constant = f"min({value_sql}) = max({value_sql})"
    return [
        expr(f"count({value_sql}) AS n{suffix}"),
        expr(f"IF({is_constant}, min({value_sql}), avg({value_sql})) AS mean{suffix}"),
        expr(f"var_samp({value_sql}) * IF({is_constant}, 0, 1) AS variance{suffix}"),
    ]


def _arm_summary_aggregates(arm: str, value: str) -> list[Column]:
    return [
        aggregate
        for suffix, label in ARMS.items()
        for aggregate in _summary_aggregates(
            f"IF({quoted(arm)} = '{label}', {finite_sql(quoted(value))}, NULL)",
            f"_{suffix}",
        )
    ]


def _arm_rate_aggregates(arm: str, outcome: str) -> list[Column]:
    return [
        expr(
            f"avg(IF({quoted(arm)} = '{label}', int({quoted(outcome)}), NULL)) AS rate_{suffix}"
        )
        for suffix, label in ARMS.items()
    ]


def _with_significance(df: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    with_p_value = df.withColumn("p_value", p_value)
    return with_p_value.selectExpr(
        "*", f"nvl(p_value < {literal(alpha)}, false) AS significant"
    )


def mean_confidence_intervals(
    df: DataFrame, value: str, by: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Return the mean of each segment's finite values, with its Student t confidence interval."""
    return (
        df.filter(all_finite(value))
        .groupBy(*map(column, by))
        .agg(*_summary_aggregates(quoted(value), ""))
        .withColumn("critical", probability.t_critical(expr("n - 1"), alpha))
        .selectExpr(
            *map(quoted, by),
            "n",
            "mean",
            "sqrt(variance) AS std",
            "mean - critical * sqrt(variance / n) AS ci_low",
            "mean + critical * sqrt(variance / n) AS ci_high",
        )
    )


def welch_test(
    df: DataFrame, arm: str, value: str, by: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run Welch's two-sided t test (unequal variances) on mean B minus mean A."""
    se_sq_a = "try_divide(variance_a, n_a)"
    se_sq_b = "try_divide(variance_b, n_b)"
    statistics = (
        filter_to_arms(df, arm)
        .filter(all_finite(value))
        .groupBy(*map(column, by))
        .agg(*_arm_summary_aggregates(arm, value))
        .selectExpr(
            *map(quoted, by),
            "n_a",
            "n_b",
            "mean_a",
            "mean_b",
            f"try_divide(mean_b - mean_a, sqrt({se_sq_a} + {se_sq_b})) AS t_value",
            f"""try_divide(
                    pow({se_sq_a} + {se_sq_b}, 2),
                    try_divide(pow({se_sq_a}, 2), n_a - 1) + try_divide(pow({se_sq_b}, 2), n_b - 1)
                ) AS deg_freedom""",
        )
    )
    return _with_significance(
        statistics, probability.t_p_value("t_value", "deg_freedom"), alpha
    )


def proportion_test(
    df: DataFrame, arm: str, outcome: str, by: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run a pooled two-sided z test on rate B minus rate A of a boolean outcome."""
    statistics = (
        filter_to_arms(df, arm)
        .filter(column(outcome).isNotNull())
        .groupBy(*map(column, by))
        .agg(
            *(
                count_if(column(arm) == label).alias(f"n_{suffix}")
                for suffix, label in ARMS.items()
            ),
            *_arm_rate_aggregates(arm, outcome),
            avg(column(outcome).cast("int")).alias("pooled"),
        )
        .selectExpr(
            "* EXCEPT (pooled)",
            """try_divide(
                   rate_b - rate_a,
                   sqrt(pooled * (1 - pooled) * (try_divide(1, n_a) + try_divide(1, n_b)))
               ) AS z_value""",
        )
    )
    return _with_significance(statistics, probability.normal_p_value("z_value"), alpha)


def required_sample_sizes(
    df: DataFrame,
    arm: str,
    value: str,
    outcome: str,
    by: Sequence[str],
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Return the observed effect sizes and the sample size per arm required to detect each.

    Uses Cohen's d for the numeric ``value`` and Cohen's h for the boolean ``outcome``.
    """
    effect_sizes = (
        filter_to_arms(df, arm)
        .groupBy(*map(column, by))
        .agg(*_arm_summary_aggregates(arm, value), *_arm_rate_aggregates(arm, outcome))
        .selectExpr(
            *map(quoted, by),
            "try_divide(mean_b - mean_a, sqrt((variance_a + variance_b) / 2)) AS cohen_d",
            "2 * asin(sqrt(rate_b)) - 2 * asin(sqrt(rate_a)) AS cohen_h",
        )
    )
    d, h = (
        when(F.abs(name) >= MIN_EFFECT_SIZE, col(name))
        for name in ("cohen_d", "cohen_h")
    )
    z_test_sample_size = ceil(2 * (min_detectable_effect(alpha, power) / h) ** 2).cast(
        "double"
    )
    return effect_sizes.withColumns(
        {
            "needed_for_value": probability.t_test_sample_size(d, alpha, power),
            "needed_for_outcome": z_test_sample_size,
        }
    )


def planned_sample_sizes(
    df: DataFrame,
    arm: str,
    outcome: str,
    by: Sequence[str],
    lift_points: Sequence[int],
    ratio_percents: Sequence[int],
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Return the sample sizes a z test needs to detect a rate lift, per segment, lift and ratio.

    The baseline is the control arm's rate, lifts are in percentage points, and ratios give the
    treatment arm's size as a percentage of the control's. Sample sizes are null when the target
    rate is outside [0, 1].
    """
    if min(ratio_percents) <= 0:
        raise ValueError("the treatment arm needs a positive size")
    min_effect = literal(min_detectable_effect(alpha, power))
    return (
        df.filter((column(arm) == ARMS["a"]) & column(outcome).isNotNull())
        .groupBy(*map(column, by))
        .agg(count("*").alias("n_baseline"), count_if(column(outcome)).alias("hits"))
        .withColumn("lift_points", explode(lit(list(lift_points))))
        .withColumn("ratio_pct", explode(lit(list(ratio_percents))))
        .selectExpr(
            *map(quoted, by),
            "lift_points",
            "ratio_pct",
            "n_baseline",
            "hits / n_baseline AS baseline_rate",
            "(100 * hits + lift_points * n_baseline) / (100 * n_baseline) AS target_rate",
            "nanvl(2 * asin(sqrt(target_rate)) - 2 * asin(sqrt(baseline_rate)), NULL) AS cohen_h",
            f"ceil(pow(try_divide({min_effect}, cohen_h), 2) * (1 + 100 / ratio_pct)) AS needed_a",
            "(needed_a * ratio_pct + 99) DIV 100 AS needed_b",
            "needed_a + needed_b AS needed_total",
        )
    )
