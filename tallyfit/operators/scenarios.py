"""Monte Carlo simulation of profit from each unit's historical revenue and costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tallyfit.functions.columns import all_finite, column, quoted
from tallyfit.functions.draws import DEFAULT_SEED, standard_normal


def simulate_profit_scenarios(
    history_df: DataFrame,
    unit_col: str,
    revenue_col: str,
    cost_cols: Sequence[str],
    n_scenarios: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate profit statistics and loss probability for units with at least two complete periods.

    Revenue and costs are modelled as independent normals with the unit's means and sample standard
    deviations. Their difference is then also normal, so each scenario needs only one random draw.
    Scenarios are aggregated in the task that generates them and are never shuffled.
    """
    amount_cols = [quoted(name) for name in (revenue_col, *cost_cols)]
    mean_exprs = [f"IF(min({c}) = max({c}), min({c}), avg({c}))" for c in amount_cols]
    variance_exprs = [f"IF(min({c}) = max({c}), 0, var_samp({c}))" for c in amount_cols]
    unit_stats_df = (
        history_df.filter(all_finite(revenue_col, *cost_cols))
        .groupBy(column(unit_col))
        .agg(
            expr("count(*) AS n_periods"),
            expr(f"{' - '.join(mean_exprs)} AS expected_profit"),
            expr(f"sqrt({' + '.join(variance_exprs)}) AS expected_sd"),
        )
        .filter("n_periods >= 2")
    )
    noise = standard_normal(unit_col, "scenario", seed=seed)
    return (
        unit_stats_df.withColumn(
            "scenario", explode(sequence(lit(1), lit(n_scenarios)))
        )
        .withColumn("surprise", col("expected_sd") * noise)
        .groupBy(*map(column, unit_stats_df.columns))
        .agg(
            expr("expected_profit + avg(surprise) AS profit_mean"),
            expr("stddev_samp(surprise) AS profit_sd"),
            expr("expected_profit + min(surprise) AS profit_min"),
            expr("expected_profit + max(surprise) AS profit_max"),
            expr("avg(int(expected_profit + surprise < 0)) AS loss_share"),
        )
    )
