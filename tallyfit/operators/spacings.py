"""Per-group gamma distribution fitting by maximum product of spacings (Cheng and Amin, 1983).

With a shape below 1 the density is infinite at the location, so the likelihood has no maximum. The
*spacings*, which are the CDF differences between consecutive values, are bounded for any shape.

No task has to hold an entire group. Each group's sorted values are split into chunks of bounded
size. Each iteration sums their log spacings at a few parameter values around every unconverged fit
and then takes a Newton step. Rank bins are used only to choose initial estimates that converge in
a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, pandas_udf, posexplode_outer

from tallyfit.functions import gamma_spacings
from tallyfit.functions.columns import quoted
from tallyfit.operators.distributions import BINS_PER_LOGIT
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.operators.ranking import ecdf
from tallyfit.session import run_concurrently, checkpoint_df, compute_num_tasks

RUN_LENGTH = 4_096
# Fitting three parameters requires more than three distinct values.
MIN_DISTINCT = 4

_VALUES_PER_TASK = 1_000_000
_FIT_BYTES = 320
# Per-chunk partial sums are quantised to multiples of this, so totals do not depend on summation order.
_UNIT = 2.0**-40


def fit_gamma_by_spacings(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Fit a gamma distribution to each non-null group with at least four distinct finite values.

    Returns ``n``, ``fit_shape`` (from 0.01 to 1000), ``fit_location``, ``fit_scale``, the
    Kolmogorov-Smirnov distance ``ks_d``, and the maximised ``log_spacings``. In that sum, tied
    values split their spacing evenly, and the upper tail probability is counted once. Non-finite
    values are ignored.
    """
    spark = df.sparkSession
    values_df = df.selectExpr(quoted(group_col), f"double({quoted(value)})")
    ecdf_df = checkpoint_df(ecdf(values_df.toDF("group", "x").dropna(), "x", ["group"]))
    n_tasks = compute_num_tasks(spark, ecdf_df.count(), _VALUES_PER_TASK)
    fits_df, chunks_df = run_concurrently(
        spark,
        lambda: checkpoint_df(_starts(ecdf_df, n_tasks)),
        lambda: checkpoint_df(_runs(ecdf_df, n_tasks)),
    )
    n_fits = n_active = fits_df.count()
    finished_dfs = [fits_df.limit(0)]
    while n_active:
        updated_df = checkpoint_df(
            _stepped(fits_df, _join_fits_to_chunks(chunks_df, fits_df, n_active))
        )
        finished_dfs.append(updated_df.where("climb[0] = 0"))
        fits_df = updated_df.where("climb[0] > 0")
        n_active = fits_df.count()
    params = _map_rows(gamma_spacings.parameters, "frame", "climb")
    return (
        _join_fits_to_chunks(
            chunks_df,
            reduce(DataFrame.union, finished_dfs).withColumn("fit", params),
            n_fits,
        )
        .withColumn(
            "found",
            _map_rows(gamma_spacings.assess, "fit", "edges", "n", "below", "total"),
        )
        .groupBy("group", "total", "fit")
        .agg(
            expr("sum(CAST(found[0] AS decimal(38, 12))) sum"),
            expr("max(found[1]) gap"),
        )
        .selectExpr(
            "group", "total", "fit[0]", "fit[1]", "fit[2]", "double(sum)", "gap"
        )
        .toDF(
            group_col,
            "n",
            "fit_shape",
            "fit_location",
            "fit_scale",
            "log_spacings",
            "ks_d",
        )
    )


def _starts(ecdf_df: DataFrame, n_tasks: int) -> DataFrame:
    """Compute initial estimates from rank bins, whose count is logarithmic in the group size."""
    midrank_sql = "(n_up_to - n / 2)"
    rank_bin_sql = (
        f"floor({BINS_PER_LOGIT} * ln({midrank_sql} / (n_total - {midrank_sql})))"
    )
    binned_df = (
        ecdf_df.groupBy("group", expr(rank_bin_sql), expr("n_up_to = n"))
        .agg(
            expr("struct(max(x) AS x, sum(n) AS n) AS bin"),
            expr("count(*) AS n_distinct"),
        )
        .repartition(n_tasks, "group")
        .groupBy("group")
        .agg(
            expr("sort_array(collect_list(bin)) AS bins"),
            expr("sum(n_distinct) n_distinct"),
        )
        .where(col("n_distinct") >= MIN_DISTINCT)
        .withColumn("frame", _map_rows(gamma_spacings.frame_of, "bins.x", "bins.n"))
    )
    initial_state = _map_rows(gamma_spacings.start, "frame", "bins.x", "bins.n").alias(
        "climb"
    )
    return binned_df.select("group", "frame", initial_state)


def _runs(ecdf_df: DataFrame, n_tasks: int) -> DataFrame:
    """Split each group's sorted values into chunks of bounded size.

    Each chunk has its spacing boundaries (``edges``), the row count of each spacing (``n``) and
    the number of rows in earlier chunks (``below``).
    """
    indexed_df = ecdf_df.withColumn("run", expr(f"n_up_to DIV {RUN_LENGTH}"))
    by_chunk = indexed_df.groupBy("group", "run")
    previous_max = lag("last", 1, -float("inf")).over(
        Window.partitionBy("group").orderBy("run")
    )
    bounds_df = by_chunk.agg(F.max("x").alias("last")).withColumn("floor", previous_max)
    chunks_df = by_chunk.agg(
        expr("sort_array(collect_list(struct(x, n))) AS steps"),
        expr("min(n_up_to - n) AS below"),
        expr("max(n_total) AS total"),
    )
    edges_sql = "array_prepend(steps.x, floor) AS edges"
    joined_df = shuffle_join(chunks_df, bounds_df, ["group", "run"]).repartition(
        n_tasks, "run", "group"
    )
    return joined_df.selectExpr("group", "run", edges_sql, "steps.n", "below", "total")


def _join_fits_to_chunks(
    chunks_df: DataFrame, fits_df: DataFrame, n_fits: int
) -> DataFrame:
    return (
        Lookup(fits_df, ["group"], n_fits * _FIT_BYTES)
        .attach(chunks_df, ["run"])
        .dropna(subset="climb")
    )


def _stepped(fits_df: DataFrame, chunk_fits_df: DataFrame) -> DataFrame:
    """Advance each fit by one optimiser iteration, using a single pass over its group's values."""
    partial_sums = _map_rows(
        gamma_spacings.around, "frame", "climb", "edges", "n", "below", "total"
    )
    means_df = (
        chunk_fits_df.select(
            "group", posexplode_outer(partial_sums).alias("point", "part")
        )
        .groupBy("group", "point")
        .agg((F.sum((col("part") / _UNIT).cast("bigint")) * _UNIT).alias("mean"))
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(point, mean))).mean AS means"))
    )
    next_state = _map_rows(gamma_spacings.advance, "frame", "climb", "means").alias(
        "climb"
    )
    return shuffle_join(fits_df, means_df, ["group"]).select(
        "group", "frame", next_state
    )


def _map_rows(function: Callable, *input_cols: str) -> Column:
    """Apply ``function`` row by row as a pandas UDF returning ``array<double>``.

    Intended for rows that each hold whole arrays of values.
    """

    def apply_to_batch(*columns: pd.Series) -> pd.Series:
        return pd.Series([function(*row) for row in zip(*columns, strict=True)])

    return pandas_udf(apply_to_batch, "array<double>")(*input_cols)
