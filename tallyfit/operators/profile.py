"""Data profiling per column, categorical level and group, with scans shared across columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    nullifzero,
    stddev_samp,
)

from tallyfit.functions.columns import (
    cells,
    column,
    finite,
    unpivot_numeric,
    quoted,
    with_feature_name,
)
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.quantiles import QUARTILES, quantile_from_ecdf
from tallyfit.operators.ranking import ecdf, with_row_numbers, with_running_totals
from tallyfit.operators.relational import get_columns_by_type, get_type_category
from tallyfit.session import run_concurrently, create_small_df


def _drop_null_keys(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.filter(
        " AND ".join(["true", *(f"{quoted(key)} IS NOT NULL" for key in group_cols)])
    )


def group_summary(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a sort-free subset of :func:`group_stats`, shuffling only partial aggregates."""
    finite_value = finite(value_col)
    grouped = _drop_null_keys(df, group_cols).groupBy(*map(column, group_cols))
    return grouped.agg(
        count(finite_value).alias("n"),
        avg(finite_value).alias("mean_value"),
        stddev_samp(finite_value).alias("std_sample"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def group_stats(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group statistics of a column's finite values, excluding rows with a null key.

    Returns ``n_rows``, ``n``, ``total``, ``mean_value``, ``std_sample``, ``std_population``,
    ``min_value``, exact quartiles, ``max_value`` and ``mode_value`` (the smallest value on ties).
    The table is scanned once, to count the frequency of each value.
    """
    counts_df = (
        _drop_null_keys(df, group_cols)
        .groupBy(*map(column, group_cols), finite(value_col).alias("_value"))
        .agg(count("*").alias("n_rows"))
        .selectExpr("*", "IF(_value IS NULL, 0, n_rows) AS n", "_value * n_rows AS sum")
    )
    sum_squares_sql = "IF(min(_value) = max(_value), 0, sum(n * pow(_value - sum_total / n_total, 2)))"
    return (
        with_running_totals(counts_df, ["_value"], ["n", "sum"], group_cols)
        .withColumn("n_total", nullifzero("n_total"))
        .groupBy(*map(column, group_cols))
        .agg(
            expr("nvl(sum(n_rows), 0) AS n_rows"),
            expr("nvl(sum(n), 0) AS n"),
            expr("sum(sum) AS total"),
            expr("try_divide(sum(sum), sum(n)) AS mean_value"),
            expr(f"sqrt(try_divide({sum_squares_sql}, sum(n) - 1)) AS std_sample"),
            expr(f"sqrt(try_divide({sum_squares_sql}, sum(n))) AS std_population"),
            expr("min(_value) AS min_value"),
            *(
                quantile_from_ecdf("_value", p).alias(name)
                for name, p in QUARTILES.items()
            ),
            expr("max(_value) AS max_value"),
            expr("min_by(_value, struct(-n, _value)) AS mode_value"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`group_stats` for each column, one row per ``column_name``."""
    stats_df = group_stats(unpivot_numeric(df, columns), "value", ["column_no"]).drop(
        "n_rows"
    )
    named_stats_df = with_feature_name(stats_df, columns)
    column_names_df = create_small_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(
        broadcast(named_stats_df), "column_name", "left"
    ).fillna({"n": 0})


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``level_name``, with its frequency ``n``.

    Additional ``aggregates`` may reference the columns in ``keep_cols``.
    """
    counts_df = (
        cells(df, columns, keep_cols)
        .dropna(subset="value")
        .groupBy("column_no", col("value").alias("level_name"))
        .agg(count("*").alias("n"), *aggregates)
    )
    return with_feature_name(counts_df, columns)


def ranked_levels(df: DataFrame, columns: Sequence[str], target_col: str) -> DataFrame:
    """Return :func:`level_counts` with each level's target mean and ranks by frequency and name."""
    aggregates = [avg(finite(target_col)).alias(f"mean_{target_col}")]
    counts_df = level_counts(df, columns, [target_col], aggregates)
    ranked_df = with_row_numbers(
        counts_df, [desc("n"), "level_name"], ["column_name"], "count_place"
    )
    return with_row_numbers(ranked_df, ["level_name"], ["column_name"], "name_place")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_distinct``, ``top_value`` and ``top_count`` per text column with non-null values."""
    return (
        level_counts(df, columns)
        .groupBy("column_name")
        .agg(
            expr("count(*) AS n_distinct"),
            expr("min_by(level_name, struct(-n, level_name)) AS top_value"),
            expr("max(n) AS top_count"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Rank all columns by missing-value count (null or NaN) and summarise the text columns."""
    type_categories = {
        field.name: get_type_category(field.dataType) for field in df.schema
    }
    counts_df = df.selectExpr(
        "count(*)",
        *(
            (
                f"count_if({c} IS NOT NULL AND NOT isnan({c}))"
                if category == "number"
                else f"count({c})"
            )
            for c, category in zip(
                map(quoted, type_categories), type_categories.values(), strict=True
            )
        ),
    )
    text_cols = get_columns_by_type(df, "text")
    [(n_rows, *non_missing_counts)], text_stats_rows = run_concurrently(
        df.sparkSession,
        counts_df.collect,
        describe_text(df, text_cols).collect if text_cols else list,
    )
    level_stats = dict.fromkeys(type_categories, (None, None, None)) | dict.fromkeys(
        text_cols, (0, None, None)
    )
    level_stats |= {name: stats for name, *stats in text_stats_rows}
    return create_small_df(
        df.sparkSession,
        [
            (name, type_categories[name], n_rows - n, n, rank, *level_stats[name])
            for rank, (n, name) in enumerate(
                sorted(zip(non_missing_counts, type_categories, strict=True)), 1
            )
        ],
        "column_name string, column_kind string, n_missing bigint, n_present bigint, place int,"
        " n_distinct bigint, top_value string, top_count bigint",
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, levels: Sequence[str | float]
) -> DataFrame:
    """Cross-tabulate all rows, with one count column per level, then ``other`` and ``missing``."""
    pivot_value = column(pivot_col)
    return df.groupBy(column(row_col)).agg(
        *(count_if(pivot_value == level).alias(str(level)) for level in levels),
        count_if(~pivot_value.isin(*levels) & pivot_value.isNotNull()).alias("other"),
        count_if(pivot_value.isNull()).alias("missing"),
    )


def box_stats(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per group.

    The fences are ``iqr_multiplier`` IQRs beyond the quartiles. For one box per column, pass the
    output of :func:`unpivot_numeric` and group by ``column_no``.
    """
    ecdf_df = ecdf(df, value_col, group_cols)
    quartiles_df = ecdf_df.groupBy(*map(column, group_cols)).agg(
        *(quantile_from_ecdf(value_col, p).alias(name) for name, p in QUARTILES.items())
    )
    value_sql = quoted(value_col)
    lower_fence = f"q1 - {iqr_multiplier}D * (q3 - q1)"
    upper_fence = f"q3 + {iqr_multiplier}D * (q3 - q1)"
    return (
        lookup_join(ecdf_df, quartiles_df, group_cols)
        .groupBy(*map(column, group_cols))
        .agg(
            expr("sum(n) AS n"),
            *(F.min(name).alias(name) for name in QUARTILES),
            expr(
                f"min(IF({value_sql} >= {lower_fence}, least({value_sql}, q1), q1)) AS whisker_low"
            ),
            expr(
                f"max(IF({value_sql} <= {upper_fence}, greatest({value_sql}, q3), q3)) AS whisker_high"
            ),
            expr(f"sum(IF({value_sql} < {lower_fence}, n, 0)) AS n_low"),
            expr(f"sum(IF({value_sql} > {upper_fence}, n, 0)) AS n_high"),
        )
    )
