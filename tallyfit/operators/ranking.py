"""Ranks and running totals that scale to tables and groups of any size.

A window function sends a whole group to one task, so it is used only for groups known to be small.
Otherwise rows are range-partitioned and sorted, so that a large group spans many tasks. Each
partition is processed independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyfit.functions.columns import ColumnLike, all_finite, column, quoted
from tallyfit.operators.joins import shuffle_join
from tallyfit.session import checkpoint_df, collect_scalar

# Maximum group size, in rows, to process in a single window task.
WINDOW_ROWS = 500_000
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"
_HELPER_COLUMNS = ("_slice", "_position", "_handed")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` (the partition id) and ``_position``.

    Range bounds are sampled, so the result is checkpointed to give all consumers the same partitions.
    """
    sort_cols = [column(key) for key in order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint_df(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"{_POSITION_IN_PARTITION} AS _position",
        )
    )


def _preceding_partitions_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def _with_partition_carry(
    partitioned_df: DataFrame, partition_agg: Column, carry_expr: Column
) -> DataFrame:
    """Add ``_handed``, each partition's carry-over from the other partitions' ``_own`` aggregates.

    The aggregate table has one row per partition, so it can be broadcast, which preserves row order.
    """
    partition_stats_df = partitioned_df.groupBy("_slice").agg(
        partition_agg.alias("_own")
    )
    return partitioned_df.join(
        broadcast(partition_stats_df.select("_slice", carry_expr.alias("_handed"))),
        "_slice",
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into one struct for null-safe comparison."""
    return expr(f"struct({', '.join(map(quoted, group_cols))})")


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    group_cols: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number per group. Without groups, the result is also physically sorted."""
    if group_cols:
        counted_df = with_running_totals(
            df.withColumn("_one", lit(1)), order_by, ["_one"], group_cols
        )
        return counted_df.withColumnRenamed("_one_up_to", name).drop(
            "_one", "_one_total"
        )
    partitioned_df = _range_partition_and_sort(df, order_by)
    row_offset = zeroifnull(F.sum("_own").over(_preceding_partitions_window()))
    offset_df = _with_partition_carry(partitioned_df, count("*"), row_offset)
    return offset_df.withColumn(name, expr("_handed + _position + 1")).drop(
        *_HELPER_COLUMNS
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add a running sum ``<col>_up_to`` and a group total ``<col>_total`` for each of ``sum_cols``.

    Group sizes are checked first, and range partitioning is used only if a group is too large for
    a window. A known group size bound ``max_rows`` of at most ``WINDOW_ROWS`` skips the check.
    """
    if not group_cols:
        single_group_df = df.withColumn("_whole", lit(0))
        return with_running_totals(
            single_group_df, order_by, sum_cols, ["_whole"], max_rows
        ).drop("_whole")
    input_df = df
    if max_rows is None or max_rows > WINDOW_ROWS:
        input_df = checkpoint_df(df)
        group_sizes_df = input_df.groupBy(_group_key(group_cols)).count()
        if (
            input_df.count() > WINDOW_ROWS
            and collect_scalar(group_sizes_df, "max(count)") > WINDOW_ROWS
        ):
            return _range_partitioned_totals(input_df, order_by, sum_cols, group_cols)
    group_window = Window.partitionBy(*map(column, group_cols))
    running_window = group_window.orderBy(*map(column, order_by)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return input_df.select(
        "*",
        *(
            F.sum(column(name)).over(running_window).alias(f"{name}_up_to")
            for name in sum_cols
        ),
        *(
            F.sum(column(name)).over(group_window).alias(f"{name}_total")
            for name in sum_cols
        ),
    )


def _range_partitioned_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    sum_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    partitioned_df = _range_partition_and_sort(df, [*group_cols, *order_by]).withColumn(
        "_group", _group_key(group_cols)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.sum(column(name)).alias(name) for name in sum_cols))
        .select(
            "_group",
            "_slice",
            *(
                F.sum(column(name)).over(preceding_window).alias(f"{name}_up_to")
                for name in sum_cols
            ),
            *(
                F.sum(column(name)).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"{name}_up_to": zeroifnull(column(f"{name}_up_to"))
        + F.sum(column(name)).over(running_window)
        for name in sum_cols
    }
    return (
        shuffle_join(partitioned_df, offsets_df, ["_group", "_slice"])
        .withColumns(running_totals)
        .drop("_group", "_slice", "_position")
    )


def with_previous(
    df: DataFrame, order_by: Sequence[ColumnLike], value: str
) -> DataFrame:
    """Add ``previous``, the ``value`` column lagged by one row across the whole table."""
    last_value = struct(max_by(column(value), "_position").alias("value"))
    carry_expr = last("_own").over(_preceding_partitions_window())["value"]
    partitioned_df = _with_partition_carry(
        _range_partition_and_sort(df, order_by), last_value, carry_expr
    )
    partition_lag = lag(column(value)).over(
        Window.partitionBy("_slice").orderBy("_position")
    )
    previous = when(col("_position") > 0, partition_lag).otherwise(col("_handed"))
    return partitioned_df.withColumn("previous", previous).drop(*_HELPER_COLUMNS)


def with_dense_rank(
    df: DataFrame,
    value: str,
    key: str,
    group_cols: Sequence[str] = (),
    absolute: float = 0.0,
    relative: float = 0.0,
    name: str = "rank",
) -> DataFrame:
    """Add a dense rank per group, starting at 1 for the highest value; nulls get a null rank.

    Consecutive values tie if they are within the ``absolute`` or ``relative`` tolerance. The unique
    ``key`` avoids skew by spreading rows with the same value across tasks.
    """
    sort_cols = [column(value).desc_nulls_last(), column(key)]
    current = struct(
        _group_key(group_cols or ["_any"]).alias("group"), column(value).alias("x")
    )
    keyed_df = df.withColumn("_any", lit(0)).withColumn("_here", current)
    tolerance = greatest(
        lit(absolute), relative * F.abs("previous.x"), relative * F.abs("_here.x")
    )
    is_tie = expr("previous.group <=> _here.group") & (
        expr("previous.x - _here.x") <= tolerance
    )
    increments_df = with_previous(keyed_df, [*group_cols, *sort_cols], "_here").select(
        *map(column, df.columns), when(is_tie, 0).otherwise(1).alias("_step")
    )
    rank = when(column(value).isNotNull(), col("_step_up_to")).alias(name)
    return with_running_totals(increments_df, sort_cols, ["_step"], group_cols).select(
        *map(column, df.columns), rank
    )


def ecdf(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    frequency_col: str | None = None,
    max_distinct: int | None = None,
) -> DataFrame:
    """Compute the exact empirical CDF of the finite values in each group.

    Returns one row per distinct value, with its count ``n``, ``n_up_to``, ``n_total`` and ``ecdf``.
    For pre-aggregated input, ``frequency_col`` names the count column. ``max_distinct`` is a known
    upper bound on the number of distinct values per group.
    """
    count_expr = F.sum(column(frequency_col)) if frequency_col else count("*")
    counts_df = (
        df.filter(all_finite(value))
        .groupBy(*map(column, [*group_cols, value]))
        .agg(count_expr.alias("n"))
    )
    totals_df = with_running_totals(counts_df, [value], ["n"], group_cols, max_distinct)
    return totals_df.selectExpr("*", "n_up_to / n_total AS ecdf")


def with_cumulative_share(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    amount_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``share`` of its group's total and the running ``cumulative_share``."""
    running_col = f"{amount_col}_up_to"
    total_col = f"{amount_col}_total"
    shares = {
        "share": try_divide(column(amount_col), column(total_col)),
        "cumulative_share": try_divide(column(running_col), column(total_col)),
    }
    return (
        with_running_totals(df, order_by, [amount_col], group_cols)
        .withColumns(shares)
        .drop(running_col, total_col)
    )


def rank_with_tolerance(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    tiebreak_col: str,
    tolerance: float,
) -> DataFrame:
    """Add ``place``, the rank by ascending value within each group. Intended for small groups.

    Consecutive values within ``tolerance`` tie and are ordered by ``tiebreak_col``, so that
    floating-point error cannot reorder equal candidates. Null values get a null rank.
    """
    group_window = Window.partitionBy(*map(column, group_cols))
    value_window = group_window.orderBy(
        column(value).asc_nulls_last(), column(tiebreak_col)
    )
    gap = column(value) - lag(column(value)).over(value_window)
    rank = row_number().over(
        group_window.orderBy(column(value).isNull(), "_tier", column(tiebreak_col))
    )
    return (
        df.withColumn("_tier", count_if(gap > tolerance).over(value_window))
        .withColumn("place", when(column(value).isNotNull(), rank))
        .drop("_tier")
    )
