"""Categorical encoders fitted on training data. Levels are matched exactly."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from tallyfit.functions.columns import column, literal, quoted
from tallyfit.operators.joins import Lookup
from tallyfit.operators.profile import group_summary, level_counts
from tallyfit.operators.quantiles import quantiles
from tallyfit.operators.ranking import with_row_numbers
from tallyfit.session import collect_bounded, limit, checkpoint_df


def indicator_sql(name: str, level: str) -> str:
    """Return a SQL expression that is 1 where the column equals ``level`` and 0 otherwise."""
    return f"int({quoted(name)} <=> {literal(level)})"


class LevelSummary(NamedTuple):
    """A column's cardinality, first level, mode and the levels ``listed`` for encoding.

    Sorting and tie-breaking use code point order.
    """

    size: int = 0
    first: str | None = None
    mode: str | None = None
    listed: Sequence[str] = ()


def level_summary_aggregates(indicators: Collection[str]) -> list[Column]:
    """Return aggregates that reduce :func:`level_counts` to the fields of :class:`LevelSummary`.

    Only levels whose indicator name is in ``indicators`` are listed.
    """
    is_listed = concat_ws("_", "column_name", "level_name").isin(*indicators)
    return [
        count("*"),
        F.min("level_name"),
        expr("min_by(level_name, struct(-n, level_name))"),
        sort_array(collect_list(when(is_listed, col("level_name")))),
    ]


def fit_levels(
    df: DataFrame, names: Sequence[str], indicators: Collection[str] | None = None
) -> dict[str, LevelSummary]:
    """Summarise the columns' levels in one pass, listing those in ``indicators``, or all if None.

    ``spark.tallyfit.maxLevels`` applies only when listing all levels, as that is meant for dense
    models, whose size is quadratic in the number of features. Above the limit, use
    :mod:`tallyfit.operators.sparse`, or select the most predictive levels with
    :func:`tallyfit.operators.screening.shortlist_levels`.
    """
    counts = level_counts(df, names)
    summaries = dict.fromkeys(names, LevelSummary())
    if indicators is not None:
        summary_rows = (
            counts.groupBy("column_name")
            .agg(*level_summary_aggregates(indicators))
            .collect()
        )
        return summaries | {
            name: LevelSummary(*fields) for name, *fields in summary_rows
        }
    description = (
        "levels in a dense model; a feature search can take a shortlist of them"
    )
    rows = collect_bounded(counts, limit(df.sparkSession, "maxLevels"), description)
    for name, column_rows in groupby(sorted(rows), itemgetter(0)):
        frequencies = {level: n for _, level, n in column_rows}
        summaries[name] = LevelSummary(
            len(frequencies),
            min(frequencies),
            max(frequencies, key=frequencies.get),
            list(frequencies),
        )
    return summaries


@dataclass(frozen=True)
class OneHotEncoding:
    """Indicator features named ``<column>_<level>``. Null and unseen levels encode as all zeros."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], drop_first: bool = False
    ) -> OneHotEncoding:
        """Learn the levels of all columns in one pass."""
        return cls.of(fit_levels(df, names), drop_first)

    @classmethod
    def of(
        cls, summaries: dict[str, LevelSummary], drop_first: bool = False
    ) -> OneHotEncoding:
        """Build an encoding of the listed levels, optionally dropping each column's first level."""
        return cls(
            {
                name: [
                    level
                    for level in summary.listed
                    if not drop_first or level != summary.first
                ]
                for name, summary in summaries.items()
            }
        )

    def features(self) -> dict[str, str]:
        """Return the SQL expression for each indicator, keyed by feature name."""
        return {
            f"{name}_{level}": indicator_sql(name, level)
            for name, levels in self.levels.items()
            for level in levels
        }


def active_indicators(dropped_levels: Mapping[str, str | None]) -> Column:
    """Return a sparse one-hot encoding: the sorted names of each row's active indicators.

    Each column's dropped level is omitted. No vocabulary is needed, so cardinality is unlimited.
    """
    indicator_names = (
        when(~column(name).eqNullSafe(level), concat(lit(f"{name}_"), column(name)))
        for name, level in dropped_levels.items()
    )
    return sort_array(array_compact(array(*indicator_names)))


def fit_target_encoding(
    df: DataFrame,
    name: str,
    target: str,
    output: str,
    statistic: str = "median",
    n_rows: int | None = None,
) -> Lookup:
    """Build a lookup of the exact median or mean target per level of a high-cardinality column.

    ``<output>_rows`` holds the number of rows used for each statistic. Passing the table's
    ``n_rows`` can avoid an extra pass to measure its size.
    """
    non_null_df = df.filter(column(name).isNotNull())
    if statistic == "median":
        level_stats = quantiles(
            non_null_df, target, {output: 0.5}, [name], max_distinct=n_rows
        )
    elif statistic == "mean":
        level_stats = group_summary(non_null_df, target, [name]).select(
            column(name), "n", "mean_value"
        )
    else:
        raise ValueError(f"unknown statistic {statistic!r}")
    return Lookup(
        checkpoint_df(level_stats.toDF(name, f"{output}_rows", output)), [name]
    )


def encode_by_first_seen(df: DataFrame, key: str, outputs: dict[str, str]) -> DataFrame:
    """Label-encode string columns from 0, in order of each value's lowest ``key``.

    ``outputs`` maps each input column to its output column. Null is encoded as a distinct value.
    """
    level_structs = {
        name: f"struct({i} AS column_no, {quoted(name)} AS level)"
        for i, name in enumerate(outputs)
    }
    level_array = array(*map(expr, level_structs.values()))
    first_seen = (
        df.select(column(key).alias("key"), explode(level_array).alias("_cell"))
        .groupBy("_cell")
        .agg(F.min("key").alias("key"))
        .select("*", "_cell.column_no")
    )
    ranked = with_row_numbers(first_seen, ["key"], ["column_no"], "_place")
    rank_lookup = Lookup(checkpoint_df(ranked.select("_cell", "_place")), ["_cell"])
    for name, output in outputs.items():
        joined = rank_lookup.attach(df.withColumn("_cell", expr(level_structs[name])))
        df = joined.withColumn(output, expr("int(_place - 1)")).drop("_cell", "_place")
    return df
