"""Equal-width binning for histograms and scatter plot matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from tallyfit.functions.columns import (
    cells,
    element_at_sql,
    is_finite_sql,
    literal,
    quoted,
    with_feature_name,
    nullify_non_finite,
)
from tallyfit.session import create_small_df


def bin_index_sql(value: str, low: str, high: str, num_bins: int) -> str:
    """Build SQL for the bin index of a value.

    Bins include their lower edge; the last also includes its upper edge. A zero-width range maps
    every value to bin 0.
    """
    scaled_value = f"try_divide({num_bins} * ({value} - {low}), {high} - {low})"
    return f"int(least(nvl(floor({scaled_value}), 0), {num_bins - 1}))"


@dataclass(frozen=True)
class EqualWidthBins:
    """Equal-width bins between each column's minimum and maximum.

    ``ranges`` maps each column name to (low, high, count of finite values).
    """

    bins: int
    ranges: dict[str, tuple[float, float, int]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_bins: int, margin: float = 0.0
    ) -> EqualWidthBins:
        """Compute the ranges in one pass, padding constant columns by ``margin`` on both sides."""
        stats_df = nullify_non_finite(df, columns).selectExpr(
            *(
                f"struct(nvl(min({c}), 0), nvl(max({c}), 0), count({c}))"
                for c in map(quoted, columns)
            )
        )
        ranges = {
            name: (low - margin, high + margin, n) if low == high else (low, high, n)
            for name, (low, high, n) in zip(columns, stats_df.collect()[0], strict=True)
        }
        return cls(num_bins, ranges)

    def features(self) -> dict[str, str]:
        """Return SQL for each column's bin index, which is null for missing values."""
        return {
            name: f"IF({is_finite_sql(quoted(name))}, "
            f"{bin_index_sql(quoted(name), literal(low), literal(high), self.bins)}, NULL)"
            for name, (low, high, _) in self.ranges.items()
        }

    def summarise(
        self, df: DataFrame, aggregates: Sequence[Column] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the row count ``n`` per ``column_name`` and non-empty ``bin_no``.

        Additional ``aggregates`` may reference the columns in ``keep``.
        """
        counts_df = (
            cells(df, self.features(), keep)
            .dropna(subset="value")
            .groupBy("column_no", col("value").alias("bin_no"))
            .agg(count("*").alias("n"), *aggregates)
        )
        return with_feature_name(counts_df, list(self.ranges))

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin with its edges, skipping columns with no finite values."""
        rows = []
        for name, (low, high, n) in self.ranges.items():
            width = (high - low) / self.bins
            edges = [low + i * width for i in range(self.bins)] + [high]
            rows += [
                (name, i, edges[i], edges[i + 1], width, n)
                for i in range(self.bins)
                if n
            ]
        schema = "column_name string, bin_no int, bin_low double, bin_high double, width double"
        return create_small_df(spark, rows, f"{schema}, n_values bigint")


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute bin counts and densities of each column's finite values, including empty bins."""
    binning = EqualWidthBins.fit(df, columns, num_bins, margin=0.5)
    counts_df = binning.summarise(df)
    return (
        binning.edges(df.sparkSession)
        .join(broadcast(counts_df), ["column_name", "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            "bin_low",
            "bin_high",
            "nvl(n, 0) AS n",
            "try_divide(nvl(n, 0) / n_values, width) AS density",
        )
    )


def pairwise_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Count rows per non-empty 2D bin for every pair of columns, with each pair in name order."""
    columns = sorted(columns)
    bin_exprs = EqualWidthBins.fit(df, columns, num_bins).features()
    return (
        df.selectExpr(f"array({', '.join(bin_exprs.values())}) AS bins")
        .selectExpr("bins", "posexplode_outer(bins) AS (a, bin_a)")
        .selectExpr(
            "a", "bin_a", "posexplode(slice(bins, a + 2, size(bins))) AS (later, bin_b)"
        )
        .selectExpr("a", "a + 1 + later AS b", "bin_a", "bin_b")
        .dropna()
        .groupBy("a", "b", "bin_a", "bin_b")
        .count()
        .selectExpr(
            f"{element_at_sql(columns, 'a')} AS column_a",
            f"{element_at_sql(columns, 'b')} AS column_b",
            "bin_a",
            "bin_b",
            "count AS n",
        )
    )
