"""Missing-value imputation fitted on training data. Null, NaN and infinity count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
)

from tallyfit.functions.columns import (
    all_finite,
    array_sql,
    column,
    element_at_sql,
    finite_sql,
    literal,
    quoted,
    nullify_non_finite,
)
from tallyfit.operators.joins import shuffle_join
from tallyfit.operators.neighbours import knn_join
from tallyfit.operators.quantiles import column_quantiles, quantiles
from tallyfit.operators.relational import (
    get_columns_by_type,
    derive_columns,
    select_columns,
)
from tallyfit.operators.tiling import DEFAULT_LIMITS, SearchLimits, Tiling
from tallyfit.session import run_concurrently, checkpoint_df
from tallyfit.sources.outputs import OpenRun, Run

FillValue = float | str | None


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    means = df.selectExpr(
        *(f"avg({finite_sql(quoted(name))})" for name in columns)
    ).collect()[0]
    return {
        name: mean
        for name, mean in zip(columns, means, strict=True)
        if mean is not None
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, omitting columns that have none."""
    return {
        name: median for name, [median] in column_quantiles(df, columns, [0.5]).items()
    }


@dataclass(frozen=True)
class Imputer:
    """Imputer with one fill value per column. Instantiate it directly to impute constants."""

    values: dict[str, FillValue]

    @classmethod
    def fit(
        cls, df: DataFrame, strategies: Mapping[str, str], fallback: float | None = None
    ) -> Imputer:
        """Fit each column's ``'mean'``, ``'median'`` or ``'mode'`` from one table of value counts.

        Mode ties resolve to the smallest value. An all-missing numeric column uses ``fallback``.
        """
        columns = list(strategies)
        text_columns = get_columns_by_type(df, "text")
        value_exprs = (
            (
                ("NULL", quoted(name))
                if name in text_columns
                else (_missing_to_null_sql(df, name), "NULL")
            )
            for name in columns
        )
        structs_sql = ", ".join(
            f"struct({i} AS column_no, double({number_sql}) AS number, string({text_sql}) AS text)"
            for i, (number_sql, text_sql) in enumerate(value_exprs)
        )
        observed_df = df.selectExpr(f"inline(array({structs_sql}))").dropna(thresh=2)
        counts_df = checkpoint_df(
            observed_df.groupBy(observed_df.columns).agg(count("*").alias("n"))
        )
        stats_df = counts_df.groupBy("column_no").agg(
            expr("sum(number * n) / sum(n) AS mean"),
            expr("min(struct(-n, number, text)) AS mode"),
            expr("count(*) AS n_distinct"),
        )
        fill_values = {
            name: None if name in text_columns else fallback for name in columns
        }
        median_cardinalities = {}
        for i, mean, mode, n_distinct in stats_df.collect():
            if strategies[columns[i]] == "median":
                median_cardinalities[i] = n_distinct
            else:
                stats = {
                    "mean": mean,
                    "mode": mode.text if columns[i] in text_columns else mode.number,
                }
                fill_values[columns[i]] = stats[strategies[columns[i]]]
        if median_cardinalities:
            median_counts_df = counts_df.filter(
                col("column_no").isin(*median_cardinalities)
            )
            max_distinct = max(median_cardinalities.values())
            medians_df = quantiles(
                median_counts_df,
                "number",
                {"median": 0.5},
                ["column_no"],
                "n",
                max_distinct,
            )
            fill_values |= {columns[i]: median for i, _, median in medians_df.collect()}
        return cls(fill_values)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace missing values in the imputer's columns, casting numeric columns to double."""
        return derive_columns(
            df, {name: self._filled_sql(df, name) for name in self.values}
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``m_<name>`` (1 if missing) and ``imp_<name>`` (imputed), keeping the originals."""
        new_columns = {}
        for name in self.values:
            new_columns[f"m_{name}"] = f"int({_missing_to_null_sql(df, name)} IS NULL)"
            new_columns[f"imp_{name}"] = self._filled_sql(df, name)
        return derive_columns(df, new_columns)

    def _filled_sql(self, df: DataFrame, name: str) -> str:
        return (
            f"coalesce({_missing_to_null_sql(df, name)}, {literal(self.values[name])})"
        )


def _missing_to_null_sql(df: DataFrame, name: str) -> str:
    """Return SQL that normalises a column's missing values to null and casts numbers to double."""
    dtype = df.schema[name].dataType.typeName()
    if dtype in ("float", "double"):
        return finite_sql(quoted(name))
    return quoted(name) if dtype == "string" else f"double({quoted(name)})"


class IndexedDonors(NamedTuple):
    """The donor rows of a saved imputer, partitioned by cell, and their column means."""

    tiling: Tiling
    means: dict[str, float]


@dataclass(frozen=True)
class KnnImputer:
    """Imputes a numeric value as its mean over the ``k`` nearest donors where it is observed.

    Distance is the mean squared difference over the unscaled columns observed in both rows, with
    ties broken by the lower key. Imputed values are never used as inputs. If there are no
    neighbours, the donors' column mean is used, or ``fallback`` if that is undefined too.

    ``donors`` and the input DataFrames are scanned several times, so they should be checkpointed
    or read from storage.
    """

    donors: DataFrame | IndexedDonors
    donor_key: str
    names: Sequence[str]
    k: int = 5
    fallback: float | None = None
    limits: SearchLimits = DEFAULT_LIMITS

    def save(self, run: OpenRun) -> None:
        """Index and save the donors, so imputing a small batch later reads only nearby donors."""

        def save_tiling() -> None:
            points_df = self._points(self.donors, self.donor_key)
            Tiling.of(None, points_df, self.k, self.limits).save(run, "donors")

        means, _ = run_concurrently(run.spark, self._means, save_tiling)
        settings = {
            name: getattr(self, name)
            for name in ("donor_key", "names", "k", "fallback")
        }
        run.write_json("imputer", {"means": means, **settings})

    @classmethod
    def load(cls, run: Run, limits: SearchLimits = DEFAULT_LIMITS) -> KnnImputer:
        """Load an imputer written by :meth:`save`."""
        settings = run.read_json("imputer")
        donors = IndexedDonors(Tiling.load(run, "donors"), settings.pop("means"))
        return cls(donors, limits=limits, **settings)

    def gaps(self, df: DataFrame, key: str) -> DataFrame:
        """Return one query per missing value, with its row ``id`` and column index (``need``)."""
        points_df = self._points(df.filter(~self._is_complete), key)
        exploded_df = points_df.selectExpr("*", "posexplode_outer(point) AS (need, x)")
        return exploded_df.filter("x IS NULL").drop("x")

    def neighbours(self, df: DataFrame, key: str) -> DataFrame:
        """Find the nearest donors for each query from :meth:`gaps` using :func:`knn_join`."""
        is_indexed = isinstance(self.donors, IndexedDonors)
        donors = (
            self.donors.tiling
            if is_indexed
            else self._points(self.donors, self.donor_key)
        )
        return knn_join(self.gaps(df, key), donors, self.k, self.limits)

    def fills(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key``, ``column_name``, ``imputed_value``, ``donor_ids`` per missing value."""
        neighbours_df, means = run_concurrently(
            df.sparkSession, lambda: self.neighbours(df, key), self._means
        )
        knn_means_df = neighbours_df.groupBy("group", "id", "need").agg(
            avg("value").alias("mean"),
            sort_array(collect_list("neighbour_id")).alias("ids"),
        )
        defaults = [means.get(name, self.fallback) for name in self.names]
        return shuffle_join(
            self.gaps(df, key), knn_means_df, ["group", "id", "need"], "left"
        ).selectExpr(
            f"id AS {quoted(key)}",
            f"{element_at_sql(self.names, 'need')} AS column_name",
            f"coalesce(mean, {element_at_sql(defaults, 'need')}) AS imputed_value",
            "coalesce(ids, array()) AS donor_ids",
        )

    def apply(
        self, df: DataFrame, key: str, fills_df: DataFrame | None = None
    ) -> DataFrame:
        """Impute missing values, reusing the output of :meth:`fills` if given.

        Complete rows bypass the join and are not shuffled.
        """
        if df.filter(~self._is_complete).isEmpty():
            return nullify_non_finite(df, self.names)
        imputed_values_df = self.fills(df, key) if fills_df is None else fills_df
        pivoted_df = imputed_values_df.groupBy(column(key)).agg(
            *(
                expr(
                    f"max(IF(column_name = {literal(name)}, imputed_value, NULL)) AS _fill_{i}"
                )
                for i, name in enumerate(self.names)
            )
        )
        fill_exprs = {
            name: f"coalesce({finite_sql(quoted(name))}, _fill_{i})"
            for i, name in enumerate(self.names)
        }
        incomplete_df = shuffle_join(
            df.filter(~self._is_complete), pivoted_df, [key], "left"
        )
        imputed_df = select_columns(
            derive_columns(incomplete_df, fill_exprs), df.columns
        )
        return df.filter(self._is_complete).union(imputed_df)

    def _means(self) -> dict[str, float]:
        is_indexed = isinstance(self.donors, IndexedDonors)
        return (
            self.donors.means if is_indexed else column_means(self.donors, self.names)
        )

    @property
    def _is_complete(self) -> Column:
        return coalesce(all_finite(*self.names), lit(False))

    def _points(self, df: DataFrame, key: str) -> DataFrame:
        point_sql = array_sql({name: finite_sql(quoted(name)) for name in self.names})
        return df.selectExpr(
            "0 AS group", f"bigint({quoted(key)}) AS id", f"{point_sql} AS point"
        )
