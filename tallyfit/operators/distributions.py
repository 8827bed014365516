"""Per-group distribution fitting with Kolmogorov-Smirnov goodness-of-fit tests.

Groups are split into bounded chunks, so no task has to hold a large group in memory. Three families
have closed-form fits based on group aggregates. The others maximise the likelihood by direct search
in Spark: each iteration evaluates the log-likelihood of all values at a few dozen candidate points
around the current fit and moves to the best one. A fit has converged when no candidate improves it
by more than ``MIN_IMPROVEMENT``. A single-chunk group runs all iterations in one pass; larger
groups need one pass per iteration. Rank bins are used only to find a starting point from which a
few iterations are enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, flatten, pandas_udf

from tallyfit.functions.columns import element_at_sql, literal, quoted
from tallyfit.functions.families import FAMILIES
from tallyfit.functions.likelihood import decode_parameters, init_search
from tallyfit.functions.probability import kolmogorov_p_value, normal_cdf
from tallyfit.operators.binning import bin_index_sql
from tallyfit.operators.joins import Lookup, lookup_join, shuffle_join
from tallyfit.operators.ranking import ecdf, rank_with_tolerance
from tallyfit.session import run_concurrently, checkpoint_df, compute_num_tasks


class ClosedFormFamily(NamedTuple):
    """SQL expressions for a family's fitted parameters, CDF and standard-form entropy."""

    location: str
    scale: str
    cdf: str
    entropy: str


CLOSED_FORM_FAMILIES = {
    "norm": ClosedFormFamily("mean", "deviation", "normal", "ln(2 * pi() * e()) / 2"),
    "expon": ClosedFormFamily(
        "low", "mean - low", "-expm1(try_divide(low - x, mean - low))", "1"
    ),
    "uniform": ClosedFormFamily("low", "high - low", "(x - low) / (high - low)", "0"),
}
# Bins per unit of logit(rank). A bin holds 1/64 of the rows at the median, one value in the tails.
BINS_PER_LOGIT = 16
# A fit has converged when no step raises its log-likelihood by this much per row.
MIN_IMPROVEMENT = 1e-5

_STEP_SIZES = (0.002, -0.002, 0.01, -0.01, 0.05, -0.05, 0.25, -0.25)
_CHUNK_SIZE = 4_096
_GROUPS_PER_BATCH = 256
_VALUES_PER_TASK = 2_000_000
# The minimum and maximum constrain the support, so each gets its own bin.
_EXTREME_CONDITIONS = ("n_up_to = n", "n_up_to = n_total")
_MAX_FIT_BYTES = 512
_FIT_RESULT_SCHEMA = (
    "parameters array<double>, on_bound boolean, log_likelihood double, ks_d double"
)
_SEARCH_STATE_SCHEMA = (
    "family string, frame array<double>, point array<double>, axes array<array<double>>"
)


class GroupedSample:
    """The finite values of a column per non-null group, sorted once for all fits and tests."""

    def __init__(self, df: DataFrame, group: str, value: str):
        self._group = quoted(group)
        values = df.selectExpr(
            f"{self._group} AS group", f"double({quoted(value)}) AS x"
        )
        self._steps = checkpoint_df(ecdf(values.dropna(), "x", ["group"]).drop("ecdf"))

    @cached_property
    def _extents(self) -> Lookup:
        group_stats = self._steps.groupBy("group").agg(
            expr("count(*) AS n_distinct"),
            expr("min(x) AS low"),
            expr("max(x) AS high"),
            expr("sum(x * n) / sum(n) AS mean"),
        )
        return Lookup(checkpoint_df(group_stats), ["group"])

    def fit(self, families: Sequence[str], min_distinct: int) -> DataFrame:
        """Fit each family by maximum likelihood to each group with enough distinct values.

        Returns ``family``, ``n``, ``fit_shapes``, ``fit_location``, ``fit_scale``, ``converged``,
        ``log_likelihood``, ``ks_d`` and ``p_value``. The p-value is optimistic because the
        parameters are estimated from the same data. ``place`` ranks a group's families by ``ks_d``.

        ``outcome`` is ``'maximum'``, or ``'on_bound'`` if a shape parameter is at the limit of its
        range, e.g. when values are more concentrated at their minimum than any bounded density
        allows. If it is ``'no_maximum'``, ``converged`` is false and the fitted values are null.
        """
        min_distinct = max(min_distinct, 2)
        closed_form = [name for name in families if name in CLOSED_FORM_FAMILIES]
        iterative = [name for name in families if name not in CLOSED_FORM_FAMILIES]
        fit_dfs = [self._by_formula(closed_form, min_distinct)] if closed_form else []
        fit_dfs += [self._by_search(iterative, min_distinct)] if iterative else []
        fits = reduce(DataFrame.unionByName, fit_dfs)
        return rank_with_tolerance(
            fits, ["group"], "ks_d", "family", tolerance=1e-9
        ).select(
            expr(f"group AS {self._group}"),
            "family",
            "n",
            expr("slice(parameters, 3, array_size(parameters)) AS fit_shapes"),
            expr("parameters[0] AS fit_location"),
            expr("parameters[1] AS fit_scale"),
            "log_likelihood",
            "ks_d",
            kolmogorov_p_value(expr("sqrt(n) * ks_d")).alias("p_value"),
            expr("parameters IS NOT NULL AS converged"),
            expr(
                "nvl2(parameters, IF(on_bound, 'on_bound', 'maximum'), 'no_maximum') outcome"
            ),
            "place",
        )

    def densities(self, fits: DataFrame, bins: int) -> DataFrame:
        """Return each histogram bin's observed density and each fit's density at its midpoint."""
        counts = (
            self._extents.attach(self._steps)
            .groupBy(
                "group", expr(f"{bin_index_sql('x', 'low', 'high', bins)} AS bin_no")
            )
            .agg(F.sum("n").alias("in_bin"))
        )
        density_udf = pandas_udf(_densities, "array<double>")
        midpoints = f"transform(sequence(0, {bins - 1}), i -> low + (i + 0.5D) * width)"
        converged_fits = fits.where("converged").selectExpr(
            f"{self._group} AS group",
            "family",
            "n AS n_total",
            "concat(array(fit_location, fit_scale), fit_shapes) AS parameters",
        )
        curves = (
            self._extents.attach(converged_fits)
            .withColumn("width", expr(f"(high - low) / {bins}"))
            .withColumn("curve", density_udf("family", "parameters", expr(midpoints)))
            .selectExpr("*", "posexplode_outer(curve) AS (bin_no, fitted_density)")
        )
        return shuffle_join(curves, counts, ["group", "bin_no"], "left").selectExpr(
            f"group AS {self._group}",
            "family",
            "bin_no",
            "low + bin_no * width AS bin_low",
            "low + (bin_no + 1) * width AS bin_high",
            "nvl(in_bin, 0) AS n",
            "try_divide(nvl(in_bin, 0) / n_total, width) AS density",
            "fitted_density",
        )

    def _by_formula(self, families: Sequence[str], min_distinct: int) -> DataFrame:
        moments = (
            self._extents.attach(self._steps)
            .where(f"n_distinct >= {min_distinct}")
            .groupBy("group", "low", "high", "mean")
            .agg(expr("sqrt(sum(n * pow(x - mean, 2)) / sum(n)) AS deviation"))
        )
        specs = {name: CLOSED_FORM_FAMILIES[name] for name in families}
        ks_aggregates = (
            f"max(n / n_total / 2 + abs((n_up_to - n / 2) / n_total - ({spec.cdf}))) AS {name}_gap"
            for name, spec in specs.items()
        )
        fit_structs = ", ".join(
            f"struct('{name}' AS family, array({spec.location}, {spec.scale}) AS parameters,"
            f" -n_total * (ln({spec.scale}) + {spec.entropy}) AS log_likelihood,"
            f" {name}_gap AS ks_d)"
            for name, spec in specs.items()
        )
        return (
            lookup_join(self._steps, moments, ["group"])
            .dropna(subset="deviation")
            .withColumn("normal", normal_cdf(expr("try_divide(x - mean, deviation)")))
            .groupBy(*moments.columns, "n_total")
            .agg(*map(expr, ks_aggregates))
            .selectExpr(
                "group",
                "n_total AS n",
                "false AS on_bound",
                f"inline(array({fit_structs}))",
            )
        )

    def _by_search(self, families: Sequence[str], min_distinct: int) -> DataFrame:
        n_values = self._steps.count() * len(families)
        n_tasks = compute_num_tasks(
            self._steps.sparkSession, n_values, _VALUES_PER_TASK
        )
        initial_fits, chunks = run_concurrently(
            self._steps.sparkSession,
            lambda: checkpoint_df(self._starts(families, min_distinct, n_tasks)),
            lambda: checkpoint_df(self._runs(n_tasks)),
        )
        pending = initial_fits.dropna(subset="point")
        finished = [initial_fits.where("point IS NULL")]
        n_fits, n_pending = initial_fits.selectExpr("count(*)", "count(point)").first()
        is_single_chunk = col("n_total") < _CHUNK_SIZE
        optimise_udf = pandas_udf(_optimise_single_chunk_fits, "array<double>")
        optimum = optimise_udf(
            "family", "frame", "point", flatten("axes"), "steps.x", "steps.n"
        )
        single_chunk_fits = _join_fits_to_chunks(
            chunks.where(is_single_chunk), pending, n_pending, n_tasks
        )
        finished.append(
            checkpoint_df(
                single_chunk_fits.withColumn("point", optimum).select(
                    initial_fits.columns
                )
            )
        )
        large_group_chunks = chunks.where(~is_single_chunk)
        pending = checkpoint_df(
            shuffle_join(
                pending, large_group_chunks.select("group").distinct(), ["group"]
            )
        )
        n_pending = pending.count()
        while n_pending:
            updated = checkpoint_df(
                _step(
                    pending,
                    _join_fits_to_chunks(
                        large_group_chunks, pending, n_pending, n_tasks
                    ),
                )
            )
            finished.append(updated.where("NOT improved").drop("improved"))
            pending = updated.where("improved").drop("improved")
            n_pending = pending.count()
        evaluate_udf = pandas_udf(_evaluate_fits, _FIT_RESULT_SCHEMA)
        chunk_columns = ("steps.x", "steps.n", "steps.n_up_to", "n_total")
        return (
            _join_fits_to_chunks(
                chunks,
                reduce(DataFrame.unionByName, finished).drop("axes"),
                n_fits,
                n_tasks,
            )
            .withColumn(
                "verdict", evaluate_udf("family", "frame", "point", *chunk_columns)
            )
            .selectExpr("group", "family", "n_total AS n", "verdict.*")
            .groupBy("group", "family", "n", "parameters", "on_bound")
            .agg(
                F.sum("log_likelihood").alias("log_likelihood"),
                F.max("ks_d").alias("ks_d"),
            )
        )

    def _starts(
        self, families: Sequence[str], min_distinct: int, n_tasks: int
    ) -> DataFrame:
        """Compute initial fits from rank-bin means, using O(log n) bins for a group of n rows."""
        midrank = "(n_up_to - n / 2)"
        rank_bin = f"floor({BINS_PER_LOGIT} * ln({midrank} / (n_total - {midrank})))"
        families_sql = f"array({', '.join(map(literal, families))})"
        summaries = (
            self._steps.groupBy(
                "group", expr(rank_bin), *map(expr, _EXTREME_CONDITIONS)
            )
            .agg(
                expr("IF(count(*) = 1, min(x), sum(x * n) / sum(n)) AS x"),
                expr("sum(n) AS n"),
                expr("count(*) AS n_distinct"),
            )
            .groupBy("group")
            .agg(
                expr("sort_array(collect_list(struct(x, n))) AS bins"),
                expr("sum(n_distinct) AS n_distinct"),
            )
            .where(f"n_distinct >= {min_distinct}")
            .selectExpr(
                "group",
                "bins.x",
                "bins.n",
                f"posexplode({families_sql}) AS (family_no, family)",
            )
        )
        # Partition by family: the search is fastest when a task has many groups of one family.
        tasks_per_family = -(-n_tasks // len(families))
        partition_id = expr(
            f"family_no * {tasks_per_family} + int(pmod(xxhash64(group), {tasks_per_family}))"
        )
        schema = f"group {summaries.dtypes[0][1]}, {_SEARCH_STATE_SCHEMA}"
        return summaries.repartitionById(
            tasks_per_family * len(families), partition_id
        ).mapInPandas(_compute_initial_fits, schema)

    def _runs(self, n_tasks: int) -> DataFrame:
        """Split each group's sorted values into bounded chunks, stored in the ``steps`` array."""
        return (
            self._steps.withColumn("run", expr(f"n_up_to DIV {_CHUNK_SIZE}"))
            .repartition(n_tasks, "group", "run")
            .groupBy("group", "n_total", "run")
            .agg(expr("collect_list(struct(x, n, n_up_to)) AS steps"))
        )


def _join_fits_to_chunks(
    chunks: DataFrame, fits: DataFrame, n_fits: int, n_tasks: int
) -> DataFrame:
    """Join each fit to every chunk of its group."""
    fits_by_group = fits.groupBy("group").agg(
        expr("collect_list(struct(* EXCEPT (group))) AS fits")
    )
    lookup = Lookup(fits_by_group, ["group"], n_fits * _MAX_FIT_BYTES)
    joined = lookup.attach(chunks, ["run"])
    # Repartition after a shuffle join, or AQE would coalesce small but compute-heavy partitions.
    joined = joined if lookup.is_small else joined.repartition(n_tasks, "group", "run")
    return joined.selectExpr("group", "n_total", "steps", "inline(fits)")


def _step(fits: DataFrame, fit_chunks: DataFrame) -> DataFrame:
    """Move each fit to the candidate point with the highest likelihood over its whole group."""
    likelihood_udf = pandas_udf(_candidate_log_likelihoods, "array<double>")
    chunk_likelihoods = likelihood_udf(
        "family", "frame", "point", flatten("axes"), "steps.x", "steps.n"
    )
    best_candidates = (
        fit_chunks.withColumn("parts", chunk_likelihoods)
        .selectExpr(
            "group", "family", "n_total", "posexplode_outer(parts) AS (choice, part)"
        )
        .groupBy("group", "family", "choice")
        .agg(expr("sum(part / n_total) AS mean"))
        .groupBy("group", "family")
        .agg(
            expr("max_by(choice, struct(round(mean, 11), -choice)) AS choice"),
            expr(
                f"max(mean) > max(IF(choice = 0, mean, NULL)) + {MIN_IMPROVEMENT} AS improved"
            ),
        )
    )
    axis = f"axes[int((choice - 1) DIV {len(_STEP_SIZES)})]"
    step_size = element_at_sql(_STEP_SIZES, f"(choice - 1) % {len(_STEP_SIZES)}")
    next_point = f"IF(choice = 0, point, zip_with(point, {axis}, (at, way) -> at + {step_size} * way))"
    joined = shuffle_join(fits, best_candidates, ["group", "family"])
    return joined.withColumn("point", expr(next_point)).drop("choice")


def _compute_initial_fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, rows in batch.sort_values("x", key=lambda x: x.map(len)).groupby(
            "family"
        ):
            for offset in range(0, len(rows), _GROUPS_PER_BATCH):
                sub_batch = rows.iloc[offset : offset + _GROUPS_PER_BATCH]
                max_len = len(sub_batch.x.iloc[-1])
                values = np.array(
                    [np.pad(x, (0, max_len - len(x)), "edge") for x in sub_batch.x]
                )
                weights = np.array(
                    [np.pad(n, (0, max_len - len(n))) for n in sub_batch.n], float
                )
                frames, points, axes = init_search(FAMILIES[name], values, weights)
                point = pd.Series(list(points), sub_batch.index)
                if name == "t":
                    parameters = np.array(
                        [
                            _decode_parameters(name, *state)
                            for state in zip(frames, points)
                        ]
                    )
                    point = point.where(
                        _t_has_maximum(values, weights, parameters), None
                    )
                yield sub_batch[["group", "family"]].assign(
                    frame=list(frames), point=point, axes=axes.tolist()
                )


def _t_has_maximum(
    values: np.ndarray, weights: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Check whether each t fit's likelihood exceeds the zero-scale limit at the sample mode.

    That limit is infinite if the mode covers more than half of the rows, and finite at exactly half.
    """
    n = weights.sum(1)
    mode_excess = 2 * weights.max(1) - weights.sum(1)
    distances = np.abs(
        values - np.take_along_axis(values, weights.argmax(1)[:, None], 1)
    )
    limit = -n * np.log(np.pi) - 2 * (
        weights * np.log(np.where(distances > 0, distances, 1))
    ).sum(1)
    log_likelihood = (
        weights * _log_density("t", parameters.T[:, :, None], values)
    ).sum(1)
    return (mode_excess < 0) | (
        (mode_excess == 0) & (log_likelihood > limit + 1e-9 * n)
    )


def _decode_parameters(name: str, frame: np.ndarray, point: np.ndarray) -> np.ndarray:
    return decode_parameters(FAMILIES[name], frame, point[None])[0]


def _standardise(name: str, parameters: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip((x - parameters[0]) / parameters[1], *FAMILIES[name].support)


def _log_density(name: str, parameters: np.ndarray, x: np.ndarray) -> np.ndarray:
    z = _standardise(name, parameters, x)
    return FAMILIES[name].log_density(z, *parameters[2:]) - np.log(parameters[1])


def _densities(*columns: pd.Series) -> pd.Series:
    with np.errstate(all="ignore"):
        return pd.Series(
            [np.exp(_log_density(*row)) for row in zip(*columns, strict=True)]
        )


def _candidate_log_likelihoods(*columns: pd.Series) -> pd.Series:
    """Return each chunk's log-likelihood at the points from :func:`_evaluate_candidates`."""
    return pd.Series(
        [_evaluate_candidates(*row)[1] for row in zip(*columns, strict=True)]
    )


def _optimise_single_chunk_fits(*columns: pd.Series) -> pd.Series:
    """Run the :func:`_step` search to convergence in memory for each single-chunk group's fit."""
    results = []
    for name, frame, point, axes, x, n in zip(*columns, strict=True):
        improved = True
        while improved:
            candidates, log_likelihoods = _evaluate_candidates(
                name, frame, point, axes, x, n
            )
            means = log_likelihoods / n.sum()
            point = candidates[means.round(11).argmax()]
            improved = means.max() > means[0] + MIN_IMPROVEMENT
        results.append(point)
    return pd.Series(results)


def _evaluate_candidates(
    name: str,
    frame: np.ndarray,
    point: np.ndarray,
    axes: np.ndarray,
    x: np.ndarray,
    n: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate points and one chunk's log-likelihood at each.

    The current point comes first, followed by every step size along every axis.
    """
    offsets = axes.reshape(len(point), 1, -1) * np.array(_STEP_SIZES)[:, None]
    candidates = np.vstack([point, *(point + offsets)])
    with np.errstate(all="ignore"):
        parameters = decode_parameters(FAMILIES[name], frame, candidates)
        log_likelihoods = _log_density(name, parameters.T[:, :, None], x) @ n
    return candidates, np.where(np.isfinite(log_likelihoods), log_likelihoods, -np.inf)


def _evaluate_fits(*columns: pd.Series) -> pd.DataFrame:
    """Return each fit's parameters, with its log-likelihood and KS distance on one chunk."""
    results = []
    with np.errstate(all="ignore"):
        for name, frame, point, x, n, n_up_to, n_total in zip(*columns, strict=True):
            if point is None:
                results.append((None, False, np.nan, np.nan))
                continue
            parameters = _decode_parameters(name, frame, point)
            cdf = FAMILIES[name].cdf(_standardise(name, parameters, x), *parameters[2:])
            distances = np.maximum(
                n_up_to / n_total - cdf, cdf - (n_up_to - n) / n_total
            )
            log_likelihood = n @ _log_density(name, parameters, x)
            results.append(
                (
                    parameters,
                    _is_on_bound(name, parameters[2:]),
                    log_likelihood,
                    distances.max(),
                )
            )
    return pd.DataFrame(
        results, columns=["parameters", "on_bound", "log_likelihood", "ks_d"]
    )


def _is_on_bound(name: str, shapes: np.ndarray) -> bool:
    """Check whether a 1% change moves a shape out of range or makes the density unbounded."""
    family = FAMILIES[name]
    deltas = 0.01 * np.diag(shapes)
    perturbed = np.vstack([shapes + deltas, shapes - deltas])
    low, high = np.reshape(family.shapes, (-1, 2)).T
    is_invalid = np.isnan(family.log_density(0.5, *perturbed.T))
    return bool((perturbed < low).any() or (perturbed > high).any() or is_invalid.any())
