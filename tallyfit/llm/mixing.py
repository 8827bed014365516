"""Resample a corpus to match target token shares per domain, using only built-in functions.

Domain membership is soft: document ``i`` with ``t[i]`` tokens, sampled at rate ``r[i]``, is
expected to add ``r[i] t[i] p[i, d]`` tokens to domain ``d``, where ``p`` is a classifier's
posterior. The rates are non-negative and minimise the sum over domains of
``(expected - target)**2 / max(supply, target)``. Scarce domains are oversampled as needed.

The rates are fitted by projected gradient descent, starting from uniform rates. With each document
weighted by its token count, the curvature of the objective is at most 1, so a plain gradient step
of size 1 always descends. Convergence is slow where domains overlap, so each iteration also tries
the gradient scaled by the curvature among the rates that are not at a bound (Bertsekas, 1982), and
takes the step with the lowest error. Each iteration is a single aggregation, and only per-domain
sums leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from tallyfit.functions.draws import DEFAULT_SEED, uniform
from tallyfit.llm.domains import DomainClassifier
from tallyfit.llm.expressions import index_range
from tallyfit.llm.rows import (
    DEFAULT_FIELDS,
    ROW_KEY,
    DocumentFields,
    attach,
    unique_column_prefix,
)
from tallyfit.session import collect_scalar
from tallyfit.sources.outputs import logger
from tallyfit.storage import Workspace, store

# Tolerance for meeting a target, relative to the larger of the target and the domain's supply.
TARGET_TOLERANCE = 0.01
COPIES_PER_TASK = 1_000

# (damping, step size) pairs tried in each iteration. A damping of 1 is the plain gradient step.
_STEP_CANDIDATES = ((1.0, 1), (0.1, 1), (0.01, 1), (0.001, 1), (0.001, 4), (1e-7, 1))
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Documents with sampling rates, and the available, target and expected tokens per domain.

    ``expected`` differs from ``targets`` when no rates within the bounds can meet the targets.
    """

    rows: DataFrame
    supply: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]
    most_copies: int

    def report(self) -> dict[str, dict[str, float]]:
        """Return each domain's supply, target and expected tokens, and a ``met`` flag."""
        report = {}
        for domain, target in self.targets.items():
            supply = self.supply[domain]
            expected = self.expected[domain]
            met = abs(expected - target) <= TARGET_TOLERANCE * max(supply, target)
            report[domain] = {
                "supply": supply,
                "target": target,
                "expected": expected,
                "met": met,
            }
        return report

    def sample(self) -> DataFrame:
        """Return one row per sampled copy of each document, with a zero-based ``copy`` index."""
        if self.most_copies <= COPIES_PER_TASK:
            return self.rows.withColumn("copy", explode(index_range(col("copies"))))
        # Some document has too many copies for one task, so split them into chunks and rebalance.
        chunk_col = unique_column_prefix(self.rows)
        chunk_size = lit(COPIES_PER_TASK)
        chunks = self.rows.withColumn(
            chunk_col, explode(index_range(ceil(col("copies") / chunk_size)))
        )
        start = col(chunk_col) * chunk_size
        copy_index = explode(
            sequence(start, least(start + chunk_size, col("copies")) - 1)
        )
        return chunks.hint("rebalance").withColumn("copy", copy_index).drop(chunk_col)


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    seed: int = DEFAULT_SEED,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> Mixture:
    """Fit a sampling rate for each document and sample its number of copies.

    The token budget is ``total_tokens``, which defaults to the corpus size. A domain without a
    weight has a target of zero, and the weight of a domain with no supply is redistributed to the
    others. Fitting stops when the relative error of the totals, or its improvement in one step,
    falls below ``tolerance``. Target and expected tokens are logged per domain, with a warning if
    the target is missed. This can happen when no document belongs to the domain clearly enough, or
    when ``max_rate`` limits oversampling.

    All rows are preserved, with the added columns ``n_tokens``, ``posteriors`` (per domain),
    ``domain`` (the most likely; the first on ties), ``rate`` and ``copies`` (the rate, rounded up
    or down by a hash of id and text). Null and blank texts have rate zero. Duplicate rows are each
    counted and get the same number of copies. Each text is tokenized in a single task regardless
    of its length, using a few times its size in memory.
    """
    domains = classifier.domains
    if set(weights) - set(domains) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            f"weights must be finite, not negative, and for the domains {domains}"
        )
    with Workspace(docs.sparkSession) as workspace:
        members = workspace.store(classifier.posteriors(docs, fields))
        supply = _token_sums(members, *_shares(lit(1.0), len(domains)))
        budget = supply.sum() if total_tokens is None else total_tokens
        effective_weights = [
            weights.get(name, 0) if available else 0
            for name, available in zip(domains, supply)
        ]
        targets = budget * np.array(effective_weights) / (sum(effective_weights) or 1)
        rates_df, expected = _fit_sampling_rates(
            members, supply, targets, max_rate, tolerance, workspace
        )
        rates_df = rates_df.withColumn("rate", expr("IF(n_tokens > 0, rate, 0D)"))
        copies = floor(col("rate") + uniform(*ROW_KEY, seed=seed))
        sampled_df = store(rates_df.withColumn("copies", copies))

    def build_outputs(result: Column) -> dict[str, Column]:
        posteriors = result["posteriors"]
        argmax_position = array_position(posteriors, array_max(posteriors)).cast("int")
        return {
            "n_tokens": result["n_tokens"],
            "posteriors": struct(
                *(posteriors[d].alias(name) for d, name in enumerate(domains))
            ),
            "domain": element_at(lit(domains), argmax_position),
            "rate": result["rate"],
            "copies": result["copies"],
        }

    tokens_by_domain = (
        dict(zip(domains, values.tolist())) for values in (supply, targets, expected)
    )
    max_copies = collect_scalar(sampled_df, "max(copies)") or 0
    mixture = Mixture(
        attach(docs, sampled_df, fields, build_outputs), *tokens_by_domain, max_copies
    )
    for domain, stats in mixture.report().items():
        (logger.info if stats["met"] else logger.warning)(
            "tokens of %s: %s", domain, stats
        )
    return mixture


def _fit_sampling_rates(
    members: DataFrame,
    supply: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
    workspace: Workspace,
) -> tuple[DataFrame, np.ndarray]:
    """Return ``members`` with a fitted ``rate`` column, and the expected tokens per domain."""
    n_domains = len(supply)
    scale = np.where(supply > 0, np.maximum(supply, targets), 1)
    initial_rate = min(targets.sum() / (supply.sum() or 1), max_rate)
    rates_df = members.withColumn("rate", lit(float(initial_rate)))
    expected, curvature = initial_rate * supply, np.diag(scale)
    is_free = ((col("rate") > 0) & (col("rate") < max_rate)).cast("double")
    curvature_terms = [
        term
        for share in _shares(is_free, n_domains)
        for term in _shares(share, n_domains)
    ]

    def relative_error(totals: np.ndarray) -> float:
        return math.sqrt(((totals - targets) ** 2 / scale).sum() / scale.sum())

    def projected_step(damping: float, step_size: float) -> Column:
        damped_curvature = (1 - damping) * curvature + damping * np.diag(scale)
        deltas = np.linalg.solve(
            damped_curvature, step_size * (targets - expected)
        ).tolist()
        new_rate = col("rate") + sum(
            col("posteriors")[d] * delta for d, delta in enumerate(deltas)
        )
        return least(greatest(new_rate, lit(0.0)), lit(float(max_rate)))

    for iteration in count(1):
        candidates = [projected_step(*params) for params in _STEP_CANDIDATES]
        shares = (
            share for candidate in candidates for share in _shares(candidate, n_domains)
        )
        sums = _token_sums(rates_df, *curvature_terms, *shares).reshape(-1, n_domains)
        best_rate, best_totals = min(
            zip(candidates, sums[n_domains:]), key=lambda pair: relative_error(pair[1])
        )
        rates_df = rates_df.withColumn("rate", best_rate)
        if (
            min(
                relative_error(best_totals),
                relative_error(expected) - relative_error(best_totals),
            )
            <= tolerance * initial_rate
        ):
            return rates_df, best_totals
        expected, curvature = best_totals, sums[:n_domains]
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            rates_df = workspace.store(rates_df)
            workspace.release(members)
            members = rates_df


def _shares(rate: Column, n_domains: int) -> list[Column]:
    return [rate * col("posteriors")[d] for d in range(n_domains)]


def _token_sums(members: DataFrame, *values: Column) -> np.ndarray:
    """Return the token-weighted sum of each value over the corpus."""
    tokens = col("repeats") * col("n_tokens")
    return np.array(
        members.agg(*(zeroifnull(F.sum(tokens * x)) for x in values)).first()
    )
