"""A naive Bayes domain classifier for documents, using only built-in Spark functions.

Each document is represented as a set of words, hashed into a fixed number of features to bound the
model size. Each domain is compared with the majority domain. A feature gets its own weight only if
the difference is significant after correcting for multiple tests. All other features share one
weight, so that noise does not accumulate over a long text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    posexplode_outer,
    split,
    transform,
    when,
    xxhash64,
)

from tallyfit.functions.columns import column
from tallyfit.llm.expressions import let
from tallyfit.llm.rows import DEFAULT_FIELDS, ROW_KEY, DocumentFields
from tallyfit.storage import Workspace, store

NUM_FEATURES = 2**18

# Weights are stored as integer multiples of this unit, so their sums do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20
# Features that occur in fewer examples are not tested for significance and use the shared weight.
_MIN_EXAMPLES = 3
_FEATURE_HASH_SQL = f"pmod(xxhash64(word), {NUM_FEATURES})"


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log odds: a prior, a ``shared`` word weight and feature offsets (``extras``)."""

    domains: list[str]
    priors: list[float]
    shared: list[float]
    extras: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_examples: int = 20_000,
        fields: DocumentFields = DEFAULT_FIELDS,
        label_name: str = "domain",
    ) -> DomainClassifier:
        """Train on at most ``max_examples`` labelled documents, sampled by a hash of the id.

        ``labels`` must have the id column and ``label_name``. Labels that are null, not in
        ``domains`` or have no matching document are ignored. Exact duplicates and most near
        duplicates count once per label, as their words would otherwise look predictive of the
        domain. A domain without examples is never predicted. If there are no examples at all,
        every domain is equally likely.
        """
        domain_index = (
            array_position(lit(list(domains)), column(label_name).cast("string")) - 1
        )
        valid_labels = labels.select(
            fields.id.alias("id"), domain_index.alias("domain")
        ).filter("domain >= 0")
        sample = (
            valid_labels.distinct()
            .orderBy(xxhash64("id"), "domain")
            .limit(max_examples)
        )
        texts = docs.select(fields.id.alias("id"), fields.text.alias("text"))
        labelled = texts.join(broadcast(sample), "id")
        by_minhash = labelled.groupBy("domain", _minhash(col("text")).alias("sketch"))
        count_exprs = [
            count_if(col("domain") == d).alias(f"n{d}") for d in range(len(domains))
        ]
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.store(by_minhash.agg(F.min("text").alias("text")))
            class_sizes = list(examples.agg(*count_exprs).first())
            word = explode(array_distinct(_tokenize(col("text")))).alias("word")
            by_feature = examples.select("domain", word).groupBy(
                expr(_FEATURE_HASH_SQL).alias("feature")
            )
            counts = workspace.store(by_feature.agg(*count_exprs))
            shared, extras = _fit_weights(counts, class_sizes.index(max(class_sizes)))
        priors = [
            math.log(size) if size else -math.inf if any(class_sizes) else 0.0
            for size in class_sizes
        ]
        return cls(list(domains), priors, shared, extras)

    def posteriors(
        self, docs: DataFrame, fields: DocumentFields = DEFAULT_FIELDS
    ) -> DataFrame:
        """Return the row count (``repeats``), ``n_tokens`` and ``posteriors`` for each row key.

        Posteriors follow the order of ``domains``. Texts are tokenized on ASCII whitespace, and a
        text with no tokens gets the prior probabilities.
        """
        domain_indices = range(len(self.domains))
        tokenized = docs.select(*fields.key, _tokenize(fields.text).alias("tokens"))
        with_counts = tokenized.select(
            *ROW_KEY, "tokens", F.size("tokens").cast("bigint").alias("n_tokens")
        )
        word = posexplode_outer(array_distinct("tokens")).alias("place", "word")
        words = with_counts.select(*ROW_KEY, "n_tokens", word).withColumn(
            "feature", expr(_FEATURE_HASH_SQL)
        )
        sums = (
            words.join(broadcast(self.extras), "feature", "left")
            .groupBy(*ROW_KEY, "n_tokens")
            .agg(
                expr("count_if(nvl(place, 0) = 0) AS repeats"),
                F.count("word").alias("words"),
                *(expr(f"nvl(sum(extra{d}), 0) AS extra{d}") for d in domain_indices),
            )
        )
        scores = (
            col("words") * self.shared[d] + col(f"extra{d}") * _FIXED_POINT_UNIT
            for d in domain_indices
        )
        log_odds = (
            score / col("repeats") + prior for score, prior in zip(scores, self.priors)
        )
        return (
            sums.withColumn("odds", array(*log_odds))
            .withColumn(
                "odds", expr("transform(odds, own -> exp(own - array_max(odds)))")
            )
            .withColumn(
                "total", expr("aggregate(odds, 0D, (total, own) -> total + own)")
            )
            .withColumn("posteriors", expr("transform(odds, own -> own / total)"))
            .select(*ROW_KEY, "repeats", "n_tokens", "posteriors")
        )


def _tokenize(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def _minhash(text: Column) -> Column:
    """Return the minimum hash over five-token shingles, which near duplicates tend to share."""

    def hash_shingles(tokens: Column) -> Column:
        return transform(tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, 5)))

    return array_min(let(_tokenize(text), hash_shingles))


def _fit_weights(
    counts: DataFrame, majority_index: int
) -> tuple[list[float], DataFrame]:
    """Return each domain's shared weight and the offsets from it for significant features."""
    count_cols = counts.columns[1:]
    is_tested = sum(map(col, count_cols)) >= _MIN_EXAMPLES
    summary = counts.agg(count_if(is_tested), *map(F.sum, count_cols)).first()
    n_tested, *totals = (value or 0 for value in summary)
    base_count = col(count_cols[majority_index])
    base_total = totals[majority_index]

    def feature_weight(count: Column, total: int) -> Column:
        """Return the log frequency ratio, or null if a G-test finds it not significant."""
        share = (total + 1) / (total + base_total + 2)
        terms = (
            when(
                observed > 0,
                observed * log(observed / ((count + base_count) * expected)),
            ).otherwise(0.0)
            for observed, expected in ((count, share), (base_count, 1 - share))
        )
        ratio = (count / share + 1) / (base_count / (1 - share) + 1)
        return when(is_tested & (sum(terms) > math.log(n_tested + 1)), log(ratio))

    weights = [
        feature_weight(col(name), total) for name, total in zip(count_cols, totals)
    ]

    def pooled_weight(name: str, total: int, weight: Column) -> Column:
        pooled, base_pooled = (
            F.sum(when(weight.isNull(), n)) for n in (col(name), base_count)
        )
        ratio = (pooled + 1) / (total + 1) / ((base_pooled + 1) / (base_total + 1))
        return coalesce(log(ratio), lit(0.0))

    shared = list(counts.agg(*map(pooled_weight, count_cols, totals, weights)).first())
    extras = (
        ((weight - shared[d]) / _FIXED_POINT_UNIT).cast("bigint").alias(f"extra{d}")
        for d, weight in enumerate(weights)
    )
    return shared, store(counts.select("feature", *extras).dropna(thresh=2))
