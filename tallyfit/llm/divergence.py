"""Compare term distributions across the sources of a corpus, per language.

Each vocabulary term gets a smoothed relative frequency in every source and in the language overall.
Frequencies are integers in parts per billion, so all sums and ties are exact.

A term's excess frequency in a source depends only on its count in that source and its count in the
language. Terms are therefore grouped into *buckets* by these two counts, and only buckets are
scored and ranked, using a running total of their sizes. Buckets with equal scores form a tier, and
only the top tiers are joined back to their terms. Terms absent from a source are never
materialised; their contribution to distances is computed in closed form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, row_number

from tallyfit.functions.columns import column
from tallyfit.llm.rows import DEFAULT_FIELDS, DocumentFields
from tallyfit.llm.words import (
    ALPHABETIC,
    TokenizedTexts,
    to_binary_array,
    run_offsets,
    chunk_texts,
)
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.operators.ranking import with_running_totals
from tallyfit.storage import Workspace, store

FIXED_POINT_SCALE = 10**9
SLAB_BYTES = 8 * 2**20
# Approximate number of sources on each side of a tile in the pairwise comparison.
TILE_SOURCES = 64

_GROUP_KEYS = ("lang", "source")
_TERM_COUNTS_SCHEMA = (
    "lang binary, source binary, term binary, uses bigint, docs bigint"
)


@dataclass(frozen=True)
class SourceAudit:
    """Materialised term counts for all sources, and the reports derived from them.

    ``groups`` has one row per ``(lang, source)``, with group-level and language-level totals.
    ``counts`` has one row per group and vocabulary term that occurs in that group.
    """

    groups: DataFrame
    counts: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_docs: int = 30,
        smoothing: int = 5,
        fields: DocumentFields = DEFAULT_FIELDS,
        lang_name: str = "lang",
        source_name: str = "source",
    ) -> SourceAudit:
        """Count the terms that occur in at least ``min_docs`` documents of their language.

        Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A null text,
        language or source is treated as an empty string, and groups with no terms are retained.
        Rows are not deduplicated. Texts are read in full and need about ten times their size in
        memory. Map-side aggregation prevents skew from large sources and frequent terms.
        """
        if smoothing < 1:
            raise ValueError("the smoothing must be a whole number of at least 1")
        input_cols = (column(lang_name), column(source_name), fields.text)
        texts = docs.select(
            *(coalesce(col.cast("string"), lit("")) for col in input_cols)
        )
        texts = texts.toDF(*_GROUP_KEYS, "text")
        with Workspace(docs.sparkSession) as workspace:
            raw_counts = workspace.store(_count_terms(texts))
            term_stats = raw_counts.groupBy("lang", "term").agg(
                expr("sum(docs) AS docs"),
                expr("sum(uses) AS lang_uses"),
                expr("count(*) AS n_sources"),
            )
            vocabulary = term_stats.filter(F.col("docs") >= min_docs).drop("docs")
            counts = store(
                shuffle_join(raw_counts.drop("docs"), vocabulary, ["lang", "term"])
            )
        padded_counts = texts.selectExpr(*_GROUP_KEYS, "0L AS uses").union(
            counts.select(*_GROUP_KEYS, "uses")
        )
        group_totals = padded_counts.groupBy(*_GROUP_KEYS).agg(
            expr("sum(uses) AS total")
        )
        vocab_sizes = counts.groupBy("lang").agg(
            expr("count(DISTINCT term) AS n_terms")
        )
        lang_totals = group_totals.groupBy("lang").agg(
            expr("sum(total) AS lang_total"), expr("count(*) AS n_sources")
        )
        lang_lookup = Lookup(
            store(shuffle_join(lang_totals, vocab_sizes, ["lang"], "left").fillna(0)),
            ["lang"],
        )
        return cls(store(lang_lookup.attach(group_totals)), counts, smoothing)

    def telling_terms(self, top: int = 50) -> DataFrame:
        """Return ``(lang, source, term, excess, rank)`` for each source's most overused terms.

        ``excess`` is the term's relative frequency in the source minus that in its language. Ranks
        run from 1 to at most ``top``, with ties broken by the term's UTF-8 byte order.
        """
        bucket_keys = [*_GROUP_KEYS, "uses", "lang_uses"]
        excess_sql = f"{self._share('uses')} - {self._share('lang_uses', 'lang_total')} AS excess"
        buckets = Lookup(self.groups, _GROUP_KEYS).attach(
            self.counts.groupBy(*bucket_keys).count()
        )
        with Workspace(self.counts.sparkSession) as workspace:
            scored_buckets = workspace.store(
                buckets.selectExpr(*bucket_keys, "count", excess_sql).filter(
                    "excess > 0"
                )
            )
            tiers = scored_buckets.groupBy(*_GROUP_KEYS, "excess").agg(
                F.sum("count").alias("n")
            )
            ranked_tiers = with_running_totals(
                tiers, [desc("excess")], ["n"], _GROUP_KEYS
            )
            tier_offsets = ranked_tiers.selectExpr(
                *_GROUP_KEYS, "excess", "n_up_to - n AS ahead"
            )
            top_buckets = shuffle_join(
                scored_buckets,
                tier_offsets.filter(f"ahead < {top}"),
                [*_GROUP_KEYS, "excess"],
            )
            terms = Lookup(workspace.store(top_buckets), bucket_keys).attach(
                self.counts, ["term"]
            )
            # Spark pushes the rank limit down, so each task shuffles at most ``top`` terms per tier.
            rank_in_tier = row_number().over(
                Window.partitionBy(*_GROUP_KEYS, "excess").orderBy("term")
            )
            return store(
                terms.filter("excess IS NOT NULL")
                .withColumn("in_tier", rank_in_tier)
                .filter(f"in_tier <= {top} AND ahead + in_tier <= {top}")
                .selectExpr(
                    *_GROUP_KEYS, "term", "excess", "int(ahead + in_tier) AS rank"
                )
            )

    def distances(self) -> DataFrame:
        """Return ``(lang, source, other, distance, rank)`` for each pair of sources in a language.

        ``distance`` is the L1 distance between the two sources' relative term frequencies, or 0 if
        the vocabulary is empty. Rank 1 is the most distant source, with ties broken by the UTF-8
        byte order of ``other``.

        The sum starts from a baseline in which neither source contains any term. It is corrected
        per bucket for the terms in each source, and then per term for those in both.
        """
        group_lookup = Lookup(self.groups, _GROUP_KEYS)
        frequency_exprs = (f"{self._share('uses')} AS p", f"{self._share('0')} AS p0")
        buckets = group_lookup.attach(self.counts.groupBy(*_GROUP_KEYS, "uses").count())
        buckets = buckets.selectExpr(
            *_GROUP_KEYS, "n_sources", "uses", "count", *frequency_exprs
        )
        sources = self.groups.selectExpr(
            *_GROUP_KEYS, "n_sources", "n_terms", frequency_exprs[1]
        )
        with Workspace(self.counts.sparkSession) as workspace:
            buckets = workspace.store(buckets)
            terms = Lookup(buckets.drop("n_sources", "count"), [*_GROUP_KEYS, "uses"])
            terms = terms.attach(self.counts, ["term"]).drop("uses", "lang_uses")
            baseline_sql = "abs(a.p0 - b.p0)"
            one_sided_sql = "abs(a.p - b.p0)"
            baseline_df = _sum_pairwise_distances(
                sources, sources, ["lang"], f"a.n_terms * {baseline_sql}"
            )
            one_sided_df = _sum_pairwise_distances(
                buckets,
                sources,
                ["lang"],
                f"a.count * ({one_sided_sql} - {baseline_sql})",
                "!=",
            )
            overlap_sql = (
                f"abs(a.p - b.p) - {one_sided_sql} - abs(a.p0 - b.p) + {baseline_sql}"
            )
            overlap_df = _sum_pairwise_distances(
                terms, terms, ["lang", "term"], overlap_sql
            )
            symmetric_pairs_sql = (
                "stack(2, source, other, other, source) AS (source, other)"
            )
            rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
                desc("distance"), "other"
            )
            return store(
                baseline_df.union(one_sided_df)
                .union(overlap_df)
                .selectExpr("lang", symmetric_pairs_sql, "gap")
                .groupBy(*_GROUP_KEYS, "other")
                .agg(F.sum("gap").alias("distance"))
                .withColumn("rank", row_number().over(rank_window))
            )

    def _share(self, uses: str, total: str = "total") -> str:
        """Return SQL for a term's smoothed frequency, using decimals to avoid bigint overflow."""
        numerator = (
            f"CAST({uses} + {self.smoothing} AS decimal(20, 0)) * {FIXED_POINT_SCALE}"
        )
        return (
            f"(1 + {numerator} DIV greatest({total} + {self.smoothing} * n_terms, 1))"
        )


def _sum_pairwise_distances(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    distance_sql: str,
    comparison_op: str = "<",
) -> DataFrame:
    """Join ``left`` (as ``a``) to ``right`` (as ``b``) and sum ``distance_sql`` per source pair.

    The ``n_sources`` sources that share the join key ``on`` are hashed into tiles, so that no
    single task has to compare them all.
    """
    n_tiles = f"ceil(n_sources / {TILE_SOURCES})"
    source_tile = f"pmod(xxhash64(source), {n_tiles})"
    all_tiles = f"explode(sequence(0L, {n_tiles} - 1))"
    row_struct = f"struct(* EXCEPT ({', '.join(on)}, n_sources))"
    a = left.selectExpr(
        *on, f"{row_struct} AS a", f"{source_tile} AS a_tile", f"{all_tiles} AS b_tile"
    )
    b = right.selectExpr(
        *on, f"{row_struct} AS b", f"{all_tiles} AS a_tile", f"{source_tile} AS b_tile"
    )
    return (
        shuffle_join(a, b, [*on, "a_tile", "b_tile"])
        .filter(f"a.source {comparison_op} b.source")
        .groupBy(
            "lang", F.col("a.source").alias("source"), F.col("b.source").alias("other")
        )
        .agg(expr(f"sum({distance_sql}) AS gap"))
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute the term frequency (``uses``) and document frequency (``docs``) per group and term."""
    chunk_bytes = SLAB_BYTES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _count_batch_terms(batch[chunk])
                for chunk in chunk_texts(batch["text"], chunk_bytes)
            )

    binary_df = texts.selectExpr(
        *(f"binary({name}) AS {name}" for name in texts.columns)
    )
    key_cols = (
        F.col(name).cast("string").alias(name) for name in (*_GROUP_KEYS, "term")
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("uses", "docs"))
    return (
        binary_df.mapInArrow(count_partition, _TERM_COUNTS_SCHEMA)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def _count_batch_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the terms in a few megabytes of text with one sort of ``(term, document)`` pairs."""
    rows = rows.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    lang_ids, source_ids = (
        rows[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
    )
    group_offsets = run_offsets(lang_ids.astype(np.int64) * len(rows) + source_ids)
    group_ids = np.repeat(group_offsets[:-1], np.diff(group_offsets))
    words = TokenizedTexts(rows["text"], ALPHABETIC.lower())
    encoded = to_binary_array(*words.joined()).dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) << 32
    pairs |= np.repeat(np.arange(len(rows)), words.counts)
    pairs.sort()
    term_doc_offsets = run_offsets(pairs)
    term_ids = pairs[term_doc_offsets[:-1]] >> 32
    doc_ids = pairs[term_doc_offsets[:-1]] & (2**32 - 1)
    term_group_offsets = run_offsets(term_ids << 32 | group_ids[doc_ids])
    run_starts = term_group_offsets[:-1]
    return pa.record_batch(
        {
            **{name: rows[name].take(doc_ids[run_starts]) for name in _GROUP_KEYS},
            "term": pc.binary_slice(encoded.dictionary, 0, -1).take(
                term_ids[run_starts]
            ),
            "uses": np.diff(term_doc_offsets[term_group_offsets]),
            "docs": np.diff(term_group_offsets),
        }
    )
