"""Exact BM25 search over a sharded inverted index.

Each task indexes the texts it reads, so postings are never shuffled. Document frequencies and the
mean document length are aggregated over all shards, so scores do not depend on the sharding.

Queries are deduplicated by text, so a group of duplicates is never scored pairwise. The distinct
queries are broadcast in blocks of bounded size. :mod:`tallyfit.llm.wand` searches the shards in
waves of increasing size. After each wave, Spark merges the top hits, and each query's k-th score
becomes its initial pruning threshold for the next wave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    inline,
    make_valid_utf8,
    md5,
    row_number,
    size,
    struct,
    xxhash64,
)

from tallyfit.llm.rows import DEFAULT_FIELDS, DocumentFields, split_for_broadcast
from tallyfit.llm.wand import PostingLists
from tallyfit.llm.words import (
    ALPHANUMERIC,
    SLAB_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    map_text_chunks,
    run_offsets,
    chunk_texts,
)
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.storage import Workspace, store

SHARD_WORDS = 2_500_000
BLOCK_TERMS = 2_000_000

# Score quantisation step: each term's contribution is rounded up to a multiple of this.
SCORE_UNIT = 2.0**-28

_WAVE_GROWTH = 4
_SHARD_PARQUET_OPTIONS = {
    "parquet.block.size": 2**16,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as one row per shard, with corpus-wide statistics.

    Terms are lower-cased runs of letters, digits and non-ASCII characters, stored as 64-bit hashes.
    """

    shards: DataFrame
    frequencies: DataFrame
    n_shards: int
    n_docs: int
    n_words: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        shard_words: int = SHARD_WORDS,
        fields: DocumentFields = DEFAULT_FIELDS,
    ) -> SearchIndex:
        """Index all rows into shards of about ``shard_words`` words.

        A null or empty text counts as a zero-length document and never matches. Duplicate rows are
        separate documents. Each text is indexed in full by a single task, regardless of its length.
        """
        input_df = docs.select(
            fields.id.alias("id"), make_valid_utf8(fields.text).alias("text")
        )
        schema = (
            f"draw double, ids array<{input_df.dtypes[0][1]}>, lengths array<bigint>, "
            "terms array<bigint>, counts array<bigint>, docs binary, repeats binary"
        )
        indexed_df = input_df.mapInArrow(partial(_build_shards, shard_words), schema)
        shards = store(indexed_df, **_SHARD_PARQUET_OPTIONS)
        shard_frequencies = shards.select(inline(arrays_zip("terms", "counts"))).toDF(
            "term", "n_docs"
        )
        frequencies = store(
            shard_frequencies.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
        )
        totals = shards.selectExpr(
            "count(*)",
            "sum(size(lengths))",
            "sum(aggregate(lengths, 0L, (a, b) -> a + b))",
        )
        return cls(shards, frequencies, *(total or 0 for total in totals.first()))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = BLOCK_TERMS,
        fields: DocumentFields = DEFAULT_FIELDS,
    ) -> DataFrame:
        """Return ``(query_id, rank, doc_id, score)`` for the top ``k`` documents of each query.

        Each distinct query term contributes ``ln(1 + (N - n + 0.5) / (n + 0.5))`` times
        ``f (k1 + 1) / (f + k1 (1 - b + b length / mean length))``. Ties are broken by ascending id,
        nulls last. Only documents that share a term with the query match, so a null or empty query
        has no hits. Queries are deduplicated on id and text.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms = map_text_chunks(
            _distinct_terms, make_valid_utf8(fields.text), "array<bigint>"
        )
        query_hash = md5(fields.text).alias("question")
        parsed_df = queries.select(
            fields.id.alias("query_id"), query_hash, terms.alias("terms")
        )
        with Workspace(queries.sparkSession) as workspace:
            query_rows = workspace.store(parsed_df.distinct())
            unique_queries = workspace.store(query_rows.drop("query_id").distinct())
            query_size = size("terms") + k
            block_id, n_blocks = split_for_broadcast(
                unique_queries, xxhash64("question"), query_size, block_terms
            )
            unique_queries = unique_queries.withColumn("block", block_id)
            query_terms = unique_queries.select(
                "block", explode("terms").alias("term")
            ).distinct()
            doc_freqs = workspace.store(
                shuffle_join(query_terms, self.frequencies, ["term"])
            )
            scorer = _ShardScorer(k, k1, b, self)
            block_results = [
                self._answer(
                    unique_queries.where(in_block),
                    doc_freqs.where(in_block),
                    scorer,
                    workspace,
                )
                for in_block in (col("block") == i for i in range(n_blocks))
            ]
            hits_lookup = Lookup(reduce(DataFrame.union, block_results), ["question"])
            results_df = hits_lookup.attach(query_rows.drop("terms"))
            return store(results_df.select("query_id", inline("hits")))

    def _answer(
        self,
        queries_df: DataFrame,
        known: DataFrame,
        scorer: _ShardScorer,
        workspace: Workspace,
    ) -> DataFrame:
        """Search all shards for one query block and return up to ``k`` ``hits`` per query.

        ``known`` holds the document frequencies of the query terms that occur in the index.
        """
        sc = queries_df.sparkSession.sparkContext
        queries = queries_df.select("question", "terms").toArrow()
        block = sc.broadcast(_query_block(queries, known.toArrow(), self.n_docs))
        doc_id_type = self.shards.schema["ids"].dataType.elementType.simpleString()
        schema = f"query bigint, question string, doc_id {doc_id_type}, score double"
        rank_window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )

        top_hits = None
        thresholds = np.zeros(len(queries))
        wave_start = 0.0
        wave_end = sc.defaultParallelism / max(self.n_shards, 1)
        while wave_start < 1:
            wave_shards = self.shards.where(
                (col("draw") >= wave_start) & (col("draw") < wave_end)
            )
            thresholds_bc = sc.broadcast(thresholds)
            hits = wave_shards.mapInArrow(
                partial(scorer.hits, block, thresholds_bc, wave_start), schema
            )
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            ranked_hits = hits.withColumn("rank", row_number().over(rank_window))
            top_hits = workspace.store(ranked_hits.where(col("rank") <= scorer.k))
            thresholds_bc.destroy()
            kth_hits = (
                top_hits.where(col("rank") == scorer.k)
                .select("query", "score")
                .toArrow()
            )
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
            wave_start = wave_end
            wave_end = wave_end * _WAVE_GROWTH
        block.destroy()
        hit = struct("rank", "doc_id", (col("score") * SCORE_UNIT).alias("score"))
        return workspace.store(
            top_hits.groupBy("question").agg(collect_list(hit).alias("hits"))
        )


class _ShardScorer:
    """Holds the search parameters and scores shards on the executors."""

    def __init__(self, k: int, k1: float, b: float, index: SearchIndex):
        self.k = k
        self._k1 = k1
        self._b = b
        self._n_docs = index.n_docs
        self._mean_length = max(index.n_words, 1) / max(index.n_docs, 1)

    def hits(
        self,
        block: Broadcast,
        thresholds: Broadcast,
        searched_fraction: float,
        shards: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's top hits that meet the per-query score ``thresholds``.

        ``searched_fraction`` is the fraction of shards that the thresholds were computed from.
        """
        query_hashes, offsets, query_terms, vocabulary, idf = block.value
        for shard in (row for batch in shards for row in batch.to_struct_array()):
            list_ids = pd.Index(shard["terms"].values.to_numpy()).get_indexer(
                vocabulary
            )
            postings = self._postings(
                shard, list_ids[list_ids >= 0], idf[list_ids >= 0]
            )
            query_list_ids = list_ids[query_terms]
            cumulative_bounds = lengths_to_offsets(
                np.append(postings.bounds, 0)[query_list_ids]
            )
            candidates = np.flatnonzero(
                np.diff(cumulative_bounds[offsets]) >= np.maximum(thresholds.value, 1)
            )
            candidate_lists = (
                query_list_ids[offsets[i] : offsets[i + 1]] for i in candidates
            )
            top_hits = [
                postings.top(
                    lists[lists >= 0],
                    self.k,
                    threshold,
                    int(searched_fraction * self._n_docs),
                )
                for lists, threshold in zip(
                    candidate_lists, thresholds.value[candidates]
                )
            ]
            query_indices = np.repeat(
                candidates, np.array([len(docs) for docs, _ in top_hits], int)
            )
            if len(query_indices):
                docs, scores = map(np.concatenate, zip(*top_hits))
                columns = [
                    query_indices,
                    query_hashes.take(query_indices),
                    shard["ids"].values.take(docs),
                    scores,
                ]
                yield pa.record_batch(columns, ["query", "question", "doc_id", "score"])

    def _postings(
        self, shard: pa.StructScalar, list_ids: np.ndarray, idf: np.ndarray
    ) -> PostingLists:
        """Build a shard's posting lists with BM25 impacts; ``idf`` is aligned with ``list_ids``."""
        counts, lengths = (
            shard[name].values.to_numpy() for name in ("counts", "lengths")
        )
        docs, term_freqs = (
            _unpack_ints(shard[name], counts.sum()) for name in ("docs", "repeats")
        )
        weights = np.zeros(len(counts))
        weights[list_ids] = idf * (self._k1 + 1) / SCORE_UNIT
        length_norm = self._k1 * (1 - self._b + self._b * lengths / self._mean_length)
        impacts = np.ceil(
            np.repeat(weights, counts) * (term_freqs / (term_freqs + length_norm[docs]))
        )
        return PostingLists(
            counts, docs, impacts, pc.rank(shard["ids"].values).to_numpy()
        )


def _query_block(queries: pa.Table, known: pa.Table, n_docs: int) -> tuple:
    """Encode queries as ``(query hashes, term offsets, term ids, vocabulary, idf)``."""
    terms = queries["terms"].combine_chunks()
    term_ids, vocabulary = pd.factorize(terms.flatten().to_numpy())
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[pd.Index(vocabulary).get_indexer(known["term"].to_numpy())] = known[
        "n_docs"
    ].to_numpy()
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    query_hashes = queries["question"].combine_chunks()
    return query_hashes, offsets, term_ids.astype(np.int32), vocabulary, idf


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of all texts as a flat array, and the term count of each text."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC)
    return words.hashes().view(np.int64), words.counts


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms, counts = _hash_terms(texts)
    pairs = pd.DataFrame(
        {"text": np.repeat(np.arange(len(texts)), counts), "term": terms}
    )
    text_indices, terms = pairs.drop_duplicates().to_numpy().T
    return to_list_array(pa.array(terms), text_indices, len(texts))


def _build_shards(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"], min(SLAB_BYTES, shard_words)):
            terms, lengths = _hash_terms(batch["text"][chunk])
            buffer.append((pa.concat_arrays([batch["id"][chunk]]), terms, lengths))
            buffer_size += len(terms) + len(lengths)
            if buffer_size >= shard_words:
                yield _build_inverted_index(*zip(*buffer))
                buffer, buffer_size = [], 0
    if buffer:
        yield _build_inverted_index(*zip(*buffer))


def _build_inverted_index(
    id_chunks: tuple[pa.Array, ...],
    term_chunks: tuple[np.ndarray, ...],
    length_chunks: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    """Build the row for one shard, numbering documents by length to keep block-max bounds tight."""
    lengths = np.concatenate(length_chunks)
    length_order = np.argsort(-lengths, kind="stable")
    keys, terms = pd.factorize(np.concatenate(term_chunks), size_hint=2**16)
    keys *= len(lengths)
    keys += np.repeat(np.argsort(length_order), lengths)
    keys.sort()
    offsets = run_offsets(keys)
    term_ids, docs = np.divmod(keys[offsets[:-1]], len(lengths))
    ids = pa.concat_arrays(id_chunks).take(length_order)
    doc_freqs = np.bincount(term_ids)
    arrays = {
        "ids": ids,
        "lengths": lengths[length_order],
        "terms": terms,
        "counts": doc_freqs,
    }
    return pa.record_batch(
        {
            "draw": [xxhash.xxh32_intdigest(repr(ids[0].as_py()).encode()) / 2**32],
            **{
                name: pa.ListArray.from_arrays([0, len(x)], x)
                for name, x in arrays.items()
            },
            "docs": [_pack_ints(docs)],
            "repeats": [_pack_ints(np.diff(offsets))],
        }
    )


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialise non-negative integers using the narrowest little-endian type that fits them."""
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).tobytes()


def _unpack_ints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data, f"<u{len(data) // count if count else 1}").astype(
        np.intp
    )
