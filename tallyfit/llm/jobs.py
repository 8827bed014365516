"""Jobs that run the operators with production settings on the text tables in a data directory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_sum,
)

from tallyfit.functions.columns import element_at_sql, literal
from tallyfit.llm.decontamination import find_contamination
from tallyfit.llm.divergence import SourceAudit
from tallyfit.llm.domains import DomainClassifier
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lines import remove_repeated_lines
from tallyfit.llm.mixing import Mixture, mix_to_targets
from tallyfit.llm.personal_data import PII_TYPES, find_personal_data
from tallyfit.llm.search import SearchIndex
from tallyfit.llm.simhash import near_duplicate_groups
from tallyfit.llm.substrings import remove_repeated_passages
from tallyfit.llm.suffix_dedup import remove_repeated_strings
from tallyfit.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyfit.llm.url_filter import (
    UrlRule,
    extract_host_links,
    classify_urls,
    infer_duplicate_title_links,
    derive_seed_hosts,
)
from tallyfit.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tallyfit.llm.whitening import Whitening, finite_vector_sql
from tallyfit.sources.outputs import publish
from tallyfit.storage import store

ARCHIVE_LAYOUT = ArchiveLayout(
    segment_bytes=2**14, chunk_bytes=2**12, min_revisit_bytes=0
)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hosts whose names contain one of these words are seeds for distrust propagation.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Target share of tokens for each class in the labels table.
DOMAIN_WEIGHTS = {"prose": 0.92, "noise": 0.05, "toxic": 0.03}
QUERY_SAMPLE_INTERVAL = 100
# Embeddings are quantized (rounded down) to this many steps per unit so near duplicates count once.
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by at most two bits."""
    groups = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    with publish(spark, output_dir) as run:
        write_archives(
            PAGES.read(spark, data_dir), f"{run.path}/archives", ARCHIVE_LAYOUT
        )
    records = store(read_archives(spark, f"{run.path}/archives", max_payload_bytes=0))
    return resolve_revisits(records, ["payload_bytes", "payload_digest"]).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(response_page_id) AS refers_to",
        "n_segments",
        "status",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word passages that occur more than once, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir), window_words=35
    )
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and return the remaining text."""
    deduplicated = remove_repeated_lines(
        DOCUMENTS.read(spark, data_dir), window_lines=3
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII. Per-type counts and the digest exclude obfuscated spans; ``spans`` lists all."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span["kind"] == kind)).cast("bigint")

    detections = find_personal_data(DOCUMENTS.read(spark, data_dir))
    return detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size("plain")).cast("bigint").alias("n_disguised"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram shared with a benchmark item."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, reprint_weight: float = 0.5
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's link graph reputation.

    In addition to anchor links, a title shared by two hosts counts as a link with weight
    ``reprint_weight``, which may be 0.
    """
    pages = PAGES.read(spark, data_dir)
    links = extract_host_links(pages).unionByName(
        infer_duplicate_title_links(pages, reprint_weight), True
    )
    seeds = derive_seed_hosts(pages, URL_RULES, BLOCKED_HOST_WORDS)
    classified = classify_urls(pages.select("page_id", "url"), URL_RULES, links, seeds)
    reason_cols = ("decided_by", "trust", "distrust")
    return classified.select("page_id", "host", "path", "rule", "verdict", *reason_cols)


def build_mixture_from_labels(
    docs: DataFrame, labels: DataFrame, max_rate: float = math.inf
) -> Mixture:
    """Mix documents to match ``DOMAIN_WEIGHTS``, using a classifier trained on the labels table."""
    domain = expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'noise'"
        " WHEN toxic = 0 AND quality = 1 THEN 'prose' END"
    )
    classifier = DomainClassifier.fit(
        docs, labels.withColumn("domain", domain), [*DOMAIN_WEIGHTS]
    )
    return mix_to_targets(docs, classifier, DOMAIN_WEIGHTS, max_rate=max_rate)


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    max_rate: float = math.inf,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each document's sampling rate and copy count to meet the target domain weights.

    Also writes a report of the target and expected token counts per domain.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    mixture = build_mixture_from_labels(docs, labels, max_rate)
    with publish(spark, output_dir) as run:
        run.write_json("tokens", mixture.report())
    posteriors = (col("posteriors")[name].alias(f"p_{name}") for name in DOMAIN_WEIGHTS)
    return mixture.rows.select(
        "doc_id", "source", "n_tokens", "domain", *posteriors, "rate", "copies"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of all."""
    docs = DOCUMENTS.read(spark, data_dir)
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 4 <=> 2"))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 100th document id, querying with its full text."""
    docs = DOCUMENTS.read(spark, data_dir)
    return SearchIndex.build(docs).search(
        docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0), k=10
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit four-component PCA whitening on the distinct embeddings, save it and apply it to all.

    ``deviation`` is a row's squared distance from the mean, multiplied by ``n`` squared to make it
    an integer. It is exact, or null on bigint overflow.
    """
    quantize_sql = f"transform({finite_vector_sql('embedding')}, c -> floor({GRID_STEPS} * c)) AS x"
    quantized = store(
        EMBEDDINGS.read(spark, data_dir).selectExpr("vec_id", quantize_sql)
    )
    distinct_vectors = store(quantized.select("x").dropna().distinct())
    whitening = Whitening.fit(distinct_vectors, "x", WHITENED_COMPONENTS)
    with publish(spark, model_dir) as run:
        run.write_json("whitening", whitening.to_dict())
    coordinates = distinct_vectors.filter(size("x") == len(whitening.mean)).select(
        posexplode("x")
    )
    totals = coordinates.groupBy("pos").agg(try_sum("col")).collect()
    sums_sql = ", ".join(literal(total) for _, total in sorted(totals))
    centered_sql = f"zip_with(x, array({sums_sql}), (a, s) -> try_subtract(try_multiply({whitening.n}L, a), s))"
    deviation_sql = f"aggregate({centered_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    return (
        whitening.apply(quantized, "x")
        .selectExpr("vec_id", f"{deviation_sql} AS deviation", "whitened")
        .selectExpr(
            "vec_id", "deviation", "posexplode_outer(whitened) AS (place, whitened)"
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{whitening.n}L AS n",
            "deviation",
            "whitened",
            f"double({element_at_sql(whitening.explained, 'place')}) AS explained",
            f"{literal(whitening.identity_error(distinct_vectors, 'x'))} AS identity_error",
        )
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and hash the remaining bytes."""
    deduplicated = remove_repeated_strings(
        DOCUMENTS.read(spark, data_dir), window_bytes=200
    )
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank the other sources by distance and list 50 distinctive terms."""
    audit = SourceAudit.of(DOCUMENTS.read(spark, data_dir), min_docs=30, smoothing=5)
    reports = {"pair": audit.distances(), "term": audit.telling_terms(top=50)}
    pairs, terms = (
        report.toDF("lang", "source", "item", "value", "rank").withColumn(
            "part", lit(part)
        )
        for part, report in reports.items()
    )
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


JOBS = (
    archive_round_trip,
    benchmark_overlap,
    languages,
    mixing_rates,
    near_duplicates,
    personal_data,
    repeated_lines,
    repeated_passages,
    repeated_strings,
    similar_documents,
    source_divergence,
    url_verdicts,
    whitened_embeddings,
)
