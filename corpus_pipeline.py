"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return only the ``documents``
columns. Every stage accepts an empty table. Texts are never truncated: processing time is linear
in text length, and a task needs about twenty times the size of the text in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tallyfit.llm.decontamination import drop_contaminated
from tallyfit.llm.jobs import build_mixture_from_labels
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lines import remove_repeated_lines
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyfit.storage import Workspace, store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be identified, and set ``lang`` to that language.

    The model is trained on labelled rows and applied to all rows; if none is labelled, the result
    is empty. Null texts, texts without letters and ties between two languages are dropped. So is
    gibberish, meaning text that no language encodes in fewer bits than its raw bytes. Duplicate
    rows are kept or dropped together.
    """
    identified_df = LanguageModel.fit(docs).keep_identified(docs, max_bits_per_byte=8)
    return identified_df.select(*DOCUMENTS.columns)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts with nothing to remove, including null and
    empty ones, pass through unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeated_lines(docs, window_lines=3)
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars")).cast("bigint")
    retained_rows = when(
        ~is_modified | col("text").rlike(r"\S"), array(struct(*DOCUMENTS.columns))
    )
    # A plain filter would be pushed below the projection, repeating the line removal for each text.
    return deduped_df.withColumn("n_chars", n_chars).select(inline(retained_rows))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate group.

    Exact duplicates belong to the same group, as do all null and blank texts.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENTS.columns), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = BENCHMARK.read(spark, sf_dir)
    return drop_contaminated(
        docs.select(*DOCUMENTS.columns), benchmark, window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights.

    Adds ``domain``, ``rate`` and ``copy``. Null and blank texts are never sampled, and duplicate
    rows are sampled identically. Sampling rates are not capped. Target and expected token counts
    are logged per domain, as a warning if the target is infeasible.
    """
    mixture = build_mixture_from_labels(
        docs.select(*DOCUMENTS.columns), LABELS.read(spark, sf_dir)
    )
    return mixture.sample().select(*DOCUMENTS.columns, "domain", "rate", "copy")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = source_df = DOCUMENTS.read(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            previous_df, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                workspace.release(previous_df)
        return store(final_stage(spark, docs, sf_dir))
