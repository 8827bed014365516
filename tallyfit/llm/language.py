"""Language identification with unigram word piece models, marginalized over all segmentations.

Each language has its own probability distribution over the pieces of one fixed, public vocabulary.
The forward algorithm sums the probabilities of all segmentations of a word, and the likelihood of a
text is the product over its words. Training uses expectation-maximization on the same lattices.

Texts are lowercased and split on non-letter ASCII characters. Words may be arbitrarily long, as in
scripts without spaces, and all their segmentations are still included.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    element_at,
    explode,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallyfit.functions.columns import column
from tallyfit.functions.draws import uniform
from tallyfit.llm.lattice import Lattice, Vocabulary
from tallyfit.llm.long_runs import LongLattice, split_at_piece_boundaries
from tallyfit.llm.rows import DEFAULT_FIELDS, DocumentFields, annotate
from tallyfit.llm.words import (
    ALPHABETIC,
    TokenizedTexts,
    to_binary_array,
    map_text_chunks,
    chunk_texts,
)
from tallyfit.session import collect_bounded
from tallyfit.storage import Workspace

UNDETERMINED = "und"

# Probability mass that each model spreads uniformly over the pieces. With up to 400,000 pieces,
# this prevents underflow for words of up to ``_MAX_SHORT_WORD_BYTES``. Longer words are rescaled
# during the forward pass.
_SMOOTHING = 0.01
_MAX_SHORT_WORD_BYTES = 40
_MAX_BATCH_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Piece ``probabilities``, with one row per vocabulary node and one column per language."""

    languages: list[str]
    priors: np.ndarray
    vocabulary: Vocabulary
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        vocabulary_path: str | None = None,
        texts_per_language: int = 2_000,
        passes: int = 3,
        max_languages: int = 256,
        fields: DocumentFields = DEFAULT_FIELDS,
        label_name: str = "lang",
    ) -> LanguageModel:
        """Train on about ``texts_per_language`` distinct texts per label, sampled by hash.

        The vocabulary is a ``.tiktoken`` rank file and defaults to the multilingual one in
        ``TOKENIZER_DIR``. Rows with a null label or text are ignored, and ids are not read. Fails
        if there are more than ``max_languages`` labels, because the model is broadcast.
        """
        if not (vocabulary_path or "TOKENIZER_DIR" in os.environ):
            raise ValueError(
                "give a vocabulary_path, or name its folder in TOKENIZER_DIR"
            )
        path = (
            vocabulary_path
            or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
        )
        vocabulary = Vocabulary.read(path)
        examples = labelled.select(column(label_name).cast("string"), fields.text)
        examples = examples.toDF("label", "text").dropna()
        distinct_counts = examples.groupBy("label").agg(
            count_distinct(xxhash64("text"))
        )
        class_sizes = dict(
            sorted(collect_bounded(distinct_counts, max_languages, "languages"))
        )
        probabilities = _smooth_probabilities(
            np.zeros((len(vocabulary.is_piece), len(class_sizes))), vocabulary
        )
        if class_sizes:
            with Workspace(labelled.sparkSession) as workspace:
                word_counts = workspace.store(
                    _count_words(examples, class_sizes, texts_per_language, vocabulary)
                )
                for _ in range(passes):
                    piece_counts = _expected_piece_counts(
                        word_counts, vocabulary, probabilities
                    )
                    probabilities = _smooth_probabilities(piece_counts, vocabulary)
        priors = np.array(list(class_sizes.values()), float)
        return cls(
            list(class_sizes), priors / (priors.sum() or 1), vocabulary, probabilities
        )

    def identify(
        self, docs: DataFrame, fields: DocumentFields = DEFAULT_FIELDS
    ) -> DataFrame:
        """Add the most likely language of the full text (``lang_pred``) and its posterior ``score``.

        Only the text column is read, and all rows are preserved. Ties are broken by language name.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Duplicate rows get the same prediction. Runtime is linear in the text
        length, and memory use is about twenty times that length.
        """
        return annotate(
            docs,
            self._prediction(docs, fields),
            lambda prediction: {
                "lang_pred": prediction["language"],
                "score": prediction["score"],
            },
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        fields: DocumentFields = DEFAULT_FIELDS,
        label_name: str = "lang",
        max_bits_per_byte: float = math.inf,
    ) -> DataFrame:
        """Keep the rows that are not ``und`` and score at least ``min_score``, and relabel them.

        The score is only relative to the other languages, so gibberish can still score highly.
        Rows are therefore also dropped if the cross-entropy of their words exceeds
        ``max_bits_per_byte`` even under the best-fitting language.
        """

        def is_accepted(prediction: Column) -> Column:
            is_confident = (prediction["score"] >= min_score) & (
                prediction["bits"] <= max_bits_per_byte
            )
            return (prediction["language"] != UNDETERMINED) & is_confident

        # A plain filter would be pushed below the projection, scoring every text twice.
        accepted = explode(F.filter(array(self._prediction(docs, fields)), is_accepted))
        return annotate(
            docs, accepted, lambda prediction: {label_name: prediction["language"]}
        )

    def _prediction(self, docs: DataFrame, fields: DocumentFields) -> Column:
        if not self.languages:
            return expr(
                f"struct('{UNDETERMINED}' AS language, 0D AS score, 0D AS bits)"
            )
        labels = pa.array(self.languages)
        log_priors = np.log(self.priors)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (*self.vocabulary, self.probabilities)
        )

        def predict(texts: pa.Array) -> pa.Array:
            *trie, probabilities = broadcast_model.value
            words, text_indices = _split_words(texts, Vocabulary(*trie))
            log_probs = _sum_word_scores(
                words, text_indices, len(texts), Vocabulary(*trie), probabilities
            )
            n_bytes = np.bincount(
                text_indices, pc.binary_length(words).to_numpy(), len(texts)
            )
            logits = log_probs + log_priors
            bits_per_byte = -log_probs.max(1) / np.log(2) / np.maximum(n_bytes, 1)
            score = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
            has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            language = pc.if_else(
                has_letters, labels.take(logits.argmax(1)), UNDETERMINED
            )
            columns = [
                language,
                pc.if_else(has_letters, score, 0.0),
                pa.array(bits_per_byte),
            ]
            return pa.StructArray.from_arrays(columns, ["language", "score", "bits"])

        chunk_bytes = _MAX_BATCH_CELLS // max(len(self.languages), 4)
        text = make_valid_utf8(fields.text)
        return map_text_chunks(
            predict, text, "language string, score double, bits double", chunk_bytes
        )


def log_likelihoods(
    texts: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log probability of each text per language, scoring each distinct word once."""
    return _sum_word_scores(
        *_split_words(texts, vocabulary), len(texts), vocabulary, probabilities
    )


def _sum_word_scores(
    words: pa.Array,
    text_indices: np.ndarray,
    n_texts: int,
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
) -> np.ndarray:
    encoded = words.dictionary_encode()
    n_languages = probabilities.shape[1]
    scores = np.empty((n_languages, len(encoded.dictionary)))
    for positions, lattice in _build_lattices(
        encoded.dictionary, vocabulary, n_languages
    ):
        scores[:, positions] = lattice.log_likelihoods(probabilities).T
    codes = encoded.indices.to_numpy().astype(np.intp)
    return np.stack(
        [
            np.bincount(text_indices, word_scores[codes], n_texts)
            for word_scores in scores
        ],
        axis=1,
    )


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return space-prefixed words and their text indices; long words become independent parts."""
    tokenized = TokenizedTexts(pc.utf8_lower(texts), ALPHABETIC)
    joined, offsets = tokenized.joined()
    words = to_binary_array(b" " + joined, offsets)
    text_indices = np.repeat(np.arange(len(texts)), tokenized.counts)
    if not (is_long := np.diff(offsets) > _MAX_SHORT_WORD_BYTES).any():
        return words, text_indices
    parts, word_indices = split_at_piece_boundaries(words.filter(is_long), vocabulary)
    text_indices = np.append(
        text_indices[~is_long], text_indices[is_long][word_indices]
    )
    return pa.concat_arrays([words.filter(~is_long), parts]), text_indices


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary, n_models: int
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Yield lattices that cover all words, each with the input positions of its words."""
    is_long = pc.binary_length(words).to_numpy() > _MAX_SHORT_WORD_BYTES
    for lattice_cls, indices in (
        (Lattice, np.flatnonzero(~is_long)),
        (LongLattice, np.flatnonzero(is_long)),
    ):
        for positions, lattice in lattice_cls.in_chunks(
            words.take(indices), vocabulary, n_models
        ):
            yield indices[positions], lattice


def _count_words(
    examples: DataFrame,
    class_sizes: dict[str, int],
    texts_per_language: int,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return ``(language, word, count)`` rows for a sample of the labelled texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        ):
            words, text_indices = _split_words(chunk["text"], vocabulary)
            pairs = pa.table(
                {"language": chunk["language"].take(text_indices), "word": words}
            )
            chunk_counts = pairs.group_by(pairs.column_names, False).aggregate(
                [([], "count_all")]
            )
            yield from chunk_counts.to_batches()

    label_position = array_position(lit(list(class_sizes)), col("label")).cast("int")
    sample_rate = texts_per_language / element_at(
        lit(list(class_sizes.values())), label_position
    )
    sample = examples.filter(uniform("text", seed="language") < sample_rate).select(
        (label_position - 1).alias("language"), make_valid_utf8("text").alias("text")
    )
    partial_counts = sample.distinct().mapInArrow(
        count_partition, "language int, word binary, count_all bigint"
    )
    return partial_counts.groupBy("language", "word").agg(
        F.sum("count_all").alias("count")
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected piece counts per language under the current model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (*vocabulary, probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *trie, current_probs = broadcast_model.value
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                frequency = language_rows["count"].to_numpy()
                piece_counts = 0
                for positions, lattice in _build_lattices(
                    language_rows["word"], Vocabulary(*trie), 2
                ):
                    piece_counts += lattice.expected_pieces(
                        current_probs[:, language], frequency[positions]
                    )
                pieces = np.flatnonzero(piece_counts)
                flat_indices = pieces * current_probs.shape[1] + language
                yield pa.record_batch(
                    {"cell": flat_indices, "used": piece_counts[pieces]}
                )

    totals = (
        word_counts.mapInArrow(run_e_step, "cell bigint, used double")
        .groupBy("cell")
        .sum("used")
    )
    flat_indices, piece_counts = (
        values.to_numpy() for values in totals.toArrow().columns
    )
    broadcast_model.destroy()
    return np.bincount(flat_indices, piece_counts, probabilities.size).reshape(
        probabilities.shape
    )


def _smooth_probabilities(
    piece_counts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    uniform_probs = vocabulary.is_piece[:, None] / vocabulary.is_piece.sum()
    frequencies = (piece_counts + uniform_probs) / (piece_counts.sum(0) + 1)
    return (1 - _SMOOTHING) * frequencies + _SMOOTHING * uniform_probs
