"""Test the lattice against exhaustive segmentation, and language ID accuracy on held-out data."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.language import LanguageModel, log_likelihoods
from tallyfit.llm.lattice import Lattice, Vocabulary
from tallyfit.llm.long_runs import LongLattice
from tests.llm.cases import EDGE_CASE_ROWS, collect_sorted, sort_rows, table

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"abb", b" abab"]
VOCABULARY = Vocabulary.of(PIECES)
PROBABILITIES = np.random.default_rng(0).random((len(VOCABULARY.is_piece), 2)) / 4
WORDS = [
    "".join(letters) for size in (6, 3, 1) for letters in product("ab", repeat=size)
]
LABELLED_TEXTS = [
    ("the cat and the dog went through the woods with their owner", "en"),
    ("die Katze und der Hund gingen mit ihrem Besitzer durch die Wälder", "de"),
    ("猫と犬は飼い主と一緒に森の中を歩いて行きました", "ja"),
    ("the same words under two labels", "x1"),
    ("the same words under two labels", "x2"),
    ("ein Text ohne Sprache", None),
    (None, "fr"),
]


def find_trie_node(piece: bytes, vocabulary: Vocabulary = VOCABULARY) -> int:
    node = 0
    for byte in piece:
        node = vocabulary.edges.get_loc(node * 256 + byte) + 1
    return node


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [piece for piece in PIECES if word.startswith(piece)]
    return [
        [find_trie_node(prefix), *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    def likelihood(word: str) -> np.ndarray:
        return sum(
            PROBABILITIES[path].prod(0)
            for path in enumerate_segmentations(f" {word}".encode())
        )

    actual = log_likelihoods(
        pa.array([*WORDS, "Abb, ABA; abb 7", None]), VOCABULARY, PROBABILITIES
    )
    expected = [
        *map(likelihood, WORDS),
        likelihood("abb") ** 2 * likelihood("aba"),
        [1, 1],
    ]
    np.testing.assert_allclose(actual, np.log(expected))


@pytest.mark.parametrize("kind", [Lattice, LongLattice])
def test_expected_piece_counts_match_exhaustive_segmentation(kind):
    piece_probs = PROBABILITIES[:, 0]
    counts = np.arange(len(WORDS))
    words = [f" {word}".encode() for word in WORDS]
    expected = np.zeros(len(piece_probs))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(word)
        for path in paths:
            np.add.at(
                expected,
                path,
                count
                * piece_probs[path].prod()
                / sum(piece_probs[p].prod() for p in paths),
            )
    actual = kind(pa.array(words), VOCABULARY).expected_pieces(piece_probs, counts)
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("size", [39, 40, 41, 120, 5_000])
def test_long_runs_match_reference_forward_algorithm(size):
    pieces = [
        *PIECES,
        *(piece.encode() for piece in ("猫", "と犬", "犬は森", "は")),
        "の".encode()[:2],
    ]
    vocabulary = Vocabulary.of(pieces)
    rng = np.random.default_rng(size)
    probabilities = rng.random((len(vocabulary.is_piece), 2)) * [1e-7, 0.3]
    runs = ["ab" * size, "".join(rng.choice([*"ab"], size)), "猫と犬は森の" * size]
    runs = [run[:size] for run in runs]

    def log_likelihood(run: str) -> np.ndarray:
        data, forward = f" {run}".encode(), [np.zeros(2)]
        for end in range(1, len(data) + 1):
            suffixes = {data[end - 1 : end], *filter(data[:end].endswith, pieces)}
            log_probs = (
                forward[-len(p)] + np.log(probabilities[find_trie_node(p, vocabulary)])
                for p in suffixes
            )
            forward.append(np.logaddexp.reduce([*log_probs]))
        return forward[-1]

    expected = [*map(log_likelihood, runs)]
    actual = log_likelihoods(
        pa.array([*runs, " ".join(runs)]), vocabulary, probabilities
    )
    np.testing.assert_allclose(actual, [*expected, sum(expected)], 1e-11)


def test_handles_edge_case_texts_and_ties(spark):
    model = LanguageModel.fit(
        table(spark, LABELLED_TEXTS, "text string, lang string"), passes=2
    )
    expected_langs = {
        "THE DOG AND THE CAT": "en",
        "the cat " * 20 + "der Hund " * 40_000: "de",
        "猫と犬は森の中" * 3_000: "ja",
        "same labels": "x1",
        "12 + 34 — 😀": "und",
    }
    docs_df = table(spark, [*enumerate(expected_langs), *EDGE_CASE_ROWS])
    rows = collect_sorted(
        model.identify(docs_df), "doc_id", "text", "lang_pred", "score"
    )
    predictions = {text: (language, score) for _, text, language, score in rows}
    assert [predictions[text][0] for text in expected_langs] == list(
        expected_langs.values()
    )
    assert predictions["same labels"][1] == pytest.approx(0.5)
    assert predictions[None] == predictions[""] == ("und", 0)
    assert len(rows) == len(expected_langs) + len(EDGE_CASE_ROWS) and all(
        0 <= row[3] <= 1 for row in rows
    )
    confident_rows = sort_rows(
        (doc_id, language) for doc_id, _, language, score in rows if score >= 0.65
    )
    assert (
        collect_sorted(model.keep_identified(docs_df), "doc_id", "lang")
        == confident_rows
    )
    assert model.identify(table(spark, [])).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(table(spark, [], "text string, lang string"))
    assert collect_sorted(model.identify(table(spark, [(1, "text")])), "lang_pred") == [
        ("und",)
    ]


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    documents = corpus.sql("FROM documents").df()
    actual = jobs.languages(spark, corpus_dir).toArrow().to_pandas().merge(documents)
    holdout = actual[
        actual.held_out & actual.lang.notna() & (actual.text.str.len() > 0)
    ]
    assert len(actual) == len(documents)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert (holdout.lang_pred == holdout.lang).mean() >= 0.98
    assert set(actual[actual.doc_id >= 9_000_000].lang_pred) == {"und"}
