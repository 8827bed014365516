"""Tests for word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm.words import NON_SPACE, TokenizedTexts, chunk_texts
from tests.llm.cases import split

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1cé\xa0😀", max_size=60), max_size=6)


@given(TEXTS)
def test_ngram_windows_match_reference_split(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), NON_SPACE)
    expected = [
        " ".join(tokens[start : start + 3]).encode()
        for tokens in filter(None, map(split, texts))
        for start in range(max(len(tokens) - 2, 1))
    ]
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    assert list(tokenized.phrases(*tokenized.windows(3))) == expected


def test_word_hash_depends_on_every_byte():
    distinct_words = [
        "a" * pos + "\x00" + "a" * (n - pos) for n in range(50) for pos in range(n + 1)
    ]
    hashes = (
        TokenizedTexts(
            pa.array([" ".join(distinct_words), "\n".join(distinct_words)]), NON_SPACE
        )
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(distinct_words)
    assert hashes[: len(distinct_words)] == hashes[len(distinct_words) :]


def test_chunks_cover_all_texts_in_order():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fghij"])
    assert list(chunk_texts(texts, 5)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
