"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLAB_BYTES = 2**20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_STIR = 0xBF58476D1CE4E5B9
_STIR_AGAIN = 0x94D049BB133111EB


def _build_translation_table(ascii_characters: str) -> bytes:
    """A translation table that keeps these and all non-ASCII bytes, and blanks the others."""
    return bytes(
        b if b > 127 or chr(b) in ascii_characters else _SPACE for b in range(256)
    )


# What words are made of. ``.lower()`` on one of these gives its variant that also folds A-Z.
NON_SPACE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if c not in string.whitespace)
)
ALPHANUMERIC = _build_translation_table(string.ascii_letters + string.digits)
ALPHABETIC = _build_translation_table(string.ascii_letters)


class TokenizedTexts:
    """The words of some texts, numbered through: text ``t`` has ``first[t]`` to ``first[t + 1]``.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` begins at ``data[offsets[t]]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        raw = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *raw, b" " * 8]).translate(alphabet)
        inside = np.frombuffer(self.data, np.uint8) != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in raw)])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.first, positions, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of every run of ``length`` words; a shorter text is one such run."""
        count = np.where(self.counts > 0, np.maximum(self.counts - length + 1, 1), 0)
        first = ranges(self.first[:-1], count)
        return first, first + np.repeat(np.minimum(self.counts, length), count)

    def phrases(self, first: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Each run of words from ``first`` up to ``end``, joined by single spaces."""
        joined, at = self.joined()
        return (
            joined[a:b] for a, b in zip(memoryview(at[first]), memoryview(at[end] - 1))
        )

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the offsets between them."""
        data = np.frombuffer(self.data, np.uint8)
        keep = data != _SPACE
        keep[self.ends] = True
        return data[keep].tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken eight bytes at a time."""
        eight_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head = eight_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine(lengths.view(np.uint64), head)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _SHORT_WORD_BYTES, 8):
            left = lengths[longer] - done
            more = (
                eight_at[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = combine(hashes[longer], more)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The bytes between each two ``offsets``, without copying them."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair of 64-bit values."""
    mixed = left * np.uint64(_GOLDEN) + right
    for shift, factor in ((30, _STIR), (27, _STIR_AGAIN)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    at = lengths_to_offsets(lengths)
    return np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive groups that exceed ``limit`` by one item's size at most."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def chunk_texts(texts: pa.Array, size: int = SLAB_BYTES) -> Iterator[slice]:
    """Cut texts into groups of about ``size`` bytes, so that memory does not follow batch size."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def to_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.Array:
    """Share ``values`` among ``count`` lists, by their rising ``owners``."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_text_chunks(
    function: Callable[[pa.Array], pa.Array],
    text: Column,
    kind: str,
    slab_bytes: int = SLAB_BYTES,
) -> Column:
    """A column of type ``kind`` that ``function`` computes from one slab of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[slab]) for slab in chunk_texts(texts, slab_bytes)]
        )

    return arrow_udf(apply, kind)(text)
