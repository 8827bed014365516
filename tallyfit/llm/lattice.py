"""Segmentation lattices over a fixed word piece vocabulary, vectorized across many words."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.words import lengths_to_offsets, chunk_by_size

_MAX_BATCH_CELLS = 2**21
# Words contain only an optional leading space, lowercase letters and non-ASCII bytes.
_VALID_PIECE_PATTERN = re.compile(rb" ?[a-z\x80-\xff]*")


class Vocabulary(NamedTuple):
    """A byte trie. The edge into node ``n`` is ``edges[n - 1]``, as ``parent * 256 + byte``."""

    edges: pd.Index
    is_piece: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load the vocabulary from a ``.tiktoken`` rank file."""
        lines = Path(path).read_bytes().splitlines()
        return cls.of(
            base64.b64decode(line.split()[0]) for line in lines if line.strip()
        )

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Vocabulary:
        """Build a vocabulary from ``pieces`` plus single bytes, so every word can be segmented."""
        valid_pieces = filter(
            _VALID_PIECE_PATTERN.fullmatch,
            {*pieces, *(bytes([byte]) for byte in range(256))},
        )
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in sorted(filter(None, valid_pieces)):
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        return cls(
            pd.Index(list(nodes)), np.isin(np.arange(len(nodes) + 1), terminal_nodes)
        )


class _Arcs(NamedTuple):
    """Lattice arcs: bytes ``[start, end)`` of word ``words[i]`` match piece ``pieces[i]``."""

    start: int
    end: int
    words: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice for a batch of words, which must be sorted by descending length."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], np.uint8)
        offsets = lengths_to_offsets(lengths)
        self._reaching = np.searchsorted(-lengths, -np.arange(lengths[0] + 2), "right")
        self._arcs: list[_Arcs] = []
        for start in range(lengths[0]):
            rows = np.arange(self._reaching[start + 1])
            nodes = np.int64(0)
            end = start
            while len(rows):
                nodes = (
                    vocabulary.edges.get_indexer(
                        nodes * 256 + data[offsets[rows] + end]
                    )
                    + 1
                )
                end += 1
                matched = np.flatnonzero(vocabulary.is_piece[nodes])
                self._arcs.append(_Arcs(start, end, rows[matched], nodes[matched]))
                active = np.flatnonzero((nodes > 0) & (rows < self._reaching[end + 1]))
                rows, nodes = rows[active], nodes[active]

    @classmethod
    def in_chunks(
        cls, words: pa.Array, vocabulary: Vocabulary, n_models: int
    ) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Yield lattices of bounded size, each with the input positions of its words."""
        lengths = pc.binary_length(words).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        for chunk in chunk_by_size(lengths[order], _MAX_BATCH_CELLS // (n_models + 4)):
            yield order[chunk], cls(words.take(order[chunk]), vocabulary)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each column of piece ``probabilities``."""
        return np.log(self._totals(self._forward(probabilities)))

    def expected_pieces(
        self, probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, given the word ``counts``."""
        forward = self._forward(probabilities)
        weights = counts / self._totals(forward)
        backward = [np.zeros_like(values) for values in forward]
        for values, n_longer in zip(backward, self._reaching[1:]):
            values[n_longer:] = weights[n_longer : len(values)]
        expected = np.zeros_like(probabilities)
        for start, end, words, pieces in reversed(self._arcs):
            suffix_weights = probabilities[pieces] * backward[end][words]
            backward[start][words] += suffix_weights
            np.add.at(expected, pieces, forward[start][words] * suffix_weights)
        return expected

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Return the word prefix probabilities for each length, summed over all segmentations."""
        forward = [
            np.zeros((count, *probabilities.shape[1:])) for count in self._reaching[:-1]
        ]
        forward[0][:] = 1
        for start, end, words, pieces in self._arcs:
            incoming = forward[start].take(words, 0) * probabilities.take(pieces, 0)
            forward[end][words] = forward[end].take(words, 0) + incoming
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        totals_by_length = [
            values[n_longer:] for values, n_longer in zip(forward, self._reaching[1:])
        ]
        return np.concatenate(totals_by_length[::-1])
