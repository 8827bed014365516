"""Lattices for words long enough to underflow without rescaling, as in scripts without spaces.

A word is split into independent parts at every position that no piece crosses. Parts that are still
long use a blocked forward algorithm: each block has a transfer matrix that maps the last few
forward values before it to those at its end, and all these matrices are computed in one vectorized
pass. Values are rescaled after every byte, so nothing underflows and no segmentation is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.lattice import Vocabulary
from tallyfit.llm.words import lengths_to_offsets, to_binary_array, chunk_by_size

_MAX_BATCH_BYTES = 2**18


def split_at_piece_boundaries(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split words at every position no piece crosses. Return the parts and their word indices."""
    data, offsets = _concat_words(words)
    max_ends = np.zeros(len(data), np.int32)
    for length, starts, _ in _pieces(data, offsets, vocabulary):
        max_ends[starts] = starts + length
    boundaries = np.flatnonzero(
        np.append(0, np.maximum.accumulate(max_ends)) == np.arange(len(data) + 1)
    )
    return (
        to_binary_array(data.tobytes(), boundaries),
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
    )


class LongLattice:
    """A segmentation lattice over concatenated words of any length."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self._at = _concat_words(words)
        self._arcs = [
            arcs for arcs in _pieces(data, self._at, vocabulary) if len(arcs[1])
        ]

    @classmethod
    def in_chunks(
        cls, words: pa.Array, vocabulary: Vocabulary, n_models: int
    ) -> Iterator[tuple[np.ndarray, LongLattice]]:
        """Yield lattices for small batches of words, each with the input positions of its words."""
        for chunk in chunk_by_size(
            pc.binary_length(words).to_numpy(), _MAX_BATCH_BYTES // n_models
        ):
            yield np.arange(len(words))[chunk], cls(words[chunk], vocabulary)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each column of piece ``probabilities``."""
        return np.add.reduceat(self._log_ratios(probabilities), self._at[:-1])

    def expected_pieces(
        self, probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, given the word ``counts``."""
        log_forward, log_backward = (
            np.append(0, np.cumsum(self._log_ratios(probabilities[:, None], reverse)))
            for reverse in (False, True)
        )
        weights = np.repeat(counts, np.diff(self._at))
        expected = np.zeros_like(probabilities)
        for length, starts, pieces in self._arcs:
            context_weights = np.exp(
                log_forward[starts]
                + log_backward[::-1][starts + length]
                - log_forward[-1]
            )
            np.add.at(
                expected,
                pieces,
                weights[starts] * context_weights * probabilities[pieces],
            )
        return expected

    def _log_ratios(
        self, probabilities: np.ndarray, reverse: bool = False
    ) -> np.ndarray:
        """Return the log ratio of the forward values after and before each byte, per model."""
        n_bytes = self._at[-1]
        max_piece_len = max(length for length, _, _ in self._arcs)
        block_size = math.isqrt(n_bytes) + 1
        n_models = probabilities.shape[1]
        # The piece of each length that ends at each byte, or 0 if there is none. The last byte is
        # repeated as padding to fill ``block_size`` blocks of ``block_size`` bytes.
        pieces_by_end = np.zeros((block_size * block_size, max_piece_len), np.int32)
        for length, starts, pieces in self._arcs:
            pieces_by_end[
                n_bytes - 1 - starts if reverse else starts + length - 1, length - 1
            ] = pieces
        pieces_by_end[n_bytes:, 0] = pieces_by_end[n_bytes - 1, 0]

        def propagate(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Propagate columns of recent forward values, newest first, through their blocks."""
            ratios = np.empty((block_size, block_size, n_models))
            for step, pieces in enumerate(
                pieces_by_end.reshape(block_size, block_size, max_piece_len).swapaxes(
                    0, 1
                )
            ):
                piece_probs = (
                    probabilities[pieces] * (pieces > 0)[:, :, None]
                ).swapaxes(1, 2)
                next_forward = piece_probs[:, :, None] @ state
                ratios[:, step] = next_forward.max(axis=(2, 3))
                state = np.concatenate([next_forward, state[:, :, :-1]], axis=2)
                state /= ratios[:, step, :, None, None]
            return state, ratios

        transfer_matrices, _ = propagate(
            np.tile(np.eye(max_piece_len), (block_size, n_models, 1, 1))
        )
        initial_states = [np.tile(np.eye(max_piece_len, 1), (n_models, 1, 1))]
        for matrix in transfer_matrices[:-1]:
            next_state = matrix @ initial_states[-1]
            initial_states.append(next_state / next_state[:, :1])
        return np.log(
            propagate(np.array(initial_states))[1].reshape(-1, n_models)[:n_bytes]
        )


def _concat_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8), offsets


def _pieces(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, starts, nodes)`` for the pieces found within the words at ``offsets``."""
    for batch_start in range(0, len(data), _MAX_BATCH_BYTES):
        starts = np.arange(batch_start, min(batch_start + _MAX_BATCH_BYTES, len(data)))
        word_ends = offsets[np.searchsorted(offsets, starts, "right")]
        nodes = np.int64(0)
        length = 0
        while len(starts):
            nodes = (
                vocabulary.edges.get_indexer(nodes * 256 + data[starts + length]) + 1
            )
            length = length + 1
            matched = vocabulary.is_piece[nodes]
            yield length, starts[matched], nodes[matched]
            active = (nodes > 0) & (starts + length < word_ends)
            starts = starts[active]
            word_ends = word_ends[active]
            nodes = nodes[active]
