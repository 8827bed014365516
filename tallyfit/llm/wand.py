"""Block-max WAND (Ding and Suel, 2011) over the posting lists of one shard.

All lists are split into *blocks* at the same document ids, and each stores its maximum impact per
block. The threshold is the k-th best score so far. Within a block, each list has a cursor:

1. Sort the cursors by current document and accumulate their block maxima in that order. The *pivot*
   is the document at which the sum reaches the threshold; no earlier document can reach it.
2. If there is no pivot, skip the rest of the block.
3. If any cursors are before the pivot, advance them to it. Otherwise score it and advance past it.

Blocks are independent, so each step is vectorised across many blocks with NumPy. Cursors visit only
*live* blocks (Dimopoulos, Nepomnyachiy and Suel, 2013): those with a document whose upper bound,
the sum of the block maxima of the lists containing it, reaches the threshold. The threshold is
updated between ranges of blocks, and the ranges grow as it stabilises.

Impacts are integer-valued, so sums are exact in any order and rounding errors never prune a tie.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyfit.llm.words import lengths_to_offsets, ranges, run_offsets

# Queries with hundreds of terms match nearly every document, so only small blocks allow pruning.
BLOCK_DOCS = 4

_INITIAL_RANGE_SIZE = 32
_RANGE_GROWTH_FACTOR = 7
# Lists with postings in at least this fraction of blocks store their maxima in a dense row.
_DENSITY_THRESHOLD = 1 / 16
# To find live blocks, dense maxima are quantised, rounding up. A sum of 255 values fits in uint16.
_QUANTIZATION_LEVELS = 255
# All possible document bitmaps of a block, and the first set bit in each (BLOCK_DOCS if empty).
_DOC_BITMAPS = np.arange(2**BLOCK_DOCS, dtype=np.uint8)
_FIRST_DOC = np.minimum(
    np.bitwise_count(~_DOC_BITMAPS & (_DOC_BITMAPS - 1)), BLOCK_DOCS
).astype(np.intp)


class _BlockEntries(NamedTuple):
    """Maximum impact, document bitmap and first posting index for each (list, block) pair."""

    highest: np.ndarray
    map: np.ndarray
    first: np.ndarray


class PostingLists:
    """Concatenated ``(document, impact)`` posting lists with their block maxima.

    ``counts`` holds the list lengths, and ``tie_order`` breaks ties between equal scores.
    ``bounds`` holds each list's maximum impact, and ``postings_read`` counts the postings in the
    blocks visited so far.
    """

    def __init__(
        self,
        counts: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        tie_order: np.ndarray,
    ):
        self._impacts = impacts
        self._tie_order = tie_order
        self.postings_read = 0
        self._best_tie = np.minimum.reduceat(
            tie_order, np.arange(0, len(tie_order), BLOCK_DOCS)
        )
        list_ids = np.repeat(np.arange(len(counts)), counts)
        starts = run_offsets(list_ids << 32 | docs // BLOCK_DOCS)[:-1]
        bitmaps = np.bitwise_or.reduceat(
            np.uint8(1) << (docs % BLOCK_DOCS).astype(np.uint8), starts
        )
        self._listed = _BlockEntries(
            np.maximum.reduceat(impacts, starts), bitmaps, starts.astype(np.int32)
        )
        list_ids = list_ids[starts]
        self._block = docs[starts] // BLOCK_DOCS
        self._n_entries = np.bincount(list_ids)
        self._first_entry = lengths_to_offsets(self._n_entries)[:-1]
        self.bounds = np.maximum.reduceat(self._listed.highest, self._first_entry)

        is_dense = self._n_entries >= _DENSITY_THRESHOLD * len(self._best_tie)
        self._row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        shape = (is_dense.sum(), len(self._best_tie))
        dense_idx = np.flatnonzero(is_dense[list_ids])
        self._dense = _BlockEntries(
            *(np.zeros(shape, values.dtype) for values in self._listed)
        )
        flat_idx = self._row[list_ids[dense_idx]] * shape[1] + self._block[dense_idx]
        for table, values in zip(self._dense, self._listed):
            table.put(flat_idx, values[dense_idx])

        # Store each posting's block maximum and its flat index in a (doc offset, block) layout.
        self._counts = counts
        self._first_posting = lengths_to_offsets(counts)[:-1]
        self._ceiling = np.repeat(self._listed.highest, np.bitwise_count(bitmaps))
        self._place = docs % BLOCK_DOCS * shape[1] + docs // BLOCK_DOCS
        self._level = self.bounds[is_dense].max(initial=0) // _QUANTIZATION_LEVELS + 1
        self._levels = np.zeros((shape[0], BLOCK_DOCS * shape[1]), np.uint8)
        dense_idx = np.flatnonzero((posting_rows := np.repeat(self._row, counts)) >= 0)
        levels = np.ceil(self._ceiling[dense_idx] / self._level)
        self._levels[posting_rows[dense_idx], self._place[dense_idx]] = levels

    def top(
        self, list_ids: np.ndarray, k: int, threshold: float = 0, docs_seen: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents in ``list_ids`` that reach ``threshold``, with scores.

        The more documents the threshold is based on, the more blocks are searched between updates.
        """
        dense_rows = self._row[list_ids]
        n_blocks = len(self._best_tie)
        dense_rows, sparse_lists = dense_rows[dense_rows >= 0], list_ids[dense_rows < 0]
        top_docs = np.empty(0, np.intp)
        scores = np.empty(0)
        threshold = max(threshold, 1)
        kth_tie_rank = np.inf
        end = 0
        if (upper_bounds := self._reach(dense_rows, sparse_lists)).max() < threshold:
            return top_docs, scores

        sparse_entries = ranges(
            self._first_entry[sparse_lists], self._n_entries[sparse_lists]
        )
        while (start := end) < n_blocks:
            end += max(
                _INITIAL_RANGE_SIZE,
                _RANGE_GROWTH_FACTOR * (docs_seen // BLOCK_DOCS + start),
            )
            # A block whose documents would all lose the tie-break must exceed the threshold.
            min_scores = threshold + (self._best_tie[start:end] > kth_tie_rank)
            if not len(
                live_idx := np.flatnonzero(upper_bounds[start:end] >= min_scores)
            ):
                continue
            docs, doc_scores = self._searched(
                dense_rows, sparse_entries, start + live_idx, min_scores[live_idx]
            )
            top_docs = np.append(top_docs, docs)
            scores = np.append(scores, doc_scores)
            order = np.lexsort((self._tie_order[top_docs], -scores))[:k]
            top_docs, scores = top_docs[order], scores[order]
            if len(top_docs) == k:
                threshold = scores[-1]
                kth_tie_rank = self._tie_order[top_docs[-1]]
        return top_docs, scores

    def _reach(self, dense_rows: np.ndarray, sparse_lists: np.ndarray) -> np.ndarray:
        """Compute a per-block upper bound on document scores for the given lists."""
        idx = ranges(self._first_posting[sparse_lists], self._counts[sparse_lists])
        upper_bounds = np.bincount(
            self._place.take(idx), self._ceiling.take(idx), self._levels.shape[1]
        )
        for start in range(0, len(dense_rows), _QUANTIZATION_LEVELS):
            levels = self._levels.take(
                dense_rows[start : start + _QUANTIZATION_LEVELS], 0
            )
            upper_bounds = upper_bounds + levels.sum(0, np.uint16) * self._level
        return upper_bounds.reshape(BLOCK_DOCS, -1).max(0)

    def _searched(
        self,
        dense_rows: np.ndarray,
        sparse_entries: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in ``blocks`` that reach their block's threshold, with scores."""
        lanes = np.arange(len(blocks))
        block_to_lane = np.full(len(self._best_tie), -1)
        block_to_lane[blocks] = lanes
        sparse_entries = sparse_entries.compress(
            block_to_lane.take(self._block.take(sparse_entries)) >= 0
        )
        lane = block_to_lane.take(self._block.take(sparse_entries))
        dense_idx = dense_rows[:, None] * len(block_to_lane) + blocks

        maxima = np.zeros(len(_DOC_BITMAPS) * len(lanes))
        for entries, idx, entry_lanes in (
            (self._dense, dense_idx, lanes),
            (self._listed, sparse_entries, lane),
        ):
            bitmaps = entries.map.take(idx)
            max_impacts = entries.highest.take(idx.ravel())
            maxima += np.bincount(
                (entry_lanes * len(_DOC_BITMAPS) + bitmaps).ravel(),
                max_impacts,
                len(maxima),
            )
            self.postings_read += int(np.bitwise_count(bitmaps).sum(dtype=np.uint32))
        to_score = _find_pivots(maxima.reshape(len(lanes), -1).T, thresholds)

        entry, offset = np.divmod(np.flatnonzero(to_score.take(lane, 0)), BLOCK_DOCS)
        impacts = self._impacts_at(self._listed, sparse_entries[entry], offset)
        sparse_scores = np.bincount(
            lane[entry] * BLOCK_DOCS + offset, impacts, to_score.size
        )
        lane, offset = np.nonzero(to_score)
        scores = self._impacts_at(self._dense, dense_idx.take(lane, 1), offset).sum(0)
        scores += sparse_scores[to_score.ravel()]
        meets_threshold = scores >= thresholds[lane]
        return (blocks[lane] * BLOCK_DOCS + offset)[meets_threshold], scores[
            meets_threshold
        ]

    def _impacts_at(
        self, entries: _BlockEntries, idx: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each entry's impact for the document at the given block offset, or 0 if absent."""
        bitmaps = entries.map.take(idx)
        doc_bits = (1 << offsets).astype(np.uint8)
        postings = entries.first.take(idx) + np.bitwise_count(bitmaps & (doc_bits - 1))
        return self._impacts.take(postings, mode="clip") * (bitmaps & doc_bits > 0)


def _find_pivots(maxima: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Advance cursors through each block and return a mask of the documents to score.

    Lists with the same documents in a block advance identically, so they share a cursor. ``maxima``
    has one column per block and one row per bitmap in ``_DOC_BITMAPS``, holding the summed block
    maxima of the lists with that bitmap.
    """
    lanes = np.arange(len(thresholds))
    to_score = np.zeros((len(thresholds), BLOCK_DOCS), bool)
    remaining_docs = np.repeat(_DOC_BITMAPS[:, None], len(lanes), 1)
    while len(lanes):
        flat_idx = (_FIRST_DOC * len(lanes)).take(remaining_docs) + np.arange(
            len(lanes)
        )
        maxima_by_doc = np.bincount(
            flat_idx.ravel(), maxima.ravel(), (BLOCK_DOCS + 1) * len(lanes)
        )
        prefix_sums = maxima_by_doc.reshape(-1, len(lanes))[:BLOCK_DOCS].cumsum(0)
        pivot = (prefix_sums < thresholds[lanes]).sum(0)
        first_cursor = (prefix_sums == 0).sum(0)
        is_scored = (pivot == first_cursor) & (pivot < BLOCK_DOCS)
        to_score[lanes[is_scored], pivot[is_scored]] = True
        target = (pivot + is_scored).astype(np.uint8)
        active_idx = np.flatnonzero(target < BLOCK_DOCS)
        remaining_docs = remaining_docs.take(active_idx, 1) & (
            np.uint8(255) << target[active_idx]
        )
        lanes = lanes[active_idx]
        maxima = maxima.take(active_idx, 1)
    return to_score
