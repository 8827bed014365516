"""Sparse suffix arrays as NumPy records, for use inside tasks.

Not every suffix needs indexing. Each window of text picks one *anchor* by its own content: the
position, in its first three quarters, whose next bytes hash lowest (Grabowski and Raniszewski,
2015). Equal windows pick the same anchor, so the suffixes at their anchors agree for at least the
last quarter, the *depth*, and become neighbours once suffixes are sorted that deep. Consecutive
windows mostly share their anchor, which leaves fewer than three entries per window length.

An entry stands for all the windows of its anchor; the bytes that these cover are its *context*.
Neighbours with equal suffixes match ``WHOLLY`` if their contexts are equal too, and then all their
windows repeat. Otherwise they match ``PARTLY``: a repeat may end there, and only the bytes tell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyfit.llm.rows import ROW_KEY
from tallyfit.llm.words import to_utf8_bytes, lengths_to_offsets, run_offsets

WHOLLY, PARTLY = 1, 2
# The windows of a text from ``start`` on; the anchor lies ``lead`` bytes after that start.
LOCATION_DTYPES = {
    **dict.fromkeys(ROW_KEY, "<i8"),
    **dict.fromkeys(("start", "windows", "lead"), "<i4"),
}

_STARTS_PER_BATCH = 2**15
# With a reach this short, a position and 16 bits of its hash fit in one 32-bit number.
_MAX_REACH = 2**15
_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SuffixSampling:
    """Which suffixes are indexed to find all repeats of ``window`` bytes."""

    window: int

    @property
    def reach(self) -> int:
        """How far after the start of a window its anchor may lie."""
        return min(3 * self.window // 4, _MAX_REACH)

    @property
    def depth(self) -> int:
        """How many bytes of a suffix decide its place in an array."""
        return self.window - self.reach

    @cached_property
    def entry(self) -> np.dtype:
        """A record whose bytes sort by suffix, and then by a digest of the context."""
        return np.dtype(
            [("suffix", f"S{self.depth}"), ("context", "<u8"), *LOCATION_DTYPES.items()]
        )

    def entries(self, texts: pa.RecordBatch) -> Iterator[np.ndarray]:
        """The unsorted entries of keyed texts, in small portions however long a text is."""
        raw = to_utf8_bytes(texts["text"])
        offsets = lengths_to_offsets(np.fromiter(map(len, raw), np.int64, len(raw)))
        data = b"".join([*raw, bytes(self.window + _GRAM_BYTES)])
        grams = np.ndarray(offsets[-1] + self.window, "<u8", data, strides=(1,))
        suffixes = np.ndarray(offsets[-1], self.entry["suffix"], data, strides=(1,))
        for first in range(0, offsets[-1], _STARTS_PER_BATCH):
            stop = min(first + _STARTS_PER_BATCH, offsets[-1])
            anchors = self._anchors(grams[first : stop + self.reach])
            text_starts = offsets[slice(*np.searchsorted(offsets, [first, stop]))]
            cuts = np.union1d(first + run_offsets(anchors), text_starts)
            text = np.searchsorted(offsets, cuts[:-1], "right") - 1
            counts = (
                np.minimum(cuts[1:], offsets[text + 1] - self.window + 1) - cuts[:-1]
            )
            starts, text, counts = (
                values[counts > 0] for values in (cuts[:-1], text, counts)
            )
            anchor = first + anchors[starts - first].astype(np.int64)
            contexts = zip(
                starts.tolist(), (starts + counts + self.window - 1).tolist()
            )
            found = np.empty(len(starts), self.entry)
            found["suffix"] = suffixes[anchor]
            found["context"] = [
                xxhash.xxh3_64_intdigest(data[a:b]) for a, b in contexts
            ]
            keys = (texts[name].to_numpy()[text] for name in ROW_KEY)
            place = (*keys, starts - offsets[text], counts, anchor - starts)
            for name, values in zip(LOCATION_DTYPES, place):
                found[name] = values
            yield found

    def _anchors(self, grams: np.ndarray) -> np.ndarray:
        """For each start, the first position within reach whose bytes hash lowest."""
        hashes = grams & np.uint64(2 ** (8 * min(self.depth, _GRAM_BYTES)) - 1)
        hashes *= _HASH_MULTIPLIER
        lowest = hashes.view("<u4")[1::2] & np.uint32(0xFFFF0000)
        lowest |= np.arange(len(grams), dtype=np.uint32)
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered = covered + step
        return lowest.astype(np.uint16)


def build_suffix_array(entries: np.ndarray) -> np.ndarray:
    """Entries in the order of their suffixes. Runs that are already sorted are only merged."""
    return np.sort(entries.view(f"S{entries.itemsize}"), kind="stable").view(
        entries.dtype
    )


def merge_and_scan(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, pa.Table]:
    """Merge suffix arrays and compare neighbours. Gives the merged array and the matches.

    Of entries with the same suffix only one stays, so a common passage makes no long run. The
    others lose nothing: each is reported, or has the context of one that is reported or stays.
    """
    entries = build_suffix_array(np.frombuffer(b"".join(arrays), arrays[0].dtype))
    same_suffix, same_context = np.zeros((2, len(entries) + 1), bool)
    same_suffix[1:-1] = entries["suffix"][1:] == entries["suffix"][:-1]
    same_context[1:-1] = same_suffix[1:-1] & (
        entries["context"][1:] == entries["context"][:-1]
    )
    run = np.cumsum(~same_suffix[:-1])
    n_contexts = np.bincount(run, ~same_context[:-1])[run]
    wholly = _places(
        _coalesce_entries(entries[same_context[:-1] | same_context[1:]]), WHOLLY
    )
    partly = _places(entries[~same_context[:-1] & (n_contexts > 1)], PARTLY)
    return entries[~same_suffix[:-1]], pa.concat_tables([wholly, partly])


def find_repeated_windows(
    contexts: pa.Array, leads: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare contexts byte by byte around their anchors, without forming pairs.

    Sorting the contexts by what follows the anchor, and again by what precedes it, gives common
    lengths in both directions. A window repeats if two contexts agree far enough in both. Gives
    the runs of such windows: their context, and their first and end start within it.
    """
    raw = to_utf8_bytes(contexts)
    reach = int(leads.max())
    cut = list(zip(raw, leads.tolist()))
    after = _LcpArray(
        np.array([own[lead : lead + window] for own, lead in cut], f"S{window}")
    )
    before = _LcpArray(
        np.array([own[:lead][::-1] for own, lead in cut], f"S{reach + 1}")
    )
    last_leads = leads + window - np.fromiter(map(len, raw), np.int64, len(raw))
    repeats = np.zeros((len(raw), reach + 3), bool)
    for lead in range(reach + 1):
        having = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        names = (
            after.classes(window - lead)[having] * len(raw)
            + before.classes(lead)[having]
        )
        order = np.argsort(names)
        sizes = np.diff(run_offsets(names[order]))
        shared = having[order[np.repeat(sizes > 1, sizes)]]
        repeats[shared, leads[shared] - lead + 1] = True
    context, edge = np.nonzero(repeats[:, 1:] != repeats[:, :-1])
    return context[0::2], edge[0::2], edge[1::2]


class _LcpArray:
    """Strings in sorted order, with the length that each has in common with the one before."""

    def __init__(self, strings: np.ndarray):
        order = np.argsort(strings)
        self._place = np.argsort(order)
        rows = strings[order].view(np.uint8).reshape(len(order), -1)
        differ = rows[1:] != rows[:-1]
        self._common = np.append(
            -1, np.where(differ.any(1), differ.argmax(1), strings.itemsize)
        )

    def classes(self, length: int) -> np.ndarray:
        """A number for each string that is the same where the first ``length`` bytes are."""
        return np.cumsum(self._common < length)[self._place] - 1


def _coalesce_entries(entries: np.ndarray) -> np.ndarray:
    """Entries whose windows follow each other in one text, as one."""
    entries = entries[np.lexsort([entries[name] for name in ("start", *ROW_KEY)])]
    opens = np.ones(len(entries), bool)
    opens[1:] = entries["start"][1:] != (entries["start"] + entries["windows"])[:-1]
    for name in ROW_KEY:
        opens[1:] |= entries[name][1:] != entries[name][:-1]
    joined = entries[opens]
    joined["windows"] = np.add.reduceat(entries["windows"], np.flatnonzero(opens))
    return joined


def _places(entries: np.ndarray, match: int) -> pa.Table:
    columns = {name: np.ascontiguousarray(entries[name]) for name in LOCATION_DTYPES}
    return pa.table({**columns, "match": np.full(len(entries), match, np.int32)})
