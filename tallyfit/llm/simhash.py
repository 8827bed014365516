"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

1. Each text gets a 64-bit fingerprint. Identical fingerprints collapse into a single graph node.
2. Fingerprints within the Hamming radius agree on at least two of ``radius + 2`` bit groups, so
   they share a bucket keyed by such a pair of groups. Oversized buckets are split the same way on
   their remaining bits, which bounds bucket size without losing any edge.
3. Within a bucket, each fingerprint is compared with 64 others at once; see
   :func:`_find_pairs_within_radius`.
4. Each task emits a spanning forest of its edges instead of all pairs, and Spark merges the forests
   into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from tallyfit.llm.components import connected_components
from tallyfit.llm.rows import (
    DEFAULT_FIELDS,
    ROW_KEY,
    DocumentFields,
    attach,
    join_findings,
)
from tallyfit.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    map_text_chunks,
    chunk_by_size,
    ranges,
    run_offsets,
)
from tallyfit.operators.joins import Lookup, shuffle_join
from tallyfit.session import compute_num_tasks
from tallyfit.storage import Workspace, store

SHINGLE_SEED = 42

_NUM_LANES = 64
_LANE_PREFIX_MASKS = np.array(
    [2**lane - 1 for lane in range(_NUM_LANES + 1)], np.uint64
)
_BLOCKS_PER_BATCH = 2**16
_FINGERPRINTS_PER_GROUP = 2_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a bigint, or zero if the text has no words.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words
    is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_chunks(
        partial(_compute_fingerprints, shingle_words), text, "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 8_192,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's near-duplicate group.

    Fingerprints within a Hamming distance of ``max_distance`` are grouped transitively. Null, empty
    and blank texts have fingerprint zero and form one group. Null ids are ignored, so
    ``component_id`` is null only if every id in the group is null. Duplicate rows are preserved.
    ``max_bucket`` limits the fingerprints compared in one task and does not affect the result.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_bucket, fields
    )
    return attach(
        docs,
        members,
        fields,
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["keeper"]["id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 8_192,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Keep exactly one row from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last and ties are broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_bucket, fields
    )
    representatives = members.filter(
        "id_hash = keeper.id_hash AND text_hash = keeper.text_hash"
    )
    joined_df, result_col = join_findings(
        docs, representatives.select(*ROW_KEY, "repeats"), fields, "inner"
    )
    has_duplicates = col(result_col)["repeats"] > 1
    return (
        joined_df.filter(~has_duplicates)
        .union(joined_df.filter(has_duplicates).dropDuplicates([result_col]))
        .drop(result_col)
    )


def link_near_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket: int, workspace: Workspace
) -> DataFrame:
    """Return ``(high, low)`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the bit distance must lie between 0 and 16")
    n_groups = compute_num_tasks(
        nodes.sparkSession, nodes.count(), _FINGERPRINTS_PER_GROUP
    )
    bucket_levels = _bucket_fingerprints(
        nodes, max_distance, max(max_bucket, 2 ** (max_distance + 2)), workspace
    )

    def find_edges(table: pa.Table) -> pa.Table:
        mask = table["mask"][0].as_py()
        return _spanning_links(table["fingerprint"].to_numpy(), mask, max_distance)

    return (
        reduce(DataFrame.union, bucket_levels)
        .withColumn("group", pmod(xxhash64("bucket"), lit(n_groups)))
        .drop("bucket")
        .groupBy("mask", "group")
        .applyInArrow(find_edges, "high bigint, low bigint")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    max_bucket: int,
    fields: DocumentFields,
) -> DataFrame:
    """Return each row key's fingerprint, row count and group representative (``keeper``)."""
    with Workspace(docs.sparkSession) as workspace:
        fingerprint_col = fingerprint(fields.text, shingle_words).alias("fingerprint")
        hashed_df = docs.select(*fields.key, fields.id.alias("id"), fingerprint_col)
        unique_rows = workspace.store(
            hashed_df.groupBy(hashed_df.columns).agg(count("*").alias("repeats"))
        )
        sort_key = struct(isnull("id").alias("no_id"), "id", *ROW_KEY)
        nodes = workspace.store(
            unique_rows.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
        )
        edges = link_near_fingerprints(nodes, max_distance, max_bucket, workspace)
        components = connected_components(edges, workspace).toDF("fingerprint", "root")
        nodes_with_root = workspace.store(
            shuffle_join(nodes, components, ["fingerprint"], "left").selectExpr(
                "fingerprint", "keeper", "nvl(root, fingerprint) AS root"
            )
        )
        representatives = workspace.store(
            nodes_with_root.groupBy("root").agg(F.min("keeper").alias("keeper"))
        )
        assignments = shuffle_join(
            nodes_with_root.drop("keeper"), representatives, ["root"]
        )
        return store(
            shuffle_join(unique_rows, assignments, ["fingerprint"]).drop("root", "id")
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, NON_SPACE.lower())
    starts, ends = words.windows(shingle_words)
    digests = (
        xxhash.xxh64_intdigest(shingle, SHINGLE_SEED)
        for shingle in words.phrases(starts, ends)
    )
    hashes = np.fromiter(digests, np.uint64, len(starts))
    has_words = words.counts > 0
    text_offsets = np.searchsorted(starts, words.first[:-1][has_words])
    vote_threshold = np.diff(text_offsets, append=len(hashes)) // 2
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), text_offsets)
        fingerprints[has_words] |= (votes > vote_threshold).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _bucket_fingerprints(
    nodes: DataFrame, radius: int, max_bucket: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield a ``(mask, bucket, fingerprint)`` DataFrame for each level of bucket splitting.

    Every pair within ``radius`` shares at least one bucket of at most ``max_bucket`` fingerprints.
    """
    pending, masks = nodes.selectExpr("fingerprint", "0L AS mask"), [0]
    while masks:
        refined_masks = map_from_arrays(
            _bigint_array(masks),
            array(*(_bigint_array(_refine_mask(mask, radius)) for mask in masks)),
        )
        bucketed = pending.select(
            explode(element_at(refined_masks, col("mask"))).alias("mask"), "fingerprint"
        ).selectExpr("mask", "fingerprint & mask AS bucket", "fingerprint")
        if masks != [0]:
            bucketed = workspace.store(bucketed.distinct())
        bucket_sizes = bucketed.groupBy("mask", "bucket").count()
        oversized = workspace.store(bucket_sizes.filter(col("count") > max_bucket))
        masks = (
            [] if oversized.isEmpty() else oversized.agg(collect_set("mask")).first()[0]
        )
        if masks:
            bucketed = Lookup(oversized, ["mask", "bucket"]).attach(bucketed)
            bucketed, pending = bucketed.filter("count IS NULL"), bucketed.filter(
                "count IS NOT NULL"
            )
        yield bucketed.select("mask", "bucket", "fingerprint")


def _bigint_array(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _unset_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` by each pair of ``radius + 2`` groups of its unset bits, as signed int64s."""
    unset_bits = _unset_bits(mask)
    bit_values = [-(2**63) if bit == 63 else 2**bit for bit in unset_bits]
    group_masks = [sum(bit_values[start :: radius + 2]) for start in range(radius + 2)]
    return [mask | left | right for left, right in combinations(group_masks, 2)]


def _spanning_links(fingerprints: np.ndarray, mask: int, radius: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within its bucket."""
    values = fingerprints[np.lexsort((fingerprints, fingerprints & mask))]
    bucket_offsets = run_offsets(values & mask)
    bucket_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    padded = np.pad(values, (0, -len(values) % _NUM_LANES))
    bit_planes = {
        bit: np.packbits(padded >> bit & 1, bitorder="little").view("<u8")
        for bit in _unset_bits(mask)
    }
    root = np.arange(len(values))
    probes = np.flatnonzero(root + 1 < bucket_end)
    first_block = (probes + 1) // _NUM_LANES
    block_count = (bucket_end[probes] - 1) // _NUM_LANES - first_block + 1
    for chunk in chunk_by_size(block_count, _BLOCKS_PER_BATCH):
        probe = np.repeat(probes[chunk], block_count[chunk])
        block = ranges(first_block[chunk], block_count[chunk])
        start, stop = np.clip(
            [probe + 1, bucket_end[probe]] - block * _NUM_LANES, 0, _NUM_LANES
        )
        lane_masks = _LANE_PREFIX_MASKS[stop] & ~_LANE_PREFIX_MASKS[start]
        _union_sets(
            root,
            *_find_pairs_within_radius(
                values, bit_planes, probe, block, lane_masks, radius
            ),
        )
    is_non_root = root != np.arange(len(values))
    return pa.table({"high": values[is_non_root], "low": values[root[is_non_root]]})


def _find_pairs_within_radius(
    values: np.ndarray,
    bit_planes: dict[int, np.ndarray],
    probe: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within ``radius``, comparing each probe with a block of 64 values.

    ``lane_masks`` selects the active lanes of each block, and ``bit_planes[b][k]`` holds bit ``b``
    of the 64 values in block ``k``. The 64 distance counters are also bit-sliced, with one word per
    counter bit. A carry-save adder adds two planes at a time into the least significant bit. The
    counters are biased to overflow as soon as the distance exceeds the radius. An overflow
    deactivates the lane, and a block is dropped once it has no active lanes.
    """
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, _LANE_PREFIX_MASKS[-1] * (bias >> d & 1))
        for d in range(width)
    ]

    def xor_plane(bit: int) -> np.ndarray:
        return bit_planes[bit][block] ^ (-(values[probe] >> bit & 1)).view(np.uint64)

    remaining_bits = list(bit_planes)
    while remaining_bits and len(lane_masks):
        diff_a = xor_plane(remaining_bits.pop())
        diff_b = xor_plane(remaining_bits.pop()) if remaining_bits else np.uint64(0)
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ half_sum,
            diff_a & diff_b | counter_bits[0] & half_sum,
        )
        for d in range(1, width):
            counter_bits[d], carry = counter_bits[d] ^ carry, counter_bits[d] & carry
        lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probe, block, lane_masks, *counter_bits = (
            x[active] for x in (probe, block, lane_masks, *counter_bits)
        )
    matches = np.flatnonzero(
        np.unpackbits(lane_masks.view(np.uint8), bitorder="little")
    )
    comparison, lane = np.divmod(matches, _NUM_LANES)
    return probe[comparison], block[comparison] * _NUM_LANES + lane


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so ``root`` points to each set's smallest member."""
    while len(unmerged := np.flatnonzero(root[left] != root[right])):
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent
