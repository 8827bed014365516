"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyfit.llm import jobs
from tallyfit.llm.components import connected_components
from tallyfit.llm.simhash import (
    drop_near_duplicates,
    link_near_fingerprints,
    near_duplicate_groups,
)
from tallyfit.session import create_small_df
from tallyfit.storage import Workspace
from tests.llm.cases import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_ROWS,
    collect_sorted,
    sort_rows,
    prose,
    split,
    table,
)


def simhash(text) -> int:
    words = split((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def cluster_near_duplicates(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return roots(fingerprints, edges)


def groups(rows) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    root_of = cluster_near_duplicates(fingerprints, 2)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(root_of[fingerprint], set()).add(doc_id)
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(ids_by_root[root_of[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


ROWS = [
    *((doc_id, f"{prose(1, 600)} {prose(doc_id, doc_id % 7)}") for doc_id in range(60)),
    *(
        (doc_id, prose(2, 40).upper() if doc_id % 2 else prose(2, 40))
        for doc_id in range(60, 120)
    ),
    *((doc_id, prose(doc_id, doc_id - 119)) for doc_id in range(120, 140)),
    *EDGE_CASE_ROWS,
]


def test_groups_match_all_pairs_reference(spark):
    groups_df = near_duplicate_groups(table(spark, ROWS))
    actual = collect_sorted(groups_df, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == groups(ROWS)


def test_keeps_exactly_one_row_per_group(spark):
    actual = collect_sorted(drop_near_duplicates(table(spark, ROWS)), "doc_id")
    assert actual == sort_rows([*{(group,) for _, _, group in groups(ROWS)}, (906,)])


@pytest.mark.parametrize(("radius", "max_bucket"), [(1, 10_000), (2, 40), (3, 10_000)])
def test_skewed_buckets_preserve_connectivity(spark, radius, max_bucket):
    rng = random.Random(radius)
    bit_positions = [*range(0, 60, 4), 61, 62, 63]
    unsigned = {
        sum(2**bit for bit in bit_positions if rng.random() < 0.5) for _ in range(500)
    }
    fingerprints = [value - 2**63 for value in unsigned]
    nodes_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    with Workspace(spark) as workspace:
        edges = link_near_fingerprints(
            nodes_df, radius, max_bucket, workspace
        ).collect()
    expected = cluster_near_duplicates(fingerprints, radius)
    assert roots(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 150))]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    with Workspace(spark) as workspace:
        actual = connected_components(edges_df, workspace).collect()
    expected = roots({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_near_duplicates_job(spark, corpus_dir, corpus):
    expected = groups(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    actual = jobs.near_duplicates(spark, corpus_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    )
