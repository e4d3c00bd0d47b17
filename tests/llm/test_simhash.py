from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from quotelake.llm.bk_trees import build_trees, search_trees
from quotelake.llm.queries import near_duplicates
from quotelake.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    count_rows,
    split_words,
)


def plain_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * votes.count("1") > len(hash_bits)) << 63 - i
        for i, votes in enumerate(zip(*hash_bits))
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


fingerprints = st.lists(st.integers(-128, 127), max_size=30)


@given(
    st.lists(st.tuples(fingerprints.filter(len), fingerprints), min_size=1),
    st.integers(0, 5),
)
def test_bk_tree_radius_search_matches_brute_force(forest, radius):
    nodes, probes = (
        [(tree_id, x) for tree_id, pair in enumerate(forest) for x in pair[i]]
        for i in (0, 1)
    )
    tree_sizes, probe_counts = np.array([list(map(len, pair)) for pair in forest]).T
    node_values, probe_values = (
        np.array([x for _, x in side], np.int64) for side in (nodes, probes)
    )
    match_batches = search_trees(
        node_values,
        build_trees(node_values, tree_sizes),
        tree_sizes,
        probe_values,
        probe_counts,
        radius,
    )
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == [
        (i, j)
        for i, (probe_tree, probe) in enumerate(probes)
        for j, (node_tree, node) in enumerate(nodes)
        if probe_tree == node_tree and ((probe ^ node) % 2**64).bit_count() <= radius
    ]


def test_bk_tree_edges_encode_parent_and_hamming_distance():
    edges = build_trees(np.array([0b000, 0b001, 0b011, 0b010]), np.array([4]))
    assert [divmod(edge, 64) for edge in edges[1:]] == [(0, 1), (0, 2), (1, 2)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_splitting_skewed_bucket_preserves_connected_components(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(1)
    skewed_hashes = {
        sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in skewed_hashes], "fingerprint long"
    )
    actual_edges = build_similarity_edges(
        fingerprints_df, shard_size=8, broadcast_bytes=broadcast_bytes
    ).collect()
    expected_edges = [
        (a, b) for a in skewed_hashes for b in skewed_hashes if (a ^ b).bit_count() <= 3
    ]
    assert len(actual_edges) > 100
    assert reference_connected_components(
        skewed_hashes, actual_edges
    ) == reference_connected_components(skewed_hashes, expected_edges)


def test_sample_near_duplicates_match_brute_force(spark, sample, sample_texts):
    simhashes = {doc_id: plain_simhash(text) for doc_id, text in sample_texts.items()}
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(simhashes, edges)
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(simhashes)
    ]
    assert sorted(near_duplicates(spark, sample).collect()) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(1, 3000).split()
    texts = [" ".join(words[start : start + 2000]) for start in range(0, 400, 2)]
    simhashes = dict(enumerate(map(plain_simhash, texts)))
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(simhashes, edges)
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert (
        dict(groups_df.select("identity.doc_id", "leader.doc_id").collect())
        == component_ids
    )
    assert not set(component_ids.items()) <= set(edges)


def test_assigns_fingerprint_and_group_to_edge_case_rows(odd_docs):
    rows = find_near_duplicate_groups(odd_docs).collect()
    expected = sorted(plain_simhash(row[1]) for row in EDGE_CASE_ROWS)
    assert sorted(row.fingerprint % 2**64 for row in rows) == expected
    duplicate_pairs = {
        (row.identity.doc_id, row.leader.doc_id)
        for row in rows
        if row.identity != row.leader
    }
    assert duplicate_pairs == {(2, 1), (3, 1), (None, 7)}


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    output_counts = count_rows(drop_near_duplicates(odd_docs))
    input_counts = count_rows(odd_docs)
    assert output_counts < input_counts
    assert sorted(str(row[0]) for row in (input_counts - output_counts).elements()) == [
        "2",
        "3",
        "7",
        "None",
    ]


def test_empty_input_returns_no_rows(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (no_docs.columns, 0)
