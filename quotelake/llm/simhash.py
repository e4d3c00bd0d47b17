"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact duplicates collapse to one row. The 64 bits are then
split into ``radius + 2`` blocks. Fingerprints within the Hamming radius match on at least two
blocks, so they share a bucket keyed by that pair (Manku, Jain and Das Sarma, 2007). Each bucket is
split into shards of bounded size, and each shard is indexed as a BK-tree and probed with the
bucket's fingerprints. No match is missed, and each task emits only the edges needed to connect the
matches it finds.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra
columns.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from quotelake.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    sizes_to_offsets,
    positions_within_runs,
    raw_bytes,
    chunk_ranges,
    split_words,
)
from quotelake.llm.bk_trees import build_trees, search_trees
from quotelake.llm.corpus import (
    IDENTITY_FIELD,
    select_identity_and_text,
    select_rows_by_identity,
)
from quotelake.operators.graphs import connected_components
from quotelake.operators.joins import join_dimension
from quotelake.workspace import materialize

_SHINGLE_SEED = 42


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``identity`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than a shingle is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            fingerprints = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
            yield pa.record_batch(
                {"identity": batch["identity"], "fingerprint": fingerprints}
            )

    return select_identity_and_text(docs).mapInArrow(
        compute_fingerprints, f"{IDENTITY_FIELD}, fingerprint long"
    )


def build_similarity_edges(
    distinct_fingerprints: DataFrame,
    radius: int = 3,
    shard_size: int = 16_384,
    broadcast_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    Only fingerprints that share a bucket are indexed. The trees are broadcast if their total size
    is at most ``broadcast_bytes``; otherwise they are shuffle-joined to their probes.
    """
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(_buckets(radius)).alias("bucket")
    )
    shared_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    shard = pmod(xxhash64("fingerprint"), ceil(col("count") / shard_size)).alias(
        "shard"
    )
    shards = join_dimension(bucketed, shared_buckets, ["bucket"]).groupBy(
        "bucket", shard
    )
    trees = materialize(
        shards.agg(collect_list("fingerprint").alias("nodes")).mapInArrow(
            _append_tree_edges,
            "bucket long, shard long, nodes array<long>, edges array<long>",
        )
    )
    # Edges are undirected, so a shard probes only its own tree and those of lower-numbered shards.
    target_shard = explode(sequence(lit(0), "shard")).alias("shard")
    probes = trees.select("bucket", target_shard, col("nodes").alias("probes"))
    tree_bytes = zeroifnull(F.sum(64 + 16 * size("nodes")))
    if trees.select(tree_bytes).first()[0] <= broadcast_bytes:
        parallelism = trees.sparkSession.sparkContext.defaultParallelism
        probes = probes.repartition(parallelism)
        trees = broadcast(trees)
    searches = join_dimension(probes, trees, ["bucket", "shard"])
    edges = searches.mapInArrow(
        partial(_iter_spanning_edges, radius=radius), "a long, b long"
    )
    # A retried task may emit different spanning edges, so output from two attempts must never mix.
    return materialize(edges)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and the identity of its group's ``leader``.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``radius``. Texts with no words fall into one group. The leader is the row with the smallest
    ``doc_id`` (nulls last), with ties broken by the smallest text hash.
    """
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    sort_key = struct(isnull("identity.doc_id").alias("unnamed"), "identity")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(build_similarity_edges(distinct, radius))
    members = materialize(distinct.join(components, col("fingerprint") == col("node")))
    leaders = members.groupBy("component").agg(F.min("first").alias("first"))
    member_leaders = join_dimension(
        members.drop("first"), leaders, ["component"]
    ).select("fingerprint", "first")
    leader = F.min("first")["identity"].alias("leader")
    return join_dimension(
        fingerprints,
        distinct.union(member_leaders).groupBy("fingerprint").agg(leader),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one unmodified leader row per group from :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    leaders = groups.select(col("leader").alias("identity")).distinct()
    return select_rows_by_identity(docs, leaders.withColumn("copies", lit(1)))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = raw_bytes(
        pc.binary_join_element_wise(words.values.cast("string"), "", " ")
    )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = np.repeat(
        sizes_to_offsets(words.counts)[:-1], counts
    ) + positions_within_runs(counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(words.counts, shingle_words), counts
    )
    content = word_bytes.tobytes()
    spans = zip(offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data)
    hashes = (
        xxh64_intdigest(content[start:end], _SHINGLE_SEED) for start, end in spans
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    nonempty_indices = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[nonempty_indices]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[nonempty_indices] |= (
            2 * bit_counts > counts[nonempty_indices]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _buckets(radius: int) -> Column:
    """Return one bucket key per pair of blocks, hashed from the fingerprint's bits in that pair."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62 bits")
    block_masks = [
        sum(1 << bit for bit in range(i, 64, radius + 2)) for i in range(radius + 2)
    ]
    pair_masks = np.array(
        [left | right for left, right in combinations(block_masks, 2)], np.uint64
    )
    signed_masks = [lit(mask) for mask in pair_masks.view(np.int64).tolist()]
    return array(
        *[xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in signed_masks]
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _append_tree_edges(batches: Batches) -> Batches:
    for batch in batches:
        nodes, sizes = _flatten_lists(batch["nodes"])
        edges = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), build_trees(nodes, sizes)
        )
        yield batch.append_column("edges", edges)


def _iter_spanning_edges(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for start, end in chunk_ranges(
            batch["nodes"].value_lengths().to_numpy(), 1 << 16
        ):
            yield _find_spanning_edges(batch[start:end], radius)


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search the BK-trees and link each fingerprint to the smallest one in its local component."""
    (nodes, sizes), (probes, probe_counts) = _flatten_lists(
        searches["nodes"]
    ), _flatten_lists(searches["probes"])
    edges = searches["edges"].flatten().to_numpy()
    fingerprints, inverse_indices = np.unique(
        np.concatenate([nodes, probes]), return_inverse=True
    )
    parents = np.arange(len(fingerprints))
    for probe_indices, node_indices in search_trees(
        nodes, edges, sizes, probes, probe_counts, radius
    ):
        _union_sets(
            parents,
            inverse_indices[len(nodes) + probe_indices],
            inverse_indices[node_indices],
        )
    roots = fingerprints[_find_roots(parents, np.arange(len(fingerprints)))]
    return pa.record_batch(
        {"a": fingerprints[fingerprints != roots], "b": roots[fingerprints != roots]}
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest whose roots are the smallest members."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return each member's root, applying path compression to ``parents`` in place."""
    while not np.array_equal(
        grandparents := parents[parents[members]], parents[members]
    ):
        parents[members] = grandparents
    return grandparents
