"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, vectorised across many trees.

A node has at most one child for each Hamming distance from itself. A query at distance ``d`` from
a node can only have matches in the subtrees under edges ``d - radius`` to ``d + radius``.

A tree is stored as two arrays: its fingerprints, root first, and each node's incoming edge, encoded
as ``parent * 64 + distance``. Trees are concatenated and traversed together, one level per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quotelake.llm.batches import sizes_to_offsets, positions_within_runs

# Clamping distance 64 to 63 preserves the triangle inequality and fits a node's edges in 64 bits.
_DISTANCES = 64
_NO_EDGE = -1
# Maximum number of (query, node) pairs processed per step, which bounds search memory.
_CHUNK_SIZE = 1 << 15


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per run of ``sizes`` fingerprints, inserted in order, and return the edges."""
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    edges = np.full(len(fingerprints), _NO_EDGE, np.int64)
    pending = np.flatnonzero(positions_within_runs(sizes))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _DISTANCES + _hamming(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first]
        edges[children] = unique_edges - roots[children] * _DISTANCES
        pending = np.delete(pending, first)
        parents = np.delete(children[inverse], first)
    return edges


def search_trees(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    query_counts: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree with its run of queries, yielding the indices of queries and their matches."""
    roots = sizes_to_offsets(sizes)[:-1]
    children = np.flatnonzero(edges != _NO_EDGE)
    edges = (edges + np.repeat(roots, sizes) * _DISTANCES)[children]
    children, (parents, distances) = children[np.argsort(edges)], np.divmod(
        edges, _DISTANCES
    )
    # Bit d is set if the node has a child at distance d, so a popcount gives each child's offset.
    edge_masks = np.zeros(len(fingerprints), np.uint64)
    np.bitwise_or.at(edge_masks, parents, np.uint64(1) << distances.astype(np.uint64))
    child_offsets = sizes_to_offsets(np.bitwise_count(edge_masks))
    below_range = _low_bit_masks(-radius)
    in_range = _low_bit_masks(radius + 1) & ~_low_bit_masks(-radius)

    stack = [(np.arange(len(queries)), np.repeat(roots, query_counts))]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _CHUNK_SIZE:
            stack.append((query_idx[_CHUNK_SIZE:], node_idx[_CHUNK_SIZE:]))
            query_idx = query_idx[:_CHUNK_SIZE]
            node_idx = node_idx[:_CHUNK_SIZE]
        distance = _hamming(queries[query_idx], fingerprints[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]
        visit_masks = edge_masks[node_idx] & in_range[distance]
        if len(active := np.flatnonzero(visit_masks)):
            query_idx = query_idx[active]
            node_idx = node_idx[active]
            counts = np.bitwise_count(visit_masks[active])
            skipped = np.bitwise_count(
                edge_masks[node_idx] & below_range[distance[active]]
            )
            child_idx = np.repeat(
                child_offsets[node_idx] + skipped, counts
            ) + positions_within_runs(counts)
            stack.append((np.repeat(query_idx, counts), children[child_idx]))


def _low_bit_masks(shift: int) -> np.ndarray:
    """Return a 64-bit mask for each distance ``d``, with the bits below ``d + shift`` set."""
    widths = np.clip(np.arange(_DISTANCES) + shift, 0, _DISTANCES).tolist()
    return np.array([(1 << width) - 1 for width in widths], np.uint64)


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.bitwise_count((left ^ right).view(np.uint64))
    return np.minimum(distances, _DISTANCES - 1).astype(np.int64)
