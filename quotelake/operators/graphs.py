"""Breadth-first search (BFS) forests and connected components using iterative joins.

Each iteration is materialized to shared storage to truncate lineage, so query plans stay small
and an executor failure loses at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import first_per_key
from quotelake.operators.shaping import union_by_name
from quotelake.workspace import materialize, materialize_with_count

# Prune the edges of visited nodes after this many levels, or once there is one newly visited node
# per this many edges. Until then, filtering them out is cheaper than rewriting the edge table.
_PRUNE_INTERVAL = 8
# The fixed overhead of a write is roughly the cost of filtering out this many edges.
_LINKS_PER_WRITE = 100_000


def build_bfs_forest(
    edges: DataFrame,
    roots: DataFrame,
    preference: Sequence[Column | str],
    inherit: Callable[[Column], Column],
) -> DataFrame:
    """Connect every reachable node to a root by the fewest hops, with no depth limit.

    ``edges`` has ``node``, a candidate ``parent``, and any other columns. ``roots`` has ``node``
    and ``state``. Each node selects its first edge to the previous level, ordered by
    ``preference``. Its state is ``inherit(parent_state)``, evaluated on that edge. Returns each
    ``node`` with its ``parent``, ``depth`` and ``state``, which are all null if it is unreachable.
    """

    def exclude_visited(df: DataFrame, levels: list[DataFrame]) -> DataFrame:
        return (
            join_dimension(
                df, union_by_name(levels).select("node"), ["node"], "left_anti"
            )
            if levels
            else df
        )

    edges, edge_count = materialize_with_count(
        first_per_key(edges, ["node", "parent"], preference)
    )
    frontier = roots.withColumn("depth", lit(0))
    pruned_levels = []
    recent_levels = [frontier]
    recent_node_count = 0
    while edge_count:
        parents = frontier.select(col("node").alias("parent"), "depth", "state")
        candidate_edges = exclude_visited(
            join_dimension(edges, parents, ["parent"]), recent_levels
        )
        frontier, frontier_count = materialize_with_count(
            first_per_key(candidate_edges, ["node"], preference).select(
                "node",
                "parent",
                (col("depth") + 1).alias("depth"),
                inherit(col("state")).alias("state"),
            )
        )
        if not frontier_count:
            break
        recent_levels = [*recent_levels, frontier]
        recent_node_count = recent_node_count + frontier_count
        is_worth_pruning = (
            recent_node_count * _PRUNE_INTERVAL > edge_count + _LINKS_PER_WRITE
        )
        if is_worth_pruning or len(recent_levels) >= _PRUNE_INTERVAL:
            edges, edge_count = materialize_with_count(
                exclude_visited(edges, recent_levels)
            )
            pruned_levels = [*pruned_levels, union_by_name(recent_levels)]
            recent_levels = []
            recent_node_count = 0
    null_parent = lit(None).cast(edges.schema["parent"].dataType).alias("parent")
    unreachable_nodes = (
        exclude_visited(edges, recent_levels).select("node", null_parent).distinct()
    )
    return union_by_name([unreachable_nodes, *pruned_levels, *recent_levels])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its component's smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is mapped to the node
    with the lowest hash among itself and its neighbours, and the edges are remapped to match. Each
    iteration shrinks the graph by a constant fraction, so even a long chain takes O(log n)
    iterations. Nodes with only self-loops are excluded. Returns ``node``, ``component`` and
    ``component_size``.
    """
    mappings = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    # A node absent from the next iteration's mapping is its component's final representative.
    representatives = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping_df in reversed(mappings):
        representatives = _remap_nodes(mapping_df, "target", representatives)
    representatives = materialize(representatives)
    components = representatives.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_dimension(representatives, components, ["target"]).drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    min_endpoint = least(build_sort_key("a"), build_sort_key("b")).alias("lower_end")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("target"))


def _remap_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its mapped target; unmapped nodes are unchanged."""
    mapping_df = mapping_df.select(
        col("node").alias(node_col), col("target").alias("_moved")
    )
    joined_df = join_dimension(df, mapping_df, [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_moved", node_col)).drop("_moved")
