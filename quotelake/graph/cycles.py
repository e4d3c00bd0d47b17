"""Detection of arbitrage cycles of any length, across venues and quote currencies.

Currencies are nodes. Each trading pair is a bidirectional edge, weighted by the best rate on any
venue net of fees. The number of profitable cycles is exponential, so they are not all enumerated.
Each returned cycle is profitable and has a *closing trade*, and every profitable cycle contains at
least one of those trades. The result therefore has at most one row per trade and is empty only if
no profitable cycle exists. It may omit the most profitable cycle, as finding that is NP-hard.

The search has two phases. The first builds a BFS spanning tree rooted at USD. Each non-tree edge
forms one fundamental cycle and is removed if that cycle is profitable. The second runs Bellman-Ford
relaxation on the remaining edges, also removing any improving edge that revisits a node on its own
path. It converges when no edge improves any node, which proves that no profitable cycle remains.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    array_position,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    equal_null,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log,
    size,
    struct,
    when,
    zip_with,
)

from quotelake.functions.columns import first_by, desc_key, asc_key
from quotelake.functions.market import DOLLAR, normalize_currency
from quotelake.operators.graphs import connected_components, build_bfs_forest
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import first_per_key
from quotelake.operators.shaping import create_single_column_df, union_by_name
from quotelake.sources.raw import read_snapshot
from quotelake.sources.typed import get_priced_markets
from quotelake.workspace import materialize, materialize_with_count

# A trade yields ``rate`` units of the target currency ``gets`` per unit of the source currency.
_TRADE_TYPE = "struct<gets: string, venue_id: string, rate: double, volume: double>"
# Path from a root to a currency. Each hop holds a forward (``there``) and reverse (``back``) trade.
_PATH_TYPE = f"array<struct<there: {_TRADE_TYPE}, back: {_TRADE_TYPE}>>"
# Relative gains below this threshold are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_EDGE_KEY = ["parent", "node"]


def multi_leg_cycles(
    spark: SparkSession,
    source: str,
    fee: float = 0.001,
    min_volume: float | None = None,
) -> DataFrame:
    """Find profitable cycles in the latest batch, net of a proportional ``fee`` on each leg.

    Any other profitable cycle contains the closing trade of a returned one. All USD quotes are
    treated as one currency. ``min_volume`` filters out illiquid markets.
    """
    volume_filters = [] if min_volume is None else [F.col("volume") >= min_volume]
    markets = get_priced_markets(read_snapshot(spark, source).markets, *volume_filters)
    return find_profitable_cycles(markets, fee)


def find_profitable_cycles(markets: DataFrame, fee: float) -> DataFrame:
    """Return one profitable cycle per ``closing_trade`` in the given priced markets.

    ``currencies`` lists the cycle from ``start_id`` back to itself, ``venues`` lists the venue of
    each of the ``leg_count`` trades, and ``bottleneck_volume`` is their minimum non-null volume.
    A cycle starts at USD if present, otherwise at its smallest id. ``payout`` is net of fees.
    """
    if not 0 <= fee < 1:
        raise ValueError("the fee is a share of each trade, at least 0 and below 1")
    edges = materialize(_select_best_trades(markets, fee))
    forest = materialize(_build_spanning_forest(edges))
    tree_cycles = materialize(_find_tree_cycles(edges, forest))
    remaining_edges = edges.join(tree_cycles, _EDGE_KEY, "left_anti").drop("back")
    cycles = union_by_name(
        [tree_cycles, *_find_cycles_by_relaxation(remaining_edges, forest)]
    )

    start_id = element_at("legs.gets", -1)
    return cycles.select(
        start_id.alias("start_id"),
        size("legs").alias("leg_count"),
        concat_ws(" > ", start_id, "legs.gets").alias("currencies"),
        concat_ws(" > ", "legs.venue_id").alias("venues"),
        aggregate("legs.rate", lit(1.0), lambda acc, rate: acc * rate).alias("payout"),
        array_min("legs.volume").alias("bottleneck_volume"),
        concat_ws(" > ", *_EDGE_KEY).alias("closing_trade"),
    )


def _find_tree_cycles(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each edge that closes a profitable cycle in the forest, with the cycle's ``legs``."""
    src = forest.select(F.col("node").alias("parent"), F.col("state").alias("way_out"))
    dst = forest.withColumnsRenamed({"parent": "hangs_from", "state": "way_home"})
    # A tree edge and its reverse form the same two-leg cycle, so keep only the reverse edge.
    is_non_tree = ~equal_null("parent", "hangs_from")
    joined = join_dimension(
        join_dimension(edges, src, ["parent"]), dst, ["node"], condition=is_non_tree
    )
    cycles = joined.select(
        *_EDGE_KEY, explode(array(_build_cycle_legs())).alias("legs")
    )
    return cycles.filter(_log_payout("legs") > _ROUNDING_TOLERANCE).withColumn(
        "legs", _rotate_cycle("legs")
    )


def _find_cycles_by_relaxation(
    edges: DataFrame, forest: DataFrame
) -> Iterator[DataFrame]:
    """Run Bellman-Ford relaxation to convergence, yielding the cycles found in each iteration.

    Each node's ``amount`` starts as the log payout of its tree path, and ``legs`` tracks the trades
    that improved it. Paths grow each iteration and never revisit a node, so the loop terminates.
    """
    empty_legs = array().cast(f"array<{_TRADE_TYPE}>").alias("legs")
    initial_amounts = forest.select("node", _log_payout("state.there").alias("amount"))
    frontier = initial_amounts.select("*", F.col("node").alias("origin"), empty_legs)
    edges = materialize(edges)
    amount_dfs = [initial_amounts]
    while True:
        best = (
            union_by_name(amount_dfs).groupBy("node").agg(F.max("amount").alias("best"))
        )
        paths = join_dimension(
            edges, frontier.withColumnRenamed("node", "parent"), ["parent"]
        )
        visit_pos = array_position(concat(array("origin"), "legs.gets"), F.col("node"))
        updates = {
            "amount": F.col("amount") + log("there.rate"),
            "visit": visit_pos.cast("int"),
            "legs": array_append("legs", F.col("there")),
        }
        improves = F.col("amount") > F.col("best") + _ROUNDING_TOLERANCE
        relaxed = join_dimension(
            paths.withColumns(updates), best, ["node"], "left_semi", improves
        )
        paths = materialize(relaxed.drop("there"))
        closes_cycle = F.col("visit") > 0
        path_count, cycle_count = paths.select(
            count("*"), count_if(closes_cycle)
        ).first()
        if cycle_count:
            cycle_legs = F.slice("legs", "visit", size("legs")).alias("legs")
            cycles = paths.filter(closes_cycle).select(*_EDGE_KEY, cycle_legs)
            yield cycles.withColumn("legs", _rotate_cycle("legs"))
            edges = materialize(edges.join(cycles, _EDGE_KEY, "left_anti"))
        if path_count == cycle_count:
            return
        acyclic_paths = paths.filter(~closes_cycle)
        frontier = first_per_key(acyclic_paths, ["node"], [desc("amount"), "parent"])
        frontier = frontier.select("node", "amount", "origin", "legs")
        amount_dfs.append(acyclic_paths.select("node", "amount"))


def _log_payout(legs_col: str) -> Column:
    return aggregate(f"{legs_col}.rate", lit(0.0), lambda acc, rate: acc + log(rate))


def _rotate_cycle(legs_col: str) -> Column:
    """Rotate a cycle's legs to end at USD if present, otherwise at the smallest id."""
    ids = F.col(f"{legs_col}.gets")
    start_id = when(array_contains(ids, DOLLAR), DOLLAR).otherwise(array_min(ids))
    offset = array_position(ids, start_id).cast("int")
    return concat(
        F.slice(legs_col, offset + 1, size(legs_col)), F.slice(legs_col, 1, offset)
    )


def _select_best_trades(markets: DataFrame, fee: float) -> DataFrame:
    """Select the best forward (``there``) and reverse (``back``) trade per ``(parent, node)``."""
    base = normalize_currency("base_id")
    quote = normalize_currency("quote_id")

    def build_trade(target_currency: Column, rate: Column) -> Column:
        net_rate = (rate * (1 - fee)).alias("rate")
        return struct(target_currency.alias("gets"), "venue_id", net_rate, "volume")

    def select_best(col: str) -> Column:
        order = (
            desc_key(f"{col}.rate"),
            desc_key(f"{col}.volume"),
            asc_key(f"{col}.venue_id"),
        )
        return first_by(col, *order).alias(col)

    buy = build_trade(base, 1 / F.col("price"))
    sell = build_trade(quote, F.col("price"))
    directed_edges = [
        struct(forward.alias("there"), reverse.alias("back"))
        for forward, reverse in ((buy, sell), (sell, buy))
    ]
    return (
        markets.select(inline(array(*directed_edges)))
        .groupBy(F.col("back.gets").alias("parent"), F.col("there.gets").alias("node"))
        .agg(select_best("there"), select_best("back"))
        .filter(F.col("parent") != F.col("node"))
    )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a BFS tree per connected component, rooted at USD or else at its smallest id."""

    def run_bfs(subgraph: DataFrame, roots: DataFrame) -> DataFrame:
        return build_bfs_forest(
            subgraph,
            roots.withColumn("state", array().cast(_PATH_TYPE)),
            preference=[least("there.volume", "back.volume").desc(), "parent"],
            inherit=lambda path: array_append(path, struct("there", "back")),
        )

    usd_paths = run_bfs(
        edges, create_single_column_df(edges.sparkSession, "node", [DOLLAR])
    )
    usd_tree = usd_paths.filter(isnotnull("depth"))
    unreachable, unreachable_count = materialize_with_count(
        join_dimension(edges, usd_tree.select("node"), ["node"], "left_anti")
    )
    if not unreachable_count:
        return usd_tree
    components = connected_components(
        unreachable.withColumnsRenamed({"parent": "a", "node": "b"})
    )
    roots = components.filter(F.col("node") == F.col("component")).select("node")
    return usd_tree.unionByName(run_bfs(unreachable, roots))


def _build_cycle_legs() -> Column:
    """Build the cycle from the lowest common ancestor, through the closing trade, and back."""
    hop_matches = zip_with("way_out.there.gets", "way_home.there.gets", equal_null)
    divergence_pos = array_position(hop_matches, False).cast("int")
    outbound_legs = F.slice("way_out.there", divergence_pos, size("way_out"))
    return_legs = F.reverse(F.slice("way_home.back", divergence_pos, size("way_home")))
    return concat(outbound_legs, array("there"), return_legs)
