"""Analytics on the latest routes: ranking, liquidity filtering, changes and alternatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from quotelake.functions.numbers import gross_margin
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import (
    first_per_key,
    top_k_per_group,
    with_global_row_number,
)
from quotelake.operators.snapshots import (
    get_common_batches,
    get_latest_two_batches,
    compare_batches,
)
from quotelake.plans.overview import overview_rows
from quotelake.plans.routes import (
    best_routes,
    get_usd_markets,
    rejection,
    find_route_legs,
)
from quotelake.plans.venues import get_display_names, with_venue_names
from quotelake.sources.raw import read_recent, read_snapshot
from quotelake.sources.typed import ASSET_BATCH_KEY, get_usd_quotes, get_listed_assets


def best_spread_liquid_markets(
    spark: SparkSession, source: str, min_volume: float = 10_000
) -> DataFrame:
    """Return the latest routes among priced markets with at least ``min_volume`` daily USD volume.

    Filtering first prevents an invalid market from suppressing an asset's route, and an illiquid
    market from producing a spurious one.
    """
    is_liquid = (
        (col("price") > 0) & isnotnull("venue_id") & (col("volume") >= min_volume)
    )
    return best_routes(read_snapshot(spark, source), is_liquid)


def opportunity_board(spark: SparkSession, source: str) -> DataFrame:
    """Rank the latest routes by descending spread and enrich them with market overview data."""
    snapshot = read_snapshot(spark, source)
    dedup_order = [
        desc("market_cap_usd"),
        desc("change_24h_pct"),
        asc_nulls_last("symbol"),
    ]
    overview = first_per_key(
        overview_rows(snapshot.assets), ["asset_id"], dedup_order
    ).select("asset_id", "symbol", "market_cap_usd", "change_24h_pct", "trend")
    board = join_dimension(best_routes(snapshot), overview, ["asset_id"]).select(
        "asset_id",
        "asset_name",
        "symbol",
        "buy_venue",
        "sell_venue",
        "spread",
        "bottleneck_volume",
        "market_cap_usd",
        "change_24h_pct",
        "trend",
    )
    return with_global_row_number(board, [desc("spread"), "asset_id", "asset_name"])


def route_changes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each asset's route as opened, closed, moved or same since the previous batch.

    Both batches use the latest venue names, so renaming a venue does not count as a move.
    """
    recent = read_recent(spark, source)
    previous_batch, latest_batch = get_latest_two_batches(
        get_common_batches(recent.assets)
    )
    assets, venues, markets = recent.snapshot(previous_batch, latest_batch)
    legs = find_route_legs(
        with_venue_names(get_usd_markets(markets), get_display_names(venues))
    )
    routes = legs.filter(rejection().isNull()).join(
        get_listed_assets(assets), ASSET_BATCH_KEY
    )
    route = struct(
        col("buy.venue").alias("buy_venue"),
        col("sell.venue").alias("sell_venue"),
        gross_margin("sell.price", "buy.price").alias("spread"),
    )
    same_venues = (col("old.buy_venue") == col("new.buy_venue")) & (
        col("old.sell_venue") == col("new.sell_venue")
    )
    change = (
        when(isnull("old"), "opened")
        .when(isnull("new"), "closed")
        .when(same_venues, "same")
    )
    return compare_batches(routes, ["asset_id"], route, latest_batch).select(
        "asset_id",
        change.otherwise("moved").alias("change"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("buy_venue", "sell_venue", "spread")
        ],
    )


def alternative_routes(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` venue pairs for each listed asset in the latest batch."""
    assets, _, markets = read_snapshot(spark, source)
    pairs = get_top_venue_pairs(get_usd_quotes(markets), k)
    return pairs.join(get_listed_assets(assets), "asset_id", "left_semi")


def get_top_venue_pairs(quotes: DataFrame, k: int) -> DataFrame:
    """Return each asset's ``k`` most profitable (buy, sell) pairs of distinct venues.

    Candidates are pruned to the ``k + 1`` lowest-priced and ``k + 1`` highest-priced venues without
    changing the result. If a pair buys at any other venue, at least ``k`` of the lowest-priced
    venues differ from its sell venue, and each forms a higher-ranked pair. The same argument
    applies to the sell side.
    """
    venue_prices = quotes.groupBy("asset_id", "venue_id").agg(
        F.min("price").alias("buy"), F.max("price").alias("sell")
    )
    offers = venue_prices.unpivot(
        ["asset_id", "venue_id"], ["buy", "sell"], "side", "price"
    )
    is_buy = col("side") == "buy"
    offer = struct("venue_id", "price")
    offer_order = [when(is_buy, col("price")).otherwise(-col("price")), "venue_id"]
    pairs = (
        top_k_per_group(offers, ["asset_id", "side"], offer_order, k + 1)
        .groupBy("asset_id")
        .agg(
            collect_list(when(is_buy, offer)).alias("buys"),
            collect_list(when(~is_buy, offer)).alias("sells"),
        )
        .select("asset_id", inline("buys").alias("buy_venue_id", "buy_price"), "sells")
        .select("*", inline("sells").alias("sell_venue_id", "sell_price"))
        .filter(col("buy_venue_id") != col("sell_venue_id"))
        .filter(col("sell_price") > col("buy_price"))
        .withColumn("spread", gross_margin("sell_price", "buy_price"))
    )
    pair_order = [desc("spread"), "buy_venue_id", "sell_venue_id"]
    return top_k_per_group(pairs, ["asset_id"], pair_order, k).select(
        "asset_id",
        "position",
        "buy_venue_id",
        "sell_venue_id",
        "buy_price",
        "sell_price",
        "spread",
    )
