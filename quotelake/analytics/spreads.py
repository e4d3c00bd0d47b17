"""Spread and route analytics over the full history.

Time steps are complete batches, meaning those with both asset and market rows. Otherwise, a few
market rows timestamped a second late would count as a snapshot in which most routes had closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, isnull

from quotelake.analytics.rankings import (
    TRACKED_ASSETS,
    TRACKED_MARKETS,
    get_top_markets,
    get_top_assets,
)
from quotelake.functions.market import is_dollar
from quotelake.functions.numbers import gross_margin
from quotelake.operators.joins import join_dimension
from quotelake.operators.robust import aggregate_with_median
from quotelake.operators.snapshots import get_numbered_batches
from quotelake.plans.routes import find_route_legs
from quotelake.sources.raw import RawTables, read_history
from quotelake.sources.typed import ASSET_BATCH_KEY, get_usd_quotes
from quotelake.workspace import materialize

# Minimum spread considered wide enough to monitor.
WIDE_SPREAD_THRESHOLD = 0.01


def compute_asset_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the USD price spread (max / min - 1) per batch for assets on two or more venues."""
    return (
        quotes.groupBy(*ASSET_BATCH_KEY)
        .agg(
            gross_margin(F.max("price"), F.min("price")).alias("spread"),
            count("*").alias("quote_count"),
            (F.min("venue_id") < F.max("venue_id")).alias("on_several_venues"),
        )
        .filter("on_several_venues")
        .drop("on_several_venues")
    )


def filter_complete_batches(df: DataFrame, history: RawTables) -> DataFrame:
    """Keep rows from complete batches, adding ``step`` and ``next_batch`` within that sequence."""
    return join_dimension(
        df,
        materialize(get_numbered_batches(history.assets, history.markets)),
        ["batch"],
    )


def spread_episodes(
    spark: SparkSession, source: str, min_spread: float = WIDE_SPREAD_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive batches in which an asset's spread was at least ``min_spread``."""
    history = read_history(spark, source)
    wide_spreads = compute_asset_spreads(get_usd_quotes(history.markets)).filter(
        col("spread") >= min_spread
    )
    # Gaps and islands: step minus the per-asset row number is constant until a batch is skipped.
    row_number = F.row_number().over(Window.partitionBy("asset_id").orderBy("batch"))
    return (
        filter_complete_batches(wide_spreads, history)
        .withColumn("episode", col("step") - row_number)
        .groupBy("asset_id", "episode")
        .agg(
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
            count("*").alias("batch_count"),
            F.max("spread").alias("peak_spread"),
            bool_or(isnull("next_batch")).alias("is_open"),
        )
        .drop("episode")
    )


def venue_corridors(spark: SparkSession, source: str) -> DataFrame:
    """Count best routes and compute their median spread for each (buy, sell) venue pair."""
    corridor_key = ["buy_venue_id", "sell_venue_id"]
    routes = _get_best_routes_by_id(read_history(spark, source)).select(
        *corridor_key, *ASSET_BATCH_KEY, "spread"
    )
    agg_exprs = [
        count("*").alias("route_count"),
        count_distinct("asset_id").alias("asset_count"),
        F.max("batch").alias("last_batch"),
    ]
    return aggregate_with_median(
        materialize(routes), corridor_key, "spread", "median_spread", agg_exprs
    ).select(*corridor_key, "route_count", "asset_count", "median_spread", "last_batch")


def route_next_batch_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute each best route's margin one batch later, when the asset could actually be sold."""
    history = read_history(spark, source)
    join_keys = ["asset_id", "sell_venue_id", "next_batch"]
    next_sell_prices = (
        get_usd_quotes(history.markets)
        .withColumnsRenamed({"batch": "next_batch", "venue_id": "sell_venue_id"})
        .groupBy(*join_keys)
        .agg(F.max("price").alias("next_sell_price"))
    )
    return (
        _get_best_routes_by_id(history)
        .join(next_sell_prices, join_keys, "left")
        .select(
            "batch",
            "asset_id",
            "buy_venue_id",
            "sell_venue_id",
            "buy_price",
            "spread",
            "next_sell_price",
            gross_margin("next_sell_price", "buy_price").alias("next_margin"),
        )
    )


def request_limit_impact(
    spark: SparkSession,
    source: str,
    assets: int = TRACKED_ASSETS,
    markets: int = TRACKED_MARKETS,
) -> DataFrame:
    """Measure per-batch coverage of wide spreads when only the top assets and markets are fetched.

    Of the assets with a wide spread, ``tracked_count`` are in the top ``assets`` by market cap, and
    ``visible_count`` of those still show a wide spread using only their top ``markets`` by volume.
    """
    history = read_history(spark, source)
    top_assets = materialize(get_top_assets(history.assets, assets))
    fetched_quotes = get_top_markets(history.markets, markets, top_assets).filter(
        is_dollar("quote_id") & (col("price") > 0)
    )
    visible_spreads = compute_asset_spreads(fetched_quotes).select(
        *ASSET_BATCH_KEY, col("spread").alias("visible_spread")
    )
    tracked_assets = top_assets.join(visible_spreads, ASSET_BATCH_KEY, "left")
    return (
        compute_asset_spreads(get_usd_quotes(history.markets))
        .filter(col("spread") >= WIDE_SPREAD_THRESHOLD)
        .join(tracked_assets, ASSET_BATCH_KEY, "left")
        .groupBy("batch")
        .agg(
            count("*").alias("wide_count"),
            count("position").alias("tracked_count"),
            count_if(col("visible_spread") >= WIDE_SPREAD_THRESHOLD).alias(
                "visible_count"
            ),
        )
    )


def _get_best_routes_by_id(history: RawTables) -> DataFrame:
    """Return each asset's best route per complete batch, using valid quotes and venue ids."""
    legs = find_route_legs(get_usd_quotes(history.markets), venue="venue_id")
    routes = (
        legs.filter(col("buy.venue") != col("sell.venue"))
        .filter(col("sell.price") > col("buy.price"))
        .select(
            *ASSET_BATCH_KEY,
            col("buy.venue").alias("buy_venue_id"),
            col("sell.venue").alias("sell_venue_id"),
            col("buy.price").alias("buy_price"),
            gross_margin("sell.price", "buy.price").alias("spread"),
        )
    )
    return filter_complete_batches(routes, history)
