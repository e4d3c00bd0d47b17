"""Find each asset's route: where to buy at the lowest USD price and sell at the highest.

Both legs of a route are computed in one aggregation with a map-side combine, so even an asset that
trades on every venue shuffles at most one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from quotelake.functions.clock import local_clock
from quotelake.functions.columns import all_not_null, reused
from quotelake.functions.market import is_dollar
from quotelake.functions.numbers import gross_margin, strict_least
from quotelake.functions.text import title_case
from quotelake.operators.joins import join_dimension
from quotelake.plans.venues import (
    get_display_names,
    with_venue_names,
    with_venue_names_as_of,
)
from quotelake.sources.raw import RawTables
from quotelake.sources.typed import ASSET_BATCH_KEY, get_listed_assets, parse_markets

# An unnamed asset is displayed under each raw variant of its id, so the key includes the raw id.
RAW_BASE_BATCH_KEY = [*ASSET_BATCH_KEY, "raw_base_id"]


def best_routes(snapshot: RawTables, *eligible: Column) -> DataFrame:
    """Return ``best_spread`` rows for a snapshot, optionally from ``eligible`` markets only."""
    venue_names = get_display_names(snapshot.venues)
    markets = with_venue_names(
        get_usd_markets(snapshot.markets, *eligible), venue_names
    )
    return build_named_routes(
        find_route_legs(markets, RAW_BASE_BATCH_KEY), snapshot.assets
    )


def past_routes(history: RawTables) -> DataFrame:
    """Return ``best_spread`` rows for all batches, using point-in-time venue names."""
    markets = with_venue_names_as_of(get_usd_markets(history.markets), history)
    return build_named_routes(
        find_route_legs(markets, RAW_BASE_BATCH_KEY), history.assets
    )


def get_usd_markets(raw_markets: DataFrame, *eligible: Column) -> DataFrame:
    """Return typed USD-quoted markets, including unpriced ones, with the base as ``asset_id``."""
    markets_with_base = raw_markets.filter(all_not_null("base_id"))
    markets = parse_markets(markets_with_base, is_dollar("quote_id"), *eligible)
    return markets.withColumnRenamed("base_id", "asset_id")


def find_route_legs(
    markets: DataFrame, keys: Sequence[str] = ASSET_BATCH_KEY, venue: str = "venue_name"
) -> DataFrame:
    """Return each group's lowest-priced market as ``buy`` and highest-priced as ``sell``.

    Both are structs that end in ``venue``, ``price`` and ``volume``, with leading sort keys that
    rank the best market first. Ties are broken by volume descending, then ``venue`` ascending, with
    nulls last. A null price ranks as the lowest, so checking ``buy`` is enough to tell whether all
    of the group's prices are valid.
    """

    def nulls_last(value: Column) -> Column:
        return coalesce(value, lit(math.inf))

    market_fields = [
        nulls_last(-col("volume")).alias("volume_order"),
        isnull(venue).alias("is_unnamed"),
        col(venue).alias("venue"),
        "price",
        "volume",
    ]
    sort_keys = {"buy": col("price"), "sell": nulls_last(-col("price"))}
    legs = {
        side: struct(key.alias("price_order"), *market_fields)
        for side, key in sort_keys.items()
    }
    return merge_route_legs(markets.withColumns(legs), keys)


def merge_route_legs(
    legs: DataFrame, keys: Sequence[str] = RAW_BASE_BATCH_KEY
) -> DataFrame:
    """Merge partial results into the best overall ``buy`` and ``sell`` legs per key."""
    return legs.groupBy(*keys).agg(
        F.min("buy").alias("buy"), F.min("sell").alias("sell")
    )


@reused
def rejection() -> Column:
    """Return the reason ``buy`` and ``sell`` do not form a valid route, or null if they do."""
    return (
        when(isnull("buy.price"), "null_price")
        .when(col("buy.price") <= 0, "non_positive_price")
        .when(~all_not_null("buy.venue", "sell.venue"), "unnamed_venue")
        .when(col("buy.venue") == col("sell.venue"), "same_venue")
    )


def build_named_routes(legs_per_raw_id: DataFrame, raw_assets: DataFrame) -> DataFrame:
    """Return the valid routes of listed assets, one row per name an asset has in its batch."""
    asset_window = Window.partitionBy(*ASSET_BATCH_KEY)
    routes = legs_per_raw_id.withColumns(
        {
            "buy": F.min("buy").over(asset_window),
            "sell": F.min("sell").over(asset_window),
        }
    ).filter(rejection().isNull())
    return (
        join_dimension(
            routes, get_listed_assets(raw_assets, "asset_name"), ASSET_BATCH_KEY
        )
        .select(
            "asset_id",
            title_case(coalesce("asset_name", "raw_base_id")).alias("asset_name"),
            col("buy.venue").alias("buy_venue"),
            col("buy.price").alias("buy_price"),
            col("sell.venue").alias("sell_venue"),
            col("sell.price").alias("sell_price"),
            gross_margin("sell.price", "buy.price").alias("spread"),
            strict_least("buy.volume", "sell.volume").alias("bottleneck_volume"),
            "batch",
        )
        .distinct()
        .withColumn("batch_local", local_clock("batch"))
    )
