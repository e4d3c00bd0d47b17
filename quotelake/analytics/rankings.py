"""Top-k rankings per batch. Ids are deduplicated within a batch, keeping the largest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from quotelake.functions.market import trend
from quotelake.functions.numbers import number
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import top_k_per_group
from quotelake.sources.raw import read_assets, read_markets, read_venues
from quotelake.sources.typed import (
    ASSET_BATCH_KEY,
    MARKET_KEY,
    get_identified_markets,
    parse_assets,
    parse_venues,
)

# Number of assets, venues and markets per asset fetched by a collector with an API request quota.
TRACKED_ASSETS = 20
TRACKED_VENUES = 150
TRACKED_MARKETS = 10


def top_assets_by_market_cap(
    spark: SparkSession, source: str, k: int = TRACKED_ASSETS
) -> DataFrame:
    """Return the top ``k`` assets per batch by market cap, ignoring the source's own rank."""
    return get_top_assets(read_assets(spark, source), k)


def top_venues_by_volume(
    spark: SparkSession, source: str, k: int = TRACKED_VENUES
) -> DataFrame:
    """Return the top ``k`` venues per batch by USD volume, ignoring the source's own rank."""
    venues = parse_venues(read_venues(spark, source)).withColumn(
        "volume_usd", number("volume_usd")
    )
    return _top_k_per_batch(venues, "venue_id", "volume_usd", k)


def top_markets_per_asset(
    spark: SparkSession, source: str, k: int = TRACKED_MARKETS
) -> DataFrame:
    """Return the top ``k`` markets by volume per asset and batch, across all quote currencies."""
    return get_top_markets(read_markets(spark, source), k)


def top_movers(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` gainers and top ``k`` losers per batch by 24-hour change."""
    movers = (
        parse_assets(read_assets(spark, source))
        .groupBy(*ASSET_BATCH_KEY)
        .agg(F.max("change").alias("change_24h_pct"))
        .filter(col("change_24h_pct") != 0)
        .withColumn("trend", trend("change_24h_pct"))
    )
    order = [F.abs("change_24h_pct").desc(), "asset_id"]
    return top_k_per_group(movers, ["batch", "trend"], order, k).select(
        "batch", "trend", "position", "asset_id", "change_24h_pct"
    )


def get_top_assets(raw_assets: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` assets per batch by market cap, breaking ties by ascending id."""
    assets = parse_assets(raw_assets).withColumnRenamed("cap", "market_cap_usd")
    return _top_k_per_batch(assets, "asset_id", "market_cap_usd", k)


def get_top_markets(
    raw_markets: DataFrame, k: int, assets: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` markets by volume per asset and batch, breaking ties by ascending ids.

    If ``assets`` is given, only markets matching its (asset, batch) pairs are ranked.
    """
    markets = get_identified_markets(raw_markets)
    if assets is not None:
        asset_keys = assets.select(col("asset_id").alias("base_id"), "batch")
        markets = join_dimension(markets, asset_keys, asset_keys.columns, "left_semi")
    markets = (
        markets.groupBy(*MARKET_KEY, "batch")
        .agg(F.max(struct("volume", "price")).alias("busiest"))
        .select(
            "batch",
            col("base_id").alias("asset_id"),
            "venue_id",
            "quote_id",
            "busiest.*",
        )
    )
    order = [desc("volume"), "venue_id", "quote_id"]
    return top_k_per_group(markets, ASSET_BATCH_KEY, order, k).select(
        "batch", "asset_id", "position", "venue_id", "quote_id", "volume", "price"
    )


def _top_k_per_batch(df: DataFrame, id_col: str, metric_col: str, k: int) -> DataFrame:
    max_per_id = (
        df.groupBy("batch", id_col).agg(F.max(metric_col).alias(metric_col)).dropna()
    )
    ranked = top_k_per_group(max_per_id, ["batch"], [desc(metric_col), id_col], k)
    return ranked.select("batch", "position", id_col, metric_col)
