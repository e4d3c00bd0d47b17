"""Plausibility checks for numeric values that parse successfully but may be wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from quotelake.functions.numbers import positive_or_null, number
from quotelake.operators.joins import join_dimension
from quotelake.operators.robust import aggregate_with_median, with_group_median
from quotelake.operators.stretches import collapse_consecutive_batches
from quotelake.sources.raw import read_assets, read_history, read_markets
from quotelake.sources.typed import (
    ASSET_BATCH_KEY,
    MARKET_KEY,
    get_usd_quotes,
    get_identified_markets,
    get_listed_prices,
    get_priced_markets,
    parse_assets,
    parse_venues,
)
from quotelake.workspace import materialize


def market_cap_check(
    spark: SparkSession, source: str, low: float = 0.99, high: float = 1.01
) -> DataFrame:
    """Return asset rows where market cap / (price * supply) is below ``low`` or above ``high``."""
    has_valid_inputs = (col("cap") > 0) & (col("price") > 0) & (col("supply") > 0)
    ratio = try_divide("cap", col("price") * col("supply"))
    return parse_assets(
        read_assets(spark, source), has_valid_inputs & ~ratio.between(low, high)
    ).select(
        "batch",
        "asset_id",
        col("cap").alias("market_cap_usd"),
        col("price").alias("price_usd"),
        "supply",
        ratio.alias("ratio"),
    )


def price_outliers(
    spark: SparkSession,
    source: str,
    low: float = 0.8,
    high: float = 1.25,
    min_quotes: int = 3,
) -> DataFrame:
    """Return USD quotes far from their asset's batch median, the usual cause of extreme spreads.

    Groups with fewer than ``min_quotes`` quotes are too small to identify outliers and are skipped.
    """
    quotes_df = get_usd_quotes(read_markets(spark, source)).select(
        "batch", "asset_id", "venue_id", "quote_id", "price"
    )
    return (
        with_group_median(
            materialize(quotes_df), ASSET_BATCH_KEY, "price", "median_price"
        )
        .withColumn("ratio", try_divide("price", "median_price"))
        .filter((col("group_size") >= min_quotes) & ~col("ratio").between(low, high))
        .drop("group_size")
    )


def frozen_quotes(
    spark: SparkSession, source: str, min_observations: int = 4
) -> DataFrame:
    """Return intervals in which a market's price did not change, a sign of a stale feed.

    Batches in which the market is missing do not end an interval.
    """
    observations_df = (
        get_priced_markets(read_markets(spark, source))
        .groupBy(*MARKET_KEY, "batch")
        .agg(F.max("price").alias("price"))
    )
    return (
        collapse_consecutive_batches(observations_df, MARKET_KEY, ["price"])
        .withColumnRenamed("batch_count", "observation_count")
        .filter(col("observation_count") >= min_observations)
        .select(*MARKET_KEY, "first_batch", "last_batch", "observation_count", "price")
    )


def dollar_peg_check(
    spark: SparkSession, source: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate the value of each USD quote currency per batch and check that it holds its peg.

    Routes value every USD quote currency at one dollar, so a depegged stablecoin creates a false
    spread on all assets that trade against it. ``implied_value`` is the median ratio of listed
    price to quoted price.
    """
    assets_df, _, markets_df = read_history(spark, source)
    joined_df = join_dimension(
        get_usd_quotes(markets_df),
        get_listed_prices(assets_df, "listed"),
        ASSET_BATCH_KEY,
    )
    group_keys = ["batch", "quote_id"]
    quote_count = count("*").alias("quote_count")
    ratios_df = materialize(
        joined_df.select(*group_keys, (col("listed") / col("price")).alias("value"))
    )
    return aggregate_with_median(
        ratios_df, group_keys, "value", "implied_value", [quote_count]
    ).withColumn("holds_peg", F.abs(col("implied_value") - 1) <= tolerance)


def venue_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each listed venue's reported pairs and volume with the markets fetched per batch.

    A low ``volume_share`` means that routes through the venue are being missed; a value above 1
    means that the source data is inconsistent.
    """
    _, venues_df, markets_df = read_history(spark, source)
    join_keys = ["batch", "venue_id"]
    stated_df = (
        parse_venues(venues_df)
        .groupBy(*join_keys)
        .agg(
            F.max(number("trading_pairs")).alias("stated_pairs"),
            F.max(number("volume_usd")).alias("stated_volume"),
        )
    )
    fetched_df = (
        get_identified_markets(markets_df)
        .groupBy(*MARKET_KEY, "batch")
        .agg(positive_or_null(F.max("volume")).alias("volume"))
        .groupBy(*join_keys)
        .agg(count("*").alias("fetched_pairs"), F.sum("volume").alias("fetched_volume"))
    )
    return (
        stated_df.join(fetched_df, join_keys, "left")
        .fillna(0, ["fetched_pairs", "fetched_volume"])
        .withColumn(
            "volume_share", col("fetched_volume") / positive_or_null("stated_volume")
        )
    )
