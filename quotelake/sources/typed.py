"""Typed views of the raw tables, with cleaned ids, numbers and batches, used as job inputs.

Spark prunes the columns that a job does not use. Prefer passing filters on those columns to the
view, which applies them without parsing any string twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.functions.clock import batch_of
from quotelake.functions.columns import all_not_null
from quotelake.functions.market import is_dollar
from quotelake.functions.numbers import number
from quotelake.functions.text import clean_id
from quotelake.operators.shaping import filter_without_pushdown

MARKET_KEY = ["venue_id", "base_id", "quote_id"]
# The id comes first because Spark sorts by a prefix of the first key, and a task sees few batches.
ASSET_BATCH_KEY = ["asset_id", "batch"]


def parse_markets(raw_markets: DataFrame, *conditions: Column) -> DataFrame:
    """Parse markets into cleaned ids, ``price`` and ``volume``, keeping raw venue and base ids."""
    parsed = raw_markets.select(
        batch_of().alias("batch"),
        "batch_ts",
        *[clean_id(name).alias(name) for name in MARKET_KEY],
        number("price_quote").alias("price"),
        number("volume_usd_24h").alias("volume"),
        col("venue_id").alias("raw_venue_id"),
        col("base_id").alias("raw_base_id"),
    )
    return filter_without_pushdown(parsed, *conditions)


def get_identified_markets(raw_markets: DataFrame, *conditions: Column) -> DataFrame:
    """Return parsed market rows with non-null venue, base and quote ids."""
    return parse_markets(raw_markets.filter(all_not_null(*MARKET_KEY)), *conditions)


def get_priced_markets(raw_markets: DataFrame, *conditions: Column) -> DataFrame:
    """Return parsed market rows with non-null ids and a positive price."""
    return get_identified_markets(raw_markets, col("price") > 0, *conditions)


def get_usd_quotes(raw_markets: DataFrame, *conditions: Column) -> DataFrame:
    """Return priced market rows quoted in USD, with ``base_id`` renamed to ``asset_id``."""
    quotes = get_priced_markets(raw_markets, is_dollar("quote_id"), *conditions)
    return quotes.withColumnRenamed("base_id", "asset_id")


def parse_assets(raw_assets: DataFrame, *conditions: Column) -> DataFrame:
    """Parse ``price``, ``cap``, ``supply``, ``volume`` and ``change`` for assets with an id."""
    parsed = raw_assets.filter(all_not_null("asset_id")).select(
        batch_of().alias("batch"),
        clean_id("asset_id").alias("asset_id"),
        "asset_name",
        "symbol",
        number("price_usd").alias("price"),
        number("market_cap_usd").alias("cap"),
        number("supply").alias("supply"),
        number("volume_usd_24h").alias("volume"),
        number("change_percent_24h").alias("change"),
    )
    return filter_without_pushdown(parsed, *conditions)


def get_listed_assets(raw_assets: DataFrame, *raw_columns: str) -> DataFrame:
    """Return the distinct combinations of batch, asset id and any given raw columns."""
    return (
        raw_assets.filter(all_not_null("asset_id"))
        .select(
            batch_of().alias("batch"),
            clean_id("asset_id").alias("asset_id"),
            *raw_columns,
        )
        .distinct()
    )


def get_listed_prices(raw_assets: DataFrame, output_column: str = "price") -> DataFrame:
    """Return the highest positive listed price per asset and batch."""
    max_prices = (
        parse_assets(raw_assets)
        .groupBy(*ASSET_BATCH_KEY)
        .agg(F.max("price").alias(output_column))
    )
    return max_prices.filter(col(output_column) > 0)


def parse_venues(raw_venues: DataFrame) -> DataFrame:
    """Drop venue rows with a null id, clean the id and add the ``batch`` column."""
    valid_venues = raw_venues.filter(all_not_null("venue_id"))
    return valid_venues.withColumns(
        {"venue_id": clean_id("venue_id"), "batch": batch_of()}
    )
