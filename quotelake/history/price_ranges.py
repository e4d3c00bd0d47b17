"""Incremental history of each asset's USD price range, with support for late-arriving data.

Distinct venue counts are not additive across increments, so each increment is aggregated to one row
per batch, asset and venue and appended to a log. Only the affected date partitions are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quotelake.functions.numbers import gross_margin
from quotelake.sources.schemas import (
    ASSET_COLUMN,
    BATCH_COLUMN,
    LONG,
    DOUBLE,
    RAW_MARKETS,
    VENUE_COLUMN,
)
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import ASSET_BATCH_KEY, get_usd_quotes
from quotelake.sources.updates import (
    Increment,
    append_increment,
    read_increment,
    recompute_changed_partitions,
)

_QUOTE_COUNT = (
    "quote_count",
    LONG,
    "Dollar quotes with a positive price, repeats included",
)
_LOW_PRICE = ("low_price", DOUBLE, "The lowest of those prices")
_HIGH_PRICE = ("high_price", DOUBLE, "The highest of those prices")

VENUE_PRICE_RANGES = TableSpec(
    name="venue_price_ranges",
    layer="state",
    description="What each delivery said about a coin's dollar prices on one venue in one batch.",
    schema=columns(
        BATCH_COLUMN, ASSET_COLUMN, VENUE_COLUMN, _QUOTE_COUNT, _LOW_PRICE, _HIGH_PRICE
    ),
    by_day_of="batch",
)
SPREAD_HISTORY = TableSpec(
    name="spread_history",
    layer="history",
    description="The range of each coin's dollar prices across venues in each batch.",
    schema=columns(
        BATCH_COLUMN,
        ASSET_COLUMN,
        _QUOTE_COUNT,
        ("venue_count", LONG, "Distinct venues behind those quotes"),
        _LOW_PRICE,
        _HIGH_PRICE,
        ("spread", DOUBLE, "Highest price over lowest, minus one"),
    ),
    by_day_of="batch",
)


def add_to_spread_history(dataset: Dataset, raw_markets: Increment) -> None:
    """Add market rows of any age to the history. Applying an increment is idempotent."""
    log_table = dataset.table(VENUE_PRICE_RANGES)
    append_increment(log_table, raw_markets.transformed(_aggregate_venue_ranges))
    recompute_changed_partitions(
        log_table, dataset.table(SPREAD_HISTORY), _aggregate_asset_ranges
    )


def update_spread_history(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Update the spread history with the source's new market rows, and return the full table."""
    dataset = Dataset(spark, location)
    increment = read_increment(source, RAW_MARKETS, dataset.table(VENUE_PRICE_RANGES))
    add_to_spread_history(dataset, increment)
    return dataset.table(SPREAD_HISTORY).read()


def _aggregate_venue_ranges(raw_markets: DataFrame) -> DataFrame:
    return (
        get_usd_quotes(raw_markets)
        .groupBy(*ASSET_BATCH_KEY, "venue_id")
        .agg(
            count("*").alias("quote_count"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )


def _aggregate_asset_ranges(venue_ranges: DataFrame) -> DataFrame:
    return (
        venue_ranges.groupBy(*ASSET_BATCH_KEY)
        .agg(
            F.sum("quote_count").alias("quote_count"),
            count_distinct("venue_id").alias("venue_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .withColumn("spread", gross_margin("high_price", "low_price"))
    )
