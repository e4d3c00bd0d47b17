"""Market-wide rollups and approximate aggregates per batch or day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from quotelake.analytics.spreads import compute_asset_spreads
from quotelake.functions.clock import utc_day
from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import INGEST_DATE
from quotelake.sources.raw import read_markets
from quotelake.sources.schemas import BINARY, LONG, DATE, RAW_MARKETS
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import MARKET_KEY, get_usd_quotes, get_identified_markets
from quotelake.sources.updates import append_increment, read_increment

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Each group has one market per quote, so a hot asset, venue or batch does not cause skew.
_VENUE_ASSET_KEY = ["base_id", "venue_id", "batch"]
# Rollup tasks aggregate their rows more than once, so each gets a fraction of an input split.
_TASKS_PER_SPLIT = 4

DAILY_MARKET_SKETCHES = TableSpec(
    name="daily_market_sketches",
    layer="history",
    description="A small summary of each day's distinct markets that can be combined with others.",
    schema=columns(
        (INGEST_DATE, DATE, "The UTC day"),
        ("row_count", LONG, "Market rows that name their venue, base and quote"),
        ("markets", BINARY, "HyperLogLog sketch of the distinct markets"),
    ),
    by_day_of=INGEST_DATE,
)


def volume_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each batch's USD volume by venue and quote, by venue, by quote, and in total.

    Id columns that are rolled up at a given level contain an empty string.
    """
    traded_markets = get_identified_markets(
        read_markets(spark, source), col("volume") > 0
    )
    num_partitions = max(1, _TASKS_PER_SPLIT * traded_markets.rdd.getNumPartitions())
    markets = (
        traded_markets.repartition(num_partitions, *_VENUE_ASSET_KEY)
        .groupBy("batch", *MARKET_KEY)
        .agg(F.max("volume").alias("volume"))
    )
    id_cols = ["venue_id", "quote_id"]
    return (
        union_by_name([_rollup_within_venues(markets), _rollup_across_venues(markets)])
        .fillna("", id_cols)
        .select("batch", "level", *id_cols, "market_count", "asset_count", "volume_usd")
    )


def approx_spread_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 spread, for setting alert thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "spread", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_asset_spreads(get_usd_quotes(read_markets(spark, source)))
        .groupBy(utc_day("batch").alias(INGEST_DATE))
        .agg(
            count("*").alias("spread_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_distinct_markets(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct market counts.

    New market rows are stored as one HyperLogLog sketch per day. All counts come from the sketches.
    """
    table = Dataset(spark, location).table(DAILY_MARKET_SKETCHES)
    increment = read_increment(source, RAW_MARKETS, table)
    append_increment(table, increment.transformed(_build_daily_sketches), shuffle=False)

    def estimate_rolling_count(start_offset: int) -> Column:
        window = Window.orderBy(unix_date(INGEST_DATE)).rangeBetween(start_offset, 0)
        return hll_sketch_estimate(hll_union_agg("markets").over(window))

    return _combine_sketches(table.read()).select(
        INGEST_DATE,
        "row_count",
        hll_sketch_estimate("markets").alias("day_markets"),
        estimate_rolling_count(-6).alias("week_markets"),
        estimate_rolling_count(Window.unboundedPreceding).alias("total_markets"),
    )


def _rollup_within_venues(markets: DataFrame) -> DataFrame:
    """Aggregate the ``venue_quote`` and ``venue`` levels without a distinct count of asset ids.

    Assets are unique within a quote. Across quotes, only each asset's first row is counted.
    """
    is_first = (
        row_number().over(Window.partitionBy(*_VENUE_ASSET_KEY).orderBy("quote_id"))
        == 1
    )
    keys = ["batch", "venue_id", "quote_id"]
    is_quote_level = grouping("quote_id") == 0
    return (
        markets.withColumn("is_first", is_first)
        .groupingSets([keys, ["batch", "venue_id"]], *keys)
        .agg(
            when(is_quote_level, "venue_quote").otherwise("venue").alias("level"),
            count("*").alias("market_count"),
            count_if(is_quote_level | col("is_first")).alias("asset_count"),
            F.sum("volume").alias("volume_usd"),
        )
    )


def _rollup_across_venues(markets: DataFrame) -> DataFrame:
    """Aggregate the ``quote`` and ``total`` levels, pre-aggregating by trading pair."""
    keys = ["batch", "quote_id"]
    is_quote_level = grouping("quote_id") == 0
    pairs = markets.groupBy(*keys, "base_id").agg(
        count("*").alias("market_count"), F.sum("volume").alias("volume")
    )
    # Assets are already unique within a quote, so that level does not need to shuffle their ids.
    distinct_assets = count_distinct(when(~is_quote_level, col("base_id")))
    return pairs.groupingSets([keys, ["batch"]], *keys).agg(
        when(is_quote_level, "quote").otherwise("total").alias("level"),
        F.sum("market_count").alias("market_count"),
        when(is_quote_level, count("*"))
        .otherwise(distinct_assets)
        .alias("asset_count"),
        F.sum("volume").alias("volume_usd"),
    )


def _build_daily_sketches(raw_markets: DataFrame) -> DataFrame:
    return (
        get_identified_markets(raw_markets)
        .groupBy(utc_day("batch_ts").alias(INGEST_DATE))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*MARKET_KEY), _HLL_LG_CONFIG_K).alias("markets"),
        )
    )


def _combine_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(INGEST_DATE).agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("markets").alias("markets")
    )
