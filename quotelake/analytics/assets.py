"""Time series analytics for listed assets.

Each job first aggregates to one row per asset and batch. This bounds each asset's window partition
by the number of batches, regardless of how many raw rows the asset has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    log,
    max_by,
    min_by,
    stddev_samp,
    trunc,
    unix_seconds,
)

from quotelake.functions.clock import SECONDS_PER_DAY, local_day
from quotelake.functions.market import TRENDS, trend
from quotelake.functions.numbers import positive_or_null
from quotelake.operators.stretches import collapse_consecutive_batches
from quotelake.sources.raw import read_assets
from quotelake.sources.typed import ASSET_BATCH_KEY, get_listed_prices, parse_assets


def market_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-batch trend counts, total market cap and volume, and the largest cap share."""
    assets = (
        parse_assets(read_assets(spark, source))
        .groupBy(*ASSET_BATCH_KEY)
        .agg(
            trend(F.max("change")).alias("trend"),
            positive_or_null(F.max("cap")).alias("cap"),
            positive_or_null(F.max("volume")).alias("volume"),
        )
    )
    return assets.groupBy("batch").agg(
        count("*").alias("asset_count"),
        count_if(col("trend") == TRENDS.up).alias("up_count"),
        count_if(col("trend") == TRENDS.down).alias("down_count"),
        count_if(col("trend") == TRENDS.neutral).alias("neutral_count"),
        F.sum("cap").alias("total_cap_usd"),
        F.sum("volume").alias("total_volume_usd"),
        (F.max("cap") / F.sum("cap")).alias("top_cap_share"),
    )


def weekly_asset_candles(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly OHLC candles per asset. Weeks start on Monday in the dashboard's time zone."""
    week_start = trunc(local_day("batch"), "week").alias("week_start")
    return (
        get_listed_prices(read_assets(spark, source))
        .groupBy("asset_id", week_start)
        .agg(
            min_by("price", "batch").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "batch").alias("close_price"),
            count("*").alias("observation_count"),
        )
    )


def rolling_volatility(
    spark: SparkSession, source: str, window_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Compute each asset's log returns and their rolling sample standard deviation.

    This measures the risk of holding the asset while it is transferred between venues.
    """
    asset_window = Window.partitionBy("asset_id").orderBy(unix_seconds("batch"))
    rolling_window = asset_window.rangeBetween(1 - window_seconds, 0)
    return (
        get_listed_prices(read_assets(spark, source))
        .withColumn("log_return", log(col("price") / lag("price").over(asset_window)))
        .select(
            "asset_id",
            "batch",
            "price",
            "log_return",
            count("log_return").over(rolling_window).alias("return_count"),
            stddev_samp("log_return").over(rolling_window).alias("volatility"),
        )
    )


def trend_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each asset's streaks of the same trend. Batches missing the asset do not end a streak."""
    trends = (
        parse_assets(read_assets(spark, source))
        .groupBy(*ASSET_BATCH_KEY)
        .agg(trend(F.max("change")).alias("trend"))
    )
    return collapse_consecutive_batches(trends, ["asset_id"], ["trend"]).select(
        "asset_id",
        "first_batch",
        "last_batch",
        "trend",
        "batch_count",
        isnull("next_batch").alias("is_latest"),
    )
