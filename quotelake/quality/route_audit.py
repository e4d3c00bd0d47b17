"""Audit why markets, assets and batches were included in or excluded from published routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quotelake.functions.market import is_dollar
from quotelake.functions.numbers import positive_or_null
from quotelake.operators.joins import join_dimension
from quotelake.operators.snapshots import get_common_batches
from quotelake.plans.gates import EMPTY_RESULT, OK
from quotelake.plans.routes import (
    get_usd_markets,
    past_routes,
    rejection,
    find_route_legs,
)
from quotelake.plans.venues import get_display_names, with_venue_names
from quotelake.sources.raw import read_history, read_snapshot
from quotelake.sources.typed import ASSET_BATCH_KEY, get_listed_assets, parse_markets


def market_row_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count each batch's market rows by outcome: ``usable`` or the first rejection reason."""
    assets_df, _, markets_df = read_history(spark, source)
    row_outcome = (
        when(~is_dollar("quote_id").eqNullSafe(True), "other_quote")
        .when(positive_or_null("price").isNull(), "bad_price")
        .when(isnull("venue_id"), "no_venue")
        .otherwise("usable")
    )
    per_asset_df = (
        parse_markets(markets_df)
        .groupBy(
            "batch", col("base_id").alias("asset_id"), row_outcome.alias("outcome")
        )
        .count()
    )
    listed_df = get_listed_assets(assets_df).withColumn("is_listed", lit(True))
    resolved_outcome = when(col("is_listed"), col("outcome")).otherwise("unknown_asset")
    per_batch_df = (
        join_dimension(per_asset_df, listed_df, ASSET_BATCH_KEY, "left")
        .groupBy("batch", resolved_outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
    )
    # In a batch without assets every row is already unknown_asset, so relabeling is sufficient.
    asset_batches_df = get_common_batches(assets_df).withColumn("has_assets", lit(True))
    return per_batch_df.join(asset_batches_df, "batch", "left").select(
        "batch",
        when(col("has_assets"), col("outcome"))
        .otherwise("no_asset_batch")
        .alias("outcome"),
        "row_count",
        (col("row_count") / F.sum("row_count").over(Window.partitionBy("batch"))).alias(
            "share"
        ),
    )


def route_rejection_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return the first rejection reason per asset in the latest batch, or ``route`` if accepted."""
    assets_df, venues_df, markets_df = read_snapshot(spark, source)
    counts_df = (
        parse_markets(markets_df)
        .groupBy("batch", col("base_id").alias("asset_id"))
        .agg(
            count("*").alias("market_count"),
            count_if(is_dollar("quote_id")).alias("dollar_count"),
        )
    )
    legs_df = find_route_legs(
        with_venue_names(get_usd_markets(markets_df), get_display_names(venues_df))
    )
    reason = (
        when(col("market_count") == 0, "no_markets")
        .when(col("dollar_count") == 0, "no_dollar_market")
        .otherwise(coalesce(rejection(), lit("route")))
    )
    return (
        get_listed_assets(assets_df)
        .join(counts_df, ASSET_BATCH_KEY, "left")
        .join(legs_df, ASSET_BATCH_KEY, "left")
        .fillna(0, ["market_count", "dollar_count"])
        .select("asset_id", "market_count", "dollar_count", reason.alias("reason"))
    )


def replay_publish_gates(spark: SparkSession, source: str) -> DataFrame:
    """Replay the empty-result gate on each batch's routes and report which batch was then live."""
    history = read_history(spark, source)
    counts_df = (
        past_routes(history).groupBy("batch").agg(count("*").alias("route_count"))
    )
    has_routes = col("route_count") > 0
    last_published = F.max(when(has_routes, struct("batch", "route_count"))).over(
        Window.orderBy("batch")
    )
    return (
        get_common_batches(history.assets)
        .join(counts_df, "batch", "left")
        .select(
            "batch",
            zeroifnull("route_count").alias("route_count"),
            when(has_routes, OK).otherwise(EMPTY_RESULT).alias("verdict"),
            last_published["batch"].alias("live_batch"),
            zeroifnull(last_published["route_count"]).alias("live_rows"),
        )
    )
