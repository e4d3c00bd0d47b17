"""Identifier checks: duplicate keys, unknown venues and ticker collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from quotelake.functions.clock import batch_of
from quotelake.functions.columns import all_not_null, first_by, desc_key, asc_key
from quotelake.functions.text import clean_id, clean_symbol, is_missing, name_from_id
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.plans.venues import get_latest_names
from quotelake.sources.raw import read_history, read_markets, read_snapshot, read_venues
from quotelake.sources.schemas import (
    RAW_ASSETS,
    RAW_MARKETS,
    RAW_VENUES,
    get_string_columns,
)
from quotelake.sources.tables import TableSpec
from quotelake.sources.typed import parse_assets, parse_markets

# Each raw table's expected unique key within a batch, mapping output names to raw column names.
_KEYS = {
    RAW_ASSETS.name: {"asset_id": "asset_id"},
    RAW_VENUES.name: {"venue_id": "venue_id"},
    RAW_MARKETS.name: {
        "asset_id": "base_id",
        "venue_id": "venue_id",
        "quote_id": "quote_id",
    },
}


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Return keys that occur more than once in a batch.

    ``version_count`` is 1 for exact duplicates and higher for conflicting rows. ID columns that
    are not part of a table's key are filled with an empty string.
    """
    id_columns = list(_KEYS[RAW_MARKETS.name])
    duplicates_df = union_by_name(
        _find_duplicate_keys(spec, df, _KEYS[spec.name])
        for spec, df in read_history(spark, source).with_specs()
    )
    return duplicates_df.fillna("", id_columns).select(
        "table_name", "batch", *id_columns, "row_count", "version_count"
    )


def unknown_venues(spark: SparkSession, source: str) -> DataFrame:
    """Return venues in the market data whose display name would be derived from their ID.

    An ``unlisted`` venue never appeared in a listing; an ``unnamed`` one has no name in its latest.
    """
    venue_stats_df = (
        parse_markets(read_markets(spark, source).filter(all_not_null("venue_id")))
        .groupBy("venue_id")
        .agg(
            count("*").alias("market_rows"),
            count_distinct("base_id").alias("asset_count"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
    )
    listed_df = get_latest_names(read_venues(spark, source)).withColumn(
        "is_listed", lit(True)
    )
    return (
        venue_stats_df.join(listed_df, "venue_id", "left")
        .filter(isnull("venue_name"))
        .select(
            "venue_id",
            when(col("is_listed"), "unnamed").otherwise("unlisted").alias("reason"),
            name_from_id("venue_id").alias("fallback_name"),
            "market_rows",
            "asset_count",
            "first_batch",
            "last_batch",
        )
    )


def ticker_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Return assets that share a ticker in the latest batch, identifying the largest by market cap.

    An order placed by ticker is likely to buy the largest asset, even if the route was for another.
    """
    assets_df = (
        parse_assets(read_snapshot(spark, source).assets, ~is_missing("symbol"))
        .groupBy(clean_symbol("symbol").alias("symbol"), "asset_id")
        .agg(F.max("cap").alias("market_cap_usd"))
    )
    largest_asset_id = first_by(
        "asset_id", desc_key("market_cap_usd"), asc_key("asset_id")
    )
    tickers_df = assets_df.groupBy("symbol").agg(
        count("*").alias("holder_count"), largest_asset_id.alias("largest_holder_id")
    )
    return join_dimension(
        assets_df, tickers_df.filter(col("holder_count") > 1), ["symbol"]
    )


def _find_duplicate_keys(
    spec: TableSpec, df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    value_columns = [
        name for name in get_string_columns(spec) if name not in key_mapping.values()
    ]
    id_columns = [
        clean_id(raw_name).alias(name) for name, raw_name in key_mapping.items()
    ]
    return (
        df.filter(all_not_null(*key_mapping.values()))
        .groupBy(batch_of().alias("batch"), *id_columns, *value_columns)
        .count()
        .groupBy("batch", *key_mapping)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
        .withColumn("table_name", lit(spec.name))
    )
