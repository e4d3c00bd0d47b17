"""Typed tables derived from the market history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when
from pyspark.sql.types import StructField, StructType

from quotelake.functions.numbers import number
from quotelake.functions.text import is_missing
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import filter_without_pushdown
from quotelake.plans.gates import require_row_count
from quotelake.plans.routes import get_usd_markets
from quotelake.plans.venues import get_display_names, with_venue_names
from quotelake.sources.raw import read_history, read_markets
from quotelake.sources.schemas import (
    ASSET_COLUMN,
    BASE_COLUMN,
    BATCH_COLUMN,
    TIMESTAMP,
    DOUBLE,
    QUOTE_COLUMN,
    RAW_MARKETS,
    STRING,
    VENUE_COLUMN,
)
from quotelake.sources.tables import Dataset, Table, TableSpec, columns
from quotelake.sources.typed import (
    ASSET_BATCH_KEY,
    MARKET_KEY,
    get_listed_assets,
    get_priced_markets,
)
from quotelake.sources.updates import (
    Increment,
    merge_increment,
    read_increment,
    overwrite_date_partitions,
)
from quotelake.workspace import run_concurrently

# Numeric market columns. The price is required; the other two may be missing.
MARKET_NUMBERS = ("price_quote", "volume_usd_24h", "volume_percent")

ENRICHED_MARKETS = TableSpec(
    name="enriched_markets",
    layer="history",
    description="Every dollar quote of a listed coin, typed and with its venue's display name.",
    schema=columns(
        BATCH_COLUMN,
        ASSET_COLUMN,
        VENUE_COLUMN,
        ("venue_name", STRING, "The venue's newest display name"),
        QUOTE_COLUMN,
        ("price", DOUBLE, "Dollar price; may be null, zero or negative"),
        ("volume", DOUBLE, "Dollars traded in the last 24 hours"),
    ),
    by_day_of="batch",
)
TYPED_MARKETS = TableSpec(
    name="typed_markets",
    layer="history",
    description="The raw market rows whose numbers could be converted.",
    schema=StructType(
        [
            (
                StructField(field.name, DOUBLE, True, field.metadata)
                if field.name in MARKET_NUMBERS
                else field
            )
            for field in RAW_MARKETS.schema
        ]
    ),
    by_day_of="batch_ts",
)
QUARANTINED_MARKETS = TableSpec(
    name="quarantined_markets",
    layer="history",
    description="The raw market rows whose numbers could not be converted, unchanged.",
    schema=StructType(
        [
            *RAW_MARKETS.schema,
            *columns(("bad_columns", STRING, "The columns at fault, with commas")),
        ]
    ),
    by_day_of="batch_ts",
)
CURRENT_MARKETS = TableSpec(
    name="current_markets",
    layer="history",
    description="The last known price and volume of every market that ever had a price.",
    schema=columns(
        VENUE_COLUMN,
        BASE_COLUMN,
        QUOTE_COLUMN,
        ("price", DOUBLE, "The newest positive price, in units of the quote"),
        ("volume", DOUBLE, "Dollars traded in the 24 hours before that price"),
        ("first_seen", TIMESTAMP, "The first run with a positive price"),
        ("last_seen", TIMESTAMP, "The last run with a positive price"),
    ),
)


def enrich_market_history(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write typed USD quotes with venue display names, for assets listed in the same batch.

    A rerun overwrites the partitions it covers: all of them, or those from UTC date ``since`` on.
    """
    assets, venues, markets = read_history(spark, source).since(since)
    listed_df = join_dimension(
        get_usd_markets(markets),
        get_listed_assets(assets),
        ASSET_BATCH_KEY,
        "left_semi",
    )
    table = Dataset(spark, location).table(ENRICHED_MARKETS)
    return overwrite_date_partitions(
        table, with_venue_names(listed_df, get_display_names(venues)), covering=markets
    )


def split_valid_and_quarantined(raw_markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with numeric columns parsed, and invalid rows as is with ``bad_columns``."""
    parsed_cols = {name: col(f"{name}_number") for name in MARKET_NUMBERS}

    def flag_invalid_column(name: str) -> Column:
        is_allowed_null = lit(False) if name == "price_quote" else is_missing(name)
        return when(parsed_cols[name].isNull() & ~is_allowed_null, name)

    flagged_df = raw_markets.withColumns(
        {f"{name}_number": number(name) for name in MARKET_NUMBERS}
    ).withColumn(
        "bad_columns", concat_ws(",", *map(flag_invalid_column, MARKET_NUMBERS))
    )
    is_valid = col("bad_columns") == ""
    typed_df = filter_without_pushdown(flagged_df, is_valid).withColumns(parsed_cols)
    return (
        typed_df.select(*TYPED_MARKETS.schema.names),
        filter_without_pushdown(flagged_df, ~is_valid).select(
            *QUARANTINED_MARKETS.schema.names
        ),
    )


def quarantine_market_numbers(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the market history with numeric columns parsed, and return the quarantined rows.

    Neither table changes unless their combined row count matches the input row count.
    """
    markets = read_markets(spark, source)
    dataset = Dataset(spark, location)
    tables = dataset.table(TYPED_MARKETS), dataset.table(QUARANTINED_MARKETS)
    df_by_table = dict(zip(tables, split_valid_and_quarantined(markets)))
    typed, quarantined = run_concurrently(
        spark, lambda table: table.stage(df_by_table[table], shuffle=False), tables
    )
    require_row_count(
        RAW_MARKETS.name, markets.count(), typed.row_count + quarantined.row_count
    )
    for table, staged in zip(tables, (typed, quarantined)):
        table.replace_days({*typed.days, *quarantined.days}, staged)
    return tables[1].read_staged(quarantined)


def merge_markets(target: Table, raw_markets: Increment) -> None:
    """Upsert markets into the target table. An older row never overwrites a newer one."""
    merge_increment(
        target, raw_markets.transformed(_to_observations), _get_latest_observations
    )


def merge_current_markets(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Upsert the source's new market rows into the table of last known prices, and return it."""
    target = Dataset(spark, location).table(CURRENT_MARKETS)
    merge_markets(target, read_increment(source, RAW_MARKETS, target))
    return target.read()


def _to_observations(raw_markets: DataFrame) -> DataFrame:
    timestamp_cols = [
        col("batch_ts").alias(name) for name in ("first_seen", "last_seen")
    ]
    return get_priced_markets(raw_markets).select(
        *MARKET_KEY, "price", "volume", *timestamp_cols
    )


def _get_latest_observations(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "price", "volume"))
    return (
        sightings.groupBy(*MARKET_KEY)
        .agg(latest.alias("newest"), F.min("first_seen").alias("first_seen"))
        .select(*MARKET_KEY, "first_seen", "newest.*")
    )
