"""Specs for the landing table, the three raw tables and the two refined tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quotelake.sources.tables import TableSpec, columns

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INTEGER = IntegerType()
TIMESTAMP = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()

RUN_COLUMN = ("batch_ts", TIMESTAMP, "Start of the run that fetched the row")
BATCH_COLUMN = ("batch", TIMESTAMP, "Start of the run, cut to the second")
ASSET_COLUMN = ("asset_id", STRING, "The coin's id, trimmed and lower-cased")
VENUE_COLUMN = ("venue_id", STRING, "The venue's id, trimmed and lower-cased")
BASE_COLUMN = ("base_id", STRING, "Id of the asset bought, trimmed and lower-cased")
QUOTE_COLUMN = ("quote_id", STRING, "Id of what pays for it, trimmed and lower-cased")
_BATCH_LOCAL_COLUMN = (
    "batch_local",
    TimestampNTZType(),
    "The batch on the dashboard's clock",
)

API_PAGES = TableSpec(
    name="api_pages",
    layer="landing",
    description="Responses of the coin-market API as they landed.",
    schema=columns(
        ("page_id", LONG, "Tells responses apart; says nothing about time"),
        ("endpoint", STRING, "What was asked for: assets, exchanges or markets"),
        ("requested_id", STRING, "The asset whose markets were asked for"),
        ("http_status", INTEGER, "Status of the response"),
        ("body", STRING, "Text of the response"),
        RUN_COLUMN,
    ),
    by_day_of="batch_ts",
)

RAW_ASSETS = TableSpec(
    name="raw_assets",
    layer="raw",
    description="Coins as each run listed them, every value kept as text.",
    schema=columns(
        ("asset_id", STRING, "The coin's id at the source"),
        ("asset_rank", STRING, "Rank as the source states it"),
        ("symbol", STRING, "Ticker; different coins may share one"),
        ("asset_name", STRING, "Trade name"),
        ("supply", STRING, "Coins in circulation"),
        ("max_supply", STRING, "Most coins there can ever be"),
        ("market_cap_usd", STRING, "Stated dollar value of the coins in circulation"),
        ("volume_usd_24h", STRING, "Dollars traded in the last 24 hours"),
        ("price_usd", STRING, "The source's listed dollar price"),
        ("change_percent_24h", STRING, "Price change over 24 hours, in percent"),
        ("vwap_24h", STRING, "Volume-weighted price over 24 hours"),
        ("explorer", STRING, "Link to a block explorer"),
        RUN_COLUMN,
    ),
    by_day_of="batch_ts",
)

RAW_VENUES = TableSpec(
    name="raw_venues",
    layer="raw",
    description="Exchanges as each run listed them, every value kept as text.",
    schema=columns(
        ("venue_id", STRING, "The venue's id at the source"),
        ("venue_name", STRING, "Trade name"),
        ("venue_rank", STRING, "Rank as the source states it"),
        ("percent_total_volume", STRING, "Stated share of world volume, in percent"),
        ("volume_usd", STRING, "Dollars traded"),
        ("trading_pairs", STRING, "Stated number of pairs"),
        ("socket", STRING, "Whether the venue has a live feed"),
        ("venue_url", STRING, "Web site"),
        ("updated", STRING, "The source's last update, in epoch milliseconds"),
        RUN_COLUMN,
    ),
    by_day_of="batch_ts",
)

RAW_MARKETS = TableSpec(
    name="raw_markets",
    layer="raw",
    description="Trading pairs per venue as each run fetched them, every value kept as text.",
    schema=columns(
        ("venue_id", STRING, "Where the pair trades"),
        ("base_id", STRING, "Id of the asset bought"),
        ("quote_id", STRING, "Id of what pays for it"),
        ("base_symbol", STRING, "Ticker of the base"),
        ("quote_symbol", STRING, "Ticker of the quote"),
        ("volume_usd_24h", STRING, "Dollars traded in this pair in the last 24 hours"),
        ("price_quote", STRING, "Price of one base in units of the quote"),
        ("volume_percent", STRING, "Stated share of the venue's volume, in percent"),
        RUN_COLUMN,
    ),
    by_day_of="batch_ts",
)

BEST_SPREAD = TableSpec(
    name="best_spread",
    layer="refined",
    description="Where each coin was cheapest and dearest in dollars in the newest batch.",
    schema=columns(
        ASSET_COLUMN,
        ("asset_name", STRING, "The coin's display name"),
        ("buy_venue", STRING, "Display name of the cheapest venue"),
        ("buy_price", DOUBLE, "Dollar price at the cheapest venue"),
        ("sell_venue", STRING, "Display name of the dearest venue"),
        ("sell_price", DOUBLE, "Dollar price at the dearest venue"),
        ("spread", DOUBLE, "Sell price over buy price, minus one"),
        (
            "bottleneck_volume",
            DOUBLE,
            "The smaller of the two markets' 24-hour dollar volumes",
        ),
        BATCH_COLUMN,
        _BATCH_LOCAL_COLUMN,
    ),
    cluster_keys=("asset_id", "asset_name", "buy_venue", "sell_venue"),
)

MARKET_OVERVIEW = TableSpec(
    name="market_overview",
    layer="refined",
    description="The coins of the newest batch, typed, cleaned and labelled with their trend.",
    schema=columns(
        ASSET_COLUMN,
        ("asset_name", STRING, "The coin's display name"),
        ("symbol", STRING, "Ticker, trimmed and upper-cased"),
        ("price_usd", DOUBLE, "The source's listed dollar price"),
        ("market_cap_usd", DOUBLE, "Stated dollar value of the coins in circulation"),
        ("volume_24h_usd", DOUBLE, "Dollars traded in the last 24 hours"),
        ("change_24h_pct", DOUBLE, "Price change over 24 hours, in percent"),
        ("vwap_24h", DOUBLE, "Volume-weighted price over 24 hours"),
        ("trend", STRING, "Alta for a rise, Baixa for a fall, otherwise Neutro"),
        BATCH_COLUMN,
        _BATCH_LOCAL_COLUMN,
    ),
    cluster_keys=("asset_id", "asset_name"),
)

RAW_TABLES = (RAW_ASSETS, RAW_VENUES, RAW_MARKETS)
REFINED_TABLES = (BEST_SPREAD, MARKET_OVERVIEW)


def get_string_columns(spec: TableSpec) -> list[str]:
    """Return a table's string column names: for a raw table, all except ``batch_ts``."""
    return [field.name for field in spec.schema if field.dataType == STRING]
