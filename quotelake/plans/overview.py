"""The market overview: asset rows cleaned, typed and labelled with their trend."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions.clock import LOCAL_ZONE, batch_of, local_clock
from quotelake.functions.market import TRENDS, TrendLabels, trend
from quotelake.functions.numbers import number
from quotelake.functions.text import clean_id, clean_symbol, title_case, trimmed
from quotelake.sources.schemas import MARKET_OVERVIEW

# Maps each numeric column of the overview to its raw source column.
OVERVIEW_NUMERIC_COLUMNS = {
    "price_usd": "price_usd",
    "market_cap_usd": "market_cap_usd",
    "volume_24h_usd": "volume_usd_24h",
    "change_24h_pct": "change_percent_24h",
    "vwap_24h": "vwap_24h",
}
# All the raw columns that the overview reads.
OVERVIEW_INPUT_COLUMNS = (
    "asset_id",
    "asset_name",
    "symbol",
    *OVERVIEW_NUMERIC_COLUMNS.values(),
    "batch_ts",
)


def overview_rows(
    raw_assets: DataFrame, labels: TrendLabels = TRENDS, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one ``market_overview`` row per raw asset row, keeping duplicates and null ids."""
    typed_assets = raw_assets.select(
        clean_id("asset_id").alias("asset_id"),
        trimmed("asset_name").alias("asset_name"),
        clean_symbol("symbol").alias("symbol"),
        *[
            number(raw_name).alias(name)
            for name, raw_name in OVERVIEW_NUMERIC_COLUMNS.items()
        ],
        batch_of().alias("batch"),
    )
    return typed_assets.withColumns(
        {
            "asset_name": title_case("asset_name"),
            "trend": trend("change_24h_pct", labels),
            "batch_local": local_clock("batch", time_zone),
        }
    ).select(*MARKET_OVERVIEW.schema.names)
