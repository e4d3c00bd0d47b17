"""Asset name and ticker history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quotelake.functions.text import clean_symbol, is_missing, trimmed
from quotelake.operators.stretches import collapse_consecutive_batches
from quotelake.sources.raw import read_assets
from quotelake.sources.schemas import ASSET_COLUMN, TIMESTAMP, INTEGER, STRING
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import ASSET_BATCH_KEY, parse_assets

ASSET_VERSIONS = TableSpec(
    name="asset_versions",
    layer="history",
    description="The periods in which each coin went by one name and ticker.",
    schema=columns(
        ASSET_COLUMN,
        ("version", INTEGER, "Counts the coin's versions from 1"),
        ("asset_name", STRING, "Trade name, trimmed"),
        ("symbol", STRING, "Ticker, trimmed and upper-cased"),
        ("valid_from", TIMESTAMP, "The version's first batch"),
        (
            "valid_to",
            TIMESTAMP,
            "The next version's first batch; null for the current one",
        ),
    ),
)


def build_name_versions(raw_assets: DataFrame) -> DataFrame:
    """Build one row per asset and contiguous period with the same name and ticker.

    Rows missing either value are ignored, and absence from a batch does not end a version.
    Conflicts within a batch resolve to the lexicographically smallest name and ticker.
    """
    valid_assets = parse_assets(
        raw_assets, ~is_missing("asset_name") & ~is_missing("symbol")
    )
    label = struct(
        trimmed("asset_name").alias("asset_name"),
        clean_symbol("symbol").alias("symbol"),
    )
    deduplicated = valid_assets.groupBy(*ASSET_BATCH_KEY).agg(
        F.min(label).alias("label")
    )
    batch_names = deduplicated.select(*ASSET_BATCH_KEY, "label.*")
    return collapse_consecutive_batches(
        batch_names, ["asset_id"], ["asset_name", "symbol"]
    ).select(
        "asset_id",
        col("ordinal").alias("version"),
        "asset_name",
        "symbol",
        col("first_batch").alias("valid_from"),
        col("next_batch").alias("valid_to"),
    )


def asset_name_history(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild and return the table of asset name and ticker versions."""
    table = Dataset(spark, location).table(ASSET_VERSIONS)
    table.replace(table.stage(build_name_versions(read_assets(spark, source))))
    return table.read()
