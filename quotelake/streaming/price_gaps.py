"""Alerts on USD quotes that deviate from the listed price in the same snapshot.

The two feeds are joined through a state table instead of a stream-stream join, which would need
unbounded state for both feeds and could not split the skewed key of a widely traded asset.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lit, log
from pyspark.sql.types import StructType

from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.sources.schemas import (
    ASSET_COLUMN,
    BATCH_COLUMN,
    DOUBLE,
    QUOTE_COLUMN,
    RAW_ASSETS,
    RAW_MARKETS,
    VENUE_COLUMN,
)
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import ASSET_BATCH_KEY, get_usd_quotes, parse_assets
from quotelake.sources.updates import Increment
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.streaming.state import apply_increment

# Approximate maximum relative difference between listed prices in the same band.
_BAND_WIDTH = 0.01

PRICE_REPORTS = TableSpec(
    name="price_reports",
    layer="state",
    description="Each distinct dollar quote and listed price so far; a row is one or the other.",
    schema=columns(
        BATCH_COLUMN,
        ASSET_COLUMN,
        VENUE_COLUMN,
        QUOTE_COLUMN,
        ("price", DOUBLE, "The venue's dollar price"),
        ("listed_price", DOUBLE, "The source's listed dollar price"),
    ),
    by_day_of="batch",
)
PRICE_GAP_ALERTS = TableSpec(
    name="price_gap_alerts",
    layer="alerts",
    description="Dollar quotes far from a listed price of their batch, each reported once.",
    schema=StructType(
        [*PRICE_REPORTS.schema, *columns(("ratio", DOUBLE, "Price over listed price"))]
    ),
    by_day_of="batch",
)


def stream_price_gap_alerts(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    low: float = 0.95,
    high: float = 1.05,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an alert for each quote below ``low`` or above ``high`` times a listed price.

    Either side may arrive first, and the other may be arbitrarily late. Returns all alerts.
    """
    dataset = Dataset(spark, location)
    reports = StreamSource(source, [RAW_MARKETS, RAW_ASSETS], _extract_price_reports)
    run_stream(
        reports, "price_gap_alerts", dataset, partial(take_reports, low, high), pace
    )
    return dataset.table(PRICE_GAP_ALERTS).read()


def take_reports(low: float, high: float, dataset: Dataset, reports: Increment) -> None:
    """Append price gap alerts for a micro-batch of reports.

    New quotes are compared with all listed prices in their batch, and existing quotes only with the
    new listed prices.
    """
    state_table = dataset.table(PRICE_REPORTS)
    alerts = dataset.table(PRICE_GAP_ALERTS)
    is_quote = isnotnull("price")

    def append_alerts(new_reports: DataFrame, known: DataFrame) -> None:
        new_quote_inputs = new_reports.union(known.filter(~is_quote))
        new_listing_inputs = known.filter(is_quote).union(new_reports.filter(~is_quote))
        gaps = union_by_name(
            find_price_gaps(df, low, high)
            for df in (new_quote_inputs, new_listing_inputs)
        )
        alerts.append(alerts.stage(gaps), reports.delivery)
        alerts.gather_days()

    apply_increment(state_table, alerts, reports, _find_new_reports, append_alerts)


def find_price_gaps(reports: DataFrame, low: float, high: float) -> DataFrame:
    """Return the distinct (quote, listed price) pairs whose ratio is outside the bounds.

    An asset may have many listed prices in a batch. To limit join fan-out, each quote is joined to
    narrow price bands first, and then only to the prices in bands that trigger an alert for it.
    """
    quotes = reports.filter(isnotnull("price")).drop("listed_price")
    listed_prices = (
        reports.filter(isnotnull("listed_price"))
        .select(*ASSET_BATCH_KEY, "listed_price")
        .distinct()
        .withColumn("band", floor(log("listed_price") / _BAND_WIDTH))
    )
    band_key = [*ASSET_BATCH_KEY, "band"]
    bands = listed_prices.groupBy(*band_key).agg(
        F.min("listed_price").alias("lowest"), F.max("listed_price").alias("highest")
    )
    price = col("price")
    triggers_alert = (price / col("highest") < low) | (price / col("lowest") > high)
    candidates = join_dimension(
        quotes, bands, ASSET_BATCH_KEY, condition=triggers_alert
    ).distinct()
    ratio = price / col("listed_price")
    return join_dimension(
        candidates, listed_prices, band_key, condition=~ratio.between(low, high)
    ).select(*PRICE_REPORTS.schema.names, ratio.alias("ratio"))


def _extract_price_reports(raw_markets: DataFrame, raw_assets: DataFrame) -> DataFrame:
    listings = parse_assets(raw_assets, col("price") > 0)
    quotes = get_usd_quotes(raw_markets).select(
        "batch", "asset_id", "venue_id", "quote_id", "price"
    )
    return union_by_name(
        [quotes, listings.select(*ASSET_BATCH_KEY, col("price").alias("listed_price"))]
    )


def _find_new_reports(reports: DataFrame, known: DataFrame) -> DataFrame:
    combined = union_by_name([reports, known.withColumn("known", lit(True))])
    match_counts = combined.groupBy(*known.columns).agg(count("known").alias("known"))
    return match_counts.filter(col("known") == 0)
