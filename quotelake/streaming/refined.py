"""Streaming updates to the two refined tables from raw rows that may arrive out of order."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators.shaping import create_empty_df
from quotelake.operators.snapshots import filter_by_batches, get_latest_batch
from quotelake.plans.gates import EMPTY_RESULT, EMPTY_SOURCE
from quotelake.plans.overview import OVERVIEW_INPUT_COLUMNS, overview_rows
from quotelake.plans.routes import (
    RAW_BASE_BATCH_KEY,
    merge_route_legs,
    get_usd_markets,
    build_named_routes,
    find_route_legs,
)
from quotelake.plans.venues import (
    get_display_names,
    read_current_venues,
    with_venue_names,
)
from quotelake.sources.raw import read_recent
from quotelake.sources.schemas import (
    ASSET_COLUMN,
    BATCH_COLUMN,
    BEST_SPREAD,
    BOOLEAN,
    MARKET_OVERVIEW,
    DOUBLE,
    RAW_ASSETS,
    RAW_MARKETS,
    STRING,
)
from quotelake.sources.tables import Dataset, Table, TableSpec, columns
from quotelake.sources.updates import Increment, merge_increment
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.workspace import materialize

logger = logging.getLogger(__name__)

_MARKET_SCHEMA = columns(
    ("price_order", DOUBLE, "Smallest for the best price"),
    ("volume_order", DOUBLE, "Smallest for the largest volume"),
    ("is_unnamed", BOOLEAN, "Whether the venue has no name"),
    ("venue", STRING, "The venue's display name"),
    ("price", DOUBLE, "Dollar price"),
    ("volume", DOUBLE, "Dollars traded in the last 24 hours"),
)
ROUTE_LEGS_STATE = TableSpec(
    name="route_ends",
    layer="state",
    description="The cheapest and dearest market seen so far for each coin in the newest batch.",
    schema=columns(
        BATCH_COLUMN,
        ASSET_COLUMN,
        ("raw_base_id", STRING, "The coin's id as the markets spelled it"),
        (
            "buy",
            _MARKET_SCHEMA,
            "The cheapest market; one without a price counts as cheapest",
        ),
        ("sell", _MARKET_SCHEMA, "The dearest market"),
    ),
)
OVERVIEW_STATE = TableSpec(
    name="overview_so_far",
    layer="state",
    description="The overview rows that the stream has seen of its newest batch.",
    schema=MARKET_OVERVIEW.schema,
)


def stream_best_spread(
    spark: SparkSession, source: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Republish the latest batch's routes as its market rows arrive, and return them.

    State holds only each asset's best buy and sell markets. A later row can update a route, or
    retract it if the row's price is invalid. If no routes remain, or the published table has a
    newer batch, the table is left unchanged and the result is empty. Assets and venues are static
    inputs; a newer asset batch starts a separate stream.
    """
    dataset = Dataset(spark, location)
    recent = read_recent(spark, source)
    batch = get_latest_batch(recent.assets)
    if batch is None:
        logger.error("%s: there are no assets to find routes for", EMPTY_SOURCE)
        return create_empty_df(spark, BEST_SPREAD.schema)
    stream_name = f"best_spread-{batch:%Y%m%dT%H%M%S}"
    markets = StreamSource(
        source, [RAW_MARKETS], lambda df: get_usd_markets(filter_by_batches(df, batch))
    )
    venue_names = materialize(
        get_display_names(read_current_venues(spark, source) or recent.venues)
    )
    process_batch = partial(
        take_markets, batch, filter_by_batches(recent.assets, batch), venue_names
    )
    run_stream(markets, stream_name, dataset, process_batch, pace)

    published = dataset.table(BEST_SPREAD)
    is_current = (
        0
        <= published.progress(stream_name)
        == dataset.table(ROUTE_LEGS_STATE).progress(stream_name)
    )
    return (
        published.read() if is_current else create_empty_df(spark, BEST_SPREAD.schema)
    )


def take_markets(
    batch: datetime,
    assets: DataFrame,
    venue_names: DataFrame,
    dataset: Dataset,
    markets: Increment,
) -> None:
    """Merge one batch's USD markets into the stored route legs, and publish the routes.

    If another job has published routes for a newer batch in the meantime, they are not overwritten.
    """
    state_table = dataset.table(ROUTE_LEGS_STATE)
    published = dataset.table(BEST_SPREAD)
    if published.has(markets.delivery) or markets.rows.isEmpty():
        return
    new_legs = find_route_legs(
        with_venue_names(markets.rows, venue_names), RAW_BASE_BATCH_KEY
    )
    increment = Increment(new_legs, markets.delivery)
    merge_increment(
        state_table,
        increment,
        lambda df: merge_route_legs(df.filter(col("batch") == batch)),
    )
    if _has_newer_batch(published, batch):
        logger.warning(
            "%s shows a batch after %s, and stays as it is", BEST_SPREAD.name, batch
        )
        return
    staged = published.stage(build_named_routes(state_table.read(), assets))
    if staged.row_count:
        published.replace(staged, markets.delivery)
    else:
        logger.warning(
            "%s: no routes, so %s stays as it is", EMPTY_RESULT, BEST_SPREAD.name
        )


def stream_market_overview(
    spark: SparkSession, source: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Keep the market overview up to date with the latest batch received, and return it."""
    dataset = Dataset(spark, location)
    assets = StreamSource(
        source, [RAW_ASSETS], lambda df: df.select(*OVERVIEW_INPUT_COLUMNS)
    )
    run_stream(assets, "market_overview", dataset, take_assets, pace)
    return dataset.table(MARKET_OVERVIEW).read()


def take_assets(dataset: Dataset, raw_assets: Increment) -> None:
    """Overwrite the overview for a newer batch, append for the same batch and ignore older ones.

    The stream publishes from its own state table, since other jobs may also write the overview. It
    skips publishing while the overview holds a newer batch from one of those jobs.
    """
    state_table = dataset.table(OVERVIEW_STATE)
    published = dataset.table(MARKET_OVERVIEW)
    delivery = raw_assets.delivery
    incoming_batch = (
        None if published.has(delivery) else get_latest_batch(raw_assets.rows)
    )
    if incoming_batch is None or _has_newer_batch(state_table, incoming_batch):
        return
    increment = raw_assets.transformed(
        lambda assets: overview_rows(filter_by_batches(assets, incoming_batch))
    )
    merge_increment(
        state_table, increment, lambda df: df.filter(col("batch") == incoming_batch)
    )
    if not _has_newer_batch(published, incoming_batch):
        published.replace(published.stage(state_table.read()), delivery)


def _has_newer_batch(table: Table, batch: datetime) -> bool:
    return bool(table.folders) and get_latest_batch(table.read(), "batch") > batch
