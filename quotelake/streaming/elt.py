"""End-to-end streaming ELT: append API responses to the raw tables and refresh the refined tables.

The stream loads each page as it lands, so it may only detect later that a run's asset or venue
listing failed. Such a run is *void*. Its rows stay in the raw tables but are excluded from both
refined tables, which may therefore fall back to an earlier batch.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_micros

from quotelake.functions.clock import instant_from_micros
from quotelake.operators.joins import join_dimension
from quotelake.operators.snapshots import filter_by_batches, get_latest_batch
from quotelake.plans.creation import ensure_tables
from quotelake.plans.gates import EMPTY_RESULT
from quotelake.plans.overview import overview_rows
from quotelake.plans.routes import past_routes
from quotelake.sources.pages import ASSET_FEED, VENUE_FEED, filter_pages_by_feeds
from quotelake.sources.schemas import API_PAGES, BEST_SPREAD, MARKET_OVERVIEW
from quotelake.sources.tables import Dataset, Delivery
from quotelake.sources.typed import ASSET_BATCH_KEY
from quotelake.sources.updates import Increment
from quotelake.streaming.counted import EffectiveHistory
from quotelake.streaming.pages import PAGE_COUNTS, REJECTED_PAGES, take_pages
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.workspace import materialize

logger = logging.getLogger(__name__)

_STREAM_NAME = "elt"
# Covers the first two lookback windows of the route search. Only longer searches read all listings.
_RECENT_DAYS = 3


def stream_elt(
    spark: SparkSession, source: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load responses as they land, keeping both refined tables on the latest batch with routes.

    The first run on a dataset imports the source's raw history. Venue names are resolved as of the
    batch time. Returns the published routes, each with its asset's ``overview_rows`` count. If no
    batch has a route, the tables are left unchanged and the result is empty.
    """
    dataset = Dataset(spark, location)
    ensure_tables(source, dataset)
    run_stream(
        StreamSource(source, [API_PAGES]), _STREAM_NAME, dataset, take_and_publish, pace
    )

    last_delivery = Delivery(
        _STREAM_NAME, dataset.table(PAGE_COUNTS).progress(_STREAM_NAME)
    )
    is_current = (
        dataset.table(BEST_SPREAD).has(last_delivery)
        if last_delivery.sequence >= 0
        else _publish_latest_routes(dataset)
    )
    overview = dataset.table(MARKET_OVERVIEW).read()
    row_counts = overview.groupBy(*ASSET_BATCH_KEY).agg(
        count("*").alias("overview_rows")
    )
    return join_dimension(
        dataset.table(BEST_SPREAD).read(), row_counts, ASSET_BATCH_KEY
    ).filter(lit(is_current))


def take_and_publish(dataset: Dataset, pages: Increment) -> None:
    """Load a micro-batch of pages, then publish the latest batch that has routes."""
    take_pages(dataset, pages)
    if not dataset.table(MARKET_OVERVIEW).has(pages.delivery):
        _publish_latest_routes(dataset, pages.delivery)


def _publish_latest_routes(dataset: Dataset, *deliveries: Delivery) -> bool:
    """Publish the latest routes, searching back from the last day in windows of doubling size."""
    history = EffectiveHistory(dataset, _find_excluded_runs(dataset))
    days, window_days = history.days, 1
    if days:
        history.condense_before(days[-_RECENT_DAYS:][0])
    while days:
        raw_tables = history.on(days[-window_days:])
        days = days[:-window_days]
        window_days = 2 * window_days
        routes = materialize(past_routes(raw_tables))
        if (latest_batch := get_latest_batch(routes, "batch")) is not None:
            spread = dataset.table(BEST_SPREAD)
            overview = dataset.table(MARKET_OVERVIEW)
            staged_overview = overview.stage(
                overview_rows(filter_by_batches(raw_tables.assets, latest_batch))
            )
            spread.replace(
                spread.stage(routes.filter(col("batch") == latest_batch)), *deliveries
            )
            overview.replace(staged_overview, *deliveries)
            return True
    logger.error(
        "%s: no batch has a route, so the refined tables stay as they are", EMPTY_RESULT
    )
    return False


def _find_excluded_runs(dataset: Dataset) -> list[datetime]:
    failed_pages = filter_pages_by_feeds(
        dataset.table(REJECTED_PAGES).read(), ASSET_FEED, VENUE_FEED
    )
    timestamp_rows = failed_pages.select(unix_micros("batch_ts")).distinct().collect()
    if void_runs := sorted(instant_from_micros(row[0]) for row in timestamp_rows):
        logger.warning(
            "These runs are void, as a listing failed: %s",
            ", ".join(map(str, void_runs)),
        )
    return void_runs
