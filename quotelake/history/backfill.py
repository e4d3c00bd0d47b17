"""Historical backfills of the refined tables, which lose past batches on each full refresh."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.snapshots import filter_from_date
from quotelake.plans.overview import overview_rows
from quotelake.plans.routes import best_routes, past_routes
from quotelake.sources.raw import read_assets, read_history, read_snapshot
from quotelake.sources.schemas import BEST_SPREAD, MARKET_OVERVIEW
from quotelake.sources.tables import Dataset, TableSpec
from quotelake.sources.updates import overwrite_date_partitions

DEFAULT_AUDIT_INSTANT = datetime(2018, 11, 4, tzinfo=timezone.utc)

ROUTE_HISTORY = TableSpec(
    name="best_spread_history",
    layer="history",
    description="The routes of every batch, as they would have been published at the time.",
    schema=BEST_SPREAD.schema,
    by_day_of="batch",
)
OVERVIEW_HISTORY = TableSpec(
    name="market_overview_history",
    layer="history",
    description="The typed market overview of every batch.",
    schema=MARKET_OVERVIEW.schema,
    by_day_of="batch",
)


def best_spread_as_of(
    spark: SparkSession, source: str, instant: datetime = DEFAULT_AUDIT_INSTANT
) -> DataFrame:
    """Return point-in-time routes as of ``instant``, for an audit or rollback.

    Rows with later timestamps are ignored, including for venue name lookups. Nothing is published.
    """
    return best_routes(read_snapshot(spark, source, as_of=instant))


def backfill_best_spread(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill routes for all batches, or those on or after the UTC date ``since``.

    All batches are computed in one query plan. A rerun overwrites the date partitions it covers.
    """
    history = read_history(spark, source).since(since)
    table = Dataset(spark, location).table(ROUTE_HISTORY)
    return overwrite_date_partitions(
        table, past_routes(history), covering=history.assets
    )


def backfill_market_overview(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill the market overview for all batches, or those on or after the UTC date ``since``.

    A rerun overwrites the date partitions it covers.
    """
    assets = filter_from_date(read_assets(spark, source), since)
    table = Dataset(spark, location).table(OVERVIEW_HISTORY)
    return overwrite_date_partitions(table, overview_rows(assets), shuffle=False)
