"""Load landed responses into the append-only raw tables.

A run's assets and venues are each loaded all-or-nothing, since a partial listing would look like a
full snapshot. Markets are requested per asset, so a failed request loses only that asset's markets.
Late-arriving pages are loaded by the next call. If a late page invalidates a listing, the failure
is reported and the run stops loading, without rolling back rows already loaded. Each table commits
its checkpoint atomically with its rows, so an interrupted job can restart without losing or
duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, unix_micros

from quotelake.functions.clock import instant_from_micros
from quotelake.operators.shaping import union_by_name
from quotelake.plans.inbox import Inbox, Run, group_runs_by_receipt
from quotelake.sources.pages import ASSET_FEED, FEEDS, MARKET_FEED, VENUE_FEED, Feed
from quotelake.sources.schemas import RAW_TABLES
from quotelake.sources.tables import Dataset, StagedWrite, Table
from quotelake.workspace import run_concurrently

logger = logging.getLogger(__name__)


class LoadStep(NamedTuple):
    """A completed load step and its appended row count, which is zero if skipped or failed."""

    run: Run
    feed: Feed
    row_count: int


def load_feed(source: str, feed: Feed, dataset: Dataset) -> DataFrame:
    """Append a feed's pending rows to its table, then read them back and return them."""
    inbox = Inbox(source, dataset).receive()
    table = dataset.table(feed.table)
    folders = []
    for runs in group_runs_by_receipt(inbox.runs(table)):
        valid_runs = [run for run in runs if run.can_load(feed)]
        for run in sorted(set(runs) - set(valid_runs)):
            logger.warning(
                "Run %s has a failed page and loads no %s", run.instant, feed.endpoint
            )
        staged = StagedWrite()
        if valid_runs:
            staged = table.stage(
                inbox.rows(feed.stored_in(table.spec), valid_runs), shuffle=False
            )
        if staged.row_count or table.exists:
            # The rows span several runs, so do not record their count against the last run.
            table.append(StagedWrite(staged.folders), runs[-1].delivery)
        folders += staged.folders
        logger.info("Appended %d rows to %s", staged.row_count, feed.table.name)
    return table.read_staged(StagedWrite(folders))


def load_in_order(inbox: Inbox, runs: Sequence[Run]) -> Iterator[LoadStep]:
    """Load each run's assets, venues and markets in order, yielding after every step.

    A receipt's backlog is parsed and staged in one pass per table, regardless of its size. Each step
    then only commits its own rows. The caller may stop at any step and resume later; the steps of
    the interrupted run then report the row counts they appended before the interruption.
    """

    def stage_feed(
        backlog: Sequence[Run], feed: Feed
    ) -> tuple[Feed, Table, dict[Run, StagedWrite]]:
        table = inbox.dataset.table(feed.table)
        pending = [
            run
            for run in backlog
            if run.gets_through(feed) and not table.has(run.delivery)
        ]
        if not pending:
            return feed, table, {}
        rows = inbox.rows(feed.stored_in(table.spec), pending)
        staged_parts = table.stage_parts(rows, unix_micros("batch_ts"))
        staged_by_ts = {
            instant_from_micros(micros): staged
            for micros, staged in staged_parts.items()
        }
        return (
            feed,
            table,
            {run: staged_by_ts.get(run.instant, StagedWrite()) for run in pending},
        )

    for backlog in group_runs_by_receipt(runs):
        staged_feeds = run_concurrently(
            inbox.dataset.spark, partial(stage_feed, backlog), FEEDS
        )
        for run in backlog:
            for feed, table, pending in staged_feeds:
                if (staged := pending.get(run)) is not None:
                    table.append(staged, run.delivery)
                    logger.info(
                        "Run %s loaded %d %s",
                        run.instant,
                        staged.row_count,
                        feed.endpoint,
                    )
                elif not run.gets_through(feed):
                    logger.warning(
                        "Run %s stopped before loading %s", run.instant, feed.endpoint
                    )
                yield LoadStep(run, feed, table.rows_taken(run.delivery))


def load_raw_assets(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Append the landed asset listings to ``raw_assets`` as strings, and return the new rows.

    Runs with a failed assets page are skipped. Unknown fields are dropped; missing ones are null.
    """
    return load_feed(source, ASSET_FEED, Dataset(spark, location))


def load_raw_venues(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Append the landed exchange listings to ``raw_venues`` as strings, and return the new rows.

    Runs with a failed exchanges page are skipped.
    """
    return load_feed(source, VENUE_FEED, Dataset(spark, location))


def load_raw_markets(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Append the landed markets of each run's assets to ``raw_markets``; return the new rows.

    Failed markets pages are skipped, as are runs whose asset list is incomplete due to a failed page.
    """
    return load_feed(source, MARKET_FEED, Dataset(spark, location))


def restart_elt_after_stop(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt the load during its last run, resume it, then rerun it.

    Restarts rely only on state persisted in the tables. Returns row counts per table and run,
    which must match those of an uninterrupted load.
    """
    dataset = Dataset(spark, location)
    for should_interrupt in (True, False, False):
        inbox = Inbox(source, dataset).receive()
        runs = inbox.runs(*map(dataset.table, RAW_TABLES))
        for step in load_in_order(inbox, runs):
            if should_interrupt and step.run == runs[-1] and step.feed is ASSET_FEED:
                break
    loaded_rows = union_by_name(
        dataset.table(spec)
        .read()
        .select(lit(spec.name).alias("table_name"), "batch_ts")
        for spec in RAW_TABLES
    )
    return loaded_rows.groupBy("table_name", "batch_ts").agg(
        count("*").alias("row_count")
    )
