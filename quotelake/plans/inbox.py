"""Track which landed pages a dataset has seen, including late-arriving ones.

Each scan of a source logs its new pages under the next *receipt* number. The log alone determines
which rows a receipt adds to a run, so a raw table only needs to checkpoint the last receipt and
run it has loaded, and no response is read again once it is loaded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from quotelake.functions.clock import instant_from_micros
from quotelake.functions.text import clean_id
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import filter_by_runs
from quotelake.sources.pages import (
    ASSET_FEED,
    FEEDS,
    MARKET_FEED,
    VENUE_FEED,
    Feed,
    filter_pages_by_feeds,
    raw_rows,
    with_listed_ids,
)
from quotelake.sources.raw import get_origin_name, read_pages
from quotelake.sources.schemas import API_PAGES, LONG, RUN_COLUMN, STRING
from quotelake.sources.tables import Dataset, Delivery, Table, TableSpec, columns

ASSET_RUN_KEY = ["batch_ts", "asset_id"]
PAGE_KEY = ["page_id", "batch_ts"]
# Exceeds the microseconds between any two timestamps, so one number sorts by receipt, then run.
_RECEIPT_SPAN = 10**18

RECEIVED_PAGES = TableSpec(
    name="received_pages",
    layer="operations",
    description="Every landed response that the loads have seen, without its body.",
    schema=columns(
        ("page_id", LONG, "The landed response"),
        RUN_COLUMN,
        ("endpoint", STRING, "What was asked for"),
        ("origin", STRING, "Where the response is stored"),
        ("receipt", LONG, "Numbers the occasions on which new responses were found"),
        ("failure", STRING, "Why an assets or exchanges page failed, if it did"),
        ("listed_ids", ArrayType(STRING), "The ids on an assets page, unchanged"),
        ("asset_id", STRING, "The cleaned id that a markets page was requested for"),
    ),
)


class Run(NamedTuple):
    """One run's pages within one receipt, with listing failure flags as of that receipt."""

    instant: datetime
    receipt: int
    assets_failed: bool
    venues_failed: bool
    delivery: Delivery

    def can_load(self, feed: Feed) -> bool:
        """Return whether the listing that the feed depends on has no failed pages."""
        return not (self.venues_failed if feed is VENUE_FEED else self.assets_failed)

    def gets_through(self, feed: Feed) -> bool:
        """Return whether the feed loads when feeds run in order and stop at the first failure."""
        return all(self.can_load(step) for step in FEEDS[: FEEDS.index(feed) + 1])


class Inbox:
    """A source's landed pages and the log of those that a dataset has received."""

    def __init__(self, source: str, dataset: Dataset):
        self.dataset = dataset
        self.pages = read_pages(dataset.spark, source)
        self._origin = get_origin_name(dataset.spark, source, API_PAGES)
        self._log = dataset.table(RECEIVED_PAGES)

    def receive(self, only_run: datetime | None = None) -> Inbox:
        """Detect new pages by key and append them to the log. Only listing pages are parsed."""
        pages = (
            self.pages if only_run is None else filter_by_runs(self.pages, [only_run])
        )
        if self._log.exists:
            seen_keys = self._log.read().select(*PAGE_KEY)
            runs = pages.join(seen_keys, PAGE_KEY, "left_anti").select(
                unix_micros("batch_ts")
            )
            if not (
                timestamps := [
                    instant_from_micros(row[0]) for row in runs.distinct().collect()
                ]
            ):
                return self
            pages = filter_by_runs(pages, timestamps).join(
                filter_by_runs(seen_keys, timestamps), PAGE_KEY, "left_anti"
            )
        is_listing = col("endpoint").isin(ASSET_FEED.endpoint, VENUE_FEED.endpoint)
        other_pages = pages.filter(~is_listing).withColumn(
            "asset_id", clean_id("requested_id")
        )
        audit_columns = {
            "origin": lit(self._origin),
            "receipt": lit(self._log.version + 1),
        }
        new_pages = union_by_name(
            [with_listed_ids(pages.filter(is_listing)), other_pages]
        ).withColumns(audit_columns)
        if (staged := self._log.stage(new_pages)).row_count:
            self._log.append(staged)
        return self

    def runs(self, *targets: Table) -> list[Run]:
        """Return runs pending for any target (all if none is given), by receipt, then run time."""
        checkpoint = min(
            (table.progress(self._origin) for table in targets), default=-1
        )
        cumulative_window = Window.partitionBy("batch_ts").orderBy("receipt")
        failed_endpoint = when(isnotnull("failure"), col("endpoint")).alias("failed")
        failure_flags = [
            bool_or(col("failed").eqNullSafe(feed.endpoint))
            .over(cumulative_window)
            .alias(feed.endpoint)
            for feed in (ASSET_FEED, VENUE_FEED)
        ]
        # The window input is a few rows per run and receipt, so it grows only with the schedule.
        outcomes = (
            self._log.read()
            .select("origin", "receipt", "batch_ts", failed_endpoint)
            .distinct()
        )
        run_statuses = (
            outcomes.select(
                "origin", "receipt", unix_micros("batch_ts"), *failure_flags
            )
            .filter(col("origin") == self._origin)
            .filter(col("receipt") >= checkpoint // _RECEIPT_SPAN)
        )
        return [
            Run(
                instant_from_micros(micros), receipt, *flags, Delivery(origin, sequence)
            )
            for origin, receipt, micros, *flags in sorted(set(run_statuses.collect()))
            if (sequence := receipt * _RECEIPT_SPAN + micros) > checkpoint
        ]

    def rows(self, feed: Feed, runs: Sequence[Run]) -> DataFrame:
        """Return the raw rows that a single receipt adds to the given runs."""
        timestamps = [run.instant for run in runs]
        due_pages = self._due(feed, timestamps).filter(col("due") == runs[0].receipt)
        return raw_rows(
            filter_by_runs(self.pages, timestamps).join(
                due_pages, PAGE_KEY, "left_semi"
            ),
            feed,
        )

    def verdicts(self, timestamps: Sequence[datetime]) -> DataFrame:
        """Return ``accepted`` and ``run_failed`` per page for an in-order load of the given runs."""

        def first_failed_receipt(*feeds: Feed) -> Column:
            in_feeds = col("endpoint").isin([feed.endpoint for feed in feeds])
            return F.min(when(in_feeds & isnotnull("failure"), col("receipt")))

        log = filter_by_runs(self._log.read(), timestamps)
        cutoffs = log.groupBy("batch_ts").agg(
            first_failed_receipt(ASSET_FEED).alias("assets_stop"),
            first_failed_receipt(ASSET_FEED, VENUE_FEED).alias("stop"),
        )
        due_pages = union_by_name(self._due(feed, timestamps) for feed in FEEDS)
        is_assets = col("endpoint") == ASSET_FEED.endpoint
        cutoff = when(is_assets, col("assets_stop")).otherwise(col("stop"))
        return join_dimension(
            log.join(due_pages, PAGE_KEY, "left"), cutoffs, ["batch_ts"]
        ).select(
            *PAGE_KEY,
            isnotnull("stop").alias("run_failed"),
            coalesce(col("due") < cutoff, isnotnull("due")).alias("accepted"),
        )

    def _due(self, feed: Feed, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the receipt each page is ``due`` in. A markets page waits until its asset is listed."""
        log = filter_by_runs(self._log.read(), timestamps)
        if feed.endpoint != MARKET_FEED.endpoint:
            return filter_pages_by_feeds(log, feed).select(
                *PAGE_KEY, col("receipt").alias("due")
            )
        asset_ids = filter_pages_by_feeds(log, ASSET_FEED).withColumn(
            "id", explode("listed_ids")
        )
        listed_assets = asset_ids.groupBy("batch_ts", clean_id("id").alias("asset_id"))
        listed_assets = listed_assets.agg(F.min("receipt").alias("listed"))
        due_receipt = greatest("receipt", "listed").alias("due")
        return join_dimension(
            filter_pages_by_feeds(log, feed), listed_assets, ASSET_RUN_KEY
        ).select(*PAGE_KEY, due_receipt)


def group_runs_by_receipt(runs: Sequence[Run]) -> Iterator[list[Run]]:
    """Group consecutive runs by receipt."""
    return (list(group) for _, group in groupby(runs, key=lambda run: run.receipt))
