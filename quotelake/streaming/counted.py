"""Read the valid raw rows for a stream's refined tables without scanning the full history.

A venue's name comes from its latest listing, however old. To avoid reading every listing in each
micro-batch, a snapshot stores each venue's latest listing before a cutoff date, which advances
with the data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from quotelake.operators.shaping import union_by_name
from quotelake.plans.venues import get_latest_listings
from quotelake.sources.raw import RawTables
from quotelake.sources.schemas import (
    RAW_TABLES,
    RAW_VENUES,
    RUN_COLUMN,
    STRING,
    VENUE_COLUMN,
)
from quotelake.sources.tables import Dataset, Delivery, Table, TableSpec, columns

EARLIER_LISTINGS = TableSpec(
    name="earlier_listings",
    layer="operations",
    description="Each venue's newest listing before the last days, void runs left out.",
    schema=columns(
        VENUE_COLUMN, ("venue_name", STRING, "Trade name, unchanged"), RUN_COLUMN
    ),
)
# Snapshot metadata keys: the exclusive cutoff date, and the number of void runs before it.
_END_DAY, _VOID_RUNS = "end_day", "void_runs"


class EffectiveHistory:
    """A dataset's imported history, plus rows loaded since for runs not in ``void_runs``."""

    def __init__(self, dataset: Dataset, void_runs: Sequence[datetime]):
        self._assets, self._venues, self._markets = map(dataset.table, RAW_TABLES)
        self._earlier = dataset.table(EARLIER_LISTINGS)
        self._void = void_runs

    @property
    def days(self) -> list[date]:
        """The dates that have asset rows, and therefore may have routes."""
        return self._assets.days

    def on(self, days: Sequence[date]) -> RawTables:
        """Read assets and markets for ``days``, with the listings needed to resolve venue names."""
        snapshots, days_to_scan = self._sources_of_names(min(days))
        listings = self._counted(
            self._venues, {day for day in days_to_scan if day <= max(days)}
        )
        assets, markets = (
            self._counted(table, days) for table in (self._assets, self._markets)
        )
        return RawTables(assets, union_by_name([*snapshots, listings]), markets)

    def condense_before(self, cutoff: date) -> None:
        """Snapshot each venue's latest listing before ``cutoff``, unless already up to date."""
        snapshots, days_to_scan = self._sources_of_names(cutoff)
        if days := {day for day in days_to_scan if day < cutoff}:
            listings = get_latest_listings(
                union_by_name([*snapshots, self._counted(self._venues, days)])
            )
            self._earlier.replace(
                self._earlier.stage(listings),
                Delivery(RAW_VENUES.name, self._venues.version),
                Delivery(_END_DAY, cutoff.toordinal()),
                Delivery(_VOID_RUNS, self._void_before(cutoff)),
            )

    def _sources_of_names(self, first_day: date) -> tuple[list[DataFrame], list[date]]:
        """Return the snapshot, if valid from ``first_day`` on, and the partitions left to scan.

        The snapshot is invalid if its cutoff is after that day, if one of its runs has since been
        voided, or if the venue history was rewritten.
        """
        if self._earlier.exists:
            cutoff = date.fromordinal(self._earlier.progress(_END_DAY))
            version = self._earlier.progress(RAW_VENUES.name)
            void_runs_unchanged = self._earlier.progress(
                _VOID_RUNS
            ) == self._void_before(cutoff)
            if (
                cutoff <= first_day
                and void_runs_unchanged
                and self._venues.only_grew_since(version)
            ):
                changed_days = set(self._venues.days_changed_since(version))
                days = [
                    day
                    for day in self._venues.days
                    if day >= cutoff or day in changed_days
                ]
                return [self._earlier.read()], days
        return [], self._venues.days

    def _void_before(self, cutoff: date) -> int:
        return sum(run.date() < cutoff for run in self._void)

    def _counted(self, table: Table, days: Collection[date]) -> DataFrame:
        imported, loaded = table.split_at(1, days)
        return imported.union(loaded.filter(~loaded["batch_ts"].isin(self._void)))
