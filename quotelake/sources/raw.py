"""Read the raw layer from a source directory.

A source is either a dataset written by this library or a directory of exports named
``<table>.parquet``, each a single Parquet file or a directory of Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.clock import to_utc
from quotelake.operators.snapshots import (
    filter_from_date,
    filter_by_batches,
    get_latest_batch,
)
from quotelake.sources.files import Folder
from quotelake.sources.schemas import (
    API_PAGES,
    RAW_ASSETS,
    RAW_MARKETS,
    RAW_TABLES,
    RAW_VENUES,
)
from quotelake.sources.tables import Dataset, TableSpec


class RawTables(NamedTuple):
    """The three raw tables, optionally filtered to a subset of batches."""

    assets: DataFrame
    venues: DataFrame
    markets: DataFrame

    def with_specs(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        """Pair each table's spec with its DataFrame."""
        return zip(RAW_TABLES, self)

    def snapshot(self, *batches: datetime | None) -> RawTables:
        """Filter assets and markets by batch. Keep all venues, as names apply across batches."""
        return self._replace(
            assets=filter_by_batches(self.assets, *batches),
            markets=filter_by_batches(self.markets, *batches),
        )

    def since(self, start_date: date | None) -> RawTables:
        """Keep assets and markets on or after a UTC date, if given. Venues are not filtered."""
        return self._replace(
            assets=filter_from_date(self.assets, start_date),
            markets=filter_from_date(self.markets, start_date),
        )

    def as_of(self, timestamp: datetime) -> RawTables:
        """Filter all tables to rows with ``batch_ts`` at or before ``timestamp``."""
        return RawTables(
            *[df.filter(col("batch_ts") <= to_utc(timestamp)) for df in self]
        )


def read_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """Read a source table using its declared schema."""
    table = Dataset(spark, source).table(spec)
    if table.exists:
        return table.scan()
    return spark.read.schema(spec.schema).parquet(f"{source}/{spec.name}.parquet")


def get_origin_name(spark: SparkSession, source: str, spec: TableSpec) -> str:
    """Return the key that downstream tables use to track ingestion progress for a source table."""
    return Folder(spark, f"{source}/{spec.name}").uri


def is_table_missing(spark: SparkSession, source: str, spec: TableSpec) -> bool:
    """Return whether the source is non-empty but does not contain this table."""
    entries = Folder(spark, source).names()
    has_table = (
        f"{spec.name}.parquet" in entries or Dataset(spark, source).table(spec).exists
    )
    return bool(entries) and not has_table


def read_latest_partition(
    spark: SparkSession, source: str, spec: TableSpec
) -> DataFrame:
    """Read the latest date partition of a dataset table, or all rows of an export."""
    table = Dataset(spark, source).table(spec)
    return (
        table.scan(table.days[-1:]) if table.exists else read_table(spark, source, spec)
    )


def read_assets(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw asset history."""
    return read_table(spark, source, RAW_ASSETS)


def read_venues(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw venue history."""
    return read_table(spark, source, RAW_VENUES)


def read_markets(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw market history."""
    return read_table(spark, source, RAW_MARKETS)


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read the landed API responses."""
    return read_table(spark, source, API_PAGES)


def read_history(spark: SparkSession, source: str) -> RawTables:
    """Read all three raw tables."""
    return RawTables(*[read_table(spark, source, spec) for spec in RAW_TABLES])


def read_recent(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> RawTables:
    """Read enough history for the two latest snapshots, optionally as of a past timestamp.

    For a dataset, older asset and market partitions are pruned before file listing.
    """
    dataset = Dataset(spark, source)
    assets, venues, markets = (dataset.table(spec) for spec in RAW_TABLES)
    if assets.exists:
        # Read three partitions, not two, because the ``as_of`` date may contain only later batches.
        days = [
            day for day in assets.days if as_of is None or day <= to_utc(as_of).date()
        ][-3:]
        history = RawTables(assets.scan(days), venues.scan(), markets.scan(days))
    else:
        history = read_history(spark, source)
    return history if as_of is None else history.as_of(as_of)


def read_snapshot(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> RawTables:
    """Read the snapshot of the latest batch with assets (empty if none), up to ``as_of`` if given."""
    recent = read_recent(spark, source, as_of)
    return recent.snapshot(get_latest_batch(recent.assets))
