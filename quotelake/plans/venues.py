"""Resolve venue names and maintain a venue directory so builds avoid scanning the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lit,
    struct,
    unix_micros,
    when,
)

from quotelake.functions.columns import first_by, desc_key, asc_key
from quotelake.functions.text import name_from_id, title_case
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import first_per_key
from quotelake.operators.shaping import union_by_name
from quotelake.sources.raw import RawTables
from quotelake.sources.schemas import TIMESTAMP, RAW_VENUES, STRING, VENUE_COLUMN
from quotelake.sources.tables import Dataset, Table, TableSpec, columns
from quotelake.sources.typed import parse_venues
from quotelake.sources.updates import Increment, merge_increment, read_increment

VENUE_DIRECTORY = TableSpec(
    name="venue_directory",
    layer="history",
    description="Every venue ever listed, as its newest listing describes it.",
    schema=columns(
        VENUE_COLUMN,
        ("venue_name", STRING, "Trade name in the newest listing, unchanged"),
        ("venue_url", STRING, "Web site in the newest listing, unchanged"),
        ("first_seen", TIMESTAMP, "The first run that listed the venue"),
        ("last_seen", TIMESTAMP, "The last run that listed the venue"),
    ),
)


def get_latest_listings(raw_venues: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest row per venue and any ``extra_keys``, such as the batch.

    Ties within a run are broken by name ascending, with nulls last.
    """
    order_by = [desc("batch_ts"), asc_nulls_last("venue_name")]
    return first_per_key(parse_venues(raw_venues), ["venue_id", *extra_keys], order_by)


def get_latest_names(raw_venues: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest raw name per venue and any ``extra_keys``. The name may be null."""
    return get_latest_listings(raw_venues, *extra_keys).select(
        "venue_id", *extra_keys, "venue_name"
    )


def get_display_names(raw_venues: DataFrame) -> DataFrame:
    """Return each listed venue's latest name in title case."""
    return get_latest_names(raw_venues).withColumn(
        "venue_name", title_case("venue_name")
    )


def with_venue_names(markets: DataFrame, venue_names: DataFrame) -> DataFrame:
    """Add the display ``venue_name`` to typed markets, falling back to one derived from the id."""
    return _fill_missing_venue_names(
        join_dimension(markets, venue_names, ["venue_id"], "left")
    )


def with_venue_names_as_of(markets: DataFrame, history: RawTables) -> DataFrame:
    """Add ``venue_name`` to typed historical markets as of each row's batch, with no lookahead.

    Names are resolved once for each batch in which a venue quotes, so the join cannot fan out.
    """
    join_key = ["venue_id", "batch"]
    quoting_venues = parse_venues(
        history.markets.select("venue_id", "batch_ts").distinct()
    )
    listings = parse_venues(history.venues).withColumn("listing", struct("venue_name"))
    sort_keys = (
        [isnull("listing")],
        desc_key(unix_micros("batch_ts")),
        asc_key("venue_name"),
    )
    per_batch = union_by_name([listings, quoting_venues]).groupBy(*join_key)
    cumulative_window = Window.partitionBy("venue_id").orderBy("batch")
    venue_names = (
        per_batch.agg(first_by("listing", *sort_keys).alias("listing"))
        .select(
            *join_key,
            last("listing", ignorenulls=True)
            .over(cumulative_window)["venue_name"]
            .alias("name"),
        )
        .select(*join_key, title_case("name").alias("venue_name"))
    )
    return _fill_missing_venue_names(
        join_dimension(markets, venue_names, join_key, "left")
    )


def upsert_venues(directory: Table, raw_venues: Increment) -> None:
    """Insert new venues and update existing ones. An older row never replaces a newer one."""
    # A rewritten row is a correction, so it takes precedence over the stored row of the same run.
    precedence = when(lit(raw_venues.is_rewrite), 1)
    entries = _to_directory_entries(raw_venues.rows).withColumn(
        "precedence", precedence
    )
    merge_increment(directory, raw_venues._replace(rows=entries), _deduplicate_entries)


def merge_venue_directory(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Upsert the source's new venue rows into the stored directory, and return the directory."""
    directory = Dataset(spark, location).table(VENUE_DIRECTORY)
    upsert_venues(directory, read_increment(source, RAW_VENUES, directory))
    return directory.read()


def read_current_venues(spark: SparkSession, source: str) -> DataFrame | None:
    """Return a compact set of rows that yields the same latest names as the full venue history.

    Combines the source's venue directory with the rows appended since its last merge. Returns
    ``None`` if the source has no venue directory.
    """
    directory = Dataset(spark, source).table(VENUE_DIRECTORY)
    if not directory.exists:
        return None
    increment = read_increment(source, RAW_VENUES, directory)
    merged_venues = directory.read().withColumnRenamed("last_seen", "batch_ts")
    return (
        increment.rows
        if increment.is_rewrite
        else union_by_name([merged_venues, increment.rows])
    )


def _fill_missing_venue_names(markets: DataFrame) -> DataFrame:
    return markets.withColumn(
        "venue_name", coalesce("venue_name", name_from_id("raw_venue_id"))
    )


def _to_directory_entries(raw_venues: DataFrame) -> DataFrame:
    return parse_venues(raw_venues).select(
        "venue_id",
        "venue_name",
        "venue_url",
        col("batch_ts").alias("first_seen"),
        col("batch_ts").alias("last_seen"),
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    latest_entry = first_by(
        struct("venue_name", "venue_url", "last_seen"),
        desc_key(unix_micros("last_seen")),
        desc_key("precedence"),
        asc_key("venue_name"),
        asc_key("venue_url"),
    )
    return (
        entries.groupBy("venue_id")
        .agg(latest_entry.alias("newest"), F.min("first_seen").alias("first_seen"))
        .select("venue_id", "first_seen", "newest.*")
    )
