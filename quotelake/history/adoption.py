"""Schema evolution for raw tables: add and backfill a previously dropped source field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructField

from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import filter_by_runs
from quotelake.plans.creation import import_table
from quotelake.plans.inbox import Inbox, group_runs_by_receipt
from quotelake.plans.loading import load_feed
from quotelake.sources.pages import FEEDS, SOURCE_FIELD
from quotelake.sources.schemas import STRING
from quotelake.sources.tables import Dataset, StagedWrite


def adopt_source_field(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    table_name: str = "raw_markets",
    field: str = "tradesCount24Hr",
    column: str = "trades_count_24h",
) -> DataFrame:
    """Add a source field to a raw table as a string column and return the full table.

    The table is first synced with the source. The column is then backfilled from retained API
    responses and left null for all other rows. Only the date partitions of loaded runs are
    rewritten, in the same commit as the schema change. Later loads populate the column, and the
    job is idempotent.
    """
    feeds = {feed.table.name: feed for feed in FEEDS}
    if table_name not in feeds:
        raise ValueError(
            f"{table_name} is not one of the raw tables {', '.join(feeds)}"
        )
    dataset = Dataset(spark, location)
    feed = feeds[table_name]
    import_table(source, dataset, feed.table)
    load_feed(source, feed, dataset)

    table = dataset.table(feed.table)
    inbox = Inbox(source, dataset)
    if column in table.spec.schema.names:
        if feed.stored_in(table.spec).fields.get(column) != field:
            raise ValueError(
                f"{table_name} already has a column {column} for something else"
            )
        return table.read()
    old_cols = table.spec.schema.names
    staged = StagedWrite()
    metadata = {"comment": f"The source field {field}, unchanged", SOURCE_FIELD: field}
    table.add_column(StructField(column, STRING, metadata=metadata))
    loaded_runs = [run for run in inbox.runs() if run.can_load(feed)]
    timestamps = [run.instant for run in loaded_runs]
    dates = {ts.date() for ts in timestamps}
    if loaded_runs:
        source_df = union_by_name(
            inbox.rows(feed.stored_in(table.spec), runs)
            for runs in group_runs_by_receipt(loaded_runs)
        )
        backfilled_df = _backfill_column(
            filter_by_runs(table.read(dates), timestamps), source_df, old_cols, column
        )
        unchanged_df = table.read(dates).filter(~col("batch_ts").isin(timestamps))
        staged = table.stage(union_by_name([unchanged_df, backfilled_df]))
    table.replace_days(dates, staged)
    return table.read()


def _backfill_column(
    target_df: DataFrame, source_df: DataFrame, key_cols: list[str], column: str
) -> DataFrame:
    """Backfill ``column`` from source rows matching on ``key_cols``, without adding or losing rows.

    Duplicates are counted rather than joined to avoid fan-out. Each source row fills at most one
    target row, in ascending value order. Unmatched target rows stay null.
    """
    combined = union_by_name(
        [target_df.withColumn("_stored", lit(1)), source_df.withColumn("_sent", lit(1))]
    )
    counts = combined.groupBy(*key_cols, column).agg(
        *[count(marker).alias(marker) for marker in ("_stored", "_sent")]
    )
    window = Window.partitionBy(*key_cols)
    prior_count = F.sum("_sent").over(window.orderBy(asc_nulls_last(column))) - col(
        "_sent"
    )
    remaining = F.sum("_stored").over(window) - prior_count
    copies = (
        when(isnull(column), remaining).otherwise(least(remaining, "_sent")).cast("int")
    )
    exploded = explode(array_repeat(lit(True), "_copies"))
    return counts.withColumn("_copies", copies).withColumn("_copy", exploded)
