"""Look up batches in the raw history and filter to them using predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, row_number, unix_micros, when

from quotelake.functions.clock import batch_of, to_utc, instant_from_micros, utc_day

# Partition column for tables partitioned by UTC date.
INGEST_DATE = "ingest_date"


def get_common_batches(raw_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the distinct batches present in all of the given raw tables.

    This batch calendar grows with the schedule (two rows per day) rather than with data volume.
    Unpartitioned windows are used only on these calendars.
    """
    batches_df = raw_df.select(batch_of().alias("batch")).distinct()
    for other_df in other_dfs:
        batches_df = batches_df.join(get_common_batches(other_df), "batch", "left_semi")
    return batches_df


def get_numbered_batches(raw_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the :func:`get_common_batches` calendar with a 1-based ``step`` and ``next_batch``."""
    batch_window = Window.orderBy("batch")
    return get_common_batches(raw_df, *other_dfs).withColumns(
        {
            "step": row_number().over(batch_window),
            "next_batch": lead("batch").over(batch_window),
        }
    )


def get_ingest_dates(raw_df: DataFrame) -> list[date]:
    """Return the distinct UTC dates in a raw table, in ascending order."""
    return sorted(
        row[0] for row in raw_df.select(utc_day("batch_ts")).distinct().collect()
    )


def get_latest_run(df: DataFrame, timestamp_col: str = "batch_ts") -> datetime | None:
    """Return the latest timestamp at full precision, or ``None`` if ``df`` is empty."""
    micros = df.select(unix_micros(F.max(timestamp_col))).first()[0]
    return None if micros is None else instant_from_micros(micros)


def get_latest_batch(df: DataFrame, timestamp_col: str = "batch_ts") -> datetime | None:
    """Return the latest timestamp truncated to the second, or ``None`` if ``df`` is empty."""
    latest_run = get_latest_run(df, timestamp_col)
    return None if latest_run is None else latest_run.replace(microsecond=0)


def get_latest_two_batches(
    calendar_df: DataFrame,
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the latest two batches, older first, or ``(None, None)`` if there are fewer."""
    latest_rows = (
        calendar_df.orderBy(desc("batch"))
        .limit(2)
        .select(unix_micros("batch"))
        .collect()
    )
    if len(latest_rows) < 2:
        return None, None
    older_batch, newer_batch = sorted(
        instant_from_micros(row[0]) for row in latest_rows
    )
    return older_batch, newer_batch


def filter_by_batches(raw_df: DataFrame, *batches: datetime | None) -> DataFrame:
    """Filter raw rows to the given batches; a ``None`` batch matches nothing.

    Comparing the truncated timestamp would scan the full history. Range predicates on the stored
    column enable row group skipping, and the date predicate enables partition pruning.
    """
    batch_starts = [to_utc(batch) for batch in batches if batch is not None]
    batch_ts = col("batch_ts")
    predicate = lit(False)
    for start in batch_starts:
        predicate |= (batch_ts >= start) & (batch_ts < start + timedelta(seconds=1))
    return _prune_date_partitions(raw_df, batch_starts).filter(predicate)


def filter_by_runs(df: DataFrame, runs: Iterable[datetime]) -> DataFrame:
    """Filter to rows whose ``batch_ts`` exactly matches one of the given run timestamps."""
    timestamps = [to_utc(run) for run in runs]
    return _prune_date_partitions(df, timestamps).filter(
        col("batch_ts").isin(timestamps)
    )


def filter_from_date(raw_df: DataFrame, start_date: date | None) -> DataFrame:
    """Return raw rows on or after ``start_date`` (UTC), or all rows if it is ``None``."""
    if start_date is None:
        return raw_df
    filtered_df = raw_df.filter(
        col("batch_ts") >= datetime.combine(start_date, time(), timezone.utc)
    )
    return (
        filtered_df.filter(col(INGEST_DATE) >= start_date)
        if INGEST_DATE in raw_df.columns
        else filtered_df
    )


def compare_batches(
    df: DataFrame, keys: Sequence[str], state: Column, newer_batch: datetime | None
) -> DataFrame:
    """Compare the rows of two batches in one aggregation.

    Returns each key's maximum ``state`` struct in the older batch as ``old`` and in
    ``newer_batch`` as ``new``, or null where the key is absent.
    """
    is_new = col("batch") == lit(newer_batch)
    return df.groupBy(*keys).agg(
        F.max(when(~is_new, state)).alias("old"),
        F.max(when(is_new, state)).alias("new"),
    )


def _prune_date_partitions(df: DataFrame, timestamps: list[datetime]) -> DataFrame:
    if INGEST_DATE not in df.columns:
        return df
    return df.filter(
        col(INGEST_DATE).isin(sorted({timestamp.date() for timestamp in timestamps}))
    )
