"""Collapse consecutive equal values in a time series into intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lag, lead, row_number, struct


def collapse_consecutive_batches(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive batches with equal ``value_cols`` into one row per interval.

    ``df`` must already have one row per key and ``batch``, so the work per key is bounded by the
    number of batches regardless of the raw row count. Returns ``keys``, ``value_cols``, the
    interval's 1-based ``ordinal``, ``first_batch``, ``last_batch``, ``batch_count`` and
    ``next_batch``, the start of the next interval (null for the last one).
    """
    batch_window = Window.partitionBy(*keys).orderBy("batch")
    state = struct(*value_cols)
    interval_ends_df = df.select(
        *keys,
        *value_cols,
        "batch",
        row_number().over(batch_window).alias("_step"),
        first("batch").over(batch_window).alias("_origin"),
        lead("batch").over(batch_window).alias("next_batch"),
        lead(state).over(batch_window).eqNullSafe(state).alias("_continues"),
    ).filter(~col("_continues"))
    return interval_ends_df.select(
        *keys,
        *value_cols,
        row_number().over(batch_window).alias("ordinal"),
        coalesce(lag("next_batch").over(batch_window), "_origin").alias("first_batch"),
        col("batch").alias("last_batch"),
        (col("_step") - lag("_step", 1, 0).over(batch_window))
        .cast("long")
        .alias("batch_count"),
        "next_batch",
    )
