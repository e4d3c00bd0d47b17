"""Distributed prefix sums for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct


def assign_hash_ranges(df: DataFrame, hash_col: str) -> DataFrame:
    """Add an order-preserving ``_range`` ID from the top bits of a 64-bit hash, without sampling."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_range", shiftright(hash_col, 64 - n_partitions.bit_length()))


def with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows, sorted by ``order``.

    ``df`` must have a ``_range`` column that is non-decreasing in that order. Each range within a
    group is summed independently, then offset by the totals of the preceding ranges. Null keys
    form their own group.
    """
    keyed_df = df.withColumn("_cell", struct(*group_cols, "_range"))
    range_totals = keyed_df.groupBy("_cell").agg(F.sum(amount).alias("_total"))
    group_window = Window.partitionBy(
        *[col("_cell")[name] for name in group_cols]
    ).orderBy("_cell._range")
    range_offsets = range_totals.withColumn(
        "_shift", F.sum("_total").over(group_window) - col("_total")
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed_df.withColumn("before", F.sum(amount).over(running_window) - amount)
        .join(range_offsets, "_cell")
        .withColumn("before", col("before") + col("_shift"))
        .drop("_cell", "_range", "_total", "_shift")
    )
