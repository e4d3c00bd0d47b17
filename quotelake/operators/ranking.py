"""Top-k selection per group and distributed global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from quotelake.workspace import materialize

# Number of salt buckets used to spread a large group across tasks.
_NUM_BUCKETS = 256


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, with a 1-based ``position``.

    Spark applies a per-task group limit before the shuffle, but only for small ``k``. For larger
    values, groups are salted and the top ``k`` rows of each bucket are selected first.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > group_limit_threshold:
        salted_df = df.withColumn(
            "_slice", pmod(xxhash64(*df.columns), lit(_NUM_BUCKETS))
        )
        df = _top_k_by_window(salted_df, [*keys, "_slice"], order, k).drop(
            "_slice", "position"
        )
    return _top_k_by_window(df, keys, order, k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``; sort newest first to keep the latest."""
    return top_k_per_group(df, keys, order, 1).drop("position")


def assign_range_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal sizes, adding the partition ID as ``_range``.

    Boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend a 1-based global row number, ``position``, using the total ordering ``order``.

    An unpartitioned window would sort the table in a single task. Instead, rows are numbered within
    each range partition and offset by the row count of the preceding partitions.
    """
    partitioned_df = assign_range_partitions(df, order)
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        partitioned_df.withColumn("_within", local_row_number)
        .join(offsets_df, "_range")
        .select((col("_before") + col("_within")).alias("position"), *df.columns)
    )


def _top_k_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)
