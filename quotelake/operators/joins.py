"""Skew-tolerant joins between large fact tables and dimensions with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_seconds,
    when,
    xxhash64,
)

from quotelake.functions.columns import all_not_null


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join facts to a dimension while preserving Spark's skew join optimization.

    No broadcast is forced; Spark broadcasts a side when it measures it as small enough. Otherwise
    it splits skewed partitions, but only if the join has its own shuffle on both sides and no
    downstream operator relies on its partitioning. A dimension just grouped by ``keys``, or a later
    grouping by them, would silently disable the optimization. Prefixing the join key with a hash
    of ``keys`` prevents both cases and lets the sort-merge join sort on a single long.

    Materialize a dimension that has only a few keys. If Spark detects that it is small only after
    shuffling the facts, parallelism is limited to the number of keys.

    Join keys must have the same type on both sides, and null keys never match. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an extra join predicate.
    """
    dimension_keys = [f"_dimension_{key}" for key in keys]
    dimension_df = dimension_df.withColumnsRenamed(dict(zip(keys, dimension_keys)))
    # With plain equality, Spark would infer not-null filters that re-evaluate the ID cleaning
    # expressions. Use null-safe equality instead and let the hash comparison reject null keys.
    key_conditions = [
        equal_null(key, dimension_key)
        for key, dimension_key in zip(keys, dimension_keys)
    ]
    hash_condition = xxhash64(*keys) == when(
        all_not_null(*dimension_keys), xxhash64(*dimension_keys)
    )
    extra_conditions = [] if condition is None else [condition]
    return fact_df.join(
        dimension_df, [hash_condition, *key_conditions, *extra_conditions], how
    ).drop(*dimension_keys)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``key`` may be in ``lookup_df`` and the rest.

    Broadcasts a Bloom filter of at most ``num_words`` longs. There are no false negatives, but
    false positives increase as the filter fills, so the first result still needs an exact join.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return tuple(
        df.join(broadcast(bloom_df), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def join_as_of(
    fact_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    max_age_seconds: int | None = None,
) -> DataFrame:
    """Left-join each fact to the latest version of its key at or before its batch.

    ``versions_df`` must have at most one row per key and ``batch``. Only the versions are sorted,
    to derive validity intervals, and each fact joins to the interval containing its batch. With
    ``max_age_seconds``, time is divided into buckets of that length, and each fact is compared
    only with versions that overlap its bucket.
    """
    batch_seconds = unix_seconds("batch")
    next_version_seconds = lead(batch_seconds).over(
        Window.partitionBy(*keys).orderBy("batch")
    )
    intervals_df = versions_df.withColumns(
        {"_from": batch_seconds, "_to": next_version_seconds - 1}
    ).drop("batch")
    if max_age_seconds is not None:

        def to_time_bucket(seconds: Column) -> Column:
            return floor(seconds / (max_age_seconds + 1))

        time_buckets = sequence(
            to_time_bucket(col("_from")), to_time_bucket(col("_to"))
        )
        intervals_df = intervals_df.withColumn(
            "_to", least("_to", col("_from") + max_age_seconds)
        )
        intervals_df = intervals_df.withColumn("_period", explode(time_buckets))
        fact_df = fact_df.withColumn("_period", to_time_bucket(batch_seconds))
        keys = [*keys, "_period"]
    is_in_interval = batch_seconds.between(col("_from"), coalesce("_to", batch_seconds))
    return join_dimension(fact_df, intervals_df, keys, "left", is_in_interval).drop(
        "_from", "_to", "_period"
    )
