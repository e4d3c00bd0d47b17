"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. When
shards are added, a row either stays in place or moves to a new shard, and only as many rows move
as are needed to rebalance.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra
columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64, zeroifnull
from pyspark.sql.types import IntegralType

from quotelake.llm.corpus import identity
from quotelake.llm.prefix_sums import assign_hash_ranges, with_exclusive_prefix_sum

# Multiplier of the 64-bit linear congruential generator used in the paper.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard: its last pseudo-random jump target below ``n_shards``."""
    states = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        states = states * np.uint64(_MULTIPLIER) + np.uint64(1)
        targets = (shard_ids[active_indices] + 1) * (
            2.0**31 / ((states >> np.uint64(33)) + 1)
        )
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, n_shards: int) -> Column:
    """Return the shard ID for ``key``. Integers are used as is (null as 0); other types are hashed."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return jump_hash_udf(
        zeroifnull(col(key).cast("long")) if is_integer else xxhash64(key)
    )


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the ID and text, giving each shard a deterministic pseudo-random
    order. Slot numbering is distributed across tasks, even when a single key fills a shard.
    Duplicate rows get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced; all
    other columns pass through unchanged, including nulls.
    """
    sharded_docs = docs.select(
        struct("*").alias("row"),
        compute_shard_id(docs, key, n_shards).alias("shard"),
        xxhash64(identity()).alias("rank"),
    )
    indexed_docs = with_exclusive_prefix_sum(
        assign_hash_ranges(sharded_docs, "rank"), ["shard"], ["rank"], lit(1)
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [col("row")[name].alias(name) for name in passthrough_cols]
    return indexed_docs.select(*columns, "shard", col("before").alias("slot"))
