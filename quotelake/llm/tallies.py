"""Aggregate counts over a DataFrame into a fixed-size array."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.batches import Batches

# Each cell in a block needs its own sum column, and whole-stage codegen is limited to 100 columns.
_BLOCK_CELLS = 64


def aggregate_partition_counts(
    df: DataFrame,
    count_fn: Callable[[Batches, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition into a zeroed array with ``count_fn``, then sum the arrays in Spark.

    Even a few rows can populate much of the array in every task, so the arrays are shuffled and
    summed in blocks of adjacent cells. Each task emits only its non-zero blocks.
    """

    def count_partition(batches: Batches) -> Batches:
        counts, blocks = _allocate_blocked_zeros(shape)
        count_fn(batches, counts)
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        offsets = np.arange(len(nonzero_indices) + 1) * _BLOCK_CELLS
        cells = pa.ListArray.from_arrays(
            offsets, blocks[nonzero_indices].astype(np.int64).ravel()
        )
        yield pa.record_batch({"block": nonzero_indices, "cells": cells})

    partial_counts = df.mapInArrow(count_partition, "block long, cells array<long>")
    sum_exprs = ", ".join(f"sum(cells[{i}])" for i in range(_BLOCK_CELLS))
    block_sums = (
        partial_counts.groupBy("block").agg(expr(f"array({sum_exprs})")).toArrow()
    )
    total_counts, blocks = _allocate_blocked_zeros(shape)
    cells = block_sums[1].combine_chunks().flatten().to_numpy()
    blocks[block_sums[0].to_numpy()] = cells.reshape(-1, _BLOCK_CELLS)
    return total_counts


def _allocate_blocked_zeros(shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return two views of a zeroed buffer: one with ``shape``, and one as blocks (the last padded)."""
    size = math.prod(shape)
    blocks = np.zeros((math.ceil(size / _BLOCK_CELLS), _BLOCK_CELLS))
    return blocks.reshape(-1)[:size].reshape(shape), blocks
