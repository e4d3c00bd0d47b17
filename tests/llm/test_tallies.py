from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.exchange import _count_class_bigrams, _group_neighbours
from quotelake.llm.tallies import aggregate_partition_counts


@pytest.mark.parametrize("n_tasks", [2, 16])
def test_class_bigram_counting_emits_no_more_rows_than_input(
    spark, monkeypatch, n_tasks
):
    n_units, n_classes = 128, 64
    counts = np.random.default_rng(0).integers(1, 9, (n_units, n_units))
    first, second = np.indices(counts.shape).reshape(2, -1)
    bigrams = pa.table({"first": first, "second": second, "count": counts.ravel()})
    neighbours_df = _group_neighbours(
        spark.createDataFrame(bigrams), n_units
    ).repartition(n_tasks)
    output_dfs = []
    map_in_arrow = type(neighbours_df).mapInArrow

    def map_in_arrow_spy(*args):
        output_dfs.append(map_in_arrow(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(neighbours_df), "mapInArrow", map_in_arrow_spy)
    classes = np.arange(n_units) % n_classes
    one_hot = np.eye(n_classes)[classes]
    class_bigram_counts = _count_class_bigrams(neighbours_df, classes, n_classes)
    assert np.array_equal(class_bigram_counts, one_hot.T @ counts @ one_hot)
    assert 0 < sum(df.count() for df in output_dfs) <= n_units


@pytest.mark.parametrize("n_rows", [0, 1000])
@pytest.mark.parametrize("shape", [(3,), (2, 64), (67, 67), (64, 64, 64)])
def test_aggregated_counts_are_exact_for_any_shape(spark, shape, n_rows):
    size, weight = math.prod(shape), 2**33 + 1

    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(
                counts.reshape(-1), (batch["id"].to_numpy() ** 2 - 1) % size, weight
            )

    expected = np.bincount((np.arange(n_rows) ** 2 - 1) % size, minlength=size) * weight
    actual = aggregate_partition_counts(
        spark.range(n_rows, numPartitions=3), accumulate_counts, shape
    )
    assert np.array_equal(actual, expected.reshape(shape))
