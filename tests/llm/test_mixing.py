from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from quotelake.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from quotelake.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_ROWS, documents, count_rows, split_words


def reference_targets(sizes):
    """Allocate words by weight, capping each source at its limit and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(names)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        limits = {name: 3 * sizes[name] for name in weights}
        over_limit = {
            name: limit
            for name, limit in limits.items()
            if words_per_weight * weights[name] > limit
        }
        if not over_limit:
            return capped_targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        capped_targets |= over_limit
        weights = {
            name: weight for name, weight in weights.items() if name not in over_limit
        }


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[name], target / max(sizes[name], 1)
        [size_and_target] = {(row.source_size, row.target) for row in source_rows}
        assert size_and_target == (sizes[name], pytest.approx(target))
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_sample_meets_targets_regardless_of_partitioning(
    spark, sample, sample_texts, configure
):
    rows = sorted(source_mix(spark, sample).collect())
    assert_meets_targets(rows)
    assert [row.size for row in rows] == [
        len(split_words(t)) for _, t in sorted(sample_texts.items())
    ]
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(source_mix(spark, sample).collect()) == rows


def test_redistributes_excess_from_capped_sources(spark):
    counts = {"a": 1, "b": 10, "c": 89, "unweighted": 20}
    rows = [
        (i, "word", "en", name) for name, count in counts.items() for i in range(count)
    ]
    weights = spark.createDataFrame(
        [("a", 5), ("b", 2), ("c", 1), ("d", 9)], ["source", "weight"]
    )
    mixed_df = mix_sources(documents(spark, rows), weights)
    assert count_rows(mixed_df, "source") == {("a",): 3, ("b",): 30, ("c",): 87}


def test_many_sources_meet_targets_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i, "word " * (5000 // (i + 1)), "en", f"host-{i}") for i in range(2000)]
    docs = documents(spark, [*rows, (2000, "no host", "en", None)])
    assert_meets_targets(
        plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    )


def test_excludes_sources_with_invalid_weights_and_caps_upsampling(spark):
    weight_by_source = {
        "a": 1e-9,
        "b": 1e12,
        "c": math.nan,
        "d": math.inf,
        "e": -1.0,
        "f": None,
    }
    docs = documents(
        spark, [(i, "word", "en", name) for i, name in enumerate(weight_by_source)]
    )
    weights = spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )
    assert count_rows(mix_sources(docs, weights, share=10), "source") == {
        ("a",): 3,
        ("b",): 3,
    }


def test_seed_changes_sampling_offset(spark):
    docs = documents(spark, ["word " * size for size in range(1, 100)])
    weights = assign_cyclic_weights(docs, [1])
    first_mix, second_mix = (
        count_rows(mix_sources(docs, weights, 0.1, seed=seed), "doc_id")
        for seed in (1, 2)
    )
    assert first_mix != second_mix and {len(first_mix), len(second_mix)} <= {9, 10}


def test_edge_case_rows_are_sampled_according_to_plan(odd_docs):
    weights = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan = plan_mix(odd_docs, weights).collect()
    mixed_counts = count_rows(mix_sources(odd_docs, weights))
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert_meets_targets(plan)
    planned_counts = Counter(
        (row.identity.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row[0], row[3]) for row in mixed_counts.elements()) == planned_counts
    )
    assert set(mixed_counts) <= set(count_rows(odd_docs))


def test_mix_is_empty_when_input_has_no_words(spark, no_docs):
    for docs in (no_docs, documents(spark, ["", None])):
        assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
