"""Check the generic operators' small-input and distributed paths against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, count, desc, median
from pyspark.sql.types import StructType

from quotelake.operators.graphs import connected_components
from quotelake.operators.joins import join_dimension, join_as_of
from quotelake.operators.ranking import (
    first_per_key,
    top_k_per_group,
    with_global_row_number,
)
from quotelake.operators.robust import (
    GROUP_LIMIT,
    aggregate_with_median,
    sigma_clip,
    with_group_median,
)
from quotelake.operators.shaping import (
    conform_to_schema,
    filter_without_pushdown,
    union_by_name,
)
from quotelake.operators.snapshots import (
    get_common_batches,
    filter_by_batches,
    get_latest_batch,
    get_latest_two_batches,
)
from quotelake.operators.stretches import collapse_consecutive_batches
from tests.rows import make_timestamp, create_df, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_sample_distributions() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "constant": [0.1] * 30,
        "heavy tails": [rng.lognormvariate(0, 0.6) for _ in range(150)],
        "one stray": [0.1] * 20 + [900.0],
        "pair": [1.0, 2.0],
        "single": [5.0],
        "ties": [float(rng.randrange(4)) for _ in range(41)],
        "two halves": [1.0] * 10 + [3.0] * 10,
    }


def groups_to_df(spark, groups):
    rows = [(key, value) for key, group in groups.items() for value in group]
    return create_df(spark, rows, "key string, value double")


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    schema = StructType.fromDDL("b string, absent string, a string")
    result_df = conform_to_schema(
        create_df(spark, [(1, True, "x")], "a int, b boolean, extra string"), schema
    )
    assert result_df.columns == schema.names
    assert (
        values(result_df)
        == values(conform_to_schema(result_df, schema))
        == [("true", None, "1")]
    )


def test_union_keeps_duplicates_and_matches_columns_by_name(spark):
    wide_df = create_df(spark, [(1, 2)], "a int, b int")
    narrow_df = create_df(spark, [(3,)], "b int")
    assert values(union_by_name([wide_df, narrow_df, wide_df])) == [
        (None, 3),
        (1, 2),
        (1, 2),
    ]


def test_filter_without_pushdown_drops_false_and_null(spark):
    df = create_df(spark, [(1,), (2,), (2,), (3,), (None,)], "a int")
    assert values(filter_without_pushdown(df, col("a") > 1, col("a") < 3)) == [
        (2,),
        (2,),
    ]


def test_snapshots_have_one_second_granularity(spark):
    timestamps = [
        make_timestamp(0, -1e-6),
        make_timestamp(0),
        make_timestamp(0, 0.999999),
        make_timestamp(0, 1),
        make_timestamp(0, 1.5),
    ]
    raw_df = create_df(spark, [(ts,) for ts in timestamps], "batch_ts timestamp")
    assert values(filter_by_batches(raw_df, make_timestamp(0))) == [
        (make_timestamp(0),),
        (make_timestamp(0, 0.999999),),
    ]
    assert values(filter_by_batches(raw_df, None)) == []
    assert get_latest_batch(raw_df) == make_timestamp(0, 1)
    assert get_latest_two_batches(get_common_batches(raw_df)) == (
        make_timestamp(0),
        make_timestamp(0, 1),
    )
    assert get_latest_two_batches(
        get_common_batches(filter_by_batches(raw_df, make_timestamp(0)))
    ) == (None, None)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1)]),
        ("left", [(None, None), ("", None), ("a", 1)]),
        ("left_semi", [("a",)]),
        ("left_anti", [(None,), ("",)]),
    ],
)
def test_null_join_key_never_matches(spark, how, expected):
    fact_df = create_df(spark, [("a",), ("",), (None,)], "key string")
    dimension_df = create_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert values(join_dimension(fact_df, dimension_df, ["key"], how)) == expected


@pytest.mark.parametrize("max_age", [None, 0, 7])
def test_as_of_join_matches_linear_search(spark, max_age):
    rng = random.Random(5)
    versions = sorted({(rng.choice("ab"), rng.randrange(60)) for _ in range(14)})
    facts = [(key, second) for key in "abc" for second in range(70)]

    def find_version(key, as_of):
        oldest = 0 if max_age is None else as_of - max_age
        return max(
            (t for k, t in versions if k == key and oldest <= t <= as_of), default=None
        )

    def create_timestamped_df(rows, column_name):
        timestamped_rows = [
            (key, make_timestamp(0, second), second) for key, second in rows
        ]
        return create_df(
            spark, timestamped_rows, f"key string, batch timestamp, {column_name} int"
        )

    joined_df = join_as_of(
        create_timestamped_df(facts, "now"),
        create_timestamped_df(versions, "version"),
        ["key"],
        max_age,
    )
    assert values(joined_df, "key", "now", "version") == [
        (*fact, find_version(*fact)) for fact in facts
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_is_exact_for_small_and_large_k(spark, k):
    df = spark.range(3000).select((col("id") < 2).alias("is_rare"), "id")
    hot_key_rows = [(False, 2999 - index, index + 1) for index in reversed(range(k))]
    expected = [*hot_key_rows, (True, 0, 2), (True, 1, 1)]
    assert values(top_k_per_group(df, ["is_rare"], [desc("id")], k)) == expected
    assert values(first_per_key(df, ["is_rare"], [desc("id")])) == [
        (False, 2999),
        (True, 1),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = with_global_row_number(spark.range(500), [desc("id")])
    assert values(numbered_df) == list(enumerate(reversed(range(500)), start=1))


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 20, 0])
def test_medians_are_exact_for_any_group_limit(spark, configure, group_limit):
    configure(NO_COALESCE_CONF)
    groups = make_sample_distributions()
    df = groups_to_df(spark, groups)
    expected = [
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    ]
    aggregations = [count("*").alias("size")]
    per_group_df = aggregate_with_median(
        df, ["key"], "value", "mid", aggregations, group_limit
    )
    assert values(per_group_df) == expected
    per_row_df = with_group_median(df, ["key"], "value", "mid", group_limit)
    assert Counter(values(per_row_df, "key", "group_size", "mid")) == {
        row: row[1] for row in expected
    }


def test_medians_match_spark_builtin_on_edge_cases(spark):
    infinity = float("inf")
    groups = {
        "huge": [1.7e308, 1.6e308],
        "infinite": [infinity, infinity],
        "half infinite": [1.0, infinity],
        "tiny": [5e-324, 5e-324],
        "rounded": [0.1, 0.2, 0.7, 0.7],
        "some null": [None, 3.0, 1.0],
        "all null": [None],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_df(spark, rows, "key string, value double")
    result_df = aggregate_with_median(df, ["key"], "value", "mid", [count("*")])
    assert values(result_df, "key", "mid") == values(
        df.groupBy("key").agg(median("value"))
    )


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 20])
def test_sigma_clip_matches_python_reference_for_any_group_limit(spark, group_limit):
    def clip_group(group):
        mean = statistics.mean(group)
        max_deviation = 2.5 * statistics.pstdev(group)
        inliers = [value for value in group if abs(value - mean) <= max_deviation]
        return (
            (len(inliers), mean, min(inliers), max(inliers))
            if inliers == group
            else clip_group(inliers)
        )

    groups = make_sample_distributions()
    actual = values(
        sigma_clip(groups_to_df(spark, groups), ["key"], "value", 2.5, group_limit)
    )
    expected = [(key, len(group), *clip_group(group)) for key, group in groups.items()]
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("group_limit", [1, GROUP_LIMIT])
def test_sigma_clip_bounds_are_inclusive(spark, group_limit):
    groups = {"above": [100.0] * 25 + [129.0] * 4, "below": [50.0] * 25 + [21.0] * 4}
    clipped_df = sigma_clip(
        groups_to_df(spark, groups), ["key"], "value", 2.5, group_limit
    )
    assert values(clipped_df, "kept_count") == [(29,), (29,)]


def test_collapse_consecutive_batches_matches_itertools_groupby(spark):
    labels = ["a", "a", None, None, "b", "a", "a", "a"]
    rows = [("key", make_timestamp(day), label) for day, label in enumerate(labels)]
    series_df = create_df(
        spark, rows[::-1], "key string, batch timestamp, label string"
    )
    runs = [[*days] for _, days in groupby(range(len(labels)), labels.__getitem__)]
    next_batches = [make_timestamp(days[0]) for days in runs[1:]] + [None]
    expected = [
        (
            index + 1,
            labels[days[0]],
            make_timestamp(days[0]),
            make_timestamp(days[-1]),
            len(days),
            next_batches[index],
        )
        for index, days in enumerate(runs)
    ]
    columns = (
        "ordinal",
        "label",
        "first_batch",
        "last_batch",
        "batch_count",
        "next_batch",
    )
    assert (
        values(collapse_consecutive_batches(series_df, ["key"], ["label"]), *columns)
        == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [f"c{index:03d}" for index in random.Random(1).sample(range(200), 200)]
    leaves = [f"leaf{index}" for index in range(30)]
    edges = [
        *pairwise(chain),
        *[("star", leaf) for leaf in leaves] * 2,
        ("loop", "loop"),
    ]
    expected = [(node, "c000", 200) for node in chain]
    expected += [(node, "leaf0", 31) for node in [*leaves, "star"]]
    components_df = connected_components(create_df(spark, edges, "a string, b string"))
    assert values(components_df) == sorted(expected)
