"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, struct, when, xxhash64

from quotelake.analytics.prices import cross_quote_prices, venue_premium
from quotelake.analytics.rankings import top_assets_by_market_cap
from quotelake.analytics.spreads import spread_episodes
from quotelake.analytics.summaries import approx_spread_quantiles, volume_rollup
from quotelake.history.maintenance import compact_raw_markets
from quotelake.operators.joins import join_dimension
from quotelake.operators.robust import aggregate_with_median, with_group_median
from quotelake.plans.creation import create_tables
from quotelake.plans.routes import best_routes, past_routes
from quotelake.sources.raw import read_history, read_snapshot
from quotelake.sources.schemas import RAW_ASSETS
from quotelake.sources.tables import Dataset, Table
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from tests.rows import asset, make_timestamp, append_source_files, market


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_snapshot_prunes_partitions_and_pushes_down_batch_filter(
    spark, awkward, location, plan_of
):
    create_tables(spark, awkward, location)
    markets_df = read_snapshot(spark, location).markets
    plan = plan_of(markets_df)
    assert re.search(r"PartitionFilters: \[[^\]]*ingest_date#\d+ = 2018-11-08", plan)
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(batch_ts" in pushed_filters
        and "LessThan(batch_ts" in pushed_filters
    )
    assert not any("2018-10" in file for file in markets_df.inputFiles())


def test_job_prunes_columns_and_parses_each_once(spark, sample, plan_of):
    plan = plan_of(approx_spread_quantiles(spark, sample))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert "price_quote" in schema and "volume" not in schema and "symbol" not in schema
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("routes", [best_routes, past_routes])
def test_routes_scan_each_table_once_and_use_partial_aggregation(
    spark, sample, plan_of, routes
):
    plan = plan_of(routes(read_history(spark, sample)))
    # past_routes adds a two-column scan to find the batches in which each venue has quotes.
    key_scans = plan.count("ReadSchema: struct<venue_id:string,batch_ts:timestamp>")
    assert (plan.count("FileScan") - key_scans, key_scans) == (3, routes is past_routes)
    assert "partial_min(buy" in plan and "partial_min(sell" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(top_assets_by_market_cap(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_joins_respect_auto_broadcast_threshold(spark, configure, sample, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in (
        past_routes(read_history(spark, sample)),
        cross_quote_prices(spark, sample),
    ):
        assert "Broadcast" not in plan_of(df)


def test_calendar_join_does_not_shuffle_by_batch(spark, configure, sample, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    plan = plan_of(spread_episodes(spark, sample))
    assert not re.search(r"hashpartitioning\((xxhash64\()?batch#", plan)


def test_large_group_median_uses_broadcast_join(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    key = col("id") < 10
    value = xxhash64("id").cast("double")
    df = spark.range(20_000).select(key.alias("key"), value.alias("value"))
    plan = plan_of(with_group_median(df, ["key"], "value", "median", group_limit=100))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_dimension_join_splits_skewed_key_between_aggregations(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    fact_df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    dimension_df = fact_df.groupBy("key").count()
    result_df = (
        join_dimension(fact_df, dimension_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(struct("*")))
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("folder", ["sample", "large_sample"])
def test_compaction_shuffles_once(
    request, spark, location, monkeypatch, plan_of, folder
):
    original_stage, stage_calls = Table.stage, []

    def stage_spy(table, df, shuffle=True):
        stage_calls.append((plan_of(df).count("Exchange"), shuffle))
        return original_stage(table, df, shuffle)

    monkeypatch.setattr(Table, "stage", stage_spy)
    compact_raw_markets(spark, request.getfixturevalue(folder), location)
    assert stage_calls == [(1, False)]


def test_rollup_scans_once_and_does_not_expand_market_rows(spark, sample, plan_of):
    rollup_df = volume_rollup(spark, sample)
    rollup_df.collect()
    plan = plan_of(rollup_df).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1
    for expand_node in re.findall(r"Expand .*", plan):
        assert not ("venue_id" in expand_node and "base_id" in expand_node)


def test_rollup_partition_count_scales_with_input_size(
    spark, configure, source, plan_of
):
    def get_partition_count():
        plan = plan_of(volume_rollup(spark, source_dir))
        return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\),", plan)))

    configure(
        {"spark.sql.files.maxPartitionBytes": "1m", "spark.sql.shuffle.partitions": "2"}
    )
    source_dir = source(markets=[market("a", "x", 1)])
    single_file_partitions = get_partition_count()
    append_source_files(source_dir, markets=[market("b", "x", 1)])
    assert get_partition_count() == 2 * single_file_partitions


@pytest.fixture
def files_of_ratios(spark, configure, source, monkeypatch):
    """Return a function that lists each venue's ratio files for 20 days of one asset's quotes."""
    venue_files = []
    batches = [make_timestamp(day) for day in range(20)]

    def aggregate_spy(df, *args):
        venue_files.extend(
            df.select("venue_id", input_file_name()).distinct().collect()
        )
        return aggregate_with_median(df, *args)

    def get_ratio_files(venue_ids):
        assets = [asset("x", price_usd=1, run=batch) for batch in batches]
        markets = [
            market(venue_id, "x", 2, run=batch)
            for venue_id in venue_ids
            for batch in batches
        ]
        venue_premium(spark, source(assets=assets, markets=markets))
        return [file for _, file in venue_files]

    monkeypatch.setattr(
        "quotelake.analytics.prices.aggregate_with_median", aggregate_spy
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return get_ratio_files


def test_venue_premium_splits_skewed_asset_and_keeps_each_market_in_one_partition(
    files_of_ratios,
):
    files = files_of_ratios(range(200))
    assert len(files) == 200 and len(set(files)) > 3


def test_venue_premium_splits_market_with_many_duplicates(files_of_ratios):
    assert len(files_of_ratios(["a"] * 400)) > 3


def test_venue_premium_avoids_builtin_percentile_aggregate(spark, sample, plan_of):
    assert not re.search(
        "partial_(percentile|median)", plan_of(venue_premium(spark, sample))
    )


def test_micro_batches_use_adaptive_query_execution(spark, awkward, location):
    aqe_settings = []

    def record_aqe_setting(dataset, _):
        aqe_settings.append(dataset.spark.conf.get("spark.sql.adaptive.enabled"))

    run_stream(
        StreamSource(awkward, [RAW_ASSETS]),
        "probe",
        Dataset(spark, location),
        record_aqe_setting,
        Pace(),
    )
    assert aqe_settings == ["true"]
