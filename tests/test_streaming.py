"""Tests that streams match batch results despite out-of-order files and mid-batch failures."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quotelake.history.maintenance import repair_null_markers
from quotelake.plans import sql as plans
from quotelake.plans.publishing import build_best_spread, build_market_overview
from quotelake.sources.catalog import register_views
from quotelake.sources.landing import land_responses
from quotelake.sources.schemas import BEST_SPREAD, MARKET_OVERVIEW, RAW_VENUES
from quotelake.sources.tables import Dataset
from quotelake.streaming import sql
from quotelake.streaming.activity import (
    DAILY_VENUE_ACTIVITY,
    MARKET_OBSERVATIONS,
    stream_daily_venue_activity,
)
from quotelake.streaming.pages import REJECTED_PAGES, stream_load_pages
from quotelake.streaming.price_gaps import (
    PRICE_GAP_ALERTS,
    PRICE_REPORTS,
    stream_price_gap_alerts,
)
from quotelake.streaming.price_jumps import (
    LAST_PRICES,
    PRICE_STEPS,
    find_neighbour_partitions,
    stream_price_jumps,
)
from quotelake.streaming.refined import stream_best_spread, stream_market_overview
from quotelake.streaming.runner import Pace
from quotelake.streaming.state import read_matching_batches
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.faults import stopped_before_changing
from tests.rows import (
    asset,
    make_timestamp,
    append_source_files,
    market,
    make_page,
    save_responses,
    make_valid_run_pages,
    values,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each case is (streaming job, input tables, table to inject a failure at, reference SQL).
STREAMS = [
    (stream_load_pages, ["pages"], RAW_VENUES, sql.PAGES_LOADED),
    (stream_best_spread, ["markets"], BEST_SPREAD, plans.BEST_SPREAD),
    (stream_market_overview, ["assets"], MARKET_OVERVIEW, plans.MARKET_OVERVIEW),
    (
        stream_daily_venue_activity,
        ["markets"],
        DAILY_VENUE_ACTIVITY,
        sql.DAILY_VENUE_ACTIVITY,
    ),
    (
        stream_price_gap_alerts,
        ["markets", "assets"],
        PRICE_GAP_ALERTS,
        sql.PRICE_GAP_ALERTS,
    ),
    (
        stream_daily_venue_activity,
        ["markets"],
        MARKET_OBSERVATIONS,
        sql.DAILY_VENUE_ACTIVITY,
    ),
    (
        stream_price_gap_alerts,
        ["markets", "assets"],
        PRICE_REPORTS,
        sql.PRICE_GAP_ALERTS,
    ),
    (stream_price_jumps, ["assets"], LAST_PRICES, sql.PRICE_JUMP_ALERTS),
]


@pytest.mark.parametrize("case", STREAMS, ids=lambda case: case[0].__name__)
def test_stream_recovers_from_failure_with_out_of_order_input(
    spark, source, location, case
):
    job, input_tables, failing_table, reference_sql = case
    tables = generate_edge_case_tables()

    def get_input_chunk(index):
        return {name: tables[name][index::3] for name in input_tables}

    source_dir = source(**tables | get_input_chunk(0))
    job(spark, source_dir, location)
    append_source_files(source_dir, **get_input_chunk(1))
    with stopped_before_changing(failing_table):
        job(spark, source_dir, location)
    append_source_files(source_dir, **get_input_chunk(2))
    assert_matches_sql(
        job(spark, source_dir, location, pace=ONE_FILE_PER_BATCH),
        source_dir,
        reference_sql,
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, source, location):
    def wait_for_view_rows(min_rows):
        deadline = time.monotonic() + 120
        while spark.table("dashboard.market_overview").count() < min_rows:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    source_dir = source(assets=[asset("first")])
    register_views(Dataset(spark, location), "dashboard")
    Dataset(spark, location).table(MARKET_OVERVIEW).create()
    (new_file,) = Path(source(assets=[asset("second")]), "raw_assets.parquet").iterdir()
    with ThreadPoolExecutor() as pool:
        trigger = Pace(interval="200 milliseconds")
        stream_future = pool.submit(
            stream_market_overview, spark, source_dir, location, trigger
        )
        try:
            wait_for_view_rows(1)
            Path(source_dir, "raw_assets.parquet", "later.parquet").hardlink_to(
                new_file
            )
            wait_for_view_rows(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(stream_future.result(), "asset_id") == [("first",), ("second",)]


def test_missing_source_table_raises_file_not_found(spark, location):
    with pytest.raises(FileNotFoundError, match="raw_assets.parquet"):
        stream_market_overview(spark, location)


def test_rejected_pages_are_stored_with_reason(spark, source, location):
    # The truncated response body is synthetic test data.
    pages = [
        make_page("assets", [{}], status=500),
        make_page("assets", "{"),
        make_page("rates", [{}]),
    ]
    stream_load_pages(
        spark, source(pages=[*pages, make_page("assets", [{}])]), location
    )
    rejected_df = Dataset(spark, location).table(REJECTED_PAGES).read()
    reasons = ["http_error", "malformed_body", "unknown_endpoint"]
    assert values(rejected_df, "page_id", "reason") == list(enumerate(reasons))


def test_stream_reads_file_with_old_modification_time(spark, source, location):
    source_dir = source(assets=[asset("first")])
    stream_market_overview(spark, source_dir, location)
    append_source_files(source_dir, assets=[asset("restored")])
    os.utime(max(Path(source_dir, "raw_assets.parquet").iterdir()), (1, 1))
    overview_df = stream_market_overview(spark, source_dir, location)
    assert values(overview_df, "asset_id") == [("first",), ("restored",)]


def test_retracting_last_route_does_not_empty_table(spark, source, location):
    source_dir = source(
        assets=[asset("x")], markets=[market("a", "x", 1), market("b", "x", 2)]
    )
    assert values(stream_best_spread(spark, source_dir, location), "spread") == [(1,)]
    append_source_files(
        source_dir,
        markets=[
            market("a", "x", 1, run=make_timestamp(1)),
            market("b", "x", 4, run=make_timestamp(1)),
        ],
    )
    assert values(stream_best_spread(spark, source_dir, location), "spread") == [(1,)]
    assert Dataset(spark, location).table(BEST_SPREAD).version == 1
    append_source_files(source_dir, markets=[market("c", "x", None)])
    assert values(stream_best_spread(spark, source_dir, location)) == []
    assert values(Dataset(spark, location).table(BEST_SPREAD).read(), "spread") == [
        (1,)
    ]
    append_source_files(source_dir, assets=[asset("x", run=make_timestamp(1))])
    assert values(
        stream_best_spread(spark, source_dir, location), "batch", "spread"
    ) == [(make_timestamp(1), 3)]


def test_overview_stream_tracks_latest_batch_after_batch_build(spark, source, location):
    source_dir = source(assets=[asset("first")])
    build_market_overview(spark, source_dir, location)
    arrivals = [
        (asset("same second", run=make_timestamp(0, 0.5)), ["first", "same second"]),
        (asset("newer", run=make_timestamp(1)), ["newer"]),
        (asset("late", run=make_timestamp(0)), ["newer"]),
    ]
    for row, expected_ids in arrivals:
        append_source_files(source_dir, assets=[row])
        overview_df = stream_market_overview(spark, source_dir, location)
        assert values(overview_df, "asset_id") == [
            (asset_id,) for asset_id in expected_ids
        ]


def test_late_market_does_not_revert_routes_to_older_batch(spark, source, location):
    def create_source_with_route(run):
        markets = [market("a", "x", 1, run=run), market("b", "x", 2, run=run)]
        return source(assets=[asset("x", run=run)], markets=markets)

    stream_best_spread(
        spark, source_dir := create_source_with_route(make_timestamp(0)), location
    )
    build_best_spread(spark, create_source_with_route(make_timestamp(1)), location)
    append_source_files(source_dir, markets=[market("c", "x", 5)])
    assert values(stream_best_spread(spark, source_dir, location)) == []
    assert values(Dataset(spark, location).table(BEST_SPREAD).read(), "batch") == [
        (make_timestamp(1),)
    ]


def test_late_price_retracts_jump_alert_without_rewriting_older_partitions(
    spark, source, location
):
    def ingest_and_get_alerts(prices_by_day):
        append_source_files(
            source_dir,
            assets=[
                asset("x", run=make_timestamp(day), price_usd=price)
                for day, price in prices_by_day.items()
            ],
        )
        return values(
            stream_price_jumps(spark, source_dir, location), "batch", "previous_batch"
        )

    source_dir = source()
    assert ingest_and_get_alerts({0: 100}) == []
    (first_partition,) = Dataset(spark, location).table(PRICE_STEPS).folders
    assert ingest_and_get_alerts({30: 118}) == [(make_timestamp(30), make_timestamp(0))]
    assert ingest_and_get_alerts({15: 109}) == []
    assert first_partition in Dataset(spark, location).table(PRICE_STEPS).folders


def test_late_price_rewrites_own_and_next_price_partitions(spark, source, location):
    days_by_asset = {"x": [0, 1, 5, 6, 7], "y": range(8)}
    prices = [
        asset(asset_id, run=make_timestamp(day), price_usd=100)
        for asset_id in days_by_asset
        for day in days_by_asset[asset_id]
    ]
    stream_price_jumps(spark, source_dir := source(assets=prices), location)
    append_source_files(
        source_dir, assets=[asset("x", run=make_timestamp(2), price_usd=200)]
    )
    alerts = values(stream_price_jumps(spark, source_dir, location), "batch", "ratio")
    assert alerts == [(make_timestamp(2), 2), (make_timestamp(5), 0.5)]
    changed_dates = Dataset(spark, location).table(PRICE_STEPS).days_changed_since(1)
    assert changed_dates == [make_timestamp(2).date(), make_timestamp(5).date()]


def test_late_price_scans_only_neighbour_partitions(spark, source, location):
    def get_scanned_days(asset_id, day):
        new_prices_df = spark.createDataFrame(
            [(asset_id, make_timestamp(day), 200.0)], LAST_PRICES.schema
        )
        partition_dates = find_neighbour_partitions(
            steps_table, new_prices_df, last_prices_table.read()
        )
        return sorted(
            (partition_date - make_timestamp(0).date()).days
            for partition_date in partition_dates
        )

    days_by_asset = {"rare": [0, 7, 19], "daily": range(20)}
    prices = [
        asset(asset_id, run=make_timestamp(day), price_usd=100)
        for asset_id in days_by_asset
        for day in days_by_asset[asset_id]
    ]
    stream_price_jumps(spark, source_dir := source(assets=prices), location)
    steps_table, last_prices_table = map(
        Dataset(spark, location).table, (PRICE_STEPS, LAST_PRICES)
    )
    assert get_scanned_days("daily", 2) == [2, 3]
    assert get_scanned_days("rare", 1) == list(range(1, 9))
    assert get_scanned_days("rare", 19) == [19]
    assert get_scanned_days("rare", 25) == []

    late_arrivals = [("rare", -1), ("rare", 1), ("rare", 18), ("daily", 12)]
    append_source_files(
        source_dir,
        assets=[
            asset(asset_id, run=make_timestamp(day), price_usd=200)
            for asset_id, day in late_arrivals
        ],
    )
    assert_matches_sql(
        stream_price_jumps(spark, source_dir, location),
        source_dir,
        sql.PRICE_JUMP_ALERTS,
    )


@pytest.mark.parametrize(
    "job", [stream_price_jumps, stream_daily_venue_activity, stream_price_gap_alerts]
)
def test_replaying_old_rows_is_idempotent(spark, source, location, job):
    assets = [asset("x", run=make_timestamp(day), price_usd=2**day) for day in range(3)]
    markets = [market("a", "x", 9, run=make_timestamp(day)) for day in range(3)]
    initial_rows = values(
        job(spark, source_dir := source(assets=assets, markets=markets), location)
    )
    append_source_files(source_dir, assets=assets[:1], markets=markets[:1])
    assert values(job(spark, source_dir, location)) == initial_rows != []
    assert {table.version for table in Dataset(spark, location).tables()} == {1}


def test_read_matching_batches_filters_by_batch_and_prunes_partitions(
    spark, source, location
):
    markets = [
        market("a", "x", 1, run=run)
        for run in (make_timestamp(0), make_timestamp(0, 60), make_timestamp(1))
    ]
    stream_daily_venue_activity(spark, source(markets=markets), location)
    state_table = Dataset(spark, location).table(MARKET_OBSERVATIONS)
    state_df = state_table.read()
    matched_df = read_matching_batches(
        state_table, state_df.filter(state_df.batch == make_timestamp(0, 60))
    )
    assert values(matched_df, "batch") == [(make_timestamp(0, 60),)]
    assert all("2018-11-01" in file for file in matched_df.inputFiles())


def test_stream_resumed_after_batch_build_publishes_no_duplicates(
    spark, source, location
):
    stream_market_overview(
        spark, source_dir := source(assets=[asset("first")]), location
    )
    append_source_files(source_dir, assets=[asset("second", run=make_timestamp(1))])
    build_market_overview(spark, source_dir, location)
    assert values(stream_market_overview(spark, source_dir, location), "asset_id") == [
        ("second",)
    ]


def test_streams_run_end_to_end_from_response_files_to_overview(
    spark, tmp_path, location
):
    def ingest_and_get_overview(asset_id):
        responses_dir = save_responses(
            tmp_path / "run", make_valid_run_pages(make_timestamp(0), asset_id)
        )
        land_responses(spark, responses_dir, location, run=make_timestamp(0))
        stream_load_pages(spark, location, location)
        return values(stream_market_overview(spark, location, location), "asset_id")

    assert ingest_and_get_overview("x") == [("x",)]
    repair_null_markers(spark, location, location)
    assert ingest_and_get_overview("y") == [("x",), ("y",)]
