"""Tests for history tables: reruns, late-arriving data and table maintenance."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.analytics.summaries import approx_distinct_markets
from quotelake.history.backfill import (
    OVERVIEW_HISTORY,
    ROUTE_HISTORY,
    backfill_best_spread,
    backfill_market_overview,
)
from quotelake.history.maintenance import (
    compact_raw_markets,
    expire_raw_history,
    repair_null_markers,
)
from quotelake.history.markets import (
    MARKET_NUMBERS,
    TYPED_MARKETS,
    merge_current_markets,
    quarantine_market_numbers,
)
from quotelake.history.price_ranges import SPREAD_HISTORY, update_spread_history
from quotelake.plans.creation import create_tables
from quotelake.plans.gates import GateError, require_row_count
from quotelake.plans.publishing import build_best_spread
from quotelake.plans.venues import merge_venue_directory
from quotelake.sources.raw import read_markets, read_venues
from quotelake.sources.schemas import RAW_MARKETS
from quotelake.sources.tables import Dataset
from tests.faults import stopped_before_changing
from tests.rows import (
    make_arrow_table,
    asset,
    make_timestamp,
    list_paths,
    append_source_files,
    market,
    values,
    venue,
)


def test_backfill_overwrites_only_days_in_source(spark, source, location):
    def make_source(prices_by_day):
        rows = [
            (day, *quote)
            for day in prices_by_day
            for quote in zip("ab", prices_by_day[day])
        ]
        return source(
            assets=[asset("x", run=make_timestamp(day)) for day in prices_by_day],
            markets=[
                market(venue_id, "x", price, run=make_timestamp(day))
                for day, venue_id, price in rows
            ],
        )

    for source_dir in (
        make_source({0: (1, 2), 1: (1, 2), 2: (1, 2)}),
        make_source({1: (1, 3), 2: (0, 2)}),
    ):
        backfill_best_spread(spark, source_dir, location)
        backfill_market_overview(spark, source_dir, location)
    dataset = Dataset(spark, location)
    routes_df = dataset.table(ROUTE_HISTORY).read()
    assert values(routes_df, "batch", "spread") == [
        (make_timestamp(0), 1),
        (make_timestamp(1), 2),
    ]
    assert dataset.table(OVERVIEW_HISTORY).read().count() == 3


def test_backfill_from_start_date_resolves_earlier_venue_names(spark, source, location):
    runs = make_timestamp(0.5, -1), make_timestamp(0.5)
    source_dir = source(
        assets=[asset("x", run=run) for run in runs],
        venues=[venue("a", "ancient", make_timestamp(-9))],
        markets=[
            market(*row, run=run)
            for run in runs
            for row in (("a", "x", 1), ("b", "x", 2))
        ],
    )
    create_tables(spark, source_dir, location)
    for input_dir in (source_dir, location):
        routes_df = backfill_best_spread(
            spark, input_dir, since=make_timestamp(1).date()
        )
        assert values(routes_df, "batch", "buy_venue") == [
            (make_timestamp(0.5), "Ancient")
        ]


def test_late_data_rewrites_only_its_partition_and_is_counted_once(
    spark, source, location
):
    on_time_dir = source(
        markets=[market("a", "x", 2), market("a", "x", 5, run=make_timestamp(1))]
    )
    late_dir = source(
        markets=[market("A", "x", 2, run=make_timestamp(0, 0.4)), market("b", "x", 3)]
    )
    update_spread_history(spark, on_time_dir, location)
    _, unaffected_partition = Dataset(spark, location).table(SPREAD_HISTORY).folders

    with stopped_before_changing(SPREAD_HISTORY):
        update_spread_history(spark, late_dir, location)
    expected = [
        (make_timestamp(0), "x", 3, 2, 2, 3, 0.5),
        (make_timestamp(1), "x", 1, 1, 5, 5, 0),
    ]
    assert values(update_spread_history(spark, late_dir, location)) == expected
    assert (
        unaffected_partition in Dataset(spark, location).table(SPREAD_HISTORY).folders
    )
    paths_before = list_paths(location)
    assert (
        values(update_spread_history(spark, f"file:{on_time_dir}/", location))
        == expected
    )
    assert list_paths(location) == paths_before


def test_spread_history_reflects_raw_table_appends_and_rewrites(
    spark, source, location
):
    def refresh_quote_counts():
        return values(update_spread_history(spark, location, location), "quote_count")

    raw_table = Dataset(spark, location).table(RAW_MARKETS)
    markets_df = read_markets(spark, source(markets=[market("a", "x", 1)]))
    for append_count in (1, 2):
        raw_table.append(raw_table.stage(markets_df))
        assert refresh_quote_counts() == [(append_count,)]
    compact_raw_markets(spark, location, location)
    assert refresh_quote_counts() == [(1,)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_merges_are_independent_of_arrival_order(spark, source, location, order):
    source_dirs = [
        source(
            venues=[
                venue("a", "Old", make_timestamp(0)),
                venue("gone", "None", make_timestamp(0)),
                venue(None, "Nobody"),
            ],
            markets=[
                market("a", "x", 9, run=make_timestamp(0)),
                market("a", "x", 0, run=make_timestamp(-1)),
            ],
        ),
        source(
            venues=[
                venue("A ", None, make_timestamp(1)),
                venue("a", "New", make_timestamp(1), venue_url="z"),
            ],
            markets=[
                market("a", "X", 2, None, run=make_timestamp(1)),
                market("a", "x", 1, 999, run=make_timestamp(1)),
            ],
        ),
        source(
            venues=[
                venue("a", "New", make_timestamp(1), venue_url="y"),
                venue("a", "Newer", make_timestamp(1)),
            ],
            markets=[
                market("a", "x", 2, 5, run=make_timestamp(1)),
                market("a", "x", "N/A", run=make_timestamp(2)),
            ],
        ),
    ]
    for index in order:
        venue_directory_df = merge_venue_directory(spark, source_dirs[index], location)
        current_markets_df = merge_current_markets(spark, source_dirs[index], location)
    assert values(venue_directory_df) == [
        ("a", "New", "y", make_timestamp(0), make_timestamp(1)),
        ("gone", "None", None, make_timestamp(0), make_timestamp(0)),
    ]
    assert values(current_markets_df) == [
        ("a", "x", "tether", 2, 5, make_timestamp(0), make_timestamp(1))
    ]


@pytest.mark.parametrize(
    "job",
    [
        merge_current_markets,
        merge_venue_directory,
        update_spread_history,
        approx_distinct_markets,
    ],
)
def test_new_export_files_are_processed_exactly_once(spark, source, location, job):
    source_dir = source(markets=[market("a", "x", 1)], venues=[venue("a", "first")])
    rows_before = values(job(spark, source_dir, location))
    markets = [market("b", "x", 2), market("a", "y", 3, run=make_timestamp(1))]
    append_source_files(source_dir, markets=markets, venues=[venue("b", "second")])
    assert (
        values(job(spark, source_dir, location))
        == values(job(spark, source_dir))
        != rows_before
    )
    paths_before = list_paths(location)
    job(spark, source_dir, location)
    assert list_paths(location) == paths_before


def test_overwritten_export_file_is_not_double_counted(spark, source, location):
    markets = [market("a", "x", 1), market("b", "x", 2)]
    update_spread_history(spark, source_dir := source(markets=markets[:1]), location)
    (file,) = Path(source_dir, "raw_markets.parquet").iterdir()
    pq.write_table(make_arrow_table(RAW_MARKETS, markets), file)
    assert values(
        update_spread_history(spark, source_dir, location), "quote_count"
    ) == [(2,)]


def test_backfill_uses_point_in_time_name_for_venue_renamed_every_batch(spark, source):
    runs = [make_timestamp(0, 2 * step) for step in range(1000)]
    source_dir = source(
        assets=[asset("x", run=run) for run in runs],
        venues=[
            venue("a", f"n{step}", make_timestamp(0, 2 * step - 1))
            for step in range(1000)
        ],
        markets=[
            market(*row, run=run)
            for run in runs
            for row in (("a", "x", 1), ("b", "x", 2))
        ],
    )
    routes_df = backfill_best_spread(spark, source_dir)
    assert values(routes_df, "batch", "buy_venue") == [
        (run, f"N{n}") for n, run in enumerate(runs)
    ]


def test_every_market_row_is_either_typed_or_quarantined(spark, source, location):
    markets = [
        market("fine", "x", " -1 ", " nan ", volume_percent=""),
        market("no price", "x", None),
        market("all bad", "x", "None", "N/A", volume_percent="inf"),
    ]
    source_dir = source(markets=markets * 2)
    quarantine_market_numbers(spark, source_dir, location)
    rerun_df = quarantine_market_numbers(spark, source_dir, location)
    assert values(rerun_df, "venue_id", "bad_columns") == [
        *[("all bad", "price_quote,volume_usd_24h,volume_percent")] * 2,
        *[("no price", "price_quote")] * 2,
    ]
    typed_df = Dataset(spark, location).table(TYPED_MARKETS).read()
    assert values(typed_df, *MARKET_NUMBERS) == [(-1, None, None)] * 2


def test_row_count_mismatch_fails_quality_gate():
    with pytest.raises(GateError, match="DQ_ERROR_05"):
        require_row_count("raw_markets", 3, 2)


def test_compaction_removes_only_exact_duplicates_and_is_idempotent(
    spark, source, location
):
    row = market("a", None, 1)
    source_dir = source(
        markets=[
            row,
            row,
            row | {"venue_id": "A"},
            row | {"batch_ts": make_timestamp(0, 1e-6)},
        ]
    )
    assert values(compact_raw_markets(spark, source_dir, location)) == [
        (make_timestamp(0).date(), 4, 3, 1)
    ]
    assert values(compact_raw_markets(spark, location, location)) == [
        (make_timestamp(0).date(), 3, 3, 0)
    ]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("quotelake.history.maintenance._FEWEST_ROWS_PER_TASK", 1)


def test_compaction_deduplicates_edge_case_rows_across_tasks(
    spark, source, location, small_tasks
):
    # Spark's hash functions skip nulls, so the first two pairs collide without being duplicates.
    id_pairs = [("a", None), (None, "a"), (None, None), ("", "a"), ("A ", "a")]
    runs = [
        make_timestamp(-20_000),
        make_timestamp(0),
        make_timestamp(0, 1e-6),
        make_timestamp(0.5),
        None,
    ]
    rows = [market(*pair, None, run=run) for pair in id_pairs for run in runs]
    source_dir = source(markets=rows * 2)
    append_source_files(source_dir, markets=rows[::-1])
    assert values(compact_raw_markets(spark, source_dir, location)) == [
        (None, 15, 5, 10),
        (make_timestamp(-20_000).date(), 15, 5, 10),
        (make_timestamp(0).date(), 30, 10, 20),
        (make_timestamp(1).date(), 15, 5, 10),
    ]
    compacted_df = Dataset(spark, location).table(RAW_MARKETS).read()
    assert values(compacted_df) == values(read_markets(spark, source(markets=rows)))


def test_compaction_splits_only_skewed_partitions(spark, source, location, small_tasks):
    skewed_day_rows = [market("a", "x", price) for price in range(2000)]
    small_day_rows = [
        market("a", "x", price, run=make_timestamp(day))
        for price in range(20)
        for day in range(1, 11)
    ]
    compact_raw_markets(
        spark, source(markets=skewed_day_rows + small_day_rows), location
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(location).rglob("*.parquet")
    ]
    assert (
        sum(rows_per_file) == 2200
        and max(rows_per_file) < 400
        and len(rows_per_file) < 20
    )


def test_repair_replaces_only_exact_null_markers_and_is_idempotent(
    spark, source, location
):
    def repair_and_get_counts(input_dir):
        report_df = repair_null_markers(spark, input_dir, location).filter(
            "column_name = 'venue_name'"
        )
        return values(
            report_df, "nulls_before", "none_replaced", "nan_replaced", "nulls_after"
        )

    non_markers = ["", " None", "N/A", "NaN"]
    source_dir = source(
        venues=[
            venue("a", name) for name in [None, "None", "None", "nan", *non_markers]
        ]
    )
    assert repair_and_get_counts(source_dir) == [(1, 2, 1, 4)]
    assert repair_and_get_counts(location) == [(4, 0, 0, 4)]
    names = values(read_venues(spark, location), "venue_name")
    assert names == [(name,) for name in [None] * 4 + non_markers]


def test_expiry_retains_rows_required_by_published_tables(spark, source, location):
    cutoff = make_timestamp(-13.5)
    source_dir = source(
        assets=[
            asset("x", run=run)
            for run in (make_timestamp(-13.5, -1e-6), cutoff, make_timestamp(0))
        ],
        venues=[
            venue("a", "former", make_timestamp(-40)),
            *[venue("A", "dormant", make_timestamp(-30))] * 2,
            venue("b", "old", make_timestamp(-30)),
            venue("b", "active", make_timestamp(0)),
            venue(None, "nobody", make_timestamp(-30)),
        ],
        markets=[
            market("a", "x", 1),
            market("b", "x", 2),
            market("a", "x", 1, run=make_timestamp(-20)),
        ],
    )
    create_tables(spark, source_dir, location)
    merge_venue_directory(spark, location, location)
    assert values(expire_raw_history(spark, location, location)) == [
        ("raw_assets", 2, 1, cutoff),
        ("raw_markets", 2, 1, make_timestamp(0)),
        ("raw_venues", 3, 3, make_timestamp(-30)),
    ]
    assert (
        values(expire_raw_history(spark, location, location), "rows_removed")
        == [(0,)] * 3
    )
    routes_df = build_best_spread(spark, location, location)
    assert values(routes_df, "buy_venue", "sell_venue") == [("Dormant", "Active")]


def test_summaries_are_unchanged_after_raw_data_expires(spark, source, location):
    source_dir = source(
        assets=[asset("x")],
        venues=[venue("a", "Alpha", make_timestamp(day)) for day in (-30, 0)],
        markets=[market("gone", "x", 1, run=make_timestamp(-30)), market("a", "x", 2)],
    )
    create_tables(spark, source_dir, location)
    jobs = [update_spread_history, approx_distinct_markets]
    jobs += [merge_venue_directory, merge_current_markets]
    results_before = [values(job(spark, location, location)) for job in jobs]
    expire_raw_history(spark, location, location)
    assert [values(job(spark, location, location)) for job in jobs] == results_before


def test_repaired_name_propagates_to_best_spread_and_venue_directory(
    spark, source, location
):
    markets = [market("a-1", "x", 1), market("b", "x", 2)]
    source_dir = source(
        assets=[asset("x")], venues=[venue("a-1", "None")], markets=markets
    )
    create_tables(spark, source_dir, location)
    merge_venue_directory(spark, location, location)
    repair_null_markers(spark, location, location)
    assert values(build_best_spread(spark, location), "buy_venue") == [("A 1",)]
    assert values(merge_venue_directory(spark, location, location), "venue_name") == [
        (None,)
    ]
