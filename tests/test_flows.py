"""End-to-end tests for response file ingestion, SQL views, streaming and schema evolution.

All API responses, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import pytest

from quotelake.history.adoption import adopt_source_field
from quotelake.history.maintenance import compact_raw_markets
from quotelake.plans.elt import run_elt
from quotelake.plans.gates import GateError
from quotelake.plans.publishing import build_best_spread
from quotelake.plans.response_files import PAGE_OUTCOMES, load_response_files
from quotelake.plans.serving import serve_refined_tables
from quotelake.sources.catalog import register_views
from quotelake.sources.raw import read_markets
from quotelake.sources.schemas import MARKET_OVERVIEW, RAW_MARKETS
from quotelake.sources.tables import Dataset
from quotelake.streaming.counted import EARLIER_LISTINGS, EffectiveHistory
from quotelake.streaming.elt import stream_elt
from tests.faults import stopped_before_changing
from tests.rows import (
    asset,
    make_timestamp,
    list_paths,
    append_source_files,
    market,
    make_page,
    save_responses,
    make_valid_run_pages,
    values,
    venue,
)


def test_load_records_outcome_for_every_response_file(spark, tmp_path, location):
    landing_dir = tmp_path / "landing"
    first_run = make_timestamp(0, 0.25)
    second_run = make_timestamp(1)
    assets, venues, markets = make_valid_run_pages(first_run)
    unlisted_page = make_page("markets", [{}], requested_id="y")
    rate_limited_page = {**markets, "http_status": 429}
    save_responses(
        landing_dir / "run=20181101T120000.25Z",
        [assets, venues, unlisted_page, rate_limited_page],
    )
    with stopped_before_changing(PAGE_OUTCOMES):
        load_response_files(spark, str(landing_dir), location)
    save_responses(
        landing_dir / "run=20181101T120000.25Z",
        [{**markets, "requested_id": "name=%09X"}],
    )
    save_responses(
        landing_dir / "run=20181102T120000Z",
        [assets, make_page("exchanges", ""), markets],
    )
    with pytest.raises(GateError, match="LOAD_ERROR.*2018-11-02"):
        load_response_files(spark, str(landing_dir), location, raise_on_failure=True)

    paths_before = list_paths(location)
    assert values(
        load_response_files(spark, str(landing_dir), location).drop("page_id")
    ) == [
        ("assets", 200, first_run, False, "loaded", 1),
        ("assets", 200, second_run, True, "loaded", 1),
        ("exchanges", 200, first_run, False, "loaded", 1),
        ("exchanges", 200, second_run, True, "failed", 0),
        ("markets", 200, first_run, False, "loaded", 2),
        ("markets", 200, first_run, False, "skipped", 0),
        ("markets", 200, second_run, True, "skipped", 0),
        ("markets", 429, first_run, False, "failed", 0),
    ]
    assert (
        list_paths(location) == paths_before
        and read_markets(spark, location).count() == 2
    )


def test_sql_views_reflect_last_successful_publish(spark, source):
    assets = [
        asset(asset_id, run=make_timestamp(day))
        for day in (1, 2)
        for asset_id in ("x", "x", None)
    ]
    markets = [
        market("a", "x", 1, run=make_timestamp(1)),
        market("b", "x", 2, run=make_timestamp(1)),
    ]
    source_dir = source(assets=assets, markets=markets)
    boundaries = [make_timestamp(1).isoformat(), make_timestamp(2).isoformat()]
    assert values(
        serve_refined_tables(
            spark, source_dir, database="served", boundaries=boundaries
        )
    ) == [
        (1, "best_spread", "DQ_ERROR_01", 0, 0, None),
        (1, "market_overview", "DQ_ERROR_01", 0, 0, None),
        (2, "best_spread", "OK", 1, 1, make_timestamp(1)),
        (2, "market_overview", "OK", 3, 1, make_timestamp(1)),
        (3, "best_spread", "DQ_ERROR_03", 1, 1, make_timestamp(1)),
        (3, "market_overview", "DQ_ERROR_03", 3, 1, make_timestamp(1)),
    ]
    assert values(spark.newSession().table("served.best_spread"), "spread") == [(1,)]


def test_stream_falls_back_when_published_run_is_invalidated(
    spark, source, location, caplog
):
    historical_markets = [market("a", "x", 1), market("b", "x", 3)]
    source_dir = source(
        assets=[asset("x", "x")],
        markets=historical_markets,
        pages=make_valid_run_pages(make_timestamp(3))[:2],
    )

    def ingest_and_get_routes(*pages):
        append_source_files(source_dir, pages=list(pages))
        return values(
            stream_elt(spark, source_dir, location), "batch", "spread", "overview_rows"
        )

    assert ingest_and_get_routes(*make_valid_run_pages(make_timestamp(0))) == [
        (make_timestamp(0), 2, 2)
    ]
    with stopped_before_changing(MARKET_OVERVIEW):
        ingest_and_get_routes(make_valid_run_pages(make_timestamp(3))[2])
    assert values(
        stream_elt(spark, source_dir, location), "batch", "overview_rows"
    ) == [(make_timestamp(3), 1)]
    assert ingest_and_get_routes(
        make_page("exchanges", "", make_timestamp(3)),
        make_page("assets", "", make_timestamp(0)),
    ) == [(make_timestamp(0), 2, 1)]
    assert "void" in caplog.text


def test_stream_resolves_venue_names_without_rescanning_old_listings(
    spark, source, location
):
    def make_pages_without_venues(day):
        return make_valid_run_pages(make_timestamp(day))[::2]

    def make_venues_page(day, name):
        return make_page(
            "exchanges", [{"exchangeId": "a", "name": name}], make_timestamp(day)
        )

    def ingest_and_get_venue_names(*pages):
        append_source_files(source_dir, pages=list(pages))
        return values(
            stream_elt(spark, source_dir, location), "buy_venue", "sell_venue"
        )

    source_dir = source(
        venues=[
            venue("a", "first", make_timestamp(-9)),
            venue(" B", "bravo", make_timestamp(-8)),
        ]
    )
    dataset = Dataset(spark, location)
    assert ingest_and_get_venue_names(
        *make_pages_without_venues(0), make_venues_page(5, "future")
    ) == [("First", "Bravo")]
    assert ingest_and_get_venue_names(make_venues_page(-7, "late")) == [
        ("Late", "Bravo")
    ]

    input_files = (
        EffectiveHistory(dataset, []).on([make_timestamp(0).date()]).venues.inputFiles()
    )
    assert input_files and all(EARLIER_LISTINGS.name in file for file in input_files)
    version = dataset.table(EARLIER_LISTINGS).version
    assert ingest_and_get_venue_names(*make_pages_without_venues(0.25)) == [
        ("Late", "Bravo")
    ]
    assert dataset.table(EARLIER_LISTINGS).version == version

    assert ingest_and_get_venue_names(make_page("assets", "", make_timestamp(-7))) == [
        ("First", "Bravo")
    ]
    asset_only_pages = [
        make_valid_run_pages(make_timestamp(day))[0] for day in (6, 7, 8)
    ]
    assert ingest_and_get_venue_names(*asset_only_pages) == [("First", "Bravo")]
    assert ingest_and_get_venue_names(make_valid_run_pages(make_timestamp(8))[2]) == [
        ("Future", "Bravo")
    ]


def test_added_source_field_is_backfilled_and_retained_in_later_loads(
    spark, source, location
):
    def make_markets_page(*trade_counts, run=make_timestamp(0)):
        entry = {
            "exchangeId": "c",
            "baseId": "x",
            "quoteId": "tether",
            "priceQuote": "1.5",
        }
        return make_page(
            "markets",
            [{**entry, "tradesCount24Hr": count} for count in trade_counts],
            run,
            "x",
        )

    def read_trade_counts():
        markets_df = (
            Dataset(spark, location).table(RAW_MARKETS).read().filter("venue_id = 'c'")
        )
        return [count for (count,) in values(markets_df, "trades_count_24h")]

    pages = [
        *make_valid_run_pages(make_timestamp(0)),
        make_markets_page(7, 7, "8", None),
    ]
    run_elt(
        spark,
        source_dir := source(markets=[market("c", "x", 1.5, None)], pages=pages),
        location,
    )
    register_views(Dataset(spark, location), "widened")
    routes_before = values(build_best_spread(spark, location))
    adopt_source_field(spark, source_dir, location)
    assert read_trade_counts() == [None, None, "7", "7", "8"]
    assert values(build_best_spread(spark, location)) == routes_before

    paths_before = list_paths(location)
    adopt_source_field(spark, source_dir, location)
    with pytest.raises(ValueError, match="something else"):
        adopt_source_field(spark, source_dir, location, field="rank")
    assert list_paths(location) == paths_before

    append_source_files(
        source_dir,
        pages=[
            *make_valid_run_pages(make_timestamp(1)),
            make_markets_page(9.5, run=make_timestamp(1)),
        ],
    )
    run_elt(spark, source_dir, location)
    compact_raw_markets(spark, location, location)
    adopt_source_field(spark, source_dir, location, field="rank", column="market_rank")
    assert read_trade_counts() == [None, "7", "8", "9.5"]
