"""Tests for loads and data quality reports on small inputs with hand-calculated expected results.

All API responses, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime

from quotelake.history.markets import enrich_market_history
from quotelake.plans.loading import load_raw_venues, restart_elt_after_stop
from quotelake.quality.batches import batch_inventory
from quotelake.quality.columns import profile_raw_columns, strict_number_gate
from quotelake.quality.identities import (
    duplicate_key_report,
    ticker_collisions,
    unknown_venues,
)
from quotelake.quality.plausibility import market_cap_check, venue_coverage
from quotelake.quality.responses import market_fetch_gaps, response_outcomes
from quotelake.quality.route_audit import market_row_funnel, replay_publish_gates
from tests.rows import (
    asset,
    make_timestamp,
    market,
    make_page,
    make_valid_run_pages,
    values,
    venue,
)


def test_raw_venues_load_verbatim_unless_venue_request_failed(spark, source):
    entry = {"exchangeId": " A", "name": None, "rank": 7, "socket": True, "Updated": 1}
    run = make_timestamp(0, 0.25)
    pages = [make_page("exchanges", [entry], run)] * 2 + [
        make_page("assets", "<html>", run)
    ]
    pages += [
        make_page("exchanges", [entry], make_timestamp(1), status=status)
        for status in (200, 429)
    ]
    pages += [
        make_page("exchanges", "{}", make_timestamp(2)),
        make_page("Exchanges", [entry], make_timestamp(2)),
    ]
    expected_row = (" A", None, "7", None, None, None, "true", None, None, run)
    assert values(load_raw_venues(spark, source(pages=pages))) == [
        expected_row,
        expected_row,
    ]


def test_restarted_load_stores_each_run_up_to_first_failed_stage(spark, source):
    pages = [
        *make_valid_run_pages(make_timestamp(0)),
        make_page("assets", "", make_timestamp(0)),
    ]
    pages += [
        *make_valid_run_pages(make_timestamp(1)),
        make_page("exchanges", "", make_timestamp(1)),
        *make_valid_run_pages(make_timestamp(2)) * 2,
    ]
    assert values(restart_elt_after_stop(spark, source(pages=pages))) == [
        ("raw_assets", make_timestamp(1), 1),
        ("raw_assets", make_timestamp(2), 2),
        ("raw_markets", make_timestamp(2), 4),
        ("raw_venues", make_timestamp(2), 2),
    ]


def test_failed_quality_gate_keeps_last_valid_batch_published(spark, source):
    sell_prices_by_day = {0: [1, 1], 1: [2, 3], 2: ["N/A", 0], 3: [2, None]}
    assets = []
    markets = [market("a", "x", 1, run=make_timestamp(4))]
    for day, prices in sell_prices_by_day.items():
        for asset_id, sell_price in zip("xy", prices):
            assets.append(asset(asset_id, run=make_timestamp(day)))
            markets += [
                market("a", asset_id, 1, run=make_timestamp(day)),
                market("b", asset_id, sell_price, run=make_timestamp(day)),
            ]
    assert values(
        replay_publish_gates(spark, source(assets=assets * 2, markets=markets * 2))
    ) == [
        (make_timestamp(0), 0, "DQ_ERROR_03", None, 0),
        (make_timestamp(1), 2, "OK", make_timestamp(1), 2),
        (make_timestamp(2), 0, "DQ_ERROR_03", make_timestamp(1), 2),
        (make_timestamp(3), 1, "OK", make_timestamp(3), 1),
    ]


def test_strict_number_gate_accepts_null_and_infinity(spark, source):
    prices = [None, " 1e3 ", "-NaN", "+Infinity", "None", "N/A", "N/A"]
    markets = [market("a", "x", price) for price in prices] + [
        market("a", "x", 1, "", run=make_timestamp(1))
    ]
    assert values(strict_number_gate(spark, source(markets=markets))) == [
        ("raw_markets", "price_quote", make_timestamp(0), 7, 3, "N/A", False),
        ("raw_markets", "price_quote", make_timestamp(1), 1, 0, None, True),
        ("raw_markets", "volume_usd_24h", make_timestamp(0), 7, 0, None, True),
        ("raw_markets", "volume_usd_24h", make_timestamp(1), 1, 1, "", False),
    ]


def test_enriched_markets_keep_duplicates_and_use_latest_venue_name(spark, source):
    venues = [
        venue("a", "old"),
        *[venue(" A", name, make_timestamp(9)) for name in (None, "zeta", "gate.io")],
    ]
    markets = [market("a", "X", 0)] * 2 + [market("my-b_c", "x", "N/A", -1, "DAI")]
    markets += [
        market(None, "x", 2, None),
        market("a", "y", 1),
        market("a", "x", 1, 1, "euro"),
    ]
    markets += [market("a", "x", 1, run=make_timestamp(0, 1))]
    source_dir = source(
        assets=[asset("x"), asset("x ", "other")], venues=venues, markets=markets
    )
    assert values(enrich_market_history(spark, source_dir)) == [
        (make_timestamp(0), "x", None, None, "tether", 2, None),
        *[(make_timestamp(0), "x", "a", "Gate.Io", "tether", 0, 100)] * 2,
        (make_timestamp(0), "x", "my-b_c", "My B C", "dai", None, -1),
    ]


def test_batch_inventory_counts_runs_and_handles_dst_transition(spark, source):
    source_dir = source(
        assets=[asset("x"), asset("x"), asset(None, run=make_timestamp(0, 0.5))],
        venues=[
            venue("a", run=make_timestamp(0, 0.5)),
            venue("a", run=make_timestamp(3.5)),
        ],
        markets=[market("a", "x", 1, run=make_timestamp(0, 0.9))],
    )
    assert values(batch_inventory(spark, source_dir)) == [
        (
            make_timestamp(0),
            datetime(2018, 11, 1, 9),
            date(2018, 11, 1),
            3,
            3,
            1,
            1,
            True,
        ),
        (
            make_timestamp(3.5),
            datetime(2018, 11, 4, 22),
            date(2018, 11, 5),
            1,
            0,
            1,
            0,
            False,
        ),
    ]


def test_column_profile_distinguishes_nulls_null_markers_and_numbers(spark, source):
    prices = [None, " ", "None ", "nan", "NaN", "-2", "-2", " 1e2", "1e999", "éééééé"]
    profile_df = profile_raw_columns(
        spark, source(markets=[market("a", "x", price) for price in prices])
    )
    stats_by_column = {row[:2]: row[2:] for row in values(profile_df)}
    assert stats_by_column["raw_markets", "price_quote"] == (10, 1, 3, 3, 8, 6, -2, 100)
    assert stats_by_column["raw_markets", "base_symbol"] == (
        10,
        10,
        0,
        0,
        0,
        None,
        None,
        None,
    )
    assert stats_by_column["raw_assets", "symbol"] == (0, 0, 0, 0, 0, None, None, None)


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(
    spark, source
):
    source_dir = source(
        assets=[
            asset("x"),
            asset(" X", run=make_timestamp(0, 0.5)),
            asset("x", run=make_timestamp(1)),
            *[asset(None)] * 2,
        ],
        venues=[venue("a", name) for name in (None, None, "A", "a")],
        markets=[market("a", "x", price) for price in (1, "1.0")]
        + [market("a", "y", 1)],
    )
    assert values(duplicate_key_report(spark, source_dir)) == [
        ("raw_assets", make_timestamp(0), "x", "", "", 2, 1),
        ("raw_markets", make_timestamp(0), "x", "a", "tether", 2, 2),
        ("raw_venues", make_timestamp(0), "", "a", "", 4, 3),
    ]


def test_market_row_funnel_classifies_rows_by_first_failed_check(spark, source):
    markets = [
        market(None, None, 0, 1, None),
        market("a", "y", 1),
        market(None, "x", 0, 1, None),
    ]
    markets += [
        market(None, "x", "N/A"),
        market(None, "x", 1),
        *[market("a", "X", 1)] * 3,
    ]
    source_dir = source(
        assets=[asset("x")] * 2,
        markets=[*markets, market("a", None, 1, run=make_timestamp(1))],
    )
    assert values(market_row_funnel(spark, source_dir)) == [
        (make_timestamp(0), "bad_price", 1, 0.125),
        (make_timestamp(0), "no_venue", 1, 0.125),
        (make_timestamp(0), "other_quote", 1, 0.125),
        (make_timestamp(0), "unknown_asset", 2, 0.25),
        (make_timestamp(0), "usable", 3, 0.375),
        (make_timestamp(1), "no_asset_batch", 1, 1),
    ]


def test_venue_is_unknown_without_name_in_latest_listing(spark, source):
    venues = [venue("lost", "once"), venue("lost", None, make_timestamp(0, 0.5))]
    venues += [venue("named", None), venue("named", "None")]
    markets = [
        market(venue_id, "x", 1)
        for venue_id in ("lost", "named", None, "new-one", "new-one")
    ]
    markets += [market(" NEW-one", None, 1, run=make_timestamp(2))]
    assert values(unknown_venues(spark, source(venues=venues, markets=markets))) == [
        ("lost", "unnamed", "Lost", 1, 1, make_timestamp(0), make_timestamp(0)),
        ("new-one", "unlisted", "New One", 3, 1, make_timestamp(0), make_timestamp(2)),
    ]


def test_market_fetch_gaps_lists_requests_to_retry(spark, source):
    pages = [
        make_page(
            "assets",
            [{"id": asset_id} for asset_id in ("A", "a ", "b", "c", "d", None)],
        )
    ]
    responses = [
        ("b", [], 200),
        ("B", [], 200),
        ("c", [], 200),
        ("c", [{}], 429),
        ("d", "", 500),
    ]
    for asset_id, content, status in [
        *responses,
        ("d", [{}], 200),
        ("unlisted", [], 200),
    ]:
        pages.append(make_page("markets", content, make_timestamp(0), asset_id, status))
    pages += [
        make_page("markets", [{}], make_timestamp(0, 0.5), "a"),
        make_page("assets", [{"id": "e"}], status=500),
    ]
    assert values(market_fetch_gaps(spark, source(pages=pages))) == [
        (make_timestamp(0), "a", "no_response", 0, None),
        (make_timestamp(0), "b", "empty", 2, 200),
        (make_timestamp(0), "c", "failed", 2, 429),
    ]


def test_responses_are_counted_by_outcome(spark, source):
    responses = [([{}], 200)] * 4 + [([], 200), ("{}", 200), ("{", 200), ([{}], 429)]
    pages = [
        make_page("markets", content, status=status) for content, status in responses
    ]
    assert values(
        response_outcomes(spark, source(pages=[*pages, make_page("assets", "")]))
    ) == [
        (make_timestamp(0), "assets", 200, "malformed_body", 1, 1),
        (make_timestamp(0), "markets", 200, "empty", 2, 0.25),
        (make_timestamp(0), "markets", 200, "entries", 4, 0.5),
        (make_timestamp(0), "markets", 200, "malformed_body", 1, 0.125),
        (make_timestamp(0), "markets", 429, "http_error", 1, 0.125),
    ]


def test_market_cap_check_flags_only_values_outside_tolerance(spark, source):
    market_caps = [99, 101, 98, 200, 200, 0, "None"]
    assets = [
        asset("X", market_cap_usd=market_cap, price_usd=4, supply=25)
        for market_cap in market_caps
    ]
    assets += [
        asset(None, market_cap_usd=9, price_usd=1, supply=1),
        asset("y", market_cap_usd=9),
    ]
    assert values(market_cap_check(spark, source(assets=assets))) == [
        (make_timestamp(0), "x", 98, 4, 25, 0.98),
        *[(make_timestamp(0), "x", 200, 4, 25, 2)] * 2,
    ]


def test_coverage_counts_each_market_once(spark, source):
    venues = [venue("a", trading_pairs=4, volume_usd=volume) for volume in (100, 400)]
    venues += [venue("b", trading_pairs="N/A", volume_usd=0), venue(None, volume_usd=1)]
    markets = [market("A", "x", 1, volume) for volume in (50, 100)] + [
        market("a", "y", 1, -9)
    ]
    markets += [
        market("a", None, 1),
        market("a", "z", 1, run=make_timestamp(1)),
        market("unlisted", "x", 1),
    ]
    assert values(venue_coverage(spark, source(venues=venues, markets=markets))) == [
        (make_timestamp(0), "a", 4, 400, 2, 100, 0.25),
        (make_timestamp(0), "b", None, 0, 0, 0, None),
    ]


def test_ticker_collisions_identify_asset_with_max_market_cap(spark, source):
    listings = [("c", "one", 5), ("b", " ONE", 5), ("b", "One", 1), ("a", "one", None)]
    listings += [("d", "two", 1), ("D", "two", 2), ("e", "None", 1), ("f", "None", 1)]
    assets = [
        asset(asset_id, symbol=symbol, market_cap_usd=market_cap)
        for asset_id, symbol, market_cap in listings
    ]
    assets += [
        asset("older", run=make_timestamp(-1), symbol="two"),
        asset(None, symbol="two"),
    ]
    assert values(ticker_collisions(spark, source(assets=assets))) == [
        ("ONE", "a", None, 3, "b"),
        ("ONE", "b", 5, 3, "b"),
        ("ONE", "c", 5, 3, "b"),
    ]
