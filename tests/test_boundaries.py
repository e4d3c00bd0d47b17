"""Boundary cases and non-default parameters for reports and analytics, with hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from quotelake.analytics.assets import rolling_volatility, weekly_asset_candles
from quotelake.analytics.opportunities import route_changes
from quotelake.analytics.prices import (
    cross_quote_prices,
    market_snapshot_diff,
    triangular_routes,
)
from quotelake.analytics.rankings import top_assets_by_market_cap, top_markets_per_asset
from quotelake.analytics.spreads import request_limit_impact, spread_episodes
from quotelake.history.asset_names import asset_name_history
from quotelake.plans.creation import create_tables
from quotelake.quality.batches import batch_volume_gate, missed_runs
from quotelake.quality.plausibility import (
    dollar_peg_check,
    frozen_quotes,
    price_outliers,
)
from tests.rows import asset, make_timestamp, market, values, venue

SECONDS_PER_HOUR = 3600


def test_schedule_slots_follow_local_time_across_dst_change(spark, source):
    # On 3 November, 09:00 local is 12:00 UTC. DST starts the next day, making it 11:00 UTC.
    runs = [
        make_timestamp(2, -1),
        make_timestamp(2, 1800),
        make_timestamp(2, 10 * SECONDS_PER_HOUR - 1),
        make_timestamp(3, -SECONDS_PER_HOUR - 1),
        make_timestamp(3, -SECONDS_PER_HOUR + 1801),
    ]
    slots_df = missed_runs(spark, source(assets=[asset("x", run=run) for run in runs]))
    assert values(slots_df) == [
        (datetime(2018, 11, 3, 9), make_timestamp(2), 2, 1800, "on_time"),
        (
            datetime(2018, 11, 3, 19),
            make_timestamp(2, 10 * SECONDS_PER_HOUR),
            1,
            13 * SECONDS_PER_HOUR - 1,
            "late",
        ),
        (
            datetime(2018, 11, 4, 9),
            make_timestamp(3, -SECONDS_PER_HOUR),
            1,
            1801,
            "late",
        ),
        (
            datetime(2018, 11, 4, 19),
            make_timestamp(3, 9 * SECONDS_PER_HOUR),
            0,
            None,
            "missed",
        ),
    ]


def test_batch_volume_is_low_only_below_fraction_of_rolling_median(spark, source):
    batch_sizes = [8, 4, 2, 0, 1]
    source_dir = source(
        assets=[asset("x", run=make_timestamp(day)) for day in range(len(batch_sizes))],
        venues=[
            venue("a", run=make_timestamp(day))
            for day, size in enumerate(batch_sizes)
            for _ in range(size)
        ],
    )
    report_df = batch_volume_gate(spark, source_dir, lookback=2).filter(
        "table_name = 'raw_venues'"
    )
    verdicts = [row[1:] for row in values(report_df, "batch", "baseline", "verdict")]
    assert verdicts == [(None, "OK"), (8, "OK"), (6, "LOW"), (3, "EMPTY"), (1, "OK")]


def test_rankings_deduplicate_assets_and_markets(spark, source):
    market_caps = [
        ("b", 5),
        ("B ", 9),
        ("a", 9),
        ("c", -1),
        ("d", -2),
        ("e", "N/A"),
        (None, 99),
    ]
    quotes = [
        ("a", 1, 50),
        ("a", 2, 50),
        ("a", 9, 40),
        ("c", 3, None),
        ("b", None, None),
    ]
    source_dir = source(
        assets=[asset(asset_id, market_cap_usd=cap) for asset_id, cap in market_caps],
        markets=[
            market(venue_id, "x", price, volume) for venue_id, price, volume in quotes
        ],
    )
    top_assets_df = top_assets_by_market_cap(spark, source_dir, k=3)
    assert values(top_assets_df, "position", "asset_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    top_markets_df = top_markets_per_asset(spark, source_dir, k=2)
    assert values(top_markets_df, "position", "venue_id", "price") == [
        (1, "a", 2),
        (2, "b", None),
    ]


def test_outliers_are_strictly_out_of_bounds_and_require_min_quotes(spark, source):
    prices = {"x": [7.9, 8, 10, 10, 12.5, 12.6], "only two": [1, 100]}
    markets = [
        market("a", asset_id, price)
        for asset_id in prices
        for price in prices[asset_id]
    ]
    outliers_df = price_outliers(spark, source(markets=markets))
    assert values(outliers_df, "price", "median_price") == [(7.9, 10), (12.6, 10)]


def test_frozen_quote_streak_spans_gaps_and_ends_on_price_change(spark, source):
    prices = {0: "1", 1: "1.0", 2: "N/A", 5: "1e0", 6: "2", 7: "1", 8: "1"}
    markets = [
        market("a", "x", price, run=make_timestamp(day))
        for day, price in prices.items()
    ]
    frozen_df = frozen_quotes(spark, source(markets=markets), min_observations=3)
    assert values(frozen_df) == [
        ("a", "x", "tether", make_timestamp(0), make_timestamp(5), 3, 1)
    ]


def test_spread_episode_skips_incomplete_batches_and_ends_when_spread_closes(
    spark, source
):
    markets = [market("a", "x", 1, run=make_timestamp(day)) for day in (0, 2, 3, 4)]
    markets += [market("b", "x", 2 + day, run=make_timestamp(day)) for day in (0, 2, 4)]
    markets += [
        market("a", "x", 1, run=make_timestamp(0, 1)),
        market("a", "x", 9, 1, "dai", make_timestamp(3)),
    ]
    source_dir = source(
        assets=[asset("x", run=make_timestamp(day)) for day in range(6)],
        markets=markets,
    )
    assert values(spread_episodes(spark, source_dir, min_spread=1)) == [
        ("x", make_timestamp(0), make_timestamp(2), 2, 3, False),
        ("x", make_timestamp(4), make_timestamp(4), 1, 5, True),
    ]


def test_cross_quote_prices_use_as_of_rate_within_max_age(spark, source):
    markets = [
        market("a", "x", 2, 1, "y", make_timestamp(0, second))
        for second in (-1, 0, 60, 61)
    ]
    rates = [
        asset("y", price_usd=4),
        asset("Y", run=make_timestamp(0, 0.5), price_usd=5),
    ]
    source_dir = source(
        assets=[*rates, asset("y", run=make_timestamp(0, 30), price_usd=0)],
        markets=markets,
    )
    usd_prices = values(
        cross_quote_prices(spark, source_dir, max_age_seconds=60), "batch", "price_usd"
    )
    assert [price for _, price in usd_prices] == [None, 10, 10, None]


def test_triangular_route_uses_best_usd_legs_on_same_venue(spark, source):
    markets = [
        market("a", "x", 10),
        market("a", "x", 8, 1, "dai"),
        market("a", "x", 2, 1, "y"),
    ]
    markets += [
        market("a", "y", 4),
        market("a", "y", 5, 1, "dai"),
        market("b", "y", 99),
    ]
    source_dir = source(markets=markets)
    assert values(triangular_routes(spark, source_dir)) == [
        (make_timestamp(0), "a", "x", "y", 8, 2, 5, 1.25)
    ]
    assert values(triangular_routes(spark, source_dir, min_payout=1.25)) == []


def test_volatility_window_excludes_lower_bound(spark, source):
    prices = {0: 1, 10: 2, 19: 1, 20: 2}
    assets = [
        asset("x", run=make_timestamp(0, second), price_usd=price)
        for second, price in prices.items()
    ]
    volatility_df = rolling_volatility(spark, source(assets=assets), window_seconds=10)
    expected_volatility = pytest.approx(math.log(2) * math.sqrt(2))
    actual = [
        row[1:] for row in values(volatility_df, "batch", "return_count", "volatility")
    ]
    assert actual == [
        (0, None),
        (1, None),
        (2, expected_volatility),
        (2, expected_volatility),
    ]


def test_weekly_candles_start_at_local_midnight_on_monday(spark, source):
    seconds_to_monday = 14 * SECONDS_PER_HOUR
    prices = {
        make_timestamp(0): 2,
        make_timestamp(1): 9,
        make_timestamp(3, seconds_to_monday - 1): 3,
        make_timestamp(3, seconds_to_monday): 5,
    }
    assets = [asset("x", run=run, price_usd=price) for run, price in prices.items()]
    assert values(weekly_asset_candles(spark, source(assets=assets))) == [
        ("x", date(2018, 10, 29), 2, 9, 2, 3, 3),
        ("x", date(2018, 11, 5), 5, 5, 5, 5, 1),
    ]


def test_reverting_to_previous_name_creates_new_version(spark, source):
    names = ["Old", " Old ", "None", "New", "Old"]
    assets = [
        asset("x", name, make_timestamp(day), symbol="x")
        for day, name in enumerate(names)
    ]
    assert values(asset_name_history(spark, source(assets=assets))) == [
        ("x", 1, "Old", "X", make_timestamp(0), make_timestamp(3)),
        ("x", 2, "New", "X", make_timestamp(3), make_timestamp(4)),
        ("x", 3, "Old", "X", make_timestamp(4), None),
    ]


def test_route_changes_ignore_venue_renames(spark, source):
    sell_venues = {"same": "bb", "moved": "bc", "opened": "ab", "closed": "ba"}
    asset_days = [(asset_id, day) for asset_id in sell_venues for day in (0, 1)]
    markets = [
        market("a", asset_id, 1, run=make_timestamp(day))
        for asset_id, day in asset_days
    ]
    markets += [
        market(sell_venues[asset_id][day], asset_id, 2, run=make_timestamp(day))
        for asset_id, day in asset_days
    ]
    source_dir = source(
        assets=[
            asset(asset_id, run=make_timestamp(day)) for asset_id, day in asset_days
        ],
        venues=[venue("b", "before"), venue("b", "after", make_timestamp(1))],
        markets=markets,
    )
    changes = values(route_changes(spark, source_dir), "asset_id", "change")
    assert changes == [(asset_id, asset_id) for asset_id in sorted(sell_venues)]


def test_snapshot_diff_skips_recent_days_without_markets(spark, source, location):
    old_prices = {"respelled": "1", "repriced": "1", "unpriced": "N/A", "removed": None}
    new_prices = {"respelled": "1e0", "repriced": None, "unpriced": "nan", "added": "2"}
    markets = [market("a", asset_id, price) for asset_id, price in old_prices.items()]
    markets += [
        market("a", asset_id, price, run=make_timestamp(1))
        for asset_id, price in new_prices.items()
    ]
    assets = [asset("x", run=make_timestamp(day)) for day in range(6)]
    create_tables(spark, source(assets=assets, markets=markets), location)
    changes = values(market_snapshot_diff(spark, location), "base_id", "change")
    assert changes == [(name, name) for name in ("added", "removed", "repriced")]


def test_peg_check_flags_stablecoin_trading_below_peg(spark, source):
    markets = [market("a", "x", price) for price in (100, 100.1, 99.9)]
    markets += [market("a", "x", price, 1, "usdd") for price in (125, 125, 1)]
    report_df = dollar_peg_check(
        spark, source(assets=[asset("x", price_usd=100)], markets=markets)
    )
    assert values(report_df) == [
        (make_timestamp(0), "tether", 3, 1, True),
        (make_timestamp(0), "usdd", 3, 0.8, False),
    ]


def test_request_limits_exclude_small_cap_assets_and_low_volume_spreads(spark, source):
    market_caps = {"x": 3, "y": 2, "small": 1}
    sell_venue_volumes = {"x": 999, "y": 1, "small": 999}
    markets = [
        market(venue_id, asset_id, 1) for asset_id in market_caps for venue_id in "ab"
    ]
    markets += [
        market("dear", asset_id, 2, volume)
        for asset_id, volume in sell_venue_volumes.items()
    ]
    assets = [
        asset(asset_id, market_cap_usd=cap) for asset_id, cap in market_caps.items()
    ]
    impact_df = request_limit_impact(
        spark, source(assets=assets, markets=markets), 2, 2
    )
    assert values(impact_df) == [(make_timestamp(0), 3, 2, 1)]
