"""Tests for analytics on small inputs with hand-calculated expected results."""

from __future__ import annotations

import pytest

from quotelake.analytics.assets import market_breadth, trend_streaks
from quotelake.analytics.opportunities import alternative_routes, opportunity_board
from quotelake.analytics.prices import (
    clipped_consensus_price,
    cross_venue_price,
    venue_premium,
)
from quotelake.analytics.rankings import top_movers, top_venues_by_volume
from quotelake.analytics.spreads import route_next_batch_margin, venue_corridors
from quotelake.analytics.summaries import volume_rollup
from quotelake.graph.aliases import venue_alias_groups
from tests.rows import asset, make_timestamp, market, values, venue


def make_quotes(asset_id, day=0, **prices_by_venue):
    return [
        market(venue_id, asset_id, price, run=make_timestamp(day))
        for venue_id, price in prices_by_venue.items()
    ]


def test_venues_rank_by_max_volume_including_negative_values(spark, source):
    volumes = [
        ("c", 5),
        ("B", 1),
        ("b ", 5),
        ("a", "N/A"),
        (None, 9),
        ("d", -1),
        ("e", -2),
    ]
    venues = [
        venue(venue_id, volume_usd=volume, venue_rank=1) for venue_id, volume in volumes
    ]
    assert values(top_venues_by_volume(spark, source(venues=venues), k=3)) == [
        (make_timestamp(0), 1, "b", 5),
        (make_timestamp(0), 2, "c", 5),
        (make_timestamp(0), 3, "d", -1),
    ]


def test_opportunity_board_ranks_routes_and_uses_listing_with_max_market_cap(
    spark, source
):
    listings = [("n", None, 9), ("q", 7, -3), ("p", 7, -3), ("o", 7, -4)]
    assets = [
        asset(
            "x",
            "ex",
            symbol=symbol,
            market_cap_usd=market_cap,
            change_percent_24h=change,
        )
        for symbol, market_cap, change in listings
    ]
    assets += [asset("y", "why"), asset("y", "wye"), asset("z", "zed"), asset("flat")]
    markets = (
        make_quotes("x", a=1, b=2)
        + make_quotes("y", a=4, b=2)
        + make_quotes("z", a=1, b=3)
    )
    board_df = opportunity_board(
        spark, source(assets=assets, markets=markets + make_quotes("flat", a=1))
    )
    assert values(board_df) == [
        (1, "z", "Zed", None, "A", "B", 2, 100, None, None, "Neutro"),
        (2, "x", "Ex", "P", "A", "B", 1, 100, 7, -3, "Baixa"),
        (3, "y", "Why", None, "B", "A", 1, 100, None, None, "Neutro"),
        (4, "y", "Wye", None, "B", "A", 1, 100, None, None, "Neutro"),
    ]


@pytest.fixture
def four_days(source):
    """Day 1 has no assets. On day 0, c ties with b for x's highest price but has less volume."""
    markets = make_quotes("x", a=1, b=2, d=0) * 2 + [
        market("c", "x", 2, None),
        market(None, "x", 9),
    ]
    markets += make_quotes("y", a=1, b=5) + make_quotes("x", 1, a=1, b=9)
    markets += (
        make_quotes("x", 2, a=8, b=4)
        + make_quotes("x", 2, b=2)
        + make_quotes("x", 3, b=1, c=1)
    )
    return source(
        assets=[asset("x", run=make_timestamp(day)) for day in (0, 2, 3)],
        markets=markets,
    )


def test_corridors_compute_exact_median_per_ordered_venue_pair(spark, four_days):
    expected = [
        ("a", "b", 2, 2, 2.5, make_timestamp(0)),
        ("b", "a", 1, 1, 3, make_timestamp(2)),
    ]
    assert values(venue_corridors(spark, four_days)) == expected


def test_route_margin_uses_max_sell_venue_price_in_next_complete_batch(
    spark, four_days
):
    assert values(route_next_batch_margin(spark, four_days)) == [
        (make_timestamp(0), "x", "a", "b", 1, 1, 4, 3),
        (make_timestamp(0), "y", "a", "b", 1, 4, None, None),
        (make_timestamp(2), "x", "b", "a", 2, 3, None, None),
    ]


def test_venue_premium_is_relative_to_max_listed_price(spark, source):
    assets = [
        asset(asset_id, price_usd=price)
        for asset_id, price in zip("xxyz", (1, 4, 2, 0))
    ]
    markets = (
        make_quotes("x", a=8) * 2
        + make_quotes("x", a=4, b=-1)
        + make_quotes("y", a=1, b=2)
    )
    markets += make_quotes("z", a=1) + make_quotes("x", 1, a=1)
    premiums_df = venue_premium(spark, source(assets=assets, markets=markets))
    assert values(premiums_df) == [("a", 4, 2, 1.5, 0.5), ("b", 1, 1, 1, 0)]


def test_venue_premium_counts_each_quote_once_in_long_skewed_history(spark, source):
    days = range(1, 151)
    venue_ids = [f"v{index:02d}" for index in range(40)]
    assets = [
        asset(asset_id, price_usd=day, run=make_timestamp(day))
        for day in days
        for asset_id in ("x", "X ", None)
    ]
    markets = [
        market(venue_id, "x", 2 * day, run=make_timestamp(day))
        for day in days
        for venue_id in venue_ids
    ] * 2
    edge_cases = [
        (None, "x", 1),
        ("a", None, 1),
        ("a", "x", None),
        ("a", "unlisted", 1),
        ("", "", 1),
    ]
    markets += [market(*row, run=make_timestamp(1)) for row in edge_cases] + [
        market("a", "x", 1, run=make_timestamp(1, 1))
    ]
    assets += [
        asset("", price_usd=4, run=make_timestamp(1, 0.5)),
        asset("untraded", price_usd=1),
    ]
    premiums_df = venue_premium(spark, source(assets=assets, markets=markets))
    assert values(premiums_df) == [
        ("", 1, 1, 0.25, 0),
        *[(venue_id, 300, 1, 2, 1) for venue_id in venue_ids],
    ]


def test_market_breadth_aggregates_metrics_independently_for_duplicate_assets(
    spark, source
):
    rows = [
        ("x", -1, 30, 1),
        ("X", 2, 10, 5),
        ("y", -1, 10, -5),
        ("z", 0, 0, 2),
        (None, 1, 9, 9),
    ]
    metric_columns = "change_percent_24h", "market_cap_usd", "volume_usd_24h"
    assets = [
        asset(asset_id, **dict(zip(metric_columns, metrics)))
        for asset_id, *metrics in rows
    ]
    assert values(
        market_breadth(
            spark, source(assets=[*assets, asset("x", run=make_timestamp(1))])
        )
    ) == [
        (make_timestamp(0), 3, 1, 1, 1, 40, 7, 0.75),
        (make_timestamp(1), 1, 0, 0, 1, None, None, None),
    ]


def test_top_movers_rank_by_absolute_change_per_direction(spark, source):
    changes = zip("aabcdefgh", (-9, 1, 3, 1, -2, -5, 0, "nan", -1))
    assets = [
        asset(asset_id, change_percent_24h=change)
        for asset_id, change in [*changes, (None, 9)]
    ]
    assert values(top_movers(spark, source(assets=assets), k=2)) == [
        (make_timestamp(0), "Alta", 1, "b", 3),
        (make_timestamp(0), "Alta", 2, "a", 1),
        (make_timestamp(0), "Baixa", 1, "e", -5),
        (make_timestamp(0), "Baixa", 2, "d", -2),
    ]


@pytest.fixture
def traded(source):
    markets = [
        market("a", "x", 2, 50),
        market("A", "x", 1, 50),
        market("a", "x", 9, 10),
    ]
    markets += [
        market("a", "x", 4, 25, "dai"),
        market("b", "x", 8, 25),
        market("c", "x", 9, 0),
    ]
    return source(markets=[*markets, market("a", "y", None, 5), market(None, "x", 9)])


def test_weighted_price_uses_highest_volume_row_per_market(spark, traded):
    assert values(cross_venue_price(spark, traded)) == [
        (make_timestamp(0), "x", 2, 100, 4, 0.75)
    ]


def test_volume_rollup_totals_are_consistent_across_levels(spark, traded):
    assert values(volume_rollup(spark, traded).drop("batch")) == [
        ("quote", "", "dai", 1, 1, 25),
        ("quote", "", "tether", 3, 2, 80),
        ("total", "", "", 4, 2, 105),
        ("venue", "a", "", 3, 2, 80),
        ("venue", "b", "", 1, 1, 25),
        ("venue_quote", "a", "dai", 1, 1, 25),
        ("venue_quote", "a", "tether", 2, 2, 55),
        ("venue_quote", "b", "tether", 1, 1, 25),
    ]


def test_volume_rollup_skips_null_ids_and_distinguishes_empty_ids_from_subtotals(
    spark, source
):
    markets = [
        market("", "", 1, 2, ""),
        market(" ", "", 1, 3, ""),
        market("", "", 1, 4, "dai"),
    ] * 2
    markets += [
        market(None, "x", 1),
        market("a", None, 1),
        market("a", "x", 1, quote_id=None),
    ]
    markets += [market("a", "x", 1, volume) for volume in (None, "N/A", 0, -1)]
    assert values(volume_rollup(spark, source(markets=markets)).drop("batch")) == [
        ("quote", "", "", 1, 1, 3),
        ("quote", "", "dai", 1, 1, 4),
        ("total", "", "", 2, 1, 7),
        ("venue", "", "", 2, 1, 7),
        ("venue_quote", "", "", 1, 1, 3),
        ("venue_quote", "", "dai", 1, 1, 4),
    ]


def test_alternative_routes_exclude_same_venue_pairs(spark, source):
    markets = make_quotes("x", a=1, b=2, c=4, d=4) * 2 + make_quotes("x", a=8, e="N/A")
    markets += make_quotes("y", a=1, b=1) + make_quotes("unlisted", a=1, b=2)
    routes_df = alternative_routes(
        spark, source(assets=[asset("x"), asset("y")], markets=markets)
    )
    assert values(routes_df) == [
        ("x", 1, "a", "c", 1, 4, 3),
        ("x", 2, "a", "d", 1, 4, 3),
        ("x", 3, "b", "a", 2, 8, 3),
    ]


def test_trend_streak_continues_across_missing_batch(spark, source):
    changes = [(0, 1), (2, -5), (2, 2), (3, None), (4, 0), (5, 3)]
    assets = [
        asset("x", run=make_timestamp(day), change_percent_24h=change)
        for day, change in changes
    ]
    assets += [asset("y", run=make_timestamp(1), change_percent_24h=-1), asset(None)]
    assert values(trend_streaks(spark, source(assets=assets))) == [
        ("x", make_timestamp(0), make_timestamp(2), "Alta", 2, False),
        ("x", make_timestamp(3), make_timestamp(4), "Neutro", 2, False),
        ("x", make_timestamp(5), make_timestamp(5), "Alta", 1, True),
        ("y", make_timestamp(1), make_timestamp(1), "Baixa", 1, True),
    ]


def test_venue_aliases_link_transitively_by_name_and_url_across_batches(spark, source):
    venues = [
        venue("c", "One"),
        venue("B", " one ", make_timestamp(1)),
        venue("b", None, venue_url="x.org"),
    ]
    venues += [
        venue("a", "None", venue_url="X.org"),
        venue("d", "None"),
        venue("e", "x.org"),
    ]
    groups_df = venue_alias_groups(
        spark, source(venues=[*venues * 2, venue(None, "one")])
    )
    assert values(groups_df) == [
        *[(venue_id, "a", 3) for venue_id in "abc"],
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_consensus_price_clips_outliers_iteratively_with_inclusive_bound(spark, source):
    prices = [50] * 25 + [21] * 4 + [500, 100_000, 0, None]
    markets = [market("a", "x", price) for price in prices] + make_quotes("y", a=3, b=3)
    consensus_df = clipped_consensus_price(
        spark, source(assets=[asset("x")], markets=markets)
    )
    assert values(consensus_df) == [
        ("x", 31, 29, pytest.approx(46), 21, 50),
        ("y", 2, 2, 3, 3, 3),
    ]
