"""Tests for route selection rules, with one asset per rule."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, first

from quotelake.analytics.opportunities import (
    best_spread_liquid_markets,
    get_top_venue_pairs,
)
from quotelake.history.backfill import backfill_best_spread, best_spread_as_of
from quotelake.plans.routes import best_routes, get_usd_markets, find_route_legs
from quotelake.quality.route_audit import route_rejection_reasons
from quotelake.sources.raw import read_markets, read_snapshot
from tests.compare import assert_same_rows
from tests.rows import (
    asset,
    make_timestamp,
    create_df,
    market,
    collect_records,
    values,
    venue,
    write_source,
)

VENUES = [
    venue(" A\t", "former", make_timestamp(-2)),
    venue("a", "alpha.ex", make_timestamp(-1)),
    venue("b", "zulu"),
    venue("b", "bravo"),
    venue("b", None),
    venue("twin", "BRAVO"),
    venue("lost_name", "had one", make_timestamp(-1)),
    venue("lost_name", None),
]
# Markets per asset as (venue, price), with volume and quote where the rule depends on them.
MARKETS = {
    "plain": [("a", 10, 500), ("B ", 11, 70), ("c", 10.5), ("c", 1, 100, "euro")],
    "volume-breaks-tie": [("a", 1, 5), ("c", 1, 6), ("b", 2, None), ("d", 2, -1)],
    "name-breaks-tie": [("c", 1), ("a", 1), ("d", 2), ("b", 2)],
    "unknown-volume": [("a", 1, "None"), ("b", 2)],
    "names-from-ids": [("my-venue_x", 1), ("lost_name", 2)],
    "null-price": [("a", 1, 1e4), ("b", 2, 1e5), ("c", "nan", 1e5), ("d", 9, 9999)],
    "zero-price": [("a", 0), ("b", 2)],
    "null-venue": [(None, 1), ("b", 2)],
    "one-venue": [("a", 1), ("a", 2, 100, "dai")],
    "same-name": [("b", 1), ("twin", 2)],
    "no-dollars": [("a", 1, 100, "euro"), ("b", 2, 100, None)],
    "no-markets": [],
}


@pytest.fixture(scope="module")
def rules(tmp_path_factory):
    markets = [
        market(venue_id, asset_id, *args)
        for asset_id in MARKETS
        for venue_id, *args in MARKETS[asset_id]
    ]
    markets += [
        market("d", "plain", 99, run=run)
        for run in (make_timestamp(0, 1), make_timestamp(-1))
    ]
    markets += [market("a", "unlisted", 1), market("b", "unlisted", 2)]
    assets = [
        asset(asset_id.upper(), run=make_timestamp(0, 0.9)) for asset_id in MARKETS
    ]
    source_dir = tmp_path_factory.mktemp("rules")
    return write_source(
        source_dir, assets=assets * 2, venues=VENUES, markets=markets * 2
    )


def test_best_routes_selects_expected_markets_for_each_rule(spark, rules):
    routes_df = best_routes(read_snapshot(spark, rules))
    output_columns = (
        "asset_id",
        "buy_venue",
        "sell_venue",
        "spread",
        "bottleneck_volume",
    )
    assert values(routes_df, *output_columns) == [
        ("name-breaks-tie", "Alpha.Ex", "Bravo", 1, 100),
        ("names-from-ids", "My Venue X", "Lost Name", 1, 100),
        ("plain", "Alpha.Ex", "Bravo", 11 / 10 - 1, 70),
        ("unknown-volume", "Alpha.Ex", "Bravo", 1, None),
        ("volume-breaks-tie", "C", "D", 1, -1),
    ]
    assert set(values(routes_df, "batch", "batch_local")) == {
        (make_timestamp(0), datetime(2018, 11, 1, 9))
    }


def test_reports_rejection_reason_for_each_missing_route(spark, rules):
    rejected_df = route_rejection_reasons(spark, rules).filter("reason != 'route'")
    assert dict(values(rejected_df, "asset_id", "reason")) == {
        "null-price": "null_price",
        "zero-price": "non_positive_price",
        "null-venue": "unnamed_venue",
        "one-venue": "same_venue",
        "same-name": "same_venue",
        "no-dollars": "no_dollar_market",
        "no-markets": "no_markets",
    }


def test_liquid_market_routes_ignore_invalid_markets(spark, rules):
    routes_df = best_spread_liquid_markets(spark, rules)
    assert values(routes_df, "asset_id", "sell_price", "bottleneck_volume") == [
        ("null-price", 2, 1e4)
    ]


def test_best_routes_returns_one_row_per_asset_display_name(spark, source):
    assets = [asset("x", name) for name in ("first-name", "FIRST-NAME", "other", None)]
    markets = [market("a", "x", 2), market("b", "X", 3), market("c", " x", 1)]
    routes_df = best_routes(
        read_snapshot(spark, source(assets=assets, markets=markets))
    )
    expected = [(name, "C", "B") for name in (" X", "First-Name", "Other", "X")]
    assert values(routes_df, "asset_name", "buy_venue", "sell_venue") == expected


def test_historical_routes_use_point_in_time_venue_names(spark, source):
    days = range(5)
    names_by_run = {
        make_timestamp(1, 0.9): "early",
        make_timestamp(3): None,
        make_timestamp(4): "late",
    }
    source_dir = source(
        assets=[asset("x", run=make_timestamp(day)) for day in days],
        venues=[venue("a_1", name, run) for run, name in names_by_run.items()],
        markets=[
            market(*row, run=make_timestamp(day))
            for day in days
            for row in (("a_1", "x", 1), ("b", "x", 2))
        ],
    )
    history_df = backfill_best_spread(spark, source_dir)
    expected_names = ["A 1", "Early", "Early", "A 1", "Late"]
    assert values(history_df, "batch", "buy_venue") == [
        (make_timestamp(day), expected_names[day]) for day in days
    ]
    as_of_df = best_spread_as_of(spark, source_dir, make_timestamp(2.5))
    assert collect_records(as_of_df) == collect_records(
        history_df.filter(col("batch") == make_timestamp(2))
    )
    assert (
        collect_records(best_spread_as_of(spark, source_dir, make_timestamp(-1))) == []
    )


def test_route_leg_aggregation_matches_window_functions(spark, awkward):
    markets_df = get_usd_markets(read_markets(spark, awkward))

    def build_leg_columns(price_order):
        sort_order = price_order, desc("volume"), asc_nulls_last("venue_id")
        window = Window.partitionBy("asset_id", "batch").orderBy(*sort_order)
        return [first(name).over(window) for name in ("venue_id", "price", "volume")]

    leg_columns = [*build_leg_columns(asc("price")), *build_leg_columns(desc("price"))]
    expected_df = markets_df.select("asset_id", "batch", *leg_columns).distinct()
    legs_df = find_route_legs(markets_df, venue="venue_id")
    fields = [
        f"{leg}.{name}"
        for leg in ("buy", "sell")
        for name in ("venue", "price", "volume")
    ]
    actual_df = legs_df.select("asset_id", "batch", *fields)
    assert_same_rows(actual_df.toDF(*expected_df.columns), expected_df)


@pytest.mark.parametrize("k", [1, 3, 6])
def test_top_venue_pairs_match_brute_force_ranking(spark, k):
    rng = random.Random(k)
    asset_ids = [f"coin{index:02d}" for index in range(40)]
    quotes = [
        (asset_id, f"v{rng.randrange(12)}", float(rng.randint(1, 6)))
        for asset_id in asset_ids
        for _ in range(rng.randint(1, 25))
    ]
    expected = []
    for asset_id in asset_ids:
        max_spreads = {}
        for (_, buy_venue, buy_price), (_, sell_venue, sell_price) in permutations(
            [q for q in quotes if q[0] == asset_id], 2
        ):
            if buy_venue != sell_venue and sell_price > buy_price:
                max_spreads[buy_venue, sell_venue] = max(
                    max_spreads.get((buy_venue, sell_venue), 0),
                    sell_price / buy_price - 1,
                )
        ranked = sorted((-spread, *pair) for pair, spread in max_spreads.items())
        expected += [
            (asset_id, index + 1, *row[1:]) for index, row in enumerate(ranked[:k])
        ]
    quotes_df = create_df(
        spark, quotes, "asset_id string, venue_id string, price double"
    )
    actual_df = get_top_venue_pairs(quotes_df, k)
    assert (
        values(actual_df, "asset_id", "position", "buy_venue_id", "sell_venue_id")
        == expected
    )
