"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from quotelake.analytics.sql import MARKETS_PER_DAY, SPREADS_PER_DAY
from quotelake.analytics.summaries import (
    approx_distinct_markets,
    approx_spread_quantiles,
)
from tests.compare import run_sql
from tests.rows import make_timestamp, market, collect_records, values


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_lists_by_day(source_dir, query):
    return dict(zip(*run_sql(source_dir, query).to_pydict().values()))


def test_approx_quantiles_are_within_one_percent_rank_error(spark, folder):
    spreads_by_day = query_lists_by_day(folder, SPREADS_PER_DAY)
    actual = collect_records(approx_spread_quantiles(spark, folder))
    assert sorted(row["ingest_date"] for row in actual) == sorted(spreads_by_day)
    for row in actual:
        spreads = spreads_by_day[row["ingest_date"]]
        count = row["spread_count"]
        assert count == len(spreads)
        for col_name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert spreads[min_rank - 1] <= row[col_name] <= spreads[max_rank - 1]


def test_approx_distinct_market_counts_are_within_five_percent(spark, folder):
    markets_by_day = query_lists_by_day(folder, MARKETS_PER_DAY)

    def get_expected_count(end_day, lookback_days):
        window_days = [
            day
            for day in markets_by_day
            if end_day - timedelta(lookback_days) <= day <= end_day
        ]
        return pytest.approx(
            len({key for day in window_days for key in markets_by_day[day]}),
            rel=0.05,
            abs=2,
        )

    assert values(approx_distinct_markets(spark, folder)) == [
        (
            day,
            len(markets_by_day[day]),
            get_expected_count(day, 0),
            get_expected_count(day, 6),
            get_expected_count(day, 9999),
        )
        for day in sorted(markets_by_day)
    ]


def test_sketches_merge_across_incremental_loads(spark, source, location):
    first_dir = source(markets=[market("a", "x", 1), market("b", "x", 1)])
    later_markets = [market("c", "x", 1, run=make_timestamp(day)) for day in (6, 7)]
    second_dir = source(markets=[market(" A", "x", None), *later_markets])
    for source_dir in (first_dir, second_dir, second_dir):
        counts_df = approx_distinct_markets(spark, source_dir, location)
    assert [row[1:] for row in values(counts_df)] == [
        (3, 2, 2, 2),
        (1, 1, 3, 3),
        (1, 1, 1, 3),
    ]
