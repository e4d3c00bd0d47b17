"""Check each job that has an exact result against its reference SQL query."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quotelake.analytics import sql as analytics
from quotelake.graph import sql as graph
from quotelake.history import sql as history
from quotelake.jobs import JOBS
from quotelake.plans import sql as plans
from quotelake.quality import sql as quality
from quotelake.sources.raw import read_pages
from quotelake.sources.schemas import API_PAGES
from quotelake.sources.tables import Dataset
from quotelake.streaming import sql as streaming
from tests.compare import assert_matches_sql
from tests.rows import write_source

STATEMENTS = {
    "create_tables": plans.CREATE_TABLES,
    "load_raw_assets": plans.LOAD_RAW_ASSETS,
    "load_raw_venues": plans.LOAD_RAW_VENUES,
    "load_raw_markets": plans.LOAD_RAW_MARKETS,
    "build_best_spread": plans.BEST_SPREAD,
    "build_market_overview": plans.MARKET_OVERVIEW,
    "run_elt": plans.RUN_ELT,
    "pages_to_best_spread": plans.PAGES_TO_BEST_SPREAD,
    "restart_elt_after_stop": plans.ROWS_LOADED_PER_RUN,
    "quarantine_market_numbers": history.QUARANTINED_MARKETS,
    "best_spread_as_of": history.BEST_SPREAD_AS_OF,
    "enrich_market_history": history.ENRICHED_MARKETS,
    "backfill_best_spread": history.BEST_SPREAD_HISTORY,
    "backfill_market_overview": history.MARKET_OVERVIEW_HISTORY,
    "asset_name_history": history.ASSET_NAME_HISTORY,
    "compact_raw_markets": history.COMPACTION_PER_DAY,
    "repair_null_markers": history.REPAIRED_MARKERS,
    "expire_raw_history": history.EXPIRY_PER_TABLE,
    "replay_publish_gates": quality.REPLAY_PUBLISH_GATES,
    "freshness_gate": quality.FRESHNESS_GATE,
    "strict_number_gate": quality.STRICT_NUMBER_GATE,
    "batch_inventory": quality.BATCH_INVENTORY,
    "profile_raw_columns": quality.PROFILE_RAW_COLUMNS,
    "duplicate_key_report": quality.DUPLICATE_KEY_REPORT,
    "market_row_funnel": quality.MARKET_ROW_FUNNEL,
    "route_rejection_reasons": quality.ROUTE_REJECTION_REASONS,
    "unknown_venues": quality.UNKNOWN_VENUES,
    "batch_volume_gate": quality.BATCH_VOLUME_GATE,
    "missed_runs": quality.MISSED_RUNS,
    "payload_field_drift": quality.PAYLOAD_FIELD_DRIFT,
    "market_fetch_gaps": quality.MARKET_FETCH_GAPS,
    "market_cap_check": quality.MARKET_CAP_CHECK,
    "price_outliers": quality.PRICE_OUTLIERS,
    "frozen_quotes": quality.FROZEN_QUOTES,
    "dollar_peg_check": quality.DOLLAR_PEG_CHECK,
    "venue_coverage": quality.VENUE_COVERAGE,
    "ticker_collisions": quality.TICKER_COLLISIONS,
    "response_outcomes": quality.RESPONSE_OUTCOMES,
    "top_assets_by_market_cap": analytics.TOP_ASSETS_BY_MARKET_CAP,
    "top_venues_by_volume": analytics.TOP_VENUES_BY_VOLUME,
    "top_markets_per_asset": analytics.TOP_MARKETS_PER_ASSET,
    "best_spread_liquid_markets": analytics.BEST_SPREAD_LIQUID_MARKETS,
    "market_snapshot_diff": analytics.MARKET_SNAPSHOT_DIFF,
    "opportunity_board": analytics.OPPORTUNITY_BOARD,
    "route_changes": analytics.ROUTE_CHANGES,
    "spread_episodes": analytics.SPREAD_EPISODES,
    "venue_corridors": analytics.VENUE_CORRIDORS,
    "route_next_batch_margin": analytics.ROUTE_NEXT_BATCH_MARGIN,
    "alternative_routes": analytics.ALTERNATIVE_ROUTES,
    "cross_quote_prices": analytics.CROSS_QUOTE_PRICES,
    "triangular_routes": analytics.TRIANGULAR_ROUTES,
    "venue_premium": analytics.VENUE_PREMIUM,
    "market_breadth": analytics.MARKET_BREADTH,
    "top_movers": analytics.TOP_MOVERS,
    "weekly_asset_candles": analytics.WEEKLY_ASSET_CANDLES,
    "rolling_volatility": analytics.ROLLING_VOLATILITY,
    "trend_streaks": analytics.TREND_STREAKS,
    "cross_venue_price": analytics.CROSS_VENUE_PRICE,
    "volume_rollup": analytics.VOLUME_ROLLUP,
    "clipped_consensus_price": analytics.CLIPPED_CONSENSUS_PRICE,
    "request_limit_impact": analytics.REQUEST_LIMIT_IMPACT,
    "dollar_conversion_hops": graph.DOLLAR_CONVERSION_HOPS,
    "venue_alias_groups": graph.VENUE_ALIAS_GROUPS,
    "stream_load_pages": streaming.PAGES_LOADED,
    "stream_best_spread": plans.BEST_SPREAD,
    "stream_market_overview": plans.MARKET_OVERVIEW,
    "stream_daily_venue_activity": streaming.DAILY_VENUE_ACTIVITY,
    "stream_price_gap_alerts": streaming.PRICE_GAP_ALERTS,
    "stream_price_jumps": streaming.PRICE_JUMP_ALERTS,
    "stream_elt": streaming.LIVE_ROUTES,
    "serve_refined_tables": plans.SERVED_TABLES,
    "adopt_source_field": history.MARKETS_WITH_TRADE_COUNTS,
}

# These jobs report on tables or columns, so they return rows even when the input is empty.
EMPTY_SOURCE_ROW_COUNTS = {
    "create_tables": 5,
    "describe_dataset": 5,
    "serve_refined_tables": 8,
    "freshness_gate": 3,
    "expire_raw_history": 3,
    "repair_null_markers": 29,
    "profile_raw_columns": 29,
}


def run_jobs_concurrently(request, spark, get_source_dir) -> dict[str, Future]:
    """Run the jobs of all selected tests using the fixture, in parallel to avoid idle cores."""

    def run_job(name):
        return JOBS[name](spark, get_source_dir(name)).toArrow()

    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def sample_for(sample, large_sample):
    # Only the large sample has enough assets to produce ticker collisions.
    return lambda name: large_sample if name == "ticker_collisions" else sample


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_for):
    return run_jobs_concurrently(request, spark, sample_for)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward):
    """Run jobs on edge cases with auto-broadcast disabled, as at scale, in a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    return run_jobs_concurrently(request, session, lambda _: awkward)


@pytest.fixture(scope="module")
def on_a_dataset(request, spark, awkward, tmp_path_factory):
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("dataset")))
    JOBS["create_tables"](spark, awkward, dataset.location)
    pages_table = dataset.table(API_PAGES)
    pages_table.append(pages_table.stage(read_pages(spark, awkward)))
    return run_jobs_concurrently(request, spark, lambda _: dataset.location)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_source(tmp_path_factory.mktemp("empty"))
    dataset_dir = str(tmp_path_factory.mktemp("empty_dataset"))
    JOBS["create_tables"](spark, empty_dir, dataset_dir)
    source_overrides = {"describe_dataset": dataset_dir}
    return run_jobs_concurrently(
        request, spark, lambda name: source_overrides.get(name, empty_dir)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample(on_sample, sample_for, name):
    assert_matches_sql(on_sample[name].result(), sample_for(name), STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(on_awkward_rows, awkward, name):
    assert_matches_sql(on_awkward_rows[name].result(), awkward, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dataset_built_from_exports(on_a_dataset, awkward, name):
    assert_matches_sql(on_a_dataset[name].result(), awkward, STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == EMPTY_SOURCE_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_returns_documented_columns(on_empty_tables, name):
    lines = (Path(__file__).parents[1] / "docs" / "results.md").read_text().splitlines()
    (line,) = [
        line
        for line in lines
        if line.startswith("|") and f"`{name}`" in line.split("|")[1]
    ]
    assert line.split("|")[3].strip() == ", ".join(
        on_empty_tables[name].result().column_names
    )
