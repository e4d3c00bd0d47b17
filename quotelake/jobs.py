"""Job registry. Each job takes a SparkSession and a source folder first, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotelake.analytics import (
    assets,
    opportunities,
    prices,
    rankings,
    spreads,
    summaries,
)
from quotelake.graph import aliases, conversion, cycles
from quotelake.history import (
    adoption,
    asset_names,
    backfill,
    maintenance,
    markets,
    price_ranges,
)
from quotelake.models import forecasts, segments, suspects
from quotelake.plans import (
    creation,
    elt,
    loading,
    publishing,
    response_files,
    serving,
    venues,
)
from quotelake.quality import (
    batches,
    columns,
    identities,
    plausibility,
    responses,
    route_audit,
)
from quotelake.sources import landing
from quotelake.streaming import activity, pages, price_gaps, price_jumps, refined
from quotelake.streaming.elt import stream_elt

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        landing.land_responses,
        creation.create_tables,
        creation.describe_dataset,
        loading.load_raw_assets,
        loading.load_raw_venues,
        loading.load_raw_markets,
        loading.restart_elt_after_stop,
        response_files.load_response_files,
        publishing.build_best_spread,
        publishing.build_market_overview,
        serving.serve_refined_tables,
        elt.run_elt,
        elt.pages_to_best_spread,
        venues.merge_venue_directory,
        backfill.best_spread_as_of,
        backfill.backfill_best_spread,
        backfill.backfill_market_overview,
        markets.quarantine_market_numbers,
        markets.enrich_market_history,
        markets.merge_current_markets,
        price_ranges.update_spread_history,
        asset_names.asset_name_history,
        maintenance.compact_raw_markets,
        maintenance.repair_null_markers,
        maintenance.expire_raw_history,
        adoption.adopt_source_field,
        batches.freshness_gate,
        batches.batch_inventory,
        batches.batch_volume_gate,
        batches.missed_runs,
        columns.strict_number_gate,
        columns.profile_raw_columns,
        identities.duplicate_key_report,
        identities.unknown_venues,
        identities.ticker_collisions,
        responses.payload_field_drift,
        responses.market_fetch_gaps,
        responses.response_outcomes,
        route_audit.replay_publish_gates,
        route_audit.market_row_funnel,
        route_audit.route_rejection_reasons,
        plausibility.market_cap_check,
        plausibility.price_outliers,
        plausibility.frozen_quotes,
        plausibility.dollar_peg_check,
        plausibility.venue_coverage,
        rankings.top_assets_by_market_cap,
        rankings.top_venues_by_volume,
        rankings.top_markets_per_asset,
        rankings.top_movers,
        opportunities.best_spread_liquid_markets,
        opportunities.opportunity_board,
        opportunities.route_changes,
        opportunities.alternative_routes,
        spreads.spread_episodes,
        spreads.venue_corridors,
        spreads.route_next_batch_margin,
        spreads.request_limit_impact,
        prices.market_snapshot_diff,
        prices.cross_quote_prices,
        prices.triangular_routes,
        prices.venue_premium,
        prices.cross_venue_price,
        prices.clipped_consensus_price,
        assets.market_breadth,
        assets.weekly_asset_candles,
        assets.rolling_volatility,
        assets.trend_streaks,
        summaries.volume_rollup,
        summaries.approx_spread_quantiles,
        summaries.approx_distinct_markets,
        conversion.dollar_conversion_hops,
        aliases.venue_alias_groups,
        cycles.multi_leg_cycles,
        forecasts.predict_spread_persistence,
        forecasts.predict_next_trend,
        segments.segment_assets,
        suspects.score_suspect_quotes,
        pages.stream_load_pages,
        stream_elt,
        refined.stream_best_spread,
        refined.stream_market_overview,
        activity.stream_daily_venue_activity,
        price_gaps.stream_price_gap_alerts,
        price_jumps.stream_price_jumps,
    )
}
