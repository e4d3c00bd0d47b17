"""Reference SQL for the output of the loads and builds. See :mod:`quotelake.sources.sql`."""

from __future__ import annotations

from quotelake.sources.sql import (
    ASSETS,
    BATCH,
    CALENDARS,
    USD_QUOTE_IDS,
    MARKETS,
    PAGES,
    RAW_ROWS,
    VENUES,
    clean_id,
    to_local_time,
    parse_number,
    title_case,
    trend,
    trimmed,
    utc_day,
)


def build_routes_ctes(builds_query: str) -> str:
    """Return the CTEs that compute ``routes`` for the given builds.

    ``builds_query`` selects each build's ``batch`` and ``horizon``, its inclusive raw data cutoff.
    """
    return f"""{ASSETS}, {VENUES}, {MARKETS}, {CALENDARS}, builds AS ({builds_query}
), names AS (
    SELECT horizon, venue_id, first(venue_name ORDER BY batch_ts DESC, venue_name) AS venue_name
    FROM (SELECT DISTINCT horizon FROM builds) JOIN venues ON batch_ts <= horizon
    GROUP BY ALL
), offers AS (
    SELECT horizon, batch, asset_id, m.price, m.volume,
           {title_case("coalesce(asset_name, raw_base_id)")} AS asset_name,
           {title_case("coalesce(venue_name, translate(raw_venue_id, '-_', '  '))")} AS venue
    FROM builds
    JOIN (SELECT *, base_id AS asset_id FROM markets) m USING (batch)
    JOIN assets a USING (batch, asset_id)
    LEFT JOIN names USING (horizon, venue_id)
    WHERE quote_id IN {USD_QUOTE_IDS} AND greatest(m.batch_ts, a.batch_ts) <= horizon
), ends AS (
    SELECT horizon, batch, asset_id, list(DISTINCT asset_name) AS asset_names,
           bool_or(price IS NULL) AS has_null_price,
           first(offers ORDER BY price, volume DESC, venue) AS buy,
           first(offers ORDER BY price DESC, volume DESC, venue) AS sell
    FROM offers GROUP BY ALL
), routes AS (
    SELECT asset_id, unnest(asset_names) AS asset_name,
           buy.venue AS buy_venue, buy.price AS buy_price,
           sell.venue AS sell_venue, sell.price AS sell_price,
           sell.price / buy.price - 1 AS spread,
           if(buy.volume + sell.volume IS NULL, NULL, least(buy.volume, sell.volume))
               AS bottleneck_volume,
           batch, {to_local_time("batch")} AS batch_local, horizon
    FROM ends WHERE NOT has_null_price AND buy.price > 0 AND buy.venue <> sell.venue
)"""


LATEST_ROUTES = build_routes_ctes(
    "SELECT batch, 'infinity'::TIMESTAMPTZ AS horizon FROM newest"
)
HISTORICAL_ROUTES = build_routes_ctes(
    "SELECT batch, batch + INTERVAL 999999 MICROSECOND AS horizon FROM asset_batches"
)

OVERVIEW = f"""overview AS (
    SELECT {clean_id("asset_id")} AS asset_id, {title_case(trimmed("asset_name"))} AS asset_name,
           upper({trimmed("symbol")}) AS symbol, {parse_number("price_usd")} AS price_usd,
           {parse_number("market_cap_usd")} AS market_cap_usd,
           {parse_number("volume_usd_24h")} AS volume_24h_usd,
           {parse_number("change_percent_24h")} AS change_24h_pct, {parse_number("vwap_24h")} AS vwap_24h,
           {trend("change_24h_pct")} AS trend,
           {BATCH} AS batch, {to_local_time("batch")} AS batch_local
    FROM raw_assets
)"""

MARKET_FIELDS = """
    entry->>'exchangeId' AS venue_id, entry->>'baseId' AS base_id, entry->>'quoteId' AS quote_id,
    entry->>'baseSymbol' AS base_symbol, entry->>'quoteSymbol' AS quote_symbol,
    entry->>'volumeUsd24Hr' AS volume_usd_24h, entry->>'priceQuote' AS price_quote,
    coalesce(entry->>'percentExchangeVolume', entry->>'volumePercent') AS volume_percent, batch_ts
"""

LOADS = f"""{PAGES}, runs AS (
    SELECT batch_ts, bool_or(failed AND endpoint = 'assets') AS assets_failed,
           bool_or(failed AND endpoint = 'exchanges') AS venues_failed
    FROM checked GROUP BY ALL
), sound_runs AS (
    SELECT batch_ts FROM runs WHERE NOT assets_failed AND NOT venues_failed
), new_assets AS (
    SELECT entry->>'id' AS asset_id, entry->>'rank' AS asset_rank, entry->>'symbol' AS symbol,
           entry->>'name' AS asset_name, entry->>'supply' AS supply,
           entry->>'maxSupply' AS max_supply, entry->>'marketCapUsd' AS market_cap_usd,
           entry->>'volumeUsd24Hr' AS volume_usd_24h, entry->>'priceUsd' AS price_usd,
           entry->>'changePercent24Hr' AS change_percent_24h, entry->>'vwap24Hr' AS vwap_24h,
           entry->>'explorer' AS explorer, batch_ts
    FROM entries JOIN runs USING (batch_ts) WHERE endpoint = 'assets' AND NOT assets_failed
), new_venues AS (
    SELECT entry->>'exchangeId' AS venue_id, entry->>'name' AS venue_name,
           entry->>'rank' AS venue_rank, entry->>'percentTotalVolume' AS percent_total_volume,
           entry->>'volumeUsd' AS volume_usd, entry->>'tradingPairs' AS trading_pairs,
           entry->>'socket' AS socket, entry->>'exchangeUrl' AS venue_url,
           entry->>'updated' AS updated, batch_ts
    FROM entries JOIN runs USING (batch_ts) WHERE endpoint = 'exchanges' AND NOT venues_failed
), accepted_markets AS (
    FROM (SELECT *, requested_id AS asset_id FROM entries)
    JOIN runs USING (batch_ts) JOIN run_assets USING (batch_ts, asset_id)
    WHERE endpoint = 'markets' AND NOT assets_failed
), new_markets AS (SELECT {MARKET_FIELDS} FROM accepted_markets
)"""


def _build_post_load_ctes(runs_query: str) -> str:
    """Return CTEs that shadow the raw tables with their contents after loading the selected runs."""
    return f"""{LOADS}, added_assets AS (
    FROM new_assets WHERE batch_ts IN ({runs_query})
), added_venues AS (
    FROM new_venues SEMI JOIN sound_runs USING (batch_ts) WHERE batch_ts IN ({runs_query})
), added_markets AS (
    FROM new_markets SEMI JOIN sound_runs USING (batch_ts) WHERE batch_ts IN ({runs_query})
), raw_assets AS (FROM main.raw_assets UNION ALL FROM added_assets
), raw_venues AS (FROM main.raw_venues UNION ALL FROM added_venues
), raw_markets AS (FROM main.raw_markets UNION ALL FROM added_markets
)"""


CREATE_TABLES = f"""
WITH {RAW_ROWS}
SELECT table_name, 'raw' AS layer, count(batch_ts) AS row_count,
       count(DISTINCT {utc_day("batch_ts")}) AS day_count, NULL AS cluster_keys
FROM raw_tables LEFT JOIN raw_rows USING (table_name) GROUP BY table_name
UNION ALL SELECT 'best_spread', 'refined', 0, 0, 'asset_id,asset_name,buy_venue,sell_venue'
UNION ALL SELECT 'market_overview', 'refined', 0, 0, 'asset_id,asset_name'
"""

LOAD_RAW_ASSETS = f"WITH {LOADS} FROM new_assets"

LOAD_RAW_VENUES = f"WITH {LOADS} FROM new_venues"

LOAD_RAW_MARKETS = f"WITH {LOADS} FROM new_markets"

BEST_SPREAD = f"WITH {LATEST_ROUTES} SELECT * EXCLUDE (horizon) FROM routes"

MARKET_OVERVIEW = (
    f"WITH {OVERVIEW} FROM overview WHERE batch = (SELECT max(batch) FROM overview)"
)

_BUILDS_AFTER_RUNS = f"""
    SELECT max({BATCH}) AS batch, horizon
    FROM (SELECT batch_ts AS horizon FROM sound_runs) JOIN raw_assets ON batch_ts <= horizon
    GROUP BY horizon
"""

# This query and the next assume that all landed runs are newer than the stored history.
RUN_ELT = f"""
WITH {_build_post_load_ctes("SELECT batch_ts FROM runs")}, {build_routes_ctes(_BUILDS_AFTER_RUNS)}, sizes AS (
    SELECT r.batch_ts,
           (SELECT count(*) FROM added_assets WHERE batch_ts = r.batch_ts) AS assets_loaded,
           (SELECT count(*) FROM added_venues WHERE batch_ts = r.batch_ts) AS venues_loaded,
           (SELECT count(*) FROM added_markets WHERE batch_ts = r.batch_ts) AS markets_loaded,
           (SELECT count(*) FROM routes WHERE routes.horizon = r.batch_ts) AS route_count,
           (SELECT count(*) FROM raw_assets WHERE {BATCH} = b.batch AND batch_ts <= r.batch_ts)
               AS asset_count,
           assets_failed OR venues_failed AS load_failed
    FROM runs r LEFT JOIN builds b ON b.horizon = r.batch_ts
), outcomes AS (
    SELECT *, CASE WHEN load_failed THEN 'LOAD_ERROR' WHEN asset_count = 0 THEN 'DQ_ERROR_01'
                   WHEN route_count = 0 THEN 'DQ_ERROR_03' ELSE 'OK' END AS outcome
    FROM sizes
)
SELECT batch_ts, assets_loaded, venues_loaded, markets_loaded, outcome,
       coalesce(arg_max(route_count, batch_ts) FILTER (outcome = 'OK') OVER w, 0) AS spread_rows,
       coalesce(arg_max(asset_count, batch_ts) FILTER (outcome = 'OK') OVER w, 0) AS overview_rows
FROM outcomes WINDOW w AS (ORDER BY batch_ts)
"""

PAGES_TO_BEST_SPREAD = f"""
WITH {_build_post_load_ctes("SELECT max(batch_ts) FROM runs")}, {build_routes_ctes(_BUILDS_AFTER_RUNS)}
SELECT * EXCLUDE (horizon) FROM routes WHERE horizon = (SELECT max(batch_ts) FROM runs)
"""

ROWS_LOADED_PER_RUN = f"""
WITH {LOADS}
SELECT table_name, batch_ts, count(*) AS row_count FROM (
    SELECT 'raw_assets' AS table_name, batch_ts FROM new_assets
    UNION ALL SELECT 'raw_venues', batch_ts FROM new_venues JOIN sound_runs USING (batch_ts)
    UNION ALL SELECT 'raw_markets', batch_ts FROM new_markets JOIN sound_runs USING (batch_ts)
) GROUP BY ALL
"""

_DELIVERIES = """deliveries AS (
    SELECT unnest([1, 2, 3, 4]) AS delivery,
           unnest(['2018-10-26 00:00:00Z', '2018-10-29 18:00:00Z', '2018-11-08 00:00:00Z',
                   'infinity'])::TIMESTAMPTZ - INTERVAL 1 MICROSECOND AS horizon
)"""
_BUILDS_AFTER_DELIVERIES = f"""
    SELECT max({BATCH}) AS batch, horizon FROM deliveries JOIN raw_assets ON batch_ts <= horizon
    GROUP BY horizon
"""

SERVED_TABLES = f"""
WITH {_DELIVERIES}, {build_routes_ctes(_BUILDS_AFTER_DELIVERIES)}, built AS (
    SELECT 'best_spread' AS table_name, horizon AS live, batch, asset_id FROM routes
    UNION ALL
    SELECT 'market_overview', horizon, batch, {clean_id("asset_id")}
    FROM builds JOIN raw_assets ON {BATCH} = batch AND batch_ts <= horizon
), outcomes AS (
    SELECT delivery, (SELECT max(horizon) FROM routes WHERE routes.horizon <= d.horizon) AS live,
           CASE WHEN horizon IN (SELECT horizon FROM routes) THEN 'OK'
                WHEN horizon IN (SELECT horizon FROM builds) THEN 'DQ_ERROR_03'
                ELSE 'DQ_ERROR_01' END AS outcome,
           unnest(['best_spread', 'market_overview']) AS table_name
    FROM deliveries d
)
SELECT delivery, table_name, outcome, count(batch) AS row_count,
       count(DISTINCT asset_id) AS asset_count, max(batch) AS live_batch
FROM outcomes LEFT JOIN built USING (table_name, live) GROUP BY ALL
"""
