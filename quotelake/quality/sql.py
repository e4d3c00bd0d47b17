"""Reference SQL queries for the data quality reports. See :mod:`quotelake.sources.sql`."""

from __future__ import annotations

from quotelake.plans.sql import LATEST_ROUTES, HISTORICAL_ROUTES
from quotelake.sources.sql import (
    ASSETS,
    BATCH,
    CALENDARS,
    CELLS,
    USD_QUOTE_IDS,
    LISTED_PRICES,
    MARKETS,
    PAGES,
    RAW_ROWS,
    VENUES,
    clean_id,
    is_missing,
    to_local_time,
    parse_number,
    title_case,
    trimmed,
    utc_day,
)

FRESHNESS_GATE = f"""
WITH {RAW_ROWS}
SELECT table_name, max(batch) AS newest_batch,
       date_diff('second', newest_batch, TIMESTAMPTZ '2018-11-15 03:00:00+00') AS lag_seconds,
       CASE WHEN lag_seconds IS NULL THEN 'EMPTY' WHEN lag_seconds > 54000 THEN 'STALE'
            ELSE 'OK' END AS verdict
FROM raw_tables LEFT JOIN raw_rows USING (table_name) GROUP BY table_name
"""

BATCH_INVENTORY = f"""
WITH {RAW_ROWS}, {CALENDARS}
SELECT batch, {to_local_time("batch")} AS batch_local, {utc_day("batch")} AS ingest_date,
       count(DISTINCT batch_ts) AS run_count,
       count(*) FILTER (table_name = 'raw_assets') AS asset_rows,
       count(*) FILTER (table_name = 'raw_venues') AS venue_rows,
       count(*) FILTER (table_name = 'raw_markets') AS market_rows,
       batch IS NOT DISTINCT FROM (FROM newest) AS is_current
FROM raw_rows GROUP BY batch
"""

BATCH_VOLUME_GATE = f"""
WITH {RAW_ROWS}, {CALENDARS}, sizes AS (
    SELECT table_name, batch, count(batch_ts) AS row_count
    FROM (
        SELECT batch, unnest((SELECT list(table_name) FROM raw_tables)) AS table_name
        FROM asset_batches
    ) LEFT JOIN raw_rows USING (table_name, batch) GROUP BY ALL
)
SELECT *, median(row_count) OVER (
           PARTITION BY table_name ORDER BY batch ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       CASE WHEN row_count = 0 THEN 'EMPTY' WHEN row_count < baseline / 2 THEN 'LOW'
            ELSE 'OK' END AS verdict
FROM sizes
"""

MISSED_RUNS = f"""
WITH {CALENDARS}, days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
    FROM (SELECT {to_local_time("batch")}::DATE AS day FROM asset_batches)
), slots AS (
    SELECT day + to_hours(hours[1]) AS slot_local,
           timezone('America/Sao_Paulo', slot_local) AS slot_ts,
           timezone('America/Sao_Paulo', day + to_hours(hours[2])) AS ends
    FROM (SELECT day, unnest([[9, 19], [19, 24 + 9]]) AS hours FROM days)
)
SELECT slot_local, slot_ts, count(batch) AS batch_count,
       date_diff('second', slot_ts, min(batch)) AS delay_seconds,
       CASE WHEN batch_count = 0 THEN 'missed' WHEN delay_seconds > 1800 THEN 'late'
            ELSE 'on_time' END AS verdict
FROM slots LEFT JOIN asset_batches ON batch >= slot_ts AND batch < ends
GROUP BY slot_local, slot_ts
"""

PROFILE_RAW_COLUMNS = f"""
WITH {CELLS}, typed AS (SELECT *, {parse_number("text")} AS value FROM cells)
SELECT table_name, column_name, count(batch) AS row_count, count(batch) - count(text) AS null_count,
       count(text) FILTER ({is_missing("text")}) AS marker_count, count(value) AS number_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       min(value) AS min_number, max(value) AS max_number
FROM text_columns LEFT JOIN typed USING (table_name, column_name) GROUP BY ALL
"""

STRICT_NUMBER_GATE = f"""
WITH {CELLS}, checked AS (
    SELECT *, text IS NOT NULL AND {parse_number("text")} IS NULL
              AND NOT regexp_full_match(lower({trimmed("text")}), '[+-]?(nan|inf|infinity)') AS bad
    FROM cells
    WHERE column_name IN ('price_usd', 'market_cap_usd', 'volume_usd_24h', 'change_percent_24h',
                          'vwap_24h', 'price_quote')
)
SELECT table_name, column_name, batch, count(*) AS row_count, count(*) FILTER (bad) AS bad_count,
       min(text) FILTER (bad) AS first_bad, NOT bool_or(bad) AS passes
FROM checked GROUP BY ALL
"""

DUPLICATE_KEY_REPORT = f"""
WITH keyed AS (
    SELECT 'raw_assets' AS table_name, batch_ts, {clean_id("asset_id")} AS asset_id,
           '' AS venue_id, '' AS quote_id, [*COLUMNS(* EXCLUDE (asset_id, batch_ts))] AS rest
    FROM raw_assets
    UNION ALL
    SELECT 'raw_venues', batch_ts, '', {clean_id("venue_id")}, '',
           [*COLUMNS(* EXCLUDE (venue_id, batch_ts))]
    FROM raw_venues
    UNION ALL
    SELECT 'raw_markets', batch_ts, {clean_id("base_id")}, {clean_id("venue_id")},
           {clean_id("quote_id")}, [*COLUMNS(* EXCLUDE (venue_id, base_id, quote_id, batch_ts))]
    FROM raw_markets
)
SELECT table_name, {BATCH} AS batch, asset_id, venue_id, quote_id, count(*) AS row_count,
       count(DISTINCT rest) AS version_count
FROM keyed WHERE asset_id || venue_id || quote_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

UNKNOWN_VENUES = f"""
WITH {VENUES}, {MARKETS}, listed AS (
    SELECT venue_id, count(venue_name) AS name_count
    FROM (FROM venues QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY venue_id)) GROUP BY ALL
)
SELECT venue_id, if(name_count IS NULL, 'unlisted', 'unnamed') AS reason,
       {title_case("translate(venue_id, '-_', '  ')")} AS fallback_name, count(*) AS market_rows,
       count(DISTINCT base_id) AS asset_count, min(batch) AS first_batch, max(batch) AS last_batch
FROM markets LEFT JOIN listed USING (venue_id)
WHERE venue_id IS NOT NULL AND coalesce(name_count, 0) = 0 GROUP BY venue_id, name_count
"""

MARKET_ROW_FUNNEL = f"""
WITH {ASSETS}, {MARKETS}, {CALENDARS}, outcomes AS (
    SELECT batch, CASE
        WHEN batch NOT IN (FROM asset_batches) THEN 'no_asset_batch'
        WHEN NOT EXISTS (FROM assets a WHERE a.batch = m.batch AND a.asset_id = m.base_id)
            THEN 'unknown_asset'
        WHEN quote_id IS NULL OR quote_id NOT IN {USD_QUOTE_IDS} THEN 'other_quote'
        WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        WHEN venue_id IS NULL THEN 'no_venue'
        ELSE 'usable' END AS outcome
    FROM markets m
)
SELECT batch, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY batch) AS share
FROM outcomes GROUP BY batch, outcome
"""

ROUTE_REJECTION_REASONS = f"""
WITH {LATEST_ROUTES}, counts AS (
    SELECT a.asset_id, count(base_id) AS market_count,
           count(*) FILTER (quote_id IN {USD_QUOTE_IDS}) AS dollar_count
    FROM (SELECT DISTINCT batch, asset_id FROM assets JOIN newest USING (batch)) a
    LEFT JOIN markets m ON m.batch = a.batch AND m.base_id = a.asset_id GROUP BY ALL
)
SELECT counts.*, CASE
    WHEN market_count = 0 THEN 'no_markets' WHEN dollar_count = 0 THEN 'no_dollar_market'
    WHEN has_null_price THEN 'null_price' WHEN buy.price <= 0 THEN 'non_positive_price'
    WHEN buy.venue || sell.venue IS NULL THEN 'unnamed_venue'
    WHEN buy.venue = sell.venue THEN 'same_venue' ELSE 'route' END AS reason
FROM counts LEFT JOIN ends USING (asset_id)
"""

REPLAY_PUBLISH_GATES = f"""
WITH {HISTORICAL_ROUTES}, counts AS (
    SELECT batch, count(asset_id) AS route_count
    FROM asset_batches LEFT JOIN routes USING (batch) GROUP BY ALL
)
SELECT own.*, if(own.route_count > 0, 'OK', 'DQ_ERROR_03') AS verdict, live.batch AS live_batch,
       coalesce(live.route_count, 0) AS live_rows
FROM counts own ASOF LEFT JOIN (FROM counts WHERE route_count > 0) live ON own.batch >= live.batch
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH {PAGES}, expected AS (
    SELECT 'assets' AS endpoint, unnest([
        'id', 'rank', 'symbol', 'name', 'supply', 'maxSupply', 'marketCapUsd', 'volumeUsd24Hr',
        'priceUsd', 'changePercent24Hr', 'vwap24Hr', 'explorer'
    ]) AS field
    UNION ALL SELECT 'exchanges', unnest([
        'exchangeId', 'name', 'rank', 'percentTotalVolume', 'volumeUsd', 'tradingPairs', 'socket',
        'exchangeUrl', 'updated'
    ])
    UNION ALL SELECT 'markets', unnest([
        'exchangeId', 'baseId', 'quoteId', 'baseSymbol', 'quoteSymbol', 'volumeUsd24Hr',
        'priceQuote', 'percentExchangeVolume'
    ])
), fields AS (
    SELECT batch_ts, endpoint, unnest(json_keys(entry)) AS field
    FROM entries SEMI JOIN expected USING (endpoint)
    UNION SELECT batch_ts, endpoint, field FROM entries JOIN expected USING (endpoint)
), counts AS (
    SELECT batch_ts, endpoint, field, count(*) AS entry_count,
           count(*) FILTER (list_contains(json_keys(entry), field)) AS present_count,
           count(*) FILTER (json_type(entry, '/' || field) = 'NULL') AS null_count
    FROM fields JOIN entries USING (batch_ts, endpoint) GROUP BY ALL
)
SELECT counts.*, CASE WHEN expected.field IS NULL THEN 'extra' WHEN present_count = 0 THEN 'absent'
                      ELSE 'expected' END AS state
FROM counts LEFT JOIN expected USING (endpoint, field)
"""

MARKET_FETCH_GAPS = f"""
WITH {PAGES}, answers AS (
    SELECT *, {clean_id("requested_id")} AS asset_id FROM checked WHERE endpoint = 'markets'
)
SELECT batch_ts, asset_id,
       CASE WHEN count(page_id) = 0 THEN 'no_response' WHEN bool_or(failed) THEN 'failed'
            ELSE 'empty' END AS reason,
       count(page_id) AS page_count, max(http_status) AS max_status
FROM run_assets LEFT JOIN answers USING (batch_ts, asset_id)
GROUP BY batch_ts, asset_id HAVING count(*) FILTER (NOT failed AND len(items) > 0) = 0
"""

MARKET_CAP_CHECK = f"""
WITH {ASSETS}
SELECT batch, asset_id, cap AS market_cap_usd, price AS price_usd, supply,
       cap / (price * supply) AS ratio
FROM assets WHERE cap > 0 AND price > 0 AND supply > 0 AND ratio NOT BETWEEN 0.99 AND 1.01
"""

PRICE_OUTLIERS = f"""
WITH {MARKETS}
SELECT batch, asset_id, venue_id, quote_id, price, median(price) OVER w AS median_price,
       price / median_price AS ratio
FROM quotes WINDOW w AS (PARTITION BY batch, asset_id)
QUALIFY count(*) OVER w >= 3 AND ratio NOT BETWEEN 0.8 AND 1.25
"""

FROZEN_QUOTES = f"""
WITH {MARKETS}, observations AS (
    SELECT venue_id, base_id, quote_id, batch, max(price) AS price
    FROM identified WHERE price > 0 GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY venue_id, base_id, quote_id ORDER BY batch)
            - row_number() OVER (PARTITION BY venue_id, base_id, quote_id, price ORDER BY batch)
              AS stretch
    FROM observations
)
SELECT venue_id, base_id, quote_id, min(batch) AS first_batch, max(batch) AS last_batch,
       count(*) AS observation_count, price
FROM numbered GROUP BY venue_id, base_id, quote_id, price, stretch HAVING count(*) >= 4
"""

DOLLAR_PEG_CHECK = f"""
WITH {MARKETS}, {LISTED_PRICES}
SELECT batch, quote_id, count(*) AS quote_count, median(l.price / q.price) AS implied_value,
       abs(implied_value - 1) <= 0.005 AS holds_peg
FROM quotes q JOIN listed_prices l USING (batch, asset_id) GROUP BY batch, quote_id
"""

VENUE_COVERAGE = f"""
WITH {VENUES}, {MARKETS}, stated AS (
    SELECT batch, venue_id, max({parse_number("trading_pairs")}) AS stated_pairs,
           max({parse_number("volume_usd")}) AS stated_volume
    FROM venues GROUP BY ALL
), pairs AS (
    SELECT batch, venue_id, base_id, quote_id, max(volume) AS volume FROM identified GROUP BY ALL
)
SELECT stated.*, count(base_id) AS fetched_pairs, sum(greatest(volume, 0)) AS fetched_volume,
       if(stated_volume > 0, fetched_volume / stated_volume, NULL) AS volume_share
FROM stated LEFT JOIN pairs USING (batch, venue_id)
GROUP BY stated.batch, stated.venue_id, stated_pairs, stated_volume
"""

TICKER_COLLISIONS = f"""
WITH {ASSETS}, {CALENDARS}, holders AS (
    SELECT upper({trimmed("symbol")}) AS symbol, asset_id, max(cap) AS market_cap_usd
    FROM assets JOIN newest USING (batch) WHERE NOT {is_missing("symbol")} GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY symbol) AS holder_count,
       first(asset_id) OVER (PARTITION BY symbol ORDER BY market_cap_usd DESC, asset_id)
           AS largest_holder_id
FROM holders QUALIFY holder_count > 1
"""

RESPONSE_OUTCOMES = f"""
WITH {PAGES}
SELECT batch_ts, endpoint, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN failed THEN 'malformed_body'
            WHEN len(items) > 0 THEN 'entries' ELSE 'empty' END AS outcome,
       count(*) AS page_count,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_ts, endpoint) AS share
FROM checked GROUP BY batch_ts, endpoint, http_status, outcome
"""
