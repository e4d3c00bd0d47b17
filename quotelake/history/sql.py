"""SQL reference queries for the history jobs. See :mod:`quotelake.sources.sql`."""

from __future__ import annotations

from quotelake.plans.sql import (
    LOADS,
    MARKET_FIELDS,
    OVERVIEW,
    HISTORICAL_ROUTES,
    build_routes_ctes,
)
from quotelake.sources.sql import (
    ASSETS,
    BATCH,
    CELLS,
    USD_QUOTE_IDS,
    MARKETS,
    RAW_ROWS,
    VENUES,
    clean_id,
    is_missing,
    parse_number,
    title_case,
    trimmed,
    utc_day,
)

_AUDITED_BUILD = f"""
    SELECT max({BATCH}) AS batch, horizon
    FROM (SELECT batch_ts, TIMESTAMPTZ '2018-11-04 00:00:00+00' AS horizon FROM raw_assets)
    WHERE batch_ts <= horizon GROUP BY horizon
"""
BEST_SPREAD_AS_OF = (
    f"WITH {build_routes_ctes(_AUDITED_BUILD)} SELECT * EXCLUDE (horizon) FROM routes"
)

BEST_SPREAD_HISTORY = f"WITH {HISTORICAL_ROUTES} SELECT * EXCLUDE (horizon) FROM routes"

MARKET_OVERVIEW_HISTORY = f"WITH {OVERVIEW} FROM overview"

ENRICHED_MARKETS = f"""
WITH {ASSETS}, {VENUES}, {MARKETS}, names AS (
    SELECT venue_id, first(venue_name ORDER BY batch_ts DESC, venue_name) AS listed_name
    FROM venues GROUP BY ALL
)
SELECT batch, base_id AS asset_id, venue_id,
       {title_case("coalesce(listed_name, translate(raw_venue_id, '-_', '  '))")} AS venue_name,
       quote_id, price, volume
FROM markets m LEFT JOIN names USING (venue_id)
WHERE quote_id IN {USD_QUOTE_IDS}
  AND EXISTS (FROM assets a WHERE a.batch = m.batch AND a.asset_id = m.base_id)
"""

QUARANTINED_MARKETS = f"""
SELECT *, concat_ws(
    ',',
    if({parse_number("price_quote")} IS NULL, 'price_quote', NULL),
    if({parse_number("volume_usd_24h")} IS NULL AND NOT {is_missing("volume_usd_24h")},
       'volume_usd_24h', NULL),
    if({parse_number("volume_percent")} IS NULL AND NOT {is_missing("volume_percent")},
       'volume_percent', NULL)
) AS bad_columns
FROM raw_markets WHERE bad_columns <> ''
"""

ASSET_NAME_HISTORY = f"""
WITH {ASSETS}, labelled AS (
    SELECT asset_id, batch, min([{trimmed("asset_name")}, upper({trimmed("symbol")})]) AS pair
    FROM assets WHERE NOT {is_missing("asset_name")} AND NOT {is_missing("symbol")} GROUP BY ALL
), starts AS (
    FROM labelled
    QUALIFY pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY asset_id ORDER BY batch)
)
SELECT asset_id, (row_number() OVER w)::INT AS version, pair[1] AS asset_name, pair[2] AS symbol,
       batch AS valid_from, lead(batch) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY asset_id ORDER BY batch)
"""

COMPACTION_PER_DAY = f"""
SELECT {utc_day("batch_ts")} AS ingest_date, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, rows_before - rows_after AS rows_removed
FROM (SELECT *, count(*) AS copies FROM raw_markets GROUP BY ALL) GROUP BY ingest_date
"""

REPAIRED_MARKERS = f"""
WITH {CELLS}
SELECT table_name, column_name, count(batch) - count(text) AS nulls_before,
       count(*) FILTER (text = 'None') AS none_replaced,
       count(*) FILTER (text = 'nan') AS nan_replaced,
       nulls_before + none_replaced + nan_replaced AS nulls_after
FROM text_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
"""

EXPIRY_PER_TABLE = f"""
WITH {RAW_ROWS}, marked AS (
    SELECT table_name, batch_ts, false AS is_spared FROM raw_rows WHERE table_name <> 'raw_venues'
    UNION ALL
    SELECT 'raw_venues', batch_ts, venue_id IS NOT NULL
           AND batch_ts = max(batch_ts) OVER (PARTITION BY {clean_id("venue_id")})
    FROM raw_venues
), decided AS (
    SELECT *, is_spared OR coalesce(
        {utc_day("batch_ts")} >= (SELECT {utc_day("max(batch_ts)")} - 13 FROM raw_assets), true
    ) AS is_kept
    FROM marked
)
SELECT table_name, count(*) FILTER (is_kept) AS rows_kept,
       count(*) FILTER (NOT is_kept) AS rows_removed, min(batch_ts) FILTER (is_kept) AS oldest_kept
FROM raw_tables LEFT JOIN decided USING (table_name) GROUP BY ALL
"""

MARKETS_WITH_TRADE_COUNTS = f"""
WITH {LOADS}
SELECT *, NULL AS trades_count_24h FROM raw_markets
UNION ALL SELECT {MARKET_FIELDS}, entry->>'tradesCount24Hr' FROM accepted_markets
"""
