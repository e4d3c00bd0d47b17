"""Reference SQL for the final output of each stream once all rows have been processed.

See :mod:`quotelake.sources.sql`. The two refined tables match those in :mod:`quotelake.plans.sql`.
"""

from __future__ import annotations

from quotelake.plans.sql import LOADS, MARKET_FIELDS, HISTORICAL_ROUTES
from quotelake.sources.sql import (
    ASSETS,
    USD_QUOTE_IDS,
    LISTED_PRICES,
    MARKETS,
    PAGES,
    to_local_time,
)

PAGES_LOADED = f"""
WITH {PAGES}, decided AS (
    SELECT *, failed OR endpoint NOT IN ('assets', 'exchanges', 'markets') AS rejected FROM checked
)
SELECT batch_ts, endpoint, count(*) AS page_count, count(*) FILTER (rejected) AS rejected_pages,
       sum(if(rejected, 0, len(items)))::BIGINT AS rows_loaded
FROM decided GROUP BY ALL
"""

LIVE_ROUTES = f"""
WITH {LOADS}, raw_assets AS (
    FROM main.raw_assets UNION ALL FROM new_assets SEMI JOIN sound_runs USING (batch_ts)
), raw_venues AS (
    FROM main.raw_venues UNION ALL FROM new_venues SEMI JOIN sound_runs USING (batch_ts)
), raw_markets AS (
    FROM main.raw_markets UNION ALL
    SELECT {MARKET_FIELDS} FROM entries SEMI JOIN sound_runs USING (batch_ts)
    WHERE endpoint = 'markets'
), {HISTORICAL_ROUTES}
SELECT * EXCLUDE (horizon),
    (SELECT count(*) FROM assets WHERE asset_id = r.asset_id AND batch = r.batch) AS overview_rows
FROM routes r WHERE batch = (SELECT max(batch) FROM routes)
"""

DAILY_VENUE_ACTIVITY = f"""
WITH {MARKETS}
SELECT {to_local_time("batch")}::DATE AS local_date, venue_id,
       count(DISTINCT (batch, base_id, quote_id)) AS observation_count,
       count(DISTINCT (batch, base_id, quote_id)) FILTER (quote_id IN {USD_QUOTE_IDS}) AS dollar_count,
       max(volume) AS max_volume
FROM identified GROUP BY ALL
"""

PRICE_GAP_ALERTS = f"""
WITH {ASSETS}, {MARKETS}
SELECT DISTINCT batch, asset_id, venue_id, quote_id, q.price, a.price AS listed_price,
       q.price / a.price AS ratio
FROM quotes q JOIN assets a USING (batch, asset_id)
WHERE a.price > 0 AND ratio NOT BETWEEN 0.95 AND 1.05
"""

PRICE_JUMP_ALERTS = f"""
WITH {LISTED_PRICES}
SELECT asset_id, batch, price, lag(batch) OVER w AS previous_batch,
       lag(price) OVER w AS previous_price, price / previous_price AS ratio
FROM listed_prices WINDOW w AS (PARTITION BY asset_id ORDER BY batch)
QUALIFY ratio NOT BETWEEN 0.9 AND 1.1
"""
