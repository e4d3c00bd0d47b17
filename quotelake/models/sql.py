"""Plain SQL queries for the rows that the models score, excluding the scores themselves.

See :mod:`quotelake.sources.sql`.
"""

from __future__ import annotations

from quotelake.analytics.sql import SPREADS
from quotelake.sources.sql import ASSETS, CALENDARS, MARKETS

_HOLDOUT_FILTER = "batch >= TIMESTAMPTZ '2018-11-08 00:00:00+00'"

SPREAD_EXAMPLES = f"""
WITH {SPREADS}, {CALENDARS}, steps AS (FROM spreads JOIN complete USING (batch) WHERE {_HOLDOUT_FILTER})
SELECT own.batch, own.asset_id, own.spread, later.spread >= 0.01 AS persisted
FROM steps own JOIN spreads later ON later.asset_id = own.asset_id AND later.batch = own.next_batch
WHERE own.spread >= 0.01
"""

TREND_EXAMPLES = f"""
WITH {ASSETS}
SELECT batch, asset_id, max(change) AS change_24h_pct,
       lead(max(change)) OVER (PARTITION BY asset_id ORDER BY batch) > 0 AS next_up
FROM assets WHERE change IS NOT NULL AND {_HOLDOUT_FILTER}
GROUP BY batch, asset_id QUALIFY next_up IS NOT NULL
"""

ASSET_FEATURES = f"""
WITH {ASSETS}
SELECT asset_id, avg(ln(cap)) AS log_cap, avg(ln(volume / cap)) AS log_turnover,
       avg(abs(change)) AS abs_change
FROM assets WHERE cap > 0 AND volume > 0 AND change IS NOT NULL GROUP BY ALL
"""

NEW_QUOTES = f"""
WITH {MARKETS}
SELECT batch, base_id AS asset_id, venue_id, quote_id, price, volume FROM markets WHERE {_HOLDOUT_FILTER}
"""
