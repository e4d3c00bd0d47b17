"""Reference SQL for the graph jobs. See :mod:`quotelake.sources.sql`."""

from __future__ import annotations

from quotelake.sources.sql import (
    CALENDARS,
    USD_QUOTE_IDS,
    MARKETS,
    VENUES,
    clean_id,
    is_missing,
)

DOLLAR_CONVERSION_HOPS = f"""
WITH RECURSIVE {MARKETS}, {CALENDARS}, links AS (
    SELECT base_id AS asset_id, quote_id, price, volume FROM markets JOIN newest USING (batch)
    WHERE price > 0 AND quote_id IS NOT NULL AND base_id NOT IN {USD_QUOTE_IDS}
), priced(asset_id, hops, via_id, price_usd) USING KEY (asset_id) AS (
    SELECT DISTINCT quote_id, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE quote_id IN {USD_QUOTE_IDS}
    UNION ALL
    SELECT l.asset_id, p.hops + 1, l.quote_id, l.price * p.price_usd
    FROM links l JOIN priced p ON l.quote_id = p.asset_id
    WHERE l.asset_id NOT IN (SELECT asset_id FROM recurring.priced)
    QUALIFY row_number() OVER (
        PARTITION BY l.asset_id ORDER BY l.volume DESC, l.quote_id, l.price DESC
    ) = 1
)
FROM (SELECT DISTINCT asset_id FROM links) LEFT JOIN priced USING (asset_id)
"""

VENUE_ALIAS_GROUPS = f"""
WITH RECURSIVE {VENUES}, traits AS (
    SELECT venue_id, 'name ' || {clean_id("venue_name")} AS trait
    FROM venues WHERE NOT {is_missing("venue_name")}
    UNION
    SELECT venue_id, 'site ' || {clean_id("venue_url")}
    FROM venues WHERE NOT {is_missing("venue_url")}
), reaches AS (
    SELECT DISTINCT venue_id, venue_id AS other_id FROM venues
    UNION
    SELECT reaches.venue_id, far.venue_id
    FROM reaches JOIN traits near ON near.venue_id = other_id JOIN traits far USING (trait)
)
SELECT venue_id, min(other_id) AS group_id, count(*) AS group_size FROM reaches GROUP BY ALL
"""
