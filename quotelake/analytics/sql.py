"""Reference SQL for the analytics queries. See :mod:`quotelake.sources.sql`."""

from __future__ import annotations

from quotelake.plans.sql import LATEST_ROUTES, OVERVIEW, build_routes_ctes
from quotelake.sources.sql import (
    ASSETS,
    CALENDARS,
    USD_QUOTE_IDS,
    LISTED_PRICES,
    MARKETS,
    VENUES,
    to_local_time,
    parse_number,
    trend,
    utc_day,
)

SPREADS = f"""{MARKETS}, spreads AS (
    SELECT batch, asset_id, max(price) / min(price) - 1 AS spread
    FROM quotes GROUP BY ALL HAVING count(DISTINCT venue_id) > 1
)"""

_ROUTES_BY_ID = f"""{MARKETS}, {CALENDARS}, ends AS (
    SELECT batch, next_batch, asset_id,
           first(quotes ORDER BY price, volume DESC, venue_id) AS buy,
           first(quotes ORDER BY price DESC, volume DESC, venue_id) AS sell
    FROM quotes JOIN complete USING (batch) GROUP BY ALL
), routes AS (
    SELECT batch, asset_id, buy.venue_id AS buy_venue_id, sell.venue_id AS sell_venue_id,
           buy.price AS buy_price, sell.price / buy.price - 1 AS spread, next_batch
    FROM ends WHERE buy.venue_id <> sell.venue_id AND sell.price > buy.price
)"""

TOP_ASSETS_BY_MARKET_CAP = f"""
WITH {ASSETS}
SELECT batch, (row_number() OVER (PARTITION BY batch ORDER BY max(cap) DESC, asset_id))::INT
           AS position,
       asset_id, max(cap) AS market_cap_usd
FROM assets WHERE cap IS NOT NULL GROUP BY batch, asset_id QUALIFY position <= 20
"""

TOP_VENUES_BY_VOLUME = f"""
WITH {VENUES}, volumes AS (SELECT batch, venue_id, {parse_number("volume_usd")} AS volume FROM venues)
SELECT batch, (row_number() OVER (PARTITION BY batch ORDER BY max(volume) DESC, venue_id))::INT
           AS position,
       venue_id, max(volume) AS volume_usd
FROM volumes WHERE volume IS NOT NULL GROUP BY batch, venue_id QUALIFY position <= 150
"""

TOP_MARKETS_PER_ASSET = f"""
WITH {MARKETS}, once AS (
    SELECT DISTINCT ON (batch, base_id, venue_id, quote_id) *
    FROM identified ORDER BY volume DESC, price DESC
)
SELECT batch, base_id AS asset_id, (row_number() OVER w)::INT AS position, venue_id, quote_id,
       volume, price
FROM once WINDOW w AS (PARTITION BY batch, base_id ORDER BY volume DESC, venue_id, quote_id)
QUALIFY position <= 10
"""

TOP_MOVERS = f"""
WITH {ASSETS}, movers AS (
    SELECT batch, asset_id, max(change) AS change_24h_pct, {trend("max(change)")} AS trend
    FROM assets GROUP BY ALL HAVING max(change) <> 0
)
SELECT batch, trend, (row_number() OVER w)::INT AS position, asset_id, change_24h_pct
FROM movers WINDOW w AS (PARTITION BY batch, trend ORDER BY abs(change_24h_pct) DESC, asset_id)
QUALIFY position <= 10
"""

BEST_SPREAD_LIQUID_MARKETS = f"""
WITH raw_markets AS (
    FROM main.raw_markets
    WHERE {parse_number("price_quote")} > 0 AND {parse_number("volume_usd_24h")} >= 10000
      AND venue_id IS NOT NULL
), {LATEST_ROUTES}
SELECT * EXCLUDE (horizon) FROM routes
"""

OPPORTUNITY_BOARD = f"""
WITH {LATEST_ROUTES}, {OVERVIEW}, context AS (
    SELECT DISTINCT ON (asset_id) * EXCLUDE (asset_name) FROM overview JOIN newest USING (batch)
    ORDER BY market_cap_usd DESC, change_24h_pct DESC, symbol
)
SELECT row_number() OVER (ORDER BY spread DESC, asset_id, asset_name) AS position, asset_id,
       asset_name, symbol, buy_venue, sell_venue, spread, bottleneck_volume, market_cap_usd,
       change_24h_pct, trend
FROM routes JOIN context USING (asset_id)
"""

_LAST_TWO_BUILDS = """
    SELECT batch, 'infinity'::TIMESTAMPTZ AS horizon FROM asset_batches
    QUALIFY count(*) OVER () > 1 AND rank() OVER (ORDER BY batch DESC) <= 2
"""
ROUTE_CHANGES = f"""
WITH {build_routes_ctes(_LAST_TWO_BUILDS)}, sides AS (
    SELECT DISTINCT batch = (FROM newest) AS is_new, asset_id, buy_venue, sell_venue, spread
    FROM routes
)
SELECT asset_id,
       CASE WHEN o.is_new IS NULL THEN 'opened' WHEN n.is_new IS NULL THEN 'closed'
            WHEN o.buy_venue <> n.buy_venue OR o.sell_venue <> n.sell_venue THEN 'moved'
            ELSE 'same' END AS change,
       o.buy_venue AS old_buy_venue, o.sell_venue AS old_sell_venue, o.spread AS old_spread,
       n.buy_venue AS new_buy_venue, n.sell_venue AS new_sell_venue, n.spread AS new_spread
FROM (FROM sides WHERE NOT is_new) o FULL JOIN (FROM sides WHERE is_new) n USING (asset_id)
"""

ALTERNATIVE_ROUTES = f"""
WITH {ASSETS}, {MARKETS}, {CALENDARS}, offers AS (
    SELECT asset_id, venue_id, min(price) AS low, max(price) AS high
    FROM quotes JOIN newest USING (batch) SEMI JOIN assets USING (batch, asset_id) GROUP BY ALL
), pairs AS (
    SELECT asset_id, buy.venue_id AS buy_venue_id, sell.venue_id AS sell_venue_id,
           buy.low AS buy_price, sell.high AS sell_price, sell.high / buy.low - 1 AS spread
    FROM offers buy JOIN offers sell USING (asset_id)
    WHERE buy.venue_id <> sell.venue_id AND sell.high > buy.low
)
SELECT asset_id, (row_number() OVER w)::INT AS position, * EXCLUDE (asset_id)
FROM pairs WINDOW w AS (PARTITION BY asset_id ORDER BY spread DESC, buy_venue_id, sell_venue_id)
QUALIFY position <= 3
"""

SPREAD_EPISODES = f"""
WITH {SPREADS}, {CALENDARS}, wide AS (
    SELECT *, previous_batch IS DISTINCT FROM lag(batch) OVER (PARTITION BY asset_id ORDER BY batch)
              AS starts
    FROM spreads JOIN complete USING (batch) WHERE spread >= 0.01
), episodes AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY asset_id ORDER BY batch) AS episode FROM wide
)
SELECT asset_id, min(batch) AS first_batch, max(batch) AS last_batch, count(*) AS batch_count,
       max(spread) AS peak_spread, last_batch = (SELECT max(batch) FROM complete) AS is_open
FROM episodes GROUP BY asset_id, episode
"""

VENUE_CORRIDORS = f"""
WITH {_ROUTES_BY_ID}
SELECT buy_venue_id, sell_venue_id, count(*) AS route_count,
       count(DISTINCT asset_id) AS asset_count, median(spread) AS median_spread,
       max(batch) AS last_batch
FROM routes GROUP BY ALL
"""

ROUTE_NEXT_BATCH_MARGIN = f"""
WITH {_ROUTES_BY_ID}, followed AS (
    SELECT * EXCLUDE (next_batch), (
        SELECT max(price) FROM quotes q
        WHERE q.batch = r.next_batch AND q.asset_id = r.asset_id AND q.venue_id = r.sell_venue_id
    ) AS next_sell_price
    FROM routes r
)
SELECT *, next_sell_price / buy_price - 1 AS next_margin FROM followed
"""

MARKET_BREADTH = f"""
WITH {ASSETS}, once AS (
    SELECT batch, asset_id, max(change) AS change, max(cap) FILTER (cap > 0) AS cap,
           max(volume) FILTER (volume > 0) AS volume
    FROM assets GROUP BY ALL
)
SELECT batch, count(*) AS asset_count, count(*) FILTER (change > 0) AS up_count,
       count(*) FILTER (change < 0) AS down_count,
       asset_count - up_count - down_count AS neutral_count, sum(cap) AS total_cap_usd,
       sum(volume) AS total_volume_usd, max(cap) / sum(cap) AS top_cap_share
FROM once GROUP BY batch
"""

WEEKLY_ASSET_CANDLES = f"""
WITH {LISTED_PRICES}
SELECT asset_id, date_trunc('week', {to_local_time("batch")})::DATE AS week_start,
       first(price ORDER BY batch) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY batch) AS close_price, count(*) AS observation_count
FROM listed_prices GROUP BY ALL
"""

ROLLING_VOLATILITY = f"""
WITH {LISTED_PRICES}, moves AS (
    SELECT asset_id, batch, price,
           ln(price / lag(price) OVER (PARTITION BY asset_id ORDER BY batch)) AS log_return
    FROM listed_prices
)
SELECT own.*, count(recent.log_return) AS return_count, stddev_samp(recent.log_return) AS volatility
FROM moves own JOIN moves recent
  ON recent.asset_id = own.asset_id AND recent.batch <= own.batch
 AND recent.batch > own.batch - INTERVAL 604800 SECOND
GROUP BY ALL
"""

TREND_STREAKS = f"""
WITH {ASSETS}, trends AS (
    SELECT asset_id, batch, {trend("max(change)")} AS trend FROM assets GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY batch DESC)
            - row_number() OVER (PARTITION BY asset_id, trend ORDER BY batch DESC) AS streak
    FROM trends
)
SELECT asset_id, min(batch) AS first_batch, max(batch) AS last_batch, trend,
       count(*) AS batch_count, streak = 0 AS is_latest
FROM numbered GROUP BY asset_id, trend, streak
"""

MARKET_SNAPSHOT_DIFF = f"""
WITH {MARKETS}, {CALENDARS}, pair AS (
    FROM complete WHERE next_batch IS NULL AND previous_batch IS NOT NULL
), prices AS (
    SELECT batch, venue_id, base_id, quote_id, max(price) AS price FROM identified GROUP BY ALL
)
SELECT venue_id, base_id, quote_id,
       CASE WHEN o.batch IS NULL THEN 'added' WHEN n.batch IS NULL THEN 'removed'
            WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' END AS change,
       o.price AS old_price, n.price AS new_price
FROM (FROM prices WHERE batch = (SELECT previous_batch FROM pair)) o
FULL JOIN (FROM prices WHERE batch = (SELECT batch FROM pair)) n USING (venue_id, base_id, quote_id)
WHERE change IS NOT NULL
"""

CROSS_QUOTE_PRICES = f"""
WITH {MARKETS}, {LISTED_PRICES}
SELECT m.batch, venue_id, base_id, quote_id, m.price,
       if(r.batch >= m.batch - INTERVAL 86400 SECOND, r.batch, NULL) AS rate_batch,
       if(rate_batch IS NULL, NULL, r.price) AS rate, m.price * rate AS price_usd
FROM markets m ASOF LEFT JOIN listed_prices r ON m.quote_id = r.asset_id AND m.batch >= r.batch
WHERE m.price > 0 AND base_id IS NOT NULL AND quote_id NOT IN {USD_QUOTE_IDS}
"""

TRIANGULAR_ROUTES = f"""
WITH {MARKETS}, in_dollars AS (
    SELECT batch, venue_id, asset_id, min(price) AS low, max(price) AS high
    FROM quotes WHERE asset_id NOT IN {USD_QUOTE_IDS} GROUP BY ALL
), crosses AS (
    SELECT batch, venue_id, base_id AS asset_id, quote_id AS bridge_id, max(price) AS cross_price
    FROM identified WHERE price > 0 AND base_id <> quote_id GROUP BY ALL
)
SELECT batch, venue_id, asset_id, bridge_id, low AS buy_price, cross_price, bridge_price,
       cross_price * bridge_price / low AS payout
FROM crosses JOIN in_dollars USING (batch, venue_id, asset_id)
JOIN (SELECT batch, venue_id, asset_id AS bridge_id, high AS bridge_price FROM in_dollars)
    USING (batch, venue_id, bridge_id)
WHERE payout > 1.001
"""

VENUE_PREMIUM = f"""
WITH {MARKETS}, {LISTED_PRICES}
SELECT venue_id, count(*) AS quote_count, count(DISTINCT asset_id) AS asset_count,
       median(q.price / l.price) AS median_ratio, avg((q.price > l.price)::INT) AS share_above
FROM quotes q JOIN listed_prices l USING (batch, asset_id) GROUP BY ALL
"""

CROSS_VENUE_PRICE = f"""
WITH {MARKETS}, once AS (
    SELECT DISTINCT ON (batch, asset_id, venue_id, quote_id) *
    FROM quotes WHERE volume > 0 ORDER BY volume DESC, price DESC
)
SELECT batch, asset_id, count(DISTINCT venue_id) AS venue_count, sum(volume) AS total_volume,
       sum(price * volume) / sum(volume) AS weighted_price,
       max(venue_volume) / sum(volume) AS top_venue_share
FROM (SELECT *, sum(volume) OVER (PARTITION BY batch, asset_id, venue_id) AS venue_volume FROM once)
GROUP BY ALL
"""

VOLUME_ROLLUP = f"""
WITH {MARKETS}, once AS (
    SELECT batch, venue_id, quote_id, base_id, max(volume) AS volume
    FROM identified WHERE volume > 0 GROUP BY ALL
), levels AS (
    SELECT 'venue_quote' AS level, * FROM once
    UNION ALL SELECT 'venue', * REPLACE ('' AS quote_id) FROM once
    UNION ALL SELECT 'quote', * REPLACE ('' AS venue_id) FROM once
    UNION ALL SELECT 'total', * REPLACE ('' AS venue_id, '' AS quote_id) FROM once
)
SELECT batch, level, venue_id, quote_id, count(*) AS market_count,
       count(DISTINCT base_id) AS asset_count, sum(volume) AS volume_usd
FROM levels GROUP BY ALL
"""

CLIPPED_CONSENSUS_PRICE = f"""
WITH RECURSIVE {MARKETS}, {CALENDARS}, passes AS (
    SELECT asset_id, list(price) AS prices FROM quotes JOIN newest USING (batch) GROUP BY ALL
    UNION ALL
    SELECT asset_id, kept FROM (
        SELECT *, [one FOR one IN prices IF abs(one - mean) <= 2.500000001 * deviation] AS kept
        FROM (SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS deviation FROM passes)
    ) WHERE len(kept) < len(prices) AND list_min(prices) < list_max(prices)
), settled AS (
    SELECT asset_id, max(len(prices)) AS quote_count, arg_min(prices, len(prices)) AS kept
    FROM passes GROUP BY ALL
)
SELECT asset_id, quote_count, len(kept) AS kept_count, list_avg(kept) AS consensus_price,
       list_min(kept) AS low_price, list_max(kept) AS high_price
FROM settled
"""

REQUEST_LIMIT_IMPACT = f"""
WITH {SPREADS}, tracked AS ({TOP_ASSETS_BY_MARKET_CAP}), visible AS (
    SELECT batch, asset_id, true AS is_visible FROM ({TOP_MARKETS_PER_ASSET})
    WHERE quote_id IN {USD_QUOTE_IDS} AND price > 0
    GROUP BY ALL HAVING count(DISTINCT venue_id) > 1 AND max(price) / min(price) - 1 >= 0.01
)
SELECT batch, count(*) AS wide_count, count(position) AS tracked_count,
       count(position) FILTER (is_visible) AS visible_count
FROM spreads LEFT JOIN tracked USING (batch, asset_id) LEFT JOIN visible USING (batch, asset_id)
WHERE spread >= 0.01 GROUP BY ALL
"""

# Exact reference values for the two approximate aggregations.

SPREADS_PER_DAY = f"""
WITH {SPREADS} SELECT {utc_day("batch")}, list(spread ORDER BY spread) FROM spreads GROUP BY ALL
"""

MARKETS_PER_DAY = f"""
WITH {MARKETS}
SELECT {utc_day("batch")}, list(to_json([venue_id, base_id, quote_id])) FROM identified GROUP BY ALL
"""
