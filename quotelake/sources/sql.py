"""Shared fragments for the reference SQL that defines each job's expected output.

Each package has a ``sql`` module with one DuckDB query per job, over views named after the tables.
The queries prioritize simplicity over scalability and share no code with the jobs. The tests
compare their results with the job output.
"""

from __future__ import annotations

_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_WORD_BREAK = _WHITESPACE + r"!-&(-/:-<>-@\[-_{-~"

# Quote ids assumed to be worth one US dollar.
USD_QUOTE_IDS = """(
    'united-states-dollar', 'tether', 'usd-coin', 'binance-usd', 'multi-collateral-dai', 'dai',
    'usdd', 'united-stables', 'true-usd', 'first-digital-usd'
)"""
BATCH = "date_trunc('second', batch_ts)"


def trimmed(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def clean_id(expr: str) -> str:
    """Return SQL that trims and lowercases an id."""
    return f"lower({trimmed(expr)})"


def is_missing(expr: str) -> str:
    """Return SQL that checks whether a string is null, blank or a null marker."""
    return f"coalesce({trimmed(expr)} IN ('', 'None', 'nan'), true)"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"try_cast(regexp_extract({trimmed(expr)}, '{pattern}') AS DOUBLE)"
    return f"nullif(nullif({value}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def title_case(expr: str) -> str:
    """Return SQL that converts a string to title case."""
    words = f"regexp_extract_all({expr}, '[^{_WORD_BREAK}]+|[{_WORD_BREAK}]')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], '')"
    )


def trend(change: str) -> str:
    """Return SQL that maps a price change to its trend label."""
    return f"CASE WHEN {change} > 0 THEN 'Alta' WHEN {change} < 0 THEN 'Baixa' ELSE 'Neutro' END"


def to_local_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to the dashboard's time zone."""
    return f"timezone('America/Sao_Paulo', {timestamp})"


def utc_day(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


# Common table expressions (CTEs) for use in a WITH clause.

ASSETS = f"""assets AS (
    SELECT {BATCH} AS batch, {clean_id("asset_id")} AS asset_id, asset_name, symbol,
           {parse_number("price_usd")} AS price, {parse_number("market_cap_usd")} AS cap,
           {parse_number("supply")} AS supply, {parse_number("volume_usd_24h")} AS volume,
           {parse_number("change_percent_24h")} AS change, batch_ts
    FROM raw_assets WHERE asset_id IS NOT NULL
)"""

VENUES = f"""venues AS (
    SELECT {BATCH} AS batch, * REPLACE ({clean_id("venue_id")} AS venue_id)
    FROM raw_venues WHERE venue_id IS NOT NULL
)"""

MARKETS = f"""markets AS (
    SELECT {BATCH} AS batch, {clean_id("venue_id")} AS venue_id, {clean_id("base_id")} AS base_id,
           {clean_id("quote_id")} AS quote_id, {parse_number("price_quote")} AS price,
           {parse_number("volume_usd_24h")} AS volume, batch_ts,
           raw_markets.venue_id AS raw_venue_id, raw_markets.base_id AS raw_base_id
    FROM raw_markets
), identified AS (
    FROM markets WHERE venue_id IS NOT NULL AND base_id IS NOT NULL AND quote_id IS NOT NULL
), quotes AS (
    SELECT batch, base_id AS asset_id, venue_id, quote_id, price, volume
    FROM identified WHERE quote_id IN {USD_QUOTE_IDS} AND price > 0
)"""

LISTED_PRICES = f"""{ASSETS}, listed_prices AS (
    SELECT batch, asset_id, max(price) AS price FROM assets WHERE price > 0 GROUP BY ALL
)"""

CALENDARS = f"""asset_batches AS (
    SELECT DISTINCT {BATCH} AS batch FROM raw_assets
), newest AS (
    SELECT max(batch) AS batch FROM asset_batches
), complete AS (
    SELECT batch, lag(batch) OVER (ORDER BY batch) AS previous_batch,
           lead(batch) OVER (ORDER BY batch) AS next_batch
    FROM asset_batches WHERE batch IN (SELECT {BATCH} FROM raw_markets)
)"""

RAW_ROWS = f"""raw_rows AS (
    SELECT *, {BATCH} AS batch FROM (
        SELECT 'raw_assets' AS table_name, batch_ts FROM raw_assets
        UNION ALL SELECT 'raw_venues', batch_ts FROM raw_venues
        UNION ALL SELECT 'raw_markets', batch_ts FROM raw_markets
    )
), raw_tables AS (
    SELECT unnest(['raw_assets', 'raw_venues', 'raw_markets']) AS table_name
)"""

_UNPIVOTED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, text, {BATCH} AS batch FROM {table}
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (batch_ts))))"""
    for table in ("raw_assets", "raw_venues", "raw_markets")
)
CELLS = f"""cells AS ({_UNPIVOTED_ROWS}), text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_assets', 'raw_venues', 'raw_markets') AND column_name <> 'batch_ts'
)"""

PAGES = f"""documents AS (
    SELECT *, if(json_valid(body), body, 'null') AS document FROM api_pages
), checked AS (
    SELECT *, json_extract(document, '$.data[*]') AS items, NOT (
        http_status = 200 AND json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.data'), 'NULL') IN ('NULL', 'ARRAY')
        AND len([item FOR item IN items IF coalesce(json_type(item), 'NULL') <> 'OBJECT']) = 0
    ) AS failed
    FROM documents
), entries AS (
    SELECT batch_ts, endpoint, {clean_id("requested_id")} AS requested_id, unnest(items) AS entry
    FROM checked WHERE NOT failed
), run_assets AS (
    SELECT DISTINCT batch_ts, {clean_id("(entry->>'id')")} AS asset_id
    FROM entries WHERE endpoint = 'assets' AND (entry->>'id') IS NOT NULL
)"""
