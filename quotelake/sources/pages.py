"""Parse landed API responses into raw table rows.

A page is valid only if its status is 200 and its body is a single JSON object whose ``data`` is
absent, null or an array of objects. Those objects are the page's entries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from quotelake.functions.columns import as_column, reused
from quotelake.sources.schemas import RAW_ASSETS, RAW_MARKETS, RAW_VENUES, STRING
from quotelake.sources.tables import TableSpec

# Metadata key for the source field of a column added through schema evolution.
SOURCE_FIELD = "source_field"


@dataclass(frozen=True)
class Feed:
    """An API endpoint, its target raw table and the mapping of columns to source fields.

    ``former_fields`` holds legacy field names, used when the current field is null or absent.
    """

    endpoint: str
    table: TableSpec
    fields: Mapping[str, str]
    former_fields: Mapping[str, str] = field(default_factory=dict)

    @property
    def entry_type(self) -> StructType:
        """The entry schema, with every known field typed as a string."""
        names = [*self.fields.values(), *self.former_fields.values()]
        return StructType([StructField(name, STRING) for name in dict.fromkeys(names)])

    def stored_in(self, table: TableSpec) -> Feed:
        """Return a copy of the feed that includes fields added to ``table`` by schema evolution."""
        source_fields = {
            column.name: column.metadata.get(SOURCE_FIELD) for column in table.schema
        }
        added_fields = {column: name for column, name in source_fields.items() if name}
        return replace(self, table=table, fields={**self.fields, **added_fields})


# Each feed maps raw column names to API field names.
ASSET_FEED = Feed(
    endpoint="assets",
    table=RAW_ASSETS,
    fields={
        "asset_id": "id",
        "asset_rank": "rank",
        "symbol": "symbol",
        "asset_name": "name",
        "supply": "supply",
        "max_supply": "maxSupply",
        "market_cap_usd": "marketCapUsd",
        "volume_usd_24h": "volumeUsd24Hr",
        "price_usd": "priceUsd",
        "change_percent_24h": "changePercent24Hr",
        "vwap_24h": "vwap24Hr",
        "explorer": "explorer",
    },
)
VENUE_FEED = Feed(
    endpoint="exchanges",
    table=RAW_VENUES,
    fields={
        "venue_id": "exchangeId",
        "venue_name": "name",
        "venue_rank": "rank",
        "percent_total_volume": "percentTotalVolume",
        "volume_usd": "volumeUsd",
        "trading_pairs": "tradingPairs",
        "socket": "socket",
        "venue_url": "exchangeUrl",
        "updated": "updated",
    },
)
MARKET_FEED = Feed(
    endpoint="markets",
    table=RAW_MARKETS,
    fields={
        "venue_id": "exchangeId",
        "base_id": "baseId",
        "quote_id": "quoteId",
        "base_symbol": "baseSymbol",
        "quote_symbol": "quoteSymbol",
        "volume_usd_24h": "volumeUsd24Hr",
        "price_quote": "priceQuote",
        "volume_percent": "percentExchangeVolume",
    },
    former_fields={"volume_percent": "volumePercent"},
)
FEEDS = (ASSET_FEED, VENUE_FEED, MARKET_FEED)

# Entry schema for callers that only validate pages or count entries.
MINIMAL_ENTRY_SCHEMA = StructType([StructField("id", STRING)])

# Sentinel that never occurs in a response. Identifies text inserted into a body before parsing.
_NUMBER_MARKER = "mark-c41e7b09d2f6:"
# Matches from the end of the previous match through the next number that is not a plain integer.
# Strings are consumed as whole tokens, so their contents are never mistaken for numbers.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_pages(
    pages: DataFrame,
    entry_type: DataType = MINIMAL_ENTRY_SCHEMA,
    body: Column | str = "body",
) -> DataFrame:
    """Add each page's ``failure`` (a reason, or null) and its ``entries`` (null if it failed)."""
    # Spark stops parsing after the first JSON value. Wrap the body so that trailing content
    # either fails the parse or prevents the parser from reaching the closing sentinel.
    wrapped = concat(lit('{"pages":['), body, lit(f'],"{_NUMBER_MARKER}":true}}'))
    schema = (
        StructType()
        .add("pages", ArrayType(StructType().add("data", ArrayType(entry_type))))
        .add(_NUMBER_MARKER, BooleanType())
        .add("corrupt", STRING)
    )
    parsed = col("_parsed")
    page = get(parsed["pages"], 0)
    is_well_formed = (
        parsed["corrupt"].isNull()
        & parsed[_NUMBER_MARKER]
        & (size(parsed["pages"]) == 1)
        & page.isNotNull()
        & (
            page["data"].isNull()
            | forall(page["data"], lambda entry: entry.isNotNull())
        )
    )
    failure = when(~col("http_status").eqNullSafe(200), "http_error").when(
        ~is_well_formed.eqNullSafe(True), "malformed_body"
    )
    return (
        # Explode a single-element array so that downstream filters don't re-evaluate from_json.
        pages.withColumn(
            "_parsed", explode(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
        )
        .withColumn("failure", failure)
        .withColumn("entries", when(col("failure").isNull(), page["data"]))
        .drop("_parsed")
    )


def filter_pages_by_feeds(pages: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter pages to the endpoints of the given feeds."""
    return pages.filter(col("endpoint").isin([feed.endpoint for feed in feeds]))


def raw_rows(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one raw table row per entry in the feed's valid pages, with its run timestamp.

    Strings are unchanged and other values become their JSON text. Spark would reformat
    ``0.00001230`` as ``1.23E-5``, so float literals are quoted and marked before parsing.
    """
    entries = parse_pages(
        filter_pages_by_feeds(pages, feed), feed.entry_type, _mark_float_literals()
    ).select("batch_ts", inline("entries"))
    for column, legacy_field in feed.former_fields.items():
        entries = entries.withColumn(
            feed.fields[column], coalesce(feed.fields[column], legacy_field)
        )
    string_cols = [
        _unmark_float_literals(name).alias(column)
        for column, name in feed.fields.items()
    ]
    return entries.select(*string_cols, "batch_ts")


def with_listed_ids(pages: DataFrame) -> DataFrame:
    """Add each page's ``failure`` and ``listed_ids``, the entry ids as they would be loaded."""
    parsed = parse_pages(pages, body=_mark_float_literals())
    return parsed.withColumn(
        "listed_ids", transform("entries.id", lambda x: _unmark_float_literals(x))
    )


def _mark_float_literals() -> Column:
    return regexp_replace("body", _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


@reused
def _unmark_float_literals(text: Column | str) -> Column:
    text = as_column(text)
    restored = regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]+)"?', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)
