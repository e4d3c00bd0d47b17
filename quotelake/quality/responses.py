"""Reports on issues the load silently ignores: schema drift and failed or empty market requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import MapType

from quotelake.functions.text import clean_id
from quotelake.operators.joins import join_dimension
from quotelake.plans.inbox import ASSET_RUN_KEY
from quotelake.sources.pages import (
    ASSET_FEED,
    FEEDS,
    MARKET_FEED,
    filter_pages_by_feeds,
    parse_pages,
    raw_rows,
)
from quotelake.sources.raw import read_pages
from quotelake.sources.schemas import STRING
from quotelake.workspace import materialize

_ENDPOINT_RUN_KEY = ["batch_ts", "endpoint"]


def payload_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Count each payload field per run and endpoint, and compare it with the expected schema.

    The load drops ``extra`` fields and fills ``absent`` fields with nulls.
    """
    pages_df = parse_pages(
        filter_pages_by_feeds(read_pages(spark, source), *FEEDS),
        MapType(STRING, STRING),
    )
    entries_df = pages_df.select(*_ENDPOINT_RUN_KEY, explode("entries").alias("entry"))
    # Entries have few distinct field sets, so pre-aggregate by field set before exploding.
    null_fields = map_keys(map_filter("entry", lambda _, value: value.isNull()))
    field_sets_df = entries_df.groupBy(
        *_ENDPOINT_RUN_KEY, map_keys("entry").alias("sent"), null_fields.alias("null")
    ).count()

    def count_entries_with_field(array_column: str) -> Column:
        return F.sum(
            when(array_contains(array_column, col("field")), col("count")).otherwise(0)
        )

    field_counts_df = materialize(
        field_sets_df.withColumn(
            "field", explode(array_union("sent", _expected_fields()))
        )
        .groupBy(*_ENDPOINT_RUN_KEY, "field")
        .agg(
            F.sum("count").alias("listed_count"),
            count_entries_with_field("sent").alias("present_count"),
            count_entries_with_field("null").alias("null_count"),
        )
    )
    # Expected fields were added to every entry, so the maximum listed_count is the entry count.
    totals_df = field_counts_df.groupBy(*_ENDPOINT_RUN_KEY).agg(
        F.max("listed_count").alias("entry_count")
    )
    state = (
        when(~array_contains(_expected_fields(), col("field")), "extra")
        .when(col("present_count") == 0, "absent")
        .otherwise("expected")
    )
    return join_dimension(field_counts_df, totals_df, _ENDPOINT_RUN_KEY).select(
        *_ENDPOINT_RUN_KEY,
        "field",
        "entry_count",
        "present_count",
        "null_count",
        state.alias("state"),
    )


def market_fetch_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return each run's listed assets that received no market data and should be retried.

    The ``reason`` is ``no_response``, ``failed`` or, if all responses were valid, ``empty``.
    """
    pages_df = read_pages(spark, source)
    listed_df = raw_rows(pages_df, ASSET_FEED).select(
        "batch_ts", clean_id("asset_id").alias("asset_id")
    )
    response_stats_df = (
        parse_pages(filter_pages_by_feeds(pages_df, MARKET_FEED))
        .groupBy("batch_ts", clean_id("requested_id").alias("asset_id"))
        .agg(
            count("*").alias("page_count"),
            count("failure").alias("failed_count"),
            count_if(size("entries") > 0).alias("useful_count"),
            F.max("http_status").alias("max_status"),
        )
    )
    reason = (
        when(col("page_count") == 0, "no_response")
        .when(col("failed_count") > 0, "failed")
        .otherwise("empty")
    )
    return (
        listed_df.distinct()
        .dropna()
        .join(response_stats_df, ASSET_RUN_KEY, "left")
        .fillna(0, ["page_count", "useful_count"])
        .filter(col("useful_count") == 0)
        .select(*ASSET_RUN_KEY, reason.alias("reason"), "page_count", "max_status")
    )


def response_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Count each run's responses by endpoint, HTTP status and outcome.

    The ``outcome`` is ``http_error``, ``malformed_body``, ``empty`` or ``entries``. The report
    distinguishes between rate limiting, outages and valid responses with no data.
    """
    success_outcome = when(size("entries") > 0, "entries").otherwise("empty")
    counts_df = (
        parse_pages(read_pages(spark, source))
        .groupBy(
            *_ENDPOINT_RUN_KEY,
            "http_status",
            coalesce("failure", success_outcome).alias("outcome"),
        )
        .agg(count("*").alias("page_count"))
    )
    total_pages = F.sum("page_count").over(Window.partitionBy(*_ENDPOINT_RUN_KEY))
    return counts_df.withColumn("share", col("page_count") / total_pages)


def _expected_fields() -> Column:
    fields_per_feed = [
        when(col("endpoint") == feed.endpoint, lit(list(feed.fields.values())))
        for feed in FEEDS
    ]
    return coalesce(*fields_per_feed)
