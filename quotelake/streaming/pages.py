"""Streaming ingestion of API responses into the raw tables.

A stream cannot wait for a run to complete, so unlike the scheduled load it accepts or rejects each
page independently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when
from pyspark.sql.types import StructType

from quotelake.operators.shaping import union_by_name
from quotelake.sources.pages import FEEDS, parse_pages, raw_rows
from quotelake.sources.schemas import API_PAGES, LONG, RUN_COLUMN, STRING
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.updates import Increment, Transform, append_increment
from quotelake.streaming.runner import StreamSource, Pace, run_stream
from quotelake.workspace import run_concurrently

REJECTED_PAGES = TableSpec(
    name="rejected_pages",
    layer="operations",
    description="Responses that the stream could not load, as they landed.",
    schema=StructType(
        [
            *API_PAGES.schema,
            *columns(
                ("reason", STRING, "unknown_endpoint, http_error or malformed_body")
            ),
        ]
    ),
    by_day_of="batch_ts",
)
PAGE_COUNTS = TableSpec(
    name="page_counts",
    layer="operations",
    description="How many responses of each run and endpoint each micro-batch has seen.",
    schema=columns(
        RUN_COLUMN,
        ("endpoint", STRING, "What was asked for"),
        ("page_count", LONG, "Responses"),
    ),
)


def stream_load_pages(
    spark: SparkSession, source: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each valid page's records to its raw table, and quarantine invalid pages.

    Returns the counts of received pages, rejected pages and loaded rows per run and endpoint.
    """
    dataset = Dataset(spark, location)
    run_stream(
        StreamSource(source, [API_PAGES]), "load_pages", dataset, take_pages, pace
    )

    group_keys = ["batch_ts", "endpoint"]
    row_marker = lit(1)
    metric_inputs = [
        dataset.table(PAGE_COUNTS).read(),
        dataset.table(REJECTED_PAGES)
        .read()
        .select(*group_keys, row_marker.alias("rejected")),
        *[
            dataset.table(feed.table)
            .read()
            .select(
                "batch_ts",
                lit(feed.endpoint).alias("endpoint"),
                row_marker.alias("loaded"),
            )
            for feed in FEEDS
        ],
    ]
    return (
        union_by_name(metric_inputs)
        .groupBy(*group_keys)
        .agg(
            F.sum("page_count").alias("page_count"),
            count("rejected").alias("rejected_pages"),
            count("loaded").alias("rows_loaded"),
        )
        .filter(isnotnull("page_count"))
    )


def take_pages(dataset: Dataset, pages: Increment) -> None:
    """Write a micro-batch of pages to each target table that has not committed it yet."""

    def write_target(target: tuple[TableSpec, Transform]) -> None:
        spec, transform = target
        append_increment(
            dataset.table(spec), pages.transformed(transform), shuffle=False
        )

    feeds = [feed.stored_in(dataset.table(feed.table).spec) for feed in FEEDS]
    targets = [(feed.table, partial(raw_rows, feed=feed)) for feed in feeds]
    targets += [(REJECTED_PAGES, _find_rejected_pages), (PAGE_COUNTS, _counted)]
    run_concurrently(dataset.spark, write_target, targets)


def _find_rejected_pages(pages: DataFrame) -> DataFrame:
    is_known_endpoint = col("endpoint").isin([feed.endpoint for feed in FEEDS])
    reason = when(is_known_endpoint, col("failure")).otherwise("unknown_endpoint")
    return parse_pages(pages).withColumn("reason", reason).filter(isnotnull("reason"))


def _counted(pages: DataFrame) -> DataFrame:
    return pages.groupBy("batch_ts", "endpoint").agg(count("*").alias("page_count"))
