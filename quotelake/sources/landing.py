"""Ingest API responses that a collector saved as files.

A run's directory contains one file per response body, including empty bodies::

    assets/<any name>.json
    exchanges/<any name>.json
    markets/<asset id>/<any name>.json

Paths can encode additional metadata:

- ``2.status-503.json`` records an HTTP status other than 200.
- ``page=17.json`` records the collector's page id. The default is a hash of the path.
- A ``name=a%2Fb`` directory URL-encodes a value that is not a valid directory name.
- A ``run=20181115T110000.25Z`` parent directory records the run timestamp, so that one
  landing directory can hold multiple runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_to_timestamp,
    url_decode,
    when,
    xxhash64,
)

from quotelake.functions.clock import to_utc
from quotelake.operators.shaping import create_single_row_df
from quotelake.operators.snapshots import get_latest_run
from quotelake.sources.schemas import API_PAGES
from quotelake.sources.tables import Dataset
from quotelake.sources.trees import FileTree
from quotelake.workspace import materialize, materialize_with_count

_LAYOUT_PATTERN = r"/(?:(markets)/([^/]+)|([^/]+))/[^/]+$"
_STATUS_PATTERN = r"\.status-(-?\d+)\.json$"
_PAGE_ID_PATTERN = r"/page=(-?\d+)\.[^/]+$"
_RUN_PATTERN = r"/run=(\d{8}T[\d.]+Z)/"
_RUN_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"


def land_responses(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    run: datetime | None = None,
) -> DataFrame:
    """Append new response files in ``source`` to ``api_pages`` and return all pages from ``source``.

    Files without a run timestamp in their path use ``run``, which defaults to the current time. Any
    that arrive after the first ingestion reuse that run's timestamp. Executors list the directory
    and read only the new files. On filesystems that only Spark can access, the listing is held on
    the driver and every run with new files is read in full.
    """
    table = Dataset(spark, location).table(API_PAGES)
    table.create()
    tree = FileTree.open(spark, source)
    uris, with_bodies = (
        (tree.files(".json"), tree.with_bodies) if tree else _scan_files(spark, source)
    )
    files = materialize(_with_path_metadata(uris))
    existing_pages = table.read().select("page_id", "batch_ts")
    new_files, new_count = materialize_with_count(
        files.join(existing_pages, "page_id", "left_anti")
    )
    if new_count:
        has_no_run = col("run_name") == ""
        if not new_files.filter(has_no_run).isEmpty():
            run = (
                get_latest_run(
                    existing_pages.join(
                        files.filter(has_no_run), "page_id", "left_semi"
                    )
                )
                or run
            )
        default_run = lit(to_utc(run or datetime.now(timezone.utc)))
        batch_ts = coalesce(try_to_timestamp("run_name", lit(_RUN_FORMAT)), default_run)
        table.append(
            table.stage(with_bodies(new_files).withColumn("batch_ts", batch_ts))
        )
    return table.read().join(files, "page_id", "left_semi")


def _scan_files(
    spark: SparkSession, source: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return each file's ``uri`` and a function that adds ``body``, using Spark's text reader.

    Spark lists zero-byte files but returns no rows for them.
    """
    text_df = spark.read.text(
        source, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )

    def with_bodies(files: DataFrame) -> DataFrame:
        run_names = [row[0] for row in files.select("run_name").distinct().collect()]
        uri = col("_metadata.file_path")
        filtered_df = text_df.filter(
            regexp_extract(uri, _RUN_PATTERN, 1).isin(run_names)
        )
        bodies = filtered_df.select(_path(uri), col("value").alias("body"))
        return files.join(bodies, "path", "left").fillna("", ["body"])

    uri_col = explode(regexp_extract_all("uris", lit("[^ ]+"), 0)).alias("uri")
    return (
        create_single_row_df(spark, uris=" ".join(text_df.inputFiles())).select(
            uri_col
        ),
        with_bodies,
    )


def _with_path_metadata(uris: DataFrame) -> DataFrame:
    """Add metadata columns parsed from each file's path."""

    def extract(pattern: str, group: int = 1) -> Column:
        return regexp_extract("path", pattern, group)

    paths = uris.select("*", _path(col("uri"))).drop("uri")
    return paths.withColumns(
        {
            "page_id": coalesce(
                extract(_PAGE_ID_PATTERN).try_cast("long"), xxhash64("path")
            ),
            "endpoint": _decode_folder_name(
                concat(extract(_LAYOUT_PATTERN), extract(_LAYOUT_PATTERN, 3))
            ),
            "requested_id": when(
                extract(_LAYOUT_PATTERN) != "",
                _decode_folder_name(extract(_LAYOUT_PATTERN, 2)),
            ),
            "http_status": coalesce(extract(_STATUS_PATTERN).try_cast("int"), lit(200)),
            "run_name": extract(_RUN_PATTERN),
        }
    )


def _path(uri: Column) -> Column:
    """Normalize a URI so that ``file:/a`` and ``file:///a`` compare equal."""
    return regexp_replace(uri, ":///", ":/").alias("path")


def _decode_folder_name(folder: Column) -> Column:
    """URL-decode a directory name from a URI, decoding ``name=`` values a second time."""

    def percent_decode(text: Column) -> Column:
        # Outside a query string, a plus sign is not an escaped space.
        return url_decode(replace(text, lit("+"), lit("%2B")))

    decoded = percent_decode(regexp_replace(folder, "^name=", ""))
    return when(folder.startswith("name="), percent_decode(decoded)).otherwise(decoded)
