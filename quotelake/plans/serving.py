"""Serve the refined tables to dashboards under stable SQL names as new data is loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from quotelake.functions.clock import to_utc
from quotelake.operators.shaping import union_by_name
from quotelake.plans.gates import OK, GateError
from quotelake.plans.publishing import publish
from quotelake.sources.catalog import register_views
from quotelake.sources.raw import read_table
from quotelake.sources.schemas import RAW_TABLES, REFINED_TABLES
from quotelake.sources.tables import Dataset, Delivery, TableSpec
from quotelake.sources.updates import Increment, append_increment
from quotelake.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

DEFAULT_BOUNDARIES = ("2018-10-26T00:00Z", "2018-10-29T18:00Z", "2018-11-08T00:00Z")


def serve_refined_tables(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    database: str | None = None,
    boundaries: Sequence[str] = DEFAULT_BOUNDARIES,
) -> DataFrame:
    """Replay history into a new dataset, publishing and summarising the views after each increment.

    History is split at ``boundaries``; a row on a boundary belongs to the later increment. The
    refined tables are registered in ``database`` once, while empty, and only read through those views.
    A failed gate keeps the last published version. The default database name derives from the location.
    """
    dataset = Dataset(spark, location)
    database = database or f"quotelake_{crc32(dataset.location.encode()):08x}"
    for spec in REFINED_TABLES:
        dataset.table(spec).create()
    register_views(dataset, database)

    def load_increment(sequence: int, in_period: Column, spec: TableSpec) -> None:
        rows = read_table(spark, source, spec).filter(in_period)
        append_increment(
            dataset.table(spec),
            Increment(rows, Delivery("history", sequence)),
            shuffle=False,
        )

    cutoffs = sorted(to_utc(datetime.fromisoformat(ts)) for ts in boundaries)
    summaries = []
    for sequence, (start, end) in enumerate(pairwise([None, *cutoffs, None]), 1):
        in_period = lit(True) if start is None else col("batch_ts") >= start
        in_period = in_period if end is None else in_period & (col("batch_ts") < end)
        run_concurrently(
            spark, partial(load_increment, sequence, in_period), RAW_TABLES
        )
        try:
            publish(dataset.location, dataset)
            outcome = OK
        except GateError as error:
            logger.error("Delivery %d published nothing. %s", sequence, error)
            outcome = error.code
        view_stats = [
            _summarise_served_table(spark, database, spec.name, sequence, outcome)
            for spec in REFINED_TABLES
        ]
        summaries.append(materialize(union_by_name(view_stats)))
    return union_by_name(summaries)


def _summarise_served_table(
    spark: SparkSession, database: str, name: str, sequence: int, outcome: str
) -> DataFrame:
    return spark.table(f"{database}.{name}").select(
        lit(sequence).alias("delivery"),
        lit(name).alias("table_name"),
        lit(outcome).alias("outcome"),
        count("*").alias("row_count"),
        count_distinct("asset_id").alias("asset_count"),
        F.max("batch").alias("live_batch"),
    )
