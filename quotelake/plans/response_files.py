"""Incrementally load response files from a landing folder and record each file's outcome."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit, size, when
from pyspark.sql.types import StructType

from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import filter_by_runs
from quotelake.plans.elt import LOAD_ERROR
from quotelake.plans.gates import GateError
from quotelake.plans.inbox import PAGE_KEY, Inbox
from quotelake.plans.loading import load_in_order
from quotelake.sources.landing import land_responses
from quotelake.sources.pages import MARKET_FEED, parse_pages
from quotelake.sources.schemas import API_PAGES, LONG, BOOLEAN, STRING
from quotelake.sources.tables import Dataset, TableSpec, columns

logger = logging.getLogger(__name__)

PAGE_OUTCOMES = TableSpec(
    name="page_outcomes",
    layer="operations",
    description="What became of each response file.",
    schema=StructType(
        [
            *[
                field
                for field in API_PAGES.schema
                if field.name not in ("requested_id", "body")
            ],
            *columns(
                (
                    "run_failed",
                    BOOLEAN,
                    "Whether an assets or exchanges page of the run failed",
                ),
                ("outcome", STRING, "loaded, failed or skipped"),
                ("rows_loaded", LONG, "The page's entries that were appended"),
            ),
        ]
    ),
    by_day_of="batch_ts",
)


def load_response_files(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Load new files from a landing folder into the raw tables, and return every file's outcome.

    A failed assets file blocks its whole run; a failed exchanges file blocks all but the assets. A
    valid file is ``skipped`` if it was blocked, or if its asset is not listed in its run. Files may
    arrive at any time, and a call with no new files leaves all tables unchanged.
    """
    dataset = Dataset(spark, location)
    land_responses(spark, source, dataset.location)
    inbox = Inbox(dataset.location, dataset).receive()
    outcomes = dataset.table(PAGE_OUTCOMES)
    if runs := inbox.runs(outcomes):
        loaded_count = sum(step.row_count for step in load_in_order(inbox, runs))
        logger.info("Loaded %d rows from new response files", loaded_count)
        timestamps = [run.instant for run in runs]
        days = {ts.date() for ts in timestamps}
        unchanged_outcomes = outcomes.read(days).filter(
            ~col("batch_ts").isin(timestamps)
        )
        pages = parse_pages(filter_by_runs(inbox.pages, timestamps)).withColumn(
            "size", size("entries")
        )
        new_outcomes = _with_outcomes(pages.join(inbox.verdicts(timestamps), PAGE_KEY))
        staged = outcomes.stage(union_by_name([unchanged_outcomes, new_outcomes]))
        outcomes.replace_days(days, staged, runs[-1].delivery)
    failed_runs = sorted(
        {str(run.instant) for run in runs if not run.gets_through(MARKET_FEED)}
    )
    if failed_runs and raise_on_failure:
        raise GateError(
            LOAD_ERROR, f"a listing file failed in the runs of {', '.join(failed_runs)}"
        )
    return outcomes.read()


def _with_outcomes(pages: DataFrame) -> DataFrame:
    valid_page_outcome = when(col("accepted"), "loaded").otherwise("skipped")
    outcome = when(isnotnull("failure"), "failed").otherwise(valid_page_outcome)
    rows_loaded = when(outcome == "loaded", greatest("size", lit(0))).otherwise(0)
    return pages.withColumns({"outcome": outcome, "rows_loaded": rows_loaded})
