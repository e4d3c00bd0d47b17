"""Scheduled ELT entry point: load each landed run, then rebuild the dashboard's refined tables."""

from __future__ import annotations

import logging
from datetime import datetime
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from quotelake.operators.shaping import (
    create_empty_df,
    create_single_row_df,
    union_by_name,
)
from quotelake.operators.snapshots import filter_by_runs, get_latest_run
from quotelake.plans.creation import ensure_tables
from quotelake.plans.gates import OK, GateError, QualityGateConfig
from quotelake.plans.inbox import Inbox, Run
from quotelake.plans.loading import load_in_order
from quotelake.plans.publishing import publish
from quotelake.plans.venues import merge_venue_directory
from quotelake.sources.pages import FEEDS
from quotelake.sources.schemas import (
    BEST_SPREAD,
    LONG,
    TIMESTAMP,
    REFINED_TABLES,
    STRING,
)
from quotelake.sources.tables import Dataset, Table, TableSpec, columns

logger = logging.getLogger(__name__)

LOAD_ERROR = "LOAD_ERROR"

ELT_RUNS = TableSpec(
    name="elt_runs",
    layer="operations",
    description="What each finished run loaded and published.",
    schema=columns(
        ("batch_ts", TIMESTAMP, "Start of the run"),
        ("assets_loaded", LONG, "Rows appended to raw_assets"),
        ("venues_loaded", LONG, "Rows appended to raw_venues"),
        ("markets_loaded", LONG, "Rows appended to raw_markets"),
        (
            "outcome",
            STRING,
            "OK, LOAD_ERROR or the code of the gate that stopped the run",
        ),
        ("spread_rows", LONG, "Size of best_spread after the run"),
        ("overview_rows", LONG, "Size of market_overview after the run"),
    ),
)


class RunReport(NamedTuple):
    """Row counts and outcome from processing a run or its late-arriving pages."""

    batch_ts: datetime
    assets_loaded: int
    venues_loaded: int
    markets_loaded: int
    outcome: str
    spread_rows: int
    overview_rows: int


class FailedRuns(RuntimeError):
    """Raised after all runs are processed if any of them failed to publish."""

    def __init__(self, reports: list[RunReport]):
        super().__init__(
            "; ".join(f"run {report.batch_ts}: {report.outcome}" for report in reports)
        )
        self.reports = reports


def run_elt(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    gates: QualityGateConfig = QualityGateConfig(),
    raise_on_failure: bool = False,
) -> DataFrame:
    """Load assets, venues and markets, then publish, for each new run in chronological order.

    The first call for a dataset imports the source's raw history. A run stops at its first failure:
    loaded rows are retained, the refined tables are unchanged, and the next run proceeds. Runs are
    reprocessed to include late-arriving pages. Returns the log of all completed runs, with each
    run's cumulative loaded row counts and latest outcome.
    """
    dataset = Dataset(spark, location)
    ensure_tables(source, dataset)
    process_runs(Inbox(source, dataset).receive(), gates, raise_on_failure)
    return dataset.table(ELT_RUNS).read()


def pages_to_best_spread(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    gates: QualityGateConfig = QualityGateConfig(),
    raise_on_failure: bool = False,
) -> DataFrame:
    """Process only the latest landed run and return the routes it published.

    A failed run publishes nothing and yields an empty DataFrame.
    """
    dataset = Dataset(spark, location)
    ensure_tables(source, dataset)
    inbox = Inbox(source, dataset)
    if (latest_run := get_latest_run(inbox.pages)) is not None:
        process_runs(inbox.receive(only_run=latest_run), gates, raise_on_failure)
        if (
            filter_by_runs(dataset.table(ELT_RUNS).read(), [latest_run]).first().outcome
            == OK
        ):
            return dataset.table(BEST_SPREAD).read()
    return create_empty_df(spark, BEST_SPREAD.schema)


def process_runs(
    inbox: Inbox,
    gates: QualityGateConfig = QualityGateConfig(),
    raise_on_failure: bool = False,
) -> list[RunReport]:
    """Load and publish each pending run in the inbox, recording the result in the run log."""
    dataset = inbox.dataset
    spark = dataset.spark
    run_log = dataset.table(ELT_RUNS)
    runs = inbox.runs(run_log)
    if not runs:
        logger.info("No new page has landed")
        return []
    merge_venue_directory(spark, dataset.location, dataset.location)
    refined_counts = [dataset.table(spec).read().count() for spec in REFINED_TABLES]
    load_steps = load_in_order(inbox, runs)
    reports = []
    for run in runs:
        loaded_counts = [step.row_count for step in islice(load_steps, len(FEEDS))]
        try:
            _require_loaded(run)
            outcome, refined_counts = OK, publish(
                dataset.location, dataset, gates=gates
            )
        except GateError as error:
            outcome = error.code
            logger.error("Run %s published nothing. %s", run.instant, error)
        reports.append(RunReport(run.instant, *loaded_counts, outcome, *refined_counts))
        run_log.replace(
            run_log.stage(_upsert_run_report(run_log, reports[-1])), run.delivery
        )
    failed_reports = [report for report in reports if report.outcome != OK]
    if failed_reports and raise_on_failure:
        raise FailedRuns(failed_reports)
    return reports


def _upsert_run_report(run_log: Table, report: RunReport) -> DataFrame:
    """Return the run log with ``report`` upserted, summing load counts and replacing other fields."""
    report_df = create_single_row_df(run_log.spark, **report._asdict(), is_new=True)
    combined_df = union_by_name(
        [run_log.read().withColumn("is_new", lit(False)), report_df]
    ).coalesce(1)
    agg_exprs = [
        (F.sum(name) if name.endswith("_loaded") else max_by(name, "is_new")).alias(
            name
        )
        for name in report._fields[1:]
    ]
    return combined_df.groupBy("batch_ts").agg(*agg_exprs)


def _require_loaded(run: Run) -> None:
    for feed in FEEDS:
        if not run.can_load(feed):
            raise GateError(LOAD_ERROR, f"one of its {feed.endpoint} pages failed")
