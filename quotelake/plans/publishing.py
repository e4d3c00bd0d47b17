"""Build the two refined tables from the latest snapshot and publish them if quality gates pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.market import is_dollar
from quotelake.functions.text import clean_id
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import create_empty_df
from quotelake.operators.snapshots import get_latest_batch
from quotelake.plans.gates import (
    EMPTY_RESULT,
    EMPTY_SOURCE,
    GateError,
    QualityGateConfig,
    require_fresh,
    require_valid_numbers,
)
from quotelake.plans.overview import OVERVIEW_NUMERIC_COLUMNS, overview_rows
from quotelake.plans.routes import best_routes
from quotelake.plans.venues import read_current_venues
from quotelake.sources.raw import RawTables, read_latest_partition, read_recent
from quotelake.sources.schemas import (
    BEST_SPREAD,
    MARKET_OVERVIEW,
    RAW_ASSETS,
    RAW_TABLES,
)
from quotelake.sources.tables import Dataset, StagedWrite, Table, TableSpec
from quotelake.sources.typed import get_listed_assets
from quotelake.workspace import run_concurrently

logger = logging.getLogger(__name__)

# The raw market columns that a route's numeric values are parsed from.
ROUTE_NUMERIC_COLUMNS = ("price_quote", "volume_usd_24h")


@dataclass(frozen=True)
class BuildSpec:
    """A refined table's raw inputs, its transformation, and the strings it parses as numbers."""

    spec: TableSpec
    reads: Sequence[TableSpec]
    rows: Callable[[RawTables], DataFrame]
    number_text: Callable[[RawTables], DataFrame]


def _select_route_numeric_strings(snapshot: RawTables) -> DataFrame:
    markets = snapshot.markets.filter(is_dollar(clean_id("quote_id")))
    markets = markets.select(
        clean_id("base_id").alias("asset_id"), *ROUTE_NUMERIC_COLUMNS
    )
    matched_markets = join_dimension(
        markets, get_listed_assets(snapshot.assets), ["asset_id"], "left_semi"
    )
    return matched_markets.select(*ROUTE_NUMERIC_COLUMNS)


ROUTES_BUILD = BuildSpec(
    BEST_SPREAD, RAW_TABLES, rows=best_routes, number_text=_select_route_numeric_strings
)
OVERVIEW_BUILD = BuildSpec(
    MARKET_OVERVIEW,
    [RAW_ASSETS],
    rows=lambda snapshot: overview_rows(snapshot.assets),
    number_text=lambda snapshot: snapshot.assets.select(
        *OVERVIEW_NUMERIC_COLUMNS.values()
    ),
)
BUILDS = (ROUTES_BUILD, OVERVIEW_BUILD)


def publish(
    source: str,
    dataset: Dataset,
    builds: Sequence[BuildSpec] = BUILDS,
    gates: QualityGateConfig = QualityGateConfig(),
) -> list[int]:
    """Overwrite refined tables from the source's latest snapshot and return their row counts.

    All builds are staged and validated before any is committed, so a :class:`GateError`
    means that no table has changed.
    """
    spark = dataset.spark
    recent_tables = read_recent(spark, source)
    batch = get_latest_batch(recent_tables.assets)
    if batch is None:
        raise GateError(EMPTY_SOURCE, f"{RAW_ASSETS.name} is empty")
    snapshot = recent_tables.snapshot(batch)
    if (current_venues := read_current_venues(spark, source)) is not None:
        snapshot = snapshot._replace(venues=current_venues)

    def validate_and_stage(build: BuildSpec) -> tuple[Table, StagedWrite]:
        if gates.max_lag_seconds is not None:
            latest_partitions = {
                spec.name: read_latest_partition(spark, source, spec)
                for spec in build.reads
            }
            require_fresh(latest_partitions, gates.now, gates.max_lag_seconds)
        if gates.strict_numbers:
            require_valid_numbers(build.number_text(snapshot))
        table = dataset.table(build.spec)
        staged = table.stage(build.rows(snapshot))
        if not staged.row_count:
            raise GateError(
                EMPTY_RESULT, f"the batch of {batch} gives no row of {build.spec.name}"
            )
        return table, staged

    staged_builds = run_concurrently(spark, validate_and_stage, builds)
    for table, staged in staged_builds:
        table.replace(staged)
        logger.info(
            "Published %d rows of %s from %s", staged.row_count, table.spec.name, batch
        )
    return [staged.row_count for _, staged in staged_builds]


def build_best_spread(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    gates: QualityGateConfig = QualityGateConfig(),
    raise_on_failure: bool = False,
) -> DataFrame:
    """Publish the venues with each asset's lowest and highest USD price in the latest batch.

    An asset has a route if all its USD prices are positive numbers and its two venues have
    different names. A failed quality gate leaves the published table unchanged; the job then logs
    the error and returns an empty DataFrame, or raises if ``raise_on_failure`` is set.
    """
    return _publish_and_read(
        ROUTES_BUILD, source, Dataset(spark, location), gates, raise_on_failure
    )


def build_market_overview(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    gates: QualityGateConfig = QualityGateConfig(),
    raise_on_failure: bool = False,
) -> DataFrame:
    """Publish the latest batch of assets as a typed, cleaned view with a trend label.

    Quality gate failures are handled as in :func:`build_best_spread`.
    """
    return _publish_and_read(
        OVERVIEW_BUILD, source, Dataset(spark, location), gates, raise_on_failure
    )


def _publish_and_read(
    build: BuildSpec,
    source: str,
    dataset: Dataset,
    gates: QualityGateConfig,
    raise_on_failure: bool,
) -> DataFrame:
    try:
        publish(source, dataset, [build], gates)
    except GateError as error:
        if raise_on_failure:
            raise
        logger.error("%s was left as it is. %s", build.spec.name, error)
        return create_empty_df(dataset.spark, build.spec.schema)
    return dataset.table(build.spec).read()
