"""Freshness and completeness checks for raw snapshots.

Each report first aggregates the raw tables to one row per batch, so the cost of later steps
scales with the number of scheduled runs rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    count_if,
    date_sub,
    equal_null,
    explode,
    lit,
    percentile,
    sequence,
    timestamp_add,
    unix_seconds,
    when,
    zeroifnull,
)

from quotelake.functions.clock import (
    batch_of,
    local_to_instant,
    local_clock,
    local_day,
    utc_day,
)
from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import INGEST_DATE, get_common_batches
from quotelake.plans.gates import OK, check_freshness
from quotelake.sources.raw import read_assets, read_history, read_latest_partition
from quotelake.sources.schemas import RAW_ASSETS, RAW_MARKETS, RAW_TABLES, RAW_VENUES
from quotelake.workspace import materialize

DEFAULT_CHECK_TIMESTAMP = datetime(2018, 11, 15, 3, tzinfo=timezone.utc)

# Hours at which the collector is scheduled to run, in local time.
RUN_HOURS = (9, 19)


def freshness_gate(
    spark: SparkSession,
    source: str,
    now: datetime = DEFAULT_CHECK_TIMESTAMP,
    max_lag_seconds: int = 54_000,
) -> DataFrame:
    """Report the freshness of each raw table as ``OK``, ``STALE`` or ``EMPTY``.

    To block publishing on the same check, pass ``Gates(max_lag_seconds=...)`` to the builds.
    """
    latest_partitions = {
        spec.name: read_latest_partition(spark, source, spec) for spec in RAW_TABLES
    }
    return check_freshness(latest_partitions, now, max_lag_seconds)


def batch_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List batches with their row counts per table and local time, flagging the one builds use."""
    asset_batch = when(col(RAW_ASSETS.name) > 0, col("batch"))
    current_batch = F.max(asset_batch).over(Window.partitionBy())
    return _compute_batch_sizes(spark, source).select(
        "batch",
        local_clock("batch").alias("batch_local"),
        utc_day("batch").alias(INGEST_DATE),
        "run_count",
        col(RAW_ASSETS.name).alias("asset_rows"),
        col(RAW_VENUES.name).alias("venue_rows"),
        col(RAW_MARKETS.name).alias("market_rows"),
        equal_null("batch", current_batch).alias("is_current"),
    )


def batch_volume_gate(
    spark: SparkSession, source: str, lookback: int = 6, min_share: float = 0.5
) -> DataFrame:
    """Flag tables that are ``EMPTY`` or ``LOW`` in each batch that contains assets.

    A table is low if its row count is below ``min_share`` of its median over the previous
    ``lookback`` batches. The empty-result gate would not catch such a snapshot.
    """
    sizes_df = (
        _compute_batch_sizes(spark, source)
        .filter(col(RAW_ASSETS.name) > 0)
        .unpivot("batch", [spec.name for spec in RAW_TABLES], "table_name", "row_count")
    )
    lookback_window = (
        Window.partitionBy("table_name").orderBy("batch").rowsBetween(-lookback, -1)
    )
    row_count = col("row_count")
    baseline = percentile("row_count", 0.5).over(lookback_window)
    verdict = when(row_count == 0, "EMPTY").when(
        row_count < min_share * col("baseline"), "LOW"
    )
    return sizes_df.select(
        "table_name", "batch", row_count, baseline.alias("baseline")
    ).withColumn("verdict", verdict.otherwise(OK))


def missed_runs(
    spark: SparkSession,
    source: str,
    max_delay_seconds: int = 1800,
    hours: Sequence[int] = RUN_HOURS,
) -> DataFrame:
    """Classify each scheduled slot as missed, late or on time, based on the asset batches.

    Each batch is assigned to the latest slot at or before it, so a count above one means a rerun.
    """
    batches_df = materialize(get_common_batches(read_assets(spark, source))).withColumn(
        "day", local_day("batch")
    )
    slots_df = batches_df.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    ).select(explode(_scheduled_run_times(col("day"), hours)).alias("slot_local"))
    candidate_slots = concat(
        _scheduled_run_times(date_sub("day", 1), hours),
        _scheduled_run_times(col("day"), hours),
    )
    assigned_slot = array_max(
        F.filter(candidate_slots, lambda slot: slot <= local_clock("batch"))
    )
    arrivals_df = batches_df.groupBy(assigned_slot.alias("slot_local")).agg(
        count("*").alias("batch_count"), F.min("batch").alias("first_batch")
    )
    slot_ts = local_to_instant("slot_local")
    delay = unix_seconds("first_batch") - unix_seconds(slot_ts)
    verdict = when(delay.isNull(), "missed").when(delay > max_delay_seconds, "late")
    return slots_df.join(arrivals_df, "slot_local", "left").select(
        "slot_local",
        slot_ts.alias("slot_ts"),
        zeroifnull("batch_count").alias("batch_count"),
        delay.alias("delay_seconds"),
        verdict.otherwise("on_time").alias("verdict"),
    )


def _scheduled_run_times(day: Column, hours: Sequence[int]) -> Column:
    midnight = day.cast("timestamp_ntz")
    return array(*[timestamp_add("HOUR", lit(hour), midnight) for hour in hours])


def _compute_batch_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return each batch's ``run_count`` and one row-count column named after each raw table."""
    combined_df = union_by_name(
        df.select("batch_ts", lit(spec.name).alias("table_name"))
        for spec, df in read_history(spark, source).with_specs()
    )
    table_names = [spec.name for spec in RAW_TABLES]
    runs_df = combined_df.groupBy("batch_ts").agg(
        *[count_if(col("table_name") == name).alias(name) for name in table_names]
    )
    return runs_df.groupBy(batch_of().alias("batch")).agg(
        count("*").alias("run_count"),
        *[F.sum(name).alias(name) for name in table_names],
    )
