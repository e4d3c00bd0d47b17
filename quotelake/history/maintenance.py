"""Raw table maintenance: deduplication, null marker repair and retention.

Each job modifies the tables under ``location``, reading from the source if a table does not exist
there yet. To run in place, pass the same dataset as both. Superseded files stay on disk for readers
of older versions until an operator deletes the folders that ``describe_dataset`` lists as unused.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    floor,
    get,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quotelake.functions.clock import utc_day
from quotelake.functions.text import NULL_MARKERS, clean_id
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import INGEST_DATE
from quotelake.plans.creation import import_history
from quotelake.plans.gates import require_row_count
from quotelake.sources.raw import read_table
from quotelake.sources.schemas import RAW_MARKETS, RAW_TABLES, get_string_columns
from quotelake.sources.tables import Dataset, StagedWrite, Table, TableSpec
from quotelake.workspace import run_concurrently

# A compaction task aggregates its rows and then sorts them for writing, so it handles only a
# fraction of an input split. Small tables use fewer tasks to avoid writing small files.
_TASKS_PER_SPLIT = 8
_FEWEST_ROWS_PER_TASK = 50_000


def compact_raw_markets(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rewrite ``raw_markets`` without the exact duplicates caused by retried appends.

    The rewrite is committed only if its occurrence counts sum to the original row count and every
    staged row can be read back. Returns the row counts before and after for each day.
    """
    table = Dataset(spark, location).table(RAW_MARKETS)
    input_df = _load_initial_rows(table, source)
    observation = Observation()
    daily_counts = dict(input_df.groupBy(utc_day("batch_ts")).count().collect())
    deduped_df = _count_duplicates(input_df, daily_counts).observe(
        observation, F.sum("count").alias("copies")
    )
    staged = table.stage(deduped_df, shuffle=False)
    require_row_count(
        RAW_MARKETS.name, sum(daily_counts.values()), observation.get["copies"] or 0
    )
    require_row_count(
        RAW_MARKETS.name, staged.row_count, table.read_staged(staged).count()
    )
    table.replace(staged)

    combined_df = union_by_name(
        df.select(utc_day("batch_ts").alias(INGEST_DATE), lit(is_copy).alias("is_copy"))
        for df, is_copy in ((input_df, False), (table.read(), True))
    )
    return (
        combined_df.groupBy(INGEST_DATE)
        .agg(
            count_if(~col("is_copy")).alias("rows_before"),
            count_if("is_copy").alias("rows_after"),
        )
        .withColumn("rows_removed", col("rows_before") - col("rows_after"))
    )


def repair_null_markers(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rewrite the raw tables, replacing the exact strings ``None`` and ``nan`` with nulls.

    Returns the null counts before and after, and the markers replaced, for each string column.
    """
    dataset = Dataset(spark, location)

    def repair_table(spec: TableSpec) -> DataFrame:
        table = dataset.table(spec)
        return _repair_null_markers(table, _load_initial_rows(table, source))

    return union_by_name(run_concurrently(spark, repair_table, RAW_TABLES))


def expire_raw_history(
    spark: SparkSession, source: str, location: str | None = None, keep_days: int = 13
) -> DataFrame:
    """Expire raw partitions more than ``keep_days`` older than the latest assets partition.

    Expired asset and market partitions are dropped without being read. Each venue's latest rows are
    retained regardless of age, so builds publish the same names as before. Returns the number of
    rows kept and removed for each table.
    """
    if keep_days < 0:
        raise ValueError("keep_days cannot be negative: the builds need the newest day")
    assets, venues, markets = tables = import_history(source, Dataset(spark, location))
    row_counts = run_concurrently(spark, lambda table: table.read().count(), tables)
    if assets.days:
        cutoff = assets.days[-1] - timedelta(days=keep_days)
        for table in (assets, venues, markets):
            if expired_days := [day for day in table.days if day < cutoff]:
                retained = (
                    _stage_latest_rows(venues, expired_days)
                    if table is venues
                    else StagedWrite()
                )
                table.replace_days(expired_days, retained)
    return union_by_name(
        table.read().select(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("rows_kept"),
            (row_count - count("*")).alias("rows_removed"),
            F.min("batch_ts").alias("oldest_kept"),
        )
        for table, row_count in zip(tables, row_counts)
    )


def _load_initial_rows(table: Table, source: str) -> DataFrame:
    df = table.read() if table.exists else read_table(table.spark, source, table.spec)
    return df.select(*table.spec.schema.names)


def _count_duplicates(df: DataFrame, daily_counts: dict[date, int]) -> DataFrame:
    """Return each distinct row with its ``count``, with as few days per partition as possible.

    Days map to consecutive ranges that are split into equal-sized partitions, and a row's hash sets
    its offset within its day. A single shuffle therefore co-locates duplicates and clusters rows by
    day for writing, while spreading any skewed day, run, asset or venue across many tasks.
    """
    total_rows = sum(daily_counts.values())
    counts = list(daily_counts.values())
    num_tasks = min(
        _TASKS_PER_SPLIT * df.rdd.getNumPartitions(),
        total_rows // _FEWEST_ROWS_PER_TASK,
    )
    if num_tasks <= 1:
        return df.repartition(1).groupBy(*df.columns).count()
    day_index = (array_position(lit(list(daily_counts)), utc_day("batch_ts")) - 1).cast(
        "int"
    )
    day_offset = get(lit(list(accumulate(counts, initial=0))), day_index)
    position = day_offset + pmod(xxhash64(*df.columns), get(lit(counts), day_index))
    partition_id = floor(position / total_rows * num_tasks).cast("int")
    # Including the partition ID in the grouping key lets Spark avoid a second shuffle.
    return (
        df.repartitionById(num_tasks, partition_id)
        .groupBy(partition_id.alias("task"), *df.columns)
        .count()
    )


def _repair_null_markers(table: Table, df: DataFrame) -> DataFrame:
    """Replace one table's null markers, counting them in the same pass."""
    string_cols = get_string_columns(table.spec)
    observation = Observation()
    markers = dict(
        zip(("nulls_before", "none_replaced", "nan_replaced"), (None, *NULL_MARKERS))
    )
    count_exprs = [
        count_if(col(name).eqNullSafe(marker)).alias(f"{name} {metric}")
        for name in string_cols
        for metric, marker in markers.items()
    ]
    repaired_df = df.observe(observation, *count_exprs).replace(
        list(NULL_MARKERS), None, subset=string_cols
    )
    table.replace(table.stage(repaired_df, shuffle=False))

    metrics = observation.get
    report = [
        struct(
            lit(table.spec.name).alias("table_name"),
            lit(name).alias("column_name"),
            *[
                lit(metrics[f"{name} {metric}"]).cast("long").alias(metric)
                for metric in markers
            ],
            count_if(isnull(name)).alias("nulls_after"),
        )
        for name in string_cols
    ]
    return table.read().select(inline(array(*report)))


def _stage_latest_rows(venues: Table, expired_days: list[date]) -> StagedWrite:
    """Stage the expired rows that have their venue's latest ``batch_ts``."""
    venue_key = clean_id("venue_id").alias("venue")
    latest_df = (
        venues.read().groupBy(venue_key).agg(F.max("batch_ts").alias("batch_ts"))
    )
    expired_df = venues.read(expired_days).select("*", venue_key)
    return venues.stage(
        join_dimension(expired_df, latest_df, ["venue", "batch_ts"], "left_semi")
    )
