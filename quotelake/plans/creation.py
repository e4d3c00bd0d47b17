"""Create a dataset's tables, backfill the raw history and report table metadata."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quotelake.operators.shaping import union_by_name
from quotelake.sources.raw import is_table_missing, read_table
from quotelake.sources.schemas import RAW_TABLES, REFINED_TABLES
from quotelake.sources.tables import Dataset, Table, TableSpec
from quotelake.workspace import run_concurrently

logger = logging.getLogger(__name__)


def create_tables(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Create the three raw and two refined tables, and import the source's raw history.

    Existing tables are left unchanged, and tables with no history are created empty. Returns each
    table's layer, size and storage layout.
    """
    dataset = Dataset(spark, location)
    ensure_tables(source, dataset)
    table_names = {spec.name for spec in (*RAW_TABLES, *REFINED_TABLES)}
    return union_by_name(
        _describe_table(table)
        for table in dataset.tables()
        if table.spec.name in table_names
    )


def describe_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Return the size, layout, version and unreferenced folders of each table in a dataset.

    Jobs never delete files. Removing the ``unused_folders`` reclaims storage from expired
    partitions and replaced rows, and is safe while no job is writing the table or reading an older
    version.
    """
    tables = Dataset(spark, source).tables()
    if not tables:
        raise FileNotFoundError(f"{source} is not a dataset")
    return union_by_name(
        _describe_table(table).withColumns(
            {
                "version": lit(table.version),
                "description": lit(table.spec.description),
                "unused_folders": lit(table.unused_folders()).cast("array<string>"),
            }
        )
        for table in tables
    )


def ensure_tables(source: str, dataset: Dataset) -> None:
    """Create any raw or refined tables missing from the dataset."""
    import_history(source, dataset)
    for spec in REFINED_TABLES:
        dataset.table(spec).create()


def import_history(source: str, dataset: Dataset) -> list[Table]:
    """Return the raw tables, backfilling any missing ones from the source."""
    return run_concurrently(
        dataset.spark, partial(import_table, source, dataset), RAW_TABLES
    )


def import_table(source: str, dataset: Dataset, spec: TableSpec) -> Table:
    """Return a raw table, backfilling it from the source if it does not exist yet."""
    table = dataset.table(spec)
    if is_table_missing(dataset.spark, source, spec):
        table.create()
    elif not table.exists:
        staged = table.stage(read_table(dataset.spark, source, spec), shuffle=False)
        table.append(staged)
        logger.info("Imported %d rows into %s", staged.row_count, spec.name)
    return table


def _describe_table(table: Table) -> DataFrame:
    cluster_keys = ",".join(table.spec.cluster_keys) or None
    return table.read().select(
        lit(table.spec.name).alias("table_name"),
        lit(table.spec.layer).alias("layer"),
        count("*").alias("row_count"),
        lit(len(table.days)).cast("long").alias("day_count"),
        lit(cluster_keys).cast("string").alias("cluster_keys"),
    )
