"""Incremental table updates. Each is idempotent, so it is safe to retry after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotelake.operators.shaping import create_empty_df, union_by_name
from quotelake.operators.snapshots import get_ingest_dates
from quotelake.sources.files import Folder, escape_glob
from quotelake.sources.raw import get_origin_name
from quotelake.sources.schemas import LONG, TIMESTAMP, STRING
from quotelake.sources.tables import Dataset, Delivery, Table, TableSpec, columns

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

EXPORT_FILES = TableSpec(
    name="export_files",
    layer="operations",
    description="Every file of an export that the merge and update jobs have seen.",
    schema=columns(
        ("origin", STRING, "The export"),
        ("receipt", LONG, "Numbers the occasions on which new files were found"),
        ("path", STRING, "The file"),
        ("length", LONG, "Its size in bytes"),
        ("modified", TIMESTAMP, "When it was written"),
    ),
)


class Increment(NamedTuple):
    """Input rows that a table has not processed yet, and the delivery that identifies them.

    ``is_rewrite`` is set when the source was compacted, repaired or had data expired. ``rows`` is
    then a full snapshot of the source, including many previously delivered rows.
    """

    rows: DataFrame
    delivery: Delivery
    is_rewrite: bool = False

    def transformed(self, transform: Transform) -> Increment:
        """Return a copy of this increment with ``transform`` applied to its rows."""
        return self._replace(rows=transform(self.rows))


def read_increment(source: str, spec: TableSpec, target: Table) -> Increment:
    """Read the source rows that ``target`` has not processed yet.

    For a dataset, read the rows appended since the last processed version. For an export, read the
    new files.
    """
    source_table = Dataset(target.spark, source).table(spec)
    if not source_table.exists:
        return _read_export_increment(source, spec, target)
    delivery = Delivery(
        get_origin_name(target.spark, source, spec), source_table.version
    )
    appended = source_table.appended_since(target.progress(delivery.source))
    if appended is None:
        return Increment(source_table.read(), delivery, is_rewrite=True)
    return Increment(appended, delivery)


def append_increment(table: Table, increment: Increment, shuffle: bool = True) -> None:
    """Append an increment's rows, unless the table has already committed it.

    A rewrite overwrites only the date partitions it covers, so partitions that have expired in the
    source are retained here.
    """
    if _is_new_delivery(table, increment.delivery):
        staged = table.stage(increment.rows, shuffle)
        if increment.is_rewrite:
            table.replace_days(staged.days, staged, increment.delivery)
        else:
            table.append(staged, increment.delivery)


def merge_increment(table: Table, increment: Increment, merge_fn: Transform) -> None:
    """Overwrite a table with ``merge_fn`` applied to the union of its rows and the increment's.

    An increment that is already committed is skipped.
    """
    if _is_new_delivery(table, increment.delivery):
        table.replace(
            table.stage(merge_fn(union_by_name([table.read(), increment.rows]))),
            increment.delivery,
        )


def get_changed_partitions(source: Table, target: Table) -> tuple[list[date], Delivery]:
    """Return the source dates changed since ``target`` last synced, and the delivery to commit."""
    delivery = Delivery(source.spec.name, source.version)
    return source.days_changed_since(target.progress(delivery.source)), delivery


def recompute_changed_partitions(
    source: Table, target: Table, transform: Transform
) -> None:
    """Recompute the ``target`` date partitions that changed in ``source``, reading no others."""
    days, delivery = get_changed_partitions(source, target)
    if days:
        target.replace_days(days, target.stage(transform(source.read(days))), delivery)


def overwrite_date_partitions(
    table: Table, df: DataFrame, covering: DataFrame | None = None, shuffle: bool = True
) -> DataFrame:
    """Overwrite the date partitions present in ``df``, and return the rows read back from storage.

    Pass the raw input as ``covering`` if one of its dates may produce no rows. That partition is
    then cleared.
    """
    staged = table.stage(df, shuffle)
    days = (
        get_ingest_dates(covering)
        if covering is not None and table.days
        else staged.days
    )
    table.replace_days(days, staged)
    return table.read_staged(staged)


def _read_export_increment(source: str, spec: TableSpec, target: Table) -> Increment:
    """Record new export files in the file log, and read those ``target`` has not processed yet.

    If one of them overwrote an already processed file, the whole export is read as a rewrite.
    """
    spark = target.spark
    export_path = f"{source}/{spec.name}.parquet"
    export_uri = Folder(spark, export_path).uri
    file_log = Dataset(spark, target.location).table(EXPORT_FILES)
    files = spark.read.format("binaryFile").load(export_path)
    files = files.select("path", "length", col("modificationTime").alias("modified"))
    new_files = files.join(file_log.read(), files.columns, "left_anti")
    if not new_files.isEmpty():
        audit_columns = {
            "origin": lit(export_uri),
            "receipt": lit(file_log.version + 1),
        }
        file_log.append(file_log.stage(new_files.withColumns(audit_columns)))

    last_processed = target.progress(export_uri)
    by_file = file_log.read().filter(col("origin") == export_uri).groupBy("path")
    receipts = by_file.agg(
        F.min("receipt").alias("first"), F.max("receipt").alias("last")
    )
    # This collects one path per pending file to the driver, as any Spark file reader does.
    pending_files = (
        receipts.filter(col("last") > last_processed)
        .join(files, "path", "left_semi")
        .collect()
    )
    if not pending_files:
        return Increment(
            create_empty_df(spark, spec.schema), Delivery(export_uri, last_processed)
        )
    is_rewrite = any(file.first <= last_processed for file in pending_files)
    paths = (
        [export_path]
        if is_rewrite
        else [escape_glob(file.path) for file in pending_files]
    )
    delivery = Delivery(export_uri, max(file.last for file in pending_files))
    return Increment(
        spark.read.schema(spec.schema).parquet(*paths), delivery, is_rewrite
    )


def _is_new_delivery(table: Table, delivery: Delivery) -> bool:
    if table.has(delivery):
        logger.info("%s has already taken %s", table.spec.name, delivery)
    return not table.has(delivery)
