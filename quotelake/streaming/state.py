"""Streaming state stored as a log of processed rows, read only for the batches of incoming rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from quotelake.functions.clock import instant_from_micros, utc_day
from quotelake.sources.tables import Table
from quotelake.sources.updates import Increment


def read_matching_batches(table: Table, df: DataFrame) -> DataFrame:
    """Read the stored rows for the batches in ``df`` without listing other date partitions."""
    if not table.folders:
        return table.read()
    spec = table.spec
    day = (
        spec.day_column
        if spec.day_column == spec.by_day_of
        else utc_day(spec.by_day_of)
    )
    day_by_batch = dict(df.select(unix_micros("batch"), day).distinct().collect())
    batches = [instant_from_micros(micros) for micros in day_by_batch]
    return table.read(set(day_by_batch.values())).filter(col("batch").isin(batches))


def apply_increment(
    log_table: Table,
    result_table: Table,
    increment: Increment,
    find_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
    update_result: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Update the result table with an increment's new rows, then append them to the log.

    Both callbacks also receive the rows already logged for the increment's batches. The result is
    committed before the log, so a retry after a failure between the two finds the same new rows.
    An increment with no new rows is a no-op.
    """
    if log_table.has(increment.delivery):
        return
    existing_df = read_matching_batches(log_table, increment.rows)
    staged = log_table.stage(find_new_rows(increment.rows, existing_df))
    if staged.row_count:
        if not result_table.has(increment.delivery):
            update_result(log_table.read_staged(staged), existing_df)
        log_table.append(staged, increment.delivery)
        log_table.gather_days()
