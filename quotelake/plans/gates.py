"""Data quality gates that stop a build before it overwrites the dashboard's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from quotelake.functions.clock import batch_of, to_utc
from quotelake.functions.numbers import is_unreadable
from quotelake.operators.shaping import union_by_name

# Build outcomes: OK, or the error code of the quality gate that failed.
OK = "OK"
EMPTY_SOURCE = "DQ_ERROR_01"
STALE_SOURCE = "DQ_ERROR_02"
EMPTY_RESULT = "DQ_ERROR_03"
INVALID_NUMBER = "DQ_ERROR_04"
ROW_COUNT_MISMATCH = "DQ_ERROR_05"


class GateError(RuntimeError):
    """Raised when a quality gate fails, before the job modifies a live table."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


@dataclass(frozen=True)
class QualityGateConfig:
    """Settings for optional quality gates. The empty source and empty result checks always run.

    ``strict_numbers`` rejects malformed numeric strings that would otherwise be parsed as null.
    ``max_lag_seconds`` is how far a raw table's latest batch may lag behind ``now``, which defaults
    to the current time.
    """

    strict_numbers: bool = False
    max_lag_seconds: int | None = None
    now: datetime | None = None


def require_fresh(
    tables: Mapping[str, DataFrame], now: datetime | None, max_lag_seconds: int
) -> None:
    """Raise if any of the given raw tables is empty or lags by more than ``max_lag_seconds``."""
    freshness_df = check_freshness(
        tables, now or datetime.now(timezone.utc), max_lag_seconds
    )
    if failed_check := freshness_df.filter(col("verdict") != OK).first():
        raise GateError(
            STALE_SOURCE, f"{failed_check.table_name} is {failed_check.verdict.lower()}"
        )


def require_valid_numbers(numeric_strings_df: DataFrame) -> None:
    """Raise if any column contains a string that would fail a strict numeric cast."""
    unpivoted_df = numeric_strings_df.unpivot(
        [], numeric_strings_df.columns, "column_name", "text"
    )
    if invalid_row := unpivoted_df.filter(is_unreadable("text")).first():
        raise GateError(
            INVALID_NUMBER, f"{invalid_row.column_name} holds {invalid_row.text!r}"
        )


def require_row_count(table_name: str, expected: int, actual: int) -> None:
    """Raise if the row count after a table rewrite differs from the expected count."""
    if actual != expected:
        message = f"the rewrite of {table_name} accounts for {actual} rows instead of {expected}"
        raise GateError(ROW_COUNT_MISMATCH, message)


def check_freshness(
    tables: Mapping[str, DataFrame], now: datetime, max_lag_seconds: int
) -> DataFrame:
    """Return each raw table's latest batch, lag behind ``now`` and freshness status."""
    latest_batches_df = union_by_name(
        df.select(
            lit(name).alias("table_name"), batch_of(F.max("batch_ts")).alias("batch")
        )
        for name, df in tables.items()
    )
    lag = unix_seconds(lit(to_utc(now))) - unix_seconds("batch")
    status = (
        when(lag.isNull(), "EMPTY").when(lag > max_lag_seconds, "STALE").otherwise(OK)
    )
    return latest_batches_df.select(
        "table_name",
        col("batch").alias("newest_batch"),
        lag.alias("lag_seconds"),
        status.alias("verdict"),
    )
