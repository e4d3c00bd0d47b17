"""Batch timestamp, UTC date and local time helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_trunc,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
)

# Time zone used by the collector's schedule and the dashboard.
LOCAL_ZONE = "America/Sao_Paulo"

SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def batch_of(instant: Column | str = "batch_ts") -> Column:
    """Truncate a run timestamp to the second. Runs that start in the same second share a batch."""
    return date_trunc("second", instant)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_clock(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    local_micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add("MICROSECOND", local_micros, _epoch_ntz())


def local_to_instant(local_time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local ``timestamp_ntz`` in ``zone`` to a UTC timestamp."""
    local_micros = timestamp_diff("MICROSECOND", _epoch_ntz(), local_time)
    return to_utc_timestamp(timestamp_micros(local_micros), zone)


def local_day(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return utc_day(from_utc_timestamp(instant, zone))


def instant_from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` to a UTC datetime. Collecting a timestamp would lose its zone."""
    return _EPOCH + timedelta(microseconds=micros)


def to_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
