"""Column expression helpers, including sort keys that give aggregates a total ordering."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce, wraps
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, min_by, struct


def reused(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by column names, since each Column operation is a JVM call."""

    @lru_cache(maxsize=128)
    def build_cached(_: SparkContext, *names: str) -> Column:
        return build(*names)

    @wraps(build)
    def wrapper(*cols: Column | str) -> Column:
        is_cacheable = all(isinstance(col, str) for col in cols)
        return (
            build_cached(SparkContext.getOrCreate(), *cols)
            if is_cacheable
            else build(*cols)
        )

    return wrapper


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(and_, [isnotnull(name) for name in names])


def asc_key(value: Column | str) -> list[Column]:
    """Build an ascending, nulls-last sort key for :func:`first_by`."""
    value = as_column(value)
    return [value.isNull(), value]


def desc_key(value: Column | str) -> list[Column]:
    """Build a descending, nulls-last sort key for :func:`first_by` from a numeric column."""
    value = as_column(value)
    return [value.isNull(), -value]


def first_by(value: Column | str, *order: list[Column]) -> Column:
    """Return ``value`` from the first row of each group, as sorted by ``order``.

    Unlike ``first`` over a window, this uses partial aggregation, so a hot key shuffles only one
    row per task.
    """
    sort_cols = [col for sort_key in order for col in sort_key]
    return min_by(
        value, struct(*[col.alias(f"_{i}") for i, col in enumerate(sort_cols)])
    )
