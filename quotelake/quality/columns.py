"""Profiling and numeric validation of the raw layer's string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    posexplode,
    when,
)

from quotelake.functions.clock import batch_of
from quotelake.functions.numbers import is_unreadable, number
from quotelake.functions.text import is_missing
from quotelake.operators.shaping import create_single_column_df, union_by_name
from quotelake.plans.overview import OVERVIEW_NUMERIC_COLUMNS
from quotelake.plans.publishing import ROUTE_NUMERIC_COLUMNS
from quotelake.sources.raw import RawTables, read_assets, read_history, read_markets
from quotelake.sources.schemas import (
    RAW_ASSETS,
    RAW_MARKETS,
    RAW_TABLES,
    get_string_columns,
)
from quotelake.sources.tables import TableSpec

_COLUMN_KEY = ["table_name", "column_name"]


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile each string column: null, missing-marker, numeric and distinct counts, plus min/max.

    Value counts are computed in one scan per table, so each distinct value is evaluated only once
    regardless of its frequency.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _value_counts(read_history(spark, source))
        .withColumn("number", number("text"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(isnull("text")).alias("null_count"),
            count_rows_where(isnotnull("text") & is_missing("text")).alias(
                "marker_count"
            ),
            count_rows_where(isnotnull("number")).alias("number_count"),
            count("text").alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def strict_number_gate(spark: SparkSession, source: str) -> DataFrame:
    """Report unparseable values that would fail a strict build, per batch and numeric column."""
    unpivoted_df = _unpivot_columns(
        RAW_ASSETS, read_assets(spark, source), OVERVIEW_NUMERIC_COLUMNS.values()
    ).unionByName(
        _unpivot_columns(
            RAW_MARKETS, read_markets(spark, source), ROUTE_NUMERIC_COLUMNS
        )
    )
    # Group by the invalid value first so the aggregation over the full input is a simple count.
    invalid_value = when(is_unreadable("text"), col("text")).alias("bad")
    return (
        unpivoted_df.groupBy(*_COLUMN_KEY, "batch", invalid_value)
        .count()
        .groupBy(*_COLUMN_KEY, "batch")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(nvl2("bad", "count", lit(0))).alias("bad_count"),
            F.min("bad").alias("first_bad"),
        )
        .withColumn("passes", col("bad_count") == 0)
    )


def _value_counts(history: RawTables) -> DataFrame:
    """Count each ``text`` value per column, using integer column indexes to reduce shuffle size."""
    declared_columns = [
        (spec.name, name) for spec in RAW_TABLES for name in get_string_columns(spec)
    ]
    value_dfs = []
    for spec, df in history.with_specs():
        column_names = get_string_columns(spec)
        offset = declared_columns.index((spec.name, column_names[0]))
        exploded_df = df.select(
            posexplode(array(*column_names)).alias("position", "text")
        )
        value_dfs.append(
            exploded_df.select((col("position") + offset).alias("column"), "text")
        )
    # Add a zero-count null row per column so the columns of empty tables still appear.
    placeholder_df = create_single_column_df(
        history.assets.sparkSession, "column", range(len(declared_columns))
    )
    counts_df = union_by_name(
        [union_by_name(value_dfs).groupBy("column", "text").count(), placeholder_df]
    ).fillna({"count": 0})
    labels = [get(lit(list(names)), "column") for names in zip(*declared_columns)]
    return counts_df.withColumns(dict(zip(_COLUMN_KEY, labels)))


def _unpivot_columns(
    spec: TableSpec, df: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    """Unpivot the given columns to one row per input row and column, with the value in ``text``."""
    id_columns = [lit(spec.name).alias("table_name"), batch_of().alias("batch")]
    return df.unpivot(id_columns, list(column_names), "column_name", "text")
