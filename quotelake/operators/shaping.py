"""DataFrame helpers for schema enforcement, construction, unions and filtering."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, dropping extras and filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        ]
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*literals)


def create_single_column_df(
    spark: SparkSession, col_name: str, values: Iterable[object]
) -> DataFrame:
    """Create a DataFrame with one row per value from a small collection of literals."""
    return create_single_row_df(spark).select(
        explode(lit(list(values))).alias(col_name)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_single_row_df(spark).to(schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_without_pushdown(df: DataFrame, *conditions: Column) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Spark pushes a regular filter below the projection by inlining the projected expressions, so
    text is parsed once for the predicate and again for the output. Exploding a single-element
    array selects the same rows and stays above the projection. Column pruning and predicate
    pushdown on source columns still reach the scan.
    """
    if not conditions:
        return df
    match_marker = when(reduce(and_, conditions), array(lit(1)))
    return df.withColumn("_kept", explode(match_marker)).drop("_kept")
