"""Exact medians and sigma clipping for groups of any size.

These operators compute group sizes first. Each small group is processed in a single task, while
large groups use a fully distributed algorithm that gives the same result. The input is read more
than once, so materialize it if it is expensive to compute. Keys and values must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from quotelake.functions.numbers import mean_of_two
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import assign_range_partitions
from quotelake.operators.shaping import union_by_name
from quotelake.workspace import materialize, materialize_with_count

# Maximum number of values per group that a task holds in memory (about 2 MB of doubles).
GROUP_LIMIT = 250_000
# Values exactly on the clipping bound are retained. This relative tolerance prevents rounding
# errors, which depend on summation order, from excluding them.
_ROUNDING_TOLERANCE = 1e-9


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    group_limit: int | None = GROUP_LIMIT,
) -> DataFrame:
    """Add ``group_size`` and the group's exact median of ``value_col`` as ``output_col``.

    If all groups are known to be small, pass ``group_limit=None`` to avoid an extra scan.
    """
    small_df, large_df = (
        (df, None)
        if group_limit is None
        else _split_by_group_size(df, keys, group_limit)
    )
    group_window = Window.partitionBy(*keys)
    result_df = small_df.withColumns(
        {
            output_col: median(value_col).over(group_window),
            "group_size": F.count("*").over(group_window),
        }
    )
    if large_df is None:
        return result_df
    medians_df = materialize(
        _compute_large_group_medians(large_df, keys, value_col, output_col)
    )
    return result_df.unionByName(join_dimension(large_df, medians_df, keys))


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    agg_exprs: Sequence[Column],
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact median of ``value_col``, as ``output_col``, per group."""
    small_df, large_df = _split_by_group_size(
        df.select(*keys, value_col), keys, group_limit
    )
    medians_df = _compute_small_group_medians(small_df, keys, value_col, output_col)
    if large_df is not None:
        medians_df = medians_df.unionByName(
            _compute_large_group_medians(large_df, keys, value_col, output_col).drop(
                "group_size"
            )
        )
    return df.groupBy(*keys).agg(*agg_exprs).join(medians_df, list(keys))


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_stddevs: float,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Iteratively remove outliers from each group until convergence.

    An outlier is more than ``num_stddevs`` standard deviations from the group mean. Returns
    ``keys``, the original ``value_count``, and the ``kept_count``, ``mean``, ``low`` and ``high``
    of the remaining values.
    """
    if num_stddevs <= 1:
        raise ValueError("clipping at one deviation or less can discard every value")
    values_df = df.select(*keys, col(value_col).alias("_value"))
    small_df, large_df = _split_by_group_size(values_df, keys, group_limit)
    clipped_df = (
        small_df.groupBy(*keys)
        .agg(sort_array(collect_list("_value")).alias("_values"))
        .select(
            *keys,
            size("_values").cast("long").alias("value_count"),
            inline(array(_clip_array(col("_values"), num_stddevs))),
        )
    )
    if large_df is not None:
        clipped_df = clipped_df.unionByName(_clip_rows(large_df, keys, num_stddevs))
    return clipped_df.drop("squares")


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str], group_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups within ``group_limit`` and larger groups (``None`` if there are none)."""
    group_sizes_df = df.groupBy(*keys).count()
    large_keys_df, large_key_count = materialize_with_count(
        group_sizes_df.filter(col("count") > group_limit).select(*keys)
    )
    if not large_key_count:
        return df, None
    large_df = materialize(join_dimension(df, large_keys_df, keys, "left_semi"))
    return join_dimension(df, large_keys_df, keys, "left_anti"), large_df


def _compute_small_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute medians from sorted arrays, avoiding the much slower frequency map in ``F.median``."""
    sorted_values = sort_array(collect_list(col(value_col).cast("double")))
    median_index = (size("_values") - 1) / 2
    low, high = (
        get("_values", round_fn(median_index).cast("int")) for round_fn in (floor, ceil)
    )
    grouped_df = df.groupBy(*keys).agg(sorted_values.alias("_values"))
    return grouped_df.select(*keys, mean_of_two(low, high).alias(output_col))


def _compute_large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Range-partition the distinct values and sort only the ranges containing a group's median."""
    sort_keys = [*keys, value_col]
    range_keys = [*keys, "_range"]
    partitioned_df = assign_range_partitions(df.groupBy(*sort_keys).count(), sort_keys)
    count = col("count")
    offset = col("_before")
    midpoint = col("group_size") / 2
    contains_median = (offset <= midpoint) & (offset + count >= midpoint)

    group_window = Window.partitionBy(*keys)
    median_ranges_df = materialize(
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(count).alias("count"))
        .withColumn("group_size", F.sum(count).over(group_window))
        .withColumn(
            "_before", F.sum(count).over(group_window.orderBy("_range")) - count
        )
        .filter(contains_median)
        .drop("count")
    )
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*range_keys).orderBy(value_col)
    )
    return (
        join_dimension(partitioned_df, median_ranges_df, range_keys)
        .withColumn("_before", offset + cumulative_count - count)
        .filter(contains_median)
        .groupBy(*keys, "group_size")
        .agg(mean_of_two(F.min(value_col), F.max(value_col)).alias(output_col))
    )


# The retained values always form an interval, so a fixed-size summary describes each group:
# kept_count, mean, squares (the sum of squared deviations from the mean), low and high.


def _is_within_clip_bounds(
    value: Column, summary: Column, num_stddevs: float
) -> Column:
    max_deviation = (
        num_stddevs
        * (1 + _ROUNDING_TOLERANCE)
        * sqrt(summary["squares"] / summary["kept_count"])
    )
    is_in_range = value.between(summary["low"], summary["high"])
    return is_in_range & (F.abs(value - summary["mean"]) <= max_deviation)


def _has_converged(summary: Column, num_stddevs: float) -> Column:
    low, high = summary["low"], summary["high"]
    extremes_in_bounds = _is_within_clip_bounds(
        low, summary, num_stddevs
    ) & _is_within_clip_bounds(high, summary, num_stddevs)
    return (low == high) | (summary["squares"] == 0) | extremes_in_bounds


def _build_summary_struct(
    count: Column, mean: Column, sum_of_squares: Column, low: Column, high: Column
) -> Column:
    return struct(
        count.cast("long").alias("kept_count"),
        mean.alias("mean"),
        sum_of_squares.alias("squares"),
        low.alias("low"),
        high.alias("high"),
    )


def _summarise_array(values: Column) -> Column:
    """Compute summary statistics for a sorted array in one pass using Welford's algorithm."""

    def update_summary(summary: Column, value: Column) -> Column:
        count = summary["kept_count"] + 1
        delta = value - summary["mean"]
        mean = summary["mean"] + delta / count
        sum_of_squares = summary["squares"] + delta * (value - mean)
        return _build_summary_struct(
            count, mean, sum_of_squares, coalesce(summary["low"], value), value
        )

    zero = lit(0.0)
    null_double = lit(None).cast("double")
    return aggregate(
        values,
        _build_summary_struct(zero, zero, zero, null_double, null_double),
        update_summary,
    )


def _clip_array(values: Column, num_stddevs: float) -> Column:
    """Sigma-clip a sorted array and return summary statistics for the retained values.

    Every iteration but the last removes a value, so the array length bounds the iteration count.
    """

    def clip_once(summary: Column, _: Column) -> Column:
        inliers = F.filter(
            values, lambda value: _is_within_clip_bounds(value, summary, num_stddevs)
        )
        return when(_has_converged(summary, num_stddevs), summary).otherwise(
            _summarise_array(inliers)
        )

    return aggregate(values, _summarise_array(values), clip_once)


def _clip_rows(df: DataFrame, keys: Sequence[str], num_stddevs: float) -> DataFrame:
    """Sigma-clip by repeatedly aggregating the groups that have not yet converged."""
    count = F.count("*")
    summary = _build_summary_struct(
        count,
        avg("_value"),
        var_pop("_value") * count,
        F.min("_value"),
        F.max("_value"),
    )

    def summarise_groups(values_df: DataFrame, value_count: Column) -> DataFrame:
        agg_exprs = value_count.alias("value_count"), summary.alias("_summary")
        return materialize(values_df.groupBy(*keys).agg(*agg_exprs))

    has_converged = _has_converged(col("_summary"), num_stddevs)
    is_inlier = _is_within_clip_bounds(col("_value"), col("_summary"), num_stddevs)
    summary_dfs = [summarise_groups(df, count)]
    while not (unconverged_df := summary_dfs[-1].filter(~has_converged)).isEmpty():
        inliers_df = join_dimension(df, unconverged_df, keys, condition=is_inlier)
        summary_dfs.append(summarise_groups(inliers_df, F.max("value_count")))
    return (
        union_by_name(summary_dfs)
        .filter(has_converged)
        .select(*keys, "value_count", "_summary.*")
    )
