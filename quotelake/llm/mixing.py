"""Mixing sources to target weights by systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by one random offset, and a document is emitted once per integer
in its interval. Its copy count is therefore always the expected value rounded up or down. Documents
are sorted by size, so a source's sampled word count differs from the target by at most the size of
its longest document.

See :mod:`quotelake.llm` for how nulls, duplicates, long texts, empty tables and extra columns are
handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.corpus import identity, select_rows_by_identity, text_or_empty
from quotelake.llm.prefix_sums import with_exclusive_prefix_sum
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import assign_range_partitions, with_global_row_number
from quotelake.workspace import materialize

# Copy counts and weights use fixed point so that their sums do not depend on partitioning.
_ONE_COPY, _WEIGHT = 10**12, "decimal(38, 18)"
_WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over sorted names, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    index = ((col("position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, pattern))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count for a mix of ``share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. Sources with no words or without a positive,
    finite weight are not sampled. Each source is capped at ``max_copies`` times its size, and any
    shortfall is redistributed to the others by weight. Duplicate rows count separately, and null
    is treated as its own source. Returns each row's ``identity``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target`` in words, and ``copies``.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
    doc_sizes = materialize(docs.select(identity("source"), source_key, word_count))
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(source_key).agg(
        F.sum(col("weight").try_cast(_WEIGHT)).alias("weight")
    )
    targets = _allocate_word_targets(
        materialize(sources.join(weights, "origin", "left")), share, max_copies
    )

    sort_cols = ["size", "draw"]
    tiebreaker = xxhash64(lit(seed), "identity")
    joined = join_dimension(doc_sizes, targets, ["origin"]).withColumn(
        "draw", tiebreaker
    )
    sampling_rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(max_copies)
    )
    expected_copies = (sampling_rate * _ONE_COPY).cast("decimal(20, 0)")
    intervals = with_exclusive_prefix_sum(
        assign_range_partitions(joined, ["origin", *sort_cols]),
        ["origin"],
        sort_cols,
        expected_copies,
    )
    offset = pmod(xxhash64(lit(seed), "origin"), lit(_ONE_COPY))
    start_fraction = (col("before") + offset) % _ONE_COPY
    copies = call_function(
        "div", start_fraction + expected_copies, lit(_ONE_COPY)
    ).alias("copies")
    return intervals.select(
        "identity", "origin.source", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows unchanged, each repeated by its copy count from :func:`plan_mix`."""
    plan = plan_mix(docs, weights, share, max_copies, seed)
    copy_counts = plan.groupBy("identity").agg(F.sum("copies").alias("copies"))
    return select_rows_by_identity(docs, copy_counts, "source")


def _allocate_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate a target word count to each source (one row each) by weighted water-filling.

    The level is the number of words per unit of weight. Each iteration redistributes the shortfall
    of the sources capped at the previous level. The level never overshoots, and converges once no
    more sources reach their cap. An iteration is a single aggregation, so this scales to one
    source per web host.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_copies).otherwise(0)

    def compute_next_level(level: float) -> float:
        is_capped = capacity <= weight * level
        measures = [
            "source_size",
            when(is_capped, capacity),
            when(~is_capped, col("weight")),
        ]
        sums = [zeroifnull(F.sum(measure)) for measure in measures]
        total_words, capped_words, uncapped_weight = sources.select(sums).first()
        return (
            (total_words * share - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = least(capacity.cast("double"), weight * level)
    return sources.select("origin", "source_size", target.alias("target"))
