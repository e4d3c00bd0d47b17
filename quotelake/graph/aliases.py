"""Entity resolution for venues. Routes between one operator's venues are not real arbitrage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quotelake.functions.text import clean_id, is_missing
from quotelake.operators.graphs import connected_components
from quotelake.operators.joins import join_dimension
from quotelake.sources.raw import read_venues
from quotelake.sources.typed import parse_venues
from quotelake.workspace import materialize


def venue_alias_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group venues into connected components, linking any that have ever shared a name or URL.

    The group id is the component's smallest venue id. Unmatched venues form singleton groups.
    """
    match_key = ["kind", "value"]
    attrs = materialize(
        parse_venues(read_venues(spark, source))
        .unpivot("venue_id", ["venue_name", "venue_url"], *match_key)
        .withColumn("value", when(~is_missing("value"), clean_id("value")))
        .distinct()
    )
    # Link each venue to the smallest id with the same attribute value to avoid an all-pairs join.
    min_ids = attrs.groupBy(*match_key).agg(F.min("venue_id").alias("b"))
    edges = join_dimension(attrs, min_ids, match_key).select(
        col("venue_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "venue_id")
    return (
        attrs.select("venue_id")
        .distinct()
        .join(components, "venue_id", "left")
        .select(
            "venue_id",
            coalesce("component", "venue_id").alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )
