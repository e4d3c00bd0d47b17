"""Multi-hop USD price conversion for assets without a direct USD quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from quotelake.functions.columns import all_not_null
from quotelake.functions.market import DOLLAR_QUOTES, is_dollar
from quotelake.operators.graphs import build_bfs_forest
from quotelake.operators.shaping import create_single_column_df
from quotelake.sources.raw import read_snapshot
from quotelake.sources.typed import parse_markets


def dollar_conversion_hops(spark: SparkSession, source: str) -> DataFrame:
    """Price each asset in the latest batch using its shortest path to a USD quote.

    Each market is a directed edge from base to quote. Ties between shortest paths are broken by the
    asset's highest-volume market. Assets with no path to USD are returned with nulls.
    """
    markets = read_snapshot(spark, source).markets.filter(
        all_not_null("base_id", "quote_id")
    )
    edges = parse_markets(markets, col("price") > 0, ~is_dollar("base_id")).select(
        col("base_id").alias("node"), col("quote_id").alias("parent"), "price", "volume"
    )
    roots = create_single_column_df(spark, "node", DOLLAR_QUOTES).withColumn(
        "state", lit(1.0)
    )
    forest = build_bfs_forest(
        edges,
        roots=roots,
        preference=[desc("volume"), "parent", desc("price")],
        inherit=lambda quote_price: col("price") * quote_price,
    )
    return forest.filter(~is_dollar("node")).select(
        col("node").alias("asset_id"),
        col("depth").alias("hops"),
        col("parent").alias("via_id"),
        col("state").alias("price_usd"),
    )
