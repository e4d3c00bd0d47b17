"""Compare market prices with each other and with the source's listed prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    floor,
    isnull,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotelake.functions.clock import SECONDS_PER_DAY
from quotelake.functions.columns import all_not_null
from quotelake.functions.market import DOLLAR, normalize_currency, is_dollar
from quotelake.operators.joins import join_dimension, join_as_of
from quotelake.operators.robust import aggregate_with_median, sigma_clip
from quotelake.operators.shaping import union_by_name
from quotelake.operators.snapshots import (
    get_common_batches,
    filter_by_batches,
    get_latest_two_batches,
    compare_batches,
)
from quotelake.sources.raw import read_history, read_markets, read_recent, read_snapshot
from quotelake.sources.typed import (
    ASSET_BATCH_KEY,
    MARKET_KEY,
    get_usd_quotes,
    get_identified_markets,
    get_listed_prices,
    get_priced_markets,
    parse_assets,
    parse_markets,
)
from quotelake.workspace import materialize

# Approximate limits on the batches, and markets per batch, covered by one salt value of an asset.
_BATCHES_PER_SALT = 64
_MARKETS_PER_SALT = 16
# Hash assets into 2^12 buckets so the salt plan stays small regardless of the number of assets.
_BUCKET_BITS = 12


def market_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return markets ``added``, ``removed`` or ``repriced`` between the two latest snapshots."""
    for read in (read_recent, read_history):
        assets, _, markets = read(spark, source)
        previous_batch, latest_batch = get_latest_two_batches(
            get_common_batches(assets, markets)
        )
        if previous_batch is not None:
            break
    recent_markets = get_identified_markets(
        filter_by_batches(markets, previous_batch, latest_batch)
    )
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("repriced")
    )
    return (
        compare_batches(recent_markets, MARKET_KEY, struct("price"), latest_batch)
        .filter(~equal_null("old", "new"))
        .select(
            *MARKET_KEY,
            change.alias("change"),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
        )
    )


def cross_quote_prices(
    spark: SparkSession, source: str, max_age_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Convert the prices of non-USD markets to USD using an as-of join.

    ``rate`` is the quote asset's most recent listed price, if at most ``max_age_seconds`` old.
    Markets without a rate are kept with a null ``price_usd``.
    """
    assets, _, markets = read_history(spark, source)
    markets_with_base = markets.filter(all_not_null("base_id"))
    cross_markets = parse_markets(
        markets_with_base, ~is_dollar("quote_id"), col("price") > 0
    )
    rates = get_listed_prices(assets, "rate").select(
        col("asset_id").alias("quote_id"),
        "batch",
        col("batch").alias("rate_batch"),
        "rate",
    )
    return join_as_of(cross_markets, rates, ["quote_id"], max_age_seconds).select(
        "batch",
        *MARKET_KEY,
        "price",
        "rate_batch",
        "rate",
        (col("price") * col("rate")).alias("price_usd"),
    )


def triangular_routes(
    spark: SparkSession, source: str, min_payout: float = 1.001
) -> DataFrame:
    """Find triangular arbitrage routes within a venue: USD -> asset -> bridge asset -> USD.

    Each cross market defines at most one triangle, so it only needs joining to its two USD legs.
    ``payout`` is the USD received per dollar spent, before fees.
    """
    legs = materialize(
        get_priced_markets(read_markets(spark, source), ~is_dollar("base_id"))
        .groupBy(
            "batch",
            "venue_id",
            "base_id",
            normalize_currency("quote_id").alias("quote_id"),
        )
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
    )
    venue_key = ["batch", "venue_id"]
    usd_legs = legs.filter(col("quote_id") == DOLLAR)
    buy_legs = usd_legs.select(*venue_key, "base_id", col("low").alias("buy_price"))
    sell_legs = usd_legs.select(
        *venue_key, col("base_id").alias("quote_id"), col("high").alias("bridge_price")
    )
    cross_legs = legs.filter(
        (col("quote_id") != DOLLAR) & (col("quote_id") != col("base_id"))
    )
    return (
        join_dimension(
            join_dimension(cross_legs, buy_legs, [*venue_key, "base_id"]),
            sell_legs,
            [*venue_key, "quote_id"],
        )
        .select(
            *venue_key,
            col("base_id").alias("asset_id"),
            col("quote_id").alias("bridge_id"),
            "buy_price",
            col("high").alias("cross_price"),
            "bridge_price",
            (col("high") * col("bridge_price") / col("buy_price")).alias("payout"),
        )
        .filter(col("payout") > min_payout)
    )


def venue_premium(spark: SparkSession, source: str) -> DataFrame:
    """Compare each venue's USD prices with the listed prices over the full history."""
    assets, _, markets = read_history(spark, source)
    quotes = get_usd_quotes(markets)
    listed_prices = get_listed_prices(assets, "listed")
    joined_prices = _salted_price_join(
        quotes, listed_prices, _plan_salts(assets, markets)
    )
    ratios = joined_prices.select(
        "venue_id",
        "asset_id",
        (col("price") / col("listed")).alias("ratio"),
        (col("price") > col("listed")).alias("is_above"),
    )
    agg_exprs = [
        count("*").alias("quote_count"),
        count_distinct("asset_id").alias("asset_count"),
        (count_if("is_above") / count("*")).alias("share_above"),
    ]
    return aggregate_with_median(
        materialize(ratios), ["venue_id"], "ratio", "median_ratio", agg_exprs
    ).select("venue_id", "quote_count", "asset_count", "median_ratio", "share_above")


def cross_venue_price(spark: SparkSession, source: str) -> DataFrame:
    """Compute the volume-weighted USD price and top venue's volume share per asset and batch."""
    markets = (
        get_usd_quotes(read_markets(spark, source), col("volume") > 0)
        .groupBy(*ASSET_BATCH_KEY, "venue_id", "quote_id")
        .agg(F.max(struct("volume", "price")).alias("busiest"))
    )
    venue_totals = markets.groupBy(*ASSET_BATCH_KEY, "venue_id").agg(
        F.sum("busiest.volume").alias("volume"),
        F.sum(col("busiest.price") * col("busiest.volume")).alias("weighted"),
    )
    total_volume = F.sum("volume")
    return venue_totals.groupBy("batch", "asset_id").agg(
        count("*").alias("venue_count"),
        total_volume.alias("total_volume"),
        (F.sum("weighted") / total_volume).alias("weighted_price"),
        (F.max("volume") / total_volume).alias("top_venue_share"),
    )


def clipped_consensus_price(
    spark: SparkSession, source: str, deviations: float = 2.5
) -> DataFrame:
    """Compute each asset's mean USD price and price range in the latest batch, excluding outliers.

    Iterative sigma clipping drops quotes more than ``deviations`` standard deviations from the
    mean until no outliers remain.
    """
    quotes = get_usd_quotes(read_snapshot(spark, source).markets)
    return sigma_clip(quotes, ["asset_id"], "price", deviations).select(
        "asset_id",
        col("value_count").alias("quote_count"),
        "kept_count",
        col("mean").alias("consensus_price"),
        col("low").alias("low_price"),
        col("high").alias("high_price"),
    )


def _salted_price_join(
    quotes: DataFrame, listed_prices: DataFrame, salt_plan: DataFrame
) -> DataFrame:
    """Join quotes to the listed price of the same asset and batch using a salted key.

    Joining on asset and batch spreads each market across all tasks, so partial aggregation in a
    later group-by on venue becomes less effective as the task count grows. Salting the asset id by
    batch group and venue group instead co-locates a market's rows within each batch group. Listed
    prices are replicated to every venue group.
    """

    def with_group_counts(df: DataFrame) -> DataFrame:
        return df.join(salt_plan, _hash_bucket("asset_id") == col("bucket"))

    base_salt = pmod(xxhash64("batch"), "batch_groups") * col("venue_groups")
    venue_group = pmod(xxhash64("venue_id"), "venue_groups")
    quotes = with_group_counts(quotes).withColumn("slice", base_salt + venue_group)
    listed_prices = with_group_counts(listed_prices).select(
        "asset_id",
        explode(sequence(base_salt, base_salt + col("venue_groups") - 1)).alias(
            "slice"
        ),
        col("batch").alias("listed_batch"),
        "listed",
    )
    # Use a range predicate because an equality would add the batch to the shuffle key.
    same_batch = col("batch").between(col("listed_batch"), col("listed_batch"))
    return join_dimension(
        quotes, listed_prices, ["asset_id", "slice"], condition=same_batch
    )


def _plan_salts(raw_assets: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Compute ``venue_groups`` and ``batch_groups`` per ``bucket`` of listed and traded assets.

    Assets with many markets get more venue groups. Venue groups cannot split a single venue's rows,
    so assets skewed toward one venue also get more batch groups.
    """

    def estimate_group_count(market_count: Column) -> Column:
        return (
            floor(try_divide(market_count, count("asset_id")) / _MARKETS_PER_SALT) + 1
        )

    # Estimate skew by hashing venues to +1 or -1: the signs cancel out unless one venue dominates.
    sign = when(F.hash("raw_venue_id") < 0, -1).otherwise(1).alias("sign")
    listings = parse_assets(raw_assets).select(
        _hash_bucket("asset_id").alias("bucket"), "asset_id"
    )
    markets = parse_markets(raw_markets).select(
        _hash_bucket("base_id").alias("bucket"), sign
    )
    min_batch_groups = get_common_batches(raw_assets).count() // _BATCHES_PER_SALT + 1
    return materialize(
        union_by_name([listings, markets])
        .groupBy("bucket")
        .agg(
            estimate_group_count(count("sign")).alias("venue_groups"),
            (estimate_group_count(F.abs(F.sum("sign"))) * min_batch_groups).alias(
                "batch_groups"
            ),
        )
        .dropna()
    )


def _hash_bucket(asset_col: str) -> Column:
    return F.hash(asset_col).bitwiseAND((1 << _BUCKET_BITS) - 1)
