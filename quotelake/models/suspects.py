"""Anomaly detection that separates feed errors from real opportunities in new quotes.

Each quote is compared with two baselines, both of which exclude the quote itself. Its *gap* is the
log ratio of its price to the median price of its peers in the batch: the other markets of the same
pair, and the listed price. Its *move* is the log ratio of its price to its market's recent median.

Errors are unlabelled, so both deviations are modelled as a two-component mixture. Valid quotes
follow a Student's t-distribution around the market's median, whose heavy tails allow for real
dislocations. Errors follow a wide Cauchy distribution that is the same for every market. The error
rate is estimated from historical data, separately for quotes whose volume is also an outlier.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    rint,
    size,
    sort_array,
    when,
    zeroifnull,
)

from quotelake.functions.clock import to_utc
from quotelake.functions.columns import all_not_null
from quotelake.functions.market import DOLLAR, normalize_currency
from quotelake.models.training import DEFAULT_CUTOFF
from quotelake.operators.joins import join_dimension
from quotelake.operators.robust import GROUP_LIMIT, with_group_median
from quotelake.operators.shaping import union_by_name
from quotelake.sources.raw import RawTables, read_history
from quotelake.sources.typed import (
    MARKET_KEY,
    get_listed_prices,
    get_priced_markets,
    parse_markets,
)
from quotelake.workspace import materialize, materialize_with_count

_OBSERVATION_KEY = [*MARKET_KEY, "batch"]
_PAIR_BATCH_KEY = ["base_id", "currency", "batch"]
_BASELINE_COLUMNS = {"gap": "fair_level", "move": "recent_level"}
_MARKET_STATS_COLUMNS = [
    "history_count",
    "usual_volume",
    *[
        column
        for name in _BASELINE_COLUMNS
        for column in (f"usual_{name}", f"{name}_scatter")
    ],
]
# A market's recent price is its rolling median over this many preceding batches.
_RECENT_BATCHES = 3

# Defaults used when there is no historical data.
_DEFAULT_DISPERSION = {"gap": 0.005, "move": 0.03}
_DEFAULT_ERROR_RATE = 0.005
# Lower bound on a market's dispersion, however stable its history was.
_MIN_DISPERSION = 0.0005
# From this many quotes on, a market's own dispersion outweighs the cross-market median.
_MIN_HISTORY_COUNT = 5
# A volume is an outlier if it differs from the market's median by more than this factor.
_VOLUME_OUTLIER_FACTOR = 10
# Candidate error rates for the grid search, from 0.5 down to about 1e-5.
_ERROR_RATE_GRID = [0.5 / 1.5**step for step in range(28)]


def score_suspect_quotes(
    spark: SparkSession, source: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score every market row from ``cutoff`` on with the probability that it is a feed error.

    ``reason`` gives the basis of the score: ``peers``, ``own_history`` for a quote without peers,
    ``no_evidence``, or one of the definite errors ``missing_id``, ``unreadable_price`` and
    ``price_not_positive``. A quote with one peer must deviate from both baselines to score high, as
    the peer itself may be wrong. A market without history uses the cross-market median dispersion.
    """
    history = read_history(spark, source)
    is_new = col("batch") >= to_utc(cutoff)
    observations = _with_recent_log_prices(_build_observations(history))
    observations = materialize(_with_market_stats(observations, ~is_new))
    training = observations.filter(~is_new)
    # Select one row per market: only its first observation has a null recent_level.
    market_stats = training.filter(isnull("recent_level")).select(
        *MARKET_KEY, *_MARKET_STATS_COLUMNS
    )
    median_dispersions = _compute_median_dispersions(market_stats)
    error_rates = _estimate_error_rates(
        _with_likelihood_ratio(_with_deviations(training), median_dispersions)
    )

    baselines = observations.filter(is_new).select(
        *_OBSERVATION_KEY, *_BASELINE_COLUMNS.values(), "peer_count"
    )
    quotes = join_dimension(
        parse_markets(history.markets).filter(is_new),
        baselines,
        _OBSERVATION_KEY,
        "left",
    )
    quotes = join_dimension(quotes, market_stats, MARKET_KEY, "left").fillna(
        0, ["history_count"]
    )
    prior = when(col("odd_volume"), error_rates[True]).otherwise(error_rates[False])
    error_weight = prior * col("evidence")
    validation_error = (
        when(~all_not_null(*MARKET_KEY), "missing_id")
        .when(isnull("price"), "unreadable_price")
        .when(col("price") <= 0, "price_not_positive")
    )
    score_basis = when(isnotnull("gap"), "peers").when(isnotnull("move"), "own_history")
    probability = when(
        validation_error.isNull(), error_weight / (error_weight + 1 - prior)
    ).otherwise(1.0)
    return _with_likelihood_ratio(
        _with_deviations(quotes.withColumn("level", log("price"))), median_dispersions
    ).select(
        "batch",
        col("base_id").alias("asset_id"),
        "venue_id",
        "quote_id",
        "price",
        "volume",
        "history_count",
        "gap",
        "usual_gap",
        "move",
        "usual_volume",
        "odd_volume",
        coalesce(validation_error, score_basis, lit("no_evidence")).alias("reason"),
        probability.alias("error_probability"),
    )


def _build_observations(history: RawTables) -> DataFrame:
    """Return one row per priced market and batch, with its log price ``level`` and peer median.

    Deduplication and the peer comparison share one shuffle by pair. Skewed pair/batch keys are
    never moved to a single partition; they get the same result from aggregations and joins.
    """
    quotes = get_priced_markets(history.markets).select(
        *_OBSERVATION_KEY,
        normalize_currency("quote_id").alias("currency"),
        log("price").alias("level"),
        "volume",
    )
    pairs = materialize(quotes.groupBy(*_PAIR_BATCH_KEY).count())
    skewed_keys, n_skewed_keys = materialize_with_count(
        pairs.filter(col("count") >= GROUP_LIMIT)
    )
    prices = union_by_name([quotes, _compute_implied_log_prices(pairs, history.assets)])

    def deduplicate(df: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("level", "volume")]
        return df.groupBy(*_OBSERVATION_KEY, "currency").agg(*max_exprs)

    # Leave-one-out median: the group median if a peer has that value, else the next level past it.
    level, median, below, above = map(col, ("level", "median", "below", "above"))
    median_stats = {
        "at_median": count_if(level == median),
        "below": F.max(when(level < median, level)),
        "above": F.min(when(level > median, level)),
    }
    peer_median = (
        when(col("at_median") > (level == median).cast("int"), median)
        .when(level < median, above)
        .when(
            (level > median) | above.isNull() | (level - below < above - level), below
        )
        .otherwise(above)
    )

    unskewed = (
        join_dimension(prices, skewed_keys, _PAIR_BATCH_KEY, "left_anti")
        if n_skewed_keys
        else prices
    )
    unskewed = deduplicate(unskewed.repartition(*_PAIR_BATCH_KEY))
    pair_window = Window.partitionBy(*_PAIR_BATCH_KEY)
    with_stats = with_group_median(
        unskewed, _PAIR_BATCH_KEY, "level", "median", group_limit=None
    )
    with_stats = with_stats.withColumns(
        {name: stat.over(pair_window) for name, stat in median_stats.items()}
    )
    if n_skewed_keys:
        skewed = materialize(
            deduplicate(
                join_dimension(prices, skewed_keys, _PAIR_BATCH_KEY, "left_semi")
            )
        )
        skewed = materialize(
            with_group_median(skewed, _PAIR_BATCH_KEY, "level", "median", GROUP_LIMIT)
        )
        agg_exprs = [stat.alias(name) for name, stat in median_stats.items()]
        skewed = join_dimension(
            skewed, skewed.groupBy(*_PAIR_BATCH_KEY).agg(*agg_exprs), _PAIR_BATCH_KEY
        )
        with_stats = union_by_name([with_stats, skewed])
    return with_stats.filter(isnotnull("venue_id")).select(
        *_OBSERVATION_KEY,
        "level",
        "volume",
        peer_median.alias("fair_level"),
        (col("group_size") - 1).alias("peer_count"),
    )


def _compute_implied_log_prices(pairs: DataFrame, raw_assets: DataFrame) -> DataFrame:
    """Compute the log price implied by the listed USD prices for each traded pair."""
    listed_prices = get_listed_prices(raw_assets).select(
        "asset_id", "batch", log("price")
    )
    is_usd = col("currency") == DOLLAR
    rates = listed_prices.toDF("currency", "batch", "paid")
    cross_pairs = join_dimension(pairs.filter(~is_usd), rates, ["currency", "batch"])
    pairs = union_by_name(
        [pairs.filter(is_usd).withColumn("paid", lit(0.0)), cross_pairs]
    )
    pairs = join_dimension(
        pairs, listed_prices.toDF("base_id", "batch", "bought"), ["base_id", "batch"]
    )
    return pairs.select(*_PAIR_BATCH_KEY, (col("bought") - col("paid")).alias("level"))


def _with_recent_log_prices(observations: DataFrame) -> DataFrame:
    lookback_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy("batch")
        .rowsBetween(-_RECENT_BATCHES, -1)
    )
    recent = sort_array(collect_list("level").over(lookback_window))
    return observations.withColumn(
        "recent_level", get(recent, (size(recent) / 2).cast("int"))
    )


def _with_deviations(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: col("level") - col(baseline)
            for name, baseline in _BASELINE_COLUMNS.items()
        }
    )


def _with_market_stats(observations: DataFrame, is_training: Column) -> DataFrame:
    """Add each market's historical medians and dispersions, using quartiles to resist past errors.

    Window functions reuse the shuffle for ``recent_level`` and avoid a join back to the history.
    """
    market_window = Window.partitionBy(*MARKET_KEY)

    def compute_quantiles(name: str, probabilities: float | list[float]) -> Column:
        return percentile_approx(
            when(is_training, col(name)), probabilities, 1000
        ).over(market_window)

    window_stats = {"history_count": count_if(is_training).over(market_window)}
    window_stats["usual_volume"], derived_stats = compute_quantiles("volume", 0.5), {}
    for name in _BASELINE_COLUMNS:
        window_stats[f"{name}_quartiles"] = compute_quantiles(name, [0.25, 0.5, 0.75])
        q1, median, q3 = (col(f"{name}_quartiles")[i] for i in range(3))
        derived_stats |= {f"usual_{name}": median, f"{name}_scatter": (q3 - q1) / 2}
    with_stats = (
        _with_deviations(observations)
        .withColumns(window_stats)
        .withColumns(derived_stats)
    )
    return with_stats.select(*observations.columns, *_MARKET_STATS_COLUMNS)


def _compute_median_dispersions(market_stats: DataFrame) -> dict[str, float]:
    medians = [
        coalesce(percentile_approx(f"{name}_scatter", 0.5), lit(default)).alias(name)
        for name, default in _DEFAULT_DISPERSION.items()
    ]
    return (
        market_stats.filter(col("history_count") >= _MIN_HISTORY_COUNT)
        .select(medians)
        .first()
        .asDict()
    )


def _with_likelihood_ratio(
    quotes: DataFrame, median_dispersions: Mapping[str, float]
) -> DataFrame:
    """Add ``evidence``, the likelihood ratio of a quote's price being an error versus valid."""
    count = col("history_count")

    def compute_ratio(name: str) -> Column:
        weight = count / (count + _MIN_HISTORY_COUNT)
        market_dispersion = col(f"{name}_scatter")
        blended = coalesce(
            weight * market_dispersion + (1 - weight) * median_dispersions[name],
            lit(median_dispersions[name]),
        )
        scale = greatest(blended, lit(_MIN_DISPERSION))
        deviation = col(name) - zeroifnull(f"usual_{name}")
        student_density = F.pow(2 + F.pow(deviation / scale, 2), -1.5) / scale
        cauchy_density = 1 / (math.pi * (1 + deviation * deviation))
        return cauchy_density / student_density

    gap_ratio, move_ratio = map(compute_ratio, _BASELINE_COLUMNS)
    ratio = when(col("peer_count") > 1, gap_ratio).otherwise(
        least(gap_ratio, move_ratio)
    )
    volume_deviation = F.abs(_log_volume("volume") - _log_volume("usual_volume"))
    is_volume_outlier = (count > 0) & (
        volume_deviation > math.log(_VOLUME_OUTLIER_FACTOR)
    )
    return quotes.withColumns(
        {"evidence": coalesce(ratio, lit(1.0)), "odd_volume": is_volume_outlier}
    )


def _estimate_error_rates(quotes: DataFrame) -> dict[bool, float]:
    """Estimate maximum-likelihood error rates for outlier and normal volumes in a single pass."""
    # The estimate depends only on the likelihood ratio, so bucket quotes by it and use the counts.
    ratio_bucket = exp(rint(log("evidence") * 10) / 10).alias("evidence")
    log_likelihoods = (
        quotes.groupBy("odd_volume", ratio_bucket)
        .count()
        .withColumn("rate", explode(lit(_ERROR_RATE_GRID)))
        .groupBy("odd_volume", "rate")
        .agg(
            F.sum(col("count") * log1p(col("rate") * (col("evidence") - 1))).alias(
                "fit"
            )
        )
    )
    best_rates = dict(
        log_likelihoods.groupBy("odd_volume").agg(max_by("rate", "fit")).collect()
    )
    base_rate = best_rates.get(False, _DEFAULT_ERROR_RATE)
    return {False: base_rate, True: max(base_rate, best_rates.get(True, base_rate))}


def _log_volume(name: str) -> Column:
    return log1p(greatest(name, lit(0.0)))
