"""Cluster assets into peer groups by market cap, turnover and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, isnotnull, lit, log, stddev_pop

from quotelake.sources.raw import read_assets
from quotelake.sources.typed import parse_assets
from quotelake.workspace import run_concurrently, materialize

_FEATURES = ("log_cap", "log_turnover", "abs_change")
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
# Effectively unlimited: Spark needs a limit, but each step lowers the cost, so k-means converges.
_MAX_ITERATIONS = 2**31 - 1
# A feature with a smaller standard deviation is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def segment_assets(
    spark: SparkSession, source: str, segments: int = 4, starts: int = 3
) -> DataFrame:
    """Cluster assets by their mean log market cap, log turnover and absolute change, with k-means.

    Features are standardised first. The lowest-cost model of ``starts`` initialisations is kept,
    and its segments are numbered in ascending order of market cap.
    """
    filters = (col("cap") > 0, col("volume") > 0, isnotnull("change"))
    assets = materialize(
        parse_assets(read_assets(spark, source), *filters)
        .groupBy("asset_id")
        .agg(
            avg(log("cap")).alias("log_cap"),
            avg(log("volume") - log("cap")).alias("log_turnover"),
            avg(F.abs("change")).alias("abs_change"),
        )
    )
    features = _standardise_features(assets)
    if not features or segments < 2:
        return assets.withColumn("segment", lit(0))
    points = assets.withColumn("features", array_to_vector(array(*features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(points)

    candidates = run_concurrently(spark, fit, range(starts))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(points).select(*assets.columns, segment)


def _standardise_features(assets: DataFrame) -> list[Column]:
    """Return the non-constant features, each scaled to zero mean and unit variance."""
    stats = assets.select([array(avg(name), stddev_pop(name)) for name in _FEATURES])
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, stats.first())
        if stddev is not None and stddev > _MIN_STDDEV
    ]
