"""Next-snapshot forecasts of wide-spread persistence and asset price trend."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    signum,
    tanh,
    zeroifnull,
)

from quotelake.analytics.spreads import (
    WIDE_SPREAD_THRESHOLD,
    compute_asset_spreads,
    filter_complete_batches,
)
from quotelake.functions.clock import to_utc
from quotelake.functions.numbers import gross_margin, positive_or_null
from quotelake.models.training import (
    DEFAULT_CUTOFF,
    ClassificationProblem,
    train_and_predict,
)
from quotelake.operators.shaping import create_single_row_df
from quotelake.sources.raw import RawTables, read_assets, read_history
from quotelake.sources.schemas import LONG, TIMESTAMP, DOUBLE, STRING
from quotelake.sources.tables import Dataset, TableSpec, columns
from quotelake.sources.typed import ASSET_BATCH_KEY, get_usd_quotes, parse_assets

logger = logging.getLogger(__name__)

# Spreads are capped at this value, since wider ones are no more likely to persist.
_AMPLE_SPREAD = 0.03
# A spread above this is usually caused by one bad price, which the next snapshot corrects.
_ABSURD_SPREAD = 0.25
# Typical size of a price move between snapshots.
_TYPICAL_MOVE = 0.02

FORECAST_QUALITY = TableSpec(
    name="forecast_quality",
    layer="operations",
    description="How each trained forecast did on the period that it had not seen.",
    schema=columns(
        ("label", STRING, "What was forecast"),
        ("cutoff", TIMESTAMP, "The end of the training period"),
        ("training_count", LONG, "Examples learned from"),
        ("held_out_count", LONG, "Examples measured on"),
        ("roc_area", DOUBLE, "Area under the ROC curve of the model"),
        ("baseline_roc_area", DOUBLE, "That of ranking by the present value alone"),
        ("squared_error", DOUBLE, "Mean squared error of the probabilities"),
        (
            "baseline_squared_error",
            DOUBLE,
            "That of always giving the training period's rate",
        ),
    ),
)


def predict_spread_persistence(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each wide spread from ``cutoff`` on persists to the next batch.

    The model's holdout metrics are logged and appended to ``forecast_quality``.
    """
    return _run_forecast(
        build_spread_persistence_problem(read_history(spark, source)),
        cutoff,
        Dataset(spark, location),
    )


def predict_next_trend(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of a positive next change, per asset and batch from ``cutoff`` on.

    The model's holdout metrics are logged and appended to ``forecast_quality``.
    """
    return _run_forecast(
        build_next_trend_problem(read_assets(spark, source)),
        cutoff,
        Dataset(spark, location),
    )


def build_spread_persistence_problem(history: RawTables) -> ClassificationProblem:
    """Build examples from wide spreads whose asset also has a spread in the next complete batch."""
    asset_window = Window.partitionBy("asset_id").orderBy("batch")
    is_wide = col("spread") >= WIDE_SPREAD_THRESHOLD
    spreads = filter_complete_batches(
        compute_asset_spreads(get_usd_quotes(history.markets)), history
    )
    examples = spreads.withColumns(
        {
            "outcome_batch": lead("batch").over(asset_window),
            "persisted": lead(is_wide).over(asset_window),
            "previous_spread": lag("spread", default=WIDE_SPREAD_THRESHOLD).over(
                asset_window
            ),
            "wide_share": count_if(is_wide).over(asset_window)
            / (count("*").over(asset_window) + 1),
        }
    ).filter(is_wide & (col("outcome_batch") == col("next_batch")))

    def log_capped_spread(column: str) -> Column:
        return log(least(column, lit(_AMPLE_SPREAD)) + WIDE_SPREAD_THRESHOLD / 10)

    features = {
        "width": log_capped_spread("spread"),
        "previous_width": log_capped_spread("previous_spread"),
        "is_absurd": col("spread") > _ABSURD_SPREAD,
        "log_quote_count": log("quote_count"),
        "share_wide_so_far": col("wide_share"),
    }
    return ClassificationProblem(
        examples, label="persisted", baseline="spread", features=features
    )


def build_next_trend_problem(raw_assets: DataFrame) -> ClassificationProblem:
    """Build examples from each asset's 24-hour changes that have a subsequent observation.

    The latest price move matters most, as it will still be inside the next 24-hour window.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("batch")
    examples = (
        parse_assets(raw_assets, isnotnull("change"))
        .groupBy(*ASSET_BATCH_KEY)
        .agg(
            F.max("change").alias("change_24h_pct"),
            positive_or_null(F.max("price")).alias("price"),
        )
        .withColumns(
            {
                "outcome_batch": lead("batch").over(asset_window),
                "next_up": lead("change_24h_pct").over(asset_window) > 0,
                "previous_change": lag("change_24h_pct", default=0.0).over(
                    asset_window
                ),
                "move": gross_margin("price", lag("price").over(asset_window)),
            }
        )
        .filter(isnotnull("outcome_batch"))
    )

    def signed_log1p(column: str) -> Column:
        return signum(column) * log1p(F.abs(column))

    features = {
        "change": signed_log1p("change_24h_pct"),
        "previous_change": signed_log1p("previous_change"),
        "latest_move": tanh(zeroifnull("move") / _TYPICAL_MOVE),
    }
    return ClassificationProblem(
        examples, label="next_up", baseline="change_24h_pct", features=features
    )


def _run_forecast(
    problem: ClassificationProblem, cutoff: datetime, dataset: Dataset
) -> DataFrame:
    predictions, metrics = train_and_predict(problem, cutoff)
    logger.info("Forecast of %s: %s", problem.label, metrics)
    report = create_single_row_df(
        dataset.spark, label=problem.label, cutoff=to_utc(cutoff), **metrics._asdict()
    )
    quality_table = dataset.table(FORECAST_QUALITY)
    quality_table.append(quality_table.stage(report))
    return predictions
