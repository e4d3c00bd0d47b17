"""Train a binary classifier and evaluate it using a time-based train/test split."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit

from quotelake.functions.clock import to_utc
from quotelake.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

# Models train on batches before this timestamp and score batches at or after it.
DEFAULT_CUTOFF = datetime(2018, 11, 8, tzinfo=timezone.utc)

# L2 penalty weight, expressed as a number of examples so it decreases as the training set grows.
_REGULARIZATION_EXAMPLES = 5


@dataclass(frozen=True)
class ClassificationProblem:
    """Labelled examples and the feature, label and baseline definitions for a classifier.

    Each example has a ``batch``, the ``outcome_batch`` in which its boolean ``label`` became
    known, and a ``baseline`` score column for ranking without a model. ``features`` must be
    non-null and must not use data from after ``batch``.
    """

    examples: DataFrame
    label: str
    baseline: str
    features: Mapping[str, Column]


class EvaluationMetrics(NamedTuple):
    """Holdout metrics for a model and its baseline; undefined metrics are ``None``.

    The baseline uses the problem's baseline column for ROC AUC, and the training set's positive
    rate as a constant prediction for mean squared error.
    """

    training_count: int
    held_out_count: int
    roc_area: float | None
    baseline_roc_area: float | None
    squared_error: float | None
    baseline_squared_error: float | None


def train_and_predict(
    problem: ClassificationProblem, cutoff: datetime
) -> tuple[DataFrame, EvaluationMetrics]:
    """Fit a logistic regression and predict ``probability`` for examples at or after ``cutoff``.

    Only examples whose outcome was known before the cutoff are used for training. The prediction
    falls back to the positive rate if the training set has one class, or to 0.5 if it is empty.
    """
    cutoff = to_utc(cutoff)
    output_cols = ["batch", "asset_id", problem.baseline, problem.label]
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in problem.features.items()
    ]
    label = col(problem.label).cast("double").alias("label")
    examples_df = materialize(
        problem.examples.select(*output_cols, "outcome_batch", *feature_cols, label)
    )
    training_df = examples_df.filter(col("outcome_batch") < cutoff)

    training_count, positive_rate = training_df.select(
        F.count("*"), avg("label")
    ).first()
    prior = lit(positive_rate if training_count else 0.5)
    has_both_classes = training_count and 0 < positive_rate < 1
    probability = (
        _fit_logistic_model(training_df, list(problem.features), training_count)
        if has_both_classes
        else prior
    )
    predictions_df = examples_df.filter(col("batch") >= cutoff).withColumn(
        "probability", probability
    )
    metrics = EvaluationMetrics(
        training_count, *_evaluate_predictions(predictions_df, problem.baseline, prior)
    )
    return predictions_df.select(*output_cols, "probability"), metrics


def _fit_logistic_model(
    training_df: DataFrame, feature_cols: list[str], training_count: int
) -> Column:
    """Fit the model and return it as a column expression, so scoring stays within codegen."""
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_EXAMPLES / training_count, tol=1e-4
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    weights = dict(zip(feature_cols, map(float, model.coefficients)))
    logger.info("Fitted the weights %s to %d examples", weights, training_count)
    log_odds = (
        sum(col(name) * weight for name, weight in weights.items()) + model.intercept
    )
    return 1 / (1 + exp(-log_odds))


def _evaluate_predictions(
    predictions_df: DataFrame, baseline_col: str, prior: Column
) -> tuple:
    """Return the holdout count, model and baseline ROC AUC, then model and baseline MSE."""
    mse_exprs = [
        avg(F.pow(prediction - col("label"), 2))
        for prediction in (col("probability"), prior)
    ]
    count, positive_rate, *mse_values = predictions_df.select(
        F.count("*"), avg("label"), *mse_exprs
    ).first()

    def compute_roc_auc(score_col: str) -> float | None:
        if not count or positive_rate in (0, 1):
            return None
        return BinaryClassificationEvaluator(
            rawPredictionCol=score_col, numBins=0
        ).evaluate(predictions_df)

    auc_values = run_concurrently(
        predictions_df.sparkSession, compute_roc_auc, ["probability", baseline_col]
    )
    return count, *auc_values, *mse_values
