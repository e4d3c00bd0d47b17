"""Toxicity scoring based on the weight of a text's abusive clauses.

The grammar in ``abuse_grammar`` works without training. Labelled documents improve it in two ways:
they extend its lexicon with corpus-specific insults, and they calibrate weights to probabilities.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra
columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.abuse_grammar import (
    DOUBTFUL,
    INSULT,
    STEM_LENGTHS,
    AbuseScorer,
    tokenize,
)
from quotelake.llm.batches import Batches, split_batches
from quotelake.llm.corpus import text_or_empty
from quotelake.operators.shaping import filter_without_pushdown
from quotelake.workspace import materialize

THRESHOLD = 0.7

# Without labels, one untargeted insult scores 0.37, two score 0.82, and a targeted insult 0.95.
_DEFAULT_CALIBRATION = (-4.0, 5.0, 0.0)
# Strength of the L2 regularisation towards the default calibration.
_PRIOR_PRECISION = 0.25
# Minimum fraction of a term's occurrences in toxic texts to tag it DOUBTFUL or INSULT.
_DOUBTFUL_SHARE, _INSULT_SHARE = 0.7, 0.85
# A stem must occur in this many distinct toxic words, or "pathetic" alone would flag "path".
_MIN_FORMS_PER_STEM = 3
# Length of a typical remark. Density is weight per remark, with add-one smoothing of the count.
_REMARK_CHARACTERS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``terms``, and logistic coefficients for 1, log(1 + weight) and log(1 + density)."""

    terms: Mapping[str, str] = field(default_factory=dict)
    calibration: tuple[float, float, float] = _DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 10_000,
    ) -> ToxicityModel:
        """Learn up to ``max_terms`` terms from up to ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``toxic``; rows with nulls are ignored. Examples are sampled
        by id hash. An id with conflicting labels is toxic, and only one text is used per id.
        Returns the default model unless both classes are present.
        """
        any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
        doc_labels = (
            labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
        )
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        texts = docs.select("doc_id", text_or_empty()).join(
            broadcast(sampled), "doc_id"
        )
        examples = materialize(
            texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        if examples.select("toxic").distinct().count() < 2:
            return cls()
        terms = _learn_terms(examples, max_terms)
        weighted = examples.select(
            "toxic", _abuse_weight(terms), F.length("text").alias("length")
        )
        is_toxic, *features = weighted.select("toxic", *_features()).toArrow().columns
        return cls(terms, _calibrate(np.column_stack(features), is_toxic.to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, abuse ``weight`` and toxicity ``score`` from 0 to 1.

        The score depends only on the text. Empty text scores the same as any non-abusive text.
        """
        return self._scored(docs, col("doc_id")).drop("length")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
        scored = self._scored(docs, struct("*").alias("row"))
        return filter_without_pushdown(scored, col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        weighted = docs.select(
            passthrough,
            _abuse_weight(self.terms),
            F.length(text_or_empty()).alias("length"),
        )
        log_odds = sum(
            coef * feature for coef, feature in zip(self.calibration, _features())
        )
        return weighted.withColumn("score", 1 / (1 + exp(-log_odds)))


def _abuse_weight(terms: Mapping[str, str]) -> Column:
    scorer = AbuseScorer(terms)

    @arrow_udf("double")
    def compute_weights(texts: pa.Array) -> pa.Array:
        return pa.array((scorer.weigh(text.as_py()) for text in texts), pa.float64())

    return compute_weights(text_or_empty()).alias("weight")


def _features() -> list[Column]:
    density = col("weight") / (1 + col("length") / _REMARK_CHARACTERS)
    return [lit(1.0), log1p("weight"), log1p(density)]


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, str]:
    """Return the words and stems that are significantly overrepresented in toxic texts.

    A word is counted once per distinct preceding word, so duplicates, near-duplicates and shared
    passages, which repeat the same bigrams, add no evidence.
    """
    bigrams = examples.mapInArrow(
        _extract_bigrams, "word string, after string, toxic boolean"
    ).distinct()
    word_counts = materialize(
        bigrams.groupBy("word").agg(
            count_if("toxic").alias("toxic"), count("*").alias("uses")
        )
    )
    n_words, n_toxic, n_total = word_counts.select(
        count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return {}
    stems = [
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in STEM_LENGTHS
    ]
    exploded = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    terms = exploded.groupBy("term").agg(
        count_if(col("toxic") > 0).alias("forms"),
        F.sum("toxic").alias("toxic"),
        F.sum("uses").alias("uses"),
    )
    terms = terms.filter(
        ~col("term").endswith("*") | (col("forms") >= _MIN_FORMS_PER_STEM)
    )

    def compute_partial_llr(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(observed / (expected_rate * col("uses"))))

    # Binomial log-likelihood ratio (LLR). About one word in n_words exceeds log(n_words) by chance.
    base_rate = n_toxic / n_total
    non_toxic_count = col("uses") - col("toxic")
    llr = compute_partial_llr(col("toxic"), base_rate) + compute_partial_llr(
        non_toxic_count, 1 - base_rate
    )
    toxic_share = col("toxic") / (col("uses") + 1)
    significant = terms.filter(
        (llr > np.log(n_words)) & (toxic_share > max(_DOUBTFUL_SHARE, base_rate))
    )
    symbol = when(toxic_share >= _INSULT_SHARE, INSULT).otherwise(DOUBTFUL)
    top_terms = significant.orderBy(llr.desc(), "term").limit(max_terms)
    return dict(top_terms.select("term", symbol).collect())


def _extract_bigrams(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        bigrams_by_label = {False: set(), True: set()}
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            bigrams_by_label[is_toxic].update(pairwise(["", *tokenize(text)]))
        for is_toxic, bigrams in bigrams_by_label.items():
            if bigrams:
                previous_words, words = map(list, zip(*bigrams))
                labels = [is_toxic] * len(bigrams)
                yield pa.record_batch(
                    {"word": words, "after": previous_words, "toxic": labels}
                )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with step halving."""
    prior_mean = np.array(_DEFAULT_CALIBRATION)

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ coefs)).sum()
        return log_loss + _PRIOR_PRECISION * np.square(coefs - prior_mean).sum() / 2

    coefs, step = prior_mean, np.ones(len(prior_mean))
    while np.abs(step).max() > 1e-7:
        probabilities = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (probabilities - labels) + _PRIOR_PRECISION * (
            coefs - prior_mean
        )
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior_mean)), gradient
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return tuple(coefs.round(5).tolist())
