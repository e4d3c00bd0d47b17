"""Document quality filtering based on text statistics and per-language perplexity.

Noise has unusually high perplexity for its language, while templates and heavily formatted lists
have unusually low perplexity. Each language therefore has an accepted band for per-byte perplexity
and another for per-word perplexity, and documents outside either are rejected. The bands are
derived from the language's quartiles, so they reject nothing in a corpus without outliers. Each
group of exact or near duplicates counts as one document in both the bands and the model. Otherwise
the model would memorise the duplicated text, and the group would skew a quartile downwards.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnull,
    least,
    lit,
    percentile,
    struct,
)

from quotelake.llm.batches import Batches, Words, factorize, split_batches, split_words
from quotelake.llm.corpus import IDENTITY_FIELD, identity, text_or_empty
from quotelake.llm.kneser_ney import KneserNeyModel
from quotelake.llm.minhash import (
    find_duplicate_texts,
    find_shared_keys,
    compute_sketches,
)
from quotelake.operators.joins import join_dimension, split_by_bloom_filter
from quotelake.workspace import materialize

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UNITS = ("byte", "word")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    On a log scale, each perplexity band extends ``fence`` interquartile ranges below Q1 and above
    Q3. It always includes perplexities within a factor of ``tolerance`` of the median, since it
    would otherwise collapse for a language with few distinct texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 2.5
    tolerance: float = 1.05


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``identity("lang")``, ``lang`` and text statistics.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once.
    """
    count_fields = [f"{name} long" for name in _COUNT_COLUMNS]
    schema = ", ".join([IDENTITY_FIELD, "lang string", *count_fields])
    texts = docs.select(identity("lang"), col("lang").cast("string"), text_or_empty())
    return texts.mapInArrow(_compute_batch_counts, schema)


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Find MinHash keys shared by distinct texts in a language, as ``key`` and ``content`` hash.

    When fitting and evaluating on the same documents, compute this once and pass it to both steps.
    """
    texts = docs.select(_content_hash(), col("lang").cast("string"), text_or_empty())
    sketches = materialize(
        texts.mapInArrow(
            _sketch_batches, "content long, lang string, sketch array<long>"
        )
    )
    return materialize(find_shared_keys(sketches, within="lang"))


def fit_quality_model(
    docs: DataFrame, order: int = 5, near_copies: DataFrame | None = None
) -> KneserNeyModel:
    """Fit a model that covers every n-gram in ``docs`` but counts each duplicate group as one text.

    Only candidate duplicates are shuffled, and only once. Other texts are counted in place.
    """
    near_copies = find_near_duplicates(docs) if near_copies is None else near_copies
    texts = docs.select("doc_id", _content_hash(), "lang", text_or_empty())
    near_dup_hashes = materialize(find_duplicate_texts(near_copies))
    exact_dup_hashes = (
        texts.groupBy("content").count().filter(col("count") > 1).select("content")
    )
    candidates, unique = split_by_bloom_filter(
        texts, materialize(exact_dup_hashes.union(near_dup_hashes)), "content"
    )
    near_dup_flags = near_dup_hashes.withColumn("follows", lit(True))
    deduplicated = materialize(
        candidates.dropDuplicates(["content"]).join(near_dup_flags, "content", "left")
    )
    representatives = unique.unionByName(
        deduplicated.filter(isnull("follows")).drop("follows")
    )
    return KneserNeyModel.fit(
        representatives, order, variants=deduplicated.filter("follows")
    )


def judge_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    rules: QualityRules = QualityRules(),
    near_copies: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, quality flags, perplexities and bands.

    See :func:`compute_text_counts` for the statistics. ``base_failed`` flags texts that are too
    short or too repetitive, including all empty texts. These are excluded when computing the bands,
    so a language with only such texts has no bands. A row is ``kept`` if it passes the base checks
    and falls within both bands. A null ``lang`` is treated as a separate language. Each duplicate
    group contributes to the bands once, but every row is evaluated on its own perplexities.
    """
    log_perplexities = {
        "byte": -col("log10_probability") / col("n_predicted"),
        "word": -col("log10_probability") / (col("n_words") + 1),
    }
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    scored_docs = materialize(
        join_dimension(
            compute_text_counts(docs), model.score(docs), ["identity"]
        ).withColumns(
            {"language": struct("lang"), "base_failed": base_failed, **log_perplexities}
        )
    )
    valid_docs = scored_docs.filter(~col("base_failed"))
    distinct_docs = valid_docs.select(
        "identity.content", "language", *_UNITS
    ).dropDuplicates(["content"])
    near_copies = find_near_duplicates(docs) if near_copies is None else near_copies
    valid_near_dups = near_copies.join(
        distinct_docs.select("content"), "content", "left_semi"
    )
    representatives = distinct_docs.join(
        find_duplicate_texts(valid_near_dups), "content", "left_anti"
    )
    bands = materialize(
        representatives.groupBy("language").agg(
            *[_perplexity_band(unit, rules) for unit in _UNITS]
        )
    )

    passes_filter = ~col("base_failed")
    perplexity_cols = []
    for unit in _UNITS:
        low = col(f"{unit}_band")[0]
        high = col(f"{unit}_band")[1]
        passes_filter &= col(unit).between(low, high)
        for name, log10 in {"perplexity": col(unit), "low": low, "high": high}.items():
            perplexity_cols.append(F.pow(10, log10).alias(f"{unit}_{name}"))
    return join_dimension(scored_docs, bands, ["language"], "left").select(
        "identity.doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_filter.alias("kept"),
        "lang",
        *perplexity_cols,
    )


def _content_hash() -> Column:
    return identity("lang")["content"].alias("content")


def _perplexity_band(unit: str, rules: QualityRules) -> Column:
    """Build an aggregate expression for the lower and upper bounds on log10 perplexity.

    Rounding leaves a few thousand distinct values, so exact quartiles need only small histograms.
    """
    quartiles = percentile(F.round(unit, 3), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[i] for i in range(3))
    iqr_margin = rules.fence * (q3 - q1)
    min_margin = F.log10(lit(rules.tolerance))
    low = least(q1 - iqr_margin, median - min_margin)
    return array(low, greatest(q3 + iqr_margin, median + min_margin)).alias(
        f"{unit}_band"
    )


def _sketch_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sketches = compute_sketches(split_words(batch["text"]))
        yield batch.drop_columns("text").append_column("sketch", sketches)


def _compute_batch_counts(batches: Batches) -> Batches:
    for batch in split_batches(batches, piece_bytes=1 << 18):
        words, texts = (
            split_words(batch["text"]),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        counts = (
            words.counts,
            np.bincount(words.owners, pc.utf8_length(words.values), len(batch)),
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            np.bincount(
                words.owners[_repeated_trigram_mask(words)], minlength=len(batch)
            ),
        )
        columns = [
            batch["identity"],
            batch["lang"],
            *[np.array(n, np.int64) for n in counts],
        ]
        yield pa.record_batch(columns, ["identity", "lang", *_COUNT_COLUMNS])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text.

    Word IDs are distinct across texts, so a trigram that spans two texts never repeats.
    """
    n = len(words.owners)
    unigram_ids = factorize(words.owners * n + factorize(words.values)[0])[0]
    bigram_ids = factorize(unigram_ids[:-1] * n + unigram_ids[1:])[0]
    trigram_ids = factorize(bigram_ids[:-1] * n + unigram_ids[2:])[0]
    mask = np.zeros(n, bool)
    mask[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    return mask
