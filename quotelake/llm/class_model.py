"""A class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(word's class | classes of the history) * P(word | its class)

Each text is tokenized into ASCII-lowercased words followed by an end token. Classes are assigned by
exchange clustering: the most frequent words are clustered individually and the rest in suffix
buckets. Bucketed words that occur often enough are then reassigned based on their own neighbours,
while rarer and out-of-vocabulary words keep their bucket's class. Exact counts and class
assignments are kept at any vocabulary size: frequent words are broadcast and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    isnotnull,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.batches import (
    MEGABYTE,
    Batches,
    combine_counts,
    count_codes,
    factorize,
    split_batches,
    sizes_to_offsets,
    lookup_indices,
    raw_bytes,
    split_words,
)
from quotelake.llm.corpus import text_or_empty
from quotelake.llm.exchange import BOUNDARY, cluster_units, compute_move_gains
from quotelake.llm.tallies import aggregate_partition_counts
from quotelake.operators.joins import join_dimension
from quotelake.workspace import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_SUFFIX_BYTES = 3
_PAIR_COUNTS_SCHEMA = "pair long, count long"


@dataclass(frozen=True)
class ClassSettings:
    """Model hyperparameters. These alone bound how much data is collected and broadcast.

    Up to ``own_words`` words with at least ``own_count`` occurrences are clustered individually,
    and the rest in ``endings`` suffix buckets, until the relative perplexity improvement per pass
    falls below ``tolerance``. Any other word that reaches ``own_count`` then moves to its best class.
    ``added_count`` is the additive smoothing constant for words within a class. ``prior_count`` is
    the weight, in pseudo-counts, of the lower-order prior for class n-grams. ``broadcast_bytes``
    limits the size of the frequent-word table.
    """

    classes: int = 64
    order: int = 3
    tolerance: float = 0.01
    own_words: int = 8192
    own_count: int = 10
    endings: int = 1021
    added_count: float = 0.1
    prior_count: float = 256.0
    broadcast_bytes: int = 12 * MEGABYTE

    def __post_init__(self) -> None:
        if self.classes < 2 or self.order < 1 or self.classes**self.order > 1 << 24:
            raise ValueError(
                "a model needs two classes or more, and at most 2**24 class n-grams"
            )

    @property
    def n_units(self) -> int:
        """Number of clustering units: the end token, suffix buckets and individual words."""
        return 1 + self.endings + self.own_words


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based language model.

    ``vocabulary`` has every training ``word`` and its ``count``; ``frequent`` is a broadcast of its
    top rows. ``placed`` overrides the suffix bucket's class for reassigned words and is otherwise
    null. ``classes`` maps units to classes, and ``transitions`` holds P(class | history).
    ``class_tokens`` and ``class_words`` count each class's tokens and distinct words.
    """

    settings: ClassSettings
    vocabulary: DataFrame
    frequent: Broadcast
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ClassSettings = ClassSettings()
    ) -> ClassModel:
        """Fit the model on all tokens in ``docs``. Empty input gives uniform class probabilities."""
        texts = docs.select(text_or_empty())
        n_units = settings.n_units
        n_classes = settings.classes
        word_counts = texts.mapInArrow(_count_words, "word string, count long")
        vocabulary = materialize(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        broadcast = docs.sparkSession.sparkContext.broadcast
        top_words = broadcast(
            _collect_frequent_words(vocabulary, settings.broadcast_bytes)
        )

        def encode_bigrams(batches: Batches) -> Iterator[np.ndarray]:
            for tokens in _tokenize_batches(batches):
                units = _map_words_to_units(tokens.distinct, top_words.value, settings)
                units = units.astype(np.min_scalar_type(n_units**2))[tokens.numbers]
                yield np.roll(units, 1) * n_units + units

        def count_class_ngrams(batches: Batches, counts: np.ndarray) -> None:
            for tokens in _tokenize_batches(batches):
                class_ids = _lookup_token_classes(
                    tokens, frequent.value, classes, settings
                )
                np.add.at(
                    counts.reshape(-1),
                    _class_ngram_indices(tokens, class_ids, settings),
                    1.0,
                )

        def count_class_members(batches: Batches, counts: np.ndarray) -> None:
            for batch in batches:
                class_ids = classes[
                    _map_words_to_units(batch["word"], frequent.value, settings)
                ]
                class_ids = _apply_class_overrides(class_ids, batch["placed"])
                counts += [
                    np.bincount(class_ids, w, n_classes) for w in (batch["count"], None)
                ]

        pairs = texts.mapInArrow(
            lambda it: count_codes(encode_bigrams(it), "pair"), _PAIR_COUNTS_SCHEMA
        )
        # Pairs are pre-aggregated per task, so a map-side hash aggregate would only waste memory.
        bigrams = (
            pairs.repartition("pair").groupBy("pair").agg(F.sum("count").alias("count"))
        )
        first = call_function("div", "pair", lit(n_units))
        second = col("pair") % n_units
        bigrams = bigrams.withColumns({"first": first, "second": second})
        classes, class_bigrams = cluster_units(
            bigrams, n_units, n_classes, settings.tolerance
        )
        overrides = _reassign_word_classes(
            texts, top_words, classes, class_bigrams, settings
        )
        vocabulary = materialize(vocabulary.join(overrides, "word", "left"))
        top_words.unpersist()
        frequent = broadcast(
            _collect_frequent_words(vocabulary, settings.broadcast_bytes)
        )
        texts = _join_rare_word_classes(texts, vocabulary, frequent)
        ngrams = aggregate_partition_counts(
            texts, count_class_ngrams, (n_classes,) * settings.order
        )
        class_sizes = aggregate_partition_counts(
            vocabulary, count_class_members, (2, n_classes)
        )
        transitions = _smooth_counts(ngrams, settings.prior_count)
        return cls(settings, vocabulary, frequent, classes, transitions, *class_sizes)

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        queries = pa.array(words, pa.string())
        units = _map_words_to_units(queries, self.frequent.value, self.settings)
        query_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": queries})
        )
        matches = self.vocabulary.join(query_df, "word", "left_semi").toArrow()
        overrides = matches["placed"].take(
            pc.index_in(queries, matches["word"].combine_chunks())
        )
        return _apply_class_overrides(self.classes[units], overrides).tolist()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, log10 probability ``score`` and per-token ``perplexity``.

        Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the
        log10 probability under a smoothed unigram model). An empty text has only the end token.
        An out-of-vocabulary word gets the probability its class reserves for one unseen word.
        """
        smoothing = self.settings.added_count
        partial_scores = self._score_frequent(docs)
        # Materialize the generated ids so they are stable and can distinguish duplicate rows.
        rows = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = rows.select("row", explode("rare").alias("word"))
        rare_counts = join_dimension(rare_words, self.vocabulary, ["word"])
        rare_stats = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_lift"),
        )
        lift = col("lift") + zeroifnull("rare_lift")
        unseen_logp = _unseen_log_probability(
            self.class_tokens.sum(), self.class_words.sum(), smoothing
        )
        scores = rows.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
            (col("n_tokens") * float(unseen_logp) + lift).alias("base_score"),
            (col("unseen_score") + lift).alias("score"),
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score_frequent(self, docs: DataFrame) -> DataFrame:
        """Score texts as if every word were unseen, and sum the count-based correction as ``lift``.

        The correction covers only frequent words. The remaining words are returned in ``rare``.
        """
        settings = self.settings
        frequent = self.frequent
        classes = self.classes
        unseen_logp = _unseen_log_probability(
            self.class_tokens, self.class_words, settings.added_count
        )
        ngram_logp = docs.sparkSession.sparkContext.broadcast(
            np.log10(self.transitions) + unseen_logp
        )

        def score_partition(batches: Batches) -> Batches:
            for tokens in _tokenize_batches(batches):
                class_ids = _lookup_token_classes(
                    tokens, frequent.value, classes, settings
                )
                logp = ngram_logp.value.reshape(-1)[
                    _class_ngram_indices(tokens, class_ids, settings)
                ]
                indices = lookup_indices(tokens.distinct, frequent.value["word"])
                counts = np.append(frequent.value["count"], 0)[indices]
                lifts = np.log10(1 + counts / settings.added_count)[tokens.numbers]
                rare_pos = np.flatnonzero(lifts == 0)
                offsets = sizes_to_offsets(tokens.counts)
                rare_offsets = np.searchsorted(rare_pos, offsets)
                rare_ids = tokens.numbers[rare_pos]
                yield pa.record_batch(
                    {
                        "doc_id": tokens.piece["doc_id"],
                        "n_tokens": tokens.counts,
                        "n_frequent": tokens.counts - np.diff(rare_offsets),
                        "unseen_score": np.add.reduceat(logp, offsets[:-1]),
                        "lift": np.add.reduceat(lifts, offsets[:-1]),
                        "rare": pa.ListArray.from_arrays(
                            rare_offsets, tokens.distinct.take(rare_ids)
                        ),
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        return _join_rare_word_classes(texts, self.vocabulary, frequent).mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_frequent long, "
            "unseen_score double, lift double, rare array<string>",
        )


class _Tokens(NamedTuple):
    """A record batch, its dictionary-encoded token sequence and the token count of each text."""

    piece: pa.RecordBatch
    distinct: pa.Array
    numbers: np.ndarray
    counts: np.ndarray


def _tokenize_batches(batches: Batches) -> Iterator[_Tokens]:
    for batch in split_batches(batches, 6 * MEGABYTE):
        tokens = _tokenize_batch(batch)
        # Arrow's pool retains freed memory; release it so the NumPy steps that follow can use it.
        pa.default_memory_pool().release_unused()
        yield tokens


def _tokenize_batch(batch: pa.RecordBatch) -> _Tokens:
    """Tokenize and dictionary-encode in chunks, as split words use far more memory than raw text."""
    encoded, counts = [], []
    for chunk in split_batches([batch], MEGABYTE // 2):
        words = split_words(pc.ascii_lower(chunk["text"]))
        encoded.append(pc.dictionary_encode(words.values))
        counts.append(words.counts)
    encoded = pa.concat_arrays(encoded)
    counts = np.concatenate(counts)
    distinct = encoded.dictionary
    token_ids = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(distinct))
    distinct = pa.concat_arrays([distinct, pa.array([_END_TOKEN], distinct.type)])
    return _Tokens(batch, distinct, token_ids.astype(np.int64), counts + 1)


def _count_words(batches: Batches) -> Batches:
    return combine_counts(
        pa.table({"word": tokens.distinct, "count": np.bincount(tokens.numbers)})
        for tokens in _tokenize_batches(batches)
    )


def _collect_frequent_words(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect words by descending count, using the lowest count cutoff that fits ``max_bytes``.

    The unpartitioned window has one row per distinct count: fewer than sqrt(2 N) for N tokens.
    """
    sizes = vocabulary.groupBy("count").agg(
        F.sum(octet_length("word") + 12).alias("size")
    )
    totals = sizes.withColumn("size", F.sum("size").over(Window.orderBy(desc("count"))))
    cutoff = (
        totals.filter(col("size") > max_bytes)
        .select(zeroifnull(F.max("count")))
        .first()[0]
    )
    top_words = vocabulary.filter(col("count") > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _map_words_to_units(
    words: pa.Array, frequent: pa.Table, settings: ClassSettings
) -> np.ndarray:
    """Map each word to its clustering unit: the end token, a suffix bucket or the word itself."""
    data, offsets = raw_bytes(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        has_byte = lengths >= i
        suffixes[has_byte] = suffixes[has_byte] << 8 | data[offsets[1:][has_byte] - i]
    top_words = frequent.slice(0, settings.own_words)
    top_words = top_words["word"].filter(
        pc.greater_equal(top_words["count"], settings.own_count)
    )
    ranks = pc.index_in(words, top_words.combine_chunks()).fill_null(-1).to_numpy()
    units = 1 + np.where(
        ranks < 0, suffixes % settings.endings, settings.endings + ranks
    )
    return np.where(lengths == 0, BOUNDARY, units)


def _min_frequent_count(frequent: pa.Table) -> int:
    """Return the minimum count a word needs to be in the frequent-word table."""
    return pc.min(frequent["count"]).as_py() or np.iinfo(np.int64).max


def _reassign_word_classes(
    texts: DataFrame,
    frequent: Broadcast,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    settings: ClassSettings,
) -> DataFrame:
    """Return each ``word`` whose best class, ``placed``, differs from its suffix bucket's class.

    Only words with at least ``own_count`` occurrences qualify. Each has a neighbour histogram with
    one bin per successor class, one per predecessor class and one for bigrams with itself.
    """
    self_bin = 2 * settings.classes
    n_bins = 2 * settings.classes + 1

    def count_neighbours(batches: Batches) -> Batches:
        upper_bounds = np.append(
            frequent.value["count"], _min_frequent_count(frequent.value) - 1
        )
        for tokens in _tokenize_batches(batches):
            units = _map_words_to_units(tokens.distinct, frequent.value, settings)
            token_ids = tokens.numbers
            max_counts = upper_bounds[
                lookup_indices(tokens.distinct, frequent.value["word"])
            ]
            is_bucketed = (units != BOUNDARY) & (units <= settings.endings)
            positions = np.flatnonzero(
                (is_bucketed & (max_counts >= settings.own_count))[token_ids]
            )
            word_ids = token_ids[positions]
            neighbour_ids = token_ids[positions + np.c_[[1, -1]]]
            bins = classes[units][neighbour_ids] + np.c_[[0, settings.classes]]
            bins = np.where(neighbour_ids == word_ids, self_bin, bins)
            keys, counts = np.unique(word_ids * n_bins + bins, return_counts=True)
            word_ids, sizes = np.unique(keys // n_bins, return_counts=True)
            packed = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes), counts * n_bins + keys % n_bins
            )
            yield pa.record_batch(
                {"word": tokens.distinct.take(word_ids), "cells": packed}
            )

    def assign_classes(batches: Batches) -> Batches:
        for batch in batches:
            current = classes[
                _map_words_to_units(batch["word"], frequent.value, settings)
            ]
            best = current.copy()
            for i, packed in enumerate(batch["cells"]):
                counts, bins = np.divmod(packed.values.to_numpy(), n_bins)
                hist = np.bincount(bins, counts, n_bins)
                (n_next, n_prev), n_self = (
                    hist[:self_bin].reshape(2, -1),
                    hist[self_bin] / 2,
                )
                if n_next.sum() + n_self >= settings.own_count:
                    gains = compute_move_gains(
                        class_bigrams, current[i], n_next, n_prev, n_self
                    )
                    best[i] = 1 + gains[1:].argmax()
            yield pa.record_batch({"word": batch["word"], "placed": best}).filter(
                best != current
            )

    partial_counts = texts.mapInArrow(
        count_neighbours, "word string, cells array<long>"
    )
    merged_bins = flatten(collect_list("cells")).alias("cells")
    neighbours = partial_counts.repartition("word").groupBy("word").agg(merged_bins)
    return neighbours.mapInArrow(assign_classes, "word string, placed long")


def _join_rare_word_classes(
    texts: DataFrame, vocabulary: DataFrame, frequent: Broadcast
) -> DataFrame:
    """Add a ``joined`` column with the class overrides for each text's non-broadcast words."""
    overrides = vocabulary.filter(
        isnotnull("placed") & (col("count") < _min_frequent_count(frequent.value))
    )
    if overrides.isEmpty():
        return texts.withColumn(
            "joined", array().cast("array<struct<word:string,placed:long>>")
        )

    def extract_rare_words(batches: Batches) -> Batches:
        for tokens in _tokenize_batches(batches):
            is_rare = (lookup_indices(tokens.distinct, frequent.value["word"]) < 0)[
                tokens.numbers
            ]
            text_hashes = np.repeat(tokens.piece["content"].to_numpy(), tokens.counts)[
                is_rare
            ]
            words = tokens.distinct.take(tokens.numbers[is_rare])
            yield pa.record_batch({"content": text_hashes, "word": words})

    texts = texts.withColumn("content", xxhash64("text"))
    matches = join_dimension(
        texts.mapInArrow(extract_rare_words, "content long, word string"),
        overrides,
        ["word"],
    )
    override_set = collect_set(struct("word", "placed")).alias("joined")
    return join_dimension(
        texts, matches.groupBy("content").agg(override_set), ["content"], "left"
    )


def _lookup_token_classes(
    tokens: _Tokens, frequent: pa.Table, classes: np.ndarray, settings: ClassSettings
) -> np.ndarray:
    """Return each distinct token's class. Texts must come from :func:`_join_rare_word_classes`."""
    class_ids = classes[_map_words_to_units(tokens.distinct, frequent, settings)]
    for lookup in (
        frequent,
        pa.RecordBatch.from_struct_array(tokens.piece["joined"].flatten()),
    ):
        idx = lookup_indices(tokens.distinct, lookup["word"])
        class_ids = _apply_class_overrides(
            class_ids, lookup["placed"].take(pa.array(idx, mask=idx < 0))
        )
    return class_ids


def _apply_class_overrides(classes: np.ndarray, overrides: pa.Array) -> np.ndarray:
    return pc.coalesce(overrides, pa.array(classes)).to_numpy()


def _class_ngram_indices(
    tokens: _Tokens, classes: np.ndarray, settings: ClassSettings
) -> np.ndarray:
    """Return each token's flat class n-gram index, left-padding each text with end tokens."""
    sequence = classes.astype(np.int32)[tokens.numbers]
    starts = sizes_to_offsets(tokens.counts)[:-1]
    indices = sequence.copy()
    for lag in range(1, settings.order):
        sequence = np.roll(sequence, 1)
        sequence[starts] = BOUNDARY
        indices += sequence * settings.classes**lag
    return indices


def _smooth_counts(counts: np.ndarray, prior_count: float) -> np.ndarray:
    """Estimate P(class | history) with the lower-order model as a prior (MacKay and Peto, 1995)."""
    prior = (
        _smooth_counts(counts.sum(axis=0), prior_count)
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + prior_count * prior) / (
        counts.sum(axis=-1, keepdims=True) + prior_count
    )


def _unseen_log_probability(
    n_tokens: np.ndarray, n_words: np.ndarray, smoothing: float
) -> np.ndarray:
    return np.log10(smoothing / (n_tokens + smoothing * (n_words + 1)))
