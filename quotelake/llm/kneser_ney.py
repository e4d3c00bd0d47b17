"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one for each language.

The symbols are the UTF-8 bytes of the text plus an end marker. This suits a model that scores its
own training corpus: most word n-grams occur once and would simply be memorized, while byte n-grams
are shared by many documents. It also avoids script-specific word tokenization.

An n-gram is encoded as a long: a leading 1, then its bytes. Shifting out the last byte gives its
context. The model is stored as sorted arrays of hash keys and their values. An n-gram's log10
probability is keyed by the hash of its language and the n-gram. A context's log10 back-off weight
is keyed by the hash of its language and the negated context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_if,
    element_at,
    greatest,
    inline,
    least,
    lit,
    log10,
    octet_length,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.batches import (
    MEGABYTE,
    Batches,
    combine_counts,
    factorize,
    split_batches,
    raw_bytes,
)
from quotelake.llm.corpus import IDENTITY_FIELD, identity, text_or_empty
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.workspace import materialize, materialize_with_count

# Two bytes that UTF-8 never uses.
_START, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 256
_ENTRY_BYTES = 12
_SHARD_ENTRIES = 1 << 14
_SCORES_SCHEMA = f"{IDENTITY_FIELD}, n_predicted long, log10_probability double"
# The five primes of XXH64.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. Each ``shards`` row has one hash range's sorted ``keys`` and their ``values``."""

    shards: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 5, variants: DataFrame | None = None
    ) -> KneserNeyModel:
        """Fit a model per ``lang`` on all rows, including duplicates, without pruning n-grams.

        ``variants`` are near-duplicates of ``docs``. N-grams found only there get a count of one.
        """
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        count_ngrams = partial(_count_ngrams, order=order)
        schema = "language long, gram long, count long"
        partial_counts = _select_texts(docs).mapInArrow(count_ngrams, schema)
        if variants is not None:
            variant_counts = _select_texts(variants).mapInArrow(count_ngrams, schema)
            partial_counts = partial_counts.union(
                variant_counts.withColumn("count", lit(0))
            )
        total = greatest(F.sum("count"), lit(1)).alias("count")
        top_order_counts = partial_counts.groupBy("language", "gram").agg(total)
        ngrams, ngram_count = materialize_with_count(
            _apply_discounts(_compute_adjusted_counts(top_order_counts, order))
        )
        contexts = ngrams.select("language", -_context(), "backoff").distinct()
        entries = _interpolate_probabilities(ngrams, order).union(contexts)
        entry = struct(
            xxhash64(col("language").bitwiseXOR(col("gram"))).alias("key"),
            log10("probability").cast("float").alias("value"),
        )
        shard = shiftright(
            "entry.key", 63 - (ngram_count // _SHARD_ENTRIES).bit_length()
        )
        entries_by_shard = entries.select(entry.alias("entry")).groupBy(
            shard.alias("shard")
        )
        sorted_entries = entries_by_shard.agg(
            sort_array(collect_list("entry")).alias("entries")
        )
        shards = sorted_entries.select("shard", "entries.key", "entries.value")
        return cls(materialize(shards.toDF("shard", "keys", "values")), order)

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = 64 * MEGABYTE,
        block_bytes: int = 32 * MEGABYTE,
    ) -> DataFrame:
        """Return ``n_predicted`` bytes and ``log10_probability`` per distinct ``identity("lang")``.

        A model of up to ``broadcast_bytes`` is broadcast. A larger one stays distributed: texts are
        hash-partitioned into blocks of about ``block_bytes``, and each block is joined to the
        entries it needs. Both strategies give the same scores. A language not seen in training
        gets a uniform distribution over bytes.
        """
        texts, order = _select_texts(docs), self.order
        n_entries = self.shards.select(zeroifnull(F.sum(size("keys")))).first()[0]
        if n_entries * _ENTRY_BYTES > broadcast_bytes:
            return self._score_in_blocks(texts, block_bytes)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._arrays())
        scores = texts.mapInArrow(
            lambda batches: _score_batches(batches, *broadcast_model.value, order),
            _SCORES_SCHEMA,
        )
        return scores.dropDuplicates(["identity"])

    def _arrays(self) -> list[np.ndarray]:
        table = self.shards.toArrow().sort_by("shard")
        return [pc.list_flatten(table[name]).to_numpy() for name in ("keys", "values")]

    def _score_in_blocks(self, texts: DataFrame, block_bytes: int) -> DataFrame:
        order = self.order
        total_bytes = zeroifnull(F.sum(octet_length("text") + 32))
        n_blocks = texts.select(total_bytes).first()[0] // block_bytes + 1
        block = pmod(xxhash64("identity"), lit(n_blocks))
        blocks = texts.withColumn("block", block).distinct().groupBy("block")

        def compute_lookup_keys(texts: pa.Table) -> pa.Table:
            keys = np.empty(0, np.int64)
            for batch in _iter_ngram_batches(texts.to_batches(), order):
                suffixes = _suffix(
                    pc.unique(batch.grams).to_numpy(), np.c_[1 : order + 1]
                ).ravel()
                batch_keys = _hash_ngrams(
                    batch.language, np.concatenate([suffixes, -(suffixes >> 8)])
                )
                keys = pc.unique(np.concatenate([keys, batch_keys])).to_numpy()
            return pa.table(
                {"asker": pa.repeat(texts["block"][0], len(keys)), "key": keys}
            )

        def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("key")
            arrays = entries["key"].to_numpy(), entries["value"].to_numpy()
            return pa.Table.from_batches(
                _score_batches(texts.to_batches(), *arrays, order)
            )

        entries = self.shards.select(inline(arrays_zip("keys", "values"))).toDF(
            "key", "value"
        )
        block_entries = join_dimension(
            blocks.applyInArrow(compute_lookup_keys, "asker long, key long"),
            entries,
            ["key"],
        )
        return blocks.cogroup(block_entries.groupBy("asker")).applyInArrow(
            score_block, _SCORES_SCHEMA
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        identity("lang"), xxhash64("lang").alias("language"), text_or_empty()
    )


def _context() -> Column:
    return shiftright("gram", 8)


def _last_bytes(n: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * n) - 1).bitwiseOR(1 << 8 * n)


def _compute_adjusted_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders."""
    levels = [materialize(top_order_counts).withColumn("n", lit(order))]
    for n in range(order - 1, 0, -1):
        continuation_counts = (
            levels[-1].groupBy("language", _last_bytes(n).alias("gram")).count()
        )
        levels.append(continuation_counts.withColumn("n", lit(n)))
    return materialize(union_by_name(levels))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff``.

    The discounts for counts of 1, 2 and 3+ are estimated from the number of n-grams with counts 1
    to 4. If a language has too little data for a valid estimate, they default to 0.5, 1 and 1.5.
    """
    count_of_counts = counts.groupBy("language", "n").agg(
        *[count_if(col("count") == k).alias(f"seen_{k}") for k in (1, 2, 3, 4)]
    )
    scale = try_divide("seen_1", col("seen_1") + 2 * col("seen_2"))

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * try_divide(f"seen_{k + 1}", f"seen_{k}")
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    by_count = array(*map(estimate_discount, (1, 2, 3))).alias("by_count")
    discounts = count_of_counts.select("language", "n", by_count)
    discount = element_at("by_count", least("count", lit(3)).cast("int"))
    # Window partitions stay small: a context has at most 256 continuations.
    context_window = Window.partitionBy("language", _context())
    total = F.sum("count").over(context_window)
    return join_dimension(counts, materialize(discounts), ["language", "n"]).select(
        "language",
        "gram",
        "n",
        ((col("count") - discount) / total).alias("share"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
    )


def _interpolate_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``probability`` as ``share + backoff * P(suffix)``."""
    probability = (col("share") + col("backoff") * col("lower")).alias("probability")
    levels = []
    for n in range(1, order + 1):
        level = ngrams.filter(col("n") == n).withColumn("suffix", _last_bytes(n - 1))
        if levels:
            lower_order = levels[-1].toDF("language", "suffix", "lower")
            level = join_dimension(level, lower_order, ["language", "suffix"])
        else:
            level = level.withColumn("lower", lit(1 / _ALPHABET_SIZE))
        levels.append(level.select("language", "gram", probability))
    return union_by_name(levels)


class _NgramBatch(NamedTuple):
    """A single-language batch: the n-gram ending at each symbol, and each text's start offset."""

    language: int
    identities: pa.Array
    grams: np.ndarray
    offsets: np.ndarray


def _iter_ngram_batches(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[_NgramBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                yield _NgramBatch(
                    language.as_py(),
                    chunk["identity"],
                    *_extract_ngrams(chunk["text"], order),
                )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = raw_bytes(texts)
    symbols = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(content, offsets[1:], _END)]
    )
    offsets = offsets + np.arange(len(offsets))
    # Read the buffer as overlapping big-endian longs, one ending at each symbol.
    ngrams = np.ndarray(offsets[-1], ">i8", symbols, strides=1).astype(np.int64)
    ngrams &= (1 << 8 * order) - 1
    ngrams |= 1 << 8 * order
    for prefix_len in range(1, order):
        pad_idx = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        padding = int.from_bytes(
            bytes([1] + [_START] * (order - prefix_len) + [0] * prefix_len), "big"
        )
        ngrams[pad_idx] = ngrams[pad_idx] & ((1 << 8 * prefix_len) - 1) | padding
    return ngrams, offsets


def _suffix(ngrams: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    return ngrams & ((1 << 8 * n) - 1) | (1 << 8 * n)


def _hash_ngrams(language: int, ngrams: np.ndarray) -> np.ndarray:
    """Hash ``language ^ gram`` for each n-gram, matching Spark's ``xxhash64`` on a long."""
    p1, p2, p3, p4, p5 = map(np.uint64, _PRIMES)
    state = (ngrams ^ language).view(np.uint64) * p2
    state = (state << 31 | state >> 33) * p1 ^ (p5 + 42 + 8)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)


def _count_ngrams(batches: Batches, order: int) -> Batches:
    def count_batch(batch: _NgramBatch) -> pa.Table:
        ngrams, counts = pc.value_counts(batch.grams).flatten()
        language = np.full(len(ngrams), batch.language)
        return pa.table({"language": language, "gram": ngrams, "count": counts})

    return combine_counts(map(count_batch, _iter_ngram_batches(batches, order)))


def _score_batches(
    batches: Iterable[pa.RecordBatch], keys: np.ndarray, values: np.ndarray, order: int
) -> Batches:
    def lookup(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of matched hashes. Sorts first for CPU cache locality."""
        sort_idx = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[sort_idx] = np.searchsorted(keys, hashes[sort_idx])
        matched = np.flatnonzero(positions < len(keys))
        matched = matched[keys[positions[matched]] == hashes[matched]]
        return matched, values[positions[matched]]

    for batch in _iter_ngram_batches(batches, order):
        codes, unique_ngrams = factorize(batch.grams)
        log_probs = np.zeros(len(unique_ngrams))
        unmatched = np.arange(len(unique_ngrams))
        for n in range(order, 0, -1):
            suffixes = _suffix(unique_ngrams.to_numpy()[unmatched], n)
            matched, probabilities = lookup(_hash_ngrams(batch.language, suffixes))
            log_probs[unmatched[matched]] += probabilities
            unmatched = np.delete(unmatched, matched)
            suffixes = np.delete(suffixes, matched)
            matched, backoffs = lookup(_hash_ngrams(batch.language, -(suffixes >> 8)))
            log_probs[unmatched[matched]] += backoffs
        log_probs[unmatched] -= np.log10(_ALPHABET_SIZE)
        yield pa.record_batch(
            {
                "identity": batch.identities,
                "n_predicted": np.diff(batch.offsets),
                "log10_probability": np.add.reduceat(
                    log_probs[codes], batch.offsets[:-1]
                ),
            }
        )
