"""Exact and near-duplicate detection with MinHash (Broder, 1997).

A text's sketch has 32 LSH band keys, each combining four MinHash values over its three-word
shingles. Texts with Jaccard similarity J share a key with probability ``1 - (1 - J**4)**32``. That
is over 99.99% if one word in twenty was edited, 97% for one in ten, and 0.3% at J = 0.1. Such edits
already put the SimHash fingerprints of short texts more than a few bits apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, xxhash64
from xxhash import xxh64_intdigest

from quotelake.llm.batches import (
    Words,
    factorize,
    sizes_to_offsets,
    positions_within_runs,
)
from quotelake.operators.joins import join_dimension, split_by_bloom_filter
from quotelake.workspace import materialize

_KEYS, _MINIMA, _SHINGLE_WORDS = 32, 4, 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B185EBCA87)
# Multiplying by an odd number permutes the 32-bit hashes.
_PERMUTATIONS = np.array(
    [xxh64_intdigest(b"", seed) >> 32 | 1 for seed in range(_KEYS * _MINIMA)], np.uint32
).reshape(_KEYS, _MINIMA)


def compute_sketches(words: Words) -> pa.ListArray:
    """Compute each text's band keys, ignoring ASCII case. Texts without words share one sketch."""
    shingles = _hash_shingles(words)
    non_empty_idx = np.flatnonzero(words.counts)
    starts = sizes_to_offsets(words.counts)[non_empty_idx]
    keys = np.tile(np.arange(_KEYS, dtype=np.uint64), (len(words.counts), 1))
    for (band, _), multiplier in np.ndenumerate(_PERMUTATIONS):
        min_hashes = np.minimum.reduceat(shingles * multiplier, starts)
        keys[non_empty_idx, band] = (
            keys[non_empty_idx, band] * _HASH_MULTIPLIER + min_hashes
        )
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * _KEYS, keys.view(np.int64).ravel()
    )


def find_shared_keys(texts: DataFrame, within: str) -> DataFrame:
    """Return distinct ``(key, content)`` rows for the ``sketch`` keys shared by different texts.

    Only texts with the same value in the ``within`` column are compared, and the ``content`` hash
    must include that column. No candidate pairs are generated. ``texts`` is scanned twice, so
    materialize it first.
    """
    band_keys = texts.select(within, "content", explode("sketch").alias("key"))
    band_keys = band_keys.select(xxhash64(within, "key").alias("key"), "content")
    buckets = band_keys.groupBy("key").agg(
        (F.min("content") < F.max("content")).alias("is_shared")
    )
    shared_keys = materialize(buckets.filter("is_shared").select("key"))
    candidates, _ = split_by_bloom_filter(band_keys, shared_keys, "key")
    return join_dimension(candidates, shared_keys, ["key"], "left_semi").distinct()


def find_duplicate_texts(shared_keys: DataFrame) -> DataFrame:
    """Return each ``content`` hash that shares a key with a smaller hash.

    ``shared_keys`` holds rows from :func:`find_shared_keys`.
    """
    representatives = shared_keys.groupBy("key").agg(F.min("content").alias("content"))
    return (
        shared_keys.select("content")
        .exceptAll(representatives.select("content"))
        .distinct()
    )


def _hash_shingles(words: Words) -> np.ndarray:
    """Hash each word together with up to two preceding words from the same text."""
    codes, unique_words = factorize(words.values)
    lowercased = pc.ascii_lower(unique_words).cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh64_intdigest, lowercased), np.uint64, len(lowercased)
    )[codes]
    hashes = np.zeros_like(word_hashes)
    positions = positions_within_runs(words.counts)
    for lag in range(_SHINGLE_WORDS):
        hashes = (
            hashes + np.roll(word_hashes, lag) * (positions >= lag)
        ) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(32)).astype(np.uint32)
