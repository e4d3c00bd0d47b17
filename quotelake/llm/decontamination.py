"""Detect benchmark contamination in documents using approximate string matching.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. A match may differ
from a benchmark item by up to k word insertions, deletions or substitutions. If the item is split
into k + 1 segments, at least one must match exactly. An Aho-Corasick automaton searches for all
segments at once, and only the words around each hit are verified with Myers's bit-parallel edit
distance (1999). Every occurrence within k edits is found without shuffling the documents.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    isnotnull,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from quotelake.llm.batches import MEGABYTE, Batches, split_batches
from quotelake.llm.corpus import (
    IDENTITY_FIELD,
    select_identity_and_text,
    identity,
    text_or_empty,
)
from quotelake.llm.prefix_sums import assign_hash_ranges, with_exclusive_prefix_sum
from quotelake.llm.spelling import normalize_unicode
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import union_by_name
from quotelake.workspace import materialize

# Kana and Han characters. They are written without spaces, so each counts as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")


class Leak(NamedTuple):
    """A benchmark item matching the word span ``[first_word, end_word)`` with ``distance`` edits."""

    item_id: int | None
    distance: int
    first_word: int
    end_word: int


def split_normalized_words(text: str) -> list[str]:
    """Split text into alphanumeric words after Unicode normalization and case folding."""
    return _WORD.findall(normalize_unicode(text).casefold())


def find_best_match_end(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``words``.

    Bit ``i`` of ``v_pos`` or ``v_neg`` is set if the distance increases or decreases from row ``i``
    to the next in the current column. Python integers are unbounded, so any pattern length works.
    """
    match_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        match_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        equal = match_masks.get(word, 0) | v_neg
        diagonal = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = ((h_neg << 1) | ~(diagonal | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diagonal & full_mask
        best = min(best, (distance, end))
    return best


class ItemMatcher:
    """Fuzzy matcher for ``(id, text)`` items, allowing ``error_rate`` edits per item word."""

    def __init__(self, items: Iterable[tuple[int | None, str]], error_rate: float):
        self._items, segment_index = [], defaultdict(list)
        for item_id, text in items:
            if words := split_normalized_words(text):
                max_edits = int(len(words) * error_rate)
                boundaries = [
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in pairwise(boundaries):
                    segment_index[_join_and_pad(words[start:end])].append(
                        (len(self._items), end)
                    )
                self._items.append((item_id, words, max_edits))
        self._pieces = ahocorasick.Automaton()
        for segment, postings in segment_index.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def leaks(self, text: str) -> Iterator[Leak]:
        """Yield each item's best match per candidate window, if it is within the edit limit."""
        words = split_normalized_words(text)
        for item_index, starts in self._implied_starts(words).items():
            item_id, pattern, max_edits = self._items[item_index]
            windows = [
                (max(i - max_edits, 0), i + len(pattern) + max_edits)
                for i in sorted(starts)
            ]
            for start, end in _merge_intervals(windows):
                distance, length = find_best_match_end(pattern, words[start:end])
                if distance <= max_edits:
                    end = start + length
                    _, length = find_best_match_end(
                        pattern[::-1], words[start:end][::-1]
                    )
                    yield Leak(item_id, distance, end - length, end)

    def _implied_starts(self, words: Sequence[str]) -> dict[int, set[int]]:
        """Map each item with a segment hit to its candidate start positions, assuming no edits."""
        starts = defaultdict(set)
        padded_text = _join_and_pad(words)
        word_pos = 0
        offset = 0
        for hit_end, postings in self._pieces.iter(padded_text) if self._items else ():
            word_pos = word_pos + padded_text.count(" ", offset, hit_end)
            offset = hit_end
            for item_index, segment_end in postings:
                starts[item_index].add(word_pos - segment_end)
        return starts


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Return every :class:`Leak` of ``benchmark`` (``item_id``, ``text``), keyed by ``identity``.

    Items are broadcast in blocks of ``block_bytes`` plus at most one item, and the documents are
    scanned once per block. Items are deduplicated, and those without words never match. There is
    no other minimum length, so filter out items that are too short to indicate contamination.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    with_ranges = assign_hash_ranges(
        items.withColumn("rank", xxhash64("item_id", "text")), "rank"
    )
    with_offsets = with_exclusive_prefix_sum(
        with_ranges, [], ["rank"], octet_length("text") + 8
    )
    items = materialize(
        with_offsets.withColumn("block", floor(col("before") / block_bytes))
    )
    last_block = items.select(zeroifnull(F.max("block"))).first()[0]
    return union_by_name(
        _search_block(
            select_identity_and_text(docs),
            items.filter(col("block") == block),
            error_rate,
        )
        for block in range(last_block + 1)
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched items.

    ``item_id`` and ``distance`` describe the closest match, with ties broken by the smallest id.
    Both are null for rows without a match.
    """
    leak_stats = leaks.groupBy("identity").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return join_dimension(
        docs.select(identity()), leak_stats, ["identity"], "left"
    ).select(
        "identity.doc_id",
        isnotnull("closest").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop rows matched by :func:`find_leaks`. Other rows, including duplicates, are unchanged."""
    leaks = find_leaks(docs, benchmark, error_rate).select("identity")
    rows = docs.select(identity(), struct("*").alias("row"))
    return join_dimension(rows, leaks.distinct(), ["identity"], "left_anti").select(
        "row.*"
    )


def _search_block(texts: DataFrame, block: DataFrame, error_rate: float) -> DataFrame:
    items = [tuple(row) for row in block.select("item_id", "text").collect()]
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Batches) -> Batches:
        matcher = ItemMatcher(broadcast_items.value, error_rate)
        leak_type = pa.struct([(name, pa.int64()) for name in Leak._fields])
        for batch in split_batches(batches):
            matches = [list(matcher.leaks(text)) for text in batch["text"].to_pylist()]
            leaks = pa.array(matches, pa.list_(leak_type))
            row_keys = batch["identity"].take(leaks.value_parent_indices())
            yield pa.record_batch(
                [row_keys, *leaks.values.flatten()], ["identity", *Leak._fields]
            )

    schema = ", ".join([IDENTITY_FIELD, *[f"{name} long" for name in Leak._fields]])
    leaks = materialize(texts.mapInArrow(search_partition, schema))
    broadcast_items.destroy()
    return leaks


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. Both starts and ends must be in ascending order."""
    merged = []
    for start, end in intervals:
        if merged and start < merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
