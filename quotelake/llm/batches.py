"""Vectorised helpers for processing a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20


class Words(NamedTuple):
    """Flattened words in order, the index of each word's source text, and word counts per text."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = MEGABYTE
) -> Batches:
    """Split batches into row chunks that exceed ``piece_bytes`` by at most one ``text`` value."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), piece_bytes
        ):
            yield batch[start:end]


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges that exceed ``chunk_size`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    values = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(values), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return Words(
        values.filter(is_nonempty),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(keys: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each key's index in ``vocabulary``, or -1 if it is absent.

    Keys must be distinct. The hash table is built on ``keys``, assumed to be the smaller side.
    """
    matches = pc.index_in(vocabulary, keys).fill_null(-1).to_numpy()
    indices = np.full(len(keys), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def combine_counts(tables: Iterable[pa.Table], held_rows: int = 1 << 20) -> Batches:
    """Sum the last column, ``count``, grouped by the others, to return fewer rows to Spark.

    Partial sums are flushed when the buffer grows too large, so a key may appear more than once.
    """

    def sum_counts(buffer: list[pa.Table]) -> pa.Table:
        names = buffer[0].column_names
        groups = pa.concat_tables(buffer).group_by(names[:-1], use_threads=False)
        sums = groups.aggregate([("count", "sum")])
        return sums.select([*names[:-1], "count_sum"]).rename_columns(names)

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > held_rows:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > held_rows * 3 // 4:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from sum_counts(buffer).to_batches(1 << 16)


def count_codes(
    arrays: Iterable[np.ndarray], key_col: str, held_codes: int = 1 << 22
) -> Batches:
    """Count the integers in arrays of one dtype, yielding ``key_col`` and ``count`` columns.

    Codes are sorted in a fixed-size buffer, which uses far less memory than a hash table at high
    cardinality. The buffer is flushed whenever it fills, so a code may appear more than once.
    """

    def sort_and_count(codes: np.ndarray) -> Batches:
        codes.sort()
        for start in range(0, len(codes), 1 << 18):
            distinct, counts = np.unique(
                codes[start : start + (1 << 18)], return_counts=True
            )
            yield pa.record_batch({key_col: distinct.astype(np.int64), "count": counts})

    buffer, offset = None, 0
    for codes in arrays:
        buffer = np.empty(held_codes, codes.dtype) if buffer is None else buffer
        while len(codes):
            chunk, codes = np.split(codes, [held_codes - offset])
            buffer[offset : offset + len(chunk)] = chunk
            offset = (offset + len(chunk)) % held_codes
            if not offset:
                yield from sort_and_count(buffer)
    if offset:
        yield from sort_and_count(buffer[:offset])
