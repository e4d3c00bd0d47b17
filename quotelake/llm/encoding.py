"""Encode texts as token ids using a ``tokenizers`` definition, caching the ids of each word."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotelake.llm.batches import (
    MEGABYTE,
    factorize,
    sizes_to_offsets,
    lookup_indices,
    raw_bytes,
)

_SPACE = 0x20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SEGMENTS_PER_CALL = 512


class Encoder:
    """A caching encoder that returns the same ids as the tokenizer, without adding special tokens.

    Plain byte-level BPE never merges across a space that starts a word, so texts are split into
    segments at those spaces and each segment's ids are cached, using up to ``memory_bytes``. Other
    tokenizer types encode whole texts. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 28 * MEGABYTE):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._starts_word = np.arange(256) > _SPACE
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *[t.content.encode()[0] for t in added_tokens]]
        ] = 0
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._token_bytes is None:
            id_lists = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*id_lists), np.uint32), sizes_to_offsets(
                [len(ids) for ids in id_lists]
            )
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[spaces], is_boundary[offsets] = (
            self._starts_word[data[spaces + 1]],
            True,
        )
        bounds = np.flatnonzero(is_boundary)
        codes, segments = factorize(_split_at_offsets(data, bounds))
        id_lists = self._recall(segments).take(codes)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, encoding and caching any misses."""
        if self._segments.nbytes + self._ids.nbytes > self._memory_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        indices = lookup_indices(segments, self._segments)
        if len(misses := segments.filter(indices < 0)):
            indices[indices < 0] = len(self._segments) + np.arange(len(misses))
            self._segments = pa.concat_arrays([self._segments, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode_segments(misses)])
        return self._ids.take(indices)

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode each run of segments in one call, then split the ids by segment byte length."""
        data, offsets = raw_bytes(segments)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        continues_run = (data[starts] == _SPACE) & self._starts_word[second_bytes]
        continues_run[::_SEGMENTS_PER_CALL] = False
        runs = _split_at_offsets(
            data, np.append(starts[~continues_run], len(data))
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, runs)), np.uint32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or ``None`` if not plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        or any(" " in token["content"] for token in added_tokens)
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table
