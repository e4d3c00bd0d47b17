from __future__ import annotations

import os
from collections import Counter
from io import BytesIO
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm.encoding import Encoder
from quotelake.llm.plane_format import Layout, PlaneReader, PlaneWriter
from quotelake.llm.queries import TOKENIZER, stored_tokens
from quotelake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "42",
    "!",
    "é",
    "я",
    "漢",
    "🙂",
    "<",
    "<|endoftext|>",
    "\x00",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


def get_tokenizer_path(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), memory_bytes=2000
    )

    @settings(max_examples=400, deadline=None)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


@given(
    st.data(),
    st.builds(Layout, st.integers(1, 4), st.sampled_from([1, 8]), st.integers(1, 20)),
)
def test_any_token_range_round_trips(data, layout):
    ids = data.draw(st.lists(st.integers(0, 256**layout.id_bytes - 1), max_size=60))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    writer = PlaneWriter(buffer := BytesIO(), layout)
    writer.add(np.array([-7]), np.array([start]), np.array(ids[:start], np.uint32))
    writer.add(
        np.array([]), np.array([len(ids) - start]), np.array(ids[start:], np.uint32)
    )
    writer.finish()
    reader = PlaneReader(buffer)
    assert reader.read(start, end).tolist() == ids[start:end]
    assert (reader.doc_ids, reader.offsets.tolist()) == (
        [-7, None],
        [0, start, len(ids)],
    )
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(BytesIO(buffer.getvalue()[:-1]))


def test_layout_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0304])
    assert Layout(2).to_planes(ids).tolist() == [[2, 4], [1, 3]]
    assert Layout(2, plane_bits=1).to_planes(ids)[:3].tolist() == [
        [0],
        [0b10000000],
        [0b01000000],
    ]


def test_sample_round_trips_in_doc_id_order(spark, sample, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = []
    start = 0
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(map(sample_texts.get, doc_ids))
    ):
        expected.append((doc_id, start, len(ids) // 4, crc32(ids)))
        start += len(ids) // 4
    assert sorted(stored_tokens(spark, sample).collect()) == expected


def test_edge_case_rows_round_trip_through_bit_planes(spark, odd_docs, tmp_path):
    path = str(tmp_path / "with space")
    write_token_files(
        odd_docs, path, get_tokenizer_path(), plane_bits=1, chunk_ids=1001
    )
    rows = read_token_files(spark, path).orderBy("start").collect()
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = Counter(zip(doc_ids, reference_token_ids(texts)))
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert np.diff([row.start for row in rows]).tolist() == [
        len(row.ids) // 4 for row in rows[:-1]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, path, get_tokenizer_path())


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), get_tokenizer_path())
    assert read_token_files(spark, str(tmp_path)).collect() == []
