from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotelake.llm.queries import shard_manifest
from quotelake.llm.sharding import assign_shards, jump_hash
from tests.llm.corpora import documents, count_rows


def reference_jump_hash(key, n_shards):
    bucket, next_bucket = -1, 0
    while next_bucket < n_shards:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_reference(keys, n_shards):
    expected = [reference_jump_hash(key, n_shards) for key in keys]
    assert jump_hash(np.array(keys, np.int64), n_shards).tolist() == expected


def test_adding_shard_moves_keys_only_to_new_shard_and_stays_balanced():
    before, after = (jump_hash(np.arange(170_000), n_shards) for n_shards in (16, 17))
    assert set(after[before != after]) == {16}
    assert np.allclose(np.bincount(after), 10_000, rtol=0.04)


def test_sample_manifest_matches_reference(spark, sample, sample_texts):
    rows = shard_manifest(spark, sample).collect()
    assert_contiguous_slots(rows)
    assert {row.doc_id: (*row[1:5], row.grown_shard) for row in rows} == {
        key: (
            len(encoded) + 1,
            crc32(encoded),
            "key",
            reference_jump_hash(key, 16),
            reference_jump_hash(key, 17),
        )
        for key, encoded in zip(sample_texts, map(str.encode, sample_texts.values()))
    }


def test_hot_key_slots_are_independent_of_partitioning(spark, configure):
    docs = documents(spark, [f"text {i}" for i in range(300)])
    baseline_rows = assign_shards(docs, 4, key="source").collect()
    configure({"spark.sql.shuffle.partitions": "37"})
    assert sorted(
        assign_shards(docs.repartition(3), 4, key="source").collect()
    ) == sorted(baseline_rows)
    assert len({row.shard for row in baseline_rows}) == 1
    assert_contiguous_slots(baseline_rows)


def test_assigns_shards_to_all_edge_case_rows(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 3)
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert all(row.shard == reference_jump_hash(row.doc_id or 0, 3) for row in rows)
    assert count_rows(sharded_df.drop("shard", "slot")) == count_rows(
        odd_docs.drop("shard", "slot")
    )
    assert assign_shards(no_docs, 3).collect() == []
