from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from quotelake.llm.batches import combine_counts, count_codes, chunk_ranges
from quotelake.llm.corpus import identity, select_rows_by_identity
from quotelake.workspace import materialize
from tests.llm.corpora import documents


def test_select_rows_by_identity_shuffles_documents_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark, [(1, "same", "fr"), (1, "same", "de"), (1, "other"), (None, None)]
    )
    keys_df = docs.filter("text IS DISTINCT FROM 'other'").select(identity()).distinct()
    selected_df = select_rows_by_identity(
        docs, materialize(keys_df.withColumn("copies", lit(2)))
    )
    selected_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    rows = sorted(selected_df.collect(), key=lambda row: row.lang)
    assert rows == [(1, "same", "de", "web")] * 2 + [(None, None, "en", "web")] * 2


def test_chunk_ranges_cover_all_items_and_split_after_large_item():
    assert list(chunk_ranges(np.array([4, 4, 90, 0, 1]), 10)) == [(0, 3), (3, 5)]
    assert list(chunk_ranges(np.array([], int), 10)) == []


def test_combine_counts_preserves_totals_when_flushed_early():
    tables = [pa.table({"key": range(i, i + 5), "count": [1] * 5}) for i in range(20)]
    partial_counts = pa.Table.from_batches(combine_counts(tables, held_rows=12))
    assert 24 < len(partial_counts) < 100
    assert np.bincount(partial_counts["key"], partial_counts["count"]).tolist() == [
        1,
        2,
        3,
        4,
        *[5] * 16,
        4,
        3,
        2,
        1,
    ]


def test_count_codes_preserves_totals_with_small_buffer():
    arrays = [np.arange(size, dtype=np.uint8) % 3 for size in (5, 0, 3, 30, 1)]
    partial_counts = pa.Table.from_batches(count_codes(arrays, "code", held_codes=8))
    assert len(partial_counts) == 15
    assert np.bincount(partial_counts["code"], partial_counts["count"]).tolist() == [
        14,
        13,
        12,
    ]
    assert list(count_codes([], "code")) == []
