from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np

from quotelake.llm import sql
from quotelake.llm.cuckoo import CuckooFilter
from quotelake.llm.line_dedup import LineIndex
from quotelake.llm.queries import deduplicated_lines
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, documents, count_rows


def reference_dedup_lines(rows, indexed_rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_line_pairs = {
        (row[0], normalize(line))
        for row in indexed_rows
        for line in (row[1] or "").split("\n")
    }
    doc_counts = Counter(line for _, line in doc_line_pairs if line)
    cleaned_rows = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        cleaned_rows[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return cleaned_rows


def count_occupied_slots(index):
    return sum(
        np.count_nonzero(np.frombuffer(row[1], "u2")) for row in index.filters.collect()
    )


def test_cuckoo_filter_supports_insert_delete_and_serialization():
    retained_keys, deleted_keys, absent_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 7000)
    )
    nearly_full_filter = CuckooFilter(bytes(2 * 16_384))
    assert nearly_full_filter.insert(deleted_keys) and nearly_full_filter.insert(
        retained_keys
    )
    nearly_full_filter.delete(deleted_keys)
    restored_filter = CuckooFilter(nearly_full_filter.to_bytes())
    assert restored_filter.may_contain(retained_keys).all()
    assert (
        restored_filter.may_contain(np.concatenate([deleted_keys, absent_keys])).sum()
        < 10
    )


def test_cuckoo_filter_reports_overflow_and_handles_collisions():
    assert not CuckooFilter(bytes(16)).insert(np.arange(9) << 40)
    colliding_keys = np.array([5, 5 + (1 << 30)])
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.delete(colliding_keys[:1])
    assert cuckoo_filter.may_contain(colliding_keys[1:]).all()


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        deduplicated_lines(spark, sample), sample, sql.DEDUPLICATED_LINES
    )


def test_deleting_documents_restores_lines_below_threshold(spark, tmp_path):
    rows = [
        (1, "Menu\nfirst\nMenu"),
        (2, " MENU\t\n\nÉ"),
        (3, "é\n\nmenu"),
        (4, "É\n\nÉ\nlast"),
    ]
    docs = documents(spark, rows)
    index = LineIndex.empty(spark, 3).insert(docs.filter("doc_id < 3"))
    assert count_occupied_slots(index) == 0
    index.insert(docs).save(str(tmp_path))
    index = LineIndex.load(spark, str(tmp_path))
    assert count_occupied_slots(index) == 1
    assert sorted(index.clean(docs).collect()) == [
        (1, 3, 2, "first"),
        (2, 3, 1, "\nÉ"),
        (3, 3, 1, "é\n"),
        (4, 4, 0, "É\n\nÉ\nlast"),
    ]
    index = index.delete(documents(spark, [(2, None), (2, None), (99, None)]))
    assert count_occupied_slots(index) == 0
    assert count_rows(index.clean(docs), "doc_id", "text") == Counter(rows)


def test_filters_resize_reshard_and_work_without_broadcast(spark):
    index = LineIndex.empty(spark, 2, shard_keys=32)
    rows = []
    for doc_id, n_lines in enumerate([900, 20, 400, 800]):
        rows.append((doc_id, "\n".join(f"line {i}" for i in range(n_lines))))
        index = index.insert(documents(spark, rows[-1:]))
        assert count_occupied_slots(index) == (n_lines if doc_id else 0)
    assert index.shards == 32
    for broadcast_limit in (0, 2000, 10**6):
        assert count_rows(
            index.clean(documents(spark, rows), broadcast_limit)
        ) == reference_dedup_lines(rows, rows, 2)


def test_incremental_updates_keep_index_consistent(spark):
    rng = Random(3)
    lines = [f"line {i}" for i in range(60)]
    rows = [(doc_id or None, "\n".join(rng.sample(lines, 4))) for doc_id in range(45)]
    index = LineIndex.empty(spark, 3).insert(documents(spark, rows[:42]))
    index = index.delete(documents(spark, rows[:2])).insert(documents(spark, rows[40:]))
    doc_counts = Counter(line for _, text in rows[2:] for line in text.split("\n"))
    assert sorted(row.documents for row in index.counts.collect()) == sorted(
        doc_counts.values()
    )
    assert count_occupied_slots(index) == sum(
        count >= 3 for count in doc_counts.values()
    )
    assert count_rows(index.clean(documents(spark, rows))) == reference_dedup_lines(
        rows, rows[2:], 3
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    for threshold in (1, 2):
        index = LineIndex.empty(spark, threshold).insert(odd_docs)
        assert count_rows(index.clean(odd_docs)) == reference_dedup_lines(
            EDGE_CASE_ROWS, EDGE_CASE_ROWS, threshold
        )
    assert (
        LineIndex.empty(spark).insert(no_docs).delete(no_docs).clean(no_docs).collect()
        == []
    )
