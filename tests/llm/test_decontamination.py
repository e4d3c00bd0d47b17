from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.decontamination import (
    ItemMatcher,
    find_best_match_end,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    split_normalized_words,
)
from quotelake.llm.queries import benchmark_contamination
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, count_rows

BENCHMARK_SCHEMA = "item_id long, text string"
words_strategy = st.lists(st.sampled_from(["a", "b", "ab", "c"]), max_size=90)


def substring_edit_distances(pattern, text):
    """Return the last row of the standard edit-distance matrix, letting a match start anywhere."""
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@given(words_strategy.filter(len), words_strategy)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = substring_edit_distances(pattern * 3, text)
    assert find_best_match_end(pattern * 3, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(max_examples=500)
@given(words_strategy.filter(len), words_strategy, st.sampled_from([0, 0.2, 0.5, 0.9]))
def test_matcher_has_no_false_negatives_within_max_edit_distance(
    pattern, text, edit_rate
):
    leaks = list(ItemMatcher([(1, " ".join(pattern))], edit_rate).leaks(" ".join(text)))
    min_distance = min(substring_edit_distances(pattern, text))
    expected = min_distance if min_distance <= int(len(pattern) * edit_rate) else None
    assert min((leak.distance for leak in leaks), default=None) == expected
    for leak in leaks:
        assert (
            substring_edit_distances(pattern, text[leak.first_word : leak.end_word])[-1]
            == leak.distance
        )


def test_unicode_variants_do_not_count_as_edits():
    # The question is synthetic test data.
    matcher = ItemMatcher([(1, "Which river flows through the café quarter?")], 0)
    unnormalized_text = (
        "Which riv\u00ader \ufb02ows through\u200b the cafe\u0301 quar\u200bter?"
    )
    assert list(matcher.leaks(unnormalized_text)) == [(1, 0, 0, 7)]


def test_finds_fuzzy_matches_in_any_benchmark_block(spark):
    # The questions are synthetic test data.
    item = "Which of these rivers flows through the most capital cities?"
    items = [(1, item), (1, item), (2, "哪条河最长"), (3, None), (4, "?!")]
    texts = [
        "Quiz: WHICH of these rivers\nflows, through the most capital cities",
        "which of those rivers flows through most capital cities of all",
        "which of those streams flows through most capital cities of all",
        f"请问哪条河最长呢 {item}",
    ]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    leaks = find_leaks(docs, benchmark, block_bytes=40)
    assert sorted((row.identity.doc_id, *row[1:]) for row in leaks.collect()) == [
        (0, 1, 0, 1, 11),
        (1, 1, 2, 0, 9),
        (3, 1, 0, 8, 18),
        (3, 2, 0, 2, 7),
    ]
    assert sorted(build_contamination_report(docs, leaks).collect()) == [
        (0, True, 1, 1, 0),
        (1, True, 1, 1, 2),
        (2, False, 0, None, None),
        (3, True, 2, 1, 0),
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample, sample_texts):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(split_normalized_words(item)) for item in items]
    texts = {
        doc_id: " ".join(split_normalized_words(text))
        for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report = benchmark_contamination(spark, sample).select("doc_id", "contaminated")
    assert dict(report.collect()) == expected and any(expected.values())


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame(
        [(None, generate_text(9)), (2, generate_text(3999, 50))], BENCHMARK_SCHEMA
    )
    output_counts = count_rows(drop_contaminated(odd_docs, benchmark, 0.1))
    input_counts = count_rows(odd_docs)
    assert output_counts < input_counts
    assert sorted(str(row[0]) for row in (input_counts - output_counts).elements()) == [
        str(2**63 - 1),
        "None",
    ]
    report = build_contamination_report(
        odd_docs, find_leaks(odd_docs, benchmark.limit(0))
    )
    assert count_rows(report, "contaminated") == {(False,): len(EDGE_CASE_ROWS)}
    assert drop_contaminated(no_docs, benchmark).collect() == []
