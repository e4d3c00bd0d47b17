"""All documents in these tests, including the insults, are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text, count_rows
from tests.llm.test_sharding import assert_contiguous_slots

BENCHMARK_QUESTION = "how many moons does the seventh planet of that system have"


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes a source directory for the given documents."""

    def write_corpus(docs):
        tables = {
            "documents": docs,
            "labels": spark.createDataFrame([(1, 0)], "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_QUESTION)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    rows = [(i, generate_text(i, 400), "en", "abc"[i % 3]) for i in range(48)]
    rows += [
        (100, f"{generate_text(100)}. You are a worthless idiot.", "en", "a"),
        (101, generate_text(5, 400).replace(" ", "\n"), "en", "a"),
        (102, f"{generate_text(6, 400)} more", "en", "a"),
        (
            103,
            f"{generate_text(103)} {BENCHMARK_QUESTION.replace('seventh', '7th')}",
            "en",
            "a",
        ),
    ]
    docs, ids_by_stage = documents(spark, rows), []
    source_dir = corpus(docs)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        stage(spark, docs, source_dir).write.parquet(f"{source_dir}/{name}")
        docs = spark.read.parquet(f"{source_dir}/{name}")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = list(range(48))
    assert ids_by_stage[:3] == [
        [*clean_ids, 101, 102, 103],
        [*clean_ids, 103],
        clean_ids,
    ]
    assert (
        count_rows(docs, "source") == {("a",): 30, ("b",): 12, ("c",): 6}
        and ids_by_stage[3] == ids_by_stage[4]
    )
    assert_contiguous_slots(docs.collect())


def test_retained_edge_case_rows_are_unchanged(spark, corpus, odd_docs):
    output_df = corpus_pipeline.run(spark, corpus(odd_docs))
    output_rows, input_rows = (
        set(count_rows(df.drop("shard", "slot"))) for df in (output_df, odd_docs)
    )
    assert set() < output_rows < input_rows
    assert_contiguous_slots(output_df.collect())


def test_empty_input_returns_no_rows(spark, corpus, no_docs):
    assert corpus_pipeline.run(spark, corpus(no_docs)).collect() == []
