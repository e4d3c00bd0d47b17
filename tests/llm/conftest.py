"""Fixtures for the edge-case inputs that every operator must handle."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with nulls, duplicates, empty and very long texts, and conflicting column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    extra_columns = [lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample_texts(sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
