"""Five-stage pipeline that turns raw documents into a sharded training dataset.

Each stage takes the Spark session, the previous stage's output, and the source directory, which
also contains the ``labels`` and ``benchmark`` tables. Every stage passes through all columns,
including nulls. See each stage's operator for how it handles empty tables, empty or very long
texts, and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.corpus import read_corpus_table
from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.mixing import mix_sources, assign_cyclic_weights
from quotelake.llm.queries import SHARDS, SOURCE_WEIGHTS, toxicity_model
from quotelake.llm.sharding import assign_shards
from quotelake.llm.simhash import drop_near_duplicates
from quotelake.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id.

    All texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a unique ``slot`` within it, overwriting those columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
