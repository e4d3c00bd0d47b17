"""Queries that run each operator on a source folder and return one summary row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from quotelake.llm.class_model import ClassModel
from quotelake.llm.corpus import in_fold, read_corpus_table, text_or_empty
from quotelake.llm.decontamination import build_contamination_report, find_leaks
from quotelake.llm.line_dedup import LineIndex
from quotelake.llm.mixing import plan_mix, assign_cyclic_weights
from quotelake.llm.quality import find_near_duplicates, fit_quality_model, judge_quality
from quotelake.llm.sharding import assign_shards, compute_shard_id
from quotelake.llm.simhash import find_near_duplicate_groups
from quotelake.llm.token_files import read_token_files, write_token_files
from quotelake.llm.toxicity import THRESHOLD, ToxicityModel
from quotelake.sources.files import Folder
from quotelake.workspace import new_scratch_path

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    return find_near_duplicate_groups(read_corpus_table(spark, source)).select(
        "identity.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after adding a shard."""
    size = octet_length(text_or_empty()).cast("long") + 1
    summary_cols = {
        "size": size,
        "text_crc32": crc32(text_or_empty()),
        "law": lit("key"),
    }
    sharded_docs = assign_shards(
        read_corpus_table(spark, source).withColumns(summary_cols), SHARDS
    )
    grown_shard = compute_shard_id(sharded_docs, "doc_id", SHARDS + 1).alias(
        "grown_shard"
    )
    return sharded_docs.select("doc_id", *summary_cols, "shard", "slot", grown_shard)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_corpus_table(spark, source)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by ten or more documents and hash each document's remaining text."""
    docs = read_corpus_table(spark, source)
    cleaned = LineIndex.empty(spark).insert(docs).clean(docs)
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs = read_corpus_table(spark, source)
    leaks = find_leaks(docs, read_corpus_table(spark, source, "benchmark"))
    return build_contamination_report(docs, leaks)


def perplexity_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return text statistics and quality flags using Kneser-Ney models fit on the whole corpus."""
    docs = read_corpus_table(spark, source)
    near_dup_keys = find_near_duplicates(docs)
    model = fit_quality_model(docs, near_copies=near_dup_keys)
    return judge_quality(docs, model, near_copies=near_dup_keys)


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a class model trained with 10% of the documents held out."""
    docs = read_corpus_table(spark, source)
    held_out = in_fold(0, 10)
    model = ClassModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.class_tokens.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def stored_tokens(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum.

    ``tokenizer_file`` defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, source), path, tokenizer_file)
    Folder(spark, path).remove_on_exit()
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens, checksum)


def toxicity_model(docs: DataFrame, source: str) -> ToxicityModel:
    """Train a toxicity model on the source's ``labels``, holding out a third for evaluation."""
    labels = read_corpus_table(docs.sparkSession, source, "labels")
    return ToxicityModel.fit(docs, labels.filter(~in_fold(1, 3)))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, source)
    scores = toxicity_model(docs, source).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", predicted, "weight"
    )
