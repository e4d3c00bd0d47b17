"""Helpers for reading a corpus, building row identity keys and selecting rows by key.

Operators compute their results on narrow tables keyed by ``identity``. The full texts are shuffled
at most once, when those results are joined back to the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)

from quotelake.operators.ranking import first_per_key

_IDENTITY_TYPE = "struct<doc_id: long, content: long>"
IDENTITY_FIELD = f"identity {_IDENTITY_TYPE}"


def read_corpus_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def identity(*extra_cols: str) -> Column:
    """Build a non-null key that distinguishes rows even when ids are duplicated or missing.

    The key is a struct of ``doc_id`` and a hash of the text and ``extra_cols``.
    """
    # Cast to the type read back from Parquet; a mismatch would add an extra shuffle to joins.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_cols))
    return key.cast(_IDENTITY_TYPE).alias("identity")


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select each row's ``identity`` and full ``text``."""
    return docs.select(identity(), text_or_empty())


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the ``doc_id`` string hashes to ``fold`` by CRC-32. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_rows_by_identity(
    docs: DataFrame, selection: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the full row for each ``identity`` in ``selection``, repeated ``copies`` times.

    Rows are deduplicated by identity, keeping the one whose non-text columns sort first as a string.
    """
    rows = docs.select(identity(*extra_cols), struct("*").alias("row"))
    rows = first_per_key(
        rows, ["identity"], [col("row").dropFields("text").cast("string")]
    )
    repeated = array_repeat("row", col("copies").cast("int"))
    return rows.join(selection, "identity").select(inline(repeated))
