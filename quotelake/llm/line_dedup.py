"""Line-level deduplication across documents, using an index that supports inserts and deletes.

A line's key is the first 128 bits of its SHA-256 after ASCII trimming and lowercasing. A table
holds the exact document frequency of each key. Sharded cuckoo filters hold the keys that are
frequent enough to drop: a key is inserted when its count reaches the threshold and deleted when it
falls below. The filters keep nearly all other lines out of the shuffle. Their matches are verified
against the exact counts, so a false positive never drops a line.

See :mod:`quotelake.llm` for how nulls, duplicates, long texts, empty tables and extra columns are
handled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from quotelake.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches,
    positions_within_runs,
)
from quotelake.llm.corpus import IDENTITY_FIELD, select_identity_and_text
from quotelake.llm.cuckoo import CuckooFilter
from quotelake.operators.joins import join_dimension
from quotelake.operators.shaping import create_empty_df, union_by_name
from quotelake.sources.files import Folder
from quotelake.workspace import materialize

_LINE_KEY = ["high", "low"]
_LINES_SCHEMA = f"{IDENTITY_FIELD}, position long, high long, low long"
_TABLE_SCHEMAS = {
    "references": "owner struct<doc_id: long>, high long, low long",
    "counts": "high long, low long, documents long",
    "filters": "shard long, content binary",
}
_SETTINGS_FILE = "index.json"


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of the lines in a set of documents. Each update returns a new index.

    ``references`` maps each document to its keys, ``counts`` has each key's document frequency,
    and ``filters`` has one cuckoo filter per shard. The shard count doubles whenever shards hold
    more than ``shard_keys`` keys on average. Rows with the same ``doc_id``, including null, count
    as one document. Blank lines have no key and are never dropped.

    A small update scans the tables, but only re-aggregates the affected keys and filters.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shard_keys: int
    shards: int = 16

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shard_keys: int = 1 << 18
    ) -> LineIndex:
        """Create an empty index that drops lines found in at least ``min_documents`` documents."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = [
            create_empty_df(spark, StructType.fromDDL(schema))
            for schema in _TABLE_SCHEMAS.values()
        ]
        return cls(*tables, min_documents, shard_keys)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by :meth:`save`."""
        settings = json.loads(Folder(spark, path).read(_SETTINGS_FILE))
        tables = [
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
            for name in _TABLE_SCHEMAS
        ]
        return cls(*tables, **settings)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SCHEMAS
        }
        Folder(self.counts.sparkSession, path).create(
            _SETTINGS_FILE, json.dumps(settings)
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add the documents' lines to the index. This operation is idempotent."""
        lines = select_identity_and_text(docs).mapInArrow(_hash_lines, _LINES_SCHEMA)
        incoming_refs = lines.select(
            struct("identity.doc_id").alias("owner"), *_LINE_KEY
        ).distinct()
        existing_refs = join_dimension(
            self.references, _select_document_keys(docs), ["owner"], "left_semi"
        )
        new_refs = materialize(
            incoming_refs.join(existing_refs, ["owner", *_LINE_KEY], "left_anti")
        )
        return self._recounted(self.references.union(new_refs), new_refs, +1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been inserted."""
        doc_keys = materialize(_select_document_keys(docs))
        deleted_refs, remaining_refs = (
            materialize(join_dimension(self.references, doc_keys, ["owner"], how))
            for how in ("left_semi", "left_anti")
        )
        return self._recounted(remaining_refs, deleted_refs, -1)

    def clean(self, docs: DataFrame, broadcast_bytes: int = 64 * MEGABYTE) -> DataFrame:
        """Drop frequent lines. Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` per row.

        An empty text counts as one blank line. Filters are broadcast up to ``broadcast_bytes`` in
        total. Lines in other shards are joined directly to the exact counts, with the same result.
        """
        texts = select_identity_and_text(docs)
        n_shards = self.shards
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(
            self._filters_within(broadcast_bytes)
        )

        def filter_candidates(batches: Batches) -> Batches:
            filters = {
                shard: CuckooFilter(content)
                for shard, content in broadcast_filters.value.items()
            }
            for lines in _hash_lines(batches):
                hashes = lines["high"].to_numpy()
                is_candidate = np.ones(len(lines), bool)
                for shard, row_idx in _group_by_shard(
                    lines["low"].to_numpy() % n_shards
                ):
                    if shard in filters:
                        is_candidate[row_idx] = filters[shard].may_contain(
                            hashes[row_idx]
                        )
                yield lines.filter(is_candidate)

        frequent_keys = self.counts.filter(col("documents") >= self.min_documents)
        frequent_lines = join_dimension(
            texts.mapInArrow(filter_candidates, _LINES_SCHEMA),
            frequent_keys,
            _LINE_KEY,
            "left_semi",
        )
        dropped_by_doc = frequent_lines.groupBy("identity").agg(
            collect_set("position").alias("dropped")
        )
        joined = join_dimension(texts, dropped_by_doc, ["identity"], "left").withColumn(
            "lines", split("text", "\n")
        )
        dropped_positions = coalesce("dropped", array())
        n_lines = size("lines").cast("long")
        retained_positions = array_except(
            sequence(lit(0), n_lines - 1), dropped_positions
        )
        return joined.select(
            "identity.doc_id",
            n_lines.alias("n_lines"),
            size(dropped_positions).cast("long").alias("n_dropped"),
            concat_ws(
                "\n", transform(retained_positions, lambda i: col("lines")[i])
            ).alias("text"),
        )

    def _recounted(
        self, references: DataFrame, changed_refs: DataFrame, delta: int
    ) -> LineIndex:
        """Return a new index with ``delta`` added to the key's count for each changed reference."""
        old_counts = self.counts.withColumn("before", col("documents"))
        affected_counts = old_counts.join(
            changed_refs.select(*_LINE_KEY).distinct(), _LINE_KEY, "left_semi"
        )
        deltas = changed_refs.select(
            *_LINE_KEY, lit(delta).alias("documents"), lit(0).alias("before")
        )
        sums = [F.sum(name).alias(name) for name in ("documents", "before")]
        updated_counts = materialize(
            union_by_name([affected_counts, deltas]).groupBy(*_LINE_KEY).agg(*sums)
        )
        counts = union_by_name(
            [
                materialize(old_counts.join(updated_counts, _LINE_KEY, "left_anti")),
                updated_counts,
            ]
        )

        n_frequent_keys = counts.filter(col("documents") >= self.min_documents).count()
        n_shards = self.shards
        while n_frequent_keys > n_shards * self.shard_keys:
            n_shards *= 2
        return replace(
            self,
            references=references,
            counts=counts.filter(col("documents") > 0).drop("before"),
            filters=materialize(self._refiltered(counts, n_shards)),
            shards=n_shards,
        )

    def _refiltered(self, counts: DataFrame, n_shards: int) -> DataFrame:
        """Update filters where a count crossed the threshold, or rebuild all when resharding."""
        was_frequent, is_frequent = (
            col(name) >= self.min_documents for name in ("before", "documents")
        )
        shard = pmod("low", lit(n_shards)).alias("shard")
        keys = counts.filter(was_frequent | is_frequent).select(
            shard, "high", was_frequent.alias("was_in"), is_frequent.alias("is_in")
        )
        if n_shards != self.shards:
            return _update_filters(keys, self.filters.limit(0))
        changed_keys = keys.filter(col("was_in") != col("is_in"))
        changed_shards = materialize(changed_keys.select("shard").distinct())
        keys, filters = (
            df.join(changed_shards, "shard", "left_semi") for df in (keys, self.filters)
        )
        unchanged_filters = self.filters.join(changed_shards, "shard", "left_anti")
        return union_by_name([_update_filters(keys, filters), unchanged_filters])

    def _filters_within(self, max_bytes: int) -> dict[int, bytes]:
        """Collect filters in shard order up to ``max_bytes``; a missing filter defaults to empty."""
        sizes = self.filters.select("shard", length("content").alias("size"))
        cumulative_sizes = sizes.withColumn(
            "size", F.sum("size").over(Window.orderBy("shard"))
        )
        cutoff_shard = coalesce(F.min("shard"), lit(self.shards))
        n_selected = (
            cumulative_sizes.filter(col("size") > max_bytes)
            .select(cutoff_shard)
            .first()[0]
        )
        stored = dict(self.filters.filter(col("shard") < n_selected).collect())
        empty_filter = CuckooFilter.holding(np.empty(0, np.int64)).to_bytes()
        return {
            shard: bytes(stored.get(shard, empty_filter)) for shard in range(n_selected)
        }


def _select_document_keys(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(struct(doc_id).alias("owner")).distinct()


def _hash_lines(batches: Batches) -> Batches:
    """Emit one row per non-blank line with its document identity, position and key."""
    for chunk in split_batches(batches, 4 * MEGABYTE):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten()).cast(pa.large_binary())
        non_blank_idx = np.flatnonzero(pc.binary_length(keys))
        digests = b"".join(
            sha256(key).digest()[:16] for key in keys.take(non_blank_idx).to_pylist()
        )
        digest_halves = np.frombuffer(digests, "<i8")
        yield pa.record_batch(
            {
                "identity": chunk["identity"].take(
                    pc.list_parent_indices(lines).take(non_blank_idx)
                ),
                "position": positions_within_runs(lines.value_lengths().to_numpy())[
                    non_blank_idx
                ],
                "high": digest_halves[0::2],
                "low": digest_halves[1::2],
            }
        )


def _group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sort_idx = np.argsort(shard_ids)
    unique_shards, starts = np.unique(shard_ids[sort_idx], return_index=True)
    return zip(unique_shards.tolist(), np.split(sort_idx, starts[1:]))


def _update_filters(keys: DataFrame, filters: DataFrame) -> DataFrame:
    cogrouped = keys.groupBy("shard").cogroup(filters.groupBy("shard"))
    return cogrouped.applyInArrow(_update_shard_filter, _TABLE_SCHEMAS["filters"])


def _update_shard_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter, rebuilding it if it is missing or full."""
    hashes, was_frequent, is_frequent = (
        keys[name].to_numpy() for name in ("high", "was_in", "is_in")
    )
    shard_filter = CuckooFilter(stored["content"][0].as_py()) if len(stored) else None
    if shard_filter is not None:
        shard_filter.delete(hashes[was_frequent & ~is_frequent])
    if shard_filter is None or not shard_filter.insert(
        hashes[is_frequent & ~was_frequent]
    ):
        shard_filter = CuckooFilter.holding(hashes[is_frequent])
    return pa.table({"shard": keys["shard"][:1], "content": [shard_filter.to_bytes()]})
