"""Write a corpus as token ID files sorted by ``doc_id``, and read them back.

    <path>/tokens-000000.planes    one file per range partition; see ``plane_format``
    <path>/manifest/               Parquet table of file names, counts and global token offsets

Each task writes to a unique temporary file and renames it on completion. Retried tasks write
identical bytes and the manifest is written last, so executor loss never commits partial output.

See :mod:`quotelake.llm` for handling of nulls, duplicates, long texts, empty tables and extra
columns.
"""

from __future__ import annotations

from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    octet_length,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from quotelake.llm.batches import MEGABYTE, Batches, split_batches, chunk_ranges
from quotelake.llm.corpus import text_or_empty
from quotelake.llm.encoding import Encoder
from quotelake.llm.plane_format import Layout, PlaneReader, PlaneWriter
from quotelake.sources.files import Folder


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 18,
    text_bytes_per_file: int = 48 * MEGABYTE,
) -> None:
    """Tokenize each row's text, append ``end_id`` and write the result to a new or empty folder.

    An empty text is encoded as just ``end_id``. Rows are sorted by ``doc_id`` (nulls last), then
    by text hash. A small corpus is split into smaller files to use all cores. ``path`` must be on
    a file system that both Spark and PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    uri = folder.uri
    max_token_id = max(
        1, end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    layout = Layout((max_token_id.bit_length() + 7) // 8, plane_bits, chunk_ids)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Batches) -> Batches:
        encoder, (fs, root) = Encoder(tokenizer_broadcast.value), _resolve_file_system(
            uri
        )
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.planes"
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path := f"{root}/_draft-{uuid4().hex}"
        ) as stream:
            writer = PlaneWriter(stream, layout)
            for batch in split_batches(batches, 2 * MEGABYTE):
                ids, offsets = encoder.encode(batch["text"])
                doc_ids = batch["doc_id"].drop_null().to_numpy()
                writer.add(
                    doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)
                )
            writer.finish()
        fs.move(temp_path, f"{root}/{file_name}")
        entry = {
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_ids": writer.n_ids,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    text_bytes = texts.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_files = max(
        -(-text_bytes // text_bytes_per_file), spark.sparkContext.defaultParallelism
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    manifest = sorted_texts.mapInArrow(
        write_partition, "file string, n_documents long, n_ids long"
    )
    start_offset = F.sum("n_ids").over(Window.orderBy(length("file"), "file")) - col(
        "n_ids"
    )
    manifest.withColumn("start", start_offset).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset (``start``) and token ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers, including the end token.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    uri = Folder(spark, path).uri

    def read_partition(batches: Batches) -> Batches:
        fs, root = _resolve_file_system(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_documents(PlaneReader(file), entry["start"])

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


def _read_documents(reader: PlaneReader, base_offset: int) -> Batches:
    for start, end in chunk_ranges(np.diff(reader.offsets), 1 << 21):
        offsets = reader.offsets[start : end + 1]
        ids = reader.read(offsets[0], offsets[-1]).astype("<u4", copy=False)
        byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[start:end], pa.int64()),
                "start": base_offset + offsets[:-1],
                "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
            }
        )
