"""Compressed token ID file format with byte or bit planes and random-access range reads.

Token IDs are split into fixed-size chunks. Each chunk is transposed so that a plane holds the same
byte or bit position of every ID, and each plane is compressed as one Zstandard frame. High-order
planes have low entropy and compress best. All integers are little-endian::

    planes        planes of chunk 0, planes of chunk 1, ...
    chunk index   int64 start offset of each plane, then the end offset of the last plane
    documents     int64 non-null doc_ids, then the int64 token count of each document
    footer        "IDPLANE1", Layout fields, token count, document count, non-null doc_id count
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

from quotelake.llm.batches import sizes_to_offsets

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<8s6q"


@dataclass(frozen=True)
class Layout:
    """Storage layout: bytes per token ID (up to 4), bits per plane (8 or 1) and IDs per chunk."""

    id_bytes: int
    plane_bits: int = 8
    chunk_ids: int = 1 << 18

    def __post_init__(self) -> None:
        if not (
            1 <= self.id_bytes <= 4 and self.plane_bits in (1, 8) and self.chunk_ids > 0
        ):
            raise ValueError(f"{self} is not a possible layout")

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return self.id_bytes * 8 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token IDs into one row of bytes per plane, least significant first."""
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes]
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` token IDs from their planes."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, 1, count), axis=0, bitorder="little"
            )
        return sum(
            plane.astype(np.uint32) << (8 * byte) for byte, plane in enumerate(planes)
        )


class PlaneWriter:
    """Streaming writer that buffers one chunk of token IDs plus 16 bytes per document."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._plane_sizes = []
        self._doc_ids = bytearray()
        self._lengths = bytearray()
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents.

        Documents with a null ``doc_id`` are omitted from ``doc_ids`` and must come last in the file.
        """
        self._doc_ids += doc_ids.astype("<i8").tobytes()
        self._lengths += lengths.astype("<i8").tobytes()
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            lengths
        )
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk, then write the chunk index, document table and footer."""
        if len(self._pending):
            self._write_chunk()
        counts = self.n_ids, self.n_documents, len(self._doc_ids) // 8
        self._stream.write(sizes_to_offsets(self._plane_sizes).astype("<i8").tobytes())
        self._stream.write(self._doc_ids + self._lengths)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, _MAGIC, *astuple(self._layout), *counts)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._plane_sizes.append(len(frame))


class PlaneReader:
    """Reader for a seekable plane file. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.seek(0, 2) - footer_size
        if footer_offset < 0 or not (
            footer := self._bytes(footer_offset, footer_size)
        ).startswith(_MAGIC):
            raise ValueError("this is not a whole file of id planes")
        _, *layout_fields, self.n_ids, n_documents, n_doc_ids = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self.layout = Layout(*layout_fields)
        n_bounds = -(-self.n_ids // self.layout.chunk_ids) * self.layout.planes + 1
        metadata_size = 8 * (n_bounds + n_doc_ids + n_documents)
        metadata = np.frombuffer(
            self._bytes(footer_offset - metadata_size, metadata_size), "<i8"
        )
        self._plane_bounds, doc_ids, lengths = np.split(
            metadata, [n_bounds, n_bounds + n_doc_ids]
        )
        self.doc_ids = doc_ids.tolist() + [None] * (n_documents - n_doc_ids)
        self.offsets = sizes_to_offsets(lengths)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, end)``, reading only the chunks needed."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"the file has {self.n_ids} ids, and not those from {start} to {end}"
            )
        first_chunk, offset_in_chunk = divmod(start, self.layout.chunk_ids)
        chunks = map(self._chunk, range(first_chunk, -(-end // self.layout.chunk_ids)))
        return np.concatenate([np.empty(0, np.uint32), *chunks])[offset_in_chunk:][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self.layout
        bounds = self._plane_bounds[chunk_index * layout.planes :][
            : layout.planes + 1
        ].tolist()
        frames = [self._bytes(start, end - start) for start, end in pairwise(bounds)]
        planes = np.frombuffer(
            b"".join(map(self._decompressor.decompress, frames)), np.uint8
        )
        count = min(layout.chunk_ids, self.n_ids - chunk_index * layout.chunk_ids)
        return layout.from_planes(planes.reshape(layout.planes, -1), count)

    def _bytes(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)
