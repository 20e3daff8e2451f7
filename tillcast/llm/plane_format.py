"""A file format for token ids that compresses each bit or byte position separately.

Ids are split into fixed-size blocks. Each block is transposed into *planes*, the first holding the
lowest bit or byte of every id, and each plane is stored as one checksummed Zstandard frame.
High-order planes are nearly constant, so always storing 32-bit ids adds almost no overhead.

All numbers are little-endian. A file consists of:

| Part           | Content                                                                     |
| -------------- | --------------------------------------------------------------------------- |
| header         | MAGIC                                                                       |
| frames         | compressed planes, ordered by block and then by plane                       |
| chunk index    | the start offset of every frame and the end offset of the last, as int64    |
| document index | all document ids, followed by their token counts, as int64                  |
| footer         | `Layout`, frame count and document count, as int64, followed by MAGIC       |
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

from tillcast.llm.texts import lengths_to_offsets

MAGIC = b"TOKPLAN1"
_FOOTER_FORMAT = "<4q8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)


class Layout(NamedTuple):
    """The number of ids per block (the last may have fewer) and the plane depth (1 or 8 bits)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    @property
    def n_planes(self) -> int:
        return 32 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def to_ids(self, planes: np.ndarray) -> np.ndarray:
        """Invert `to_planes`. With bit planes, output is zero-padded to a multiple of eight ids."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        return np.stack(planes, axis=1).view("<u4").ravel()


class PlaneWriter:
    """Writes one file sequentially, buffering at most one block of ids plus the indexes."""

    def __init__(self, stream: BinaryIO, layout: Layout, level: int = 3):
        if layout.plane_bits not in (1, 8) or layout.block_ids < 1:
            raise ValueError(
                f"Planes are 1 or 8 bits deep, and blocks are not empty: {layout}"
            )
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._offsets = [stream.write(MAGIC)]
        self.doc_ids = []
        self._lengths = []
        self.n_tokens = 0

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in `ids`."""
        self.doc_ids += doc_ids.tolist()
        self._lengths += lengths.tolist()
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        block_size = self._layout.block_ids
        *blocks, self._pending = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        if len(self._pending):
            self._write_block(self._pending)
        self._stream.write(
            np.array(self._offsets + self.doc_ids + self._lengths, "<i8").tobytes()
        )
        counts = len(self._offsets) - 1, len(self.doc_ids)
        self._stream.write(struct.pack(_FOOTER_FORMAT, *self._layout, *counts, MAGIC))

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Random-access file reader. Document i has id `doc_ids[i]` and token offset `starts[i]`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, os.SEEK_END) - _FOOTER_SIZE
        if footer_start < 0 or not (
            footer := self._bytes(footer_start, _FOOTER_SIZE)
        ).endswith(MAGIC):
            raise ValueError("Not a complete token file")
        *layout, n_frames, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = 8 * (n_frames + 1 + 2 * n_docs)
        indexes = np.frombuffer(
            self._bytes(footer_start - index_size, index_size), "<i8"
        )
        self._offsets, self.doc_ids, lengths = np.split(
            indexes, np.cumsum([n_frames + 1, n_docs])
        )
        self.layout = Layout(*layout)
        self.starts = lengths_to_offsets(lengths)
        # Cache the last decoded block, since a sequential read starts where the previous one ended.
        self._block = lru_cache(maxsize=1)(self._decode_block)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks needed."""
        block_size = self.layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : end - start
        ]

    def _decode_block(self, block_index: int) -> np.ndarray:
        offsets = self._offsets[block_index * self.layout.n_planes :][
            : self.layout.n_planes + 1
        ]
        frames = self._bytes(offsets[0], offsets[-1] - offsets[0])
        planes = [
            zstandard.decompress(frames[a:b]) for a, b in pairwise(offsets - offsets[0])
        ]
        ids = self.layout.to_ids(
            np.array([np.frombuffer(plane, np.uint8) for plane in planes])
        )
        return ids[: self.layout.block_ids]

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
