"""A compressed file format that stores token ids as bit or byte planes.

Ids are split into fixed-size blocks. Each block is transposed (bit shuffle or byte shuffle) so that
the same bit or byte of every id is contiguous, and each resulting plane is compressed independently
with Zstandard. All numbers are little-endian. The file layout is:

    chunks           compressed planes of each block, least significant first
    chunk index      uint64: start offset of each plane, then the end offset of the last one
    document index   per document: doc_id int64, null flag (one byte), token count int64
    trailer          token and document counts uint64; block size uint32; id bits, plane bits uint8;
                     MAGIC
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from ledgerloom.llm.tokens import ID_TYPE

MAGIC = b"PLANES01"
_TRAILER_FORMAT = "<QQIBB8s"
_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("size", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Block encoding parameters: ids per block, bits per id and plane width (1 or 8 bits)."""

    block_size: int
    id_bits: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or self.block_size < 1
            or not 1 <= self.id_bits <= 32
        ):
            raise ValueError(f"Not a possible layout: {self}")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def shuffle(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a block of ids into bit or byte planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def unshuffle(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of `count` ids from its planes."""
        ids = np.zeros(count, ID_TYPE)
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(ID_TYPE) << shift
        return ids


class PlaneWriter:
    """Writes tokenized documents to a stream, buffering at most one partial block of ids."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._offsets, self._index = [0], []
        self.tokens = self.documents = 0

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            sizes,
        ]
        self._index.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes())
        self.tokens += len(token_ids)
        self.documents += len(sizes)
        token_ids = np.concatenate([self._pending, token_ids])
        block_size = self._layout.block_size
        *blocks, self._pending = np.split(
            token_ids, range(block_size, len(token_ids) + 1, block_size)
        )
        for block in blocks:
            self._write_chunk(block)

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk(self._pending)
        self._stream.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._stream.writelines(self._index)
        trailer_fields = self.tokens, self.documents, *astuple(self._layout), MAGIC
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer_fields))

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in self._layout.shuffle(block):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Random-access reader that decompresses only the chunks overlapping the requested range."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = file.size() - trailer_size
        if trailer_offset < 0 or not (
            trailer := file.read_at(trailer_size, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("Not a complete file of token planes")
        self.tokens, num_docs, *layout_fields, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self.layout = PlaneLayout(*layout_fields)
        num_offsets = (
            -(-self.tokens // self.layout.block_size) * len(self.layout.shifts) + 1
        )
        index_size = (
            num_offsets * _OFFSET_DTYPE.itemsize + num_docs * _DOCUMENT_DTYPE.itemsize
        )
        index_bytes = file.read_at(index_size, trailer_offset - index_size)
        self._offsets = np.frombuffer(index_bytes, _OFFSET_DTYPE, num_offsets).tolist()
        doc_index = np.frombuffer(
            index_bytes, _DOCUMENT_DTYPE, offset=num_offsets * _OFFSET_DTYPE.itemsize
        )
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["unnamed"].copy()
        )
        self.boundaries = np.append(0, doc_index["size"].cumsum())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)` of this file."""
        if not 0 <= start < end <= self.tokens:
            raise IndexError(f"No ids {start} to {end} in a file of {self.tokens}")
        block_size = self.layout.block_size
        chunks = [
            self._chunk(i)
            for i in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(chunks)[start % block_size :][: end - start]

    def _chunk(self, index: int) -> np.ndarray:
        num_planes = len(self.layout.shifts)
        block_size = self.layout.block_size
        chunk_start, *plane_ends = self._offsets[
            index * num_planes : (index + 1) * num_planes + 1
        ]
        data = self._file.read_at(plane_ends[-1] - chunk_start, chunk_start)
        plane_offsets = [0, *(offset - chunk_start for offset in plane_ends)]
        planes = [
            zstandard.decompress(data[start:end])
            for start, end in pairwise(plane_offsets)
        ]
        return self.layout.unshuffle(
            planes, min(block_size, self.tokens - index * block_size)
        )
