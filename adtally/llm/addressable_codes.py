"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for token ids.

Token ids are mapped to frequency ranks, and each rank is split into chunks of a few bits. Level
0 stores the first chunk of every rank, level 1 the second chunk of ranks that need one, and so
on. A continuation bitmap flags the chunks that continue, and the number of set bits before a
chunk is its index on the next level. A directory of cumulative popcounts avoids a full scan.

The file format is little-endian, with every section padded to a multiple of eight bytes:

    magic       ``TOKDAC01``
    header      int64: document count, symbol count, then the chunk count of each of five levels
    doc ids     int64 per document, then a bitmap with a set bit for each null id
    bounds      int64: each document's start offset, then the total token count
    symbols     uint32: the token id of each rank
    per level   chunks, continuation bitmap, and the int64 popcount before every 512th chunk
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from adtally.llm.arrays import Ragged, lengths_to_offsets

MAGIC = b"TOKDAC01"
CHUNK_BITS = (8, 4, 4, 8, 8)
_DIRECTORY_STEP = 512


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits == 8:
        return chunks
    padded = np.append(chunks, np.zeros(len(chunks) % 2, np.uint8))
    return padded[0::2] | (padded[1::2] << 4)


def _unpack(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    return (
        packed
        if bits == 8
        else np.column_stack([packed & 15, packed >> 4]).ravel()[:count]
    )


def encode(doc_ids: pa.Array, tokens: Ragged) -> bytes:
    """Serialize document ids and their tokens to the token file format."""
    counts = np.bincount(tokens.values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_token = np.zeros(len(counts), np.uint32)
    rank_by_token[symbols] = np.arange(len(symbols))
    remaining = rank_by_token.take(tokens.values)
    header, levels = [len(tokens), len(symbols)], []
    for bits in CHUNK_BITS:
        header.append(len(remaining))
        has_next = remaining >= 1 << bits
        bitmap = np.packbits(has_next, bitorder="little")
        directory = lengths_to_offsets(np.bitwise_count(bitmap))[
            : -1 : _DIRECTORY_STEP // 8
        ]
        levels += [
            _pack(remaining.astype(np.uint8) & ((1 << bits) - 1), bits),
            bitmap,
            directory,
        ]
        remaining = remaining.compress(has_next) >> bits
    sections = [
        np.array(header, "<i8"),
        doc_ids.fill_null(0).to_numpy(),
        np.packbits(
            doc_ids.is_null().to_numpy(zero_copy_only=False), bitorder="little"
        ),
        tokens.bounds.astype("<i8"),
        symbols.astype("<u4"),
        *levels,
    ]
    return MAGIC + b"".join(
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )


class _FileArray(NamedTuple):
    """A file-backed array that supports random access."""

    source: pa.NativeFile
    offset: int
    dtype: np.dtype
    length: int

    def read(self, start: int = 0, end: int | None = None) -> np.ndarray:
        itemsize = self.dtype.itemsize
        count = (self.length if end is None else end) - start
        data = self.source.read_at(count * itemsize, self.offset + start * itemsize)
        return np.frombuffer(data, self.dtype, count)

    def item(self, index: int) -> int:
        return int(self.read(index, index + 1)[0])

    def bits(self, count: int) -> np.ndarray:
        return np.unpackbits(self.read(), count=count, bitorder="little").view(bool)


class _Level(NamedTuple):
    bits: int
    length: int
    chunks: _FileArray
    bitmap: _FileArray
    directory: _FileArray

    def chunk(self, index: int) -> int:
        byte_index, shift = divmod(index * self.bits, 8)
        return self.chunks.item(byte_index) >> shift & ((1 << self.bits) - 1)

    def next_place(self, index: int) -> int | None:
        """Return the next-level index for the chunk at ``index``, or None for a final chunk."""
        block, bit_offset = divmod(index, _DIRECTORY_STEP)
        block_bytes = self.bitmap.read(block * _DIRECTORY_STEP // 8, index // 8 + 1)
        block_bits = int.from_bytes(block_bytes, "little")
        if not block_bits >> bit_offset & 1:
            return None
        return (
            self.directory.item(block)
            + (block_bits & ((1 << bit_offset) - 1)).bit_count()
        )


class CodeFileReader:
    """Token file reader that supports both full decoding and random access."""

    def __init__(self, source: pa.NativeFile) -> None:
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file")
        offset = len(MAGIC)

        def next_section(
            dtype: DTypeLike, count: int, values_per_item: int = 1
        ) -> _FileArray:
            nonlocal offset
            section = _FileArray(
                source, offset, np.dtype(dtype), -(-count // values_per_item)
            )
            offset += -(-section.length * section.dtype.itemsize // 8) * 8
            return section

        num_docs, num_symbols, *lengths = (
            next_section("<i8", 2 + len(CHUNK_BITS)).read().tolist()
        )
        self._doc_ids = next_section("<i8", num_docs)
        self._null_ids = next_section("u1", num_docs, 8)
        self._bounds = next_section("<i8", num_docs + 1)
        self._symbols = next_section("<u4", num_symbols)
        self._levels = [
            _Level(
                bits,
                length,
                chunks=next_section("u1", length, 8 // bits),
                bitmap=next_section("u1", length, 8),
                directory=next_section("<i8", length, _DIRECTORY_STEP),
            )
            for bits, length in zip(CHUNK_BITS, lengths)
        ]
        if offset != source.size():
            raise ValueError(f"A token file of {offset} bytes has {source.size()}")

    def token(self, position: int) -> int:
        """Return the token id at ``position``, reading at most 73 bytes per level."""
        if not 0 <= position < self._levels[0].length:
            raise IndexError(position)
        rank, shift, index = 0, 0, position
        for level in self._levels:
            rank |= level.chunk(index) << shift
            shift += level.bits
            if (index := level.next_place(index)) is None:
                break
        return self._symbols.item(rank)

    def doc_ids(self) -> pa.Array:
        """Return the id of each document."""
        return pa.array(
            self._doc_ids.read(), mask=self._null_ids.bits(self._doc_ids.length)
        )

    def tokens(self) -> Ragged:
        """Decode the token ids of all documents, one row per document."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            high_bits = ranks << level.bits
            ranks = _unpack(level.chunks.read(), level.bits, level.length).astype(
                np.uint32
            )
            ranks[np.flatnonzero(level.bitmap.bits(level.length))] |= high_bits
        return Ragged(self._symbols.read().take(ranks), self._bounds.read())
