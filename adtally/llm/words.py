"""Vectorized word splitting and hashing.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from adtally.llm.arrays import Ragged, lengths_to_offsets, mix64, concat_ranges

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, represented as UTF-8 byte ranges.

    Attributes:
        texts: The bytes of each text.
        starts: The start offset of each word in ``texts.values``.
        ends: The exclusive end offset of each word.
        bounds: The index of each text's first word, followed by the total word count.
    """

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on whitespace. Null texts have no words."""
        data = Ragged.from_binary(texts)
        return cls.between(data, is_space(data.values))

    @classmethod
    def between(cls, texts: Ragged, is_separator: np.ndarray) -> Self:
        """Split texts on the bytes where ``is_separator`` is true."""
        is_boundary = np.ones(len(is_separator) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
        is_boundary[texts.bounds] = True
        is_word_byte = ~is_separator
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        data = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        byte_masks = np.array(
            [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _ODD_MULTIPLIER
        hashes = mix64(
            hashes ^ (uint64_windows[self.starts] & byte_masks[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_windows[self.starts[pending] + offset]
                & byte_masks[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        view = memoryview(data)
        long_words = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_words
        ]
        return Ragged(hashes, self.bounds)


def extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend the hashes of word sequences by one word each."""
    return hashes * _ODD_MULTIPLIER + next_word_hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.concatenate([word_hashes, np.zeros(n, np.uint64)])
    hashes = word_hashes
    for offset in range(1, n):
        hashes = extend_hashes(hashes, padded[offset : offset + len(word_hashes)])
    return mix64(hashes)


def hash_shingles(word_hashes: Ragged, n: int) -> Ragged:
    """Hash each text's ``n``-word shingles. A shorter text has one, or none if it has no words."""
    starts = word_hashes.bounds[:-1] + np.arange(len(word_hashes)) * n
    padded = np.zeros(len(word_hashes.values) + len(word_hashes) * n, np.uint64)
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    counts = np.maximum(word_hashes.lengths - n + 1, np.minimum(word_hashes.lengths, 1))
    return Ragged(
        ngram_hashes(padded, n)[concat_ranges(starts, counts)],
        lengths_to_offsets(counts),
    )
