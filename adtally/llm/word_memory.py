"""Cache token ids by word so that each worker encodes a frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from adtally.llm.arrays import Ragged
from adtally.llm.words import Words

_SLOT_BITS = 22
_MAX_WORDS = 1 << 21
_MAX_BYTES = 24 * 1024 * 1024


class _ByteStringBuffer:
    """A fixed-capacity, append-only buffer of byte strings. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = np.empty(_MAX_BYTES, np.uint8)
        self._bounds = np.zeros(_MAX_WORDS + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def has_room(self, rows: Ragged) -> bool:
        end = int(self._bounds[self.count]) + len(rows.values)
        return end <= len(self._data) and self.count + len(rows) < len(self._bounds)

    def extend(self, rows: Ragged) -> None:
        start = self._bounds[self.count]
        self._data[start : start + len(rows.values)] = rows.values
        self._bounds[self.count : self.count + len(rows.bounds)] = start + rows.bounds
        self.count += len(rows)


class _WordHashTable:
    """A hash table from words to token ids. On collision, a slot keeps its existing word.

    Unused slots point to the empty word, which has no token ids.
    """

    def __init__(self) -> None:
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.is_full = False

    def look_up(
        self, distinct_words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        data = Ragged.from_binary(distinct_words)
        words = Words(
            data, data.bounds[:-1], data.bounds[1:], np.arange(len(data.bounds))
        )
        slots = (words.hashes().values >> (64 - _SLOT_BITS)).astype(np.intp)
        entries = self._slots.take(slots)
        is_miss = pc.not_equal(
            self._words.take(entries), distinct_words.view(pa.binary())
        )
        new_words = distinct_words.filter(is_miss)
        new_ids = pa.array(
            encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        new_slots = slots[np.flatnonzero(is_miss)]
        self._remember(
            new_slots, Ragged.from_binary(new_words), Ragged.from_binary(new_ids)
        )
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

    def _remember(self, slots: np.ndarray, words: Ragged, ids: Ragged) -> None:
        self.is_full = not (self._words.has_room(words) and self._ids.has_room(ids))
        if not self.is_full:
            insert_indices = np.flatnonzero(self._slots[slots] == 0)
            self._slots[slots[insert_indices]] = self._words.count + insert_indices
            self._words.extend(words)
            self._ids.extend(ids)


class WordCache:
    """A bounded cache of token ids in each Python worker, reset when full.

    The table is stored inside a broadcast value because workers reuse those across tasks.
    Results never depend on the cache contents.
    """

    def __init__(self, spark: SparkSession, dtype: np.dtype) -> None:
        self._dtype = dtype
        self._shelf = spark.sparkContext.broadcast([])

    def encode(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        encode_uncached: Callable[[list[str]], list[bytes]],
    ) -> Ragged:
        """Return each text's token ids, given the flattened words and per-text word offsets."""
        table_holder = self._shelf.value
        table = table_holder.pop() if table_holder else _WordHashTable()
        dict_encoded = words.dictionary_encode()
        ids = table.look_up(dict_encoded.dictionary, encode_uncached).take(
            dict_encoded.indices
        )
        if not table.is_full:
            table_holder.append(table)
        ids_by_word = Ragged.from_binary(ids, self._dtype)
        return Ragged(ids_by_word.values, ids_by_word.bounds[offsets])
