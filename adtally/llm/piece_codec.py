"""SentencePiece BPE encoding and decoding, using dynamic programming over prefixes.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding their concatenation returns the same two pieces. Each prefix of
a text therefore has only one possible last piece: the one that ends there and is compatible with
the last piece of the preceding prefix. An Aho-Corasick automaton finds the pieces that end at each
character, a single forward pass fills the table, and backtracking recovers the token ids.
"""

import math
import re
from array import array
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from adtally.llm.arrays import Ragged
from adtally.llm.batches import map_slices, to_struct_array
from adtally.llm.subwords import sanitize_text
from adtally.llm.word_memory import WordCache

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Sentinel table entry for the start of a word and after an out-of-vocabulary character.
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1_000_000
_INVALID_BYTE_REGEX = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece model file.

    Attributes:
        surfaces: The bytes that each id decodes to.
        pieces: The id and merge score of each normal piece, keyed by its text.
        byte_ids: The id of each byte value.
    """

    surfaces: list[bytes]
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a BPE model that has byte fallback and normalizes nothing but spaces.

        Raises:
            ValueError: If the model does not meet these requirements.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        surfaces, pieces = [], {}
        for piece_id in range(model.vocab_size()):
            if model.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
                surfaces.append(text.encode())
                pieces[text] = (piece_id, model.get_score(piece_id))
        probe = " A  ﬁ\té "
        if (
            model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or not all(map(model.is_byte, byte_ids))
            or any(" " in text.lstrip(" ") for text in pieces)
            or not set("".join(pieces)) <= pieces.keys()
        ):
            raise ValueError(
                f"{model_file} is not a plain merge model with byte fallback"
            )
        return cls(surfaces, pieces, byte_ids)


class _Encoder:
    """Per-task encoder from text to token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._words = WordCache(SparkSession.active(), np.dtype(np.int32))
        self._pairs: dict[int, bool] = {}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, (piece_id, _) in self._model.pieces.items():
            automaton.add_word(
                text, (piece_id, len(text), piece_id * (len(self._model.surfaces) + 1))
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _texts(self) -> dict[int, str]:
        return {_NO_PIECE: ""} | {
            piece_id: text for text, (piece_id, _) in self._model.pieces.items()
        }

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE produces both pieces without merging across their boundary."""
        pieces = self._model.pieces
        default = (_NO_PIECE, -math.inf)
        symbols = [*self._texts[left], *self._texts[right]]
        boundary = len(self._texts[left])
        while len(symbols) > 1:
            scores = [
                pieces.get(a + b, default)[1] for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            if (index := scores.index(best_score)) == boundary - 1:
                return False
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            boundary -= index < boundary
        return boundary <= 1 and len(symbols) == boundary + 1

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self._pairs) > _PAIR_CACHE_SIZE:
            self._pairs.clear()
        iter_matches = self._automaton.iter
        pair_cache = self._pairs
        piece_texts = self._texts
        encoded = []
        for word in words:
            # The extra entry at index -1 represents the empty prefix.
            last_piece = [_NO_PIECE] * (len(word) + 1)
            resolved_end = -1
            for end, (piece_id, length, pair_base) in iter_matches(word):
                if end != resolved_end:
                    prev_id = last_piece[end - length]
                    is_compatible = pair_cache.get(pair_base + prev_id)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_base + prev_id] = (
                            self._compatible(prev_id, piece_id)
                        )
                    if is_compatible:
                        last_piece[end], resolved_end = piece_id, end
            ids, end = array("i"), len(word) - 1
            while end >= 0:
                if (piece_id := last_piece[end]) == _NO_PIECE:
                    ids.extend(
                        self._model.byte_ids[value]
                        for value in word[end].encode()[::-1]
                    )
                    end -= 1
                else:
                    ids.append(piece_id)
                    end -= len(piece_texts[piece_id])
            ids.reverse()
            encoded.append(ids.tobytes())
        return encoded

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Split before each run of spaces, a boundary no piece can span, and encode the words."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data = Ragged.from_binary(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_space = data.values == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[data.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data.values, word_offsets).to_binary().view(pa.string())
        text_offsets = np.searchsorted(word_offsets, data.bounds)
        return self._words.encode(words, text_offsets, self._encode_words).to_lists()


def _decode(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_REGEX.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


class _Decoder:
    """Per-task decoder from token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._spaced = {
            piece_id for text, (piece_id, _) in model.pieces.items() if text[0] == " "
        }

    def _text(self, ids: np.ndarray, data: bytes) -> str:
        is_control = self._is_control.take(ids)
        if is_control.any():
            # Decode each segment separately: a multi-byte character cannot span a control token.
            segments = np.split(ids, np.flatnonzero(is_control))
            text = "".join(
                _decode(b"".join(self._surfaces.take(segment).to_pylist()))
                for segment in segments
            )
        else:
            text = _decode(data)
        return text[1:] if ids[is_control.argmin()] in self._spaced else text

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.from_lists(id_lists)
        surfaces = pa.ListArray.from_arrays(
            ids.bounds, self._surfaces.take(id_lists.flatten())
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"")).to_pylist()
        texts = [data and self._text(ids[row], data) for row, data in enumerate(joined)]
        return pa.array(texts, pa.string())


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode each text to the same token ids as SentencePiece, without BOS or EOS tokens.

    A null or empty text yields no ids, and runtime is linear in the text length. Ties on merge
    score go to the leftmost pair. Rows are encoded independently and without a shuffle, so
    duplicate rows, empty tables and other columns need no special handling.
    """
    return map_slices(sanitize_text(text), _Encoder(model), "array<int>")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode each list of token ids to text, stripping the leading space added by encoding.

    A null or empty list returns an empty string, and a list containing a null returns null. Control
    tokens are dropped, and each invalid UTF-8 byte decodes to U+FFFD. An out-of-vocabulary id
    raises an error.
    """
    return map_slices(ids, _Decoder(model), "string")


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode each text in one Python worker, returning ``ids`` and ``decoded``."""
    encode, decode = _Encoder(model), _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return to_struct_array(ids=ids, decoded=decode(ids))

    return map_slices(
        sanitize_text(text), encode_and_decode, "ids array<int>, decoded string"
    )
