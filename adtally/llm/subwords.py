"""Encode text as subword token ids using the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from adtally.llm.arrays import Ragged
from adtally.llm.batches import select_id_and_text, text_or_empty
from adtally.llm.word_memory import WordCache
from adtally.llm.words import is_letter, is_space

# Punctuation that may follow a word. Excludes characters used in contractions and special tokens.
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so text can be tokenized."""
    return make_valid_utf8(text_or_empty(text))


def select_id_and_sanitized_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, sanitizing the text for tokenization."""
    return select_id_and_text(documents).withColumn("text", sanitize_text())


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, normalizing most variation caused by sentence position.

    Splits on whitespace and between an ASCII letter and trailing punctuation. Word-initial
    ASCII capitals are lowercased.
    """
    text_bytes = Ragged.from_binary(texts)
    punct = list(_TRAILING_PUNCTUATION.encode())
    splits = np.flatnonzero(
        text_bytes.values - np.uint8(min(punct)) <= max(punct) - min(punct)
    )
    splits = splits[
        np.isin(text_bytes.values[splits], punct)
        & is_letter(text_bytes.values[splits - 1])
    ]
    normalized = np.insert(text_bytes.values, splits, ord(" "))
    capitals = np.flatnonzero(normalized - np.uint8(ord("A")) < 26)
    # A following combining accent may compose with the lowercase letter but not the uppercase one.
    is_unaccented = normalized.take(capitals + 1, mode="clip") < 0x80
    normalized[capitals[is_space(normalized[capitals - 1]) & is_unaccented]] |= 0x20
    rows = Ragged(
        normalized, text_bytes.bounds + np.searchsorted(splits, text_bytes.bounds)
    )
    return pc.ascii_split_whitespace(rows.to_binary().view(pa.string()))


def _strip_preprocessing(tokenizer: Tokenizer) -> Tokenizer:
    """Return a tokenizer with the same model, minus steps that are no-ops on words of only a-z."""
    bare_tokenizer = Tokenizer(tokenizer.model)
    bare_tokenizer.pre_tokenizer = WhitespaceSplit()
    return bare_tokenizer


class SubwordEncoder:
    """Subword encoder that loads a tokenizer once and broadcasts it to all tasks.

    Tokenizers that ignore case and whitespace are applied word by word, others to full texts.

    Attributes:
        size: One more than the maximum token id that ``encode`` can return.
        dtype: The smaller of uint16 and uint32 that fits every token id.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int | None = None
    ) -> None:
        """``end_id`` is the end-of-text token, defaulting to the first id after the vocabulary."""
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = tokenizer.get_vocab_size() if end_id is None else end_id
        self.size = max(tokenizer.get_vocab_size(), self.end_id + 1)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._word_by_word = self._works_word_by_word(tokenizer)
        probe = f"the {ascii_lowercase} is a word"
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        self._bare_will_do = (
            _strip_preprocessing(tokenizer).encode(probe).ids == expected_ids
        )
        self._ends_word = np.zeros(self.size, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            vocab = tokenizer.get_vocab().items()
            self._ends_word[
                [token_id for token, token_id in vocab if token.endswith(suffix)]
            ] = True
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memory = WordCache(spark, self.dtype)

    @staticmethod
    def _works_word_by_word(tokenizer: Tokenizer) -> bool:
        probe = " It's  of the, e.g.\t1 2\n\n. ,\x0bx\x0cy\r\nz... "
        probe += "".join(f"word{char}{char}s " for char in _TRAILING_PUNCTUATION)
        probe += " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        [words] = _split_words(pa.array([probe])).to_pylist()
        word_encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return (
            word_encoding.ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _encode_each(self, tokenizer: Tokenizer, strings: Sequence[str]) -> list[bytes]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [
            array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _encode_letters(
        self, tokenizer: Tokenizer, words: Sequence[str]
    ) -> Iterator[bytes]:
        """Encode each batch of words as one string for speed, if end-of-word tokens delimit them."""
        for batch in batched(words, 1024):
            ids = np.frombuffer(
                self._encode_each(tokenizer, [" ".join(batch)])[0], self.dtype
            )
            offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            if len(offsets) - 1 == len(batch):
                yield from Ragged(ids, offsets).to_binary().to_numpy(
                    zero_copy_only=False
                ).tolist()
            else:
                yield from self._encode_each(tokenizer, batch)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenizer = self._tokenizer.value
        non_alpha, other_alpha, lower_ascii = groups = [], [], []
        group_ids = [
            word.isalpha() and 1 + (word.isascii() and word.islower()) for word in words
        ]
        for group_id, word in zip(group_ids, words):
            groups[group_id].append(word)
        encoded = (
            iter(self._encode_each(tokenizer, non_alpha)),
            self._encode_letters(tokenizer, other_alpha),
            self._encode_letters(
                _strip_preprocessing(tokenizer) if self._bare_will_do else tokenizer,
                lower_ascii,
            ),
        )
        return [next(encoded[group_id]) for group_id in group_ids]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids followed by ``end_id``, adding no other special tokens."""
        if self._word_by_word:
            words = _split_words(texts)
            ids = self._memory.encode(
                words.flatten(), words.offsets.to_numpy(), self._encode_words
            )
        else:
            encoded_texts = self._encode_each(self._tokenizer.value, texts.to_pylist())
            ids = Ragged.from_binary(
                pa.array(encoded_texts, pa.large_binary()), self.dtype
            )
        terminated_ids = np.insert(ids.values, ids.bounds[1:], self.end_id)
        return Ragged(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))
