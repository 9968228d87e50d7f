"""Text quality features that distinguish prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import Ragged
from adtally.llm.words import Words, is_letter, hash_shingles

# Byte classes used for ratio features. All other bytes (mostly control characters) form one more.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\r\n",
    "full_stops": b".",
    "exclamations": b"!?",
    "pauses": b",;:",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "other_bytes",
    "log_bytes",
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "long_words",
    "words_ending_in_letters",
    "distinct_words",
    "commonest_word",
    "distinct_trigrams",
    "distinct_lines",
)


def _byte_class_ratios(texts: Ragged) -> np.ndarray:
    class_matrix = np.zeros((256, len(_BYTE_CLASSES) + 1))
    for class_index, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_matrix[list(class_bytes), class_index] = 1
    class_matrix[:, -1] = 1 - class_matrix.sum(axis=1)
    byte_counts = np.array(
        [np.bincount(texts[row], minlength=256) for row in range(len(texts))]
    )
    return byte_counts @ class_matrix / np.maximum(texts.lengths, 1)[:, None]


def _distinct_ratio(items: Ragged) -> np.ndarray:
    return items.tally()[0].lengths / np.maximum(items.lengths, 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Null or empty texts give all zeros."""
    words = Words.of(texts)
    data = words.texts
    word_hashes = words.hashes()
    line_hashes = Words.between(data, data.values == ord("\n")).hashes()
    _, word_frequencies = word_hashes.tally()
    word_count = np.maximum(word_hashes.lengths, 1)
    word_lengths = words.ends - words.starts
    last_bytes = data.values[words.ends - 1]

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values, words.bounds).reduce(np.add) / word_count

    columns = [
        _byte_class_ratios(data),
        np.log1p(data.lengths),
        np.log1p(word_hashes.lengths),
        np.log1p(mean_per_text(word_lengths)),
        np.log1p(word_hashes.lengths / np.maximum(line_hashes.lengths, 1)),
        mean_per_text(word_lengths <= 3),
        mean_per_text(word_lengths > 15),
        mean_per_text((last_bytes >= 128) | is_letter(last_bytes)),
        word_frequencies.lengths / word_count,
        word_frequencies.reduce(np.maximum) / word_count,
        _distinct_ratio(hash_shingles(word_hashes, 3)),
        _distinct_ratio(line_hashes),
    ]
    return np.column_stack(columns).astype(np.float32)
