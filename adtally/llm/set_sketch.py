"""Near-duplicate detection with SetSketch (Ertl, 2021).

Each register stores the minimum of a set's exponentially distributed hashes, quantized to a power
of ``BASE``. Sketches merge by element-wise maximum, and two sets match in a register with
probability close to their Jaccard similarity. LSH banding generates candidates, which are filtered
by the joint likelihood of all registers and then verified against the full sets.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from adtally.llm.arrays import Ragged, mix64
from adtally.llm.document_sets import SKETCH_TYPE, DocumentSets
from adtally.llm.set_linking import BLOCK_ELEMENTS, LinkRule, link_within_buckets
from adtally.llm.words import Words, hash_shingles
from adtally.operators.lookup import broadcast_if_small
from adtally.scratch import materialize

# Quantization base and exponential distribution rate, chosen for 16-bit registers.
BASE, RATE = 1.001, 20.0
# Pairs estimated up to this many standard errors below the threshold are still verified.
_TOLERANCE = 6


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted hashes of each text's distinct shingles after ASCII lowercasing."""
    return hash_shingles(
        Words.of(pc.ascii_lower(texts)).hashes(), shingle_words
    ).tally()[0]


def set_sketches(sets: Ragged, num_registers: int) -> np.ndarray:
    """Return one row of sketch registers per set. Empty sets get all zeros."""
    is_nonempty = sets.lengths > 0
    starts = sets.bounds[:-1][is_nonempty]
    seeds = (sets.values >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    buffer = np.empty_like(seeds)
    min_hashes = [
        np.minimum.reduceat(np.multiply(seeds, m, out=buffer), starts)
        for m in multipliers
    ]
    exponential = (
        -np.log1p(-np.column_stack(min_hashes).astype(np.float64) / 2**32) / RATE
    )
    sketches = np.zeros((len(sets), num_registers), SKETCH_TYPE)
    values = np.floor(1 - np.log(exponential) / math.log(BASE))
    sketches[is_nonempty] = values.clip(0, np.iinfo(SKETCH_TYPE).max)
    return sketches


def estimate_jaccard(
    one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of Jaccard similarity from register comparisons.

    The estimate has a closed form because the set sizes are known and the base is close to 1.
    """
    num_registers = other.shape[-1]
    num_greater = (one > other).sum(axis=-1, dtype=np.uint16).astype(np.float64)
    num_less = (one < other).sum(axis=-1, dtype=np.uint16).astype(np.float64)
    ratio = size / other_size
    left = ratio * (num_registers - num_greater)
    right = (num_registers - num_less) / ratio
    return (
        left + right - np.sqrt((left - right) ** 2 + 4 * num_greater * num_less)
    ) / (2 * num_registers)


def group_near_duplicates_by_shingles(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    registers_per_band: int = 6,
    false_negative_rate: float = 1e-6,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Group documents connected by a shingle Jaccard similarity of at least ``threshold``.

    A text shorter than ``shingle_words`` is a single shingle, and long texts are not truncated.
    Texts that are null or have no words never match. Rows with a null ``doc_id`` are dropped, and
    a duplicated id is represented by its row with the most shingles. Other columns are ignored,
    and empty input produces empty output.

    Args:
        false_negative_rate: Probability that two sets exactly at the threshold share no band.
            Determines the number of bands.

    Returns:
        One row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id),
        ``kept`` (whether ``doc_id`` is that minimum) and ``n_rows`` (the id's input row count).
    """
    band_mismatch_prob = max(1 - threshold**registers_per_band, false_negative_rate)
    num_bands = math.ceil(math.log(false_negative_rate) / math.log(band_mismatch_prob))
    num_registers = num_bands * registers_per_band
    standard_error = (
        math.sqrt(threshold * (1 - threshold) / num_registers) + 1 / num_registers
    )
    rule = LinkRule(
        threshold, estimate_jaccard, threshold - _TOLERANCE * standard_error
    )
    corpus = DocumentSets(
        documents,
        lambda texts: shingle_sets(texts, shingle_words),
        lambda sets: set_sketches(sets, num_registers),
    )
    bytes_per_band = registers_per_band * np.dtype(SKETCH_TYPE).itemsize
    band_values = substring("sketch", col("band") * bytes_per_band + 1, bytes_per_band)
    entries = corpus.nodes.withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    )
    entries = entries.select("node", xxhash64("band", band_values).alias("bucket"))
    roots = link_within_buckets(corpus, entries, rule, block_elements)
    return corpus.classes(roots).withColumnRenamed("size", "n_shingles")


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate documents to one row per ``group_near_duplicates_by_shingles`` group.

    Keeps the row with the minimum id, breaking ties by longest text. All columns are preserved,
    and rows with a null id are always kept.
    """
    groups = group_near_duplicates_by_shingles(documents, **options)
    duplicate_ids = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    passthrough_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        length("row.text").desc(), to_json("row")
    )
    deduplicated_rows = (
        rows.join(broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "semi")
        .withColumn("number", row_number().over(longest_first))
        .filter("number = 1")
    )
    return passthrough_rows.select("row.*").union(deduplicated_rows.select("row.*"))
