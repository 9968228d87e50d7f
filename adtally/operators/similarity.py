"""Find near-duplicate texts by trigram similarity, without comparing all pairs.

1. MinHash LSH banding assigns similar trigram sets to the same buckets.
2. Oversized buckets are split by prefix filtering on rare trigrams (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008) and, if still large, tiled across tasks.
3. Candidate pairs are pruned by a compact fingerprint before computing exact similarity.

Only the first step can produce false negatives.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bit_count,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from adtally.functions.text import trigrams
from adtally.operators.lookup import join_on
from adtally.scratch import materialize
from adtally.session import ensure_min_parallelism

# Long bands keep false positives rare: at a similarity of 0.3, a band collides with probability
# 6e-6. The band count is chosen to cap the false negative rate at _MISSED_SHARE for pairs
# exactly at the threshold; the rate is far lower for more similar pairs.
_HASHES_PER_BAND = 10
_MISSED_SHARE = 0.005

_CROWDED_ABOVE = 100
_TILE_SIZE = 1_000


def _lsh_band_keys(tokens: Column | str, num_bands: int) -> Column:
    """Return one LSH key per band. Two sets share a key if all MinHashes in that band match."""
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(2**63, size=num_bands * _HASHES_PER_BAND, dtype=np.uint64) * 2 + 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        offsets = hashed_sets.offsets.to_numpy()
        keys = np.zeros((len(hashed_sets), num_bands), dtype=np.uint64)
        for i, multiplier in enumerate(multipliers):
            keys[:, i % num_bands] += np.minimum.reduceat(
                hashes * multiplier, offsets[:-1] - offsets[0]
            )
        key_offsets = np.arange(0, keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())

    return compute_band_keys(transform(tokens, lambda token: xxhash64(token)))


def _set_fingerprint(tokens: str) -> Column:
    """Fingerprint a set as its size and two 64-bit bitmaps in which each token flips one bit."""

    def build_bitmap(seed: int) -> Column:
        def flip_bit(acc: Column, token: Column) -> Column:
            bit = call_function("shiftleft", expr("1L"), F.hash(lit(seed), token))
            return acc.bitwiseXOR(bit)

        return aggregate(tokens, expr("0L"), flip_bit).alias(f"word_{seed}")

    return struct(F.size(tokens).alias("size"), build_bitmap(0), build_bitmap(1))


def _may_reach_threshold(a: Column, b: Column, threshold: float) -> Column:
    """Check whether the Jaccard upper bound from two fingerprints meets ``threshold``.

    The Hamming distance between bitmaps is a lower bound on the size of the symmetric difference.
    """
    distances = (
        bit_count(a[word].bitwiseXOR(b[word])) for word in ("word_0", "word_1")
    )
    min_diff = greatest(*distances, F.abs(a["size"] - b["size"]))
    size_sum = a["size"] + b["size"]
    return (size_sum - min_diff) / (size_sum + min_diff) >= threshold


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that can produce a pair, adding the bucket size as ``crowd``."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(count("*").alias("crowd"), bool_or("may_be_smaller").alias("has_smaller"))
        .filter("crowd > 1 AND has_smaller")
        .drop("has_smaller")
    )
    return materialize(join_on(members, bucket_sizes, ["bucket"], "inner"))


def _split_by_prefix_filter(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets (e.g. of templated texts) by prefix filtering, without losing any matches.

    Similar sets can differ in only a bounded number of tokens. With tokens sorted by ascending
    frequency, two similar sets must therefore share a token in their prefixes, and a shorter
    prefix suffices for the smaller set.
    """
    tokens = sets.join(members, "text_id", "semi").select(
        "text_id", F.size("pieces").alias("size"), explode("pieces").alias("piece")
    )
    frequency_rank = (
        row_number().over(Window.partitionBy("text_id").orderBy("count", "piece")) - 1
    )
    size, rank = col("size"), col("rarer")
    prefixes = (
        join_on(tokens, tokens.groupBy("piece").count(), ["piece"])
        .withColumn("rarer", frequency_rank)
        .filter((size - rank) / size >= threshold)
        .withColumn("may_be_smaller", (size - rank) / (size + rank) >= threshold)
    )
    return prefixes.join(members.drop("may_be_smaller"), "text_id").select(
        "text_id",
        "outline",
        "may_be_smaller",
        xxhash64("bucket", "piece").alias("bucket"),
    )


def _assign_lsh_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to one LSH bucket per band, then split any oversized buckets."""
    num_bands = math.ceil(
        math.log(_MISSED_SHARE) / math.log1p(-(threshold**_HASHES_PER_BAND))
    )
    banded = ensure_min_parallelism(sets).select(
        "text_id",
        "outline",
        lit(True).alias("may_be_smaller"),
        explode_outer(_lsh_band_keys("pieces", num_bands)).alias("bucket"),
    )
    members = _filter_candidate_buckets(materialize(banded))
    is_oversized = col("crowd") > _CROWDED_ABOVE
    if members.filter(is_oversized).isEmpty():
        return members
    subdivided = materialize(
        _split_by_prefix_filter(members.filter(is_oversized), sets, threshold)
    )
    return members.filter(~is_oversized).unionByName(
        _filter_candidate_buckets(subdivided)
    )


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs of sets that share a bucket and pass the fingerprint filter."""
    # Split remaining large buckets into tiles to bound the work per task in the self-join.
    num_tiles = ceil(col("crowd") / _TILE_SIZE)
    tiled = (
        ensure_min_parallelism(members)
        .withColumn("own_tile", pmod(xxhash64("text_id"), num_tiles))
        .withColumn("met_tile", explode(sequence(lit(0), num_tiles - 1)))
    )
    join_condition = expr(
        "a.bucket = b.bucket AND a.own_tile = b.met_tile AND a.met_tile = b.own_tile"
        " AND (a.outline.size, a.text_id) < (b.outline.size, b.text_id)"
    )
    return (
        tiled.filter("may_be_smaller")
        .alias("a")
        .join(tiled.alias("b"), join_condition)
        .filter(_may_reach_threshold(col("a.outline"), col("b.outline"), threshold))
        .select(col("a.text_id").alias("id_a"), col("b.text_id").alias("id_b"))
        .distinct()
    )


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct ``text`` values with trigram Jaccard similarity >= ``threshold``.

    Returns one row per pair with ``text_a``, ``text_b`` and their exact ``similarity``. Texts with
    identical sets are always found; otherwise the expected false negative rate is at most 0.5%.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("The threshold must be at least 0.5 and below 1")
    sets = materialize(
        texts.filter(length("text") >= 3)
        .select("text")
        .distinct()
        .select(monotonically_increasing_id().alias("text_id"), "text")
        .withColumn("pieces", trigrams("text"))
        .withColumn("outline", _set_fingerprint("pieces"))
    )
    tokenized_texts = sets.drop("outline")
    intersection_size = F.size(array_intersect("pieces_a", "pieces_b"))
    similarity = intersection_size / (
        F.size("pieces_a") + F.size("pieces_b") - intersection_size
    )
    return (
        _find_candidate_pairs(_assign_lsh_buckets(sets, threshold), threshold)
        .join(tokenized_texts.toDF("id_a", "text_a", "pieces_a"), "id_a")
        .join(tokenized_texts.toDF("id_b", "text_b", "pieces_b"), "id_b")
        .select("text_a", "text_b", similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
