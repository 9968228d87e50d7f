"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose and rare in menus, lists and advertisements. A spot signature is
an anchor stopword plus the next few content words, and a fingerprint is the set of a text's
signatures. Fingerprints are compared by Jaccard similarity, which is bounded by their size ratio.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    log,
    make_valid_utf8,
    row_number,
    when,
    xxhash64,
)

from adtally.llm.arrays import Ragged, mix64
from adtally.llm.batches import map_slices_fused, text_or_empty
from adtally.llm.document_sets import DocumentSets
from adtally.llm.set_linking import LinkRule, link_within_buckets
from adtally.llm.words import Words, extend_hashes
from adtally.scratch import materialize

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be
    der die das den dem ein eine ist sind war
    le la les un une des est sont
    el los las una es son
"""
# Other function words in these languages, skipped when building a signature chain.
STOPWORDS = """
    and as at by for from in it of on or that this to with
    als auf für im mit nicht sich und von zu
    dans de du en et par pas pour que qui sur
    al con del para por se y
"""
_SEPARATORS = (string.whitespace + string.punctuation).encode()
# Tolerance that keeps bounds conservative despite floating-point rounding.
_EPSILON = 1e-9


def _is_in_word_list(word_hashes: np.ndarray, word_list: str) -> np.ndarray:
    lookup_hashes = Words.of(pa.array([word_list.lower()])).hashes().values
    return pc.is_in(pa.array(word_hashes), pa.array(lookup_hashes)).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class SpotScheme:
    """Signature extraction settings. Fingerprints are only comparable within the same scheme.

    Attributes:
        anchors: Whitespace-separated words that start a signature.
        stopwords: Additional words that do not count as content words.
        chain: Number of content words after the anchor. May be fewer at the end of a text.
        distance: Stride of the chain, which takes every ``distance``-th content word.
    """

    anchors: str = ANCHORS
    stopwords: str = STOPWORDS
    chain: int = 3
    distance: int = 1

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return the sorted hashes of each text's distinct signatures."""
        text_bytes = Ragged.from_binary(pc.utf8_lower(texts))
        is_separator = np.isin(np.arange(256), list(_SEPARATORS))
        words = Words.between(text_bytes, is_separator.take(text_bytes.values)).hashes()
        is_anchor = _is_in_word_list(words.values, self.anchors)
        is_content = ~(is_anchor | _is_in_word_list(words.values, self.stopwords))
        has_anchor = Ragged(is_anchor, words.bounds).reduce(np.logical_or, bool)
        is_signature_start = is_anchor | np.repeat(~has_anchor, words.lengths)
        anchors = words.keep(is_signature_start)
        content = words.keep(is_content)
        content_starts = np.cumsum(is_content)[is_signature_start]
        content_ends = np.repeat(content.bounds[1:], anchors.lengths)
        padded = np.append(content.values, np.uint64(0))
        hashes = anchors.values
        for step in range(1, self.chain + 1):
            indices = content_starts + step * self.distance - 1
            hashes = extend_hashes(
                hashes, padded[np.where(indices < content_ends, indices, -1)]
            )
        return Ragged(mix64(hashes), anchors.bounds).tally()[0]


def compute_spot_signatures(
    text: Column | str, scheme: SpotScheme = SpotScheme()
) -> Column:
    """Return the signatures of each full text as an array of distinct 64-bit hashes.

    Case and ASCII punctuation are ignored. If a text has no anchors, every word acts as one, so
    the fingerprint is empty only if the text is null or has no words. The result is independent
    of other rows and columns, and identical texts produce identical arrays.
    """

    def compute(texts: pa.Array) -> pa.Array:
        signatures = scheme.signatures(texts)
        return Ragged(signatures.values.view(np.int64), signatures.bounds).to_lists()

    return map_slices_fused(
        make_valid_utf8(text_or_empty(text)), compute, "array<long>"
    )


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Returns 0 without comparing elements when the sizes alone show that the similarity is below
    ``at_least``.
    """
    sizes = F.size(left), F.size(right)
    overlap = F.size(array_intersect(left, right))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) < greatest(*sizes) * (at_least - _EPSILON), 0.0)
        .otherwise(overlap / (sum(sizes) - overlap))
    )


def _jaccard_upper_bound(_, __, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    return np.minimum(size, other_size) / np.maximum(size, other_size)


def _build_index_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures (prefix filtering), partitioned by set size.

    Partition bounds grow by a factor of ``1 / threshold``, so similar sets fall in the same or
    adjacent partitions. Similar sets must also overlap in their rarest ``1 - threshold`` fraction.
    """
    signatures = sets.select("node", "size", explode("elements").alias("signature"))
    frequencies = materialize(signatures.groupBy("signature").count())
    rank = row_number().over(Window.partitionBy("node").orderBy("count", "signature"))
    partition = floor(log("size") / -math.log(threshold))
    return (
        signatures.join(frequencies, "signature")
        .withColumn("rank", rank)
        .filter(col("rank") <= col("size") - ceil(col("size") * threshold) + 1)
        .filter("count > 1")
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select("node", xxhash64("partition", "signature").alias("bucket"))
    )


def group_near_duplicates_by_signatures(
    documents: DataFrame, threshold: float = 0.8, scheme: SpotScheme = SpotScheme()
) -> DataFrame:
    """Group documents connected by a ``jaccard_similarity`` of at least ``threshold``.

    The grouping is exact. Empty fingerprints never match. Rows with a null ``doc_id`` are dropped,
    and a duplicated id is represented by its row with the most signatures. Other columns are
    ignored, and empty input produces empty output.

    Returns:
        One row per id: ``doc_id``, ``n_signatures``, ``component_id`` (the group's minimum id),
        ``kept`` (whether ``doc_id`` is that minimum) and ``n_rows`` (the id's input row count).
    """
    rule = LinkRule(threshold, _jaccard_upper_bound, threshold - _EPSILON)
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    corpus = DocumentSets(texts, scheme.signatures)
    entries = materialize(
        _build_index_entries(corpus.with_elements(corpus.nodes), rule.floor)
    )
    roots = link_within_buckets(corpus, entries, rule)
    return corpus.classes(roots).withColumnRenamed("size", "n_signatures")
