"""A smoothed word unigram model, used as a baseline for model scores.

The vocabulary grows with the corpus, so it is kept in a DataFrame. A bounded number of the most
frequent words is broadcast. This scores most tokens without a shuffle and removes the hot keys
that would skew the join for the remaining tokens.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from adtally.functions.text import quote_identifier
from adtally.llm.arrays import Ragged
from adtally.llm.batches import (
    map_slices,
    slice_batches,
    to_struct_array,
    text_or_empty,
)
from adtally.llm.words import Words
from adtally.scratch import materialize
from adtally.session import ensure_min_parallelism

_SMOOTHING = 0.1
_END_TOKEN = 0
_TOKEN_BATCH_SIZE = 4_000_000


def _hash_tokens(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's ASCII-lowercased words, followed by the end token."""
    words = Words.of(pc.ascii_lower(texts)).hashes()
    tokens = np.insert(words.values.view(np.int64), words.bounds[1:], _END_TOKEN)
    return Ragged(tokens, words.bounds + np.arange(len(words.bounds)))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique_counts(np.concatenate(chunks))), ["token", "count"]
        )

    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_hash_tokens(batch["text"]).values)
        if sum(map(len, buffer)) >= _TOKEN_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def score_with_unigrams(
    documents: DataFrame, is_training: Column, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Fit unigram counts on the rows where ``is_training`` is true, then score every row.

    A token with count ``c`` has probability ``(c + 0.1) / (N + 0.1 * (V + 1))``, where ``N`` is
    the number of training tokens and ``V`` is the vocabulary size. A null or empty text has only
    the end token, and long texts are not truncated. Duplicate rows are counted and scored
    separately. Empty input gives empty output.

    Returns:
        The input rows with ``text`` replaced by ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens`` (``N``) and ``base_score`` (the sum of log10 probabilities).
        Existing columns with these names are overwritten; all others are preserved.
    """
    documents = ensure_min_parallelism(documents)
    token_counts = materialize(
        documents.where(is_training)
        .select(text_or_empty().alias("text"))
        .mapInArrow(_count_tokens, "token long, count long")
        # The counts are pre-aggregated, so another map-side combine would gain little.
        .repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    top_tokens = token_counts.where(
        col("count") > _count_at_rank(token_counts, max_broadcast_words)
    ).toArrow()
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (
            pd.Index(top_tokens["token"]),
            np.append(np.log10(top_tokens["count"].to_numpy() + _SMOOTHING), 0),
        )
    )

    def score_frequent_tokens(texts: pa.Array) -> pa.Array:
        vocab_index, log_counts = broadcast_vocab.value
        tokens = _hash_tokens(texts)
        indices = vocab_index.get_indexer(tokens.values)
        return to_struct_array(
            n_tokens=tokens.lengths,
            frequent_logs=Ragged(log_counts[indices], tokens.bounds).reduce(np.add),
            rare=tokens.keep(indices < 0).to_lists(),
        )

    passthrough_columns = documents.drop(
        "text", "n_tokens", "n_known", "train_tokens", "base_score"
    ).columns
    aliases = [f"kept_{i}" for i in range(len(passthrough_columns))]
    frequent_scores = map_slices(
        text_or_empty(),
        score_frequent_tokens,
        "n_tokens long, frequent_logs double, rare array<long>",
    )
    partially_scored = materialize(
        documents.select(
            frequent_scores,
            *(col(quote_identifier(name)) for name in passthrough_columns),
        )
        .toDF("settled", *aliases)
        .select("settled.*", *aliases, size("settled.rare").alias("n_rare"))
        .withColumn("row", monotonically_increasing_id())
    )
    # Cast to decimal so the sum does not depend on aggregation order.
    log_gain = log10(col("count") / _SMOOTHING + 1).cast("decimal(15,12)")
    rare_scores = (
        partially_scored.select("row", explode("rare").alias("token"))
        .join(token_counts, "token")
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log_gain).cast("double").alias("gain"))
    )
    rare_log_counts = col("n_rare") * math.log10(_SMOOTHING) + zeroifnull("gain")
    log_normalizer = col("n_tokens") * math.log10(
        total_tokens + _SMOOTHING * (vocab_size + 1)
    )
    return partially_scored.join(rare_scores, "row", "left").select(
        *(col(alias).alias(name) for alias, name in zip(aliases, passthrough_columns)),
        "n_tokens",
        (col("n_tokens") - col("n_rare") + zeroifnull("known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("frequent_logs") + rare_log_counts - log_normalizer).alias("base_score"),
    )


def _count_at_rank(token_counts: DataFrame, rank: int) -> int:
    """Return the smallest count threshold that at most ``rank`` tokens exceed.

    Collects one row per distinct count to the driver: fewer than ``sqrt(2 * N)`` for ``N`` tokens.
    """
    histogram = token_counts.groupBy("count").agg(count("*").alias("tokens")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    cutoff_index = np.searchsorted(np.cumsum(histogram["tokens"]), rank, side="right")
    return (
        histogram["count"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
