"""Text scoring with a self-attention language model trained on the corpus itself.

The network predicts the class of the next subword. Token ids with similar preceding contexts share
a class, and the class probability is split among them by frequency. Training uses local SGD with
model averaging: in each of a few phases, every task updates the current weights on its own
partition, and the results are averaged. Each training token belongs to one phase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from adtally.functions.text import quote_identifier
from adtally.llm.arrays import Ragged
from adtally.llm.attention import BOS_INPUT, Network, NetworkShape, Strips, Trainer
from adtally.llm.batches import map_slices, slice_batches
from adtally.llm.subwords import SubwordEncoder, sanitize_text
from adtally.scratch import materialize

# Phase boundaries, in 64ths of the training documents. Early phases are short because tasks
# that start from poor weights diverge the most.
_PHASE_ENDS = (0, 2, 8, 24, 64)
_SMOOTHING = 0.1
_NUM_CONTEXTS = 61
# Assumed per-token loss from sharing a class, beyond what the previous token accounts for. This
# assigns spare classes to frequent ids, which longer contexts may be able to distinguish.
_SHARING_PENALTY = 0.05
# Weights are summed as integer multiples of this unit, so the result is independent of task order.
_WEIGHT_UNIT = 2.0**-16


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _cluster(
    counts: np.ndarray, num_classes: int, num_iterations: int = 10
) -> np.ndarray:
    """Cluster rows of counts by their distributions, using k-means on the log likelihood.

    Each class is seeded with the row that the earlier classes fit worst. Seeds are never reassigned.
    """
    best_loglik = (counts * _smoothed_log_probs(counts)).sum(axis=1)
    loss = best_loglik - counts @ _smoothed_log_probs(counts.sum(axis=0))
    seeds = []
    for _ in range(num_classes):
        seeds.append((loss + _SHARING_PENALTY * counts.sum(axis=1)).argmax())
        loss = np.minimum(
            loss, best_loglik - counts @ _smoothed_log_probs(counts[seeds[-1]])
        )
        loss[seeds[-1]] = -np.inf
    centroids = counts[seeds]
    for _ in range(num_iterations):
        assignments = (counts @ _smoothed_log_probs(centroids).T).argmax(axis=1)
        assignments[seeds] = np.arange(num_classes)
        centroids = np.eye(num_classes)[assignments].T @ counts
    return assignments


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, plus each token id's input index, class and within-class log probability."""

    shape: NetworkShape
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, shape: NetworkShape, seed: int) -> Self:
        """Return an initial model that predicts from smoothed unigram counts only.

        ``counts`` has one row per token id and one column per previous-token bucket.
        """
        unigram_probs = np.exp(_smoothed_log_probs(counts.sum(axis=1)))
        ranks = np.argsort(np.argsort(-unigram_probs, kind="stable"))
        # Rare ids share the last eighth of the inputs.
        num_shared = max(1, shape.inputs // 8)
        dedicated = BOS_INPUT + 1 + ranks
        input_of = np.where(
            dedicated < shape.inputs, dedicated, shape.inputs - 1 - ranks % num_shared
        )
        inputs, inverse = np.unique(input_of, return_inverse=True)
        input_counts = np.zeros((len(inputs), counts.shape[1]))
        np.add.at(input_counts, inverse, counts)
        class_of = _cluster(input_counts, shape.classes)[inverse]
        class_probs = np.bincount(class_of, unigram_probs)
        return cls(
            shape,
            shape.initial_weights(class_probs, seed),
            input_of.astype(np.int32),
            class_of.astype(np.int32),
            np.log(unigram_probs / class_probs[class_of]).astype(np.float32),
        )

    def strips(self, ids: Ragged) -> Strips:
        """Convert token ids to network inputs and target classes, laid out as ``Strips``."""
        inputs = Ragged(self.input_of.take(ids.values), ids.bounds)
        return Strips.of(inputs, self.class_of.take(ids.values))

    def log10_probabilities(self, ids: Ragged) -> Ragged:
        """Return the log10 probability of each token given the preceding tokens in its text."""
        class_log_probs = Network(self.shape, self.weights).log_probabilities(
            self.strips(ids)
        )
        return Ragged(
            (class_log_probs + self.log_share.take(ids.values)) / math.log(10),
            ids.bounds,
        )


def _sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    """Sum the integer ``value`` by ``index`` exactly on the executors and return a dense vector."""
    total = F.sum(col("value").cast("decimal(28,0)")).cast("double").alias("total")
    sums = entries.groupBy("index").agg(total).toArrow()
    return np.bincount(sums["index"].to_numpy(), sums["total"].to_numpy(), size)


def _to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"index": indices, "value": vector[indices].astype(np.int64)}
    )


def _count_ids(encoded_df: DataFrame, encoder: SubwordEncoder) -> np.ndarray:
    """Count each token id by context bucket, which is the previous id modulo ``_NUM_CONTEXTS``."""
    size = encoder.size * _NUM_CONTEXTS
    dtype = encoder.dtype

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], dtype).values
            np.add.at(
                counts,
                ids.astype(np.intp) * _NUM_CONTEXTS + np.roll(ids, 1) % _NUM_CONTEXTS,
                1,
            )
        yield _to_sparse_entries(counts)

    entries = encoded_df.select("ids").mapInArrow(
        count_partition, "index long, value long"
    )
    return _sum_sparse_entries(entries, size).reshape(-1, _NUM_CONTEXTS)


def _train_and_average(
    model: LanguageModel,
    encoded_df: DataFrame,
    dtype: np.dtype,
    learning_rate: float,
    seed: int,
) -> LanguageModel:
    """Train on each partition and average the updates, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(model.shape, model.weights)
        trainer = Trainer(network, learning_rate, seed)
        num_tokens = 0
        for batch in slice_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], dtype)
            trainer.train(model.strips(ids))
            num_tokens += len(ids.values)
        delta = np.rint((network.weights - model.weights) / _WEIGHT_UNIT).astype(
            np.int64
        )
        yield _to_sparse_entries(np.append(delta, 1) * num_tokens)

    deltas = encoded_df.select("ids").mapInArrow(
        train_partition, "index long, value long"
    )
    sums = _sum_sparse_entries(deltas, len(model.weights) + 1)
    delta = sums[:-1] * _WEIGHT_UNIT / max(sums[-1], 1)
    return replace(model, weights=model.weights + delta.astype(np.float32))


def score_with_attention(
    documents: DataFrame,
    tokenizer_file: str,
    is_training: Column,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``is_training`` is true, and score every row.

    ``score`` is the log10 probability of a text's tokens plus the end token, without truncation;
    a null or empty text is scored on the end token alone. Duplicate rows each count in training
    and get the same score. Without training rows the distribution is uniform, and empty input
    produces empty output. The weights depend on the partitioning, but not on task retries.

    Returns:
        The model, and the rows with ``score`` in place of ``text``. An existing ``score`` column
        is overwritten; other columns pass through unchanged, including nulls.
    """
    encoder = SubwordEncoder(documents.sparkSession, tokenizer_file)
    dtype = encoder.dtype
    passthrough_cols = documents.drop("text", "score").columns
    ids = map_slices(
        sanitize_text(), lambda texts: encoder.encode(texts).to_binary(), "binary"
    )
    encoded_df = materialize(
        documents.select(
            ids.alias("ids"),
            when(is_training, pmod(xxhash64("text"), lit(_PHASE_ENDS[-1]))).alias(
                "turn"
            ),
            *(
                col(quote_identifier(name)).alias(f"kept_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )
    )
    bucket = col("turn")
    model = LanguageModel.untrained(
        _count_ids(encoded_df.filter(bucket >= 0), encoder), shape, seed
    )
    for start, end in list(pairwise(_PHASE_ENDS)) * epochs:
        model = _train_and_average(
            model,
            encoded_df.filter((bucket >= start) & (bucket < end)),
            dtype,
            learning_rate,
            seed,
        )

    def score_batch(encoded_texts: pa.Array) -> pa.Array:
        return pa.array(
            model.log10_probabilities(Ragged.from_binary(encoded_texts, dtype)).reduce(
                np.add
            )
        )

    return model, encoded_df.select(
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        map_slices(col("ids"), score_batch, "double").alias("score"),
    )
