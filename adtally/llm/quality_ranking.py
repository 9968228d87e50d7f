"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a strength that is linear in its features, and one text is preferred to another
with probability ``sigmoid(difference of their strengths)``. Pairs only define a ranking, so the
decision threshold is chosen afterwards, as a quantile of the strengths of the whole corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from adtally.llm.arrays import Ragged
from adtally.llm.batches import select_id_and_text, map_slices, text_or_empty
from adtally.llm.text_features import FEATURES, extract_text_features
from adtally.scratch import materialize
from adtally.session import ensure_min_parallelism

PASS_THRESHOLD = 0.7
# Features are encoded piecewise-linearly between these quantiles, allowing non-monotonic effects.
_KNOT_QUANTILES = (0.0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1.0)
# Bin width and clipping limit for the strength histogram, which has at most 16,385 bins.
_STEP, _STRONGEST = 1 / 128, 64.0
_NUM_CANDIDATE_QUANTILES = 10_000
_PAIR_BATCH_SIZE = 2048


def _ramp_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    ramps = features[:, None, :] - knots[:-1]
    ramps /= np.maximum(np.diff(knots, axis=0), 1e-3)
    return ramps.clip(0, 1, out=ramps).reshape(len(features), knots[1:].size)


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(features, np.float32).values.reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """A piecewise-linear model: feature ``knots``, weights and the minimum passing strength."""

    knots: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength of each row of features."""
        logits = np.einsum(
            "rf,f->r", _ramp_features(features, self.knots), self.weights
        )
        return logits.clip(-_STRONGEST, _STRONGEST)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Map strengths to scores from 0 to 1, with the threshold mapping to ``PASS_THRESHOLD``."""
        odds_against = (1 - PASS_THRESHOLD) / PASS_THRESHOLD
        return 1 / (
            1 + odds_against * np.exp(self.threshold - self.strengths(features))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Score a text column, which need not come from the training corpus."""
        return map_slices(
            text_or_empty(text),
            lambda texts: pa.array(self.scores(extract_text_features(texts))),
            "double",
        )


def fit_preferences(differences: np.ndarray, l2_penalty: float = 1.0) -> np.ndarray:
    """Minimize logistic loss on feature differences (preferred - rejected) with Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(differences), _PAIR_BATCH_SIZE):
            pairs = differences[start : start + _PAIR_BATCH_SIZE].astype(np.float64)
            misrank_prob = (1 - np.tanh(pairs @ weights / 2)) / 2
            gradient -= misrank_prob @ pairs
            hessian += (pairs.T * (misrank_prob * (1 - misrank_prob))) @ pairs
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _collect_labelled_sample(
    features_df: DataFrame, labels: DataFrame, size: int, seed: int
) -> pa.Table:
    """Collect ``features`` and ``good`` for at most ``size`` labelled ids, sampled by hash."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    doc_labels = materialize(doc_labels.join(features_df, "doc_id", "semi"))
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(max(1, doc_labels.count())))
    # Filter first; otherwise every task sends its top rows to the task that applies the limit.
    sampled_labels = (
        doc_labels.filter(sample_key < 2 * size)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
    sample = features_df.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "good"
    )
    return sample.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")


def _fit_pairwise_model(
    features: np.ndarray, is_positive: np.ndarray, seed: int
) -> QualityModel:
    """Fit on random positive-negative pairs, using each row of a class about equally often."""
    knot_data = features if len(features) else np.zeros((1, len(FEATURES)), np.float32)
    knots = np.quantile(knot_data, _KNOT_QUANTILES, axis=0).astype(np.float32)
    rng = np.random.default_rng(seed)
    num_pairs = 0 if is_positive.all() or not is_positive.any() else len(is_positive)
    preferred, rejected = (
        np.resize(rng.permutation(np.flatnonzero(mask)), num_pairs)
        for mask in (is_positive, ~is_positive)
    )
    differences = _ramp_features(features[preferred], knots)
    differences -= _ramp_features(features[rejected], knots)
    return QualityModel(knots, fit_preferences(differences))


def _quantile_thresholds(strength_df: DataFrame, fractions: np.ndarray) -> np.ndarray:
    """Return thresholds, midway between strengths, that reject at most these fractions of rows."""
    histogram = sorted(
        strength_df.groupBy(F.round(col("strength") / _STEP)).count().collect()
    )
    bins, counts = np.array(histogram or [(0, 1)]).T
    edges = np.concatenate([[bins[0] - 1], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 1]])
    return (
        edges[
            np.searchsorted(np.cumsum(counts), fractions * counts.sum(), side="right")
        ]
        * _STEP
    )


def _select_best_threshold(
    candidates: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassified rows, choosing the most central on ties."""
    if is_positive.all():
        return candidates[0]
    false_negatives = np.searchsorted(np.sort(strengths[is_positive]), candidates)
    false_positives = (~is_positive).sum() - np.searchsorted(
        np.sort(strengths[~is_positive]), candidates
    )
    errors = false_negatives + false_positives
    best = candidates[errors == errors.min()]
    return best[np.argmin(np.abs(best - (best[0] + best[-1]) / 2))]


def rank_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 40_000,
    seed: int = 0,
) -> tuple[QualityModel, DataFrame]:
    """Train on the labelled documents, and score all documents using only their text.

    Every row is scored, even with a null or duplicate ``doc_id``. Null text is treated as empty,
    long text is not truncated, and identical texts get the same score. Null labels are ignored,
    and conflicting labels resolve to the lowest. With no negative labels every document passes,
    and with only negative labels none do. Other columns are ignored, and empty input produces
    empty output.

    Args:
        labels: ``doc_id`` and ``quality``. A document with quality 1 is preferred to one with 0.
        reject_share: The quantile of all strengths below which documents fail. Defaults to the
            quantile that agrees best with the labels.
        max_labelled: The maximum number of labelled ids to train on. They are sampled by hash, and
            only their features are collected to the driver.

    Returns:
        The model, and each row's ``doc_id`` and ``score``; ``PASS_THRESHOLD`` or higher passes.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return Ragged.from_matrix(extract_text_features(texts)).to_binary()

    features_df = materialize(
        ensure_min_parallelism(select_id_and_text(documents)).select(
            "doc_id", map_slices(col("text"), featurize, "binary").alias("features")
        )
    )
    sample = _collect_labelled_sample(features_df, labels, max_labelled, seed)
    features = _to_feature_matrix(sample["features"])
    is_positive = sample["good"].to_numpy()
    model = _fit_pairwise_model(features, is_positive, seed)

    def map_features(func: Callable[[np.ndarray], np.ndarray]) -> Column:
        return map_slices(
            "features",
            lambda batch: pa.array(func(_to_feature_matrix(batch))),
            "double",
        )

    strength_df = features_df.select(map_features(model.strengths).alias("strength"))
    if reject_share is None:
        candidates = _quantile_thresholds(
            strength_df, np.linspace(0, 1, _NUM_CANDIDATE_QUANTILES + 1)
        )
        threshold = _select_best_threshold(
            candidates, model.strengths(features), is_positive
        )
    else:
        [threshold] = _quantile_thresholds(strength_df, np.array([reject_share]))
    model = replace(model, threshold=float(threshold))
    return model, features_df.select(
        "doc_id", map_features(model.scores).alias("score")
    )


def filter_by_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``rank_quality``, with all columns unchanged.

    Scores are recomputed within each partition, which is cheaper than shuffling the text for a join.
    """
    model, _ = rank_quality(documents, labels, **options)
    return documents.filter(model.score() >= PASS_THRESHOLD)
