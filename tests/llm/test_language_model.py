import math
import random
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from adtally.llm.arrays import Ragged, lengths_to_offsets
from adtally.llm.attention import (
    BLOCK_SIZE,
    BOS_INPUT,
    BLOCKS_PER_STRIP,
    Network,
    NetworkShape,
)
from adtally.llm.language_model import LanguageModel, score_with_attention
from adtally.llm.unigrams import score_with_unigrams
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

SHAPE = NetworkShape(inputs=16, width=4, hidden=6, classes=5)


@pytest.fixture(scope="module")
def model():
    untrained = LanguageModel.untrained(
        np.arange(90).reshape(30, 3) ** 2 % 17, SHAPE, seed=0
    )
    weights = np.random.default_rng(0).normal(0, 0.5, len(untrained.weights))
    return replace(untrained, weights=weights)


@pytest.fixture(scope="module")
def ids():
    offsets = lengths_to_offsets(np.array([1, 16, 17, 300, 5, 2100]))
    return Ragged(np.random.default_rng(1).integers(30, size=offsets[-1]), offsets)


def compute_reference_score(model, token_ids: np.ndarray, position: int) -> float:
    weights = SHAPE.split(model.weights)
    context_ids = [BOS_INPUT, *model.input_of[token_ids[:position]]][
        max(position // BLOCK_SIZE - 1, 0) * BLOCK_SIZE :
    ]
    window = weights["embedding"][context_ids]
    attention = np.exp(window @ (weights["query"] @ window[-1]))
    attention *= np.exp(weights["distance"][0, : len(window)][::-1])
    context = attention @ window / attention.sum()
    hidden = np.maximum(weights["hidden"] @ [*window[-1], *context], 0)
    exp_logits = np.exp(weights["output"] @ [1, *hidden[1:]])
    within_class_prob = math.exp(model.log_share[token_ids[position]])
    return math.log10(
        exp_logits[model.class_of[token_ids[position]]]
        / exp_logits.sum()
        * within_class_prob
    )


def test_batched_scores_match_per_token_causal_reference(model, ids):
    expected = [
        compute_reference_score(model, ids[row], position)
        for row in range(len(ids))
        for position in range(len(ids[row]))
    ]
    assert model.log10_probabilities(ids).values == pytest.approx(expected, abs=1e-6)


def test_next_token_probabilities_sum_to_one(model):
    continuations = Ragged.from_matrix(
        np.array([[3, 29, 7, next_id] for next_id in range(30)])
    )
    assert (
        10 ** model.log10_probabilities(continuations).to_matrix()[:, -1]
    ).sum() == pytest.approx(1)


def test_tokens_with_similar_predecessors_share_a_class():
    counts = np.array([[90, 0], [0, 80], [70, 1], [1, 60], [50, 0]])
    classes = LanguageModel.untrained(
        counts, replace(SHAPE, classes=2), seed=0
    ).class_of
    assert classes[0] == classes[2] == classes[4] != classes[1] == classes[3]


def test_gradient_matches_finite_differences(model, ids):
    strips = model.strips(ids.take(np.arange(5)))

    def loss(weights: np.ndarray) -> float:
        return -Network(SHAPE, weights).log_probabilities(strips).sum()

    steps = 1e-7 * np.eye(len(model.weights))
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-7
        for step in steps
    ]
    assert Network(SHAPE, model.weights).gradient(strips) == pytest.approx(
        expected, abs=1e-3
    )


def test_network_avoids_numpy_routines_that_are_slow_without_avx512(model, ids):
    strips = model.strips(ids.take(np.arange(5)))
    network = Network(SHAPE, model.weights.astype(np.float32))
    spies = {name: Mock(wraps=getattr(np, name)) for name in ("exp2", "matmul")}
    with patch.multiple(np, **spies):
        network.log_probabilities(strips)
        network.gradient(strips)
    assert [name for name, spy in spies.items() if spy.called] == []


@pytest.mark.parametrize("length", [1, 300, BLOCK_SIZE * BLOCKS_PER_STRIP])
def test_float32_matches_float64_with_and_without_padding(model, length):
    strips = model.strips(Ragged.from_matrix(np.arange(length)[None] ** 2 % 30))
    fp32_network, fp64_network = (
        Network(SHAPE, model.weights.astype(dtype)) for dtype in "fd"
    )
    assert fp32_network.gradient(strips) == pytest.approx(
        fp64_network.gradient(strips), abs=1e-3
    )
    expected = fp64_network.log_probabilities(strips)
    assert fp32_network.log_probabilities(strips) == pytest.approx(expected, abs=1e-5)


def test_training_learns_dependencies_on_earlier_tokens(spark, tokenizer_file):
    rng = random.Random(0)
    sounds = {"dog": "bark", "cat": "meow", "cow": "moo", "bee": "buzz"}

    def generate_text(get_sound) -> str:
        return " ".join(
            f"{animal} will {get_sound(animal)}"
            for animal in rng.choices(list(sounds), k=80)
        )

    rows = [(doc_id, generate_text(sounds.get)) for doc_id in range(3000)]
    all_sounds = list(sounds.values())
    rows += [
        (-i, generate_text(lambda _: rng.choice(all_sounds))) for i in range(1, 21)
    ]
    _, scores_df = score_with_attention(
        create_documents_df(spark, rows, 2), tokenizer_file, col("doc_id") >= 20
    )
    scores = dict(scores_df.filter("doc_id < 20").collect())
    ideal_log_likelihood = 80 * math.log10(1 / 4)
    assert min(scores[doc_id] for doc_id in range(20)) > 1.5 * ideal_log_likelihood
    assert max(scores[-i] for i in range(1, 21)) < 2 * ideal_log_likelihood


def test_scores_all_edge_case_rows(spark, texts, tokenizer_file):
    rows = [*texts.items(), (None, "one"), (1, "one"), (1, "one"), (2, None), (3, "")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = score_with_attention(documents_df, tokenizer_file, col("doc_id") % 2 == 0)[
        1
    ].collect()
    assert len(actual) == len(rows) and all(-math.inf < row.score < 0 for row in actual)
    assert {(row.ids, row.kept_0) for row in actual} == {("ids", "kept_0")}
    scores = {row.doc_id: row.score for row in actual}
    assert (scores[None], scores[2]) == pytest.approx((scores[1], scores[3]), rel=1e-5)


def test_token_distribution_is_uniform_without_training_rows(spark, tokenizer_file):
    _, scores_df = score_with_attention(
        create_documents_df(spark, [(1, "a b")]), tokenizer_file, lit(False)
    )
    assert scores_df.first().score == pytest.approx(-3 * math.log10(49_409), rel=1e-5)


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_unigram_baseline_matches_smoothed_word_counts(spark, texts, frequent_words):
    rows = [*texts.items(), (2, "Twice twice"), (2, "Twice twice"), (None, "unseen")]
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if (doc_id or 1) % 2 == 0
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    is_training = expr("doc_id % 2 = 0 AND doc_id != 0")
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = score_with_unigrams(documents_df, is_training, frequent_words).collect()
    assert len(actual) == len(rows)
    for row in actual:
        tokens = dict(tokenized_docs)[row.doc_id]
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / denominator) for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_empty_input_returns_no_scores(spark, tokenizer_file):
    assert score_with_attention(
        create_documents_df(spark, []), tokenizer_file, lit(True)
    )[1].isEmpty()
    assert score_with_unigrams(create_documents_df(spark, []), lit(True)).isEmpty()
