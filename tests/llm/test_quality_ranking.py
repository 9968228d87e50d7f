import random

import numpy as np
import pytest

from adtally.llm.quality_ranking import (
    PASS_THRESHOLD,
    fit_preferences,
    filter_by_quality,
    rank_quality,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
    lambda words: " ".join(
        str(len(word) * 7919 + position) for position, word in enumerate(words)
    ),
]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    formatters = (
        " ".join if doc_id % 5 else rng.choice(TEXT_CORRUPTIONS)
        for doc_id in range(600)
    )
    return list(
        enumerate(
            formatter(generate_words(rng, rng.randint(30, 300)))
            for formatter in formatters
        )
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def first_half(spark):
    edge_cases = [(None, 1), (301, None), (5, 1)]
    return labels(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)] + edge_cases
    )


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = np.array([2.0, -1.0, 0.0]), rng.normal(
        size=(2, 20_000, 3)
    )
    left_preferred = (
        rng.random(len(left)) < 1 / (1 + np.exp((right - left) @ true_weights))
    )[:, None]
    fitted_weights = fit_preferences(
        np.where(left_preferred, left - right, right - left)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_classifies_unlabelled_documents(spark, corpus, first_half):
    _, scores_df = rank_quality(
        create_documents_df(spark, corpus), first_half, max_labelled=200
    )
    held_out = scores_df.filter("doc_id >= 300").collect()
    assert (
        sum((score >= PASS_THRESHOLD) == (doc_id % 5 > 0) for doc_id, score in held_out)
        >= 297
    )


def test_rejects_requested_fraction(spark, corpus, first_half):
    _, scores_df = rank_quality(
        create_documents_df(spark, corpus), first_half, reject_share=0.5
    )
    assert 285 <= scores_df.filter(f"score < {PASS_THRESHOLD}").count() <= 300


def test_scores_all_edge_case_rows_using_only_text(spark, corpus, first_half):
    long_text = " ".join(generate_words(random.Random(0), 400_000))
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, long_text),
        (None, corpus[1][1]),
        corpus[1],
    ]
    _, scores_df = rank_quality(
        with_conflicting_columns(create_documents_df(spark, corpus + edge_cases)),
        first_half,
    )
    rows = scores_df.collect()
    assert len(rows) == len(corpus + edge_cases) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, None)}) == 1
    assert dict(rows)[1000] == dict(rows)[1001]


def test_filter_keeps_high_quality_rows_and_preserves_columns(
    spark, corpus, first_half
):
    filtered_df = filter_by_quality(
        with_conflicting_columns(create_documents_df(spark, corpus[:300])), first_half
    )
    assert sorted(filtered_df.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in corpus[:300] if row[0] % 5
    ]


@pytest.mark.parametrize(("given", "kept"), [([], 10), ([(1, 1)], 10), ([(0, 0)], 0)])
def test_empty_or_single_class_labels_keep_or_drop_all_rows(spark, corpus, given, kept):
    assert (
        filter_by_quality(
            create_documents_df(spark, corpus[:10]), labels(spark, given)
        ).count()
        == kept
    )


def test_empty_input_returns_no_scores(spark, first_half):
    assert rank_quality(create_documents_df(spark, []), first_half)[1].collect() == []
