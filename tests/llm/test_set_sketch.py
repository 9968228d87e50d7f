from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from adtally.llm.arrays import Ragged, lengths_to_offsets
from adtally.llm.set_sketch import (
    estimate_jaccard,
    group_near_duplicates_by_shingles,
    set_sketches,
    without_near_duplicates,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    create_documents_df,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)

HASHES = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return set_sketches(
        Ragged(
            np.concatenate(hash_sets), lengths_to_offsets(list(map(len, hash_sets)))
        ),
        4096,
    )


def compute_reference_shingles(text) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def test_union_sketch_equals_elementwise_max_of_sketches():
    left, right, empty, union = build_sketches(
        HASHES[:2000], HASHES[1500:], HASHES[:0], HASHES
    )
    assert np.array_equal(np.maximum.reduce([left, right, empty]), union)


@pytest.mark.parametrize(
    ("end", "start"), [(3000, 0), (2800, 250), (3000, 2000), (1000, 1000)]
)
def test_jaccard_estimate_is_close_to_exact_similarity(end, start):
    estimate = estimate_jaccard(
        *build_sketches(HASHES[:end], HASHES[start:]), end, 3000 - start
    )
    assert estimate == pytest.approx((end - start) / 3000, abs=0.02)


@pytest.mark.parametrize(("percent", "block_elements"), [(85, 1 << 20), (80, 3000)])
def test_components_match_brute_force(spark, texts, percent, block_elements):
    shingles = {
        doc_id: compute_reference_shingles(text) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    documents_df = create_documents_df(spark, texts)
    components_df = group_near_duplicates_by_shingles(
        documents_df, percent / 100, block_elements=block_elements
    )
    assert sorted(components_df.collect()) == sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id, 1)
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


def test_similarity_threshold_is_inclusive(spark):
    def generate_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, generate_text("a", 100)),
        (2, generate_text("A", 85)),
        (3, generate_text("b", 100)),
        (4, generate_text("b", 84)),
    ]
    actual = (
        group_near_duplicates_by_shingles(create_documents_df(spark, rows), 0.85)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3, 4]


def test_deduplication_handles_edge_cases_and_preserves_columns(spark):
    retained_rows = [
        (1, "a b"),
        (3, "c d e f g h"),
        (4, None),
        (5, ""),
        (6, ""),
        *[(None, "a b")] * 2,
    ]
    duplicate_rows = [(1, "a b"), (2, "A\tB"), (2, "A\tB"), (3, "short"), (4, None)]
    result_df = without_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, duplicate_rows + retained_rows)
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )


def test_empty_input_returns_no_components(spark):
    assert (
        group_near_duplicates_by_shingles(create_documents_df(spark, [])).collect()
        == []
    )
