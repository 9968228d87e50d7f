import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adtally.llm import suffix_trees
from adtally.llm.suffix_trees import (
    remove_repeats,
    subtree_prefixes,
    deduplicate_passages,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def compute_reference_substring_dedup(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        result[doc_id] = (len(words), len(duplicate_positions), retained_words)
    return result


def kept(result_df) -> dict:
    rows = result_df.select("document.doc_id", "n_words", "n_removed", "text").collect()
    return {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text)) for row in rows
    }


@pytest.mark.parametrize("most_prefixes", [0, 1 << 22])
def test_substring_deduplication_matches_brute_force(
    spark, texts, monkeypatch, most_prefixes
):
    monkeypatch.setattr(suffix_trees, "_MOST_CROWDED_PREFIXES", most_prefixes)
    result_df = remove_repeats(create_documents_df(spark, texts), group_suffixes=5000)
    assert kept(result_df) == compute_reference_substring_dedup(texts, 20)


@pytest.mark.parametrize("window", [1, 4, 11])
def test_removes_overlapping_repeats_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("aab", k=rng.randint(0, 40)))
        for doc_id in range(80)
    }
    assert kept(
        remove_repeats(create_documents_df(spark, texts), window)
    ) == compute_reference_substring_dedup(texts, window)


def test_skewed_prefixes_are_extended_to_limit_subtree_size(spark):
    rng = random.Random(0)
    text = " ".join(f"of the same {word}" for word in generate_words(rng, 5000))
    passage = {
        "doc_id": 1,
        "text_hash": 0,
        "start": 0,
        "suffixes": 19_981,
        "text": text,
    }
    batch = pa.RecordBatch.from_pylist([passage])
    paths = suffix_trees._build_leaves(batch, 20)["path"]
    skewed_prefixes = suffix_trees._find_skewed_prefixes(
        spark.createDataFrame([passage]), 20, largest=400
    )
    assert max(Counter(paths[:, 0].tolist()).values()) > 4000
    assert (
        max(Counter(subtree_prefixes(paths, skewed_prefixes).tolist()).values()) < 800
    )


def test_adjacent_leaves_branch_at_longest_common_prefix():
    passage = {
        "doc_id": 1,
        "text_hash": 0,
        "start": 0,
        "suffixes": 5,
        "text": "a b a b a b c",
    }
    leaves = suffix_trees._build_leaves(pa.RecordBatch.from_pylist([passage]), 3)
    _, depths = suffix_trees.build_subtrees(leaves)
    assert sorted(np.minimum(depths, 3)) == [0, 0, 2, 3, 3]


def test_deduplication_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (1, " a b\nc  d "),
        (1, " a b\nc  d "),
        (2, "x\n\na b c\ty  z"),
        (2, "p q\nb c d\n"),
        (3, " a b c "),
        (4, None),
        (5, ""),
        (None, "a b c last"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumn("n_chars", lit(-1))
    result_df = deduplicate_passages(documents_df, min_words=3)
    assert result_df.dtypes == documents_df.dtypes
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
    assert Counter(
        map(tuple, result_df.select("doc_id", "text", "n_chars").collect())
    ) == {
        (1, " a b\nc  d ", -1): 2,
        (2, "x\n\ny  z", 7): 1,
        (2, "p q", 3): 1,
        (4, None, -1): 1,
        (5, "", -1): 1,
        (None, "last", 4): 1,
    }


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "", 2: " "}])
def test_corpora_without_words(spark, texts):
    assert kept(remove_repeats(create_documents_df(spark, texts))) == dict.fromkeys(
        texts, (0, 0, [])
    )
