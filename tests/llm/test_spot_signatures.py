import re
import string
from itertools import combinations

import pyarrow as pa
import pytest

from adtally.llm.spot_signatures import (
    SpotScheme,
    compute_spot_signatures,
    jaccard_similarity,
    group_near_duplicates_by_signatures,
)
from tests.llm.corpora import (
    create_documents_df,
    find_connected_components,
    with_conflicting_columns,
)


def compute_reference_signatures(text, scheme=SpotScheme()) -> set[tuple[str, ...]]:
    separators = re.escape(string.whitespace + string.punctuation)
    words = re.findall(f"[^{separators}]+", (text or "").lower())
    anchors = set(scheme.anchors.lower().split())
    stopwords = anchors | set(scheme.stopwords.split())
    anchor_positions = [
        position for position, word in enumerate(words) if word in anchors
    ] or range(len(words))
    signatures = set()
    for position in anchor_positions:
        content_words = [
            word
            for word in words[position + 1 : position + 200]
            if word not in stopwords
        ]
        signatures.add(
            (
                words[position],
                *content_words[scheme.distance - 1 :: scheme.distance][: scheme.chain],
            )
        )
    return signatures


@pytest.mark.parametrize(
    "scheme", [SpotScheme(), SpotScheme("of AND", "", chain=2, distance=2)]
)
def test_hashed_signature_overlaps_match_reference(texts, scheme):
    signatures = scheme.signatures(pa.array([text or "" for text in texts.values()]))
    hashed = [set(signatures[row].tolist()) for row in range(len(texts))]
    reference = [compute_reference_signatures(text, scheme) for text in texts.values()]
    assert list(map(len, hashed)) == list(map(len, reference))
    overlaps = (
        [len(a & b) for a, b in combinations(sets, 2)] for sets in (hashed, reference)
    )
    assert next(overlaps) == next(overlaps)


def test_similarity_ignores_boilerplate_and_applies_length_filter(spark):
    article = "The mayor opened a new bridge today and the crowd cheered very loudly"
    rows = [
        (article, f"HOME | NEWS | SPORT {article.upper()}! Contact Imprint"),
        (article, "the mayor opened a new bridge today"),
        (None, ""),
        (None, article),
        ("no anchors here", "other words entirely"),
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    signatures = compute_spot_signatures("one"), compute_spot_signatures("other")
    result_df = pairs_df.select(
        jaccard_similarity(*signatures), jaccard_similarity(*signatures, at_least=0.7)
    )
    assert result_df.collect() == [(1, 1), (2 / 3, 0), (1, 1), (0, 0), (0, 0)]
    assert pairs_df.limit(0).select(compute_spot_signatures("one")).collect() == []


def test_components_match_brute_force(spark, texts):
    signatures = {
        doc_id: compute_reference_signatures(text) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(signatures.items(), 2)
        if a and 17 * len(a & b) >= 7 * (len(a) + len(b))
    ]
    rows = [*texts.items(), *list(texts.items())[:20], (None, "the nameless one")]
    components_df = group_near_duplicates_by_signatures(
        with_conflicting_columns(create_documents_df(spark, rows)), threshold=0.7
    )
    actual = components_df.select("doc_id", "component_id").collect()
    assert sorted(actual) == sorted(
        find_connected_components(signatures, edges).items()
    )


def test_empty_input_returns_no_components(spark):
    assert (
        group_near_duplicates_by_signatures(create_documents_df(spark, [])).collect()
        == []
    )
