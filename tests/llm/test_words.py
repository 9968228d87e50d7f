import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.batches import iter_slices
from adtally.llm.graph import components
from adtally.llm.subwords import SubwordEncoder, get_vocabulary_path
from adtally.llm.words import Words, hash_shingles
from tests.llm.corpora import EDGE_CASE_TEXTS, find_connected_components, split_words

TEXT_FRAGMENTS = st.sampled_from([*"ab \t\n\r\x00\x1cé ", "abcdefgh", "x" * 31])


@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
@settings(deadline=None)
def test_hashes_match_iff_words_match(texts):
    hashes = Words.of(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_short_text_yields_one_shingle_independent_of_next_row():
    shingles = hash_shingles(
        Words.of(pa.array(["a b", "c d e f", "", "a b", "a b c"])).hashes(), 3
    )
    assert shingles.lengths.tolist() == [1, 2, 0, 1, 1]
    assert shingles[0] == shingles[3] != shingles[4]


def test_slices_cover_all_rows_and_respect_row_boundaries():
    rows = pa.array(["aaaa", None, "b" * 30, "cc", "dd"])
    assert list(iter_slices(rows, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_slices(rows[:0])) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [*"aBz.,'st1 \ń éİΣ日!?*)", "<|endoftext|>", "'re", "the", " J\u030c"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3000)
    ]
    encoder = SubwordEncoder(spark, get_vocabulary_path(name), end_id=1)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    for batch in (texts, texts[::-1], ["plain words, and nothing else."], [""]):
        ids = encoder.encode(pa.array(batch))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in batch
        ]
        assert [ids[row].tolist() for row in range(len(batch))] == expected


def test_connected_components_merge_across_tasks(spark):
    nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[-1], node) for node in nodes[250:]),
    ]
    random.Random(0).shuffle(edges)
    roots_df = components(
        spark.createDataFrame(edges, "node long, other long"), task_links=100
    )
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    assert dict(roots_df.collect()) == expected
