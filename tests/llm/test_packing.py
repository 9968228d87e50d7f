from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.packing import assemble_sequences, first_fit, pack_documents
from tests.llm.corpora import create_documents_df, with_conflicting_columns


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            bin_index for bin_index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_each_token_once_into_dense_contiguous_sequences(
    spark, texts, tokenizer_file, ids_of
):
    chunks = pack_documents(
        create_documents_df(spark, texts), tokenizer_file, 1, 1024, 100
    ).collect()
    for doc_id, text in texts.items():
        doc_chunks = sorted(
            (row for row in chunks if row.doc_id == doc_id), key=lambda row: row.start
        )
        ids = ids_of(text)
        assert unpack_token_ids(b"".join(row.ids for row in doc_chunks)) == ids
        assert [(row.start, row.doc_tokens) for row in doc_chunks] == [
            (start, len(ids)) for start in range(0, len(ids), 1024)
        ]
    chunks.sort(key=lambda row: (row.sequence_id, row.offset))
    sequences = [list(rows) for _, rows in groupby(chunks, lambda row: row.sequence_id)]
    for rows in sequences:
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= 1024
    assert sum(row.length for row in chunks) > 0.97 * 1024 * len(sequences)


def test_packing_is_independent_of_row_order(spark, texts, tokenizer_file):
    forward_result, reversed_result = (
        sorted(pack_documents(documents_df, tokenizer_file, 1, 512, 50).collect())
        for documents_df in (
            create_documents_df(spark, texts, 1),
            create_documents_df(spark, list(texts.items())[::-1], 5),
        )
    )
    assert forward_result == reversed_result


def test_packs_and_pads_all_edge_case_rows(spark, tokenizer_file, ids_of):
    rows = [(1, "a b c"), (1, "a b c"), (None, "d"), (2, None), (3, "")]
    chunks_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), tokenizer_file, 1, 7
    )
    assert Counter(row.doc_id for row in chunks_df.collect()) == {
        1: 2,
        None: 1,
        2: 1,
        3: 1,
    }
    sequences = sorted(
        assemble_sequences(chunks_df, pad_id=70_000, capacity=7).collect()
    )
    assert [(unpack_token_ids(row.ids), row.piece_lengths) for row in sequences] == [
        ([*ids_of("a b c"), *ids_of("d"), 1], [4, 2, 1]),
        ([*ids_of("a b c"), 1, 70_000, 70_000], [4, 1]),
    ]


def test_empty_input_returns_no_chunks(spark, tokenizer_file):
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_file, 1).collect()
        == []
    )
